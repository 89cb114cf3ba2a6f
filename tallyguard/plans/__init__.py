"""Whole jobs composed from the operators: detection, replays, sweeps, tables."""
