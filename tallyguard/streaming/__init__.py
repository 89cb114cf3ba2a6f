"""Structured Streaming jobs: per-event detection, coalesced detection, alert feed."""
