"""Fraud-alert detection on payment transfers, written as Spark DataFrame jobs.

Transfers arrive as keyed JSON records (a topic, or files in the same
envelope form).  For each source account and event-time tumbling window the
jobs keep an exact running count and total, drop events whose window has
already closed, and raise a velocity or amount alert after every update that
meets a rule.  Alerts are published as keyed JSON, read back, logged and
served by a "most recent alerts" lookup.  The same functions serve batch
replays of a backlog and Structured Streaming jobs.
"""

from tallyguard.rules import DEFAULT_RULES, Rules, parse_duration_ms

__all__ = ["DEFAULT_RULES", "Rules", "parse_duration_ms"]
