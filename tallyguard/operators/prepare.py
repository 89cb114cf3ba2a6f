"""Validity, keying, event time and tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.time import micros, window_start
from tallyguard.rules import DEFAULT_RULES, Rules


def valid_transfers(df: DataFrame) -> DataFrame:
    """Transfers with a source account.  Nothing else is checked."""
    return df.where(F.col("from_account_id").isNotNull())


def account_text(col="from_account_id"):
    """The account id as plain decimal text (7 -> "7")."""
    return F.col(col).cast("string")


def key_by_account(df: DataFrame) -> DataFrame:
    """Adds ``account_id``, the source account as text; any record key is ignored.

    The following grouping does the shuffle by account.
    """
    return df.withColumn("account_id", account_text())


def with_event_time(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """``event_time`` from the record timestamp (never the payload's occurredAt).

    A null time would silently fall out of every window, so it stops the job
    with an error instead.
    """
    t = F.col(time_col).cast("timestamp")
    checked = F.when(t.isNull(), F.raise_error(F.lit("record without a timestamp"))).otherwise(t)
    return df.withColumn("event_time", checked)


def with_window(df: DataFrame, rules: Rules = DEFAULT_RULES, end: bool = False) -> DataFrame:
    """``window_start`` (and optionally ``window_end``): the epoch-aligned, half-open window of event_time."""
    df = df.withColumn("window_start", window_start("event_time", rules.window_us))
    if end:
        df = df.withColumn("window_end", F.timestamp_micros(micros("window_start") + F.lit(rules.window_us)))
    return df
