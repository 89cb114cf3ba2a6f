"""The two detection rules, the alert reason and the alert row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.rules import DEFAULT_RULES, Rules


def velocity_rule(rules: Rules, count: str = "tx_count") -> Column:
    return F.col(count) >= F.lit(rules.velocity_threshold)


def amount_rule(rules: Rules, total: str = "total_amount") -> Column:
    # A decimal literal, so 1000.00 meets 1000 whatever the scale.
    return F.col(total) >= F.lit(rules.amount_threshold)


def meets_rule(rules: Rules, count: str = "tx_count", total: str = "total_amount") -> Column:
    return velocity_rule(rules, count) | amount_rule(rules, total)


def suspicious(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Updates that meet the velocity rule or the amount rule (both inclusive)."""
    return df.where(velocity_rule(rules) | amount_rule(rules))


def reason(rules: Rules = DEFAULT_RULES) -> Column:
    """VELOCITY when the velocity rule holds, otherwise AMOUNT."""
    return F.when(velocity_rule(rules), F.lit("VELOCITY")).otherwise(F.lit("AMOUNT"))


def with_reason(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("reason", reason(rules))


def to_alerts(df: DataFrame, detected_at: str | Column | None = None, keep=("seq",)) -> DataFrame:
    """The six-field alert, plus the ``keep`` columns (the raising event's position).

    ``detected_at`` names a column (or gives one) to stamp; by default it is
    the processing time.
    """
    if detected_at is None:
        stamp = F.current_timestamp()
    elif isinstance(detected_at, str):
        stamp = F.col(detected_at)
    else:
        stamp = detected_at
    return df.select(
        *keep,
        "account_id",
        "window_start",
        "tx_count",
        "total_amount",
        "reason",
        stamp.cast("timestamp").alias("detected_at"),
    )
