"""Summaries over the alert history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.time import micros, utc_hour
from tallyguard.operators.lateness import late_transfers
from tallyguard.operators.scan import global_scan, in_ranges
from tallyguard.rules import DEFAULT_RULES, Rules


def account_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per account id (as sent): alerts, distinct windows, alerts by reason, peaks, first and last window."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("window_start").alias("alert_windows"),
        F.count(F.when(F.col("reason") == "VELOCITY", 1)).alias("velocity_alerts"),
        F.count(F.when(F.col("reason") == "AMOUNT", 1)).alias("amount_alerts"),
        F.max("tx_count").alias("max_tx_count"),
        F.max("total_amount").alias("max_total_amount"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
    )


def alert_volume_hourly(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct accounts per UTC hour of detection and reason."""
    return alerts.groupBy(utc_hour("detected_at").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("account_id").alias("accounts"),
    )


def alert_delivery_delay(alerts: DataFrame) -> DataFrame:
    """Per UTC hour of detection: the median, 95th percentile and largest time from detection to the topic.

    All are delays that occurred.  Equal delays are counted first; ranks then come
    from a scan over those counts that splits an hour over many tasks.
    """
    delay = micros("timestamp") - micros("detected_at")
    counts = alerts.groupBy(utc_hour("detected_at").alias("hour"), delay.alias("delay")).agg(F.count("*").alias("n"))
    ranked = global_scan(in_ranges(counts, ["hour", "delay"]), ["hour", "delay"], F.col("n"), "upto", clock_by=["hour"], chunk=F.col("_chunk"))
    hours = counts.groupBy("hour").agg(F.sum("n").alias("alerts"), F.max("delay").alias("max_us"))
    at_least = lambda percent, name: F.min(F.when(100 * F.col("upto") >= percent * F.col("alerts"), F.col("delay"))).alias(name)
    out = ranked.join(hours, "hour").groupBy("hour").agg(F.first("alerts").alias("alerts"), at_least(50, "median_us"), at_least(95, "p95_us"), F.first("max_us").alias("max_us"))
    return out.select("hour", "alerts", "median_us", "p95_us", "max_us")


def late_rate_by_partition(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per topic partition and UTC hour: valid transfers, those dropped as late, and by how much their window was over at most.

    ``rows`` are windowed transfers with partition and offset.  Any grace period
    longer than ``max_overrun_us`` would have kept all of them.
    """
    key = ["partition", utc_hour("event_time").alias("hour")]
    late = late_transfers(rows, rules, ("offset",), ("partition",))
    overrun = micros("clock_time") - micros("window_start") - F.lit(rules.window_us)
    late = late.groupBy(*key).agg(F.count("*").alias("late"), F.max(overrun).alias("max_overrun_us"))
    rates = rows.groupBy(*key).agg(F.count("*").alias("transfers")).join(late, ["partition", "hour"], "left")
    n = F.coalesce("late", F.lit(0)).cast("long")
    return rates.select("partition", "hour", "transfers", n.alias("late_transfers"), (n / F.col("transfers")).alias("late_rate"), "max_overrun_us")
