"""Coalesced alert stream: Spark's streaming aggregation in update mode.

Within one trigger, all updates of an account window collapse to the
latest before the rules see them; the rules then test that value.  Cheaper
than per-event detection (no per-event state pass, JVM-only), at the price
of not seeing every intermediate count.  The watermark (window end plus the
grace period, one trigger behind) expires window state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.prepare import key_by_account, valid_transfers
from tallyguard.operators.rules import suspicious, with_reason
from tallyguard.operators.scan import zero
from tallyguard.rules import DEFAULT_RULES, Rules


def coalesced_alerts(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per trigger, the latest count and total of each updated account window that meets a rule.

    Run with ``outputMode("update")``.  Works on batch input too, where the
    whole input is one trigger (one alert per alerting window).
    """
    rows = key_by_account(valid_transfers(transfers)).select("account_id", "event_time", "amount")
    if transfers.isStreaming:
        rows = rows.withWatermark("event_time", f"{rules.grace_ms} milliseconds")
    stats = rows.groupBy("account_id", F.window("event_time", f"{rules.window_ms} milliseconds").alias("w")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.coalesce(F.col("amount"), zero())).cast("decimal(34,6)").alias("total_amount"),
    )
    stats = stats.select("account_id", F.col("w.start").alias("window_start"), "tx_count", "total_amount")
    return with_reason(suspicious(stats, rules), rules).withColumn("detected_at", F.current_timestamp())
