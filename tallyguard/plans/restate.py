"""Account windows corrected for transfers that came too late for live detection.

The stored window table is a folder of versions: the first one holds the windows
as detection counted them, each later one only windows that were corrected.  A
version counts once Spark has marked its write as complete, so readers go from
one state of the table to the next at once.  What a stopped run leaves behind is
ignored, and replaced by the next run.  One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators.lateness import with_late_flag
from tallyguard.operators.rules import meets_rule
from tallyguard.operators.scan import hot_groups, zero
from tallyguard.operators.sizing import bounded_broadcast, materialize
from tallyguard.operators.stats import GROUP, window_stats
from tallyguard.plans.detection import windowed_transfers
from tallyguard.plans.reviews import window_outcomes
from tallyguard.rules import DEFAULT_RULES, Rules
from tallyguard.streaming.state import complete_folders

WINDOWS = "account_id string, window_start timestamp, tx_count long, total_amount decimal(34,6)"
VALUES = ["tx_count", "total_amount"]


def restated_windows(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Windows with late transfers, before and after adding those, and all windows as they were counted live.

    ``missed_alert`` tells that the whole window meets a rule while none of its
    live updates did.  Only windows with late transfers are followed update by
    update.
    """
    rows = windowed_transfers(transfers, rules, ("seq",))
    flagged = with_late_flag(rows, rules)
    counted = flagged.where("not _late").drop("_late")
    late = materialize(window_stats(flagged.where("_late")).toDF(*GROUP, "late_transfers", "late_amount"))
    touched = counted.join(bounded_broadcast(late.select(*GROUP)), GROUP, "left_semi")
    live = window_outcomes(touched, rules, hot_groups(rows, GROUP)).toDF(*GROUP, "live_tx_count", "live_total_amount", "alerts")
    both = late.join(live, GROUP, "left").withColumns({
        "live_tx_count": F.coalesce("live_tx_count", F.lit(0)).cast("long"),
        "live_total_amount": F.coalesce("live_total_amount", zero()).cast("decimal(34,6)"),
    })
    whole = both.withColumns({
        "tx_count": F.col("live_tx_count") + F.col("late_transfers"),
        "total_amount": (F.col("live_total_amount") + F.col("late_amount")).cast("decimal(34,6)"),
    })
    missed = meets_rule(rules) & (F.coalesce("alerts", F.lit(0)) == 0)
    columns = [*GROUP, "live_tx_count", "live_total_amount", "late_transfers", *VALUES]
    return whole.select(*columns, missed.alias("missed_alert")), window_stats(counted)


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: each window as its newest complete version has it."""
    versions = complete_folders(spark, root, "version")
    if not versions:
        return spark.createDataFrame([], WINDOWS)
    path = lambda version: f"{root.rstrip('/')}/version={version}"
    first = spark.read.schema(WINDOWS).parquet(path(versions[0]))
    if len(versions) == 1:
        return first
    later = spark.read.schema(f"{WINDOWS}, version int").option("basePath", root).parquet(*map(path, versions[1:]))
    newest = later.groupBy(*GROUP).agg(F.max_by(F.struct(*VALUES), "version").alias("of")).select(*GROUP, "of.*")
    return first.join(newest, GROUP, "left_anti").union(newest)


def store_windows(spark: SparkSession, windows: DataFrame, root: str) -> int:
    """Add a version with those ``windows`` that the stored table lacks or has with other values; the newest version.

    Without any such window nothing is written, so a rerun leaves the table as it is.
    """
    versions = complete_folders(spark, root, "version")
    windows = windows.select(*GROUP, *VALUES)
    if versions:
        stored = read_windows(spark, root).select(*GROUP, F.struct(*VALUES).alias("stored"))
        changed = windows.join(stored, GROUP, "left").where(~F.col("stored").eqNullSafe(F.struct(*VALUES)))
        windows = materialize(changed.select(*GROUP, *VALUES))
        if windows.isEmpty():
            return versions[-1]
    version = versions[-1] + 1 if versions else 0
    windows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}")
    return version


def restate_late_windows(spark: SparkSession, transfers: DataFrame, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Correct the window table at ``root`` for late transfers, creating it first if need be; the corrected windows."""
    restated, live = restated_windows(transfers, rules)
    restated = materialize(restated)
    if not complete_folders(spark, root, "version"):
        store_windows(spark, live, root)
    store_windows(spark, restated, root)
    return restated
