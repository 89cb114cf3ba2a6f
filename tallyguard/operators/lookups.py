"""Newest alerts and the recent-alerts lookup.

The lookup keeps the newest ``capacity`` alerts by arrival first and filters
by account second, so an account's alerts disappear once enough newer alerts
of any account have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.time import micros
from tallyguard.operators.scan import global_scan, in_ranges
from tallyguard.operators.sizing import materialize

CAPACITY = 200
DEFAULT_LIMIT = 50
ALERT_COLUMNS = ["account_id", "window_start", "tx_count", "total_amount", "reason", "detected_at"]


def newest_first():
    """Arrival order, newest first: (timestamp, partition, offset) descending."""
    return [F.desc("timestamp"), F.desc("partition"), F.desc("offset")]


def effective_limit(limit: int | None, capacity: int = CAPACITY, default: int = DEFAULT_LIMIT) -> int:
    """max(1, min(limit, capacity)); a missing limit is the default."""
    return max(1, min(default if limit is None else int(limit), capacity))


def latest_alerts(alerts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The ``capacity`` last-arrived alerts, rank 1 = newest.

    Arrival order is (timestamp, partition, offset), not detected_at.  The
    sort-and-limit runs as a per-task top-k followed by one merge of at most
    ``capacity`` rows per task.
    """
    top = alerts.orderBy(*newest_first()).limit(capacity)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
    return ranked.select("rank", "partition", "offset", *ALERT_COLUMNS)


def recent_alerts(latest: DataFrame, account_id: str | None = None, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """From :func:`latest_alerts` rows, one account's (exact text match) or all, newest first.

    Returns the first max(1, min(limit, 200)) rows; rank is the position in
    the result.
    """
    rows = latest if account_id is None else latest.where(F.col("account_id") == F.lit(account_id))
    n = effective_limit(limit)
    top = rows.orderBy("rank").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("rank")).cast("int")).select(
        "rank", "partition", "offset", *ALERT_COLUMNS
    )


def lookup_replay(alerts: DataFrame, lookups: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Answer every logged lookup as the in-memory buffer would have at its request time.

    For a request at time t the buffer holds the ``capacity`` last-arrived
    alerts with timestamp <= t.  Alerts and requests are merged into one
    arrival order and a distributed running count gives each alert its
    arrival index and each request the number of alerts before it (n).  The
    buffer is then alerts with index in (n - capacity, n]: an equi-join on
    blocks of ``capacity`` consecutive indexes (at most two blocks per
    request) followed by a range filter, so each request meets at most
    2 * capacity alerts.  Alerts enter the join once for everybody and once
    under their account, so a request for one account meets only its alerts.
    """
    a = alerts.select(
        micros("timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        "partition",
        "offset",
        *[c for c in ALERT_COLUMNS if c != "detected_at"],
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("string").alias("_want"),
        F.lit(None).cast("int").alias("lim"),
    )
    q = lookups.select(
        micros("requested_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        *[F.lit(None).cast(alerts.schema[c].dataType).alias(c) for c in ALERT_COLUMNS if c != "detected_at"],
        "request_id",
        F.col("account_id").alias("_want"),
        "lim",
    )
    # Written before it is cut into ranges, which reads it twice: alerts are decoded once.
    merged = materialize(a.unionByName(q))
    order = ["_t", "_kind", "partition", "offset", "request_id"]
    counted = global_scan(in_ranges(merged, order), order, (F.col("_kind") == 0).cast("long"), "_idx", how="sum", chunk=F.col("_chunk"))
    indexed = counted.withColumn("_block", F.floor((F.col("_idx") - 1) / F.lit(capacity)).cast("long"))
    buf = indexed.where(F.col("_kind") == 0).drop("request_id", "_want", "lim")
    buf = buf.withColumn("_account", F.explode(F.array_distinct(F.array(F.lit(""), "account_id"))))
    # Empty text names no account, so such a request finds nothing.
    asked = (F.col("_kind") == 1) & (F.col("_idx") > 0) & (F.col("_want").isNull() | (F.col("_want") != ""))
    req = indexed.where(asked).select(
        "request_id",
        F.coalesce("_want", F.lit("")).alias("_account"),
        "lim",
        F.col("_idx").alias("_n"),
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor((F.greatest(F.col("_idx") - capacity + 1, F.lit(1)) - 1) / F.lit(capacity)).cast("long"),
                    F.col("_block"),
                )
            )
        ).alias("_block"),
    )
    pairs = req.join(buf, ["_block", "_account"]).where(
        (F.col("_idx") > F.col("_n") - capacity) & (F.col("_idx") <= F.col("_n"))
    )
    limit = F.greatest(F.lit(1), F.least(F.coalesce(F.col("lim"), F.lit(DEFAULT_LIMIT)), F.lit(capacity)))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("_idx"))))
    return ranked.where(F.col("rank") <= limit).select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        "partition",
        "offset",
        *[c for c in ALERT_COLUMNS if c != "detected_at"],
    )


def retention_needed(alerts: DataFrame, lookups: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Per logged lookup: matches it wanted, those it got, and how many of the newest alerts would have held all it wanted.

    Alerts are numbered in arrival order, over all accounts and within their own.
    The oldest match that a request wants is then found by its number within the
    account, and its overall number tells how far back it lies.
    """
    limit = F.greatest(F.lit(1), F.least(F.coalesce(F.col("lim"), F.lit(DEFAULT_LIMIT)), F.lit(capacity)))
    a = alerts.select(micros("timestamp").alias("_t"), F.lit(0).alias("_kind"), "partition", "offset", F.lit(None).cast("long").alias("request_id"), "account_id", F.lit(None).cast("int").alias("limit"))
    q = lookups.select(micros("requested_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "request_id", "account_id", limit.alias("limit"))
    order, is_alert = ["_t", "_kind", "partition", "offset", "request_id"], (F.col("_kind") == 0).cast("long")
    ranged = in_ranges(materialize(a.unionByName(q)), order)
    counted = global_scan(ranged.withColumn("range", F.col("_chunk")), order, is_alert, "n", chunk=F.col("_chunk"))
    numbered = materialize(global_scan(counted.where("account_id is not null"), order, is_alert, "own", clock_by=["account_id"], chunk=F.col("range")))
    asked = numbered.where("_kind = 1").withColumn("wanted", F.least("limit", "own"))
    oldest = numbered.where("_kind = 0").select("account_id", (F.col("own")).alias("first"), F.col("n").alias("at"))
    one = asked.withColumn("first", F.col("own") - F.col("wanted") + 1).join(oldest, ["account_id", "first"], "left")
    needed = F.when(F.col("wanted") > 0, F.col("n") - F.col("at") + 1).otherwise(0)
    every = counted.where("_kind = 1 and account_id is null").withColumn("wanted", F.least("limit", "n"))
    found = one.select("request_id", "wanted", needed.alias("retention_needed")).union(every.select("request_id", "wanted", "wanted"))
    returned = lookup_replay(alerts, lookups, capacity).groupBy("request_id").agg(F.count("*").alias("returned"))
    return found.join(returned, "request_id", "left").select(
        "request_id", F.col("wanted").cast("long").alias("wanted"), F.coalesce("returned", F.lit(0)).cast("long").alias("returned"), F.col("retention_needed").cast("long").alias("retention_needed")
    )
