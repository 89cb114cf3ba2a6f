"""Distributed running scans.

A running count or total "in arrival order" is a prefix scan.  Done with one
window function per group, a hot group (one account holding a large share of
all transfers, or a long window) lands in a single task.  Here a group whose
sampled size shows it is hot is cut into chunks of a fixed range of arrival
order, which no late row can stretch; each chunk is scanned in its own task, chunk totals are prefix-summed
in a small table, and each row adds the totals of the chunks before it.
Cold groups keep a single chunk, so for them this is the plain window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.sizing import bounded_broadcast, materialize

# A group with at least this many rows is split into chunks.
HOT_ROWS = 1_000_000
# Arrival positions per chunk of a split group; positions are unique, so also the most rows (per topic partition).
CHUNK_ROWS = 250_000
# Share of rows sampled to find hot groups.
SAMPLE_FRACTION = 0.01
# Hot groups returned through the driver before falling back to a written table.
HOT_COLLECT = 10_000

def zero():
    """Decimal 0 of the money type."""
    return F.lit(Decimal(0)).cast("decimal(24,6)")


def order_key(order_cols) -> Column:
    """One comparable column for a list of order columns."""
    cols = [F.col(c) for c in order_cols]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def hot_groups(
    df: DataFrame,
    group_cols,
    hot_rows: int | None = None,
    fraction: float | None = None,
    seed: int = 7,
) -> DataFrame | None:
    """Groups estimated to hold ``hot_rows`` rows or more, marked ``_hot``, or None when no group is.

     The estimate comes from a sample, so it
    only decides how work is split, never what is computed.  There are at most
    (rows / hot_rows) such groups, so the table is small by construction.
    """
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    fraction = SAMPLE_FRACTION if fraction is None else fraction
    sample = df.select(*group_cols)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=seed)
    floor_count = max(1, int(hot_rows * fraction / 2))
    agg = (
        sample.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(floor_count))
    )
    hot = agg.select(*group_cols, F.lit(True).alias("_hot"))
    # Up to HOT_COLLECT groups travel through the driver (a bounded, tiny
    # list); more than that are written to the checkpoint folder instead.
    rows = hot.limit(HOT_COLLECT + 1).collect()
    if not rows:
        return None
    if len(rows) <= HOT_COLLECT:
        return F.broadcast(df.sparkSession.createDataFrame(rows, hot.schema))
    hot = materialize(hot)
    return bounded_broadcast(hot)


def running_sums(df: DataFrame, group_cols, order_cols, values: dict[str, Column], hot: DataFrame | None = None) -> DataFrame:
    """Adds, under each name of ``values``, the running sum of that value per group in arrival order, all in one pass.

    ``hot`` is the table of :func:`hot_groups`.  Values must not be null.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    chunk = F.lit(0)
    if hot is not None:
        df = df.join(hot, group_cols, "left")
        chunk = F.when(F.col("_hot"), F.floor(F.col(order_cols[0]) / CHUNK_ROWS)).otherwise(0)
    rows = df.withColumn("_chunk", chunk.cast("long"))
    w = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    df = rows.select("*", *(F.sum(v).over(w).alias(name) for name, v in values.items()))
    if hot is not None:
        totals = rows.where("_hot").groupBy(*group_cols, "_chunk").agg(*(F.sum(v).alias(f"_{name}") for name, v in values.items()))
        before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = materialize(totals.select(*group_cols, "_chunk", *(F.sum(f"_{name}").over(before).alias(f"_{name}") for name in values)))
        df = df.join(bounded_broadcast(offsets), group_cols + ["_chunk"], "left")
        df = df.withColumns({name: F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in values})
        df = df.drop("_hot", *(f"_{name}" for name in values))
    return df.drop("_chunk")


def running_totals(
    df: DataFrame,
    group_cols,
    order_cols,
    amount_col: str = "amount",
    hot: DataFrame | None = None,
    initial: DataFrame | None = None,
    count_name: str = "tx_count",
    total_name: str = "total_amount",
) -> DataFrame:
    """Adds the running row count and exact amount total per group, in arrival order.

    A null amount counts and adds 0.  ``hot`` is the table of
    :func:`hot_groups`; ``initial`` (group_cols + _n0, _s0) carries counts and
    totals from earlier input, as a streaming job does across micro-batches.
    """
    amount = F.coalesce(F.col(amount_col).cast("decimal(24,6)"), zero())
    df = running_sums(df, group_cols, order_cols, {"_n": F.lit(1), "_s": amount}, hot)
    if initial is not None:
        df = df.join(initial, list(group_cols), "left")
        df = df.withColumn("_n", F.col("_n") + F.coalesce(F.col("_n0"), F.lit(0))).withColumn(
            "_s", F.col("_s") + F.coalesce(F.col("_s0"), zero())
        )
        df = df.drop("_n0", "_s0")
    return (
        df.withColumn(count_name, F.col("_n").cast("long"))
        .withColumn(total_name, F.col("_s").cast("decimal(34,6)"))
        .drop("_n", "_s")
    )


def _range_chunks(df: DataFrame, ord0: str, chunk_rows: int):
    """Equal-width ranges of ``ord0`` holding about ``chunk_rows`` rows each (one small aggregate)."""
    lo, hi, n = df.agg(F.min(ord0), F.max(ord0), F.count(F.lit(1))).collect()[0]
    if not n:
        return None
    pieces = max(1, -(-n // chunk_rows))
    width = max(1, -(-(hi - lo + 1) // pieces))
    return F.floor((F.col(ord0) - F.lit(lo)) / F.lit(width)).cast("long")


def in_ranges(df: DataFrame, order_cols) -> DataFrame:
    """``df``, written once, with ``_chunk``: the number of each row's range in the order of ``order_cols``.

    Spark cuts the ranges at sampled quantiles of all order columns, so neither
    a burst of rows at one moment nor a stray time makes one range large.
    """
    return materialize(df.repartitionByRange(*order_cols).withColumn("_chunk", F.spark_partition_id().cast("long")))


def global_scan(
    df: DataFrame,
    order_cols,
    value: Column,
    out_col: str,
    how: str = "sum",
    inclusive: bool = True,
    clock_by=(),
    chunk_rows: int | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Adds ``out_col``: the running sum or max of ``value`` in arrival order.

    Runs per ``clock_by`` group, or over the whole table when it is empty.
    ``inclusive=False`` covers only earlier rows.  Rows are cut into equal
    ranges of the first (numeric) order column; each range is scanned in its
    own task and the per-range results are prefix-combined in a small table,
    so no task holds more than one range.  Equal ranges suit positions, which
    are dense; for an order by time, pass the ``chunk`` of :func:`in_ranges`.
    """
    order_cols = list(order_cols)
    clock_by = list(clock_by)
    chunk_rows = CHUNK_ROWS * 4 if chunk_rows is None else chunk_rows
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    chunk = _range_chunks(df, order_cols[0], chunk_rows) if chunk is None else chunk
    if chunk is None:
        return df.withColumn(out_col, F.lit(None).cast(df.select(value).schema[0].dataType))
    df = df.withColumn("_chunk", chunk).withColumn("_v", value)
    per_chunk = df.groupBy(*clock_by, "_chunk").agg(agg("_v").alias("_cv"))
    before = Window.partitionBy(*clock_by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = materialize(per_chunk.select(*clock_by, "_chunk", agg("_cv").over(before).alias("_carry")))
    df = df.join(bounded_broadcast(carried), clock_by + ["_chunk"], "left")
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*clock_by, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    running = agg("_v").over(inside)
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(running, F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col("_carry"), running)
    else:
        combined = F.least(F.col("_carry"), running)
    return df.withColumn(out_col, combined).drop("_chunk", "_carry", "_v")

