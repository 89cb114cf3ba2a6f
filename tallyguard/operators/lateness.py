"""Late events: a window closes once any later-arriving event reaches its end.

The rule: a valid row is late when some valid row that arrived earlier (same
clock group) has an event time at or after the row's window end plus the
grace period.  A running maximum of event time over the whole table would
put every row in one task.  Instead, for each window the job finds the
arrival position at which the window closed:

* every row maps to the grid of window ends (shifted by the grace period),
  and the earliest arrival per grid point is a small aggregate;
* a suffix minimum over that small table gives, for each window, the first
  arrival of any row at or past its end ("close");
* that table (one row per window, bounded by time span / window size, and
  size-checked before broadcasting) is joined back, and a row is late when
  its window closed before it arrived.

The large input is never shuffled for this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.time import floor_to, micros
from tallyguard.operators.scan import global_scan, order_key
from tallyguard.operators.sizing import bounded_broadcast, materialize
from tallyguard.rules import DEFAULT_RULES, Rules


# Above this many rows the scans over the close table and over the maxima of
# arrival blocks run in range chunks instead of one window task.
SINGLE_TASK_ROWS = 2_000_000
# Arrival positions per block when looking for the clock of late rows: 2 to this power.
CLOCK_BLOCK_BITS = 4


def window_close(
    rows: DataFrame, rules: Rules, order_cols, clock_by=(), held: int | None = None, length: Column | None = None
) -> tuple[DataFrame, int]:
    """Per clock group and window: ``_close``, the arrival key of the first row at or past its end + grace.

    ``rows`` are valid rows with ``event_time``.  Returns the table
    (clock_by..., ``_ws`` window start in epoch microseconds, ``_close``,
    null when the window never closed), computed from a table written to
    the checkpoint folder, and that table's row count (an upper bound on the table's rows).  Its size is bounded by the time span over the
    window size, per clock group, not by the number of rows.

    ``held`` is the number of ``rows`` if they are held in memory, as a micro-batch is.
    ``length`` is for windows of several lengths at once: the column that has each
    row's length in microseconds.  It must be one of ``clock_by``.
    """
    clock_by = list(clock_by)
    size, grace = rules.window_us if length is None else length, rules.grace_us
    shift = grace % size
    us = micros("event_time")
    agg = rows.groupBy(
        *clock_by,
        floor_to(us, size).alias("_ws"),
        floor_to(us - F.lit(shift), size).alias("_grid"),
    ).agg(F.min(order_key(order_cols)).alias("_m"))
    # Grid points carry the earliest arrival at or past them; asks are the
    # windows' deadlines.  Both come from each row of the small aggregate: two
    # branches that need different columns of it would each scan ``rows``.
    point = F.struct(
        F.col("_grid").alias("_key"),
        F.lit(0).alias("_q"),
        F.lit(None).cast("long").alias("_ws"),
        F.col("_m"),
    )
    ask = F.struct(
        (F.col("_ws") + F.lit(size + grace - shift)).alias("_key"),
        F.lit(1).alias("_q"),
        F.col("_ws"),
        F.lit(None).cast(agg.schema["_m"].dataType).alias("_m"),
    )
    both = agg.select(*clock_by, F.inline(F.array(point, ask)))
    table = both.groupBy(*clock_by, "_key", "_q", "_ws").agg(F.min("_m").alias("_m"))
    # Each row adds two rows at most.  If that is few enough for one task, the
    # table of rows held in memory need neither be written nor counted first.
    if held is not None and 2 * held <= SINGLE_TASK_ROWS:
        n = 2 * held
    else:
        table = materialize(table)
        n = table.count()
    if n <= SINGLE_TASK_ROWS:
        later = Window.partitionBy(*clock_by).orderBy(F.desc("_key"), F.asc("_q")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        scanned = table.withColumn("_close", F.min("_m").over(later))
    else:
        keyed = table.withColumn("_rkey", -F.col("_key"))
        scanned = global_scan(keyed, ["_rkey", "_q"], F.col("_m"), "_close", how="min", clock_by=clock_by)
    # Lineage from here is the written table plus one scan over it.
    close = scanned.where(F.col("_q") == 1).select(*clock_by, "_ws", "_close")
    return close, n


def with_late_flag(
    rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order_cols=("seq",),
    clock_by=(),
    carried_clock: DataFrame | None = None,
    held: int | None = None,
    closed: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Adds boolean ``_late`` to valid rows.

    ``carried_clock`` holds the largest event time (epoch microseconds) of
    rows that arrived before this input, as a streaming job carries it between
    micro-batches: an int for a single clock, or a small table of clock_by +
    ``_clock_us`` for one clock per group.  ``held`` is as in
    :func:`window_close`, and ``closed`` is the result of that function, if it is known already.
    """
    clock_by = list(clock_by)
    close, n = closed or window_close(rows, rules, order_cols, clock_by, held)
    ws = floor_to(micros("event_time"), rules.window_us)
    # The close table has at most n rows (one per window and grid point).
    flagged = rows.withColumn("_ws", ws).join(bounded_broadcast(close, rows=n), clock_by + ["_ws"], "left")
    late = F.col("_close").isNotNull() & (F.col("_close") < order_key(order_cols))
    if carried_clock is not None:
        deadline = F.col("_ws") + F.lit(rules.window_us + rules.grace_us)
        if isinstance(carried_clock, int):
            late = late | (F.lit(carried_clock) >= deadline)
        else:
            flagged = flagged.join(F.broadcast(carried_clock), clock_by, "left")
            late = late | (F.col("_clock_us").isNotNull() & (F.col("_clock_us") >= deadline))
    flagged = flagged.withColumn("_late", late)
    return flagged.drop("_ws", "_close", "_clock_us")


def drop_late(rows: DataFrame, rules: Rules = DEFAULT_RULES, order_cols=("seq",), clock_by=(), carried_clock=None, closed=None) -> DataFrame:
    """Valid rows whose window was still open when they arrived."""
    flagged = with_late_flag(rows, rules, order_cols, clock_by, carried_clock, closed=closed)
    return flagged.where(~F.col("_late")).drop("_late")


def with_clock_time(late: DataFrame, rows: DataFrame, order_cols=("seq",), clock_by=()) -> DataFrame:
    """Adds ``clock_time`` to the ``late`` ones of ``rows``: the largest event time that arrived before each.

    Arrival positions are cut into short blocks, and a scan over one maximum per
    block tells the clock at each block's start.  Within a block only rows next to
    a late one are read, so few of the rows are ever shuffled.
    """
    keys = [*clock_by, "_block"]
    blocked = lambda df: df.withColumn("_block", F.shiftright(F.col(order_cols[0]), CLOCK_BLOCK_BITS))
    late = materialize(blocked(late))
    maxima = materialize(blocked(rows).groupBy(*keys).agg(F.max("event_time").alias("_max")))
    if maxima.count() <= SINGLE_TASK_ROWS:
        earlier_blocks = Window.partitionBy(*clock_by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        before = maxima.withColumn("_before", F.max("_max").over(earlier_blocks))
    else:
        before = global_scan(maxima, ["_block"], F.col("_max"), "_before", how="max", inclusive=False, clock_by=clock_by)
    arrival = F.struct(order_key(order_cols).alias("at"), F.col("event_time").alias("time"))
    beside = blocked(rows).join(bounded_broadcast(late.select(*keys).distinct()), keys, "left_semi").groupBy(*keys).agg(F.collect_list(arrival).alias("_beside"))
    clocked = late.join(before.select(*keys, "_before"), keys).join(beside, keys)
    earlier = F.filter("_beside", lambda r: r["at"] < order_key(order_cols))
    clock = F.greatest("_before", F.array_max(F.transform(earlier, lambda r: r["time"])))
    return clocked.withColumn("clock_time", clock).drop("_block", "_before", "_beside")


def late_transfers(rows: DataFrame, rules: Rules = DEFAULT_RULES, order_cols=("seq",), clock_by=()) -> DataFrame:
    """The rows :func:`drop_late` removes, with ``clock_time``: the largest earlier event time."""
    late = with_late_flag(rows, rules, order_cols, clock_by).where("_late").drop("_late")
    return with_clock_time(late, rows, order_cols, clock_by)
