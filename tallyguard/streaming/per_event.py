"""Per-event detection on a stream.

Spark's built-in streaming aggregation emits one row per key and trigger,
and its watermark moves only between micro-batches.  Per-event alerts need
every update, and a row must be dropped as late even when the row that
closed its window arrived in the same micro-batch.  So each micro-batch runs
the batch detection chain (the same lateness and running-total operators as
a replay) through ``foreachBatch``, seeded with the state carried from the
previous batch:

* the lateness clock: largest event time seen, per clock group;
* open windows: count and total of every account window not yet closed
  (closed windows are expired, so state stays proportional to open windows);
* for topic input, the ranges of offsets read so far, so records copied into a
  later batch are skipped.

Open windows, together with the windows that each batch closed, are the live
window table: one row per window, updated by every batch that adds to it.
Alerts, closed windows and rejects are written per batch id, and the state
for the next batch is written last.  A re-run batch overwrites its folders,
so a stop and restart from the checkpoint neither repeats nor loses alerts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyguard.functions.time import micros
from tallyguard.operators import scan
from tallyguard.operators.lateness import with_late_flag
from tallyguard.operators.rules import suspicious, to_alerts, with_reason
from tallyguard.operators.scan import hot_groups, order_key, running_totals, zero
from tallyguard.operators.stats import GROUP
from tallyguard.plans.detection import windowed_transfers
from tallyguard.rules import DEFAULT_RULES, Rules
from tallyguard.sources.alerts import encode_alerts
from tallyguard.sources.transfers import split_decoded, with_decoded_transfer
from tallyguard.streaming import state

WINDOWS_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("window_start", TimestampType()),
        StructField("tx_count", LongType()),
        StructField("total_amount", DecimalType(34, 6)),
        StructField("last_seq", LongType()),
    ]
)


@dataclass
class DetectionJob:
    """Settings of one per-event detection stream.

    ``order_cols`` is the arrival order (``seq``, or ``offset, partition``
    for a topic), ``clock_by`` the columns that each keep their own lateness
    clock (``partition`` for a topic).  ``root`` is a folder next to the
    checkpoint that holds state and outputs.  ``clocks`` lists all values of the
    first ``clock_by`` column, e.g. every partition of the topic: a window's
    state expires once the clocks of all of them have passed it.  Without the
    list nobody knows which clocks are still to come, and no state expires.
    ``versions`` states are kept, so a reader of the live window table has that
    many triggers, less one, to finish.
    """

    root: str
    rules: Rules = DEFAULT_RULES
    order_cols: tuple = ("seq",)
    clock_by: tuple = ()
    clocks: tuple = ()
    keep: tuple = ("seq",)
    detected_at: str | None = None
    decode: bool = False
    publish: dict | None = None
    versions: int = 10
    extra: tuple = field(default_factory=tuple)
    # State versions written by this process; older ones are removed once unneeded.
    written: set = field(default_factory=set, repr=False, compare=False)

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/alerts"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def late_path(self) -> str:
        return f"{self.root}/late"

    @property
    def closed_path(self) -> str:
        return f"{self.root}/closed_windows"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    def clock_schema(self, spark_types) -> StructType:
        fields = [StructField(c, spark_types[c]) for c in self.clock_by]
        return StructType(fields + [StructField("_clock_us", LongType())])


def _state_part(job: DetectionJob, batch_id: int, part: str) -> str:
    return f"{state.batch_path(job.state_path, batch_id)}/{part}"


def process_batch(job: DetectionJob, batch: DataFrame, batch_id: int) -> None:
    """Detection for one micro-batch, continuing from the state of the one before."""
    spark = batch.sparkSession
    prev = batch_id - 1
    received = None
    if job.decode:
        # Transfers and rejects both come from here, so each record is parsed once; only rejects need its text.
        parsed = with_decoded_transfer(batch)
        received = parsed.withColumns({c: F.when(F.col("_bad"), F.col(c)) for c in ("key", "value")}).persist()
        decoded = split_decoded(state.unseen(received, job.state_path, batch_id))
        state.write_batch(decoded.rejects, job.rejects_path, batch_id)
        batch = decoded.transfers
    extra = tuple(c for c in (*job.keep, job.detected_at, *job.extra) if c and c not in GROUP)
    rows = windowed_transfers(batch, job.rules, job.order_cols, job.clock_by, extra)
    rows = rows.persist()
    types = {f.name: f.dataType for f in rows.schema.fields}
    clock_schema = job.clock_schema(types)
    old_clocks = state.read_state(spark, job.state_path, prev, "clocks", clock_schema)
    # Clocks are one row per clock group (topic partitions at most).
    before = old_clocks.collect()
    arrived = rows.groupBy(*job.clock_by).agg(F.max(micros("event_time")).alias("_clock_us"), F.count(F.lit(1)).alias("_rows")).collect()
    count = sum(r["_rows"] for r in arrived)
    carried = old_clocks if job.clock_by else max((r["_clock_us"] for r in before if r["_clock_us"] is not None), default=None)
    # Late rows, alerts and the window table all come from here, so lateness is found once.
    flagged = with_late_flag(rows, job.rules, job.order_cols, job.clock_by, carried, held=count).persist()
    state.write_batch(flagged.where("_late").drop("_late"), job.late_path, batch_id)
    rows.unpersist()
    kept = flagged.where(~F.col("_late")).drop("_late")
    windows = state.read_state(spark, job.state_path, prev, "windows", WINDOWS_SCHEMA)
    carried_totals = windows.select(*GROUP, F.col("tx_count").alias("_n0"), F.col("total_amount").alias("_s0"))
    # Only a large batch can hold a window too large for one task.
    hot = hot_groups(kept, GROUP) if count >= scan.HOT_ROWS else None
    updates = running_totals(kept, GROUP, job.order_cols, "amount", hot=hot, initial=carried_totals)
    alerts = to_alerts(with_reason(suspicious(updates, job.rules), job.rules), job.detected_at, keep=list(job.keep))
    alerts = alerts.persist()
    state.write_batch(alerts, job.alerts_path, batch_id)
    if job.publish:
        _publish(encode_alerts(alerts, keep=list(job.keep)), job.publish, batch_id)
    alerts.unpersist()
    # Next state: clocks, then open windows.
    clocks = _latest_clocks(job, [*before, *arrived])
    clocks_path = _state_part(job, batch_id, "clocks")
    clock_rows = [(*group, clock) for group, clock in clocks.items()]
    spark.createDataFrame(clock_rows, clock_schema).coalesce(1).write.mode("overwrite").parquet(clocks_path)
    known = [clock for clock in clocks.values() if clock is not None]
    told = {group[0] for group in clocks} if job.clock_by else set()
    complete = not job.clock_by or (job.clocks and told >= set(job.clocks))
    floor_clock = min(known) if known and complete else None
    # Each kept row counts as a window of one transfer, so old and new totals are summed in one shuffle.
    added = kept.select(
        *GROUP,
        F.lit(1).cast("long").alias("tx_count"),
        F.coalesce(F.col("amount"), zero()).cast("decimal(34,6)").alias("total_amount"),
        order_key(job.order_cols[:1]).cast("long").alias("last_seq"),
    )
    merged = windows.unionByName(added).groupBy(*GROUP).agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_amount").cast("decimal(34,6)").alias("total_amount"),
        F.max("last_seq").alias("last_seq"),
    )
    merged = merged.persist()
    still_open = F.lit(True)
    if floor_clock is not None:
        deadline = micros("window_start") + F.lit(job.rules.window_us + job.rules.grace_us)
        still_open = deadline > F.lit(int(floor_clock))
    state.write_batch(merged.where(~still_open), job.closed_path, batch_id)
    merged.where(still_open).write.mode("overwrite").parquet(_state_part(job, batch_id, "windows"))
    merged.unpersist()
    flagged.unpersist()
    if received is not None:
        received.unpersist()
    _retire_state(spark, job, batch_id)


def _latest_clocks(job: DetectionJob, rows: list[Row]) -> dict[tuple, int | None]:
    """The largest ``_clock_us`` of each clock group."""
    clocks: dict[tuple, int | None] = {}
    for r in rows:
        group = tuple(r[c] for c in job.clock_by)
        clocks[group] = max((us for us in (clocks.get(group), r["_clock_us"]) if us is not None), default=None)
    return clocks


def _retire_state(spark: SparkSession, job: DetectionJob, batch_id: int) -> None:
    """Remove the state of batch N - ``versions`` (2 at least) if this process wrote it.

    Batch N reads the state of N - 1; it only runs after N - 1 is committed,
    so no batch reads older states, even when N runs again.
    """
    job.written.add(batch_id)
    old = batch_id - max(2, job.versions)
    if old in job.written:
        state.remove(spark, state.batch_path(job.state_path, old))
        job.written.discard(old)


def _publish(records: DataFrame, publish: dict, batch_id: int) -> None:
    """Write encoded alert records to the alert topic (``format: kafka``) or a folder per batch."""
    fmt = publish.get("format", "json")
    if fmt == "kafka":
        options = {k: v for k, v in publish.items() if k not in ("format",)}
        records.select("key", "value").write.format("kafka").options(**options).save()
    else:
        state.write_batch(records, publish["path"], batch_id, fmt=fmt)


def start_detection(
    source: DataFrame,
    job: DetectionJob,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start per-event detection on a streaming DataFrame.

    ``source`` holds typed transfers (or envelope records when
    ``job.decode``).  ``trigger`` is passed to ``DataStreamWriter.trigger``
    (default: every second; ``{"availableNow": True}`` drains a backlog and
    stops).  Progress is kept in ``checkpoint``; restarting with the same
    checkpoint and ``job.root`` continues where the query stopped.
    """
    writer = source.writeStream.foreachBatch(lambda df, bid: process_batch(job, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_alerts(spark: SparkSession, job: DetectionJob, schema: StructType) -> DataFrame:
    """All alerts the stream has written so far."""
    return state.read_all_batches(spark, job.alerts_path, schema).drop("batch")


def live_window_state(spark: SparkSession, job: DetectionJob) -> DataFrame:
    """Current count, total and last counted seq of every account window with a kept row.

    Readable while the stream runs: the open windows of the newest complete
    state and all windows closed up to it.  Each window is in one of the two.
    """
    newest = state.newest_batch(spark, job.state_path, "windows")
    closed = state.read_all_batches(spark, job.closed_path, StructType([*WINDOWS_SCHEMA.fields, StructField("batch", LongType())]))
    still_open = state.read_state(spark, job.state_path, newest, "windows", WINDOWS_SCHEMA)
    return closed.where(F.col("batch") <= newest).drop("batch").unionByName(still_open)
