"""Alert feed: consume the alert topic, log each alert, keep the newest for lookups.

Each micro-batch skips copies of records that an earlier one read, decodes alerts (undecodable records go to a reject
folder and never stop the stream), writes one log line per alert, and
refreshes the table of the newest alerts (at most ``capacity`` rows, kept
with the batch's state).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyguard.operators.lookups import CAPACITY, newest_first
from tallyguard.sources.alerts import DECODED_ALERT_COLUMNS, alert_log_lines, decode_alerts
from tallyguard.streaming import state

LINE_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("line", StringType())]
)


@dataclass
class FeedJob:
    root: str
    capacity: int = CAPACITY

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"


def process_batch(job: FeedJob, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    fresh = state.unseen(batch, job.state_path, batch_id).dropDuplicates(["partition", "offset"]).persist()
    decoded = decode_alerts(fresh, on_error="reject")
    state.write_batch(decoded.rejects, job.rejects_path, batch_id)
    alerts = decoded.transfers.persist()
    lines = alert_log_lines(alerts)
    state.write_batch(lines, job.lines_path, batch_id)
    state.write_batch(lines.select("line"), job.log_path, batch_id, fmt="text")
    here = state.batch_path(job.state_path, batch_id)
    previous = state.read_state(spark, job.state_path, batch_id - 1, "latest", alerts.schema)
    latest = previous.unionByName(alerts.select(*DECODED_ALERT_COLUMNS)).orderBy(*newest_first()).limit(job.capacity)
    latest.write.mode("overwrite").parquet(f"{here}/latest")
    alerts.unpersist()
    fresh.unpersist()
    batch.unpersist()


def start_feed(source: DataFrame, job: FeedJob, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the alert feed on a streaming DataFrame of alert-topic records (read from the earliest)."""
    writer = source.writeStream.foreachBatch(lambda df, bid: process_batch(job, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_lines(spark: SparkSession, job: FeedJob) -> DataFrame:
    return state.read_all_batches(spark, job.lines_path, LINE_SCHEMA).drop("batch")


def newest_alerts(spark: SparkSession, job: FeedJob, batch_id: int) -> DataFrame:
    """The retained newest alerts as of a committed batch (input of the lookup)."""
    return spark.read.parquet(f"{state.batch_path(job.state_path, batch_id)}/latest")
