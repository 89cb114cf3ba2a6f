"""Idempotent table writes: the landed transfer table, published alerts, the alert window table.

None of these uses a table format with MERGE; they are plain parquet
folders.  Re-running a write must not duplicate rows, so each one merges
on the record's key:

* the landed transfer table is partitioned by event date; a load appends the
  records that are not there yet, one per (partition, offset);
* published alert records are appended only for keys not yet present;
* alerts merged into the window table go to an alert log (one row per alert
  seq, partitioned by window date), and the window rows of the touched
  dates are rebuilt from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.time import utc_date
from tallyguard.operators.sizing import materialize
from tallyguard.plans.detection import window_table
from tallyguard.sources.transfers import DECODED_COLUMNS, REJECT_COLUMNS, with_decoded_transfer
from tallyguard.streaming.state import path_exists

LANDED_COLUMNS = ["partition", "offset", "event_time", "event_date"] + DECODED_COLUMNS[3:]
LANDED = (
    "partition int, offset long, event_time timestamp, transaction_id long, from_account_id long, to_account_id long,"
    " amount decimal(24,6), commission decimal(24,6), status string, occurred_at timestamp, event_date date"
)
ALERT_LOG = "seq long, account_id string, window_start timestamp, tx_count long, total_amount decimal(34,6), reason string, window_date date"


def _append_by_date(df: DataFrame, path: str, date_col: str, mode: str = "append") -> None:
    """Write ``df`` by date; a large date is spread over many tasks."""
    writer = df.hint("rebalance", date_col).write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(date_col).parquet(path)


def merge_by_key(spark: SparkSession, new: DataFrame, path: str, key: list[str], date_col: str) -> None:
    """Add the rows of ``new`` whose ``key`` the date-partitioned parquet table at ``path`` lacks, each once.

    ``new`` should be materialised.  Only the keys of its dates are read, and
    nothing that is stored is written again.
    """
    if path_exists(spark, path):
        dates = [r[0] for r in new.select(date_col).distinct().collect()]
        stored = spark.read.schema(new.schema).parquet(path).where(F.col(date_col).isin(dates))
        new = new.join(stored.select(*key), key, "left_anti").select(new.columns)
    _append_by_date(new.dropDuplicates(key), path, date_col)


def decoded_once(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed transfers and raw rejects of envelope records, decoded and written a single time; copies count once."""
    decoded = with_decoded_transfer(records)
    decoded = materialize(decoded.withColumn("value", F.when(F.col("_bad"), F.col("value"))).dropDuplicates(["partition", "offset"]))
    good = decoded.where("not _bad").withColumnRenamed("timestamp", "event_time")
    return good.select(*DECODED_COLUMNS), decoded.where("_bad").select(*REJECT_COLUMNS)


def ingest_transfer_backlog(spark: SparkSession, records: DataFrame, table_path: str, reject_path: str) -> None:
    """Land envelope records as a typed transfer table partitioned by event date.

    Bad records go to the reject table.  Loading the same or overlapping
    records again leaves one row per (partition, offset).  Every record is
    decoded once.
    """
    transfers, rejects = decoded_once(records)
    landed = transfers.withColumn("event_date", utc_date("event_time"))
    merge_by_key(spark, landed.select(*LANDED_COLUMNS), table_path, ["partition", "offset"], "event_date")
    merge_by_key(spark, rejects.withColumn("record_date", utc_date("timestamp")), reject_path, ["partition", "offset"], "record_date")


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(table_path).select(*LANDED_COLUMNS)


def publish_alert_records(spark: SparkSession, records: DataFrame, path: str, key: str = "seq") -> None:
    """Append encoded alert records (``key`` column + key + value) to a folder, each once.

    Records whose ``key`` is already in the folder are not written again,
    so a re-run over the same alerts writes nothing.  The check reads the keys
    between the least and the greatest new one, so as keys grow it skips what
    earlier runs published.
    """
    records = materialize(records)
    if path_exists(spark, path):
        least, greatest = records.agg(F.min(key), F.max(key)).first()
        present = spark.read.schema(records.schema).parquet(path).where(F.col(key).between(least, greatest)).select(key)
        records = records.join(present, key, "left_anti").select(records.columns)
    records.write.mode("append").parquet(path)


def upsert_alert_windows(spark: SparkSession, alerts: DataFrame, table_root: str) -> None:
    """Merge alerts (with seq) into the alert window table at ``table_root``.

    Each alert inserts its account window or updates it: latest alert
    state, alert count, first and last alert seq.  Re-applied or
    overlapping alerts change nothing, because the log holds one row per seq.
    """
    log = alerts.select("seq", "account_id", "window_start", "tx_count", "total_amount", "reason").withColumn(
        "window_date", utc_date("window_start")
    )
    log = materialize(log)
    log_path = f"{table_root}/alert_log"
    merge_by_key(spark, log, log_path, ["seq"], "window_date")
    dates = [r[0] for r in log.select("window_date").distinct().collect()]
    touched = spark.read.schema(ALERT_LOG).parquet(log_path).where(F.col("window_date").isin(dates))
    windows = window_table(touched).withColumn("window_date", utc_date("window_start"))
    _append_by_date(windows, f"{table_root}/windows", "window_date", "overwrite")


def read_alert_windows(spark: SparkSession, table_root: str) -> DataFrame:
    schema = window_table(spark.createDataFrame([], ALERT_LOG)).schema
    return spark.read.schema(schema).parquet(f"{table_root}/windows").select(schema.names)
