"""Topic records in envelope form: key, value, timestamp, partition, offset.

A topic is read through Spark's Kafka source, or from files that hold the
same five columns (a landed backlog).  The schema is always fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.schemas import ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_records(
    spark: SparkSession,
    source: str,
    streaming: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Envelope rows of a topic or of files in envelope form.

    ``fmt="kafka"`` reads a topic (``options`` carries the Kafka settings and
    ``source`` the topic name); any file format reads ``source`` as a path with
    the fixed envelope schema, never inferring one.  Batch reads drop exact
    copies of a record (equal partition and offset) unless ``distinct`` is
    false (decoders remove copies after decoding, on narrower rows).
    Streaming reads return the records as they come; the streaming jobs
    remove copies themselves.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        options.setdefault("subscribe", source)
        options.setdefault("startingOffsets", "earliest")
        df = reader.format("kafka").options(**options).load()
        df = df.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "timestamp",
            "partition",
            "offset",
        )
    else:
        df = reader.format(fmt).schema(ENVELOPE).options(**options).load(source)
        df = df.select(*ENVELOPE_COLUMNS)
    if streaming or not distinct:
        return df
    return distinct_records(df)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies with equal partition and offset are exact copies, so any one of
    them stands for the record.  This is a hash shuffle on (partition, offset),
    which spreads evenly whatever the key skew.
    """
    return df.dropDuplicates(["partition", "offset"])
