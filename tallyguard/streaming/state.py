"""Per-batch folders for state and outputs of ``foreachBatch`` jobs.

Each micro-batch writes its outputs and its new state under a folder named
by the batch id, overwriting it.  Spark re-runs a batch after a failure with
the same input and the same batch id, so a re-run replaces, never adds.  The
state of batch N is read by batch N + 1 only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyguard.operators.sizing import bounded_broadcast


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def complete_folders(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of the folders ``name=<number>`` under ``root`` that Spark has marked as completely written, in order."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def newest_batch(spark: SparkSession, root: str, part: str) -> int:
    """The newest batch whose ``part`` under ``root`` is completely written (Spark marked it a success), or -1."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch=*/{part}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getParent().getName().split("=")[1]) for f in found), default=-1)


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """Output of one earlier batch, or an empty table when that batch wrote none."""
    path = batch_path(root, batch_id)
    if batch_id < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_all_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Union of every batch folder under ``root`` (the sink as a table)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")


# Topic offsets read so far: every one from ``first`` to ``last``.
RANGES = "partition int, first long, last long"
# Offsets whose gaps are looked for in one task.
OFFSET_BLOCK = 1_000_000


def read_state(spark: SparkSession, root: str, batch_id: int, part: str, schema) -> DataFrame:
    """One part of the state that ``batch_id`` left; before the first batch it is empty.

    Going on without it would silently start all counts anew, so missing state is
    an error.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    path = f"{batch_path(root, batch_id)}/{part}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no state of batch {batch_id} at {path}: restore it, or start the stream anew with another checkpoint and folder")
    return spark.read.schema(schema).parquet(path)


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` with those that overlap or touch made one."""
    by_first = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("apart", F.coalesce(F.col("first") > reach + 1, F.lit(False)).cast("int"))
    numbered = apart.withColumn("range", F.sum("apart").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("partition", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")


def unseen(records: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Topic records whose (partition, offset) no earlier batch has read, in whatever order offsets arrive.

    The state keeps ranges of offsets.  Those of a topic without gaps are one per
    partition, however long the stream has run.
    """
    earlier = read_state(records.sparkSession, root, batch_id - 1, "offsets", RANGES)
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    keys = records.select("partition", "offset", block.alias("block")).distinct()
    run = F.col("offset") - F.row_number().over(Window.partitionBy("partition", "block").orderBy("offset"))
    runs = keys.withColumn("run", run).groupBy("partition", "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    merged = _joined_ranges(earlier.union(runs.select("partition", "first", "last")))
    merged.coalesce(1).write.mode("overwrite").parquet(f"{batch_path(root, batch_id)}/offsets")
    read = (earlier["partition"] == records["partition"]) & records["offset"].between(earlier["first"], earlier["last"])
    # Joined by shuffle, all records of a topic partition would go to one task.
    return records.join(bounded_broadcast(earlier), read, "left_anti")
