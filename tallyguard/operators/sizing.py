"""Materialising intermediate tables and broadcasting them only when proven small."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest row count of a derived table that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Most characters that a broadcast table of texts may hold.
BROADCAST_MAX_CHARS = 100_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one set on
    the SparkContext).  Only a local session may go without: it gets a new
    local folder.  Elsewhere every executor would write to its own disk, so a
    missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tallyguard-checkpoint-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read from there.

    Used for tables that are read more than once: the input behind them is
    scanned once, their lineage is cut, and a lost executor re-reads the
    written rows.  Spark removes the files when nothing refers to the table any
    more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None, chars: Column | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    ``df`` should already be materialised; ``rows`` may pass a count known
    from an earlier action.  For a table of texts, ``chars`` tells the length of a
    row; it is broadcast only if all rows have ``BROADCAST_MAX_CHARS`` at most.
    Beyond the bounds the table is returned unchanged and joins against it
    shuffle on their keys instead.
    """
    size = 0
    if chars is not None:
        rows, size = df.agg(F.count("*"), F.coalesce(F.sum(chars), F.lit(0))).first()
    n = df.count() if rows is None else rows
    if n <= max_rows and size <= BROADCAST_MAX_CHARS:
        return F.broadcast(df)
    log.info("table of %d rows and %d characters exceeds the broadcast bounds; joining by shuffle", n, size)
    return df
