"""The payment ledger: one current row per payment, however often and in whatever order its records arrive.

Every load writes the whole ledger anew beside the old one, together with the
ranges of topic offsets that it holds.  A version counts once its last part is
complete, so a stopped load changes nothing and is simply run again.  Loads are
best made in large parts.  Older versions are for the folder's owner to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.plans.tables import decoded_once
from tallyguard.schemas import TRANSFER_FIELDS
from tallyguard.streaming import state

# Of two records the later one by these columns is current; the others follow it.
CURRENT = ["event_time", "partition", "offset", *(f for f in TRANSFER_FIELDS if f != "transaction_id")]
LEDGER = (
    "transaction_id long, partition int, offset long, event_time timestamp, from_account_id long, to_account_id long,"
    " amount decimal(24,6), commission decimal(24,6), status string, occurred_at timestamp, deliveries long"
)


def payments(transfers: DataFrame) -> DataFrame:
    """The current record of each payment and how many records it has; transfers without an id are none.

    Values of an older record never fill gaps of the current one.
    """
    one = transfers.where("transaction_id is not null")
    return _merged(one.select("transaction_id", F.struct(*CURRENT).alias("current"), F.lit(1).alias("deliveries")))


def _merged(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("transaction_id").agg(F.max("current").alias("current"), F.sum("deliveries").alias("deliveries"))
    return newest.select("transaction_id", "current.*", "deliveries")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    newest = state.newest_batch(spark, root, "payments")
    return state.read_state(spark, root, newest, "payments", LEDGER)


def load_payments(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Bring topic ``records`` into the ledger at ``root``; those that do not decode go to its ``rejects``.

    Records that an earlier load read are skipped, so deliveries count once.
    """
    number = state.newest_batch(spark, root, "payments") + 1
    transfers, rejects = decoded_once(state.unseen(records, root, number))
    if number and transfers.isEmpty() and rejects.isEmpty():
        return
    folder = state.batch_path(root, number)
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects")
    before = read_ledger(spark, root).select("transaction_id", F.struct(*CURRENT).alias("current"), "deliveries")
    new = payments(transfers).select(before.columns[0], F.struct(*CURRENT).alias("current"), "deliveries")
    _merged(before.union(new)).select(*(c.split()[0] for c in LEDGER.split(", "))).write.mode("overwrite").parquet(f"{folder}/payments")
