"""Where money from alerting account windows may have gone, over any number of onward transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.prepare import key_by_account, valid_transfers, with_window
from tallyguard.operators.sizing import materialize
from tallyguard.operators.stats import GROUP
from tallyguard.plans.reviews import alerting_windows, counted_transfers
from tallyguard.rules import DEFAULT_RULES, Rules


def reached_accounts(moves: DataFrame) -> DataFrame:
    """``(account, hops, reached_at)``: the shortest trails from ``moves`` ``(source, target, time, first)``.

    A trail starts with a move marked ``first``; each next one leaves the account
    where the last arrived, strictly later.  Round after round adds one move to
    the trails.  An account passes money on again when a longer trail reaches it
    earlier than all shorter ones, but then only by moves that were too early
    before, so every move is followed once, however many trails lead to it.
    """
    arrivals = lambda df, hops: df.groupBy(F.col("target").alias("account")).agg(F.min("time").alias("earliest")).select(
        "account", F.struct(F.lit(hops).cast("long").alias("hops"), F.col("earliest").alias("at")).alias("trail"), "earliest", F.lit(None).cast("timestamp").alias("before")
    )
    reached, hops = materialize(arrivals(moves.where("first"), 1)), 1
    while True:
        earlier = reached.where("before is null or earliest < before").select(F.col("account").alias("source"), "earliest", "before")
        if earlier.isEmpty():
            return reached.select("account", "trail.hops", F.col("trail.at").alias("reached_at"))
        hops += 1
        onward = moves.join(earlier, "source").where("time > earliest and (before is null or time <= before)")
        known = reached.select("account", "trail", "earliest", F.col("earliest").alias("before"))
        reached = materialize(known.union(arrivals(onward, hops)).groupBy("account").agg(
            F.min("trail").alias("trail"), F.min("earliest").alias("earliest"), F.min("before").alias("before")
        ))


def flagged_money_trail(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts that money sent in an alerting window could have reached, by how many transfers, and when.

    Only positive amounts to another account move money.  Late transfers do too,
    though they raise no alert.
    """
    counted, hot = counted_transfers(transfers, rules)
    alerting = alerting_windows(counted, rules, hot).select(*GROUP, F.lit(True).alias("first"))
    money = valid_transfers(transfers).where("amount > 0 and to_account_id <> from_account_id")
    sent = with_window(key_by_account(money), rules).join(alerting, GROUP, "left")
    moves = sent.select(F.col("from_account_id").alias("source"), F.col("to_account_id").alias("target"), F.col("event_time").alias("time"), F.coalesce("first", F.lit(False)).alias("first"))
    return reached_accounts(materialize(moves)).withColumn("account_id", F.col("account").cast("string")).select("account_id", "hops", "reached_at")

