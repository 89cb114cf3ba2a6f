"""Comparing published alerts with a replay, and correcting the stored window table.  All records are made up."""

import os

from pyspark.sql import functions as F

from tallyguard.operators.stats import window_stats
from tallyguard.plans import reconcile, restate, tables
from tallyguard.plans.detection import detect_alerts, windowed_transfers
from tallyguard.rules import DEFAULT_RULES
from tallyguard.sources.alerts import decode_alerts, encode_alerts
from tests.compare import rows_of
from tests.fixtures import at, events_df

SPEC = "1:600@10 1:500@11 2:1200@20 3:2000@65 3:2000@66 1:700@12 4:990@70 5:2@60 4:20@140 4:30@71 6:5@5 7:1000@7 7:-1000@130"


def topic(spark, alerts):
    records = encode_alerts(alerts)
    return records.select("key", "value", F.current_timestamp().alias("timestamp"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))


def test_publishing_again_changes_nothing(spark, scratch):
    alerts = detect_alerts(events_df(spark, SPEC), detected_at="event_time")
    n = alerts.count()
    some = alerts.where("account_id <> '3'")
    published = decode_alerts(topic(spark, some), on_error="drop")
    once = reconcile.reconcile_alerts(alerts, published)
    assert once.agg(F.sum("matched"), F.sum("missing"), F.sum("unexpected")).first() == (n - 2, 2, 0)
    again = decode_alerts(topic(spark, some.union(some)), on_error="drop")
    assert rows_of(reconcile.reconcile_alerts(alerts, again).collect()) == rows_of(once.collect())
    missing = reconcile.missing_alerts(alerts, published)
    assert {(r.account_id, r.tx_count) for r in missing.collect()} == {("3", 1), ("3", 2)}
    # Published after all, they are no longer missing.
    whole = published.select(missing.columns).union(missing)
    assert reconcile.reconcile_alerts(alerts, whole).agg(F.sum("matched"), F.sum("missing")).first() == (n, 0)
    other = published.withColumn("total_amount", F.col("total_amount") + 1)
    assert reconcile.reconcile_alerts(alerts, other).agg(F.sum("unexpected")).first()[0] == n - 2


def test_window_table_is_corrected_once(spark, scratch):
    events = events_df(spark, SPEC)
    root = f"{scratch}/windows"
    out = restate.restate_late_windows(spark, events, root)
    got = {(r.account_id, r.window_start, r.live_tx_count, r.late_transfers, r.tx_count, int(r.total_amount), r.missed_alert) for r in out.collect()}
    # Account 4 reaches 1000 only with its late 30; account 6 and 7 had no transfer in time.
    assert got == {("1", at(0), 2, 1, 3, 1800, False), ("4", at(60), 1, 1, 2, 1020, True), ("6", at(0), 0, 1, 1, 5, False), ("7", at(0), 0, 1, 1, 1000, True)}
    whole = rows_of(window_stats(windowed_transfers(events, DEFAULT_RULES, ("seq",))).collect())
    assert rows_of(restate.read_windows(spark, root).collect()) == whole
    folders = sorted(os.listdir(root))
    restate.restate_late_windows(spark, events, root)
    assert sorted(os.listdir(root)) == folders == ["version=0", "version=1"]
    # A run that stopped while it wrote: its rows are there, but not marked complete.
    spark.createDataFrame([("1", at(0), 99, 1)], "account_id string, window_start timestamp, tx_count long, total_amount int").selectExpr(
        "account_id", "window_start", "tx_count", "cast(total_amount as decimal(34,6)) total_amount"
    ).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2")
    assert rows_of(restate.read_windows(spark, root).collect()) == whole
    # More late transfers arrive: the next version replaces what the stopped run left.
    more = events_df(spark, SPEC + " 2:1@21")
    restate.restate_late_windows(spark, more, root)
    assert rows_of(restate.read_windows(spark, root).collect()) == rows_of(window_stats(windowed_transfers(more, DEFAULT_RULES, ("seq",))).collect())


def test_empty_log_gives_an_empty_table(spark, scratch):
    assert restate.restate_late_windows(spark, events_df(spark, "1:1@1").limit(0), f"{scratch}/w").count() == 0
    assert restate.read_windows(spark, f"{scratch}/w").count() == 0
