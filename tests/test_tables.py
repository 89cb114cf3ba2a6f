"""Idempotent writes: landed transfers, published alerts, alert window table."""

from pyspark.sql import functions as F

from tallyguard import jobs
from tallyguard.plans import tables
from tallyguard.plans.detection import detect_alerts, window_table
from tallyguard.sources.alerts import encode_alerts
from tallyguard.sources.records import read_records
from tallyguard.sources.transfers import decode_transfers
from tests.conftest import tables_dir


def test_ingest_is_idempotent_on_overlapping_loads(spark, scratch):
    records = read_records(spark, f"{tables_dir('sf0.001')}/transfer_records.parquet")
    first = records.where(F.col("offset") < 300)
    second = records.where(F.col("offset") >= 200)
    for part in (first, second, records):
        tables.ingest_transfer_backlog(spark, part, f"{scratch}/t", f"{scratch}/r")
    landed = tables.read_landed(spark, f"{scratch}/t")
    decoded = decode_transfers(records, on_error="reject")
    assert landed.count() == decoded.transfers.count()
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    assert landed.drop("event_date").exceptAll(decoded.transfers.select(*landed.drop("event_date").columns)).count() == 0
    assert spark.read.parquet(f"{scratch}/r").count() == decoded.rejects.count()
    assert landed.where(F.col("event_date") != F.to_date("event_time")).count() == 0


def test_publish_writes_each_alert_once(spark, scratch):
    events = jobs.transfer_events(spark, tables_dir("sf0.001"))
    records = encode_alerts(detect_alerts(events, detected_at="event_time"))
    tables.publish_alert_records(spark, records.where(F.col("seq") % 2 == 0), f"{scratch}/p")
    tables.publish_alert_records(spark, records, f"{scratch}/p")
    tables.publish_alert_records(spark, records, f"{scratch}/p")
    back = spark.read.parquet(f"{scratch}/p")
    assert back.count() == records.count()
    assert back.exceptAll(records).count() == 0


def test_window_table_merge_is_idempotent(spark, scratch):
    events = jobs.transfer_events(spark, tables_dir("sf0.01"))
    alerts = detect_alerts(events, detected_at="event_time")
    cut = alerts.approxQuantile("seq", [0.6], 0.01)[0]
    tables.upsert_alert_windows(spark, alerts.where(F.col("seq") < cut), f"{scratch}/w")
    tables.upsert_alert_windows(spark, alerts.where(F.col("seq") >= cut * 0.999), f"{scratch}/w")
    tables.upsert_alert_windows(spark, alerts, f"{scratch}/w")
    got = tables.read_alert_windows(spark, f"{scratch}/w")
    want = window_table(alerts)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
