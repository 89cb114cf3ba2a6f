"""Text that only starts like JSON, rounding, oversized settings, and writes of nothing.  All inputs are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tallyguard.operators import scan
from tallyguard.plans import sweep, tables
from tallyguard.schemas import DETECTION_RULES, ENVELOPE
from tallyguard.sources.alerts import decode_alerts
from tallyguard.sources.transfers import decode_transfers
from tests.fixtures import at, events_df

ALERT = json.dumps({"accountId": "7", "windowStart": "2026-03-02T00:00:00Z", "txCount": 5, "totalAmount": 9.5, "reason": "VELOCITY", "detectedAt": 1772409600.5})


def records(spark, values):
    return spark.createDataFrame([("k", v, at(i), 0, i) for i, v in enumerate(values)], ENVELOPE)


@pytest.mark.parametrize("decode,good", [(lambda r: decode_transfers(r, on_error="reject"), '{"fromAccountId":1}'), (decode_alerts, ALERT)])
def test_text_after_the_object_is_rejected(spark, decode, good):
    bad = [good + end for end in (" xyz", good, "]", "}", "," + good, ",{}", '],[{"a":1}', ',{"_end":1}]')]
    out = decode(records(spark, [good, f" {good}\n", *bad]))
    assert sorted(r.offset for r in out.transfers.collect()) == [0, 1]
    assert out.rejects.count() == len(bad)


@pytest.mark.parametrize("number", ["99999999999999", "1e15", "1e25", "1772409600123456789", "-1e12", "253402300800"])
def test_numbers_that_are_no_time_spoil_only_their_record(spark, number):
    out = decode_transfers(records(spark, ['{"fromAccountId":1,"occurredAt":1772409600.5}', f'{{"fromAccountId":1,"occurredAt":{number}}}']), on_error="reject")
    assert [r.offset for r in out.transfers.collect()] == [0] and [r.offset for r in out.rejects.collect()] == [1]
    out = decode_alerts(records(spark, [ALERT, ALERT.replace('"2026-03-02T00:00:00Z"', number)]))
    assert [r.offset for r in out.transfers.collect()] == [0] and [r.offset for r in out.rejects.collect()] == [1]


def test_amounts_are_rounded_once(spark):
    texts = ["0.0000004999999999999999999", "0.0000005", "-0.0000005", "1.2345675"]
    out = decode_transfers(records(spark, [f'{{"fromAccountId":1,"amount":{t}}}' for t in texts]), on_error="drop")
    assert [str(r.amount) for r in out.orderBy("offset").collect()] == ["0.000000", "0.000001", "-0.000001", "1.234568"]


def test_oversized_window_spoils_only_its_own_rule(spark):
    long = "9" * 37
    rules = spark.createDataFrame([(1, "a", f"{long}d", 5, None), (2, "b", f"PT{long}H", 5, None), (3, "c", "PT1M", 5, None)], DETECTION_RULES)
    out = {r.rule_id: (r.window_ms, r.valid) for r in sweep.parse_rule_settings(rules).collect()}
    assert out == {1: (None, False), 2: (None, False), 3: (60_000, True)}
    assert sweep.rule_sweep_summary(events_df(spark, "1:5@1"), rules.where("rule_id < 3")).count() == 0


def test_writes_of_nothing_read_back_as_empty_tables(spark, scratch):
    tables.ingest_transfer_backlog(spark, spark.createDataFrame([], ENVELOPE), f"{scratch}/t", f"{scratch}/r")
    assert tables.read_landed(spark, f"{scratch}/t").count() == 0
    none = spark.createDataFrame([], tables.ALERT_LOG)
    tables.upsert_alert_windows(spark, none, f"{scratch}/w")
    assert tables.read_alert_windows(spark, f"{scratch}/w").count() == 0


def test_a_late_row_does_not_stretch_the_chunks_of_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(scan, "CHUNK_ROWS", 100)
    rows = spark.range(5000).select(F.lit("a").alias("g"), F.col("id").alias("seq"), F.lit(1).cast("decimal(24,6)").alias("amount"))
    rows = rows.union(spark.createDataFrame([("a", 10**9)], "g string, seq long").withColumn("amount", F.lit(1).cast("decimal(24,6)")))
    out = scan.running_totals(rows, ["g"], ["seq"], hot=scan.hot_groups(rows, ["g"], hot_rows=1000, fraction=1.0))
    assert out.where("seq < 5000 and tx_count != seq + 1").count() == 0 and out.where("seq = 1000000000").first().tx_count == 5001
    assert rows.groupBy(F.floor(F.col("seq") / scan.CHUNK_ROWS)).count().agg(F.max("count")).first()[0] <= 100
