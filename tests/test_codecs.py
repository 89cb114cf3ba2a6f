"""Transfer and alert JSON decoding, alert encoding and log lines."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyguard.plans.detection import detect_alerts
from tallyguard.rules import Rules
from tallyguard.schemas import ENVELOPE
from tallyguard.sources.alerts import alert_log_lines, decode_alerts, encode_alerts
from tallyguard.sources.records import read_records
from tallyguard.sources.transfers import decode_transfers
from tests.fixtures import events_df

T0 = datetime(2026, 3, 2, 10, 0, 0)


def envelope(spark, values):
    return spark.createDataFrame([("k", v, T0, 0, i) for i, v in enumerate(values)], ENVELOPE)


# Made-up transfer payloads, good and deliberately broken.
GOOD = {
    '{"fromAccountId":1,"occurredAt":20.500000000}': {"from_account_id": 1, "occurred_at": datetime(1970, 1, 1, 0, 0, 20, 500000)},
    '{"fromAccountId":"1","amount":"1.5","extra":true}': {"from_account_id": 1, "amount": Decimal("1.5")},
    '{"fromAccountId":1,"amount":0.1234567}': {"amount": Decimal("0.123457")},
    '{"amount":-0.0000005}': {"amount": Decimal("-0.000001")},
    '{"amount":"1e3"}': {"amount": Decimal("1000")},
    '{"status":" Completed "}': {"status": " Completed "},
    '{"occurredAt":"2026-03-02T00:03:23.155038Z"}': {"occurred_at": datetime(2026, 3, 2, 0, 3, 23, 155038)},
    '{\n  "fromAccountId": 5,\n  "toAccountId": null\n}': {"from_account_id": 5, "to_account_id": None},
    '{"fromAccountId":7,"memo":"返金 🎁","metadata":{"a":[1,2]}}': {"from_account_id": 7},
    None: {"from_account_id": None},
    "null": {"from_account_id": None},
    "{}": {"from_account_id": None},
}
BAD = [
    "{bad",
    "[1]",
    "",
    '"text"',
    "42",
    '{"fromAccountId":1',
    '{"amount":"abc"}',
    '{"amount":"1,5"}',
    '{"amount":1e30}',
    '{"amount":""}',
    '{"amount":true}',
    '{"amount":1234567890123456789}',
    '{"fromAccountId":1.5}',
    '{"fromAccountId":"x7"}',
    '{"status":5}',
    '{"occurredAt":"yesterday"}',
    '{"occurredAt":true}',
]


def test_good_records_decode(spark):
    values = list(GOOD)
    decoded = decode_transfers(envelope(spark, values), on_error="reject")
    assert decoded.rejects.count() == 0
    rows = {r.offset: r for r in decoded.transfers.collect()}
    assert len(rows) == len(values)
    for i, v in enumerate(values):
        for col, want in GOOD[v].items():
            assert rows[i][col] == want, (v, col, rows[i][col])
        assert rows[i].event_time == T0


@pytest.mark.parametrize("value", BAD)
def test_bad_records_are_rejected(spark, value):
    decoded = decode_transfers(envelope(spark, [value]), on_error="reject")
    assert decoded.transfers.count() == 0
    (bad,) = decoded.rejects.collect()
    assert bad.value == value and bad.key == "k" and bad.timestamp == T0


def test_fail_mode_stops_on_a_bad_record(spark):
    with pytest.raises(Exception, match="bad transfer record"):
        decode_transfers(envelope(spark, ['{"fromAccountId":1}', "{bad"]), on_error="fail").collect()
    assert decode_transfers(envelope(spark, ['{"fromAccountId":1}']), on_error="fail").count() == 1


def test_record_copies_count_once(spark, scratch):
    rows = [("k", "{}", T0, 0, 1), ("k", "{}", T0, 0, 1), ("k", "{}", T0, 0, 2), ("k", "{}", T0, 1, 1)]
    path = f"{scratch}/records"
    spark.createDataFrame(rows, ENVELOPE).write.parquet(path)
    assert read_records(spark, path).count() == 3


def test_alert_round_trip(spark):
    events = events_df(spark, "1:10@0 1:10@1 1:10@2 1:10@3 1:10@4 1:990@5")
    alerts = detect_alerts(events, Rules(), detected_at="event_time")
    records = encode_alerts(alerts)
    payloads = [json.loads(r.value) for r in records.orderBy("seq").collect()]
    assert payloads[0] == {
        "accountId": "1",
        "windowStart": "1970-01-01T00:00:00Z",
        "txCount": 5,
        "totalAmount": 50.0,
        "reason": "VELOCITY",
        "detectedAt": "1970-01-01T00:00:04Z",
    }
    topic = records.select(
        "key", "value", F.lit(T0).alias("timestamp"), F.lit(0).alias("partition"), F.col("seq").alias("offset")
    )
    back = decode_alerts(topic).transfers.orderBy("offset").collect()
    original = alerts.orderBy("seq").collect()
    assert [(b.account_id, b.window_start, b.tx_count, b.total_amount, b.reason, b.detected_at) for b in back] == [
        (a.account_id, a.window_start, a.tx_count, a.total_amount, a.reason, a.detected_at) for a in original
    ]


# Made-up alert payloads in both instant formats, plus broken ones.
ALERTS = [
    '{"accountId":"42","windowStart":1772419260.000000000,"txCount":3,"totalAmount":2180.0,"reason":"AMOUNT","detectedAt":1772419260.548505000}',
    '{"accountId":"007","windowStart":"2026-03-02T02:41:00Z","txCount":5,"totalAmount":-12.5,"reason":"VELOCITY","detectedAt":"2026-03-02T02:41:05.744859Z"}',
    None,
    '{"accountId":"1","windowStart":"2026-03-02T02:41:00Z"',
    '{"accountId":1,"windowStart":"2026-03-02T02:41:00Z","txCount":5,"totalAmount":1,"reason":"VELOCITY","detectedAt":"2026-03-02T02:41:05Z"}',
    '{"accountId":"1","windowStart":"2026-03-02T02:41:00Z","txCount":"5","totalAmount":1,"reason":"VELOCITY","detectedAt":"2026-03-02T02:41:05Z"}',
]


def test_alert_decoding_and_log_lines(spark):
    decoded = decode_alerts(envelope(spark, ALERTS))
    assert sorted(r.offset for r in decoded.rejects.collect()) == [2, 3, 4, 5]
    lines = {r.offset: r.line for r in alert_log_lines(decoded.transfers).collect()}
    assert lines == {
        0: "FRAUD ALERT [AMOUNT] account=42 txCount=3 total=2180.000000 window=2026-03-02T02:41:00Z",
        1: "FRAUD ALERT [VELOCITY] account=007 txCount=5 total=-12.500000 window=2026-03-02T02:41:00Z",
    }
    first = decoded.transfers.where("offset = 0").collect()[0]
    assert first.detected_at == datetime(2026, 3, 2, 2, 41, 0, 548505)
