"""Reviews of detection on made-up transfers: retries, bursts across windows, evidence, incidents, rule comparison, delays."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyguard.operators import reports, scan
from tallyguard.plans import reviews, sweep
from tallyguard.plans.detection import detect_alerts
from tallyguard.schemas import DETECTION_RULES, TRANSFER_EVENTS
from tests.compare import rows_of
from tests.fixtures import at, events_df


def sent(spark, rows):
    """Transfers from ``(transaction id, account, amount, seconds)`` in arrival order."""
    return spark.createDataFrame([(i, tx, account, 9, None if amount is None else Decimal(amount), None, None, None, at(t)) for i, (tx, account, amount, t) in enumerate(rows)], TRANSFER_EVENTS)


def test_retries_are_judged_update_by_update(spark):
    rows = [
        # Account 1 alerts by the repeated 600 only.
        (11, 1, 600, 5), (11, 1, 600, 5),
        # Account 2 would alert without the retry too: the reversal hides that from the final total.
        (21, 2, 1000, 5), (21, 2, 1000, 5), (22, 2, -1500, 6),
        # Missing ids are no retries, and neither is the same id at another time.
        (None, 3, 500, 5), (None, 3, 500, 5), (41, 4, 500, 5), (41, 4, 500, 6),
        # A retry may have another amount.
        (51, 5, 100, 5), (51, 5, 950, 5),
    ]
    got = [(r.account_id, r.tx_count, int(r.total_amount), r.retries, r.net_tx_count, int(r.net_total_amount)) for r in reviews.retry_only_alerts(sent(spark, rows)).collect()]
    assert sorted(got) == [("1", 2, 1200, 1, 1, 600), ("5", 2, 1050, 1, 1, 100)]


def test_reviews_split_hot_windows(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(rng.choice([None, i, i - 1]), rng.randint(1, 2), rng.randint(-300, 400), 10 * (i // 10)) for i in range(400)]
    events = sent(spark, rows)
    found = (reviews.retry_only_alerts, reviews.alert_evidence, reviews.alert_incidents)
    want = [rows_of(review(events).collect()) for review in found]
    monkeypatch.setattr(scan, "HOT_ROWS", 4)
    monkeypatch.setattr(scan, "CHUNK_ROWS", 7)
    monkeypatch.setattr(scan, "SAMPLE_FRACTION", 1.0)
    assert [rows_of(review(events).collect()) for review in found] == want
    assert want[1]


def test_bursts_are_the_same_however_an_account_is_cut(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 3), rng.choice([None, 10, 300, -50]), rng.choice([0, 0.5, 1]) + rng.randint(0, 400)) for i in range(500)]
    counted, _ = reviews.counted_transfers(sent(spark, rows), reviews.DEFAULT_RULES)
    kept = [(r.seq, r.account_id, r.event_time, r.amount or 0) for r in counted.collect()]
    want = {}
    for seq, account, time, _ in kept:
        burst = [(t, a) for _, other, t, a in kept if other == account and t <= time and (time - t).total_seconds() < 60]
        want[seq] = (min(t for t, _ in burst), len(burst), sum(a for _, a in burst))
    for chunk_us in (60_000_000, 600_000_000):
        got = reviews.bursts(counted, 60_000_000, chunk_us).collect()
        assert len(got) == len(want) and {r.seq: (r.burst_start, r.tx_count, r.total_amount) for r in got} == want


def test_only_bursts_without_any_alert_are_missed(spark):
    # Account 1: three transfers on each side of a boundary.  Account 2: the same, but its second window alerts.
    split = [(50, 1), (55, 1), (59, 1), (60, 1), (61, 1), (109, 1)]
    alerted = [(50, 2), (55, 2), (59, 2), (60, 2), (61, 2), (62, 2), (63, 2), (64, 2)]
    rows = sorted((t, account) for t, account in split + alerted)
    out = reviews.missed_boundary_bursts(sent(spark, [(i, account, 1, t) for i, (t, account) in enumerate(rows)])).collect()
    # At 109 s, exactly a minute after none of them but within a minute of 50 s, all six count.
    assert sorted((r.account_id, r.event_time, r.burst_start, r.tx_count, r.reason) for r in out) == [
        ("1", at(61), at(50), 5, "VELOCITY"), ("1", at(109), at(50), 6, "VELOCITY"),
    ]


def test_evidence_marks_exactly_the_alerts(spark):
    events = events_df(spark, "1:600@10 1:500@11 1:-900@12 2:5@13 3:1@14 3:1@15 3:1@16 3:1@17 3:null@18")
    out = reviews.alert_evidence(events).orderBy("seq").collect()
    assert [(r.seq, r.tx_count, r.alerted) for r in out] == [(1, 1, False), (2, 2, True), (3, 3, False), *((4 + i, i, i == 5) for i in range(1, 6))]
    assert [r.seq for r in out if r.alerted] == sorted(r.seq for r in detect_alerts(events).collect())


def test_incidents_end_at_a_quiet_minute(spark):
    events = events_df(spark, "1:2000@10 1:2000@70 1:5@75 1:5@130 1:2000@190 2:2000@200")
    out = reviews.alert_incidents(events).orderBy("account_id", "incident_start").collect()
    assert [(r.account_id, r.incident_start, r.incident_end, r.alerting_windows, r.alerts, r.tx_count, int(r.total_amount)) for r in out] == [
        ("1", at(0), at(120), 2, 3, 3, 4005), ("1", at(180), at(240), 1, 1, 1, 2000), ("2", at(180), at(240), 1, 1, 1, 2000),
    ]


def test_rarity_deals_out_stretches_of_windows(spark, monkeypatch):
    rng = random.Random(5)
    times = sorted(60 * rng.randint(0, 90) for _ in range(500))
    events = sent(spark, [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 100, 400, 700, -200]), t) for i, t in enumerate(times)])
    windows = reviews.window_outcomes(*reviews.counted_transfers(events, reviews.DEFAULT_RULES)[:1]).collect()
    want = []
    for w in windows:
        earlier = [e for e in windows if e.account_id == w.account_id and e.window_start < w.window_start]
        if w.alerts:
            want.append((w.account_id, w.window_start, w.tx_count, w.total_amount, len(earlier), sum(e.tx_count >= w.tx_count for e in earlier), sum(e.total_amount >= w.total_amount for e in earlier)))
    monkeypatch.setattr(reviews, "STRETCH_ROWS", 50, raising=False)
    out = reviews.alert_rarity(events)
    # A single account's windows go to many tasks, and more of them to more.
    dealt = re.search(r"RepartitionByExpression \[account_id#\d+, level#\d+, stretch#\d+\], (\d+)", out._jdf.queryExecution().analyzed().toString())
    assert dealt and int(dealt[1]) > 10
    assert len(want) > 30 and rows_of(out.collect()) == rows_of(want)


def test_an_account_may_have_any_number_of_alerting_windows(spark):
    # 50 alerting minutes, the 41st of them quiet: more microseconds than an int holds.
    minutes = [m for m in range(51) if m != 40]
    out = reviews.alert_incidents(sent(spark, [(m, 1, 2000, 60 * m) for m in minutes])).orderBy("incident_start").collect()
    assert [(r.incident_start, r.incident_end, r.alerting_windows, r.alerts) for r in out] == [(at(0), at(2400), 40, 40), (at(2460), at(3060), 10, 10)]


def test_rule_sets_are_compared_by_shared_time(spark):
    events = events_df(spark, "1:2000@10 1:2000@70 1:2000@130 2:700@3590 2:700@3601 3:2000@3700")
    settings = [(1, "default", "PT1M", 5, None), (2, "day", "P1D", 5, None), (3, "second", "PT1S", 5, None), (4, "never", "PT1M", 99, Decimal(10**9)), (5, "ninety", "90s", 5, Decimal(2000)), (6, "endless", "P110000000D", 5, None), (7, "bad", "x", 5, None)]
    out = sweep.alert_precision_by_rule(events, spark.createDataFrame(settings, DETECTION_RULES)).orderBy("rule_id").collect()
    # The default rules alert at 0, 60 and 120 s for account 1 and at 3660 s for account 3; a whole day also adds up account 2.
    assert [tuple(r) for r in out] == [(1, 4, 4, 1.0, 0), (2, 3, 2, 2 / 3, 0), (3, 4, 4, 1.0, 0), (4, 0, 0, None, 4), (5, 3, 3, 1.0, 0), (6, 3, 2, 2 / 3, 0)]


@pytest.mark.parametrize("partitions", [1, 6])
def test_delays_are_ones_that_occurred(spark, partitions):
    rng = random.Random(1)
    # Nearly all alerts fall in one hour.
    delays = {0: [rng.randint(-5, 3000) for _ in range(2000)], 1: [4, 1, 3, 2], 2: [7]}
    rows = [(at(3600 * hour + 5), delay) for hour, some in delays.items() for delay in some]
    alerts = spark.createDataFrame(rows, "detected_at timestamp, delay long").repartition(partitions)
    alerts = alerts.withColumn("timestamp", F.timestamp_micros(F.unix_micros("detected_at") + F.col("delay")))
    out = reports.alert_delivery_delay(alerts).orderBy("hour").collect()
    rank = lambda some, percent: sorted(some)[-(-len(some) * percent // 100) - 1]
    assert [tuple(r) for r in out] == [(at(3600 * hour), len(some), rank(some, 50), rank(some, 95), max(some)) for hour, some in delays.items()]
