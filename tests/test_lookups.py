"""Newest-alerts buffer, recent-alerts lookup and the replay of logged lookups."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyguard.operators.lookups import latest_alerts, lookup_replay, recent_alerts
from tallyguard.schemas import ALERT_LOOKUPS

T0 = datetime(2026, 3, 2)
SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, account_id string, window_start timestamp, "
    "tx_count bigint, total_amount decimal(34,6), reason string, detected_at timestamp"
)


def alerts_df(spark, pairs):
    """(account, count) alerts in arrival order, window start 0, total 100, VELOCITY."""
    rows = [
        (0, i, T0 + timedelta(seconds=i), str(acc), datetime(1970, 1, 1), cnt, Decimal("100.00"), "VELOCITY", T0)
        for i, (acc, cnt) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_newest_first(spark):
    latest = latest_alerts(alerts_df(spark, [(1, 5), (2, 6)]))
    assert [r.account_id for r in recent_alerts(latest, None, 10).collect()] == ["2", "1"]


def test_account_filter_and_limit(spark):
    latest = latest_alerts(alerts_df(spark, [(1, 5), (2, 6), (1, 7), (1, 8)]))
    rows = recent_alerts(latest, "1", 2).collect()
    assert [r.tx_count for r in rows] == [8, 7] and [r.rank for r in rows] == [1, 2]


def test_capacity_cut_before_filter(spark):
    latest = latest_alerts(alerts_df(spark, [(i, i) for i in range(225)]))
    assert latest.count() == 200
    assert recent_alerts(latest, "0", 200).count() == 0
    assert recent_alerts(latest, "24", 50).count() == 0
    assert [r.account_id for r in recent_alerts(latest, "25", 50).collect()] == ["25"]
    assert [r.account_id for r in recent_alerts(latest).collect()] == [str(i) for i in range(224, 174, -1)]


@pytest.mark.parametrize("limit", [0, -1])
def test_non_positive_limit_returns_one_row(spark, limit):
    latest = latest_alerts(alerts_df(spark, [(1, 5), (2, 6)]))
    assert [r.account_id for r in recent_alerts(latest, None, limit).collect()] == ["2"]


def test_text_match_only(spark):
    latest = latest_alerts(alerts_df(spark, [(7, 5)]))
    assert recent_alerts(latest, "007").count() == 0
    assert recent_alerts(latest, "7").count() == 1


def brute_force_replay(alerts, requests, capacity=200):
    order = sorted(alerts, key=lambda a: (a["timestamp"], a["partition"], a["offset"]))
    out = []
    for q in requests:
        buf = [a for a in order if a["timestamp"] <= q["requested_at"]][-capacity:][::-1]
        want = q["account_id"]
        hits = [a for a in buf if want is None or (want != "" and a["account_id"] == want)]
        lim = 50 if q["lim"] is None else q["lim"]
        for rank, a in enumerate(hits[: max(1, min(lim, capacity))], start=1):
            out.append((q["request_id"], rank, a["partition"], a["offset"]))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_lookup_replay_matches_brute_force(spark, seed, monkeypatch):
    from tallyguard.operators import scan

    monkeypatch.setattr(scan, "CHUNK_ROWS", 10)  # many ranges, so the distributed scan is exercised
    rnd = random.Random(seed)
    alerts = []
    for i in range(700):
        ts = T0 + timedelta(seconds=rnd.randint(0, 3000))
        alerts.append(
            dict(partition=rnd.randint(0, 2), offset=i, timestamp=ts, account_id=rnd.choice(["1", "2", "3", " 1", "01"]),
                 window_start=datetime(1970, 1, 1), tx_count=5, total_amount=Decimal("1.00"), reason="VELOCITY", detected_at=ts)
        )
    requests = [
        dict(request_id=j, requested_at=T0 + timedelta(seconds=rnd.randint(-100, 3100)),
             account_id=rnd.choice([None, "1", "2", "", " 1", "9"]), lim=rnd.choice([None, 0, -3, 1, 10, 50, 250]))
        for j in range(60)
    ]
    a_df = spark.createDataFrame([tuple(a[c] for c in a) for a in alerts], SCHEMA)
    q_df = spark.createDataFrame([tuple(q.values()) for q in requests], ALERT_LOOKUPS)
    got = sorted((r.request_id, r.rank, r.partition, r.offset) for r in lookup_replay(a_df, q_df).collect())
    assert got == brute_force_replay(alerts, requests)
