"""Distributed scans agree with their single-task forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyguard.operators import lateness, scan, sizing
from tallyguard.plans import detection, sweep
from tallyguard.plans.detection import detect_alerts, windowed_transfers
from tallyguard.rules import Rules
from tallyguard.schemas import DETECTION_RULES
from tests.fixtures import alert_tuples, events_df


def test_global_scan_matches_window(spark, monkeypatch):
    monkeypatch.setattr(scan, "CHUNK_ROWS", 7)
    rnd = random.Random(3)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.randint(0, 1), rnd.randint(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, g int, v long")
    for how, fn in (("sum", F.sum), ("max", F.max), ("min", F.min)):
        for inclusive in (True, False):
            got = scan.global_scan(df, ["k"], F.col("v"), "out", how=how, inclusive=inclusive, clock_by=["g"])
            frame = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
            want = df.withColumn("out", fn("v").over(frame))
            if how == "sum" and not inclusive:
                want = want.withColumn("out", F.coalesce("out", F.lit(0)))
            a = sorted(tuple(r) for r in got.select("k", "g", "out").collect())
            b = sorted(tuple(r) for r in want.select("k", "g", "out").collect())
            assert a == b, (how, inclusive)


def test_ranges_by_time_stay_even_with_a_burst_and_a_stray_time(spark):
    df = spark.range(20_000).select(F.when(F.col("id") == 0, 10**15).when(F.col("id") < 15_000, 5).otherwise(F.col("id")).alias("t"), "id")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        ranged = scan.in_ranges(df, ["t", "id"])
    finally:
        spark.conf.unset(setting)
    assert max(r["count"] for r in ranged.groupBy("_chunk").count().collect()) < 5_000
    got = scan.global_scan(ranged, ["t", "id"], F.lit(1), "n", chunk=F.col("_chunk"))
    want = df.withColumn("n", F.row_number().over(Window.orderBy("t", "id")))
    assert got.join(want, ["t", "id", "n"]).count() == 20_000


def test_chunked_close_table_gives_same_alerts(spark, monkeypatch):
    spec = "1:600@10 2:1@60 1:600@20 3:10@61 3:10@62 3:10@63 3:10@64 3:10@65 1:5@30 4:1000@200 3:1@70"
    events = events_df(spark, spec)
    want = alert_tuples(detect_alerts(events, Rules()))
    monkeypatch.setattr(lateness, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(scan, "CHUNK_ROWS", 1)
    assert alert_tuples(detect_alerts(events, Rules())) == want
    # 3:1@70 arrives after 4:1000@200 has closed the window [60, 120).
    assert want == ["3/60/5/50/VELOCITY", "4/180/1/1000/AMOUNT"]


def test_close_table_scans_its_rows_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(lateness, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    rows = windowed_transfers(events_df(spark, "1:1@10 1:1@70 2:1@30 null:1@500 1:1@130"), Rules(), ("seq",))
    for grace, want in ((0, [(0, 2), (60, 5), (120, None)]), (20, [(0, 5), (60, None), (120, None)])):
        close, _ = lateness.window_close(rows, Rules(grace_ms=1000 * grace), ("seq",))
        assert sorted((r["_ws"] // 10**6, r["_close"]) for r in close.collect()) == want
    assert [plan.count("Scan") for plan in plans] == [1, 1]


def test_rule_sets_of_any_window_length_share_the_search_for_closed_and_hot_windows(spark, monkeypatch):
    monkeypatch.setattr(scan, "HOT_ROWS", 12)
    monkeypatch.setattr(scan, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(scan, "CHUNK_ROWS", 5)
    rnd = random.Random(8)
    account = lambda: rnd.choice(["1", "1", "1", "2", "3", "null"])
    spec = " ".join(f"{account()}:{rnd.choice(['null', '-5', '90', '300'])}@{max(0, 4 * i - rnd.choice([0, 0, 0, 40, 200]))}" for i in range(150))
    events = events_df(spark, spec)
    settings = [(1, "a", "1m", 5, None), (2, "b", "7s", 2, None), (3, "c", "PT10M", 9, None), (4, "d", "1m", 3, None)]
    rules = spark.createDataFrame(settings, DETECTION_RULES)
    want = {rule_id: alert_tuples(detect_alerts(events, rule)) for rule_id, rule in sweep.valid_rule_sets(rules)}
    assert all(want.values())
    searches, search = [], lateness.window_close
    for module in (lateness, detection):
        monkeypatch.setattr(module, "window_close", lambda *a, **k: searches.append(1) or search(*a, **k), raising=False)
    alerts = sweep.rule_sweep_alerts(events, rules).persist()
    assert {rule_id: alert_tuples(alerts.where(F.col("rule_id") == rule_id)) for rule_id in want} == want
    assert len(searches) == 1


def test_clock_of_late_transfers_in_one_scan_or_in_chunks(spark, monkeypatch):
    rnd = random.Random(5)
    spec = " ".join(f"{rnd.randint(1, 3)}:1@{max(0, 20 * i - rnd.choice([0, 0, 10, 300]))}" for i in range(150))
    rows = windowed_transfers(events_df(spark, spec), Rules(), ("seq",))
    arrived = sorted((r.seq, r.event_time, r.window_start) for r in rows.collect())
    clocks = {seq: max((t for s, t, _ in arrived if s < seq), default=None) for seq, _, _ in arrived}
    want = {seq: clocks[seq] for seq, _, start in arrived if clocks[seq] and (clocks[seq] - start).total_seconds() >= 60}
    for most in (lateness.SINGLE_TASK_ROWS, 0):
        monkeypatch.setattr(lateness, "SINGLE_TASK_ROWS", most)
        assert {r.seq: r.clock_time for r in lateness.late_transfers(rows).collect()} == want
    assert len(want) > 10


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    texts = spark.createDataFrame([("abc",), ("de",), (None,)], "text string")
    for most, sent in ((5, True), (4, False)):
        monkeypatch.setattr(sizing, "BROADCAST_MAX_CHARS", most)
        assert (sizing.bounded_broadcast(texts, chars=F.length("text")) is not texts) == sent
