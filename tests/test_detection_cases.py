"""Per-event detection on small hand-made transfer sequences, in batch and as micro-batches."""

import uuid

import pytest

from tallyguard.plans.detection import detect_alerts
from tallyguard.rules import Rules
from tallyguard.streaming import per_event
from tests.fixtures import alert_tuples, events_df

CASES = {
    # From the service's own tests and walk-through.
    "R1": ("7:10@0 7:10@10 7:10@20 7:10@30 7:10@40", ["7/0/5/50/VELOCITY"]),
    "R2": ("8:600@0 8:450@20", ["8/0/2/1050/AMOUNT"]),
    "R3": ("9:10@0 9:20@5 9:30@10", []),
    "R4": ("10:10@0 10:10@1 10:10@2 10:10@3 10:10@120 10:10@121 10:10@122 10:10@123", []),
    "R8": ("100:600@1783332000 100:450@1783332020", ["100/1783332000/2/1050/AMOUNT"]),
    # Edge cases.
    "E1": ("1:10@0 1:10@1 1:10@2 1:10@3 1:10@4 1:10@5", ["1/0/5/50/VELOCITY", "1/0/6/60/VELOCITY"]),
    "E2": ("1:999.99@0 1:0.01@1", ["1/0/2/1000/AMOUNT"]),
    "E3": ("1:250@0 1:250@1 1:250@2 1:250@3 1:250@4", ["1/0/4/1000/AMOUNT", "1/0/5/1250/VELOCITY"]),
    "E4": ("1:null@0 1:null@1 1:null@2 1:null@3 1:null@4", ["1/0/5/0/VELOCITY"]),
    "E5": ("1:1200@0 1:-500@1", ["1/0/1/1200/AMOUNT"]),
    "E6": ("1:600@59.999 1:600@60", []),
    "E7": ("1:1000@50 1:5@10", ["1/0/1/1000/AMOUNT", "1/0/2/1005/AMOUNT"]),
    "E8": ("1:600@10 2:1@60 1:600@20", []),
    "E9": ("1:600@10 null:5000@120 1:600@20", ["1/0/2/1200/AMOUNT"]),
    "E10": ("1:500@0 1:500@0", ["1/0/2/1000/AMOUNT"]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_batch_detection(spark, case):
    spec, want = CASES[case]
    assert alert_tuples(detect_alerts(events_df(spark, spec), Rules())) == want


@pytest.mark.parametrize("case", sorted(CASES))
def test_batch_detection_with_hot_groups_split(spark, case, monkeypatch):
    """Splitting every group into chunks of one row gives the same alerts."""
    from tallyguard.operators import scan

    monkeypatch.setattr(scan, "HOT_ROWS", 1)
    monkeypatch.setattr(scan, "CHUNK_ROWS", 1)
    monkeypatch.setattr(scan, "SAMPLE_FRACTION", 1.0)
    spec, want = CASES[case]
    assert alert_tuples(detect_alerts(events_df(spark, spec), Rules())) == want


@pytest.mark.parametrize("case", ["R1", "E1", "E3", "E7", "E8", "E9", "E10"])
def test_one_event_per_micro_batch(spark, scratch, case):
    spec, want = CASES[case]
    events = events_df(spark, spec)
    job = per_event.DetectionJob(root=f"{scratch}/{uuid.uuid4().hex}", detected_at="event_time")
    rows = events.orderBy("seq").collect()
    for batch_id, row in enumerate(rows):
        per_event.process_batch(job, spark.createDataFrame([row], events.schema), batch_id)
    schema = detect_alerts(events.limit(0), Rules(), find_hot=False).schema
    assert alert_tuples(per_event.read_alerts(spark, job, schema)) == want


def test_whole_sequence_in_one_micro_batch(spark, scratch):
    """Lateness inside one micro-batch: the row that closes a window arrives in the same batch."""
    events = events_df(spark, "1:600@10 2:1@60 1:600@20 1:600@30")
    job = per_event.DetectionJob(root=f"{scratch}/one", detected_at="event_time")
    per_event.process_batch(job, events, 0)
    schema = detect_alerts(events.limit(0), Rules(), find_hot=False).schema
    assert alert_tuples(per_event.read_alerts(spark, job, schema)) == []


def test_replayed_micro_batch_writes_the_same_alerts(spark, scratch):
    events = events_df(spark, CASES["E1"][0])
    job = per_event.DetectionJob(root=f"{scratch}/rerun", detected_at="event_time")
    per_event.process_batch(job, events, 0)
    per_event.process_batch(job, events, 0)
    schema = detect_alerts(events.limit(0), Rules(), find_hot=False).schema
    assert alert_tuples(per_event.read_alerts(spark, job, schema)) == CASES["E1"][1]


def test_other_settings(spark):
    events = events_df(spark, "1:100@0 1:100@30 1:100@90 1:100@100")
    rules = Rules.of(window="PT2M", velocity=3, amount=10_000)
    assert alert_tuples(detect_alerts(events, rules)) == ["1/0/3/300/VELOCITY", "1/0/4/400/VELOCITY"]


def test_grace_period_admits_late_rows(spark):
    spec = "1:600@10 2:1@70 1:600@20"
    assert alert_tuples(detect_alerts(events_df(spark, spec), Rules())) == []
    graced = Rules(grace_ms=30_000)
    assert alert_tuples(detect_alerts(events_df(spark, spec), graced)) == ["1/0/2/1200/AMOUNT"]
    assert alert_tuples(detect_alerts(events_df(spark, "1:600@10 2:1@95 1:600@20"), graced)) == []
