"""Streams over topic records: late partitions, offsets in any order, copies, late transfers.  All records are made up."""

import json

from pyspark.sql import functions as F

from tallyguard.operators import lateness
from tallyguard.plans.detection import backlog_replay_alerts
from tallyguard.schemas import ENVELOPE
from tallyguard.streaming import feed, per_event, state
from tests.fixtures import at


def transfer(partition, offset, account, amount, seconds):
    return ("k", json.dumps({"fromAccountId": account, "amount": amount}), at(seconds), partition, offset)


def run_batches(spark, job, batches):
    for number, rows in enumerate(batches):
        per_event.process_batch(job, spark.createDataFrame(rows, ENVELOPE), number)


def topic_job(root, **settings):
    return per_event.DetectionJob(
        root=root, order_cols=("offset", "partition"), clock_by=("partition",), keep=("partition", "offset"), detected_at="event_time", decode=True, **settings
    )


def test_partition_that_starts_late_still_finds_its_windows(spark, scratch):
    first = [transfer(0, 0, 1, 600, 10), transfer(0, 1, 2, 1, 60)]
    second = [transfer(1, 2, 1, 600, 20)]
    batch = backlog_replay_alerts(spark.createDataFrame(first + second, ENVELOPE), detected_at="event_time").collect()
    assert [(r.account_id, r.tx_count, int(r.total_amount), r.reason) for r in batch] == [("1", 2, 1200, "AMOUNT")]
    for name, clocks in (("unknown", ()), ("known", (0, 1))):
        job = topic_job(f"{scratch}/{name}", clocks=clocks)
        run_batches(spark, job, [first, second])
        alerts = spark.read.parquet(f"{job.alerts_path}/batch=*").collect()
        assert [(r.account_id, r.tx_count, int(r.total_amount)) for r in alerts] == [("1", 2, 1200)]


def test_records_of_one_partition_stay_on_many_tasks(spark, scratch):
    records = spark.createDataFrame([transfer(0, i, 1, 1, i) for i in range(400)], ENVELOPE).repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a table whose size Spark does not know.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for number in range(2):
            new = state.unseen(records.withColumn("offset", F.col("offset") + 300 * number), scratch, number)
            counts = new.groupBy(F.spark_partition_id().alias("task")).count().collect()
            assert len(counts) == 4 and sum(r["count"] for r in counts) == 400 - 100 * number
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_state_expires_once_every_clock_has_passed(spark, scratch):
    job = topic_job(scratch, clocks=(0, 1))
    run_batches(spark, job, [[transfer(0, 0, 1, 5, 10), transfer(0, 1, 1, 5, 70), transfer(1, 0, 2, 5, 65)]])
    left = spark.read.parquet(f"{state.batch_path(job.state_path, 0)}/windows")
    assert left.where(F.col("window_start") < at(60)).count() == 0 and left.count() == 2


def test_window_table_has_one_current_row_per_window_after_every_batch(spark, scratch):
    job = topic_job(scratch, clocks=(0,), versions=2)
    batches = [
        [transfer(0, 0, 1, 5, 10), transfer(0, 1, 2, 7, 20)],
        [transfer(0, 2, 1, 6, 30)],
        [transfer(0, 3, 1, 1, 70)],
        [transfer(0, 4, 1, 2, 80)],
    ]
    first, second = at(0), at(60)
    want = [
        {("1", first, 1, 5, 0), ("2", first, 1, 7, 1)},
        {("1", first, 2, 11, 2), ("2", first, 1, 7, 1)},
        {("1", first, 2, 11, 2), ("2", first, 1, 7, 1), ("1", second, 1, 1, 3)},
        {("1", first, 2, 11, 2), ("2", first, 1, 7, 1), ("1", second, 2, 3, 4)},
    ]
    assert per_event.live_window_state(spark, job).count() == 0
    for number, (rows, table) in enumerate(zip(batches, want)):
        for _ in range(2):  # the second time as after a failure
            per_event.process_batch(job, spark.createDataFrame(rows, ENVELOPE), number)
            got = per_event.live_window_state(spark, job).collect()
            assert len(got) == len(table)
            assert {(r.account_id, r.window_start, r.tx_count, int(r.total_amount), r.last_seq) for r in got} == table


def test_late_transfers_are_written_beside_the_alerts(spark, scratch):
    job = topic_job(scratch)
    run_batches(spark, job, [[transfer(0, 0, 1, 5, 10), transfer(0, 1, 1, 5, 60), transfer(0, 2, 1, 5, 20)]])
    assert [r.offset for r in spark.read.parquet(f"{job.late_path}/batch=*").collect()] == [2]


def test_late_transfers_of_a_batch_are_found_once(spark, scratch, monkeypatch):
    first = [transfer(0, 0, 1, 600, 10), transfer(0, 1, None, 5, 500), transfer(0, 2, 1, None, 20), transfer(0, 2, 1, None, 20)]
    second = [transfer(0, 3, 1, 500, 30), transfer(1, 4, 2, 1000, 65), transfer(0, 5, 1, 1, 60), transfer(0, 6, 1, 5, 40)]
    want = backlog_replay_alerts(spark.createDataFrame(first + second, ENVELOPE), detected_at="event_time").drop("detected_at").collect()
    flagged, held = [], []
    flag, write = per_event.with_late_flag, state.write_batch
    monkeypatch.setattr(per_event, "with_late_flag", lambda *a, **k: flagged.append(flag(*a, **k)) or flagged[-1])

    def noted(df, root, batch_id, **options):
        if root.endswith(("late", "alerts")):
            held.append(flagged[-1].storageLevel.useMemory)
        write(df, root, batch_id, **options)

    monkeypatch.setattr(state, "write_batch", noted)
    for most in (lateness.SINGLE_TASK_ROWS, 0):
        monkeypatch.setattr(lateness, "SINGLE_TASK_ROWS", most)
        job = topic_job(f"{scratch}/{most}", clocks=(0, 1))
        run_batches(spark, job, [first, second])
        got = spark.read.parquet(f"{job.alerts_path}/batch=*").select(*want[0].__fields__).collect()
        assert sorted(got) == sorted(want) and len(got) == 2
        assert [r.offset for r in spark.read.parquet(f"{job.late_path}/batch=*").collect()] == [6]
    assert held and all(held)


def test_old_and_new_window_totals_are_summed_together_and_outlast_an_empty_batch(spark, scratch, monkeypatch):
    plans, write = [], state.write_batch

    def noted(df, root, batch_id, **options):
        if root.endswith("closed_windows"):
            plans.append(df._jdf.queryExecution().analyzed().toString())
        write(df, root, batch_id, **options)

    monkeypatch.setattr(state, "write_batch", noted)
    job = topic_job(scratch, clocks=(0,))
    run_batches(spark, job, [[transfer(0, 0, 1, 5, 10), transfer(0, 1, 1, None, 70)], [], [transfer(0, 2, 1, 7, 80), transfer(0, 3, 1, 9, 20)]])
    table = {(r.window_start, r.tx_count, int(r.total_amount), r.last_seq) for r in per_event.live_window_state(spark, job).collect()}
    assert table == {(at(0), 1, 5, 0), (at(60), 2, 7, 2)}
    assert [plan.count("Aggregate [account_id#") for plan in plans] == [1, 1, 1]


def test_feed_keeps_every_line_when_offsets_arrive_in_reverse(spark, scratch):
    alert = json.dumps({"accountId": "7", "windowStart": "2026-03-02T00:00:00Z", "txCount": 5, "totalAmount": 9.5, "reason": "VELOCITY", "detectedAt": 1772409600.5})
    rows = [("7", alert, at(i), 0, i) for i in range(9)]
    job = feed.FeedJob(root=scratch)
    for number, part in enumerate([rows[6:], rows[3:7], rows[:4] + rows[:1]]):
        feed.process_batch(job, spark.createDataFrame(part, ENVELOPE), number)
    feed.process_batch(job, spark.createDataFrame(rows[:4], ENVELOPE), 2)  # the last batch again, as after a failure
    assert sorted(r.offset for r in feed.read_lines(spark, job).collect()) == list(range(9))
