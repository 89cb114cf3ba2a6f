"""Real streams, stopped and restarted in the middle of a window.  All records are made up."""

import json

import pytest

from tallyguard.schemas import ENVELOPE, TRANSFER_EVENTS
from tallyguard.streaming import coalesced, per_event, state
from tests.fixtures import at, parse_events


def arrive(spark, folder, rows, schema):
    """One more file in the folder that a stream reads."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def transfer(offset, account, amount, seconds):
    return ("k", json.dumps({"fromAccountId": account, "amount": amount}), at(seconds), 0, offset)


def test_restarted_stream_goes_on_with_its_open_windows(spark, scratch):
    source, job = f"{scratch}/topic", per_event.DetectionJob(
        root=f"{scratch}/job", order_cols=("offset", "partition"), clock_by=("partition",), clocks=(0,), keep=("partition", "offset"), detected_at="event_time", decode=True
    )

    def run(rows):
        arrive(spark, source, rows, ENVELOPE)
        query = per_event.start_detection(spark.readStream.schema(ENVELOPE).parquet(source), job, f"{scratch}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()

    alerts = lambda: sorted((r.offset, r.tx_count, int(r.total_amount)) for r in spark.read.parquet(f"{job.alerts_path}/batch=*").collect())
    first = [transfer(0, 1, 600, 10), transfer(1, 2, 1, 11)]
    run(first)
    assert alerts() == []
    # The second run gets a copy of a record that the first one read, and a record that is no transfer.
    run([transfer(2, 1, 600, 12), first[0], ("k", '{"fromAccountId":1,"occurredAt":1e25}', at(13), 0, 3)])
    assert alerts() == [(2, 2, 1200)]
    run([transfer(4, 1, 1, 14)])
    assert alerts() == [(2, 2, 1200), (4, 3, 1201)]
    ranges = spark.read.parquet(f"{state.batch_path(job.state_path, 2)}/offsets").collect()
    assert [tuple(r) for r in ranges] == [(0, 0, 4)]
    # Without the state of the last batch, the next one must not start from zero.
    lost = per_event.DetectionJob(**{**vars(job), "root": f"{scratch}/elsewhere"})
    with pytest.raises(FileNotFoundError, match="no state of batch 2"):
        per_event.process_batch(lost, spark.createDataFrame([transfer(5, 1, 1, 15)], ENVELOPE), 3)


def test_offset_ranges_stay_few(spark, scratch):
    rows = lambda offsets, partition=0: [("k", None, at(0), partition, o) for o in offsets]
    batches = [rows([5, 6, 9]) + rows([0], 1), rows([7, 8, 6]), rows([0, 1, 2_000_000, 1_999_999, 1]), rows([3, 4, 2])]
    new = []
    for number, batch in enumerate(batches):
        new.append(sorted((r.partition, r.offset) for r in state.unseen(spark.createDataFrame(batch, ENVELOPE), scratch, number).distinct().collect()))
    assert new == [[(0, 5), (0, 6), (0, 9), (1, 0)], [(0, 7), (0, 8)], [(0, 0), (0, 1), (0, 1_999_999), (0, 2_000_000)], [(0, 2), (0, 3), (0, 4)]]
    ranges = state.read_state(spark, scratch, 3, "offsets", state.RANGES).collect()
    assert sorted(tuple(r) for r in ranges) == [(0, 0, 9), (0, 1_999_999, 2_000_000), (1, 0, 0)]


def test_one_trigger_gives_one_alert_per_window(spark, scratch):
    source, out = f"{scratch}/log", f"{scratch}/alerts"

    def run(spec):
        arrive(spark, source, parse_events(spec), TRANSFER_EVENTS)
        alerts = coalesced.coalesced_alerts(spark.readStream.schema(TRANSFER_EVENTS).parquet(source))
        writer = alerts.writeStream.outputMode("update").foreachBatch(lambda df, number: state.write_batch(df, out, number))
        writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    found = lambda: sorted((r.account_id, r.tx_count, int(r.total_amount), r.reason) for r in spark.read.parquet(f"{out}/batch=*").collect())
    run("1:10@1 1:10@2 1:10@3 1:10@4 1:10@5 1:10@6 2:10@7")
    assert found() == [("1", 6, 60, "VELOCITY")]
    run("2:1500@8 2:1500@9 1:10@10")
    assert found() == [("1", 6, 60, "VELOCITY"), ("1", 7, 70, "VELOCITY"), ("2", 3, 3010, "AMOUNT")]
