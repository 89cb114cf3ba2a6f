"""Alert feed micro-batches: log lines once each, newest alerts kept for lookups."""

from pyspark.sql import functions as F

from tallyguard import jobs
from tallyguard.operators.lookups import latest_alerts
from tallyguard.sources.records import read_records
from tallyguard.streaming import feed
from tests.compare import rows_of
from tests.conftest import tables_dir


def test_feed_batches_match_batch_jobs(spark, scratch):
    tables = tables_dir("sf0.01")
    records = read_records(spark, f"{tables}/alert_records.parquet", distinct=False)
    job = feed.FeedJob(root=f"{scratch}/feed", capacity=200)
    cut = 150
    # The second batch repeats records of the first (copies delivered again).
    batches = [records.where(F.col("offset") < cut), records.where(F.col("offset") >= cut - 20)]
    for batch_id, batch in enumerate(batches):
        feed.process_batch(job, batch, batch_id)
    lines = feed.read_lines(spark, job)
    assert rows_of(lines.collect()) == rows_of(jobs.alert_log_lines(spark, tables).collect())
    newest = feed.newest_alerts(spark, job, 1)
    want = latest_alerts(jobs.decode_alerts(spark, tables)).drop("rank")
    assert rows_of(newest.select(*want.columns).collect()) == rows_of(want.collect())
