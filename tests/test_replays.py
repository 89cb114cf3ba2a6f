"""Backlog replay of the transfer topic, rule sweeps and the late side output."""

import duckdb
from pyspark.sql import functions as F

from tallyguard import jobs
from tallyguard.plans import sweep
from tallyguard.plans.detection import detect_alerts
from tests.compare import rows_of
from tests.conftest import tables_dir

# Per-partition lateness clock over offsets, running stats in (offset, partition) order.
TOPIC_REPLAY_SQL = """
WITH v AS (
  SELECT partition, "offset", from_account_id, amount, epoch_us(event_time) AS us,
         epoch_us(event_time) // 60000000 * 60000000 AS ws
  FROM decoded WHERE from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (PARTITION BY partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM v
), k AS (SELECT * FROM c WHERE clock IS NULL OR clock < ws + 60000000),
r AS (
  SELECT CAST(from_account_id AS VARCHAR) AS account_id, make_timestamp(ws) AS window_start,
         count(*) OVER w AS tx_count, CAST(sum(coalesce(amount, 0)) OVER w AS DECIMAL(34,6)) AS total_amount,
         partition, "offset", make_timestamp(us) AS detected_at
  FROM k WINDOW w AS (PARTITION BY from_account_id, ws ORDER BY "offset", partition
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT account_id, window_start, tx_count, total_amount,
       CASE WHEN tx_count >= 5 THEN 'VELOCITY' ELSE 'AMOUNT' END, partition, "offset", detected_at
FROM r WHERE tx_count >= 5 OR total_amount >= 1000
"""


def test_backlog_replay_matches_sql_over_decoded_records(spark, scratch):
    for sf in ("sf0.01", "odd"):
        tables = tables_dir(sf)
        path = f"{scratch}/{sf}-decoded"
        jobs.decode_transfers(spark, tables).write.parquet(path)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        con.execute(f"CREATE VIEW decoded AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = rows_of(con.execute(TOPIC_REPLAY_SQL).fetchall())
        got = rows_of(jobs.backlog_replay_alerts(spark, tables).collect())
        assert got == want, sf


def test_rule_sweep_is_detection_per_valid_rule(spark):
    tables = tables_dir("sf0.001")
    events = jobs.transfer_events(spark, tables)
    sweep_rows = jobs.rule_sweep_alerts(spark, tables)
    summary = {r.rule_id: r for r in jobs.rule_sweep_summary(spark, tables).collect()}
    rule_sets = sweep.valid_rule_sets(jobs.detection_rules(spark, tables))
    assert set(summary) == {rule_id for rule_id, _ in rule_sets}
    for rule_id, rule in rule_sets:
        one = detect_alerts(events, rule).select("seq", "account_id", "window_start", "tx_count", "total_amount", "reason")
        mine = sweep_rows.where(F.col("rule_id") == rule_id).drop("rule_id")
        assert rows_of(mine.collect()) == rows_of(one.collect())
        assert summary[rule_id].alerts == one.count()


def test_late_and_kept_rows_cover_valid_rows_once(spark):
    tables = tables_dir("sf0.01")
    kept = jobs.drop_late(spark, tables).select("seq")
    late = jobs.late_transfers(spark, tables)
    valid = jobs.valid_transfers(spark, tables).select("seq")
    assert kept.unionByName(late.select("seq")).exceptAll(valid).count() == 0
    assert kept.count() + late.count() == valid.count()
    bad_clock = late.where(F.col("clock_time") < F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
    assert bad_clock.count() == 0
