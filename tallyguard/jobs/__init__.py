"""Table jobs: each reads the named parquet tables from a folder and runs one operator.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding
``transfer_records``, ``transfer_events``, ``alert_records``,
``detection_rules`` and ``alert_lookups`` as parquet, and returns a
DataFrame.  Jobs use the production defaults (1-minute windows, velocity 5,
amount 1000); where an alert needs a deterministic detection time, the
event time of the raising transfer is used.
"""

from __future__ import annotations

import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import lateness, lookups, prepare, reports, stats
from tallyguard.operators.rules import suspicious, to_alerts, with_reason
from tallyguard.operators.scan import hot_groups
from tallyguard.operators.sizing import checkpoint_root, materialize
from tallyguard.plans import detection, ledger, reconcile, restate, reviews, sweep, tables as table_writes, trails
from tallyguard.rules import DEFAULT_RULES, Rules
from tallyguard.schemas import ALERT_LOOKUPS, DETECTION_RULES
from tallyguard.sources import alerts as alert_codec
from tallyguard.sources import records as topic
from tallyguard.sources import transfers as transfer_codec

GRACE_RULES = Rules(grace_ms=5 * 60_000)
RECENT_ACCOUNT = "1900000001"


def table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def transfer_events(spark: SparkSession, tables: str) -> DataFrame:
    return transfer_codec.read_transfer_events(spark, table(tables, "transfer_events"))


def transfer_records(spark: SparkSession, tables: str, distinct: bool = False) -> DataFrame:
    """Envelope rows of the transfer topic; copies are kept for decoders, which remove them."""
    return topic.read_records(spark, table(tables, "transfer_records"), distinct=distinct)


def alert_records(spark: SparkSession, tables: str) -> DataFrame:
    return topic.read_records(spark, table(tables, "alert_records"), distinct=False)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's written tables, under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tallyguard/{name}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table and read from there."""
    path = output_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# --- ingest ------------------------------------------------------------------

def read_records(spark: SparkSession, tables: str) -> DataFrame:
    """The transfer topic backlog as envelope rows, one per (partition, offset)."""
    return transfer_records(spark, tables, distinct=True)


def decode_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Typed transfers of every good record of the transfer topic."""
    return transfer_codec.decode_transfers(transfer_records(spark, tables), on_error="reject").transfers


def decode_transfers_reject(spark: SparkSession, tables: str) -> DataFrame:
    """The transfer records that fail decoding, raw, written to a reject table and read back."""
    return stored(spark, transfer_codec.decode_transfers(transfer_records(spark, tables), on_error="reject").rejects, "transfer_rejects")


def event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded transfers with a source account, with the window their record time falls in."""
    decoded = prepare.valid_transfers(decode_transfers(spark, tables))
    return prepare.with_window(decoded, DEFAULT_RULES).select(
        "partition", "offset", "event_time", "occurred_at", "window_start"
    )


# --- transfer log operators ---------------------------------------------------

def valid_transfers(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.valid_transfers(transfer_events(spark, tables))


def key_by_account(spark: SparkSession, tables: str) -> DataFrame:
    keyed = prepare.key_by_account(valid_transfers(spark, tables))
    return keyed.select("seq", "account_id", "event_time", "amount")


def tumbling_window(spark: SparkSession, tables: str) -> DataFrame:
    windowed = prepare.with_window(transfer_events(spark, tables), DEFAULT_RULES, end=True)
    return windowed.select("seq", "event_time", "window_start", "window_end")


def _windowed(spark: SparkSession, tables: str, extra=()) -> DataFrame:
    return detection.windowed_transfers(transfer_events(spark, tables), DEFAULT_RULES, ("seq",), extra=extra)


def window_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.window_stats(_windowed(spark, tables))


def _running(spark: SparkSession, tables: str) -> DataFrame:
    """Running updates of all transfers (no lateness rule), hot account windows split."""
    rows = _windowed(spark, tables, extra=("event_time",))
    return stats.running_stats(rows, hot=hot_groups(rows, stats.GROUP))


def running_stats(spark: SparkSession, tables: str) -> DataFrame:
    return _running(spark, tables).select("seq", *stats.GROUP, "tx_count", "total_amount")


def drop_late(spark: SparkSession, tables: str) -> DataFrame:
    kept = lateness.drop_late(_windowed(spark, tables), DEFAULT_RULES)
    return kept.select("seq", "account_id", "event_time", "window_start")


def late_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Transfers dropped as late with the clock that closed their window, written to a side table and read back."""
    late = lateness.late_transfers(_windowed(spark, tables), DEFAULT_RULES)
    return stored(spark, late.select("seq", "account_id", "event_time", "window_start", "clock_time"), "late_transfers")


def _updates(spark: SparkSession, tables: str) -> DataFrame:
    return detection.running_window_updates(transfer_events(spark, tables), DEFAULT_RULES, extra=("event_time",))


def suspicious_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Running updates (no lateness rule) that meet a rule."""
    return suspicious(_running(spark, tables), DEFAULT_RULES).select("seq", *stats.GROUP, "tx_count", "total_amount")


def alert_reason(spark: SparkSession, tables: str) -> DataFrame:
    updates = with_reason(suspicious(_running(spark, tables), DEFAULT_RULES), DEFAULT_RULES)
    return updates.select("seq", *stats.GROUP, "tx_count", "total_amount", "reason")


def alert_rows(spark: SparkSession, tables: str) -> DataFrame:
    updates = with_reason(suspicious(_running(spark, tables), DEFAULT_RULES), DEFAULT_RULES)
    return to_alerts(updates, detected_at="event_time")


def detect_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.detect_alerts(transfer_events(spark, tables), DEFAULT_RULES, detected_at="event_time")


def grace_period_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.detect_alerts(transfer_events(spark, tables), GRACE_RULES, detected_at="event_time")


def closed_window_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.closed_window_alerts(transfer_events(spark, tables), DEFAULT_RULES)


def first_alert_per_window(spark: SparkSession, tables: str) -> DataFrame:
    alerts = detection.detect_alerts(
        transfer_events(spark, tables), DEFAULT_RULES, detected_at="event_time", keep=("seq", "event_time")
    )
    return detection.first_alert_per_window(alerts)


def backlog_replay_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.backlog_replay_alerts(transfer_records(spark, tables), DEFAULT_RULES, detected_at="event_time")


# --- alert topic ---------------------------------------------------------------

def encode_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Keyed JSON records of the alert rows (running updates that meet a rule, stamped with event time)."""
    return alert_codec.encode_alerts(alert_rows(spark, tables))


def decode_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return alert_codec.decode_alerts(alert_records(spark, tables)).transfers


def decode_alerts_reject(spark: SparkSession, tables: str) -> DataFrame:
    """The alert records that do not decode, raw, written to a reject table and read back."""
    return stored(spark, alert_codec.decode_alerts(alert_records(spark, tables)).rejects, "alert_rejects")


def alert_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One log line per alert, written to a text log as well."""
    lines = materialize(alert_codec.alert_log_lines(decode_alerts(spark, tables)))
    lines.select("line").write.text(output_folder(spark, "alert_log"))
    return lines


def latest_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.latest_alerts(decode_alerts(spark, tables))


def recent_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.recent_alerts(latest_alerts(spark, tables), RECENT_ACCOUNT, 50)


def alert_lookup_replay(spark: SparkSession, tables: str) -> DataFrame:
    requests = spark.read.schema(ALERT_LOOKUPS).parquet(table(tables, "alert_lookups"))
    return lookups.lookup_replay(decode_alerts(spark, tables), requests)


def lookup_retention_needed(spark: SparkSession, tables: str) -> DataFrame:
    requests = spark.read.schema(ALERT_LOOKUPS).parquet(table(tables, "alert_lookups"))
    return lookups.retention_needed(materialize(decode_alerts(spark, tables)), requests)


def account_alert_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.account_alert_summary(decode_alerts(spark, tables))


def alert_volume_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return reports.alert_volume_hourly(decode_alerts(spark, tables))


def alert_delivery_delay(spark: SparkSession, tables: str) -> DataFrame:
    return reports.alert_delivery_delay(decode_alerts(spark, tables))


def reconcile_alert_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Per account window: replayed alerts found on the alert topic or missing there, and alerts no replay explains."""
    return reconcile.reconcile_alerts(backlog_replay_alerts(spark, tables), decode_alerts(spark, tables))


# --- reviews of detection --------------------------------------------------------

def alert_evidence(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.alert_evidence(transfer_events(spark, tables))


def alert_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.alert_incidents(transfer_events(spark, tables))


def alert_rarity(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.alert_rarity(transfer_events(spark, tables))


def flagged_money_trail(spark: SparkSession, tables: str) -> DataFrame:
    return trails.flagged_money_trail(transfer_events(spark, tables))


def retry_only_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.retry_only_alerts(transfer_events(spark, tables))


def missed_boundary_bursts(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.missed_boundary_bursts(transfer_events(spark, tables))


def late_rate_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """How many topic records each partition drops as late, hour by hour."""
    decoded = transfer_codec.decode_transfers(transfer_records(spark, tables), on_error="drop")
    rows = detection.windowed_transfers(decoded, DEFAULT_RULES, ("offset",), ("partition",))
    return reports.late_rate_by_partition(materialize(rows))


# --- rule settings -------------------------------------------------------------

def detection_rules(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(DETECTION_RULES).parquet(table(tables, "detection_rules"))


def parse_rule_settings(spark: SparkSession, tables: str) -> DataFrame:
    return sweep.parse_rule_settings(detection_rules(spark, tables))


def rule_sweep_alerts(spark: SparkSession, tables: str) -> DataFrame:
    alerts = sweep.rule_sweep_alerts(transfer_events(spark, tables), detection_rules(spark, tables))
    return alerts.select("rule_id", "seq", "account_id", "window_start", "tx_count", "total_amount", "reason")


def rule_sweep_summary(spark: SparkSession, tables: str) -> DataFrame:
    return sweep.rule_sweep_summary(transfer_events(spark, tables), detection_rules(spark, tables))


def alert_precision_by_rule(spark: SparkSession, tables: str) -> DataFrame:
    return sweep.alert_precision_by_rule(transfer_events(spark, tables), detection_rules(spark, tables))


# --- writing jobs ----------------------------------------------------------------

def ingest_transfer_backlog(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Land the transfer backlog as a date-partitioned typed table (rejects beside it) and read it back."""
    out = out or output_folder(spark, "landed_transfers")
    table_writes.ingest_transfer_backlog(spark, transfer_records(spark, tables), f"{out}/transfers", f"{out}/rejects")
    return table_writes.read_landed(spark, f"{out}/transfers")


def publish_alerts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish the encoded alerts to an alert folder, each once, and read them back."""
    out = out or output_folder(spark, "published_alerts")
    table_writes.publish_alert_records(spark, encode_alerts(spark, tables), out)
    return spark.read.parquet(out).select("seq", "key", "value")


def alert_table_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge the detected alerts into the alert window table and read it back."""
    out = out or output_folder(spark, "alert_windows")
    table_writes.upsert_alert_windows(spark, detect_alerts(spark, tables), out)
    return table_writes.read_alert_windows(spark, out)


def payment_ledger(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Bring the transfer topic into the payment ledger and read it back."""
    out = out or output_folder(spark, "payment_ledger")
    ledger.load_payments(spark, transfer_records(spark, tables), out)
    return ledger.read_ledger(spark, out)


def restate_late_windows(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Correct the stored account windows for late transfers; the windows concerned, before and after."""
    out = out or output_folder(spark, "account_windows")
    return restate.restate_late_windows(spark, transfer_events(spark, tables), out)


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns over views named like the tables, if there is one.

    A file whose first line is ``-- uses: other, another`` reads these queries as
    tables; they are placed in front of it as common table expressions.
    """
    path = resources.files(__name__) / f"{name}.sql"
    if not path.is_file():
        return None
    text = path.read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        used = [n.strip() for n in first.removeprefix("-- uses:").split(",")]
        tables = ", ".join(f"{n} AS (\n{reference_sql(n)}\n)" for n in used)
        return f"WITH {tables}\nSELECT * FROM (\n{text}\n)"
    return text


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "DataFrame", "SparkSession"}]
