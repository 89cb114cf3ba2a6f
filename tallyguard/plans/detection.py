"""Transfers in, alerts out.

The chain is: validity filter, key by source account, tumbling window by
event time, late-event drop, running count and total in arrival order,
rules, reason, alert row.  Batch replays and the streaming job share it; a
streaming micro-batch passes the state it carries (clock and open windows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.time import micros
from tallyguard.operators import scan
from tallyguard.operators.lateness import drop_late, window_close
from tallyguard.operators.prepare import key_by_account, valid_transfers, with_window
from tallyguard.operators.rules import suspicious, to_alerts, with_reason
from tallyguard.operators.scan import hot_groups
from tallyguard.operators.sizing import materialize
from tallyguard.operators.stats import GROUP, running_stats, window_stats
from tallyguard.rules import DEFAULT_RULES, Rules
from tallyguard.sources.transfers import decode_transfers


def windowed_transfers(transfers: DataFrame, rules: Rules, order_cols, clock_by=(), extra=()) -> DataFrame:
    """Valid transfers keyed by account with their window, pruned to the columns detection reads."""
    cols = list(dict.fromkeys([*order_cols, *clock_by, "account_id", "event_time", "window_start", "amount", *extra]))
    return with_window(key_by_account(valid_transfers(transfers)), rules).select(*cols)


@dataclass(frozen=True)
class SharedScans:
    """What detection looks up before its main pass, for windows of several lengths at once.

    ``sample`` holds the transfers that show which windows are hot, or is None if no
    account is.  ``closes`` tells when the windows of each length closed, and
    ``counts`` how many rows it has of each.
    """

    sample: DataFrame | None
    closes: DataFrame
    counts: dict[int, int]

    def hot(self, rules: Rules) -> DataFrame | None:
        return None if self.sample is None else _hot_in_sample(with_window(self.sample, rules), GROUP)

    def closed(self, rules: Rules) -> tuple[DataFrame, int]:
        return self.closes.where(F.col("_length") == rules.window_us).drop("_length"), self.counts.get(rules.window_us, 0)


def _hot_in_sample(sample: DataFrame, group_cols) -> DataFrame | None:
    return hot_groups(sample, group_cols, hot_rows=scan.HOT_ROWS * scan.SAMPLE_FRACTION, fraction=1.0)


def shared_scans(transfers: DataFrame, rule_sets: list[Rules]) -> SharedScans:
    """Reads the transfer log twice, however many window lengths ``rule_sets`` have; they must be without grace period."""
    rows = key_by_account(valid_transfers(transfers))
    sample = materialize(rows.select("account_id", "event_time").sample(fraction=scan.SAMPLE_FRACTION, seed=7))
    lengths = F.array(*(F.lit(us).cast("long") for us in sorted({rules.window_us for rules in rule_sets})))
    repeated = rows.select("seq", "event_time", F.explode(lengths).alias("_length"))
    closes = materialize(window_close(repeated, DEFAULT_RULES, ("seq",), ("_length",), length=F.col("_length"))[0])
    counts = {r["_length"]: r["count"] for r in closes.groupBy("_length").count().collect()}
    return SharedScans(sample if _hot_in_sample(sample, ["account_id"]) else None, closes, counts)


def running_window_updates(
    transfers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order_cols=("seq",),
    clock_by=(),
    extra=(),
    find_hot: bool = True,
    stage_input: bool = False,
    shared: SharedScans | None = None,
) -> DataFrame:
    """Every kept transfer with its window's count and total right after it.

    The valid rows are read three times (hot-group sample, window close
    table, running totals).  ``stage_input`` writes them once to the
    checkpoint folder first, for inputs that are expensive to produce
    (decoded JSON); a plain parquet scan of the few columns is cheaper to
    repeat.  With ``shared``, the first two reads are done already.
    """
    rows = windowed_transfers(transfers, rules, order_cols, clock_by, extra)
    if stage_input:
        rows = materialize(rows)
    if shared:
        kept = drop_late(rows, rules, order_cols, clock_by, closed=shared.closed(rules))
        return running_stats(kept, order_cols, hot=shared.hot(rules))
    hot = hot_groups(rows, GROUP) if find_hot else None
    kept = drop_late(rows, rules, order_cols, clock_by)
    return running_stats(kept, order_cols, hot=hot)


def detect_alerts(
    transfers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order_cols=("seq",),
    clock_by=(),
    detected_at: str | None = None,
    keep=None,
    find_hot: bool = True,
    stage_input: bool = False,
    shared: SharedScans | None = None,
) -> DataFrame:
    """Per-event velocity and amount alerts per source account and tumbling window.

    ``transfers`` has from_account_id, amount, event_time and the arrival
    order columns (``seq`` for the transfer log; ``offset, partition`` for
    a topic, with ``clock_by=("partition",)``).  One alert per update that
    meets a rule; late events are dropped first.  ``detected_at`` names a
    column to stamp, else the processing time is used.
    """
    keep = list(keep or order_cols)
    extra = [c for c in [*keep, detected_at] if c and c not in ("account_id", "window_start")]
    updates = running_window_updates(transfers, rules, order_cols, clock_by, extra, find_hot, stage_input, shared)
    return to_alerts(with_reason(suspicious(updates, rules), rules), detected_at, keep=keep)


def backlog_replay_alerts(records: DataFrame, rules: Rules = DEFAULT_RULES, detected_at: str | None = None) -> DataFrame:
    """Alerts live detection would have raised on a backlog of the transfer topic.

    Records are decoded (bad ones dropped), each topic partition keeps its
    own lateness clock, and arrival order is (offset, partition).
    """
    transfers = decode_transfers(records, on_error="drop")
    alerts = detect_alerts(
        transfers,
        rules,
        order_cols=("offset", "partition"),
        clock_by=("partition",),
        detected_at=detected_at,
        keep=("partition", "offset"),
        stage_input=True,
    )
    return alerts.select(
        "account_id", "window_start", "tx_count", "total_amount", "reason", "partition", "offset", "detected_at"
    )


def closed_window_alerts(transfers: DataFrame, rules: Rules = DEFAULT_RULES, order_cols=("seq",)) -> DataFrame:
    """At most one alert per account window, from its final values, once the window has closed.

    A window is closed when the largest event time among valid transfers is
    at or after its end.  A window that alerted on some update but ends
    below both thresholds gives no row.
    """
    rows = windowed_transfers(transfers, rules, order_cols)
    kept = drop_late(rows, rules, order_cols)
    clock = rows.agg(F.max(micros("event_time"))).collect()[0][0]
    if clock is None:
        clock = -(2**62)
    final = window_stats(kept).where(micros("window_start") + F.lit(rules.window_us) <= F.lit(clock))
    return with_reason(suspicious(final, rules), rules).select(*GROUP, "tx_count", "total_amount", "reason")


def first_alert_per_window(alerts: DataFrame) -> DataFrame:
    """Per alerting account window: its first alert (smallest seq) and that event's time.

    ``alerts`` carries seq and event_time next to the alert fields.  The
    min-by aggregate is partial per task, so a hot account adds one row per
    task and window to the shuffle.
    """
    first = alerts.groupBy(*GROUP).agg(
        F.min_by(F.struct("seq", "tx_count", "total_amount", "reason", "event_time"), F.col("seq")).alias("f")
    )
    return first.select(*GROUP, "f.seq", "f.tx_count", "f.total_amount", "f.reason", "f.event_time")


def window_table(alerts: DataFrame) -> DataFrame:
    """Per alerted account window: latest alert state, alert count, first and last alert seq."""
    agg = alerts.groupBy(*GROUP).agg(
        F.max_by(F.struct("tx_count", "total_amount", "reason"), F.col("seq")).alias("last"),
        F.count(F.lit(1)).alias("alert_count"),
        F.min("seq").alias("first_alert_seq"),
        F.max("seq").alias("last_alert_seq"),
    )
    return agg.select(
        *GROUP, "last.tx_count", "last.total_amount", "last.reason", "alert_count", "first_alert_seq", "last_alert_seq"
    )
