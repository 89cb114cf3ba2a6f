"""Rule settings and running detection once per rule set on the same history."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.time import micros
from tallyguard.operators.lateness import with_late_flag
from tallyguard.operators.rules import amount_rule, reason, to_alerts, velocity_rule
from tallyguard.operators.sizing import materialize
from tallyguard.operators.stats import GROUP, running_stats
from tallyguard.plans.detection import SharedScans, detect_alerts, shared_scans, windowed_transfers
from tallyguard.rules import DEFAULT_RULES, ISO_DURATION, SHORT_DURATION, UNIT_NANOS, Rules

DEFAULT_AMOUNT = Decimal(1000)
SUMMARY = "rule_id long, alerts long, velocity_alerts long, amount_alerts long, alerting_windows long, alerting_accounts long, late_rows long"
PRECISION = "rule_id long, alerting_windows long, confirmed_windows long, precision double, missed_default_windows long"


def _duration_nanos(text: Column) -> Column:
    """Spark form of :func:`tallyguard.rules.duration_nanos` (decimal nanoseconds or null)."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    iso = F.upper(s)

    def part(i):
        return F.coalesce(F.regexp_extract(iso, ISO_DURATION, i).try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))

    has_part = reduce(lambda a, b: a | b, [F.regexp_extract(iso, ISO_DURATION, i) != "" for i in range(2, 6)])
    iso_ok = iso.rlike(ISO_DURATION) & has_part & ~iso.endswith("T")
    times = lambda a, b: F.try_multiply(a, F.lit(b))  # an oversized window is null and spoils its own rule only
    seconds = F.try_add(times(F.try_add(times(F.try_add(times(part(2), 24), part(3)), 60), part(4)), 60), part(5))
    frac = F.rpad(F.regexp_extract(iso, ISO_DURATION, 6), 9, "0").try_cast("decimal(38,0)")
    sign = F.when(F.regexp_extract(iso, ISO_DURATION, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    iso_ns = F.try_multiply(sign, F.try_add(times(seconds, 10**9), F.coalesce(frac, F.lit(0).cast("decimal(38,0)"))))
    short = F.lower(s)
    unit = F.regexp_extract(short, SHORT_DURATION, 2)
    unit_ns = reduce(lambda acc, kv: acc.when(unit == kv[0], F.lit(kv[1])), UNIT_NANOS.items(), F)
    short_ns = F.try_multiply(F.regexp_extract(short, SHORT_DURATION, 1).try_cast("decimal(38,0)"), unit_ns.cast("decimal(38,0)"))
    return F.when(iso_ok, iso_ns).when(short.rlike(SHORT_DURATION), short_ns)


def parse_rule_settings(rules: DataFrame) -> DataFrame:
    """rule_id, window_ms, velocity_threshold, amount_threshold, valid.

    The window is trimmed and read case-insensitively as an ISO-8601
    duration or an integer with a unit (ns, us, ms, s, m, h, d).  A rule is
    valid when its window is a positive whole number of milliseconds and the
    velocity threshold is positive.  A missing amount threshold takes 1000.
    """
    nanos = _duration_nanos(F.col("window"))
    whole = F.pmod(nanos, F.lit(10**6)) == 0
    window_ms = F.when(whole, (nanos / F.lit(10**6)).try_cast("bigint"))
    valid = F.coalesce(window_ms > 0, F.lit(False)) & F.coalesce(F.col("velocity_threshold") > 0, F.lit(False))
    return rules.select(
        "rule_id",
        window_ms.alias("window_ms"),
        "velocity_threshold",
        F.coalesce(F.col("amount_threshold"), F.lit(DEFAULT_AMOUNT)).cast("decimal(24,6)").alias("amount_threshold"),
        valid.alias("valid"),
    )


def valid_rule_sets(rules: DataFrame) -> list[tuple[int, Rules]]:
    """The valid rule sets as parameters.  Rule settings are configuration, a handful of rows."""
    rows = parse_rule_settings(rules).where("valid").orderBy("rule_id").collect()
    return [
        (r.rule_id, Rules(window_ms=r.window_ms, velocity_threshold=r.velocity_threshold, amount_threshold=r.amount_threshold))
        for r in rows
    ]


def _by_window(rule_sets: list[tuple[int, Rules]]) -> dict[int, list[tuple[int, Rules]]]:
    groups: dict[int, list[tuple[int, Rules]]] = {}
    for rule_id, rule in rule_sets:
        groups.setdefault(rule.window_ms, []).append((rule_id, rule))
    return groups


def _window_pass(transfers: DataFrame, window_ms: int, detected_at: str | None, shared: SharedScans):
    """Lateness flags and running updates for one window size, shared by every rule set using it."""
    rules = Rules(window_ms=window_ms)
    extra = (detected_at,) if detected_at else ()
    rows = windowed_transfers(transfers, rules, ("seq",), extra=extra)
    flagged = with_late_flag(rows, rules, closed=shared.closed(rules))
    updates = running_stats(flagged.where(~F.col("_late")).drop("_late"), hot=shared.hot(rules))
    return flagged, updates


def _rule_alerts(updates: DataFrame, group: list[tuple[int, Rules]], detected_at: str | None) -> DataFrame:
    """Alerts of all rule sets in ``group`` in one pass: each update lists the rule sets it meets."""
    met = [
        F.when(velocity_rule(rule) | amount_rule(rule), F.struct(F.lit(rule_id).cast("long").alias("rule_id"), reason(rule).alias("reason")))
        for rule_id, rule in group
    ]
    tagged = updates.withColumn("_met", F.explode(F.array_compact(F.array(*met)))).select("*", "_met.*")
    return to_alerts(tagged, detected_at, keep=["rule_id", "seq"])


def rule_sweep_alerts(
    transfers: DataFrame, rules: DataFrame, detected_at: str | None = None, shared: SharedScans | None = None
) -> DataFrame:
    """Alerts of every valid rule set on the same transfers, tagged with rule_id.

    Rule sets with the same window size share one lateness pass and one
    running-total pass; only their thresholds differ.  ``shared`` must cover all
    their window sizes.
    """
    rule_sets = valid_rule_sets(rules)
    if not rule_sets:
        return _empty_sweep(transfers)
    shared = shared or shared_scans(transfers, [rule for _, rule in rule_sets])
    parts = []
    for window_ms, group in _by_window(rule_sets).items():
        _, updates = _window_pass(transfers, window_ms, detected_at, shared)
        parts.append(_rule_alerts(updates, group, detected_at))
    return reduce(DataFrame.unionByName, parts)


def _empty_sweep(transfers: DataFrame) -> DataFrame:
    alerts = detect_alerts(transfers.limit(0), Rules(), find_hot=False)
    return alerts.select(F.lit(0).cast("long").alias("rule_id"), *alerts.columns)


def rule_sweep_summary(transfers: DataFrame, rules: DataFrame) -> DataFrame:
    """Per valid rule set: alerts by reason, alerting windows and accounts, and late rows."""
    rule_sets = valid_rule_sets(rules)
    if not rule_sets:
        return transfers.sparkSession.createDataFrame([], SUMMARY)
    shared = shared_scans(transfers, [rule for _, rule in rule_sets])
    parts = []
    for window_ms, group in _by_window(rule_sets).items():
        flagged, updates = _window_pass(transfers, window_ms, None, shared)
        late = flagged.agg(F.count(F.when(F.col("_late"), 1)).cast("long").alias("late_rows"))
        base = late.select(F.explode(F.array(*(F.lit(rule_id).cast("long") for rule_id, _ in group))).alias("rule_id"), "late_rows")
        summary = _rule_alerts(updates, group, None).groupBy("rule_id").agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count(F.when(F.col("reason") == "VELOCITY", 1)).alias("velocity_alerts"),
            F.count(F.when(F.col("reason") == "AMOUNT", 1)).alias("amount_alerts"),
            F.count_distinct("account_id", "window_start").alias("alerting_windows"),
            F.count_distinct("account_id").alias("alerting_accounts"),
        )
        counts = ["alerts", "velocity_alerts", "amount_alerts", "alerting_windows", "alerting_accounts"]
        parts.append(
            base.join(summary, "rule_id", "left").select(
                "rule_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], "late_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def alert_precision_by_rule(transfers: DataFrame, rules: DataFrame) -> DataFrame:
    """Per valid rule set: its alerting windows, how many of them share time with one of the default rules, and which of those it misses.

    All windows lie on grids from the epoch.  So on the grid of the longer of both
    lengths, one side's window is a whole cell and the other's touches one or two;
    windows share time exactly if they share a cell.
    """
    rule_sets = valid_rule_sets(rules)
    if not rule_sets:
        return transfers.sparkSession.createDataFrame([], PRECISION)
    default_us = DEFAULT_RULES.window_us
    lengths = F.create_map(*(F.lit(v) for rule_id, rule in rule_sets for v in (rule_id, rule.window_us)))
    shared = shared_scans(transfers, [DEFAULT_RULES, *(rule for _, rule in rule_sets)])
    windows = lambda alerts, *keys: materialize(alerts.select(*keys, *GROUP).distinct())
    ours = windows(rule_sweep_alerts(transfers, rules, shared=shared), "rule_id")
    defaults = windows(detect_alerts(transfers, DEFAULT_RULES, shared=shared))
    ids = [F.lit(rule_id).cast("long") for rule_id, _ in rule_sets]
    theirs = defaults.withColumn("rule_id", F.explode(F.array(*ids)))

    def in_cells(df, length, name):
        cell, start = F.greatest(lengths[F.col("rule_id")], F.lit(default_us)), micros("window_start")
        first, last = (t - F.pmod(t, cell) for t in (start, start + length - 1))
        return df.select("rule_id", "account_id", F.col("window_start").alias(name), F.explode(F.array_distinct(F.array(first, last))).alias("cell"))

    met = in_cells(ours, lengths[F.col("rule_id")], "ours").join(in_cells(theirs, F.lit(default_us), "theirs"), ["rule_id", "account_id", "cell"])
    shared = met.groupBy("rule_id").agg(F.count_distinct("account_id", "ours").alias("confirmed"), F.count_distinct("account_id", "theirs").alias("found"))
    every = transfers.sparkSession.createDataFrame([(rule_id,) for rule_id, _ in rule_sets], "rule_id long")
    counted = every.join(ours.groupBy("rule_id").agg(F.count("*").alias("n")), "rule_id", "left").join(shared, "rule_id", "left").na.fill(0)
    return counted.select(
        "rule_id",
        F.col("n").alias("alerting_windows"),
        F.col("confirmed").alias("confirmed_windows"),
        F.when(F.col("n") > 0, F.col("confirmed") / F.col("n")).alias("precision"),
        (F.lit(defaults.count()) - F.col("found")).alias("missed_default_windows"),
    )
