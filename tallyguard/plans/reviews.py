"""Looking back at detection: what alerted for a poor reason, what should have, and what stands behind an alert.

All reviews judge the transfers that detection counted, so late ones are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.time import floor_to, micros, window_start
from tallyguard.operators.lateness import drop_late
from tallyguard.operators.rules import meets_rule, with_reason
from tallyguard.operators.scan import hot_groups, running_sums, zero
from tallyguard.operators.sizing import bounded_broadcast, materialize
from tallyguard.operators.stats import GROUP, running_stats
from tallyguard.plans.detection import windowed_transfers
from tallyguard.rules import DEFAULT_RULES, Rules

# Length of the stretches of time into which the transfers of an account are cut to scan for bursts.
BURST_CHUNK_US = 10 * 60_000_000
# Rows that one task sorts at most, about, when windows are compared with earlier ones.
STRETCH_ROWS = 500_000


def amount():
    return F.coalesce(F.col("amount"), zero())


def counted_transfers(transfers: DataFrame, rules: Rules, extra=()) -> tuple[DataFrame, DataFrame | None]:
    """The transfers that detection counts, with their account and window, and the windows too large for one task."""
    rows = windowed_transfers(transfers, rules, ("seq",), extra=extra)
    return drop_late(rows, rules), hot_groups(rows, GROUP)


def window_outcomes(counted: DataFrame, rules: Rules = DEFAULT_RULES, hot: DataFrame | None = None) -> DataFrame:
    """Per account window: ``tx_count`` and ``total_amount`` in the end, and ``alerts``, the updates that met a rule."""
    updates = running_stats(counted, hot=hot)
    return updates.groupBy(*GROUP).agg(
        F.count("*").alias("tx_count"),
        F.sum(amount()).cast("decimal(34,6)").alias("total_amount"),
        F.count(F.when(meets_rule(rules), 1)).alias("alerts"),
    )


def alerting_windows(counted: DataFrame, rules: Rules = DEFAULT_RULES, hot: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`window_outcomes` with an alert, written once."""
    return materialize(window_outcomes(counted, rules, hot).where("alerts > 0"))


def alert_evidence(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every transfer counted in an alerting account window, with the window's values after it and whether it raised an alert.

    The alerting windows are found first, so wide rows are shuffled for them only.
    """
    stored = ("transaction_id", "to_account_id", "status")
    counted, hot = counted_transfers(transfers, rules, stored)
    alerting = alerting_windows(counted, rules, hot).select(*GROUP)
    behind = counted.join(bounded_broadcast(alerting), GROUP, "left_semi")
    return running_stats(behind, hot=hot).select(
        "seq", *GROUP, "transaction_id", "to_account_id", "amount", "status", "event_time", "tx_count", "total_amount", meets_rule(rules).alias("alerted")
    )


def retry_only_alerts(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account windows that alert only because transfers were delivered more than once.

    A retry repeats the transaction id, account and event time of an earlier
    transfer.  Each update is judged with and without the retries up to it: final
    totals would not do, since a reversal can hide an alert.  Transfers without a
    transaction id are no retries; each stands alone, so they form no large group.
    """
    counted, hot = counted_transfers(transfers, rules, ("transaction_id",))
    same = Window.partitionBy("account_id", "event_time", "transaction_id", F.when(F.col("transaction_id").isNull(), F.col("seq")))
    marked = counted.withColumn("first_seq", F.min("seq").over(same)).withColumn("retry", F.col("seq") > F.col("first_seq"))
    once = lambda value, other: F.when(F.col("retry"), other).otherwise(value)
    sums = {"tx_count": F.lit(1), "total_amount": amount(), "net_tx_count": once(F.lit(1), F.lit(0)), "net_total_amount": once(amount(), zero())}
    updates = running_sums(marked, GROUP, ["seq"], sums, hot)
    total = lambda value, name: F.sum(value).cast("decimal(34,6)").alias(name)
    windows = updates.groupBy(*GROUP).agg(
        F.count("*").alias("tx_count"),
        total(amount(), "total_amount"),
        F.count_if("retry").alias("retries"),
        F.count_if(~F.col("retry")).alias("net_tx_count"),
        total(once(amount(), zero()), "net_total_amount"),
        F.max(meets_rule(rules)).alias("alerts"),
        F.max(meets_rule(rules, "net_tx_count", "net_total_amount")).alias("net_alerts"),
    )
    return windows.where("alerts and not net_alerts").drop("alerts", "net_alerts")


def bursts(counted: DataFrame, length_us: int, chunk_us: int = BURST_CHUNK_US) -> DataFrame:
    """For every transfer the number, sum and earliest time of its account's transfers in the ``length_us`` up to it.

    Each transfer adds itself at its time and takes itself away ``length_us``
    later, so one running sum gives what lies in between.  An account is cut into
    stretches of ``chunk_us`` (at least ``length_us``) that are scanned apart; a
    transfer still counted when the next stretch begins goes there as well.
    """
    time = F.col("_us")
    rows = counted.select("seq", "account_id", "event_time", micros("event_time").alias("_us"), amount().alias("amount"))
    stretches = F.array_distinct(F.array(floor_to(time, chunk_us), floor_to(time + length_us - 1, chunk_us)))
    rows = rows.withColumn("_chunk", F.explode(stretches)).repartition("account_id", "_chunk")
    moves = rows.withColumn("_gone", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("_at", F.when(F.col("_gone"), time + length_us).otherwise(time))
    # Of equal times the leaving transfers come first: a burst excludes its lower end and includes all at its upper end.
    scan = Window.partitionBy("account_id", "_chunk").orderBy("_at", F.desc("_gone"))
    signed = lambda value: F.when(F.col("_gone"), -value).otherwise(value)
    next_gone = F.expr("lead(if(_gone, _at, null)) IGNORE NULLS OVER (PARTITION BY account_id, _chunk ORDER BY _at, _gone DESC)")
    scanned = moves.select(
        "*", F.sum(signed(F.lit(1))).over(scan).alias("tx_count"), F.sum(signed(F.col("amount"))).over(scan).cast("decimal(34,6)").alias("total_amount"), next_gone.alias("_next")
    )
    own = ~F.col("_gone") & (floor_to(time, chunk_us) == F.col("_chunk"))
    return scanned.where(own).select("seq", "account_id", "event_time", F.timestamp_micros(F.col("_next") - length_us).alias("burst_start"), "tx_count", "total_amount")


def missed_boundary_bursts(transfers: DataFrame, rules: Rules = DEFAULT_RULES, chunk_us: int = BURST_CHUNK_US) -> DataFrame:
    """Bursts as long as a window that meet a rule while none of the windows they touch alerts.

    A burst is no longer than a window, so it touches the window of its last
    transfer and at most the one before, that of its first.
    """
    counted, hot = counted_transfers(transfers, rules)
    alerting = bounded_broadcast(alerting_windows(counted, rules, hot).select(*GROUP))
    found = bursts(counted, rules.window_us, max(chunk_us, rules.window_us)).where(meets_rule(rules))
    for time in ("event_time", "burst_start"):
        found = found.withColumn("window_start", window_start(time, rules.window_us)).join(alerting, GROUP, "left_anti")
    return with_reason(found, rules).select("seq", "account_id", "event_time", "burst_start", "tx_count", "total_amount", "reason")


def alert_incidents(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unbroken runs of an account's alerting windows, each starting when the one before ends.

    An account has at most one alerting window per window length, so ordering
    them within the account stays small however many transfers it has.
    """
    counted, hot = counted_transfers(transfers, rules)
    windows = alerting_windows(counted, rules, hot)
    start, by_time = micros("window_start"), Window.partitionBy("account_id").orderBy("window_start")
    # In a run, the start less the windows before it stays the same.
    run = start - F.row_number().over(by_time).cast("long") * F.lit(rules.window_us)
    return windows.withColumn("run", run).groupBy("account_id", "run").agg(
        F.min("window_start").alias("incident_start"),
        F.timestamp_micros(F.max(start) + F.lit(rules.window_us)).alias("incident_end"),
        F.count("*").alias("alerting_windows"),
        F.sum("alerts").alias("alerts"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_amount").cast("decimal(34,6)").alias("total_amount"),
    ).drop("run")


def alert_rarity(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every alerting window, how many earlier windows of its account were as busy or as large.

    Comparing all windows of an account with each other would grow with the
    square of their number.  Instead they are numbered in time and halved again and
    again: each earlier window lies in the left half of exactly one stretch in
    whose right half the alerting window lies, and there one sorted pass counts.
    A window is in one stretch per halving, so the stretches, not the accounts, are
    dealt out, to as many tasks as their rows need.
    """
    counted, hot = counted_transfers(transfers, rules)
    windows = materialize(window_outcomes(counted, rules, hot))
    flagged = windows.groupBy("account_id").agg(F.count("*").alias("n"), F.max("alerts").alias("alerts")).where("alerts > 0")
    tasks = 1 + (flagged.agg(F.sum(F.col("n") * F.length(F.bin("n")))).first()[0] or 0) // STRETCH_ROWS
    account = Window.partitionBy("account_id")
    place = F.row_number().over(account.orderBy("window_start")) - 1
    # Only windows up to an account's last alert can matter.
    last = F.max(F.when(F.col("alerts") > 0, F.col("window_start"))).over(account)
    placed = windows.repartition(tasks, "account_id").withColumns({"place": place, "last": last, "alerted": F.col("alerts") > 0}).where("window_start <= last")
    placed = placed.withColumn("levels", F.sequence(F.lit(0), F.length(F.bin(F.max("place").over(account))) - 1))
    halved = placed.select(*GROUP, "tx_count", "total_amount", "alerted", "place", F.explode("levels").alias("level"))
    halved = halved.withColumns({"stretch": F.expr("shiftright(place, level + 1)"), "left": F.expr("1 - (shiftright(place, level) & 1)")})
    # In the right half only alerting windows are asked about.
    stretches = ["account_id", "level", "stretch"]
    halved = halved.where("left = 1 or alerted").repartition(tasks, *stretches)
    at_least = lambda value: F.sum("left").over(Window.partitionBy(*stretches).orderBy(F.desc(value)))
    found = halved.withColumns({"busy": at_least("tx_count"), "large": at_least("total_amount")}).where("alerted")
    right = lambda value, name: F.sum(F.when(F.col("left") == 0, F.col(value)).otherwise(0)).cast("long").alias(name)
    return found.groupBy(*GROUP, "tx_count", "total_amount", F.col("place").cast("long").alias("earlier_windows")).agg(
        right("busy", "earlier_as_busy"), right("large", "earlier_as_large")
    )
