"""Comparing the alerts that were published with those that a replay of the transfers raises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.stats import GROUP

SAME_ALERT = [*GROUP, "tx_count", "total_amount", "reason"]


def compared_alerts(replayed: DataFrame, published: DataFrame) -> DataFrame:
    """Every distinct alert of both sides with ``replayed`` and ``published``, how often each side has it.

    A full outer join by value, done as one aggregate: alerts of a busy account
    are counted before the shuffle, and null values meet like any others.
    """
    side = lambda df, a, b: df.select(*GROUP, "tx_count", F.col("total_amount").cast("decimal(34,6)").alias("total_amount"), "reason", F.lit(a).alias("a"), F.lit(b).alias("b"))
    both = side(replayed, 1, 0).union(side(published, 0, 1))
    return both.groupBy(*SAME_ALERT).agg(F.sum("a").alias("replayed"), F.sum("b").alias("published"))


def missing_alerts(replayed: DataFrame, published: DataFrame) -> DataFrame:
    """The replayed alerts that were never published, each once, for publishing them after all."""
    return compared_alerts(replayed, published).where("replayed > 0 and published = 0").select(*SAME_ALERT)


def reconcile_alerts(replayed: DataFrame, published: DataFrame) -> DataFrame:
    """Per account window: alerts on both sides, never published, and published without the replay raising them.

    An alert published several times counts once, so publishing again changes
    nothing.
    """
    count = lambda condition, value, name: F.sum(F.when(F.expr(condition), value).otherwise(0)).cast("long").alias(name)
    return compared_alerts(replayed, published).groupBy(*GROUP).agg(
        count("published > 0", F.col("replayed"), "matched"),
        count("published = 0", F.col("replayed"), "missing"),
        count("replayed = 0", F.lit(1), "unexpected"),
    )
