"""Per account and window: final and running count and exact total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.scan import running_totals, zero

GROUP = ["account_id", "window_start"]


def window_stats(rows: DataFrame) -> DataFrame:
    """One row per (account_id, window_start): tx_count and total_amount.

    A null amount counts and adds 0; negative amounts subtract.  The
    aggregate is partial per task before the shuffle, so a hot account sends
    one row per task and window, not its transfers.
    """
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.coalesce(F.col("amount"), zero())).cast("decimal(34,6)").alias("total_amount"),
    )


def running_stats(rows: DataFrame, order_cols=("seq",), hot=None, initial=None) -> DataFrame:
    """tx_count and total_amount of each account window after every row, in arrival order."""
    return running_totals(rows, GROUP, order_cols, "amount", hot=hot, initial=initial)
