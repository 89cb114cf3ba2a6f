"""Small transfer inputs built for the tests (made-up accounts and amounts)."""

from datetime import datetime, timedelta
from decimal import Decimal

from tallyguard.schemas import TRANSFER_EVENTS


def at(seconds) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=float(seconds))


def parse_events(spec: str):
    """``account:amount@seconds`` items in arrival order; ``null`` for a missing account or amount."""
    rows = []
    for i, item in enumerate(spec.split()):
        account, rest = item.split(":")
        amount, seconds = rest.split("@")
        rows.append(
            (
                i + 1,
                1,
                None if account == "null" else int(account),
                2,
                None if amount == "null" else Decimal(amount),
                Decimal("0.10"),
                "COMPLETED",
                at(seconds),
                at(seconds),
            )
        )
    return rows


def events_df(spark, spec: str):
    return spark.createDataFrame(parse_events(spec), TRANSFER_EVENTS)


def alert_tuples(df):
    """``account/window start seconds/count/total/reason`` sorted by seq."""
    out = []
    for r in df.orderBy("seq").collect():
        start = int((r.window_start - datetime(1970, 1, 1)).total_seconds())
        total = format(r.total_amount.normalize(), "f")
        out.append(f"{r.account_id}/{start}/{r.tx_count}/{total}/{r.reason}")
    return out
