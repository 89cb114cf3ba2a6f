"""Money trails and the payment ledger on made-up transfers."""

import json
import random
from datetime import timedelta

import pytest

from tallyguard.plans import ledger
from tallyguard.plans.trails import flagged_money_trail, reached_accounts
from tallyguard.schemas import ENVELOPE, TRANSFER_EVENTS
from tests.compare import rows_of
from tests.fixtures import at


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trails_equal_following_every_one(spark, seed):
    rng = random.Random(seed)
    moves = [(rng.randint(1, 25), rng.randint(1, 25), rng.randint(0, 40), rng.random() < 0.04) for _ in range(110)]
    want, ends, hops = {}, {(b, t) for _, b, t, first in moves if first}, 1
    while ends:
        for account in {a for a, _ in ends} - set(want):
            want[account] = (hops, at(min(t for a, t in ends if a == account)))
        ends, hops = {(b, t) for a, b, t, _ in moves if any(a == c and t > s for c, s in ends)}, hops + 1
    rows = spark.createDataFrame([(a, b, at(t), first) for a, b, t, first in moves], "source long, target long, time timestamp, first boolean")
    assert {r.account: (r.hops, r.reached_at) for r in reached_accounts(rows).collect()} == want


def test_longer_trail_that_arrives_earlier_goes_on(spark):
    # 1 alerts.  2 gets its money at 50 s directly and at 13 s over 3 and 4, and sends it to 5 at 20 s.
    rows = [(1, 3, 2000, 11), (3, 4, 5, 12), (4, 2, 5, 13), (2, 5, 5, 20), (1, 2, 1, 50), (5, 5, 9, 60), (5, 6, -9, 61), (5, None, 9, 62), (4, 7, 1, 12)]
    events = spark.createDataFrame([(i, i, a, b, amount, None, None, None, at(t)) for i, (a, b, amount, t) in enumerate(rows)], "seq long, transaction_id long, from_account_id long, to_account_id long, amount int, commission int, status string, occurred_at timestamp, event_time timestamp")
    events = events.selectExpr(*(f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in TRANSFER_EVENTS))
    out = {(r.account_id, r.hops, r.reached_at) for r in flagged_money_trail(events).collect()}
    assert out == {("3", 1, at(11)), ("2", 1, at(50)), ("4", 2, at(12)), ("5", 4, at(20))}
    assert flagged_money_trail(events.limit(0)).count() == 0


def record(offset, payment, amount, seconds, partition=0):
    value = json.dumps({"transactionId": payment, "fromAccountId": 1, "amount": amount})
    return ("k", value, at(0) + timedelta(seconds=seconds), partition, offset)


def test_ledger_is_the_same_however_records_are_loaded(spark, scratch):
    rng = random.Random(5)
    rows = [record(i, rng.choice([None, *range(12)]), rng.choice([None, i]), rng.randint(0, 30), i % 2) for i in range(60)] + [("k", "{bad", at(5), 0, 60)]
    load = lambda part, root: ledger.load_payments(spark, spark.createDataFrame(part, ENVELOPE), root)
    load(rows, f"{scratch}/once")
    want = rows_of(ledger.read_ledger(spark, f"{scratch}/once").collect())
    assert sum(r.deliveries for r in ledger.read_ledger(spark, f"{scratch}/once").collect()) == sum('"transactionId": null' not in r[1] and r[1] != "{bad" for r in rows)
    # Newest records first, in overlapping parts, one of them twice.
    for part in (rows[40:], rows[20:45], rows[20:45], rows[:25] + rows[:3]):
        load(part, f"{scratch}/parts")
    assert rows_of(ledger.read_ledger(spark, f"{scratch}/parts").collect()) == want
    assert spark.read.parquet(f"{scratch}/parts/batch=*/rejects").count() == 1
