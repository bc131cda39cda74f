"""Money that passes through accounts, and spending around contact changes, against plain Python."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from cardguard.plans.contact_changes import contact_changes, spending_around
from cardguard.plans.money_flow import money_flows, passed_on_money

START = dt.datetime(2024, 3, 1)
DDL = "account_num string, trans_date timestamp_ntz, oper_type string, amt decimal(10,2), oper_result string"


def oldest_first(rows, max_hold):
    """Deposited, passed-on and held money per account, one operation after the other."""
    held, out = defaultdict(deque), defaultdict(lambda: [Decimal(0), Decimal(0)])
    moves = [r for r in rows if r[0] and r[2] and r[3] and r[3] > 0 and r[4] == "SUCCESS"]
    for account, at, kind, amount, _ in sorted(moves, key=lambda r: (r[1], r[2] != "DEPOSIT")):
        if kind == "DEPOSIT":
            held[account].append([at, amount])
            out[account][0] += amount
        while kind != "DEPOSIT" and amount and held[account]:
            since, left = held[account][0]
            part = min(left, amount)
            amount -= part
            held[account][0][1] -= part
            if part == left:
                held[account].popleft()
            if (at - since).total_seconds() <= max_hold:
                out[account][1] += part
    return {a: (came, soon, sum((h[1] for h in held[a]), Decimal(0))) for a, (came, soon) in out.items() if came}


@pytest.mark.parametrize("hot_key_rows", [10**6, 50])
def test_money_leaves_oldest_first(spark, hot_key_rows):
    rng = random.Random(5)
    rows = [(rng.choice(["A", "A", "A", "B", None]), START + dt.timedelta(seconds=rng.randint(0, 3000)),
             rng.choice(["DEPOSIT", "PAYMENT", "TRANSFER", None]), Decimal(rng.randint(-100, 9999)) / 100,
             rng.choice(["SUCCESS", "SUCCESS", "REJECT", None])) for _ in range(900)]
    at = lambda s: START + dt.timedelta(seconds=s)
    rows += [("C", at(0), "PAYMENT", Decimal(5), "SUCCESS"), ("C", at(0), "DEPOSIT", Decimal(3), "SUCCESS"),
             ("C", at(1), "DEPOSIT", Decimal(4), "SUCCESS"), ("C", at(101), "PAYMENT", Decimal(1), "SUCCESS"),
             ("C", at(102), "PAYMENT", Decimal(1), "SUCCESS"), ("D", at(0), "PAYMENT", Decimal(5), "SUCCESS")]
    got = passed_on_money(money_flows(spark.createDataFrame(rows, DDL)), 100, hot_key_rows, 600).collect()
    assert {r[0]: tuple(r[1:4]) for r in got} == oldest_first(rows, 100) and len(got) == 3
    assert all(r.pass_share == pytest.approx(float(r.passed_on / r.deposited)) for r in got)
    assert {r[0]: tuple(r[1:4]) for r in got}["C"] == (7, 4, 2)


def spending(changes, ops):
    out = {}
    for client, at, phone, passport in changes:
        mine = [o for o in ops if o.client_id == client]
        spent = [o for o in mine if o.oper_result == "SUCCESS" and o.oper_type not in (None, "DEPOSIT")]
        after = [o for o in spent if at <= o.trans_date < at + dt.timedelta(days=1)]
        amt_before = sum(o.amt for o in spent if at - dt.timedelta(days=7) <= o.trans_date < at)
        amt_after = sum(o.amt for o in after)
        known = {o.terminal for o in mine if o.trans_date < at} | {None}
        out[client, at] = (phone, passport, amt_after, amt_before,
                           round(float(7 * amt_after / amt_before), 6) if amt_before else None,
                           len({o.terminal for o in after} - known))
    return out


def by_change(rows):
    return {tuple(r[:2]): (*r[2:6], None if r[6] is None else round(r[6], 6), r[7]) for r in rows}


def test_bounds_of_the_spending_windows(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    # made-up clients for the test
    clients = spark.createDataFrame(
        [("1", "p", "a", 0, at(-10**7)), ("1", None, "a", 0, at(0)), ("1", None, "a", 1, at(10**6)),
         ("2", "p", "a", 0, at(0)), ("3", "p", "a", 0, at(-5)), ("3", "p", "b", 0, at(0))],
        "client_id string, phone string, passport_num string, deleted_flg int, effective_from timestamp_ntz")
    ops = spark.createDataFrame(
        [("1", at(s), t, kind, result, Decimal(1)) for s, t, kind, result in [
            (-604801, "old", "PAYMENT", "SUCCESS"), (-604800, None, "PAYMENT", "SUCCESS"), (-1, "rejected", "PAYMENT", "REJECT"),
            (0, "new", "PAYMENT", "SUCCESS"), (1, "rejected", "PAYMENT", "SUCCESS"), (2, "old", "TRANSFER", "SUCCESS"),
            (3, None, "PAYMENT", "SUCCESS"), (4, "box", "DEPOSIT", "SUCCESS"), (5, "box", None, "SUCCESS"),
            (86399, "last", "PAYMENT", "SUCCESS"), (86400, "late", "PAYMENT", "SUCCESS")]],
        "client_id string, trans_date timestamp_ntz, terminal string, oper_type string, oper_result string, amt decimal(10,2)")
    assert by_change(spending_around(contact_changes(clients), ops).collect()) == {
        ("1", at(0)): (True, False, 5, 1, 35.0, 2), ("3", at(0)): (False, True, 0, 0, None, 0)}
