"""Histories repaired after late snapshots equal those built from all snapshots in order."""

import datetime as dt
import random

import pytest

from cardguard import jobs
from cardguard.operators.backfill import repair_history
from cardguard.operators.scd import history_from_snapshots
from cardguard.schemas import ACCOUNTS, DIMENSIONS

DAY = dt.date(2024, 3, 1)


def rows(frame):
    return sorted(map(str, frame.select(sorted(frame.columns)).collect()))


def test_any_order_of_arrival(spark):
    rng = random.Random(4)
    days = [DAY + dt.timedelta(days=i) for i in range(7)]
    table = [(d, f"k{k}", rng.choice([DAY, None]), rng.choice("ab")) for k in range(300) for d in days if rng.random() < 0.7]
    staged = spark.createDataFrame(table, "snapshot_date date, account_num string, valid_to date, client string")
    for _ in range(3):
        late = rng.sample(days, 4)
        known = [d for d in days if d not in late]
        of = lambda some: staged.filter(staged.snapshot_date.isin(some))
        history = history_from_snapshots(of(known), ACCOUNTS)
        batches = [late[:1], late[1:3], late[3:]]
        for batch in batches:
            delivered = spark.createDataFrame([(d,) for d in known], "snapshot_date date")
            history = repair_history(history, delivered, of(batch), ACCOUNTS).checkpoint()
            known += batch
        assert rows(history) == rows(history_from_snapshots(staged, ACCOUNTS))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_lead_from_the_old_histories_to_the_full_ones(spark, request, folder):
    tables = request.getfixturevalue(folder)
    wh = jobs.warehouse(spark, tables)
    late = [str(d) for d in jobs.MISSED_DATES]
    expected = {}
    for spec in DIMENSIONS:
        staged = wh.snapshots(spec)
        content = [*spec.tracked, "effective_to", "deleted_flg"]
        before, after = ({(spec.entity, r[spec.key], r["effective_from"]): tuple(r[c] for c in content)
                          for r in history_from_snapshots(s, spec).collect()}
                         for s in (staged.filter(~staged.snapshot_date.cast("string").isin(late)), staged))
        for version in before.keys() | after.keys():
            old, new = before.get(version), after.get(version)
            if old != new:
                expected[version] = ("added" if old is None else "removed" if new is None else "altered", *(new or old)[-2:])
    found = jobs.backfill_snapshots(spark, tables).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected) > 0


def test_a_late_day_that_agrees_changes_nothing(spark):
    schema = "snapshot_date date, account_num string, valid_to date, client string"
    day = lambda i: DAY + dt.timedelta(days=i)
    known = spark.createDataFrame([(day(0), "k", None, "a"), (day(2), "k", None, "b")], schema)
    late = spark.createDataFrame([(day(1), "k", None, "a")], schema)
    history = history_from_snapshots(known, ACCOUNTS)
    assert rows(repair_history(history, known.select("snapshot_date"), late, ACCOUNTS)) == rows(history)
