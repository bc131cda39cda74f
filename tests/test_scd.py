"""SCD1 and SCD2 loaders: hand-made snapshot sequences and the two build paths.

The card and account numbers in the hand-made snapshots are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from cardguard.operators import quality, scd
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, OPEN_END, TERMINALS
from cardguard.sources.tables import BankTables

D = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5)]


def staged_cards(spark, rows):
    raw = spark.createDataFrame(rows, "snapshot_date date, card_num string, account string, "
                                      "create_dt date, update_dt date")
    return scd.stage_snapshots(raw, CARDS)


def history_rows(h):
    return sorted(((r.card_num, r.account_num, r.deleted_flg, r.effective_from, r.effective_to)
                   for r in h.collect()), key=str)


def test_change_delete_return_and_null(spark):
    rows = [
        (D[0], "1111 2222", "A1", None, None), (D[0], "3333", "A3", None, None),
        (D[1], "11112222", "A2", None, None), (D[1], "3333", "A3", None, None),
        (D[2], "3333", None, None, None),
        (D[3], "1111 2222", "A2", None, None), (D[3], "3333", None, None, None),
        (D[4], "1111 2222", "A2", None, None), (D[4], "3333", "A3", None, None),
    ]
    h = scd.history_from_snapshots(staged_cards(spark, rows), CARDS)
    t = lambda d: dt.datetime.combine(d, dt.time())
    sec = dt.timedelta(seconds=1)
    first = dt.datetime(2001, 1, 1)
    assert history_rows(h) == sorted([
        ("11112222", "A1", 0, first, t(D[1]) - sec),
        ("11112222", "A2", 0, t(D[1]), t(D[2]) - sec),
        ("11112222", "A2", 1, t(D[2]), t(D[3]) - sec),
        ("11112222", "A2", 0, t(D[3]), OPEN_END),
        ("3333", "A3", 0, first, t(D[2]) - sec),
        ("3333", None, 0, t(D[2]), t(D[4]) - sec),
        ("3333", "A3", 0, t(D[4]), OPEN_END),
    ], key=str)
    assert quality.history_problems(h, CARDS).count() == 0


def test_incremental_equals_rebuild_on_hand_rows(spark):
    rows = [(D[0], "1", "A", None, None), (D[1], "2", "B", None, None),
            (D[2], "1", "A", None, None), (D[2], "2", None, None, None),
            (D[3], "2", None, None, None), (D[4], "1", "C", None, None)]
    staged = staged_cards(spark, rows)
    rebuilt = scd.history_from_snapshots(staged, CARDS)
    h = scd.empty_history(spark, CARDS, staged.schema)
    for d in D:
        h = scd.scd2_apply(h, staged.filter(F.col("snapshot_date") == d), CARDS, d)
        h = spark.createDataFrame(h.collect(), h.schema)
    assert history_rows(h) == history_rows(rebuilt)


def test_incremental_equals_rebuild_on_tables(spark, small):
    wh = Warehouse(BankTables(spark, small))
    for spec in DIMENSIONS:
        staged = wh.snapshots(spec)
        days = sorted(r[0] for r in staged.select("snapshot_date").distinct().collect())
        h = scd.empty_history(spark, spec, staged.schema)
        for d in days:
            h = scd.scd2_apply(h, staged.filter(F.col("snapshot_date") == d), spec, d)
            h = spark.createDataFrame(h.collect(), h.schema)
        cols = scd.history_columns(spec) + ["created_on"]
        a = sorted(map(tuple, h.select(*cols).collect()), key=str)
        b = sorted(map(tuple, wh.history(spec).select(*cols).collect()), key=str)
        assert a == b, spec.entity


def test_history_as_of_an_earlier_load(spark, small):
    wh = Warehouse(BankTables(spark, small))
    staged = wh.snapshots(ACCOUNTS)
    cut = dt.date(2024, 3, 1)
    direct = scd.history_from_snapshots(staged.filter(F.col("snapshot_date") <= cut), ACCOUNTS)
    replayed = scd.history_state_as_of(wh.history(ACCOUNTS), cut)
    cols = scd.history_columns(ACCOUNTS)
    assert sorted(map(tuple, direct.select(*cols).collect()), key=str) == \
        sorted(map(tuple, replayed.select(*cols).collect()), key=str)


def test_scd1_overwrites_with_null_and_keeps_missing_keys(spark):
    rows = [(D[0], "1", "A", None, None), (D[0], "2", "B", None, None),
            (D[1], "1", None, None, D[1])]
    cur = scd.scd1_current(staged_cards(spark, rows), CARDS)
    assert sorted(map(tuple, cur.collect()), key=str) == sorted(
        [("1", None, None, D[1]), ("2", "B", None, None)], key=str)
    upserted = scd.scd1_upsert(
        scd.scd1_current(staged_cards(spark, rows[:2]), CARDS),
        staged_cards(spark, rows[2:]).drop("snapshot_date"), CARDS)
    assert sorted(map(tuple, upserted.collect()), key=str) == sorted(map(tuple, cur.collect()),
                                                                     key=str)


def test_snapshot_key_problems(spark):
    rows = [(D[0], "1", "A", None, None), (D[0], "1", "B", None, None)]
    problems = scd.snapshot_key_problems(staged_cards(spark, rows), CARDS).collect()
    assert [p.problem for p in problems] == ["conflicting_key"]


def test_terminals_first_version_starts_1900(spark, small):
    h = Warehouse(BankTables(spark, small)).history(TERMINALS)
    firsts = h.groupBy("terminal_id").agg(F.min("effective_from").alias("f"))
    assert {r.f for r in firsts.collect()} == {dt.datetime(1900, 1, 1)}
    assert quality.history_problems(h, TERMINALS).count() == 0
    assert quality.history_problems(Warehouse(BankTables(spark, small)).history(CLIENTS),
                                    CLIENTS).count() == 0


def test_plain_comparison_misses_a_change_from_null(spark):
    rows = [(D[0], "1", None, None, None), (D[1], "1", "A", None, None)]
    staged = staged_cards(spark, rows)
    h = scd.empty_history(spark, CARDS, staged.schema)
    for d in D[:2]:
        day = staged.filter(F.col("snapshot_date") == d)
        safe = scd.scd2_apply(h, day, CARDS, d)
        plain = scd.scd2_apply(h, day, CARDS, d, null_safe=False)
        h = spark.createDataFrame(safe.collect(), safe.schema)
    assert safe.count() == 2          # NULL -> 'A' opens a new version
    assert plain.count() == 1         # '<>' never sees it
