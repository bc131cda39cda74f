"""The accumulated report: replay equals the persistent pipeline, reruns add nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardguard import jobs
from cardguard.operators import scd
from cardguard.operators.sequences import find_hot_keys
from cardguard.plans import incremental, rules
from cardguard.plans.findings import card_holders, find_hits
from cardguard.plans.incremental import due_operations
from cardguard.plans.pipeline import DeliveryPipeline
from cardguard.plans.report import ReportRuns
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import DIMENSIONS
from cardguard.session import ensure_checkpoint_dir, new_work_dir
from cardguard.sources.tables import BankTables
from oracle import normalized


def rows(df):
    return normalized([tuple(r) for r in df.select("event_dt", "passport", "fio", "phone",
                                                   "event_type", "report_dt").collect()])


def test_pipeline_equals_replay_and_reruns_are_idempotent(spark, small):
    dates = jobs.pending_dates(spark, small)
    assert dates and dates == sorted(dates)
    replay = ReportRuns(Warehouse(BankTables(spark, small))).run(dates, incremental=False)
    p = DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-pipeline"))
    p.run_pending(limit=3)
    p.run_delivery(dates[2])          # a repeated run of the last delivery adds nothing
    p.load_dimensions(dates[3], p.stage(dates[3]))       # a run stopped after its dimension and fact writes ...
    p.load_facts(dates[3])
    assert p.pending()[0] == dates[3]
    p.run_pending()                   # ... is simply run again
    assert p.pending() == []
    assert rows(p.report_table()) == rows(replay)
    meta = {r.tbl_name: r.last_update for r in p.metadata().collect()}
    assert set(meta.values()) == {dt.datetime.combine(dates[-1] + dt.timedelta(days=1), dt.time())}
    facts = p.read("DWH_FACT_TRANSACTIONS").drop("trans_day")
    expect = Warehouse(BankTables(spark, small)).facts.filter(
        F.col("first_delivery") <= F.lit(dates[-1]))
    cols = expect.columns
    assert normalized(map(tuple, facts.select(*cols).collect())) == \
        normalized(map(tuple, expect.collect()))


def test_literal_report_repeats_null_rows(spark, small):
    dates = jobs.pending_dates(spark, small)
    rep = ReportRuns(Warehouse(BankTables(spark, small))).run(dates, literal_mode=True)
    null_rows = rep.filter(F.col("event_dt").isNull() | F.col("fio").isNull())
    counts = null_rows.groupBy("event_dt", "passport", "fio", "phone", "event_type").count()
    if null_rows.count():
        assert counts.agg(F.max("count")).first()[0] > 1


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_incremental_runs_equal_full_runs(spark, tables, request):
    tables = request.getfixturevalue(tables)
    dates = jobs.pending_dates(spark, tables)
    full = ReportRuns(Warehouse(BankTables(spark, tables))).run(dates, incremental=False)
    again = ReportRuns(Warehouse(BankTables(spark, tables)))
    assert rows(again.run(dates, incremental=True)) == rows(full)


def test_a_run_judges_new_operations_and_what_they_can_change(spark):
    # made-up operations of one card, one every 20 minutes over two days, of which one came late
    day, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 12, 10)
    ops = [(str(i), day + dt.timedelta(minutes=20 * i), dt.date(2024, 3, 2)) for i in range(144)]
    facts = spark.createDataFrame([*ops, ("late", late, dt.date(2024, 3, 4))],
                                  "trans_id string, trans_date timestamp_ntz, first_delivery date").select(
        "*", F.lit("C").alias("card_num"), F.lit("T").alias("terminal"), F.lit("PAYMENT").alias("oper_type"),
        F.lit("SUCCESS").alias("oper_result"), F.lit(1).cast("decimal(10,2)").alias("amt"),
        F.to_date("trans_date").alias("trans_day"))
    history = {s.entity: scd.empty_history(spark, s, StructType(
        [StructField(c, StringType()) for c in (s.key, *s.tracked)])) for s in DIMENSIONS}
    listings = spark.createDataFrame([], "passport_num string, entry_dt date, first_delivery date")
    ensure_checkpoint_dir(spark)
    found = due_operations(facts, history, listings, dt.date(2024, 3, 3), dt.date(2024, 3, 4)).collect()
    assert sorted(r.trans_date.hour for r in found if r.due) == [12] * 4 + [13] * 3
    assert sorted(r.trans_date.hour for r in found if not r.due) == [11] * 3


def test_stored_operations_are_not_shuffled_to_find_those_to_judge(spark, small):
    wh = jobs.warehouse(spark, small)
    path = new_work_dir(spark, "test-due")
    wh.facts.withColumn("trans_day", F.to_date("trans_date")).write.partitionBy("trans_day").parquet(path)
    ensure_checkpoint_dir(spark)
    due = due_operations(spark.read.parquet(path), {s.entity: wh.history(s) for s in DIMENSIONS}, wh.blacklist_facts,
                         dt.date(2024, 3, 3), dt.date(2024, 3, 4))
    plan = due._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and not due.isEmpty()


def test_hits_are_the_same_with_hot_cards(spark, small):
    wh = jobs.warehouse(spark, small)
    hist = {s.entity: wh.history(s) for s in DIMENSIONS}
    hot = find_hot_keys(wh.facts, "card_num", 40)
    assert not hot.empty
    found = find_hits(wh.facts, hist, wh.blacklist_current, hot)
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.fraud_report_hits(wh).collect()))


def test_stored_holders_serve_later_searches(spark, small):
    wh = jobs.warehouse(spark, small)
    hist = {s.entity: wh.history(s) for s in DIMENSIONS}
    ensure_checkpoint_dir(spark)
    holders = card_holders(hist, wh.blacklist_current).checkpoint()
    found = find_hits(wh.facts, {"terminal": hist["terminal"]}, None, holders=holders)  # needs no other history
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.fraud_report_hits(wh).collect()))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_hits_equal_the_rules_over_all_enriched_operations(spark, tables, request):
    wh = jobs.warehouse(spark, request.getfixturevalue(tables))
    expected = rules.all_hits(jobs.shared_enriched(wh), wh.blacklist_current)
    assert sorted(map(str, jobs.fraud_report_hits(wh).collect())) == sorted(map(str, expected.collect()))


def test_report_diff_keeps_one_sided_findings_with_nulls_equal(spark):
    from cardguard.plans.report import report_diff
    # made-up findings for the test
    ddl = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string"
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    documented = spark.createDataFrame([
        (t, "P1", None, "+7", "1"),          # in both, NULL name on both sides
        (t, "P2", "A B C", None, "3"),       # documented only
        (t, "P2", "A B C", None, "3"),       # repeated on one side
    ], ddl)
    legacy = spark.createDataFrame([
        (t, "P1", None, "+7", "1"),
        (t, "P1", None, "+7", "1"),
        (t, "P2", "A B C", None, "4"),       # same person, other rule: legacy only
        (t, None, None, None, "2"),          # all NULL but time and type
    ], ddl)
    got = sorted((r.passport or "", r.event_type, r.found_by)
                 for r in report_diff(documented, legacy).collect())
    assert got == [("", "2", "literal"), ("P2", "3", "documented"), ("P2", "4", "literal")]


def test_literal_appends_equal_a_plain_python_replay(spark, small):
    dates = jobs.pending_dates(spark, small)
    runs = ReportRuns(Warehouse(BankTables(spark, small)))
    cols = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
    batches = [[tuple(r) for r in runs.literal_batch(d).select(*cols).collect()] for d in dates]

    def held(stored, row):
        # the legacy check: equal time, passport, name and phone, all non-NULL; type ignored
        return any(all(a is not None and a == b for a, b in zip(s[:4], row[:4])) for s in stored)

    stored = []
    for batch in batches:
        stored += [r for r in batch if not held(stored, r)]
    got = runs.run(dates, literal_mode=True)
    assert rows(got) == normalized(stored)


def test_literal_runs_add_the_same_rows_without_judging_all_operations_each(spark, odd, monkeypatch):
    dates = jobs.pending_dates(spark, odd)
    runs = ReportRuns(Warehouse(BankTables(spark, odd)))
    full = rows(runs.run(dates, literal_mode=True, incremental=False))
    monkeypatch.setattr(runs, "literal_batch", None)
    runs.root = new_work_dir(spark, "test-literal-runs")
    assert rows(runs.run(dates, literal_mode=True)) == full


def test_report_comparison_parses_the_lines_once(spark, small):
    """Both reports read stored operations; neither goes back to the delivered lines."""
    assert not [f for f in jobs.fraud_report_diff(spark, small).inputFiles() if "txn_feed" in f]


def test_few_late_keys_do_not_shuffle_the_operations(spark):
    ensure_checkpoint_dir(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        operations = spark.range(100).select(F.col("id").cast("string").alias("card_num"))
        late = incremental.few_broadcast(operations.filter("card_num < '2'"))
        plan = operations.join(late, "card_num")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan


def test_classifier_builds_the_operations_once(spark, small, monkeypatch):
    build, built = Warehouse.__dict__["facts"].func, []
    monkeypatch.setattr(Warehouse, "facts", property(lambda wh: built.append(1) or build(wh)))
    jobs.fraud_classifier(spark, small)
    assert len(built) == 1
