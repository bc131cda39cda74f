"""The daily load off its usual path: rejects, reruns, refused snapshots, broken histories.

Rows added here are made up for the tests.
"""

import datetime as dt
from dataclasses import dataclass, field
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from cardguard.operators import quality, scd
from cardguard.plans import pipeline
from cardguard.plans.pipeline import DeliveryPipeline, HistoryRefused, SnapshotRefused
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import CARDS, CLIENTS
from cardguard.session import new_work_dir
from cardguard.sources.tables import BankTables

FIRST = dt.date(2024, 2, 24)


@dataclass
class Changed(BankTables):
    """The stored tables with some of them changed."""

    changes: dict = field(default_factory=dict)

    def table(self, name):
        return self.changes.get(name, lambda df: df)(super().table(name))


@pytest.fixture
def plain(spark):
    """Settings as in a session that nobody has prepared."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield spark
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def rejects(p, name="QUARANTINE_TRANSACTIONS"):
    return {str(r[0]): r[1] for r in p.read(name).groupBy("delivery_date").count().collect()}


def test_rejects_of_all_deliveries_stay_and_a_clean_rerun_removes_its_own(plain, small):
    broken = {"txn_feed": lambda df: df.unionByName(df.groupBy("source_file").agg(
        (F.max("line_no") + 1).alias("line_no")), allowMissingColumns=True)}
    p = DeliveryPipeline(Changed(plain, small, broken), new_work_dir(plain, "test-rejects"))
    days = [FIRST + dt.timedelta(days=i) for i in range(3)]
    for d in days:
        p.load_facts(d)
    found = rejects(p)
    assert set(found) == {str(d) for d in days}
    stored = p.read("DWH_FACT_TRANSACTIONS").count()

    clean = {"txn_feed": lambda df: df.filter(F.col("transaction_id") == "no such id")}
    again = DeliveryPipeline(Changed(plain, small, clean), p.root)
    again.load_transactions(days[1])
    assert rejects(p) == {d: n for d, n in found.items() if d != str(days[1])}
    p.load_transactions(days[1])
    assert rejects(p) == found and p.read("DWH_FACT_TRANSACTIONS").count() == stored


def test_a_delivery_reads_its_own_files_and_its_days(spark, small):
    p = DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-pruning"))
    plan = p.delivered("txn_feed", FIRST)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "source_file" in plan.split("PushedFilters")[1].split("]")[0]


@pytest.mark.parametrize("change", [
    lambda df: df.filter("false"),
    lambda df: df.unionByName(df.limit(1).withColumn("account", F.lit("another account"))),
    lambda df: df.unionByName(df.limit(1).withColumn("card_num", F.lit(None).cast("string"))),
], ids=["empty", "conflicting", "null key"])
def test_a_bad_snapshot_refuses_the_delivery_before_any_write(spark, small, change):
    day = lambda df: change(df.filter(F.col("snapshot_date") == FIRST))
    p = DeliveryPipeline(Changed(spark, small, {"card_snapshots": day}), new_work_dir(spark, "test-refused"))
    with pytest.raises(SnapshotRefused):
        p.run_delivery(FIRST)
    assert all(p.read(name) is None for name in (
        "DWH_FACT_TRANSACTIONS", "DWH_FACT_PASSPORT_BLACKLIST", "QUARANTINE_TRANSACTIONS", "PROCESSED",
        CARDS.history_table, CARDS.current_table))


def test_the_audit_names_problems_of_a_broken_history(spark, small):
    from cardguard import jobs

    history = jobs.warehouse(spark, small).history(CARDS).checkpoint()
    assert quality.history_problems(history, CARDS).isEmpty()
    one = history.limit(1)
    doubled = history.unionByName(one)
    assert not quality.history_problems(doubled, CARDS).isEmpty()


def test_loading_every_delivery_at_once_twice_equals_one_by_one(spark, small):
    rows = lambda p, name: sorted(map(str, p.read(name).collect()))
    at_once, daily = (DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-backlog")) for _ in range(2))
    for _ in range(2):
        at_once.load_transactions()
        at_once.load_blacklist()
    for i in range(14):
        daily.load_facts(FIRST + dt.timedelta(days=i))
    for name in ("DWH_FACT_TRANSACTIONS", "DWH_FACT_PASSPORT_BLACKLIST", "QUARANTINE_TRANSACTIONS", "QUARANTINE_BLACKLIST"):
        assert rows(at_once, name) == rows(daily, name)


def test_a_rebuilt_history_is_audited_and_stands_beside_earlier_ones(spark, small):
    p = DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-rebuild"))
    staged = Warehouse(p.tables).snapshots(CARDS)
    first = p.rebuild_history(CARDS, staged.filter(F.col("snapshot_date") == FIRST))
    n = first.count()
    assert p.rebuild_history(CARDS, staged).count() > n and first.count() == n
    assert p.read(CARDS.history_table).select("delivery").distinct().count() == 2
    twice = staged.unionByName(staged.filter(F.col("snapshot_date") == FIRST + dt.timedelta(days=5)).limit(1).withColumn(
        "account_num", F.explode(F.array(F.lit("another account"), F.lit("a third account")))))
    with pytest.raises(HistoryRefused):
        p.rebuild_history(CARDS, twice)


def test_a_delivery_writes_open_and_newly_closed_versions_only(spark, small):
    p = DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-history-parts"))
    days = [FIRST + dt.timedelta(days=i) for i in range(4)]
    rows = lambda df: sorted(str(r.asDict()) for r in df.select(*columns).collect())
    for d in days:
        for _ in range(2 if d == days[2] else 1):       # a repeated load changes nothing
            for spec in (CARDS, CLIENTS):
                p.load_dimension(spec, d, p._stage(spec, d))
        p.record(d)
    for spec in (CARDS, CLIENTS):
        whole = Warehouse(p.tables).history(spec)
        columns = whole.columns
        for d in days:          # also the states before the last one
            assert rows(p.history(spec, d)) == rows(scd.history_state_as_of(whole, d))
        written = p.read(spec.history_table).filter("state = 'closed'")
        ends = F.to_date(F.timestamp_add("SECOND", F.lit(1), "effective_to"))
        assert written.filter(ends != F.col("delivery")).isEmpty() and (spec is CLIENTS or not written.isEmpty())


def test_the_lines_of_one_delivery_are_parsed_by_many_tasks(spark, tmp_path):
    names = [f"transactions_{day:02d}032024_000.txt" for day in range(1, 25)]
    lines = [(name, i, str(i), "2024-03-01 10:00:00", "1.00", "9000", "PAYMENT", "SUCCESS", "P1")
             for name in names for i in range(2, 102)]
    schema = ("source_file string, line_no long, transaction_id string, transaction_date string, amount string, "
              "card_num string, oper_type string, oper_result string, terminal string")
    spark.createDataFrame(lines, schema).repartitionByRange(24, "source_file").write.parquet(f"{tmp_path}/txn_feed.parquet")
    for name in ("terminal_files", "blacklist_files"):
        spark.createDataFrame([], "source_file string").write.parquet(f"{tmp_path}/{name}.parquet")
    pipeline = DeliveryPipeline(BankTables(spark, str(tmp_path)), f"{tmp_path}/warehouse")
    valid = pipeline.check_transactions(dt.date(2024, 3, 5))
    assert valid.count() == 100
    assert valid.select(F.spark_partition_id()).distinct().count() > 1


def test_a_report_leaves_out_deliveries_loaded_after_its_own(spark, small):
    rows = lambda df: sorted(map(str, df.collect()))
    in_turn, ahead = (DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-ahead")) for _ in range(2))
    days = in_turn.run_pending(limit=2)
    for step in (ahead.load_delivery, ahead.report_delivery):
        for d in days:
            step(d)
    assert rows(ahead.report_table()) == rows(in_turn.report_table()) and rows(ahead.metadata()) == rows(in_turn.metadata())
    assert rows(ahead.read("DWH_FACT_TRANSACTIONS")) == rows(in_turn.read("DWH_FACT_TRANSACTIONS"))
    assert rows(ahead.history(CARDS, days[1])) == rows(in_turn.history(CARDS, days[1]))


def test_findings_of_pending_deliveries_are_looked_for_side_by_side(spark, small, monkeypatch):
    find, both = pipeline.find_hits, Barrier(2, timeout=120)
    monkeypatch.setattr(pipeline, "find_hits", lambda *args, **options: both.wait() >= 0 and find(*args, **options))
    p = DeliveryPipeline(BankTables(spark, small), new_work_dir(spark, "test-side-by-side"))
    assert p.run_pending(limit=2) == p.processed_dates() == [FIRST, FIRST + dt.timedelta(days=1)]


def test_a_refused_delivery_ends_the_run_after_the_earlier_ones(spark, small):
    refused = FIRST + dt.timedelta(days=1)
    tables = Changed(spark, small, {"client_snapshots": lambda df: df.filter(F.col("snapshot_date") != refused)})
    p = DeliveryPipeline(tables, new_work_dir(spark, "test-refused-later"))
    with pytest.raises(SnapshotRefused):
        p.run_pending(limit=4)
    assert p.processed_dates() == [FIRST] and not p.report_table().isEmpty()
    assert p.read("DWH_FACT_TRANSACTIONS").filter(F.col("first_delivery") > FIRST).isEmpty()
    assert set(rejects(p)) <= {str(FIRST)} and p.read(CLIENTS.history_table).select("delivery").distinct().count() == 1
