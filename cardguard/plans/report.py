"""The accumulating fraud report, delivery by delivery.

Each run builds that run's findings and appends those not reported before;
stored rows never change or leave.  The report is a Parquet table
partitioned by report day, and every append is an anti join against what is
stored, so rerunning a delivery appends nothing new.

Run ``D`` sees the operations and blacklist listings first delivered on or
before ``D`` and the dimension histories as they stood after loading ``D``;
the warehouse tables are materialized once and each run reads them back.  Runs
after the first judge only operations that may have new findings.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.operators import facts as facts_ops
from cardguard.operators import scd
from cardguard.operators.facts import new_rows
from cardguard.plans import literal, rules
from cardguard.plans.findings import find_hits
from cardguard.plans.incremental import due_operations
from cardguard.plans.literal_runs import LiteralRuns
from cardguard.operators.sequences import find_hot_keys
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import ACCOUNTS, CARDS, CLIENTS, REPORT_KEY, TERMINALS
from cardguard.session import ensure_checkpoint_dir, new_work_dir

REPORT_COLUMNS = (*REPORT_KEY, "report_dt")
BATCH_SCHEMA = ("event_dt timestamp_ntz, passport string, fio string, phone string, "
                "event_type string, report_dt timestamp_ntz")
REPORT_SCHEMA = ("event_dt timestamp_ntz, passport string, fio string, phone string, "
                 "event_type string, report_dt timestamp_ntz, report_day date")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def report_time(delivery_date: dt.date) -> dt.datetime:
    """Midnight after the delivery date."""
    return dt.datetime.combine(delivery_date + dt.timedelta(days=1), dt.time())


def append_report(spark: SparkSession, path: str, batch: DataFrame, exists: bool,
                  literal_check: bool = False) -> None:
    """Append ``batch`` rows not already stored, partitioned by report day.

    The documented check compares all five finding columns, NULL equal to
    NULL.  ``literal_check`` reproduces the legacy check: equal event time,
    passport, name and phone, all non-NULL, with the rule type ignored, so a
    stored finding hides a later one of another type and rows holding a NULL
    are appended again on every run.
    """
    if exists:
        stored = read_report(spark, path)
        if literal_check:
            keys = ("event_dt", "passport", "fio", "phone")
            s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
            cond = None
            for k in keys:
                term = batch[k] == s[f"_s_{k}"]
                cond = term if cond is None else cond & term
            batch = batch.join(s, cond, "left_anti")
        else:
            batch = new_rows(batch, stored, REPORT_KEY, null_safe=True, distinct=True)
    (batch.select(*REPORT_COLUMNS).withColumn("report_day", F.to_date("report_dt"))
     .write.mode("append").partitionBy("report_day").parquet(path))


def report_diff(documented: DataFrame, legacy: DataFrame) -> DataFrame:
    """Findings that only one of two report batches holds, with the side that holds it.

    Findings compare on all five finding columns with NULL equal to NULL
    (grouping semantics), and repeats within a side count once.  One
    aggregation over the union, combined map-side, replaces a full outer
    join: a finding's rows meet in one group whatever the two sides hold.
    """
    tagged = (documented.select(*REPORT_KEY, F.lit(1).alias("_side"))
              .unionByName(legacy.select(*REPORT_KEY, F.lit(2).alias("_side"))))
    sides = tagged.groupBy(*REPORT_KEY).agg(F.bit_or("_side").alias("_sides"))
    found_by = F.when(F.col("_sides") == 1, F.lit("documented")).otherwise(F.lit("literal"))
    return sides.filter(F.col("_sides") != 3).select(*REPORT_KEY, found_by.alias("found_by"))


class ReportRuns:
    """Replays the report runs of every pending delivery over one warehouse."""

    def __init__(self, wh: Warehouse, root: str | None = None, parallel_runs: int = 4):
        self.wh = wh
        self.spark = wh.spark
        self.root = root or new_work_dir(self.spark, "report-runs")
        self.parallel_runs = max(1, parallel_runs)
        ensure_checkpoint_dir(self.spark)
        self._materialize()

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        by = ["trans_day"] if "trans_day" in df.columns else []
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.spark.read.parquet(path)

    def _materialize(self) -> None:
        """Write the warehouse tables once; the independent jobs run side by side."""
        wh = self.wh
        tables = {"facts": wh.facts.withColumn("trans_day", F.to_date("trans_date")), "blacklist": wh.blacklist_facts,
                  "client_snapshots": wh.snapshots(CLIENTS),
                  **{f"hist_{s.entity}": wh.history(s) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)}}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            done = {name: pool.submit(self._write, df, name) for name, df in tables.items()}
            written = {name: f.result() for name, f in done.items()}
        self.facts = written["facts"]
        self.blacklist = written["blacklist"]
        self.client_snapshots = written["client_snapshots"]
        self.hist = {s.entity: written[f"hist_{s.entity}"] for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)}
        self.hot = find_hot_keys(self.facts.select("card_num"), "card_num", wh.hot_key_rows)

    def state(self, d: dt.date):
        day = F.lit(d).cast("date")
        facts = self.facts.filter(F.col("first_delivery") <= day)
        blacklist = self.blacklist.filter(F.col("first_delivery") <= day)
        return facts, blacklist

    def documented_batch(self, d: dt.date, prev: dt.date | None = None) -> DataFrame:
        """Run ``d``'s rows; with ``prev`` only those that run ``prev`` may not have had."""
        facts, blacklist = self.state(d)
        hot, due = self.hot, None
        if prev is not None:
            facts, due = due_operations(facts, self.hist, blacklist, prev, d), "due"
            hot = find_hot_keys(facts.select("card_num"), "card_num", self.wh.hot_key_rows)
        hits = find_hits(facts, self.hist, facts_ops.blacklist_current(blacklist), hot, state_date=d, due=due)
        return rules.report_rows(hits, report_time(d))

    def literal_batch(self, d: dt.date) -> DataFrame:
        facts, blacklist = self.state(d)
        h = {k: scd.history_state_as_of(v, d) for k, v in self.hist.items()}
        staged = self.client_snapshots.filter(F.col("snapshot_date") <= F.lit(d).cast("date"))
        clients_scd1 = scd.scd1_current(staged, CLIENTS)
        return literal.report_literal(facts, clients_scd1, h["card"], h["account"], h["client"],
                                      h["terminal"], blacklist, d, report_time(d),
                                      hot=self.hot)

    def literal_batches(self, dates, incremental: bool = True) -> list:
        """Every run's legacy rows, without those that the legacy check would find stored by earlier runs.

        These are found for all runs at once (see :mod:`cardguard.plans.literal_runs`) and written by run.
        """
        dates = list(dates)
        if not incremental or not dates:
            return [self.literal_batch(d) for d in dates]
        path = f"{self.root}/literal-batches"
        found = LiteralRuns(dates, self.facts, self.client_snapshots, self.hist, self.blacklist, self.wh.hot_key_rows).findings()
        found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run").parquet(path)
        stored = self.spark.read.schema(found.schema).parquet(path)
        return [stored.filter(F.col("run") == F.lit(d)).withColumn("report_dt", F.lit(report_time(d)).cast("timestamp_ntz"))
                .drop("run") for d in dates]

    def documented_batches(self, dates, incremental: bool = True) -> list:
        """Every run's documented rows, built side by side and written once each.

        A run's rows depend only on the stored tables as of its date (and, for
        an incremental run, on what changed since the run before), never
        on what earlier runs appended, so the runs need not wait for each
        other.  Up to ``parallel_runs`` of them are submitted at once and share
        the cluster; each result is written under the work folder, and the
        appends then read these small tables in date order.
        """
        dates = list(dates)
        prevs = [None] + dates[:-1] if incremental else [None] * len(dates)

        def build(i: int) -> DataFrame:
            path = f"{self.root}/batches/run={i:05d}"
            self.documented_batch(dates[i], prevs[i]).write.mode("overwrite").parquet(path)
            return self.spark.read.schema(BATCH_SCHEMA).parquet(path)

        with ThreadPoolExecutor(max_workers=min(self.parallel_runs, max(1, len(dates)))) as pool:
            return list(pool.map(build, range(len(dates))))

    def run(self, dates, literal_mode: bool = False, incremental: bool = True) -> DataFrame:
        """Run every date in order, appending to one report table.

        Documented runs after the first judge only the operations that may have
        new findings (see :mod:`cardguard.plans.incremental`); their rows
        are built side by side and appended one run at a time.  Literal runs
        compare with the run date; their rows are found for all runs in one pass, and
        each run's legacy duplicate check sees the previous runs' appends.
        """
        path = f"{self.root}/{'report_literal' if literal_mode else 'report'}"
        dates = list(dates)
        if literal_mode:
            batches = iter(self.literal_batches(dates, incremental))
        else:
            batches = iter(self.documented_batches(dates, incremental))
        exists = False
        for batch in batches:
            append_report(self.spark, path, batch, exists, literal_check=literal_mode)
            exists = True
        if not exists:
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        return read_report(self.spark, path)
