"""The daily load: one delivery at a time into a persistent warehouse.

Per delivery ``D`` (in date order, each once):

1. stage and check all dimension snapshots; a NULL or conflicting key or an
   empty snapshot refuses the whole delivery before anything is written;
2. write the SCD1 tables of ``D`` to new folders (``.../delivery=YYYY-MM-DD``) next
   to the previous ones; of each history write only the open versions and those
   that ``D`` closes, audit them, then publish the list of parts that make up the
   history of ``D``: its own and the closed parts of earlier deliveries;
3. read the delivery's files, validate every line, write the quarantine of
   ``D`` to a folder of its own and append unseen operations and blacklist listings (anti joins, so a retried
   run adds nothing), facts partitioned by operation day;
4. apply the documented rules to the operations that may have new findings and
   append those to the report, partitioned by report day;
5. stamp the load metadata; 6. record ``D`` as processed, last.

With several deliveries pending, a few are under way at once.  A step of ``D`` starts when
the steps that it reads from are done, so appends, metadata and records keep the date order;
the report of ``D`` reads only what came up to ``D``.

A run that stops anywhere can be rerun: folders of ``D`` are overwritten,
appends are anti joins, and the previous delivery's dimensions stay in place
until ``D`` is recorded.  Python only orchestrates the steps; every step is
a Spark job over the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.functions.columns import file_date, ts_literal
from cardguard.operators import facts as facts_ops
from cardguard.operators import quality, scd
from cardguard.operators.sequences import DEFAULT_HOT_KEY_ROWS, find_hot_keys
from cardguard.plans import rules
from cardguard.plans.findings import find_hits
from cardguard.plans.incremental import due_operations
from cardguard.plans.report import append_report, report_time
from cardguard.schemas import (ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, METADATA_START,
                               OPEN_END, PERSISTENT_TABLES, TERMINALS, DimensionSpec)
from cardguard.sources import deliveries, feeds
from cardguard.session import ensure_checkpoint_dir
from cardguard.sources.tables import BankTables, spread


# Schemas of the appended tables, so that reading one back never depends on
# a first append having written any file.
TABLE_SCHEMAS = {
    "DWH_FACT_TRANSACTIONS": "trans_id string, trans_date timestamp_ntz, card_num string, "
                             "oper_type string, amt decimal(10,2), oper_result string, "
                             "terminal string, first_delivery date, trans_day date",
    "DWH_FACT_PASSPORT_BLACKLIST": "passport_num string, entry_dt date, first_delivery date",
    "REP_FRAUD": "event_dt timestamp_ntz, passport string, fio string, phone string, "
                 "event_type string, report_dt timestamp_ntz, report_day date",
    "QUARANTINE_TRANSACTIONS": "source_file string, line_no long, reason string, raw_id string, delivery_date date",
    "QUARANTINE_BLACKLIST": "source_file string, row_no long, reason string, raw_date string, "
                            "raw_passport string, delivery_date date",
    "PROCESSED": "delivery_date date, finished_at timestamp_ntz",
}


UNDER_WAY = 3  # deliveries processed at once; a report also reads the later operations among them


@dataclass
class Steps:
    """The steps of a delivery under way."""

    staged: Future
    dimensions: Future
    facts: Future
    reported: Future


class SnapshotRefused(ValueError):
    """A snapshot that must not reach the history (NULL, conflicting or no keys)."""


class HistoryRefused(RuntimeError):
    """A history that failed its integrity audit and was not published."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class DeliveryPipeline:
    def __init__(self, tables: BankTables, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS):
        self.tables = tables
        self.spark = tables.spark
        self.root = root.rstrip("/")
        self.hot_key_rows = hot_key_rows
        self._done: list | None = None
        self._loaded: set[dt.date] = set()
        self._files: dict[dt.date, list[str]] | None = None

    # -- layout ------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def delivery_path(self, name: str, d: dt.date) -> str:
        return f"{self.root}/{name}/delivery={d.isoformat()}"

    def read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        if not _exists(self.spark, p):
            return None
        schema = TABLE_SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(p)

    def processed_dates(self) -> list:
        """Processed delivery dates (one small row per delivery), read once per run."""
        if self._done is None:
            done = self.read("PROCESSED")
            self._done = [] if done is None else sorted(
                r["delivery_date"] for r in done.select("delivery_date").distinct().collect())
        return list(self._done)

    def list_files(self) -> DataFrame:
        """List the delivered files anew, one row for each."""
        names = [r["source_file"] for r in self.tables.file_names().collect()]
        files = self.spark.createDataFrame([(n,) for n in names], "source_file string").withColumn("day", file_date("source_file"))
        self._files = {r["day"]: r["names"] for r in files.groupBy("day").agg(
            F.sort_array(F.collect_list("source_file")).alias("names")).collect()}
        return files

    def pending(self) -> list:
        manifest = deliveries.delivery_manifest(deliveries.delivery_files(self.list_files()))
        done = self.processed_dates()
        processed = deliveries.processed_frame(self.spark, done) if done else None
        rows = deliveries.pending_deliveries(manifest, processed).orderBy("seq").collect()
        return [r["delivery_date"] for r in rows]

    def delivered(self, table: str, d: dt.date | None = None) -> DataFrame:
        """The lines of the files dated ``d``, or of all files; a delivery does not read what others brought."""
        if d is None:
            return self.tables.table(table)
        if self._files is None:
            self.list_files()
        return self.tables.lines_of(table, self._files.get(d, []))

    def quarantine(self, rejects: DataFrame, name: str, d: dt.date | None = None) -> None:
        """Replace the rejects of ``d``, also by none, and leave those of other deliveries; without ``d``, replace all."""
        if d is None:
            rejects = rejects.withColumn("delivery_date", file_date("source_file"))
            rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                "delivery_date").parquet(self.path(name))
        else:
            rejects.write.mode("overwrite").parquet(f"{self.path(name)}/delivery_date={d.isoformat()}")

    # -- one delivery ------------------------------------------------------
    def _loaded_before(self, d: dt.date) -> list:
        """Deliveries before ``d`` that are processed, or loaded by this run and still to be reported."""
        return sorted(x for x in self._loaded.union(self.processed_dates()) if x < d)

    def _previous(self, name: str, before: dt.date) -> DataFrame | None:
        done = self._loaded_before(before)
        if not done:
            return None
        return self.spark.read.parquet(self.delivery_path(name, done[-1]))

    def _stage(self, spec: DimensionSpec, d: dt.date) -> DataFrame:
        day = F.lit(d).cast("date")
        if spec is TERMINALS:
            rows = feeds.read_terminals(self.delivered("terminal_files", d))
            staged = scd.stage_snapshots(rows, spec, date_col="delivery_date")
        else:
            raw = {CARDS.entity: self.tables.card_snapshots,
                   ACCOUNTS.entity: self.tables.account_snapshots,
                   CLIENTS.entity: self.tables.client_snapshots}[spec.entity]
            staged = scd.stage_snapshots(raw.filter(F.col("snapshot_date") == day), spec)
        ensure_checkpoint_dir(self.spark)
        staged = staged.checkpoint()  # checked here, then read for each table it goes into
        summary = (staged.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.count(F.lit(1)).alias("keys"),
                        F.count_if(F.col(spec.key).isNull()).alias("null_keys"),
                        F.count_if(F.col("_n") > 1).alias("conflicting_keys"))).first()
        if summary["keys"] == 0:
            raise SnapshotRefused(f"{spec.entity} snapshot {d} is empty")
        if summary["null_keys"] or summary["conflicting_keys"]:
            raise SnapshotRefused(f"{spec.entity} snapshot {d}: {summary.asDict()}")
        return staged

    def stage(self, d: dt.date) -> dict[str, DataFrame]:
        """The checked snapshots of ``d`` by entity; raises before anything is written.

        The dimensions are independent, so their Spark jobs are submitted from
        parallel threads and share the cluster.
        """
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            return dict(zip((spec.entity for spec in DIMENSIONS),
                            pool.map(lambda spec: self._stage(spec, d), DIMENSIONS), strict=True))

    def load_dimensions(self, d: dt.date, staged: dict[str, DataFrame]) -> None:
        """Write the four dimensions of ``d``, side by side."""
        self.processed_dates()
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            for f in [pool.submit(self.load_dimension, spec, d, staged[spec.entity]) for spec in DIMENSIONS]:
                f.result()
        self._loaded.add(d)

    def load_dimension(self, spec: DimensionSpec, d: dt.date, staged: DataFrame) -> None:
        if spec.current_table:
            prev = self._previous(spec.current_table, d)
            scd.scd1_upsert(prev, staged, spec).write.mode("overwrite").parquet(
                self.delivery_path(spec.current_table, d))
        before = self._loaded_before(d)
        parts = self._history_parts(spec, before[-1]) if before else []
        closed = [p for p in parts if p.endswith("closed")]
        current = (self._read_parts(spec, [p for p in parts if p not in closed]) if parts
                   else scd.empty_history(self.spark, spec, staged.schema))
        self._write_history(scd.scd2_apply(current, staged, spec, d), spec, d, closed)

    def _history_parts(self, spec: DimensionSpec, d: dt.date) -> list[str]:
        """The folders that make up the history of ``d``: one of open versions, one per delivery that closed any."""
        listed = self.spark.read.schema("part string").parquet(self.delivery_path(f"{spec.history_table}_PARTS", d))
        return [r["part"] for r in listed.collect()]

    def _read_parts(self, spec: DimensionSpec, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(spec.history_table)}/{part}" for part in parts])

    def history(self, spec: DimensionSpec, d: dt.date) -> DataFrame:
        """The history as loading ``d`` left it."""
        return self._read_parts(spec, self._history_parts(spec, d))

    def _write_history(self, versions: DataFrame, spec: DimensionSpec, d: dt.date, closed: list[str]) -> None:
        """Write ``versions`` as the parts of ``d``; with the ``closed`` parts of others they are its history.

        Closed versions never change, so they are written once.  The list of parts comes
        last: until then readers of ``d`` see what was there before.
        """
        out = self.delivery_path(spec.history_table, d)
        state = F.when(F.col("effective_to") == ts_literal(OPEN_END), "open").otherwise("closed")
        (versions.withColumn("state", state).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("state").parquet(out))
        self._audit(self.spark.read.parquet(out), spec)
        own = [f"state={s}" for s in ("open", "closed") if _exists(self.spark, f"{out}/state={s}")]
        parts = [f"delivery={d.isoformat()}/{part}" for part in own] + closed
        self.spark.createDataFrame([(part,) for part in parts], "part string").coalesce(1).write.mode(
            "overwrite").parquet(self.delivery_path(f"{spec.history_table}_PARTS", d))

    def _audit(self, history: DataFrame, spec: DimensionSpec) -> None:
        bad = quality.history_problems(history, spec).limit(1).collect()
        if bad:
            raise HistoryRefused(f"{spec.history_table}: {bad[0].asDict()}")

    def load_facts(self, d: dt.date, wait: Callable[[], None] = lambda: None) -> None:
        """Append both fact tables of ``d`` (independent, so in parallel), once ``wait`` returns."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(self.load_transactions, d, wait), pool.submit(self.load_blacklist, d, wait)]:
                f.result()

    def parsed_transactions(self, d: dt.date | None = None) -> DataFrame:
        return feeds.parse_transaction_lines(spread(self.delivered("txn_feed", d), uneven=d is not None))

    def check_transactions(self, d: dt.date | None = None, parsed: DataFrame | None = None) -> DataFrame:
        """Quarantine the lines of ``d``, or of every delivery, that cannot be loaded.

        Returns the others, copies included; the fact table holds an operation once anyway.
        """
        parsed = self.parsed_transactions(d) if parsed is None else parsed
        self.quarantine(feeds.rejected_transactions(parsed).distinct(), "QUARANTINE_TRANSACTIONS", d)
        return feeds.valid_transactions(parsed)

    def load_transactions(self, d: dt.date | None = None, wait: Callable[[], None] = lambda: None) -> None:
        """Append the new operations of ``d``, or of every delivery at once with the first that brought each.

        The lines are read and checked before ``wait``, which returns when earlier deliveries are stored.
        """
        parsed = self.parsed_transactions(d)
        if d is not None:  # read for its rejects, its days and its operations
            parsed = parsed.persist()
        valid = self.check_transactions(d, parsed)
        wait()
        (facts_ops.new_operations(facts_ops.operations_table(valid), self.read("DWH_FACT_TRANSACTIONS"), valid)
         .hint("rebalance", "trans_day").write.mode("append").partitionBy("trans_day").parquet(self.path("DWH_FACT_TRANSACTIONS")))
        if d is not None:
            parsed.unpersist()

    def check_blacklist(self, d: dt.date | None = None) -> DataFrame:
        """Quarantine the workbook rows of ``d``, or of every delivery, that are no listing; returns the others."""
        rows = self.delivered("blacklist_files", d)
        self.quarantine(feeds.blacklist_rejects(rows), "QUARANTINE_BLACKLIST", d)
        return feeds.read_blacklist(rows)

    def load_blacklist(self, d: dt.date | None = None, wait: Callable[[], None] = lambda: None) -> None:
        """Append the new listings of ``d``, or of every delivery at once; ``wait`` as in :meth:`load_transactions`."""
        batch = facts_ops.blacklist_table(self.check_blacklist(d))
        wait()
        target = self.read("DWH_FACT_PASSPORT_BLACKLIST")
        (facts_ops.new_rows(batch, target, ("passport_num", "entry_dt"))
         .write.mode("append").parquet(self.path("DWH_FACT_PASSPORT_BLACKLIST")))

    def rebuild_current(self, spec: DimensionSpec, staged: DataFrame) -> DataFrame:
        """Write the SCD1 table after all ``staged`` snapshots, as that of the last one, and return it."""
        table, last = scd.scd1_current(staged, spec), self._last_day(staged)
        if last is None:
            return table
        out = self.delivery_path(spec.current_table, last)
        table.write.mode("overwrite").parquet(out)
        return self.spark.read.schema(table.schema).parquet(out)

    def rebuild_history(self, spec: DimensionSpec, staged: DataFrame) -> DataFrame:
        """Write the history after all ``staged`` snapshots, as that of the last one, audit and return it.

        All closed versions then stand in one part, whatever number of deliveries closed them.
        """
        history, last = scd.history_from_snapshots(staged, spec), self._last_day(staged)
        if last is None:
            return history
        self._write_history(history, spec, last, [])
        return self.history(spec, last)

    def _last_day(self, staged: DataFrame) -> dt.date | None:
        return staged.agg(F.max("snapshot_date")).first()[0]

    def report(self, d: dt.date) -> None:
        """Append run ``d``'s new findings, from what was delivered up to ``d``."""
        earlier = [x for x in self.processed_dates() if x < d]
        self.append_findings(d, self.findings(d, earlier[-1] if earlier else None))

    def append_findings(self, d: dt.date, found: DataFrame) -> None:
        path = self.path("REP_FRAUD")
        append_report(self.spark, path, found, _exists(self.spark, path))

    def findings(self, d: dt.date, prev: dt.date | None) -> DataFrame:
        """The report rows of run ``d`` that the report may lack.

        After the first run only operations that may have findings which the previous
        run ``prev`` had not are judged; the rest are in the report by then.
        """
        ensure_checkpoint_dir(self.spark)
        delivered = F.col("first_delivery") <= F.lit(d).cast("date")
        facts = self.read("DWH_FACT_TRANSACTIONS").filter(delivered)
        hist = {s.entity: self.history(s, d) for s in DIMENSIONS}
        listings = self.read("DWH_FACT_PASSPORT_BLACKLIST").filter(delivered)
        due = None
        if prev:
            facts, due = due_operations(facts, hist, listings, prev, d), "due"
        hot = find_hot_keys(facts.select("card_num"), "card_num", self.hot_key_rows)
        hits = find_hits(facts, hist, facts_ops.blacklist_current(listings), hot, due=due)
        return rules.report_rows(hits, report_time(d))

    def write_findings(self, d: dt.date, prev: dt.date | None) -> DataFrame:
        """Write the findings of ``d`` to a folder of their own, for a report that earlier runs still extend."""
        found, out = self.findings(d, prev), self.delivery_path("NEW_FINDINGS", d)
        found.write.mode("overwrite").parquet(out)
        return self.spark.read.schema(found.schema).parquet(out)

    def stamp_metadata(self, d: dt.date) -> None:
        run_ts = report_time(d)
        rows = [(name, run_ts if _exists(self.spark, self.path(name)) else METADATA_START)
                for name in PERSISTENT_TABLES]
        meta = self.spark.createDataFrame(rows, "tbl_name string, last_update timestamp_ntz")
        prev = self._previous("META_TABLE", d)
        if prev is not None:
            stamped = {n for n, _ in rows if _exists(self.spark, self.path(n))}
            keep = prev.filter(~F.col("tbl_name").isin(list(stamped)))
            meta = meta.filter(F.col("tbl_name").isin(list(stamped))).unionByName(keep)
        meta.write.mode("overwrite").parquet(self.delivery_path("META_TABLE", d))

    def record(self, d: dt.date) -> None:
        self.spark.createDataFrame([(d, report_time(d))],
                                   "delivery_date date, finished_at timestamp_ntz") \
            .write.mode("append").parquet(self.path("PROCESSED"))
        self._done = sorted(set(self.processed_dates()) | {d})

    def load_delivery(self, d: dt.date) -> None:
        staged = self.stage(d)
        # the facts never read a dimension, so the two loads run side by side
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(self.load_dimensions, d, staged), pool.submit(self.load_facts, d)]:
                f.result()

    def report_delivery(self, d: dt.date, found: DataFrame | None = None) -> None:
        """Append the findings of ``d`` (``found``, if they are written already), then stamp and record it."""
        if found is None:
            self.report(d)
        else:
            self.append_findings(d, found)
        self.stamp_metadata(d)
        self.record(d)

    def run_delivery(self, d: dt.date) -> None:
        self.load_delivery(d)
        self.report_delivery(d)

    def start(self, pool: ThreadPoolExecutor, d: dt.date, prev: dt.date | None, before: Steps | None,
              room: Future | None) -> Steps:
        """Submit the steps of ``d``; each waits for what it reads.

        ``before`` are the steps of the delivery before ``d`` in this run, ``prev`` is the date of the
        last one before ``d`` in any run.  Nothing starts until ``room`` is done.  A step that fails
        fails all that wait for it, so nothing of later deliveries is written after a refused one.
        """
        def wait(*names: str) -> None:
            for name in names if before else ():
                getattr(before, name).result()

        def stage() -> dict[str, DataFrame]:
            wait("staged")
            if room:
                room.result()
            return self.stage(d)

        def load_dimensions() -> None:
            checked = staged.result()
            wait("dimensions")
            self.load_dimensions(d, checked)

        def load_facts() -> None:
            staged.result()
            self.load_facts(d, lambda: wait("facts", "dimensions"))

        def find() -> DataFrame:
            dimensions.result(), facts.result()
            return self.write_findings(d, prev)

        def report() -> None:
            found = findings.result()
            wait("reported")
            self.report_delivery(d, found)

        staged = pool.submit(stage)
        dimensions, facts = pool.submit(load_dimensions), pool.submit(load_facts)
        findings = pool.submit(find)
        return Steps(staged, dimensions, facts, pool.submit(report))

    def run_pending(self, limit: int | None = None) -> list:
        """Process the pending deliveries in date order, a few of them at once."""
        todo = self.pending()
        if limit is not None:
            todo = todo[:limit]
        processed, steps = self.processed_dates(), []
        with ThreadPoolExecutor(max_workers=5 * UNDER_WAY) as pool:  # a thread for each step under way
            for i, d in enumerate(todo):
                prev = max((x for x in [*processed, *todo[:i]] if x < d), default=None)
                room = steps[-UNDER_WAY].reported if i >= UNDER_WAY else None
                steps.append(self.start(pool, d, prev, steps[-1] if steps else None, room))
            for step in steps:
                step.reported.result()
        return todo

    # -- published views ---------------------------------------------------
    def report_table(self) -> DataFrame:
        rep = self.read("REP_FRAUD")
        if rep is None:
            return self.spark.createDataFrame(
                [], "event_dt timestamp_ntz, passport string, fio string, phone string, "
                    "event_type string, report_dt timestamp_ntz")
        return rep.select("event_dt", "passport", "fio", "phone", "event_type", "report_dt")

    def metadata(self) -> DataFrame:
        done = self.processed_dates()
        if not done:
            return self.spark.createDataFrame([(n, METADATA_START) for n in PERSISTENT_TABLES],
                                              "tbl_name string, last_update timestamp_ntz")
        return self.spark.read.parquet(self.delivery_path("META_TABLE", done[-1]))

    def row_counts(self) -> DataFrame:
        """Rows per warehouse table as of the last processed delivery."""
        done = self.processed_dates()
        parts = []
        for name in ("DWH_FACT_TRANSACTIONS", "DWH_FACT_PASSPORT_BLACKLIST", "REP_FRAUD"):
            df = self.read(name)
            if df is not None:
                parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                             .select(F.lit(name).alias("tbl_name"), "n_rows"))
        if done:
            for spec in DIMENSIONS:
                tables = {spec.history_table: self.history(spec, done[-1])}
                if spec.current_table:
                    tables[spec.current_table] = self.spark.read.parquet(self.delivery_path(spec.current_table, done[-1]))
                for name, df in tables.items():
                    parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                                 .select(F.lit(name).alias("tbl_name"), "n_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
