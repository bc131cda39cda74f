"""Named jobs: each takes a session and the folder holding the delivered
tables (``txn_feed``, ``terminal_files``, ``blacklist_files``,
``card_snapshots``, ``account_snapshots``, ``client_snapshots`` as Parquet)
and returns a DataFrame.  Jobs that persist tables write under a new folder
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import midnight, seconds_between
from cardguard.operators import facts as facts_ops
from cardguard.operators import backfill, quality, scd
from cardguard.operators.graph import linked_groups
from cardguard.operators.sequences import running_max, with_neighbors
from cardguard.plans import literal, rules
from cardguard.plans.pipeline import DeliveryPipeline
from cardguard.plans.report import ReportRuns, report_diff
from cardguard.plans.enrich import enrich, with_terminal_city
from cardguard.plans.findings import find_hits
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, TERMINALS
from cardguard.session import apply_defaults, ensure_checkpoint_dir, new_work_dir
from cardguard.sources import deliveries, feeds
from cardguard.sources.tables import BankTables

RUN_DATE = dt.date(2024, 3, 8)
REPORT_DT = dt.datetime(2024, 3, 9)
MISSED_DATES = tuple(dt.date(2024, 2, 28) + dt.timedelta(days=i) for i in range(5))
AS_OF_DEFAULT = dt.datetime(2024, 3, 5, 12, 0, 0)


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    apply_defaults(spark)
    return Warehouse(BankTables(spark, tables_dir))


def _written_current(spark, tables_dir, spec) -> DataFrame:
    """Write the SCD1 table after every snapshot and return it."""
    p = _pipeline(spark, tables_dir, spec.current_table)
    return p.rebuild_current(spec, Warehouse(p.tables).snapshots(spec))


def _written_history(spark, tables_dir, spec) -> DataFrame:
    """Write the history after every snapshot, audit it and return it."""
    p = _pipeline(spark, tables_dir, spec.history_table)
    return p.rebuild_history(spec, Warehouse(p.tables).snapshots(spec)).select(*scd.history_columns(spec))


# -- sources ----------------------------------------------------------------

def read_transactions_csv(spark, tables_dir):
    return warehouse(spark, tables_dir).transactions


def transaction_rejects(spark, tables_dir):
    """Check every delivered line and return the quarantine table."""
    p = _pipeline(spark, tables_dir, "transaction-rejects")
    p.check_transactions()
    return p.read("QUARANTINE_TRANSACTIONS").drop("delivery_date")


def read_terminals_xlsx(spark, tables_dir):
    return warehouse(spark, tables_dir).terminal_rows


def read_blacklist_xlsx(spark, tables_dir):
    """The valid workbook rows; the others are written to a quarantine table."""
    return _pipeline(spark, tables_dir, "blacklist-rows").check_blacklist()


def _files(wh: Warehouse) -> DataFrame:
    return deliveries.delivery_files(wh.tables.txn_feed, wh.tables.terminal_files,
                                     wh.tables.blacklist_files)


def delivery_manifest(spark, tables_dir):
    return deliveries.delivery_manifest(_files(warehouse(spark, tables_dir)))


def pending_deliveries(spark, tables_dir, processed=()):
    manifest = deliveries.delivery_manifest(_files(warehouse(spark, tables_dir)))
    done = deliveries.processed_frame(spark, processed) if processed else None
    return deliveries.pending_deliveries(manifest, done)


def late_arrivals(spark, tables_dir):
    return feeds.late_arrivals(warehouse(spark, tables_dir).transactions)


def duplicate_lines(spark, tables_dir):
    return feeds.duplicate_lines(warehouse(spark, tables_dir).tables.txn_feed)


def load_audit(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return deliveries.load_audit(wh.txn_parsed, wh.terminal_rows, wh.blacklist_parsed)


# -- facts ------------------------------------------------------------------

def fact_transactions_append(spark, tables_dir):
    """Append every delivery's operations to a new fact table, partitioned by day, and return it."""
    p = _pipeline(spark, tables_dir, "transactions")
    p.load_transactions()
    return p.read("DWH_FACT_TRANSACTIONS").drop("trans_day")


def fact_blacklist_append(spark, tables_dir):
    """Append every delivery's listings to a new blacklist table and return it."""
    p = _pipeline(spark, tables_dir, "blacklist")
    p.load_blacklist()
    return p.read("DWH_FACT_PASSPORT_BLACKLIST")


def blacklist_current(spark, tables_dir):
    return warehouse(spark, tables_dir).blacklist_current


def conflicting_transaction_ids(spark, tables_dir):
    return facts_ops.conflicting_ids(warehouse(spark, tables_dir).facts)


# -- dimensions -------------------------------------------------------------

def dim_cards_current(spark, tables_dir):
    return _written_current(spark, tables_dir, CARDS)


def dim_accounts_current(spark, tables_dir):
    return _written_current(spark, tables_dir, ACCOUNTS)


def dim_clients_current(spark, tables_dir):
    return _written_current(spark, tables_dir, CLIENTS)


def scd2_cards(spark, tables_dir):
    return _written_history(spark, tables_dir, CARDS)


def scd2_accounts(spark, tables_dir):
    return _written_history(spark, tables_dir, ACCOUNTS)


def scd2_clients(spark, tables_dir):
    return _written_history(spark, tables_dir, CLIENTS)


def scd2_terminals(spark, tables_dir):
    return _written_history(spark, tables_dir, TERMINALS)


def scd2_as_of(spark, tables_dir, as_of=AS_OF_DEFAULT):
    h = warehouse(spark, tables_dir).history(CLIENTS)
    return scd.as_of_view(h, as_of).select(CLIENTS.key, *CLIENTS.tracked)


def history_integrity_check(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    out = None
    for spec in DIMENSIONS:
        p = quality.history_problems(wh.history(spec), spec)
        out = p if out is None else out.unionByName(p)
    return out


def backfill_snapshots(spark, tables_dir, missed=MISSED_DATES):
    """Repair histories built without the snapshots of some days; returns the versions that change.

    The histories before and after are written side by side in a new folder.
    """
    wh = warehouse(spark, tables_dir)
    folder = new_work_dir(spark, "backfill")
    late = F.col("snapshot_date").isin(list(missed))
    out = None
    for spec in DIMENSIONS:
        staged = wh.snapshots(spec)
        path = f"{folder}/{spec.history_table}"
        scd.history_from_snapshots(staged.filter(~late), spec).write.parquet(f"{path}/before")
        before = spark.read.parquet(f"{path}/before")
        days = staged.filter(~late).select("snapshot_date").distinct()
        backfill.repair_history(before, days, staged.filter(late), spec).write.parquet(f"{path}/after")
        changes = backfill.changed_versions(before, spark.read.parquet(f"{path}/after"), spec)
        out = changes if out is None else out.unionByName(changes)
    return out


def terminal_city_changes(spark, tables_dir):
    h = warehouse(spark, tables_dir).history(TERMINALS)
    return quality.column_changes(h, "terminal_id", "terminal_city", "city")


def scd1_classify(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    out = None
    for spec in (CARDS, ACCOUNTS, CLIENTS):
        c = scd.scd1_classify(wh.snapshots(spec), spec)
        out = c if out is None else out.unionByName(c)
    return out


def snapshot_diff(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    out = None
    for spec in DIMENSIONS:
        d = scd.snapshot_diff(wh.snapshots(spec), spec)
        out = d if out is None else out.unionByName(d)
    return out


def validate_snapshots(spark, tables_dir):
    t = warehouse(spark, tables_dir).tables
    return quality.validate_snapshots(t.card_snapshots, t.account_snapshots, t.client_snapshots)


# -- enrichment and documented rules ----------------------------------------

def enriched_operations(wh: Warehouse, state_date=None) -> DataFrame:
    return enrich(wh.facts, *(wh.history(s) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)),
                  state_date=state_date)


def enrich_transactions(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return enriched_operations(wh).drop("first_delivery")


def fraud_passport(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return rules.passport_hits(enriched_operations(wh), wh.blacklist_current)


def fraud_account(spark, tables_dir):
    return rules.account_hits(enriched_operations(warehouse(spark, tables_dir)))


def fraud_city(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return rules.city_hits(enriched_operations(wh), hot=wh.hot_cards)


def fraud_amount_probe(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return rules.amount_probe_hits(enriched_operations(wh), hot=wh.hot_cards)


def shared_enriched(wh: Warehouse, state_date=None) -> DataFrame:
    """Enriched operations computed once for jobs that read them all several times.

    A reliable checkpoint (under the session's checkpoint directory) cuts the
    lineage so the joins run once.
    """
    ensure_checkpoint_dir(wh.spark)
    return enriched_operations(wh, state_date).checkpoint()


def fraud_report_hits(wh: Warehouse) -> DataFrame:
    return find_hits(wh.facts.drop("first_delivery"), {s.entity: wh.history(s) for s in DIMENSIONS},
                     wh.blacklist_current, hot=wh.hot_cards)


def fraud_report(spark, tables_dir, report_dt=REPORT_DT):
    return rules.report_rows(fraud_report_hits(warehouse(spark, tables_dir)), report_dt)


def fraud_summary_by_type_day(spark, tables_dir):
    report = fraud_report(spark, tables_dir)
    return (report.groupBy(F.to_date("event_dt").alias("event_day"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_findings"),
                 F.count_distinct("passport").alias("n_passports")))


def fraud_clients_summary(spark, tables_dir):
    report = fraud_report(spark, tables_dir).filter(F.col("passport").isNotNull())
    return (report.groupBy("passport")
            .agg(F.count(F.lit(1)).alias("n_findings"),
                 F.count_distinct("event_type").alias("n_types"),
                 F.min("event_dt").alias("first_event"), F.max("event_dt").alias("last_event")))


# -- card sequences ---------------------------------------------------------

def card_next_operation(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    known = with_terminal_city(wh.facts, wh.history(TERMINALS)).filter(F.col("terminal_city").isNotNull())
    seq = with_neighbors(known, "card_num", rules.CARD_ORDER,
                         ["trans_id", "trans_date", "terminal_city"], leads=1,
                         hot=wh.hot_cards, time_col="trans_date")
    return seq.select("trans_id", "trans_date", "card_num", "amt",
                      F.col("terminal_city").alias("city"),
                      F.col("next1_trans_id").alias("next_trans_id"),
                      F.col("next1_trans_date").alias("next_trans_date"),
                      F.col("next1_terminal_city").alias("next_city"),
                      seconds_between("trans_date", "next1_trans_date").alias("gap_seconds"))


def card_previous_operations(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    seq = with_neighbors(wh.facts, "card_num", rules.CARD_ORDER,
                         ["oper_result", "amt", "trans_date"], lags=3, hot=wh.hot_cards,
                         time_col="trans_date")
    previous = []
    for i in (1, 2, 3):
        previous += [F.col(f"prev{i}_oper_result").alias(f"prev_result_{i}"),
                     F.col(f"prev{i}_amt").alias(f"prev_amt_{i}")]
    return seq.select("trans_id", "trans_date", "card_num", "amt", "oper_result", *previous,
                      F.col("prev3_trans_date").alias("prev_date_3"))


def multi_city_cards(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    e = with_terminal_city(wh.facts, wh.history(TERMINALS))
    return (e.groupBy("card_num").agg(F.count_distinct("terminal_city").alias("n_cities"))
            .filter(F.col("n_cities") > 1))


def card_session_windows(spark, tables_dir, gap: int = 3600):
    wh = warehouse(spark, tables_dir)
    e = with_terminal_city(wh.facts, wh.history(TERMINALS))
    seq = with_neighbors(e, "card_num", rules.CARD_ORDER, ["trans_date"], lags=1,
                         hot=wh.hot_cards, time_col="trans_date")
    starts = F.col("prev1_trans_date").isNull() | (
        seconds_between("prev1_trans_date", "trans_date") > gap)
    seq = seq.withColumn("_start", F.when(starts, F.col("trans_date")))
    seq = running_max(seq, "card_num", rules.CARD_ORDER, "_start", "session_start",
                      hot=wh.hot_cards, time_col="trans_date")
    return (seq.groupBy("card_num", "session_start")
            .agg(F.max("trans_date").alias("session_end"), F.count(F.lit(1)).alias("n_ops"),
                 F.count_if(F.col("oper_result") == "REJECT").alias("n_rejects"),
                 F.count_distinct("terminal_city").alias("n_cities")))


# -- current-state analytics ------------------------------------------------

def _current(wh: Warehouse, spec, at) -> DataFrame:
    return scd.as_of_view(wh.history(spec), at)


def expired_accounts(spark, tables_dir, as_of=RUN_DATE):
    wh = warehouse(spark, tables_dir)
    t = dt.datetime.combine(as_of, dt.time())
    accounts = _current(wh, ACCOUNTS, t)
    cards = (_current(wh, CARDS, t).groupBy("account_num")
             .agg(F.count(F.lit(1)).alias("n_cards")))
    expired = accounts.filter(F.col("valid_to").isNotNull()
                              & (F.col("valid_to") <= F.lit(as_of).cast("date")))
    return (expired.join(cards, "account_num", "left")
            .select("account_num", "valid_to", "client",
                    F.coalesce("n_cards", F.lit(0)).alias("n_cards")))


def flagged_passports(spark, tables_dir, as_of=RUN_DATE):
    wh = warehouse(spark, tables_dir)
    t = dt.datetime.combine(as_of, dt.time())
    d = F.lit(as_of).cast("date")
    clients = _current(wh, CLIENTS, t)
    bl = (wh.blacklist_current.filter(F.col("first_entry_dt") <= d)
          .select(F.col("passport_num").alias("_bl"), F.lit(True).alias("_listed")))
    j = clients.join(bl, clients["passport_num"] == bl["_bl"], "left")
    expired = F.col("passport_valid_to").isNotNull() & (F.col("passport_valid_to") <= d)
    listed = F.coalesce("_listed", F.lit(False))
    reason = (F.when(expired & listed, F.lit("both")).when(expired, F.lit("expired"))
              .when(listed, F.lit("blacklisted")))
    return (j.select("client_id", "passport_num", "passport_valid_to", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def dormant_accounts(spark, tables_dir, at=dt.datetime(2024, 3, 8)):
    wh = warehouse(spark, tables_dir)
    accounts = _current(wh, ACCOUNTS, at).select("account_num", "client")
    cards = _current(wh, CARDS, at).select("card_num", "account_num")
    used = wh.valid_lines.select("card_num").distinct().withColumn("_used", F.lit(True))
    per_account = (cards.join(used, "card_num", "left")
                   .groupBy("account_num")
                   .agg(F.max(F.coalesce("_used", F.lit(False))).alias("_any_used")))
    j = accounts.join(per_account, "account_num", "left")
    reason = (F.when(F.col("_any_used").isNull(), F.lit("no_card"))
              .when(~F.col("_any_used"), F.lit("no_operation")))
    return j.select("account_num", "client", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def cards_per_client(spark, tables_dir, at=dt.datetime(2024, 3, 8)):
    wh = warehouse(spark, tables_dir)
    clients = _current(wh, CLIENTS, at).select("client_id")
    accounts = _current(wh, ACCOUNTS, at).select("account_num", F.col("client").alias("client_id"))
    cards = (_current(wh, CARDS, at).groupBy("account_num")
             .agg(F.count(F.lit(1)).alias("_cards")))
    per_client = (accounts.join(cards, "account_num", "left")
                  .groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("n_accounts"),
                       F.sum(F.coalesce("_cards", F.lit(0))).alias("n_cards")))
    return (clients.join(per_client, "client_id", "left")
            .select("client_id", F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
                    F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards")))


def linked_client_groups(spark, tables_dir):
    clients = warehouse(spark, tables_dir).current(CLIENTS)
    return linked_groups(clients, "client_id", ["passport_num", "phone"])


# -- approximate monitoring -------------------------------------------------

def approx_cards_per_city_day(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    e = with_terminal_city(wh.facts, wh.history(TERMINALS)).filter(
        F.col("terminal_city").isNotNull())
    return (e.groupBy("terminal_city", F.to_date("trans_date").alias("day"))
            .agg(F.approx_count_distinct("card_num", 0.01).cast("double").alias("n_cards_est")))


def amount_quantiles_by_oper_type(spark, tables_dir):
    f = warehouse(spark, tables_dir).facts.filter(
        (F.col("oper_result") == "SUCCESS") & F.col("oper_type").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], 10000)
    return (f.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n_ops"), q.alias("_q"))
            .select("oper_type", "n_ops",
                    *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_top_terminals(spark, tables_dir, min_share: float = 0.01):
    f = warehouse(spark, tables_dir).facts.filter(F.col("terminal").isNotNull())
    ensure_checkpoint_dir(spark)
    counts = f.groupBy("terminal").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    # One total over the per-terminal counts (one row per terminal).
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.filter(F.col("_n") >= F.lit(min_share * total))
            .select("terminal", F.col("_n").cast("double").alias("n_ops_est"),
                    (F.col("_n") / F.lit(float(total) if total else 1.0)).alias("share_est")))


def hot_card_monitor(spark, tables_dir, min_share: float = 0.01):
    """Cards whose operations on a day reach ``min_share`` of all that day's operations.

    Corporate cards used bank-wide show up here, and so does any card whose
    sequence the rules will split into time buckets.  Counts per card and
    day are combined map-side, so a hot card adds one row per task to the
    shuffle; the day totals hold one row per calendar day and are broadcast.
    """
    f = warehouse(spark, tables_dir).facts
    per_card = (f.groupBy(F.to_date("trans_date").alias("event_day"), "card_num")
                .agg(F.count(F.lit(1)).alias("n_ops")))
    per_day = per_card.groupBy("event_day").agg(F.sum("n_ops").alias("day_ops"))
    share = F.col("n_ops") / F.col("day_ops")
    return (per_card.join(F.broadcast(per_day), "event_day")
            .filter(share >= F.lit(min_share))
            .select("event_day", "card_num", "n_ops", "day_ops", share.alias("share")))


def orphan_operations(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    e = enrich(wh.facts, *(wh.history(s) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)),
               keep_flags=True)
    level = (F.when(~F.col("_card_matched"), F.lit("card"))
             .when(~F.col("_account_matched"), F.lit("account"))
             .when(~F.col("_client_matched"), F.lit("client")))
    terminal = F.when(~F.col("_terminal_matched"), F.lit("terminal"))
    misses = F.filter(F.array(level, terminal), lambda x: x.isNotNull())
    return (e.select("trans_id", "trans_date", "card_num", "terminal",
                     F.explode(misses).alias("missing")).distinct())


# -- literal (legacy parity) rules ------------------------------------------

def _literal_inputs(wh: Warehouse, shared: bool = False):
    """Facts, SCD1 clients, histories and listings for the literal rules.

    With ``shared`` the facts and histories, each read by several rules, are
    checkpointed once so they are not rebuilt from the snapshots per rule.
    """
    hist = {s.entity: wh.history(s) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)}
    facts = wh.facts
    if shared:
        ensure_checkpoint_dir(wh.spark)
        # the five checkpoints are independent jobs; submit them side by side
        with ThreadPoolExecutor(max_workers=len(hist) + 1) as pool:
            done = {k: pool.submit(v.checkpoint) for k, v in hist.items()}
            facts_done = pool.submit(facts.checkpoint)
            hist = {k: f.result() for k, f in done.items()}
            facts = facts_done.result()
    return facts, wh.current(CLIENTS), hist, wh.blacklist_facts


def fraud_passport_literal(spark, tables_dir, run_date=RUN_DATE):
    facts, clients, h, bl = _literal_inputs(warehouse(spark, tables_dir))
    return literal.passport_literal(facts, clients, h["account"], h["card"], bl, run_date)


def fraud_account_literal(spark, tables_dir, run_date=RUN_DATE):
    facts, clients, h, _ = _literal_inputs(warehouse(spark, tables_dir))
    return literal.account_literal(facts, clients, h["account"], h["card"], run_date)


def fraud_city_literal(spark, tables_dir):
    facts, _, h, _ = _literal_inputs(warehouse(spark, tables_dir))
    return literal.city_literal(facts, h["terminal"], h["card"], h["account"], h["client"])


def fraud_amount_probe_literal(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    facts, _, h, _ = _literal_inputs(wh)
    return literal.amount_probe_literal(facts, h["card"], h["account"], h["client"],
                                        hot=wh.hot_cards)


def fraud_report_literal(spark, tables_dir, run_date=RUN_DATE, report_dt=REPORT_DT):
    wh = warehouse(spark, tables_dir)
    facts, clients, h, bl = _literal_inputs(wh, shared=True)
    return literal.report_literal(facts, clients, h["card"], h["account"], h["client"],
                                  h["terminal"], bl, run_date, report_dt, hot=wh.hot_cards)


def fraud_report_diff(spark, tables_dir, run_date=RUN_DATE, report_dt=REPORT_DT):
    """Findings of one run that the documented and the legacy rules disagree on.

    ``found_by`` names the only report that holds the finding: ``documented``
    for a finding the legacy job misses (for instance a change from NULL it
    cannot see), ``literal`` for one only the legacy job makes.  This is the
    list to review before the legacy report is retired.
    """
    wh = warehouse(spark, tables_dir)
    facts, clients, h, bl = _literal_inputs(wh, shared=True)  # both reports read the same stored tables
    documented = find_hits(facts.drop("first_delivery"), h, facts_ops.blacklist_current(bl), hot=wh.hot_cards)
    legacy = literal.report_literal(facts, clients, h["card"], h["account"], h["client"], h["terminal"], bl,
                                    run_date, report_dt, hot=wh.hot_cards)
    return report_diff(rules.report_rows(documented, report_dt), legacy)


# -- accumulated report -----------------------------------------------------

def pending_dates(spark, tables_dir, processed=()) -> list:
    """Delivery dates to run, in order (one small row per delivery)."""
    rows = pending_deliveries(spark, tables_dir, processed).orderBy("seq").collect()
    return [r["delivery_date"] for r in rows]


def report_append(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return ReportRuns(wh).run(pending_dates(spark, tables_dir))


def report_append_literal(spark, tables_dir):
    wh = warehouse(spark, tables_dir)
    return ReportRuns(wh).run(pending_dates(spark, tables_dir), literal_mode=True)


# -- the persistent daily pipeline ------------------------------------------

def _pipeline(spark, tables_dir, name: str) -> DeliveryPipeline:
    apply_defaults(spark)
    return DeliveryPipeline(BankTables(spark, tables_dir), new_work_dir(spark, name))


def loaded_warehouse(spark, tables_dir) -> DeliveryPipeline:
    """A new warehouse after processing every delivery in date order."""
    p = _pipeline(spark, tables_dir, "daily-run")
    p.run_pending()
    return p


def daily_delivery_run(spark, tables_dir):
    """Process every pending delivery and return the report table."""
    return loaded_warehouse(spark, tables_dir).report_table()


def load_metadata(spark, tables_dir):
    return loaded_warehouse(spark, tables_dir).metadata()


def table_row_counts(spark, tables_dir):
    """Rows per warehouse table after every pending delivery is loaded."""
    return loaded_warehouse(spark, tables_dir).row_counts()


def load_warehouse(spark, tables_dir):
    """Load the next pending delivery and return the warehouse row counts."""
    p = _pipeline(spark, tables_dir, "load-one")
    p.run_pending(limit=1)
    return p.row_counts()


# -- learned risk score -----------------------------------------------------

def fraud_classifier(spark, tables_dir, train_share: float = 0.75):
    """Risk scores for every operation from a model trained on earlier findings.

    The cut-off day puts about ``train_share`` of the operations in training;
    later days are held out, and ``holdout_auc`` reports the model on them.
    """
    from cardguard.plans import classifier

    wh = warehouse(spark, tables_dir)
    enriched = shared_enriched(wh)
    hits = rules.all_hits(enriched, wh.blacklist_current, hot=wh.hot_cards)
    data = classifier.labelled(classifier.features(enriched, wh.hot_cards), hits).checkpoint()
    epoch = dt.date(1970, 1, 1)
    day_no = F.datediff(F.to_date("trans_date"), F.lit(epoch))
    cut = data.agg(F.percentile_approx(day_no, train_share, 1000)).first()[0]
    cutoff = epoch + dt.timedelta(days=int(cut) + 1)
    scores, auc = classifier.train_and_score(data, cutoff)
    return scores.withColumn("holdout_auc", F.lit(float(auc)))
