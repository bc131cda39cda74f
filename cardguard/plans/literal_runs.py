"""The findings that each run of the legacy report may add, for all runs in one pass.

The legacy rules (:mod:`cardguard.plans.literal`) compare with the run date and join histories on keys
alone, so a run judges every stored operation.  But the legacy duplicate check hides a finding whose
time, passport, name and phone an earlier run has stored.  So such a finding matters in the first run
that has it, and one with a NULL among the four in every run that has it.

Run ``D`` sees what was delivered up to ``D``.  Each row of a table therefore counts from some day on (and
client data until the next change), and a finding's runs follow from the days of the rows that it rests
on: the operations are joined once, not once for each run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import full_name, seconds_between, ts_literal
from cardguard.operators.sequences import find_hot_keys
from cardguard.plans.incremental import few_broadcast
from cardguard.plans.literal import PROBE_WINDOW, literal_probe
from cardguard.plans.rules import probe_sequences
from cardguard.schemas import EVENT_ACCOUNT, EVENT_AMOUNT_PROBE, EVENT_CITY, EVENT_PASSPORT

WHO = ("passport_num", "fio", "phone")


def _since(rows: DataFrame, *columns: str, day: str | Column = "created_on") -> DataFrame:
    """Distinct values of ``columns`` with the first ``day`` of each."""
    return rows.groupBy(*columns).agg(F.min(day).alias("since"))


class LiteralRuns:
    """Findings of the legacy rules in the runs of ``dates``, over the stored tables of all deliveries."""

    def __init__(self, dates: Sequence[dt.date], facts: DataFrame, client_snapshots: DataFrame, hist: dict,
                 blacklist: DataFrame, hot_key_rows: int):
        self.runs = F.array(*[F.lit(d) for d in dates])  # one for each delivery
        self.facts, self.client_snapshots, self.blacklist = facts, client_snapshots, blacklist
        self.hot_key_rows = hot_key_rows
        self.cards = _since(hist["card"], "account_num", "card_num")
        self.accounts, self.clients, self.terminals = hist["account"], hist["client"], hist["terminal"]

    def _runs(self, since: Column, until: Column | None = None) -> Column:
        """Runs from ``since`` on and before ``until``; a NULL sets no bound."""
        end = F.lit(None).cast("date") if until is None else until
        return F.filter(self.runs, lambda r: F.coalesce(r >= since, F.lit(True)) & F.coalesce(r < end, F.lit(True)))

    def _client_versions(self) -> DataFrame:
        """Each client's data in the SCD1 table with the days from which and until which it stood there."""
        by_day = Window.partitionBy("client_id").orderBy("snapshot_date")
        values = F.struct("passport_num", "passport_valid_to", "fio", "phone")
        return (self.client_snapshots.withColumn("fio", full_name("last_name", "first_name", "patronymic"))
                .withColumn("_same", F.lag(values).over(by_day).eqNullSafe(values)).filter(~F.col("_same"))
                .select("client_id", "passport_valid_to", *WHO, F.col("snapshot_date").alias("_from"),
                        F.lead("snapshot_date").over(by_day).alias("_until")))

    def _owned(self, clients: DataFrame, accounts: DataFrame) -> DataFrame:
        """Accounts (account_num, since) with their clients' data and the days that both count."""
        return clients.join(accounts, F.col("client_id") == F.col("client")).select(
            "account_num", *WHO, F.greatest("_from", "since").alias("_from"), "_until").filter(
            F.col("_until").isNull() | (F.col("_from") < F.col("_until")))

    def holder_findings(self) -> DataFrame:
        """Rules 1 and 2; both join the operations of cards to holders, so they share that join."""
        clients = self._client_versions()
        listed = self.blacklist.groupBy(F.col("passport_num").alias("_bl")).agg(F.min("first_delivery").alias("_listed"))
        bad = F.least("passport_valid_to", "_listed")
        flagged = clients.join(listed, F.col("passport_num") == F.col("_bl"), "left").filter(bad.isNotNull()).withColumn(
            "_from", F.greatest("_from", bad))
        by_passport = self._owned(flagged, _since(self.accounts, "client", "account_num"))
        by_account = self._owned(clients, _since(self.accounts.filter(F.col("valid_to").isNotNull()), "client", "account_num",
                                                 day=F.greatest("created_on", "valid_to")))
        owned = by_passport.withColumn("event_type", F.lit(EVENT_PASSPORT)).unionByName(
            by_account.withColumn("event_type", F.lit(EVENT_ACCOUNT)))
        holders = (owned.join(self.cards, "account_num").groupBy("card_num", "event_type", *WHO)
                   .agg(F.array_distinct(F.flatten(F.collect_set(self._runs(F.greatest("_from", "since"), F.col("_until")))))
                        .alias("_runs")))
        runs = F.filter("_runs", lambda r: r >= F.col("first_delivery"))
        found = self.facts.select("card_num", "trans_date", "first_delivery").join(holders, "card_num").select(
            F.col("trans_date").alias("event_dt"), *WHO, "event_type", runs.alias("runs"))

        # Rule 2 keeps accounts without a card and cards without an operation, as long as they have none.
        first = self.facts.groupBy("card_num").agg(F.min("first_delivery").alias("_used"))
        unused = self.cards.join(first, "card_num", "left").select("account_num", F.col("since").alias("_gap"), "_used").union(
            self.cards.groupBy("account_num").agg(F.lit(None).cast("date"), F.min("since")))
        idle = by_account.join(unused, "account_num", "left").select(
            F.lit(None).cast("timestamp_ntz").alias("event_dt"), *WHO, F.lit(EVENT_ACCOUNT).alias("event_type"),
            self._runs(F.greatest("_from", "_gap"), F.least("_until", "_used")).alias("runs"))
        return found.unionByName(idle)

    def probe_findings(self) -> DataFrame:
        """Rule 4: late operations come between others, so a card's sequence is read anew for each run.

        Only times with enough rejects are: a finding's operations stand in one or two neighbouring
        stretches as long as the rule's window, which hold three rejects.
        """
        stretch = F.floor(seconds_between(ts_literal(dt.datetime(1970, 1, 1)), "trans_date") / PROBE_WINDOW)
        facts = self.facts.withColumn("_stretch", stretch)
        rejects = facts.filter(F.col("oper_result") == "REJECT").groupBy("card_num", "_stretch").agg(F.count("*").alias("_n"))
        pairs = (rejects.select("card_num", F.explode(F.array(F.col("_stretch"), F.col("_stretch") + 1)).alias("_last"), "_n")
                 .groupBy("card_num", "_last").agg(F.sum("_n").alias("_n")).filter("_n >= 3"))
        due = few_broadcast(pairs.select(
            "card_num", F.explode(F.array(F.col("_last"), F.col("_last") - 1)).alias("_stretch")).distinct())
        seen = facts.join(due, ["card_num", "_stretch"]).withColumn("run", F.explode(self._runs(F.col("first_delivery"))))
        seen = seen.withColumn("card_num", F.struct("card_num", "run"))
        hot = find_hot_keys(seen.select("card_num"), "card_num", self.hot_key_rows)
        hits = (probe_sequences(seen, 3, hot).filter(literal_probe())
                .select("card_num.card_num", "run", "trans_date").distinct().checkpoint())

        known = lambda since: F.col(since) <= F.col("run")
        accounts = _since(self.accounts, "account_num", "client").withColumnRenamed("since", "_account").alias("a")
        clients = self._people().withColumnRenamed("since", "_client")
        cards = hits.select("card_num", "run").distinct().join(self.cards, "card_num").filter(known("since")).alias("c")
        who = (cards.join(accounts, (F.col("c.account_num") == F.col("a.account_num")) & known("_account"), "left")
               .join(clients, (F.col("client") == F.col("client_id")) & known("_client"), "left")
               .select("card_num", "run", *WHO).distinct())
        return hits.join(who, ["card_num", "run"], "left").select(
            F.col("trans_date").alias("event_dt"), *WHO, F.lit(EVENT_AMOUNT_PROBE).alias("event_type"),
            F.array("run").alias("runs"))

    def _people(self) -> DataFrame:
        people = self.clients.withColumn("fio", full_name("last_name", "first_name", "patronymic"))
        return _since(people, "client_id", *WHO)

    def city_findings(self) -> DataFrame:
        """Rule 3: from the cities and the two earliest operations that each delivery brought for a card."""
        places = self.terminals.select(F.col("terminal_id").alias("terminal"), "terminal_city", "created_on")
        joined = self.facts.select("card_num", "trans_date", "terminal", "first_delivery").join(places, "terminal").select(
            "card_num", "trans_date", "terminal_city", F.greatest("first_delivery", "created_on").alias("since"))
        cities = (joined.groupBy("card_num", "since").agg(F.min("terminal_city").alias("low"), F.max("terminal_city").alias("high"))
                  .groupBy("card_num").agg(F.collect_list(F.struct("since", "low", "high")).alias("_cities"),
                                           F.min("low").alias("_low"), F.max("high").alias("_high"))
                  .filter(F.col("_low") != F.col("_high")))
        earliest = Window.partitionBy("card_num", "since").orderBy("trans_date")
        times = (joined.select("card_num", "since", "trans_date", F.row_number().over(earliest).alias("_n")).filter("_n <= 2")
                 .groupBy("card_num").agg(F.array_sort(F.collect_list(F.struct("trans_date", "since"))).alias("_times")))
        accounts = _since(self.accounts, "account_num", "client").withColumnRenamed("since", "_account")
        clients = self._people().withColumnRenamed("since", "_client")
        who = (self.cards.join(accounts, "account_num").join(clients, F.col("client") == F.col("client_id"))
               .groupBy("card_num", F.greatest("since", "_account", "_client").alias("since"))
               .agg(F.min(F.struct(*WHO)).alias("who"))
               .groupBy("card_num").agg(F.collect_list(F.struct("since", "who")).alias("_who")))
        upto = lambda rows, field: F.transform(F.filter(rows, lambda x: x["since"] <= F.col("run")), lambda x: x[field])
        each = cities.join(times, "card_num").join(who, "card_num").withColumn("run", F.explode(self.runs))
        return each.filter(F.array_min(upto("_cities", "low")) != F.array_max(upto("_cities", "high"))).select(
            "card_num", F.get(upto("_times", "trans_date"), F.lit(1)).alias("event_dt"),
            F.array_min(upto("_who", "who")).alias("who"), "run").filter(F.col("who").isNotNull()).select(
            "card_num", "event_dt", "who.*", F.lit(EVENT_CITY).alias("event_type"), F.array("run").alias("runs"))

    def findings(self) -> DataFrame:
        """Report rows with the ``run`` that may add them."""
        parts = (self.holder_findings(), self.probe_findings(), self.city_findings())
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        hidden_later = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("event_dt", *WHO)])
        runs = F.when(hidden_later, F.slice(F.array_sort("runs"), 1, 1)).otherwise(F.col("runs"))
        # Rule 3 reports each card, the others each finding once.
        return (rows.withColumn("run", F.explode(runs))
                .groupBy("event_dt", *WHO, "event_type", "card_num", F.when(~hidden_later, F.col("run")).alias("_again"))
                .agg(F.min("run").alias("run"))
                .select("event_dt", F.col("passport_num").alias("passport"), "fio", "phone", "event_type", "run"))
