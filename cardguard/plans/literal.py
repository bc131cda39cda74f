"""The fraud rules exactly as the original warehouse's SQL computes them.

These exist for parity checks against the legacy reports; the documented
rules in :mod:`cardguard.plans.rules` are the ones to act on.  Differences:

* rules 1 and 2 compare expiry with the run date, not the operation day,
  and read clients from the SCD1 table;
* histories are joined on keys alone, so every version of a card or account
  matches (outputs are de-duplicated, so only which values appear matters);
* rule 2 keeps rows with no operation (NULL event time);
* rule 3 reports one row per card ever seen in two cities, with no time test;
* rule 4 chains its amount comparisons left to right as integers.

Where a step only asks which client values reach a card, the version pairs
are de-duplicated before joining so the key-only joins cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import full_name, seconds_between
from cardguard.operators.sequences import HotKeys
from cardguard.plans.rules import probe_sequences
from cardguard.schemas import EVENT_ACCOUNT, EVENT_AMOUNT_PROBE, EVENT_CITY, EVENT_PASSPORT

OUT = ("event_dt", "passport", "fio", "phone", "event_type")
PROBE_WINDOW = 1200  # seconds


def _client_view(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", "passport_num", "passport_valid_to", "phone",
                          full_name("last_name", "first_name", "patronymic").alias("fio"))


def _out(df: DataFrame, code: str) -> DataFrame:
    return df.select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                     "fio", "phone", F.lit(code).alias("event_type")).distinct()


def _account_cards(accounts: DataFrame, cards: DataFrame, account_filter=None) -> DataFrame:
    acc = accounts if account_filter is None else accounts.filter(account_filter)
    acc = acc.select("client", "account_num").distinct()
    return acc, cards.select("account_num", "card_num").distinct()


def passport_literal(facts: DataFrame, clients_scd1: DataFrame, accounts: DataFrame,
                     cards: DataFrame, blacklist_facts: DataFrame, run_date) -> DataFrame:
    """Rule 1: expired at the run date, or listed at any date, over every version."""
    d = F.lit(run_date).cast("date")
    listed = blacklist_facts.select(F.col("passport_num").alias("_bl")).distinct() \
        .withColumn("_listed", F.lit(True))
    c = _client_view(clients_scd1)
    c = c.join(listed, c["passport_num"] == listed["_bl"], "left")
    flagged = c.filter((d >= F.col("passport_valid_to")) | F.coalesce("_listed", F.lit(False)))
    acc, crd = _account_cards(accounts, cards)
    chain = (flagged.join(acc, flagged["client_id"] == acc["client"])
             .join(crd, "account_num")
             .select("card_num", "passport_num", "fio", "phone").distinct())
    return _out(facts.select("card_num", "trans_date").join(chain, "card_num"), EVENT_PASSPORT)


def account_literal(facts: DataFrame, clients_scd1: DataFrame, accounts: DataFrame,
                    cards: DataFrame, run_date) -> DataFrame:
    """Rule 2: any account version ended by the run date; rows without operations stay."""
    d = F.lit(run_date).cast("date")
    acc, crd = _account_cards(accounts, cards, F.col("valid_to") <= d)
    c = _client_view(clients_scd1)
    chain = (c.join(acc, c["client_id"] == acc["client"])
             .join(crd, "account_num", "left")
             .select("card_num", "passport_num", "fio", "phone").distinct())
    ops = facts.select("card_num", "trans_date").distinct()
    return _out(chain.join(ops, "card_num", "left"), EVENT_ACCOUNT)


def _card_clients(cards: DataFrame, accounts: DataFrame, clients_hist: DataFrame,
                  how: str = "inner") -> DataFrame:
    """Client values reachable from each card through any card and account version."""
    crd = cards.select("card_num", "account_num").distinct()
    acc = accounts.select("account_num", "client").distinct()
    cl = _client_view(clients_hist).select("client_id", "passport_num", "fio", "phone").distinct()
    return (crd.join(acc, "account_num", how)
            .join(cl, F.col("client") == F.col("client_id"), how)
            .select("card_num", "passport_num", "fio", "phone"))


def city_literal(facts: DataFrame, terminals: DataFrame, cards: DataFrame,
                 accounts: DataFrame, clients_hist: DataFrame) -> DataFrame:
    """Rule 3: one row per card whose terminal rows show two cities.

    The event time is that of the card's second joined row by time (rows
    multiply by terminal versions, so it may equal the first).  It is found
    with aggregates rather than a per-card sort, so a card used bank-wide is
    combined map-side.
    """
    t = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    joined = facts.select("card_num", "trans_date", "terminal").join(t, "terminal")
    multi = (joined.groupBy("card_num")
             .agg(F.count_distinct("terminal_city").alias("_n"))
             .filter(F.col("_n") > 1).select("card_num"))
    per_time = (joined.join(multi, "card_num", "left_semi")
                .groupBy("card_num", "trans_date").agg(F.count(F.lit(1)).alias("_rows")))
    first = (per_time.groupBy("card_num")
             .agg(F.min_by(F.struct("trans_date", "_rows"), "trans_date").alias("_first")))
    after = (per_time.join(first, "card_num")
             .filter(F.col("trans_date") > F.col("_first.trans_date"))
             .groupBy("card_num").agg(F.min("trans_date").alias("_second")))
    second = (first.join(after, "card_num", "left")
              .select("card_num", F.when(F.col("_first._rows") >= 2, F.col("_first.trans_date"))
                      .otherwise(F.col("_second")).alias("event_dt")))
    who = (_card_clients(cards, accounts, clients_hist)
           .groupBy("card_num")
           .agg(F.min(F.struct("passport_num", "fio", "phone")).alias("_c")))
    return second.join(who, "card_num").select(
        "card_num", "event_dt", F.col("_c.passport_num").alias("passport"),
        F.col("_c.fio").alias("fio"), F.col("_c.phone").alias("phone"),
        F.lit(EVENT_CITY).alias("event_type"))


def literal_probe(window: int = PROBE_WINDOW) -> Column:
    """Rule 4's test of an operation and its three neighbours: ``a0 < a3 < a2 < a1`` left to right as 0/1 integers."""
    y = F.when(F.col("amt") < F.col("prev3_amt"), 1).otherwise(0)
    x = F.when(y < F.col("prev2_amt"), 1).otherwise(0)
    return ((F.col("oper_result") == "SUCCESS") & (F.col("prev1_oper_result") == "REJECT")
            & (F.col("prev2_oper_result") == "REJECT") & (F.col("prev3_oper_result") == "REJECT")
            & (seconds_between("prev3_trans_date", "trans_date") <= window)
            & (x < F.col("prev1_amt")))


def amount_probe_literal(facts: DataFrame, cards: DataFrame, accounts: DataFrame,
                         clients_hist: DataFrame, hot: HotKeys | None = None,
                         window: int = PROBE_WINDOW) -> DataFrame:
    """Rule 4 with its chained comparison of amounts."""
    seq = probe_sequences(facts, 3, hot)
    hits = seq.filter(literal_probe(window)).select("card_num", "trans_date")
    who = _card_clients(cards, accounts, clients_hist, how="left").distinct()
    return _out(hits.join(who, "card_num", "left"), EVENT_AMOUNT_PROBE)


def report_literal(facts: DataFrame, clients_scd1: DataFrame, cards: DataFrame,
                   accounts: DataFrame, clients_hist: DataFrame, terminals: DataFrame,
                   blacklist_facts: DataFrame, run_date, report_dt,
                   hot: HotKeys | None = None) -> DataFrame:
    rows = (passport_literal(facts, clients_scd1, accounts, cards, blacklist_facts, run_date)
            .unionByName(account_literal(facts, clients_scd1, accounts, cards, run_date))
            .unionByName(amount_probe_literal(facts, cards, accounts, clients_hist, hot))
            .unionByName(city_literal(facts, terminals, cards, accounts, clients_hist)
                         .select(*OUT)))
    return rows.withColumn("report_dt", F.lit(report_dt).cast("timestamp_ntz"))
