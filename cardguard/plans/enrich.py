"""Operations enriched with the card, account, client and terminal valid at
the operation time: the shared input of every fraud rule.

Two equivalent plans:

* ``chain`` joins the facts to each history in turn (card, account, client,
  terminal): four joins on the fact side.
* ``profile`` (the default) first intersects the card, account and client
  versions into one history keyed by card, whose segments say which account
  and client a card had over each interval.  That join runs on dimension
  tables only, so the facts are joined twice (card chain, terminal) instead
  of four times; with histories too large to broadcast that saves two full
  shuffles of the fact table.  It relies on what the SCD2 loaders guarantee
  and the integrity audit checks: a key's versions cover its time range
  without gaps, from its first-version date onward, so overlapping a card
  version with the account versions loses no instant.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import full_name, midnight
from cardguard.operators.asof import join_as_of

ENRICHED_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                    "terminal", "account_num", "account_valid_to", "client_id", "passport_num",
                    "passport_valid_to", "fio", "phone", "terminal_city")
_CLIENT_TAKE = {"client_id": "client_id", "passport_num": "passport_num",
                "passport_valid_to": "passport_valid_to", "phone": "phone",
                "last_name": "_last", "first_name": "_first", "patronymic": "_patr"}


def _overlap(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on key and overlapping [effective_from, effective_to]; keep the intersection."""
    cond = ((left[left_key] == right["_rk"]) & (right["_rf"] <= left["effective_to"])
            & (left["effective_from"] <= right["_rt"]))
    j = left.join(right, cond, "left")
    return (j.withColumn("effective_from", F.greatest("effective_from", "_rf"))
            .withColumn("effective_to", F.least("effective_to", "_rt"))
            .drop("_rk", "_rf", "_rt"))


def card_profiles(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Segments of each card's history with the account and client it had then.

    One row per (card version, overlapping account version, overlapping client
    version); an unmatched level leaves its columns NULL over the card's (or
    account's) whole interval, as the step-by-step lookup does.  ``_active`` tells
    whether all three versions exist and none is a tombstone.
    """
    cv = cards.select("card_num", "account_num", "effective_from", "effective_to",
                      F.lit(True).alias("_card_matched"), F.col("deleted_flg").alias("_card_deleted"))
    av = accounts.select(F.col("account_num").alias("_rk"), F.col("effective_from").alias("_rf"),
                         F.col("effective_to").alias("_rt"),
                         F.col("valid_to").alias("account_valid_to"),
                         F.col("client").alias("_account_client"),
                         F.lit(True).alias("_account_matched"), F.col("deleted_flg").alias("_account_deleted"))
    kv = clients.select(F.col("client_id").alias("_rk"), F.col("effective_from").alias("_rf"),
                        F.col("effective_to").alias("_rt"),
                        *[F.col(src).alias(dst) for src, dst in _CLIENT_TAKE.items()],
                        F.lit(True).alias("_client_matched"), F.col("deleted_flg").alias("_client_deleted"))
    prof = _overlap(cv, av, "account_num", "_rk")
    deleted = ("_card_deleted", "_account_deleted", "_client_deleted")
    active = reduce(and_, [F.coalesce(F.col(flag) == 0, F.lit(False)) for flag in deleted])
    return _overlap(prof, kv, "_account_client", "_rk").withColumn("_active", active).drop(*deleted)


def enrich(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
           terminals: DataFrame, state_date=None, keep_flags: bool = False,
           plan: str = "profile") -> DataFrame:
    """Point-in-time chain: card at trans_date, then its account, client, terminal.

    Each level is a left join, so unmatched levels give NULL columns and an
    operation is never lost or repeated.  With ``state_date`` the histories
    are read as they stood after that day's load: a version created later is
    invisible and the latest known version stays open, so an operation dated
    after that midnight sees the version valid at the midnight.
    """
    at = F.col("trans_date")
    if state_date is not None:
        d = F.lit(state_date).cast("date")
        at = F.least(at, midnight(d))
        cards, accounts, clients, terminals = (
            h.filter(F.col("created_on") <= d) for h in (cards, accounts, clients, terminals))
    f = facts.select(*[c for c in facts.columns]).withColumn("_t", at)
    if plan == "profile":
        prof = card_profiles(cards, accounts, clients)
        take = {c: c for c in prof.columns
                if c not in ("card_num", "effective_from", "effective_to", "_card_matched", "_active")}
        f = join_as_of(f, prof, "card_num", "card_num", "_t", take, matched_flag="_card_matched")
        for flag in ("_account_matched", "_client_matched"):
            f = f.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    else:
        f = join_as_of(f, cards, "card_num", "card_num", "_t", {"account_num": "account_num"},
                       matched_flag="_card_matched")
        f = join_as_of(f, accounts, "account_num", "account_num", "_t",
                       {"valid_to": "account_valid_to", "client": "_account_client"},
                       matched_flag="_account_matched")
        f = join_as_of(f, clients, "_account_client", "client_id", "_t", _CLIENT_TAKE,
                       matched_flag="_client_matched")
    f = join_as_of(f, terminals, "terminal", "terminal_id", "_t",
                   {"terminal_city": "terminal_city"}, matched_flag="_terminal_matched")
    f = f.withColumn("fio", full_name("_last", "_first", "_patr"))
    cols = list(ENRICHED_COLUMNS) + [c for c in facts.columns if c not in ENRICHED_COLUMNS]
    if keep_flags:
        cols += ["_card_matched", "_account_matched", "_client_matched", "_terminal_matched"]
    return f.select(*cols)


def with_terminal_city(facts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Operations with the city of their terminal at the operation time.

    For jobs that read only the terminal's city: the same rows and
    ``terminal_city`` as :func:`enrich`, whose other joins never add or drop
    an operation, without the card, account and client joins.
    """
    return join_as_of(facts, terminals, "terminal", "terminal_id", "trans_date",
                      {"terminal_city": "terminal_city"})
