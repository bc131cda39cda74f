"""The findings of the four rules in one pass over the operations.

The operations are brought together by card once.  Both sequence rules read their neighbours
there, and the card's holders, brought together in the same way, are joined in place.  The
rows equal those of :func:`cardguard.plans.rules.all_hits`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import full_name, midnight, seconds_between
from cardguard.operators.asof import join_as_of
from cardguard.operators.sequences import HotKeys
from cardguard.plans import rules
from cardguard.plans.enrich import card_profiles
from cardguard.schemas import EVENT_ACCOUNT, EVENT_AMOUNT_PROBE, EVENT_CITY, EVENT_PASSPORT

HOLDER = ("passport_num", "fio", "phone", "bad_passport_from", "bad_account_from")


def card_holders(hist: dict, blacklist_current: DataFrame) -> DataFrame:
    """Each card's periods with its holder and the days from which passport and contract are bad."""
    listed = blacklist_current.select(F.col("passport_num").alias("_listed"), "first_entry_dt")
    periods = card_profiles(hist["card"], hist["account"], hist["client"])
    return periods.join(listed, F.col("passport_num") == F.col("_listed"), "left").select(
        "card_num", "effective_from", "effective_to", "passport_num", "phone",
        full_name("_last", "_first", "_patr").alias("fio"), F.col("account_valid_to").alias("bad_account_from"),
        F.least("passport_valid_to", "first_entry_dt").alias("bad_passport_from"))


def with_sequence_findings(located: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add ``found``, the codes of the sequence rules that find an operation.

    With hot cards, whose operations are not sorted by one task, found operations come as extra rows.
    """
    if hot is not None and not hot.empty:
        found = lambda operations, *codes: operations.select(
            *located.columns, F.array(*[F.lit(c) for c in codes]).cast("array<string>").alias("found"))
        return (found(located).unionByName(found(rules.city_operations(located, hot=hot), EVENT_CITY))
                .unionByName(found(rules.amount_probe_operations(located, hot=hot), EVENT_AMOUNT_PROBE)))
    before = Window.partitionBy("card_num").orderBy(*rules.CARD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    at_known = F.when(F.col("terminal_city").isNotNull(), F.struct("trans_date", "terminal_city"))
    rows = rules.probe_sequences(located).withColumn("_known", F.last(at_known, ignorenulls=True).over(before))
    return rows.select(*located.columns, F.array_compact(F.array(
        F.when(rules.city_change("_known.terminal_city", "_known.trans_date"), F.lit(EVENT_CITY)),
        F.when(rules.amount_probe(), F.lit(EVENT_AMOUNT_PROBE)))).alias("found"))


def find_hits(facts: DataFrame, hist: dict, blacklist_current: DataFrame, hot: HotKeys | None = None,
              state_date=None, due: str | None = None, holders: DataFrame | None = None) -> DataFrame:
    """Hits of all four rules over ``facts``.

    ``hist`` maps entity to history.  With ``state_date`` the histories count as they stood
    after that day's load, as in :func:`cardguard.plans.enrich.enrich`.  ``due`` names a boolean
    column of the operations to judge; the others only serve as their neighbours.  ``holders`` are
    the :func:`card_holders`, if they are stored already.
    """
    at = F.col("trans_date")
    if state_date is not None:
        day = F.lit(state_date).cast("date")
        at = F.least(at, midnight(day))
        hist = {entity: h.filter(F.col("created_on") <= day) for entity, h in hist.items()}
    located = join_as_of(facts.withColumn("_t", at), hist["terminal"], "terminal", "terminal_id", "_t",
                         {"terminal_city": "terminal_city"})
    judged = with_sequence_findings(located, hot).filter(F.col(due) if due else F.lit(True))
    held = join_as_of(judged.select("trans_id", "card_num", "trans_date", "_t", "found"),
                      card_holders(hist, blacklist_current) if holders is None else holders, "card_num", "card_num", "_t", {c: c for c in HOLDER})
    day = F.to_date("trans_date")
    codes = F.concat("found", F.array_compact(F.array(
        F.when(day >= F.col("bad_passport_from"), F.lit(EVENT_PASSPORT)),
        F.when(day >= F.col("bad_account_from"), F.lit(EVENT_ACCOUNT)))))
    return held.select("trans_id", "card_num", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                       "fio", "phone", F.explode(codes).alias("event_type")).distinct()
