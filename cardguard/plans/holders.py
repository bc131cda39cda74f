"""One history of who held each card, under which contract and passport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import differs, full_name, one_second_before, ts_literal
from cardguard.plans.enrich import card_profiles
from cardguard.schemas import OPEN_END

HOLDER_COLUMNS = ("account_num", "account_valid_to", "client_id", "passport_num", "passport_valid_to", "fio", "phone",
                  "active")


def holder_history(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """The longest periods of each card in which no holder column changes.

    A version may change without changing any of these columns (a client's birth date, say),
    so equal neighbouring periods are merged.  ``active`` is true while card, account and
    client all exist.  A card's periods cover its history without gap or overlap.
    """
    periods = card_profiles(cards, accounts, clients).select(
        "card_num", "effective_from", F.col("_active").alias("active"), full_name("_last", "_first", "_patr").alias("fio"),
        *[c for c in HOLDER_COLUMNS if c not in ("active", "fio")])
    by_card = Window.partitionBy("card_num").orderBy("effective_from")
    before = periods.withColumn("_before", F.lag(F.struct(*HOLDER_COLUMNS)).over(by_card))
    starts = before.filter(F.col("_before").isNull() | differs(
        [(F.col(f"_before.{c}"), F.col(c)) for c in HOLDER_COLUMNS]))
    end = F.coalesce(one_second_before(F.lead("effective_from").over(by_card)), ts_literal(OPEN_END))
    return starts.select("card_num", *HOLDER_COLUMNS, "effective_from", end.alias("effective_to"))
