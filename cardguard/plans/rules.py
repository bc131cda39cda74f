"""The four fraud rules, as documented, over enriched operations.

1. passport: the operation day is on or after the client's passport expiry,
   or the passport was blacklisted on or before that day;
2. account: the operation day is on or after the account contract's end;
3. city: two consecutive operations of a card (at known terminals) in
   different cities at most ``max_gap`` seconds apart; the later is reported;
4. amount probing: a success right after ``rejects`` rejects with strictly
   falling amounts, all within ``window`` seconds.

Rejected operations count for every rule.  Rules 1 and 2 are row filters;
rules 3 and 4 read neighbours in each card's sequence through
:func:`cardguard.operators.sequences.with_neighbors`, which splits hot cards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import seconds_between
from cardguard.operators.sequences import HotKeys, with_neighbors
from cardguard.schemas import (EVENT_ACCOUNT, EVENT_AMOUNT_PROBE, EVENT_CITY, EVENT_PASSPORT,
                               OPERATION_COLUMNS)

# Total order of a card's operations: time, then id, then amount, then the
# remaining operation columns so that equal (time, id, amount) never tie.
CARD_ORDER = ("trans_date", "trans_id", "amt", "oper_type", "oper_result", "terminal")
HIT_COLUMNS = ("trans_id", "card_num", "event_dt", "passport", "fio", "phone", "event_type")


def _hits(df: DataFrame, code: str) -> DataFrame:
    return df.select("trans_id", "card_num", F.col("trans_date").alias("event_dt"),
                     F.col("passport_num").alias("passport"), "fio", "phone",
                     F.lit(code).alias("event_type")).distinct()


def passport_operations(enriched: DataFrame, blacklist_current: DataFrame) -> DataFrame:
    """Operations that rule 1 finds.  The blacklist has one row per passport, so the join cannot fan out."""
    bl = blacklist_current.select(F.col("passport_num").alias("_bl_passport"), "first_entry_dt")
    day = F.to_date("trans_date")
    e = enriched.join(bl, enriched["passport_num"] == bl["_bl_passport"], "left")
    expired = F.col("passport_valid_to").isNotNull() & (day >= F.col("passport_valid_to"))
    listed = F.col("first_entry_dt").isNotNull() & (F.col("first_entry_dt") <= day)
    return e.filter(F.col("client_id").isNotNull() & (expired | listed))


def passport_hits(enriched: DataFrame, blacklist_current: DataFrame) -> DataFrame:
    return _hits(passport_operations(enriched, blacklist_current), EVENT_PASSPORT)


def account_operations(enriched: DataFrame) -> DataFrame:
    """Operations that rule 2 finds."""
    day = F.to_date("trans_date")
    return enriched.filter(F.col("account_valid_to").isNotNull() & (F.col("account_valid_to") <= day))


def account_hits(enriched: DataFrame) -> DataFrame:
    return _hits(account_operations(enriched), EVENT_ACCOUNT)


def city_change(before_city: str, before_time: str, max_gap: int = 3600) -> Column:
    """Another city than at the operation before, at most ``max_gap`` seconds ago."""
    return (F.col(before_city) != F.col("terminal_city")) & (seconds_between(before_time, "trans_date") <= max_gap)


def city_operations(enriched: DataFrame, max_gap: int = 3600, hot: HotKeys | None = None) -> DataFrame:
    """Operations that rule 3 finds: consecutive operations at known terminals in different cities."""
    known = enriched.filter(F.col("terminal_city").isNotNull())
    seq = with_neighbors(known, "card_num", CARD_ORDER, ["trans_date", "terminal_city"], lags=1,
                         hot=hot, time_col="trans_date")
    return seq.filter(city_change("prev1_terminal_city", "prev1_trans_date", max_gap))


def city_hits(enriched: DataFrame, max_gap: int = 3600, hot: HotKeys | None = None) -> DataFrame:
    return _hits(city_operations(enriched, max_gap, hot), EVENT_CITY)


def probe_sequences(enriched: DataFrame, rejects: int = 3, hot: HotKeys | None = None) -> DataFrame:
    return with_neighbors(enriched.filter(F.col("card_num").isNotNull()), "card_num", CARD_ORDER,
                          ["oper_result", "amt", "trans_date"], lags=rejects, hot=hot,
                          time_col="trans_date")


def falling_rejects(rejects: int) -> Column:
    """A success right after ``rejects`` rejects with strictly falling amounts."""
    cond = F.col("oper_result") == "SUCCESS"
    for i in range(1, rejects + 1):
        cond = cond & (F.col(f"prev{i}_oper_result") == "REJECT")
    cond = cond & (F.col("prev1_amt") > F.col("amt"))
    for i in range(2, rejects + 1):
        cond = cond & (F.col(f"prev{i}_amt") > F.col(f"prev{i - 1}_amt"))
    return cond


def amount_probe(rejects: int = 3, window: int = 1200) -> Column:
    """``rejects`` rejects with falling amounts, then a success, all within ``window`` seconds."""
    return falling_rejects(rejects) & (seconds_between(f"prev{rejects}_trans_date", "trans_date") <= window)


def amount_probe_operations(enriched: DataFrame, rejects: int = 3, window: int = 1200,
                            hot: HotKeys | None = None) -> DataFrame:
    """Operations that rule 4 finds: ``rejects`` rejects with falling amounts, then a success."""
    return probe_sequences(enriched, rejects, hot).filter(amount_probe(rejects, window))


def amount_probe_hits(enriched: DataFrame, rejects: int = 3, window: int = 1200,
                      hot: HotKeys | None = None) -> DataFrame:
    return _hits(amount_probe_operations(enriched, rejects, window, hot), EVENT_AMOUNT_PROBE)


def flagged_operations(enriched: DataFrame, blacklist_current: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """The operations that any rule finds, each once, by all their own columns."""
    found = [passport_operations(enriched, blacklist_current), account_operations(enriched),
             city_operations(enriched, hot=hot), amount_probe_operations(enriched, hot=hot)]
    return reduce(DataFrame.union, [f.select(*OPERATION_COLUMNS) for f in found]).distinct()


def all_hits(enriched: DataFrame, blacklist_current: DataFrame, hot: HotKeys | None = None,
             max_gap: int = 3600, rejects: int = 3, window: int = 1200) -> DataFrame:
    return (passport_hits(enriched, blacklist_current)
            .unionByName(account_hits(enriched))
            .unionByName(city_hits(enriched, max_gap, hot))
            .unionByName(amount_probe_hits(enriched, rejects, window, hot)))


def report_rows(hits: DataFrame, report_dt) -> DataFrame:
    """Report rows of one run: distinct findings (NULL equal to NULL) with report_dt."""
    return (hits.select("event_dt", "passport", "fio", "phone", "event_type").distinct()
            .withColumn("report_dt", F.lit(report_dt).cast("timestamp_ntz")))
