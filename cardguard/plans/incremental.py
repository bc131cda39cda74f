"""Which operations a report run must judge.

A run appends only findings that the report lacks, so an operation matters only if it may
have a finding now that it did not have in the previous run ``P``.  That can happen to:

* an operation first delivered after ``P``, or dated after midnight of ``P`` (the moment at
  which its card, client and terminal are looked up has moved);
* an operation at a terminal that no workbook held before ``P``;
* an operation of the same card up to an hour after one of these: it has a new neighbour,
  and no rule looks back further;
* an operation of a card whose own, account's or client's first version is newer than
  ``P``: first versions cover all earlier time, while later ones start after ``P``;
* an operation since the listing date of its client's passport, if that was listed after ``P``.

The first three touch single hours of a card, so a card used every day costs its last
hours and not its whole history.  The operations of the hour before are returned with
them as neighbours.  Nearly all operations to judge are dated after ``P`` and are simply read.
The earlier ones are picked by a table with one row for each card concerned; while that is
small enough to be broadcast, no stored operation is shuffled to find them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import midnight, seconds_between, ts_literal
from cardguard.schemas import OPERATION_COLUMNS

HOUR = 3600  # the longest time over which a rule looks back
BROADCAST_ROWS = 500_000  # keys of about 100 bytes each


def few_broadcast(keys: DataFrame) -> DataFrame:
    """``keys``, computed first and broadcast if they are few, so that the facts they pick are not shuffled for it."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _late_cards(hist: dict, listed: DataFrame, new: dict) -> DataFrame:
    """Rows (card_num, since): cards whose operations from day ``since`` on have other holder data than before."""
    always = F.to_date("effective_from").alias("since")
    clients = new["client"].select("client_id", always).union(
        hist["client"].join(listed, "passport_num").select("client_id", "since"))
    accounts = new["account"].select("account_num", always).union(
        hist["account"].join(clients, F.col("client") == F.col("client_id")).select("account_num", "since"))
    accounts = accounts.groupBy("account_num").agg(F.min("since").alias("since"))
    cards = new["card"].select("card_num", always).union(
        hist["card"].join(accounts, "account_num").select("card_num", "since"))
    return cards.groupBy("card_num").agg(F.min("since").alias("since"))


def due_operations(facts: DataFrame, hist: dict, blacklist: DataFrame, prev: dt.date, d: dt.date) -> DataFrame:
    """Operations to judge in run ``d`` after run ``prev`` (``due`` is true) and their neighbours.

    ``facts`` holds what is stored at run ``d``, with its ``trans_day``; ``blacklist`` carries
    ``first_delivery``.  ``hist`` maps entity to its history with ``created_on``; versions
    created after ``d`` are ignored.
    """
    p, day = F.lit(prev).cast("date"), F.lit(d).cast("date")
    known = {k: h.filter(F.col("created_on") <= day) for k, h in hist.items()}
    new = {k: h.filter((F.col("created_on") > p) & (F.col("effective_from") < midnight("created_on")))
           for k, h in known.items()}
    hour = F.floor(seconds_between(ts_literal(dt.datetime(1970, 1, 1)), "trans_date") / HOUR)

    after = F.col("trans_date") > midnight(p)  # all of these are judged, and no others by far as many
    moved = F.col("first_delivery") > p
    terminals = few_broadcast(new["terminal"].select(F.col("terminal_id").alias("terminal")).distinct())
    before = facts.filter(F.col("trans_date") < F.timestamp_add("SECOND", F.lit(HOUR), midnight(p)))
    hours = before.filter(moved | after).select("card_num", hour.alias("hour")).union(
        before.join(terminals, "terminal", "left_semi").select("card_num", hour.alias("hour")))
    listed = (blacklist.filter((F.col("first_delivery") > p) & (F.col("first_delivery") <= day))
              .groupBy("passport_num").agg(F.min("entry_dt").alias("since")))
    cards = few_broadcast(
        hours.select("card_num", "hour", F.lit(None).cast("date").alias("since"))
        .union(_late_cards(known, listed, new).select("card_num", F.lit(None).cast("long"), "since"))
        .groupBy("card_num").agg(F.collect_set("hour").alias("hours"), F.min("since").alias("since")))

    columns = [*OPERATION_COLUMNS, "due"]
    near = lambda *steps: F.exists("hours", lambda h: (hour - h).isin(*steps))
    since = lambda first: F.coalesce(F.col("trans_day") >= first, F.lit(False))
    earlier = (facts.filter((F.col("trans_day") <= p) & ~after).join(cards, "card_num")
               .withColumn("due", near(0, 1) | since(F.col("since")))
               .filter(F.col("due") | near(-1) | since(F.date_sub("since", 1))))
    recent = facts.filter((F.col("trans_day") >= p) & after).withColumn("due", F.lit(True))
    return recent.select(*columns).unionByName(earlier.select(*columns))
