"""How much of the money paid into an account leaves it soon after.

Money is taken out oldest first.  The n-th unit of deposited money to leave an account is
then the n-th unit that came in, so deposits and withdrawals need not be paired: running
totals place both on the same line.

* What a withdrawal takes beyond the held money is the new part of the largest excess of
  withdrawals over deposits so far; the rest of all withdrawals is deposited money.
* Of the deposited money that a withdrawal takes, the part below the total of all
  deposits older than the limit was held for too long.

Totals of accounts with very many operations run over time buckets
(:func:`cardguard.operators.sequences.running_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.operators.sequences import (DEFAULT_BUCKET_SECONDS, DEFAULT_HOT_KEY_ROWS, find_hot_keys,
                                           running_totals, with_neighbors)


def money_flows(operations: DataFrame) -> DataFrame:
    """What each account gets and pays in each second, in hundredths; deposits of a second come first.

    ``operations`` carry account_num.  Failed operations, those of no account or type, and
    amounts of zero or less move no money.
    """
    cents = (F.col("amt") * 100).cast("long")
    deposit = F.col("oper_type") == "DEPOSIT"
    moved = operations.filter("oper_result = 'SUCCESS' and oper_type is not null and amt > 0 and account_num is not null")
    return moved.groupBy("account_num", F.col("trans_date").alias("at")).agg(
        F.sum(F.when(deposit, cents).otherwise(0)).alias("paid_in"),
        F.sum(F.when(deposit, 0).otherwise(cents)).alias("paid_out"))


def passed_on_money(flows: DataFrame, max_hold: int, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per account with a deposit; ``flows`` come from :func:`money_flows` and are read twice."""
    hot = find_hot_keys(flows, "account_num", hot_key_rows)
    split = {"hot": hot, "bucket_seconds": bucket_seconds}
    aged = flows.filter("paid_in > 0").select(
        "account_num", F.timestamp_add("SECOND", F.lit(max_hold + 1), "at").alias("at"), F.lit(0).alias("paid_in"),
        F.lit(0).alias("paid_out"), F.col("paid_in").alias("old"), F.lit(False).alias("flow"))
    line = flows.select("account_num", "at", "paid_in", "paid_out", F.lit(0).alias("old"), F.lit(True).alias("flow"))
    totals = running_totals(line.union(aged), "account_num", "at", {"paid_in": F.sum, "paid_out": F.sum, "old": F.sum}, **split)
    beyond = totals.withColumn("beyond", F.greatest(F.lit(0), F.col("paid_out") - F.col("paid_in")))
    taken = running_totals(beyond, "account_num", "at", {"beyond": F.max}, **split).filter("flow").withColumn(
        "taken", F.col("paid_out") - F.col("beyond"))
    steps = with_neighbors(taken, "account_num", ["at"], ["taken"], lags=1, time_col="at", **split)
    soon = F.greatest(F.lit(0), F.col("taken") - F.greatest(F.coalesce("prev1_taken", F.lit(0)), "old"))
    money = lambda cents: (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    sums = steps.groupBy("account_num").agg(F.max("paid_in").alias("came"), F.max("taken").alias("left"), F.sum(soon).alias("soon"))
    return sums.filter("came > 0").select(
        "account_num", money(F.col("came")).alias("deposited"), money(F.col("soon")).alias("passed_on"),
        money(F.col("came") - F.col("left")).alias("held"), (F.col("soon") / F.col("came")).alias("pass_share"))
