"""What clients spend right after their phone or passport changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import seconds_between

DAY, WEEK = 86400, 604800


def contact_changes(clients: DataFrame) -> DataFrame:
    """Versions of living clients whose phone or passport differs from the version before."""
    by_client = Window.partitionBy("client_id").orderBy("effective_from")
    before = F.lag(F.struct("phone", "passport_num")).over(by_client)
    return clients.withColumn("_before", before).filter("_before is not null and deleted_flg = 0").select(
        "client_id", F.col("effective_from").alias("changed_at"),
        (~F.col("phone").eqNullSafe(F.col("_before.phone"))).alias("phone_changed"),
        (~F.col("passport_num").eqNullSafe(F.col("_before.passport_num"))).alias("passport_changed")).filter(
        "phone_changed or passport_changed")


def spending_around(changes: DataFrame, operations: DataFrame) -> DataFrame:
    """Each change with the client's spending on the day after it and in the week before.

    ``operations`` carry client_id.  Only those of clients with a change are joined, and they
    are summed by terminal before anything is shuffled by change.
    """
    since = seconds_between("changed_at", "trans_date")
    spent = (F.col("oper_result") == "SUCCESS") & (F.col("oper_type") != "DEPOSIT")
    after, before = spent & since.between(0, DAY - 1), spent & since.between(-WEEK, -1)
    visits = operations.select("client_id", "trans_date", "terminal", "oper_type", "oper_result", "amt").join(
        changes.select("client_id", "changed_at"), "client_id").groupBy("client_id", "changed_at", "terminal").agg(
        F.min("trans_date").alias("first_visit"), F.count_if(after).alias("n_after"),
        F.sum(F.when(after, F.col("amt"))).alias("after"), F.sum(F.when(before, F.col("amt"))).alias("before"))
    new = F.col("terminal").isNotNull() & (F.col("n_after") > 0) & (F.col("first_visit") >= F.col("changed_at"))
    sums = visits.groupBy("client_id", "changed_at").agg(
        F.sum("after").alias("after"), F.sum("before").alias("before"), F.count_if(new).alias("n_new"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")
    return changes.join(sums, ["client_id", "changed_at"], "left").select(
        *changes.columns, total("after").alias("amt_after"), total("before").alias("amt_before"),
        F.when(total("before") != 0, 7 * total("after").cast("double") / total("before").cast("double")).alias("ratio"),
        F.coalesce("n_new", F.lit(0)).alias("n_new_terminals"))
