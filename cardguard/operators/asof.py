"""Point-in-time joins of facts to SCD2 histories.

The join has an equality key plus an interval residual, so Spark plans a
hash or sort-merge join on the key (never a nested loop) and AQE may
broadcast a small history or split a skewed key such as a corporate card
or a payment gateway terminal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_as_of(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
               at: Column | str, take: dict, matched_flag: str | None = None) -> DataFrame:
    """Left-join each fact row to the version of ``history`` valid at ``at``.

    ``take`` maps history columns to the output names to add; they are NULL
    when no version covers ``at``.  Tombstones (deleted_flg 1) match too, so
    a deleted card keeps its account.  Histories have at most one version of
    a key at any second, so the join never multiplies fact rows.
    """
    at = F.col(at) if isinstance(at, str) else at
    h = history.select(F.col(history_key).alias("_hk"), F.col("effective_from").alias("_hf"),
                       F.col("effective_to").alias("_ht"),
                       *[F.col(src).alias(dst) for src, dst in take.items()],
                       *([F.lit(True).alias(matched_flag)] if matched_flag else []))
    f = facts.withColumn("_at", at)
    cond = ((f[fact_key] == h["_hk"]) & (h["_hf"] <= f["_at"]) & (f["_at"] <= h["_ht"]))
    out = f.join(h, cond, "left").drop("_hk", "_hf", "_ht", "_at")
    if matched_flag:
        out = out.withColumn(matched_flag, F.coalesce(F.col(matched_flag), F.lit(False)))
    return out
