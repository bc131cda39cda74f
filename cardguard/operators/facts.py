"""Duplicate-free fact tables.

An operation is identified by all seven of its columns, NULL equal to NULL,
so a corrected line (same id, another amount) is a second operation while a
replayed file or a repeated line adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.functions.columns import null_safe_equal
from cardguard.schemas import OPERATION_COLUMNS


def first_seen(rows: DataFrame, keys: Sequence[str], when_col: str = "delivery_date",
               out: str = "first_delivery") -> DataFrame:
    """One row per distinct key tuple with the earliest delivery that carried it.

    Equivalent to appending delivery by delivery in date order with an anti
    join, but computed in one aggregation: partial aggregates collapse
    repeated lines and replayed files map-side, before the shuffle.
    """
    return rows.groupBy(*keys).agg(F.min(when_col).alias(out))


def new_rows(batch: DataFrame, target: DataFrame | None, keys: Sequence[str],
             null_safe: bool = True, distinct: bool = True) -> DataFrame:
    """Rows of ``batch`` not yet in ``target`` on ``keys``.

    ``null_safe`` treats NULL as equal to NULL (so a replay adds nothing);
    ``distinct`` collapses repeats inside the batch.  Both off reproduce a
    plain ``NOT EXISTS (... a = b ...)`` insert, which re-adds rows holding a
    NULL and keeps duplicates within a file.
    """
    if distinct:
        batch = batch.dropDuplicates(list(keys))
    if target is None:
        return batch
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    if null_safe:
        cond = null_safe_equal([(batch[k], t[f"_t_{k}"]) for k in keys])
    else:
        cond = None
        for k in keys:
            term = batch[k] == t[f"_t_{k}"]
            cond = term if cond is None else cond & term
    return batch.join(t, cond, "left_anti")


def new_operations(batch: DataFrame, target: DataFrame | None, lines: DataFrame | None = None) -> DataFrame:
    """Operations of ``batch``, which holds each once, that are not yet in the fact table, with their ``trans_day``.

    Only the days that occur in the batch (a few, late lines included) are read
    from the table, which is partitioned by day.  They are looked up in ``lines``, if
    given: the lines that the batch was built from.
    """
    day = F.to_date("trans_date").alias("trans_day")
    if target is not None:
        days = [r["trans_day"] for r in (batch if lines is None else lines).select(day).distinct().collect()]
        target = target.filter(F.col("trans_day").isin(days))
    return new_rows(batch.select("*", day), target, OPERATION_COLUMNS, distinct=False)


def operations_table(valid_lines: DataFrame) -> DataFrame:
    """The transaction fact table from every valid line ever delivered.

    Hardly any line repeats another, so the lines are brought together before they are
    aggregated: a task then holds the operations of one part of the table, and not
    those of a whole input split, which may be packed very densely.
    """
    return first_seen(valid_lines.select(*OPERATION_COLUMNS, "delivery_date").repartition(*OPERATION_COLUMNS),
                      OPERATION_COLUMNS)


def blacklist_table(valid_rows: DataFrame) -> DataFrame:
    """The blacklist fact table: one row per distinct (passport_num, entry_dt)."""
    return first_seen(valid_rows, ("passport_num", "entry_dt"))


def blacklist_current(blacklist_facts: DataFrame) -> DataFrame:
    """One row per listed passport with its first listing date."""
    return (blacklist_facts.groupBy("passport_num")
            .agg(F.min("entry_dt").alias("first_entry_dt"),
                 F.count_distinct("entry_dt").alias("n_listings")))


def conflicting_ids(facts: DataFrame) -> DataFrame:
    """Operation ids stored with more than one distinct content."""
    return (facts.groupBy("trans_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.min("first_delivery").alias("first_delivery"),
                 F.max("first_delivery").alias("last_delivery"))
            .filter(F.col("n_versions") > 1))
