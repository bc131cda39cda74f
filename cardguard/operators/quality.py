"""Data quality checks on snapshots and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import ts_literal
from cardguard.schemas import OPEN_END, DimensionSpec


def history_problems(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Overlapping, gapped, inverted or unclosed versions and double tombstones.

    One row per key and problem; a correctly built history gives none.
    """
    k = spec.key
    w = Window.partitionBy(k).orderBy("effective_from")
    seq = history.select(
        k, "effective_from", "effective_to", "deleted_flg",
        F.lag("effective_to").over(w).alias("_prev_to"),
        F.lag("deleted_flg").over(w).alias("_prev_deleted"),
        F.count_if(F.col("effective_to") == ts_literal(OPEN_END))
        .over(Window.partitionBy(k)).alias("_open"))
    gap_limit = F.col("_prev_to") + F.expr("INTERVAL 1 SECOND")
    problems = F.array(
        F.when(F.col("effective_from") > F.col("effective_to"), F.lit("bad_interval")),
        F.when(F.col("effective_from") <= F.col("_prev_to"), F.lit("overlap")),
        F.when(F.col("effective_from") > gap_limit, F.lit("gap")),
        F.when(F.col("_open") != 1, F.lit("open_count")),
        F.when((F.col("deleted_flg") == 1) & (F.col("_prev_deleted") == 1),
               F.lit("double_tombstone")),
    )
    return (seq.select(F.lit(spec.entity).alias("entity"),
                       F.col(k).cast("string").alias("key_value"),
                       F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
            .distinct())


def column_changes(history: DataFrame, key: str, column: str, label: str | None = None) -> DataFrame:
    """Versions whose ``column`` differs from the previous version's.

    Output: key, old_<label>, new_<label>, changed_at (the version start).
    """
    label = label or column
    w = Window.partitionBy(key).orderBy("effective_from")
    prev = F.lag(column).over(w)
    has_prev = F.lag("effective_from").over(w).isNotNull()
    seq = history.select(key, "effective_from", F.col(column).alias("_new"),
                         prev.alias("_old"), has_prev.alias("_has_prev"))
    return (seq.filter(F.col("_has_prev") & ~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, F.col("_old").alias(f"old_{label}"), F.col("_new").alias(f"new_{label}"),
                    F.col("effective_from").alias("changed_at")))


def repeated_rows(snapshots: DataFrame, entity: str) -> DataFrame:
    """Rows beyond the first of identical rows, per snapshot day."""
    return (snapshots.groupBy("snapshot_date")
            .agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*snapshots.columns)))
                 .alias("n_rows"))
            .select(F.lit(entity).alias("entity"), "snapshot_date",
                    F.lit("repeated_row").alias("problem"), "n_rows"))


def unknown_references(child: DataFrame, child_key: str, ref_col: str,
                       parent: DataFrame, parent_key: str, entity: str,
                       problem: str) -> DataFrame:
    """Per day, distinct child keys whose reference has no parent row that day."""
    parents = parent.select("snapshot_date", F.col(parent_key).alias(ref_col)).distinct()
    orphans = (child.select("snapshot_date", child_key, ref_col)
               .join(parents, ["snapshot_date", ref_col], "left_anti"))
    return (orphans.groupBy("snapshot_date")
            .agg(F.count_distinct(child_key).alias("n_rows"))
            .select(F.lit(entity).alias("entity"), "snapshot_date",
                    F.lit(problem).alias("problem"), "n_rows"))


def validate_snapshots(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Repeated rows and dangling references in each daily snapshot."""
    out = (repeated_rows(cards, "card")
           .unionByName(repeated_rows(accounts, "account"))
           .unionByName(repeated_rows(clients, "client"))
           .unionByName(unknown_references(cards, "card_num", "account", accounts, "account",
                                           "card", "unknown_account"))
           .unionByName(unknown_references(accounts, "account", "client", clients, "client_id",
                                           "account", "unknown_client")))
    return out.filter(F.col("n_rows") > 0)
