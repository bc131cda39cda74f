"""Slowly changing dimensions: SCD1 upserts and SCD2 histories.

Two ways to build a history, with equal results:

* :func:`history_from_snapshots` rebuilds the whole history from every daily
  snapshot in one pass: each key's present days are ordered with a window,
  so changes, deletions (a day the key is missing) and returns become
  version starts, and a second window over the same key partitioning closes
  each version one second before the next one starts.  One shuffle by key,
  whatever the number of days.
* :func:`scd2_apply` applies one day's snapshot to a stored history, for the
  daily load: open versions are full-outer-joined to the snapshot and each
  joined row explodes into the zero to two versions it becomes.

History rows carry ``created_on``, the snapshot date that created the
version, so the state of the history as of any earlier load can be read back
from the final table (see :func:`history_state_as_of`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import (differs, midnight, one_second_before, strip_spaces,
                                         ts_literal)
from cardguard.schemas import OPEN_END, DimensionSpec

HISTORY_META = ("deleted_flg", "effective_from", "effective_to")


def stage_snapshots(snapshots: DataFrame, spec: DimensionSpec,
                    date_col: str = "snapshot_date") -> DataFrame:
    """Project, rename and de-duplicate snapshot rows; strip blanks from card keys."""
    cols = [F.col(date_col).alias("snapshot_date")]
    for src, dst in spec.columns:
        c = F.col(src)
        if dst == spec.key and spec.strip_key:
            c = strip_spaces(c)
        cols.append(c.alias(dst))
    return snapshots.select(*cols).distinct()


def history_columns(spec: DimensionSpec) -> list:
    return [spec.key, *spec.tracked, *HISTORY_META]


def snapshot_key_problems(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys that would make a snapshot unsafe to load: NULL or conflicting rows.

    One row per (snapshot_date, key) with a problem; empty when loadable.
    """
    tracked = [F.col(c) for c in spec.scd1_columns if c != spec.key]
    return (staged.groupBy("snapshot_date", spec.key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*tracked)).alias("n_values"))
            .filter(F.col(spec.key).isNull() | (F.col("n_rows") > 1))
            .withColumn("problem", F.when(F.col(spec.key).isNull(), F.lit("null_key"))
                        .otherwise(F.lit("conflicting_key"))))


# ---------------------------------------------------------------------------
# SCD1
# ---------------------------------------------------------------------------

def scd1_current(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest values of every key ever delivered (insert or overwrite, never delete).

    ``max_by`` is a partial aggregate, so a key repeated over many days is
    combined map-side before the shuffle.
    """
    values = [c for c in spec.scd1_columns if c != spec.key]
    return (staged.groupBy(spec.key)
            .agg(F.max_by(F.struct(*values), "snapshot_date").alias("_v"))
            .select(spec.key, *[F.col(f"_v.{c}").alias(c) for c in values]))


def scd1_upsert(target: DataFrame | None, snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Insert unseen keys, overwrite every column of seen keys, keep the rest.

    A new NULL overwrites too: matched rows are replaced whole, never merged
    with ``coalesce``.
    """
    incoming = snapshot.select(*spec.scd1_columns)
    if target is None:
        return incoming
    kept = target.select(*spec.scd1_columns).join(incoming.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(incoming)


def scd1_classify(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per snapshot day, the rows that insert a new key or overwrite a changed one.

    The SCD1 row a snapshot meets is the key's latest earlier snapshot row,
    which a window over the key's days gives without replaying the loads.
    """
    values = [c for c in spec.scd1_columns if c != spec.key]
    w = Window.partitionBy(spec.key).orderBy("snapshot_date")
    prev = F.lag(F.struct(*values)).over(w)
    with_prev = staged.select(spec.key, "snapshot_date", *values, prev.alias("_prev"))
    changed = differs([(F.col(f"_prev.{c}"), F.col(c)) for c in values])
    klass = (F.when(F.col("_prev").isNull(), F.lit("insert"))
             .when(changed, F.lit("update")))
    return (with_prev.select(F.lit(spec.entity).alias("entity"),
                             F.col(spec.key).alias("key_value"), "snapshot_date",
                             klass.alias("class"))
            .filter(F.col("class").isNotNull()))


# ---------------------------------------------------------------------------
# SCD2, rebuilt from the snapshot sequence
# ---------------------------------------------------------------------------

def snapshot_calendar(staged: DataFrame) -> DataFrame:
    """Each snapshot date with the next one; one row per delivered day."""
    days = staged.select("snapshot_date").distinct()
    return days.withColumn("next_snapshot",
                           F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))


def _key_sequence(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each key's present days with the previous and next presence.

    The calendar holds one row per delivered day, a size bounded by the
    calendar rather than by the data, so it is broadcast to every task.
    """
    rows = staged.select(spec.key, *spec.tracked, "snapshot_date").distinct()
    rows = rows.join(F.broadcast(snapshot_calendar(staged)), "snapshot_date")
    w = Window.partitionBy(spec.key).orderBy("snapshot_date")
    values = F.struct(*spec.tracked)
    seq = rows.select(
        spec.key, *spec.tracked, "snapshot_date", "next_snapshot",
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag("next_snapshot").over(w).alias("_prev_next"),
        F.lag(values).over(w).alias("_prev_values"),
        F.lead("snapshot_date").over(w).alias("_following"))
    is_first = F.col("_prev_date").isNull()
    returned = ~is_first & (F.col("_prev_next") < F.col("snapshot_date"))
    changed = ~is_first & ~returned & differs(
        [(F.col(f"_prev_values.{c}"), F.col(c)) for c in spec.tracked])
    deleted_after = F.col("next_snapshot").isNotNull() & (
        F.col("_following").isNull() | (F.col("_following") > F.col("next_snapshot")))
    return seq.select("*", is_first.alias("_first"), returned.alias("_returned"),
                      changed.alias("_changed"), deleted_after.alias("_deleted_after"))


def _version(start: Column, deleted: int, created: Column, spec: DimensionSpec) -> Column:
    return F.struct(start.alias("effective_from"), F.lit(deleted).alias("deleted_flg"),
                    created.alias("created_on"), *[F.col(c) for c in spec.tracked])


def close_versions(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    w = Window.partitionBy(spec.key).orderBy("effective_from")
    end = F.coalesce(one_second_before(F.lead("effective_from").over(w)), ts_literal(OPEN_END))
    return versions.select(spec.key, *spec.tracked, "deleted_flg", "effective_from",
                           end.alias("effective_to"), "created_on")


def history_from_snapshots(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The SCD2 history after applying every snapshot in date order.

    Rules: a key's first version starts at the entity's first date; later
    versions start at midnight of their snapshot; a changed key (any tracked
    column differs, NULL equal to NULL) is closed and reopened; a key missing
    from a snapshot is closed and gets one open tombstone (deleted_flg 1)
    with its last values; a returning key closes its tombstone and reopens.
    """
    seq = _key_sequence(staged, spec)
    events = F.array(
        F.when(F.col("_first"), _version(ts_literal(spec.first_from), 0,
                                         F.col("snapshot_date"), spec)),
        F.when(F.col("_returned") | F.col("_changed"),
               _version(midnight("snapshot_date"), 0, F.col("snapshot_date"), spec)),
        F.when(F.col("_deleted_after"),
               _version(midnight("next_snapshot"), 1, F.col("next_snapshot"), spec)),
    )
    versions = seq.select(spec.key, F.explode(F.filter(events, lambda e: e.isNotNull()))
                          .alias("_e")).select(spec.key, "_e.*")
    return close_versions(versions, spec)


def snapshot_diff(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per snapshot day, keys that are new, deleted or changed against the
    non-deleted open versions left by the previous snapshot."""
    seq = _key_sequence(staged, spec)
    change = (F.when(F.col("_first") | F.col("_returned"), F.lit("new"))
              .when(F.col("_changed"), F.lit("changed")))
    present = seq.select(F.col(spec.key).alias("key_value"), "snapshot_date",
                         change.alias("change"))
    deleted = seq.filter(F.col("_deleted_after")).select(
        F.col(spec.key).alias("key_value"), F.col("next_snapshot").alias("snapshot_date"),
        F.lit("deleted").alias("change"))
    return (present.unionByName(deleted).filter(F.col("change").isNotNull())
            .select(F.lit(spec.entity).alias("entity"), "key_value", "snapshot_date", "change"))


# ---------------------------------------------------------------------------
# SCD2, one delivery at a time
# ---------------------------------------------------------------------------

def empty_history(spark, spec: DimensionSpec, staged_schema) -> DataFrame:
    fields = {f.name: f.dataType.simpleString() for f in staged_schema.fields}
    ddl = ", ".join([f"{spec.key} {fields[spec.key]}"]
                    + [f"{c} {fields[c]}" for c in spec.tracked]
                    + ["deleted_flg int", "effective_from timestamp_ntz",
                       "effective_to timestamp_ntz", "created_on date"])
    return spark.createDataFrame([], ddl)


def scd2_apply(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec,
               as_of_date, null_safe: bool = True) -> DataFrame:
    """Apply one day's staged snapshot to a history table.

    ``as_of_date`` is the snapshot date; versions it opens start at its
    midnight and versions it closes end one second earlier.  Closed versions
    pass through untouched; only open versions meet the snapshot.
    ``null_safe=False`` compares with plain ``<>``, which misses a change to
    or from NULL.
    """
    as_of_ts = F.lit(as_of_date).cast("date").cast("timestamp_ntz")
    created = F.lit(as_of_date).cast("date")
    is_open = F.col("effective_to") == ts_literal(OPEN_END)
    closed = history.filter(~is_open)
    current = history.filter(is_open)
    incoming = snapshot.select(spec.key, *[F.col(c).alias(f"_n_{c}") for c in spec.tracked],
                               F.lit(True).alias("_in"))
    j = current.join(incoming, spec.key, "full_outer")

    has_open = F.col("deleted_flg").isNotNull()
    in_snap = F.col("_in").isNotNull()
    was_deleted = F.col("deleted_flg") == 1
    change_test = differs([(F.col(c), F.col(f"_n_{c}")) for c in spec.tracked],
                          null_safe=null_safe)
    if not null_safe:
        change_test = F.coalesce(change_test, F.lit(False))

    def version(start, end, deleted, created_on, new_values: bool):
        vals = [F.col(f"_n_{c}" if new_values else c).alias(c) for c in spec.tracked]
        return F.struct(*vals, F.lit(deleted).alias("deleted_flg") if isinstance(deleted, int)
                        else deleted.alias("deleted_flg"),
                        start.alias("effective_from"), end.alias("effective_to"),
                        created_on.alias("created_on"))

    open_end = ts_literal(OPEN_END)
    close_at = one_second_before(as_of_ts)
    keep = version(F.col("effective_from"), F.col("effective_to"), F.col("deleted_flg"),
                   F.col("created_on"), False)
    closed_old = version(F.col("effective_from"), close_at, F.col("deleted_flg"),
                         F.col("created_on"), False)
    brand_new = version(ts_literal(spec.first_from), open_end, 0, created, True)
    reopened = version(as_of_ts, open_end, 0, created, True)
    tombstone = version(as_of_ts, open_end, 1, created, False)

    returning = has_open & was_deleted & in_snap
    changed = has_open & ~was_deleted & in_snap & change_test
    vanished = has_open & ~was_deleted & ~in_snap
    rows = (F.when(~has_open, F.array(brand_new))
            .when(returning | changed, F.array(closed_old, reopened))
            .when(vanished, F.array(closed_old, tombstone))
            .otherwise(F.array(keep)))
    applied = j.select(spec.key, F.explode(rows).alias("_v")).select(spec.key, "_v.*")
    return closed.select(*applied.columns).unionByName(applied)


# ---------------------------------------------------------------------------
# Reading histories
# ---------------------------------------------------------------------------

def as_of_view(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at`` and not deleted: one row per live key."""
    at = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col("effective_from") <= at) & (at <= F.col("effective_to"))
                          & (F.col("deleted_flg") == 0))


def history_state_as_of(history: DataFrame, load_date) -> DataFrame:
    """The history as it stood right after loading ``load_date``.

    Versions created later are dropped and the latest remaining version of
    each key is open again; values never change once written, so only
    ``effective_to`` needs restoring.
    """
    d = F.lit(load_date).cast("date")
    cut = midnight(d)
    known = history.filter(F.col("created_on") <= d)
    return known.withColumn(
        "effective_to",
        F.when(F.col("effective_to") >= cut, ts_literal(OPEN_END)).otherwise(F.col("effective_to")))
