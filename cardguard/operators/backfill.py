"""Repair of a stored history when snapshots of earlier days arrive late.

A history says what every key was on each delivered day.  A late snapshot changes it only for
keys that it shows otherwise than the history does: with other values, missing while the
history has them, or present while it has not.  Only those keys are rebuilt, and from the
history itself, not from older snapshots: what is known of a key is

* the day and values at which each of its versions began,
* what the late snapshots show,
* and, on the next delivered day after a late one, what the history says of that day.

In order of days, each change between neighbours begins a version.  The result equals a history
built from all snapshots in date order, whatever the order in which they arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardguard.functions.columns import differs, midnight, ts_literal
from cardguard.operators.scd import close_versions
from cardguard.schemas import DimensionSpec


def _each(days: Iterable[dt.date], condition: Callable[[Column], Column] | None = None) -> Column:
    """Repeats a row for each of a few days that meet the condition."""
    known = F.array(*[F.lit(d) for d in sorted(days)])
    return F.explode(F.filter(known, condition) if condition else known).alias("day")


def _states(history: DataFrame, days: Iterable[dt.date], spec: DimensionSpec) -> DataFrame:
    """What the history says of its keys on each of ``days``: (key, day, present, values)."""
    known = lambda day: ((F.col("created_on") <= day) & (F.col("effective_from") <= midnight(day))
                         & (midnight(day) <= F.col("effective_to")))
    return history.select(spec.key, _each(days, known), (F.col("deleted_flg") == 0).alias("present"),
                          F.struct(*spec.tracked).alias("values"))


def repair_history(history: DataFrame, delivered_days: DataFrame, late: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The history after the staged snapshots ``late`` of one or more days arrive.

    ``delivered_days`` (snapshot_date) are the days that the history was built from.
    """
    arrived = [r[0] for r in late.select("snapshot_date").distinct().collect()]
    if not arrived:
        return history
    known = {r[0] for r in delivered_days.distinct().collect()} | set(arrived)  # one row per day
    following = {min(d for d in known if d > day) for day in arrived if max(known) > day} - set(arrived)

    shown = late.select(spec.key, F.col("snapshot_date").alias("day"), F.struct(*spec.tracked).alias("late_values")).distinct()
    said = _states(history, arrived, spec)
    same = ~differs([(F.col(f"values.{c}"), F.col(f"late_values.{c}")) for c in spec.tracked])
    present, is_shown = F.coalesce("present", F.lit(False)), F.col("late_values").isNotNull()
    agrees = (~present & ~is_shown) | (present & is_shown & same)
    affected = said.join(shown, [spec.key, "day"], "full").filter(~agrees).select(spec.key).distinct()

    old = history.join(affected, spec.key, "left_semi")
    began = old.select(spec.key, F.col("created_on").alias("day"), (F.col("deleted_flg") == 0).alias("present"),
                       F.struct(*spec.tracked).alias("values"))
    arriving = affected.select(spec.key, _each(arrived)).join(shown, [spec.key, "day"], "left").select(
        spec.key, "day", is_shown.alias("present"), F.col("late_values").alias("values"))
    points = began.union(arriving)
    if following:
        resumed = affected.select(spec.key, _each(following)).join(_states(old, following, spec), [spec.key, "day"], "left").select(
            spec.key, "day", F.coalesce("present", F.lit(False)).alias("present"), "values")
        points = points.union(resumed).distinct()
    rebuilt = _versions(points, spec)
    return history.join(affected, spec.key, "left_anti").unionByName(rebuilt.select(*history.columns))


def _versions(points: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A version for each change along a key's points in time (day, present, values)."""
    w = Window.partitionBy(spec.key).orderBy("day")
    value = F.when(F.col("present"), F.col("values"))
    seq = points.select(
        spec.key, "day", "present", F.lag("present").over(w).alias("was_present"),
        F.last(value, ignorenulls=True).over(w).alias("now"),
        F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    first = F.col("earlier").isNull() & F.col("present")
    changed = differs([(F.col(f"now.{c}"), F.col(f"earlier.{c}")) for c in spec.tracked])
    begins = first | (F.col("earlier").isNotNull() & ((F.col("present") != F.col("was_present")) | (F.col("present") & changed)))
    return close_versions(seq.filter(begins).select(
        spec.key, "now.*", F.when(F.col("present"), 0).otherwise(1).alias("deleted_flg"),
        F.when(first, ts_literal(spec.first_from)).otherwise(midnight("day")).alias("effective_from"),
        F.col("day").alias("created_on")), spec)


def changed_versions(before: DataFrame, after: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions that only one of two histories has, or that differ between them.

    effective_to and deleted_flg are those of ``after``, or of ``before`` for a removed version.
    """
    content = [*spec.tracked, "deleted_flg", "effective_to"]
    side = lambda h, name: h.select(spec.key, "effective_from", F.struct(*content).alias(name))
    both = side(before, "old").join(side(after, "new"), [spec.key, "effective_from"], "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differs([(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in content]), "altered"))
    now = F.coalesce("new", "old")
    return both.select(F.lit(spec.entity).alias("entity"), F.col(spec.key).alias("key_value"), "effective_from",
                       change.alias("change"), now["effective_to"].alias("effective_to"),
                       now["deleted_flg"].alias("deleted_flg")).filter("change is not null")
