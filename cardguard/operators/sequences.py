"""Per-key ordered sequences (lag, lead, running maximum) that survive hot keys.

A plain ``Window.partitionBy(card)`` sorts all of a card's operations in one
task; a corporate card used bank-wide would put a large share of the data
into that task.  Here keys with more rows than ``hot_key_rows`` are split
into time buckets, each bucket is windowed on its own, and the few rows at
bucket edges are stitched with a second window over a table that holds at
most ``2 * max(lags, leads)`` rows per bucket.  The result equals the plain
window exactly; ordinary keys take the plain path.

Hot keys are found with one aggregate over the key column; their number is
at most ``rows / hot_key_rows``, and the set is broadcast only when the count
is within ``broadcast_limit`` (otherwise it is joined by shuffle).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_BROADCAST_LIMIT = 200_000
_EPOCH = dt.datetime(1970, 1, 1)


@dataclass
class HotKeys:
    """Keys too large for one window task, with a size-checked join strategy."""

    keys: DataFrame | None
    count: int
    broadcast: bool

    @property
    def empty(self) -> bool:
        return self.keys is None or self.count == 0


def find_hot_keys(df: DataFrame, key: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> HotKeys:
    """Keys with more than ``hot_key_rows`` rows (an eager, map-side-combined count)."""
    keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > hot_key_rows).select(key))
    n = keys.count()
    if n == 0:
        return HotKeys(None, 0, False)
    return HotKeys(keys, n, n <= broadcast_limit)


def _bucketed(df: DataFrame, key: str, time_col: str, hot: HotKeys,
              bucket_seconds: int) -> DataFrame:
    flags = hot.keys.select(key, F.lit(True).alias("_hot"))
    if hot.broadcast:
        flags = F.broadcast(flags)
    out = df.join(flags, key, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
    secs = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(time_col))
    bucket = F.when(F.col("_hot"), F.floor(secs / bucket_seconds)).otherwise(F.lit(-1))
    return out.withColumn("_bucket", bucket.cast("long"))


def _offset_columns(values, lags: int, leads: int, w, prefix: str = "") -> list:
    cols = []
    for i in range(1, lags + 1):
        for v in values:
            cols.append(F.lag(v, i).over(w).alias(f"{prefix}prev{i}_{v}"))
    for i in range(1, leads + 1):
        for v in values:
            cols.append(F.lead(v, i).over(w).alias(f"{prefix}next{i}_{v}"))
    return cols


def with_neighbors(df: DataFrame, key: str, order: Sequence, values: Sequence[str],
                   lags: int = 0, leads: int = 0, hot: HotKeys | None = None,
                   time_col: str | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev{i}_{v}`` (i = 1..lags) and ``next{i}_{v}`` (i = 1..leads).

    Neighbours are taken among rows of the same ``key`` ordered by ``order``
    (give a total order for deterministic results).  Pass ``hot`` from
    :func:`find_hot_keys` and the ordering ``time_col`` to split hot keys.
    """
    names = [f"prev{i}_{v}" for i in range(1, lags + 1) for v in values] + \
            [f"next{i}_{v}" for i in range(1, leads + 1) for v in values]
    if hot is None or hot.empty:
        w = Window.partitionBy(key).orderBy(*order)
        return df.select("*", *_offset_columns(values, lags, leads, w))

    base = df.columns
    m = max(lags, leads)
    b = _bucketed(df, key, time_col, hot, bucket_seconds)
    wl = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.select("*", *_offset_columns(values, lags, leads, wl),
                     F.row_number().over(wl).alias("_rn"),
                     F.count(F.lit(1)).over(Window.partitionBy(key, "_bucket")).alias("_cnt"))
    head = F.col("_rn") <= m
    tail = (F.col("_cnt") - F.col("_rn")) < m
    edge = F.col("_hot") & (head | tail)
    inner = local.filter(~edge).select(*base, *names)
    edges = local.filter(edge)
    wk = Window.partitionBy(key).orderBy(*order)
    stitched = edges.select("*", *_offset_columns(values, lags, leads, wk, prefix="_s_"))
    fixed = []
    for n in names:
        use_stitched = head if n.startswith("prev") else tail
        fixed.append(F.when(use_stitched, F.col(f"_s_{n}")).otherwise(F.col(n)).alias(n))
    return inner.unionByName(stitched.select(*base, *fixed))


def running_max(df: DataFrame, key: str, order: Sequence, value: Column | str, out: str,
                hot: HotKeys | None = None, time_col: str | None = None,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows up to and including this one."""
    value = F.col(value) if isinstance(value, str) else value
    frame = (Window.unboundedPreceding, Window.currentRow)
    if hot is None or hot.empty:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(*frame)
        return df.withColumn(out, F.max(value).over(w))
    base = df.columns
    b = _bucketed(df, key, time_col, hot, bucket_seconds).withColumn("_val", value)
    wl = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(*frame)
    local = b.withColumn("_local", F.max("_val").over(wl))
    # Carry: the maximum over all earlier buckets of the same hot key; one row
    # per (key, bucket), so this window sorts a table bounded by time span.
    per_bucket = (b.filter(F.col("_hot")).groupBy(key, "_bucket")
                  .agg(F.max("_val").alias("_bmax")))
    carry = per_bucket.select(
        key, "_bucket",
        F.max("_bmax").over(Window.partitionBy(key).orderBy("_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(carry, [key, "_bucket"], "left")
    return joined.select(*base, F.greatest("_local", "_carry").alias(out))


def running_totals(df: DataFrame, key: str, time_col: str, totals: dict[str, Callable], hot: HotKeys | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replace each column in ``totals`` by its total over the key's rows up to the same time.

    ``totals`` maps a column to ``F.sum`` or ``F.max``.  Rows of equal time see each other.
    A hot key's buckets are totalled on their own, each from what the earlier ones come to.
    """
    rest = [c for c in df.columns if c not in totals]
    upto = lambda *keys: Window.partitionBy(*keys).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if hot is None or hot.empty:
        return df.select(*rest, *[total(c).over(upto(key)).alias(c) for c, total in totals.items()])
    rows = _bucketed(df, key, time_col, hot, bucket_seconds)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.filter("_hot").groupBy(key, "_bucket").agg(*[total(c).alias(c) for c, total in totals.items()])
               .select(key, "_bucket", *[total(c).over(earlier).alias(f"_before_{c}") for c, total in totals.items()]))
    local = rows.select(*rest, "_bucket", *[total(c).over(upto(key, "_bucket")).alias(c) for c, total in totals.items()])
    joined = local.join(carried, [key, "_bucket"], "left")
    both = {c: F.greatest(F.col(c), F.col(f"_before_{c}")) if total is F.max
            else F.col(c) + F.coalesce(F.col(f"_before_{c}"), F.lit(0)) for c, total in totals.items()}
    return joined.select(*rest, *[column.alias(c) for c, column in both.items()])
