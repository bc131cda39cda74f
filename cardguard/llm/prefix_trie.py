"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Each distinct sequence of first turns (role, text) is a node; conversations that start
with it are its members.  Most nodes have one member, and those need no shuffle:

1. Each conversation's turns are chained into one digest per prefix.
2. A count-min sketch counts all digests in two rows of cells.  A cell count of one
   proves that a prefix has one member, so that end of the conversation is known at once.
3. Only the other prefixes are grouped, by digest.

Sums over a subtree need no walk down the trie.  A node belongs to its least member, and
the nodes that belong to one conversation are the end of its path, so each conversation
adds to all its prefixes what lies below them and does not belong to it.

Null roles and texts count as empty; turns stand in order of ``turn`` (null first), then
of their digests.  Repeated rows are repeated turns, rows without a conversation are left
out, and an empty table has no nodes.  A conversation may be of any length, a node may
have any number of members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.session import new_work_dir, ship_package

# Most cells in a row of the sketch (one bit each when sent to the tasks, so 16 MB in
# all).  A fuller sketch proves less, and more prefixes are grouped.
MAX_CELLS = 1 << 26
CELLS_PER_PREFIX = 8
BUCKET = 1 << 15  # cells in one bitmap of Spark's bitmap functions

STEPS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("hi", pa.int64()), ("lo", pa.int64()),
                   ("parent_hi", pa.int64()), ("parent_lo", pa.int64()), ("before", pa.int64()), ("size", pa.int64()),
                   ("last", pa.bool_())])
STEPS_SQL = ", ".join(f"{f.name} {'boolean' if f.name == 'last' else 'long'}" for f in STEPS)
NODE, PARENT = ("hi", "lo"), ("parent_hi", "parent_lo")


def _halves(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each prefix of each conversation; the turns arrive in order."""
    rows: list[list] = []

    def written(upto: int) -> pa.RecordBatch:
        columns = zip(*rows[:upto])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STEPS)], schema=STEPS)

    conversation = None
    for batch in batches:
        for conv_id, mark, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "mark", "size"))):
            if conv_id != conversation:
                conversation, digest, depth, before = conv_id, bytes(16), 0, 0
                rows.append([conv_id, 0, 0, 0, None, None, 0, 0, True])
            if mark is not None:
                parent, digest = digest, hashlib.blake2b(digest + mark, digest_size=16).digest()
                rows[-1][-1], depth = False, depth + 1
                rows.append([conv_id, depth, *_halves(digest), *_halves(parent), before, size, True])
                before += size
        if len(rows) > 1:
            yield written(len(rows) - 1)
            rows = rows[-1:]  # the next batch may continue it
    if rows:
        yield written(1)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All prefixes of all conversations, the empty one included.

    ``before`` and ``size`` are the bytes of the texts before the last turn and in it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select("conv_id", "turn", mark.alias("mark"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "mark", "size")]
        rows = rows.union(conversations.select("conv_id", *nothing))
    return rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "mark").select("conv_id", "mark", "size").mapInArrow(_steps, STEPS_SQL)


def _cells(hi, lo, width: int) -> tuple:
    """A prefix's cell in each row of the sketch, numbered from 0 across the rows."""
    return hi & (width - 1), (lo & (width - 1)) + width


def busy_cells(steps: DataFrame, width: int) -> np.ndarray:
    """The sketch's cells with a count above one, as bits."""
    hi, lo = (F.col(c) for c in NODE)
    cells = F.array(hi.bitwiseAND(F.lit(width - 1)), lo.bitwiseAND(F.lit(width - 1)) + F.lit(width))
    busy = steps.select(F.explode(cells).alias("cell")).groupBy("cell").count().filter("count > 1")
    number = F.col("cell") + 1  # Spark's bitmaps number their bits from 1
    maps = busy.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bits = np.zeros((-(-2 * width // BUCKET), BUCKET // 8), dtype=np.uint8)
    for row in maps.toLocalIterator():  # 4 kB each, MAX_CELLS / BUCKET * 2 at most
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def screen(steps: DataFrame, width: int) -> DataFrame:
    """Adds ``alone`` and ``parent_alone``: the sketch proves that the node has one member."""
    bits = steps.sparkSession.sparkContext.broadcast(busy_cells(steps, width))

    def alone(batch: pa.RecordBatch, names: tuple[str, str]) -> pa.Array:
        halves = [batch[c].fill_null(0).to_numpy(zero_copy_only=False) for c in names]
        busy = [bits.value[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in _cells(*halves, width)]
        return pa.array((busy[0] & busy[1]) == 0)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, alone(batch, NODE), alone(batch, PARENT)],
                                             names=[*batch.schema.names, "alone", "parent_alone"])

    return steps.mapInArrow(test, f"{STEPS_SQL}, alone boolean, parent_alone boolean")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; they arrive node by node, in order, and are never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for hi, lo, conv_id in zip(*(batch[c].to_pylist() for c in (*NODE, "conv_id"))):
            if (hi, lo) == node:
                digest.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (hi, lo), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])


def _number(condition: Column | str) -> Column:
    return (F.expr(condition) if isinstance(condition, str) else condition).cast("long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations without turns; ``cells`` fixes the
    width of the sketch, a power of two that else follows the number of prefixes.

    conv_id is the least member and, with depth, names the node; parent_conv_id is the
    parent's.  n_convs counts the members, n_children the children, n_leaves the childless
    nodes of the subtree (itself included).  saved_bytes sums over the subtree what one
    stored copy of each node's last text saves.  ends_sha256 is the hash of the ids of the
    members that end here, ascending and comma-joined.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "prefix-trie")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    steps = written(prefixes(turns, conversations), "steps")
    width = cells or min(MAX_CELLS, max(BUCKET, 1 << (CELLS_PER_PREFIX * steps.count()).bit_length()))
    steps = written(screen(steps, width), "screened")

    shared = steps.filter(~F.col("alone"))
    first = F.struct("conv_id", "before", "last", *PARENT)
    nodes = written(shared.groupBy(*NODE, "depth").agg(
        F.count("*").alias("n_convs"), F.min(first).alias("first"), F.count_if("last").alias("n_ends")), "nodes")

    # Where the nodes that belong to a conversation begin on its path, and whether it ends in a leaf of its own;
    # a conversation that owns no node begins behind its last turn.
    start = F.struct("depth", "before", *PARENT)
    own = nodes.select("first.*", "depth", (F.col("first.last") & (F.col("n_ends") == F.col("n_convs"))).alias("leaf"))
    alone = steps.filter("alone and not parent_alone").withColumn("leaf", F.lit(True))
    behind = steps.filter("last").select(
        "conv_id", (F.col("depth") + 1).alias("depth"), (F.col("before") + F.col("size")).alias("before"),
        *[F.lit(None).cast("long").alias(c) for c in PARENT], F.lit(False).alias("leaf"))
    columns = ["conv_id", "depth", "before", *PARENT, "leaf"]
    owners = written(own.select(columns).union(alone.select(columns)).union(behind.select(columns)).groupBy("conv_id").agg(
        F.min(start).alias("start"), F.max("leaf").alias("leaf")), "owners")

    sums = shared.join(owners, "conv_id").groupBy(*NODE).agg(
        F.sum(_number("not last and start.depth <= depth + 1")).alias("n_children"),
        F.sum(_number("leaf")).alias("n_leaves"),
        F.sum(F.greatest(F.col("start.before") - F.col("before"), F.lit(0))).alias("saved_bytes"))
    ends = shared.filter("last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(_hash_ends, "hi long, lo long, ends_sha256 string")

    # The first node of a conversation's own hangs below another one's: the root, or a node found by its digest.
    # Many conversations may leave one node, so Spark splits that side of the join where it is skewed.
    root = nodes.filter("depth = 0").select("first.conv_id").first()
    at = F.col("start")
    above = nodes.filter("depth > 0").select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)],
                                             F.col("first.conv_id").alias("found"))
    leaving = owners.select("conv_id", at["depth"].alias("start_depth"), *[at[p].alias(p) for p in PARENT])
    parents = leaving.filter("start_depth > 1").join(above, [*PARENT]).select("conv_id", "start_depth", "found").union(
        leaving.filter("start_depth = 1").select("conv_id", "start_depth", F.lit(root and root[0]).cast("long")))

    no_end = F.sha2(F.lit(""), 256)
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_end).alias("ends_sha256")
    single = [F.lit(1).cast("long").alias("n_convs"), _number("not last").alias("n_children"),
              F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"), own_end]
    measures = ["n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    grouped = nodes.join(sums, [*NODE]).join(ends, [*NODE], "left").select(
        F.col("first.conv_id").alias("conv_id"), "depth", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", no_end).alias("ends_sha256"))
    hanging = grouped.union(steps.filter("alone and not parent_alone").select("conv_id", "depth", *single)).join(
        parents, "conv_id", "left")
    parent = F.when(F.col("depth") == F.col("start_depth"), F.col("found")).when(F.col("depth") > 0, F.col("conv_id"))
    tails = steps.filter("alone and parent_alone").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    return hanging.select("conv_id", "depth", parent.alias("parent_conv_id"), *measures).union(tails)
