"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a threshold.
No link is lost, and no pair is compared without cause:

1. Tiles.  Set sizes fall into bands; a set also visits each higher band in which it
   can still reach the threshold.  Within a band, two linked sets differ in at
   most ``d`` elements.  Hashing the elements into more than ``d`` parts thus leaves
   some part equal in both, so only sets with an equal part need to meet.  Shingles
   that many documents share are left out of the parts first: that takes away no
   meeting of linked sets, and common passages do not bring documents together.  Sets
   connected through equal parts form a tile; equal sets count once.
2. Bitmaps.  In a tile every set gets a hashed bitmap.  The number of bits in which
   two bitmaps differ bounds their overlap from above; most pairs end here.
3. Exact check.  The sets of all remaining pairs are intersected, so that every link
   is counted.  Exact copies weigh in by their number and are never paired.

A tile too large for one task is split into blocks, and every two blocks meet in one
task, which counts the links between them.  Memory is bounded by the size of two blocks.

A null text or one without words has an empty set and links with nothing.  Every row
counts as a document of its own, whether its id is null, repeated or unique: rows are
told apart by a key that is written with them once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardguard.llm.hashing import mix, word_hashes
from cardguard.operators.graph import components
from cardguard.session import ensure_checkpoint_dir, new_work_dir, ship_package

BAND_RATIO = 1.6
BLOCK_SHINGLES = 4_000_000
# A shingle is common if COMMON of the texts that a task counts together hold it; the table
# has at most COMMON_MOST, the most frequent ones.  It saves comparisons and changes no result.
COMMON = 3
COMMON_MOST = 1_000_000
COUNTED = 4_000_000

SALT = np.uint64(0x2545F4914F6CDD1D)
COEFFICIENTS = np.random.default_rng(3).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed ``width``-word shingles of each text; a shorter text is one shingle."""
    for _, words, bounds in word_hashes(texts):
        last = max(len(words) - width + 1, 0)
        shingles = np.zeros(last, dtype=np.uint64)
        for k in range(width):
            shingles += words[k:k + last] * COEFFICIENTS[k]
        shingles = mix(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            elif b > a:
                yield mix((words[a:b] * COEFFICIENTS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)


def size_bands() -> list[int]:
    """Smallest set size of each band."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * BAND_RATIO)))
    return lows


BANDS = size_bands()


def band_parts(band: int, percent: int) -> tuple[int, int]:
    """Number of parts in a band, and how many may be empty in both of two linked sets.

    Linked sets differ in at most ``d`` elements, so of ``d + 1 + spare`` parts more
    than ``spare`` are equal.  A set with at most ``spare`` empty parts thus shares a
    filled one with each set it links to.
    """
    most = BANDS[band + 1] - 1
    d = 2 * most * (100 - percent) // (100 + percent)
    if d == 0:
        return 1, 0
    empty = (d + 1) * math.exp(-BANDS[band] * percent / 100 / (d + 1))
    spare = int(empty + 5 * math.sqrt(empty)) + 2
    return d + 1 + spare, spare


def without(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles that are not in the sorted array ``common``."""
    if not len(common):
        return shingles
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    return shingles[common[at] != shingles]


def part_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> list[np.ndarray]:
    """Keys of the parts of a set, in its own band and in each higher one where it may link.

    Parts hold the shingles that are not common.  A set left with many empty parts
    might share only those with its partners; it has the keys of its full parts too.
    """
    band = int(np.searchsorted(BANDS, len(shingles), side="right")) - 1
    rare, out = without(shingles, common), []
    highest = int(np.searchsorted(BANDS, 100 * len(shingles) // percent, side="right")) - 1
    for b in range(band, highest + 1):
        parts, spare = band_parts(b, percent)
        for kind, chosen in enumerate((rare, shingles)):
            values = mix(chosen ^ SALT)
            part = ((values >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, dtype=np.uint64)
            np.add.at(sums, part, values)
            filled = np.bincount(part, minlength=parts) > 0
            tag = np.arange(parts, dtype=np.uint64) * COEFFICIENTS[8] + np.full(
                parts, 2 * b + kind, np.uint64) * COEFFICIENTS[9]
            out.append(mix(sums + tag)[filled])
            empty = parts - int(filled.sum())
            if empty <= spare:
                break
        else:  # few shingles for the number of parts: all such sets of the band meet
            out.append(mix(np.array([b], dtype=np.uint64) ^ COEFFICIENTS[10]))
    return out


class Tile:
    """The sets of one task, each with its block and the number of documents that have it."""

    def __init__(self, sets: list[np.ndarray], blocks: np.ndarray, copies: np.ndarray, across: bool, percent: int):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.order, self.blocks, self.copies = order, blocks[order], copies[order]
        self.across, self.percent = across, percent
        sets = [sets[i] for i in order]
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        bits = 1 << int(np.clip(math.ceil(math.log2(4 * max(self.sizes.max(), 1))), 9, 14))
        self.maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, s in zip(self.maps, sets, strict=True):
            bit = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        found, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(numbers.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.held = np.zeros(len(found), dtype=bool)

    def reaches(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (total - overlap)

    def overlaps(self, near: np.ndarray, i: int) -> np.ndarray:
        """Number of elements that each of the sets ``near`` shares with set ``i``."""
        self.held[self.sets[i]] = True
        shared = self.held[np.concatenate([self.sets[j] for j in near.tolist()])]
        self.held[self.sets[i]] = False
        starts = np.cumsum(self.sizes[near]) - self.sizes[near]
        return np.add.reduceat(shared, starts, dtype=np.int64)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked sets, one set of the component of each, and the documents each links to.

        Sets are positions in the given order.  In a tile ``across`` two blocks only
        links between them count; those within a block are found where it stands alone.
        """
        groups, n = np.arange(len(self.sets)), np.zeros(len(self.sets), dtype=np.int64)
        for i in range(1, len(self.sets)):
            near = np.arange(int(np.searchsorted(self.sizes, -(-self.percent * self.sizes[i] // 100))), i)
            if self.across:
                near = near[self.blocks[near] != self.blocks[i]]
            total = self.sizes[near] + self.sizes[i]
            differ = np.bitwise_count(self.maps[near] ^ self.maps[i]).sum(axis=1, dtype=np.int64)
            possible = self.reaches((total - differ) // 2, total)
            near, total = near[possible], total[possible]
            if not len(near):
                continue
            near = near[self.reaches(self.overlaps(near, i), total)]
            n[near] += self.copies[i]
            n[i] += self.copies[near].sum()
            joined = np.unique(groups[near])
            if len(joined):
                groups[np.isin(groups, joined)] = joined[0]
                groups[i] = joined[0]
        linked = np.flatnonzero(n)
        return self.order[linked], self.order[groups[linked]], n[linked]


def _tile_links(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (a, b, n) from rows (cluster, tile, across, block, key, text, copies).

    Set ``a`` links to ``n`` documents with other sets of the tile, and these connect it to ``b``.
    """

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, width)]
        a, b, n = Tile(sets, table.column("block").to_numpy(), table.column("copies").to_numpy(),
                       table.column("across")[0].as_py(), percent).links()
        return pa.table({"a": keys[a], "b": keys[b], "n": n})

    return rows.groupBy("cluster", "tile").applyInArrow(compare, "a long, b long, n long")


def _keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns and a unique ``key`` of each row, stored so that a key always means the same row."""
    rows = docs.select(F.monotonically_increasing_id().alias("key"), *columns)
    folder = new_work_dir(docs.sparkSession, "documents")
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def _measured(rows: DataFrame, width: int) -> DataFrame:
    """Rows (key, id, n_shingles, h1, h2): the size and a 128-bit hash of each document's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), mix(s).sum(dtype=np.uint64), mix(s ^ SALT).sum(dtype=np.uint64))
                     for s in shingle_sets(batch.column(2), width)]
            columns = np.array(found, dtype=np.uint64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[
                pa.array(np.ascontiguousarray(x).view(np.int64)) for x in columns]],
                ["key", "id", "n_shingles", "h1", "h2"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("key", "id", "text").mapInArrow(
        measure, f"key long, id {kind}, n_shingles long, h1 long, h2 long")


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that many documents hold, sorted; every task counts those of all its texts."""

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        many = n >= COMMON
        return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(1), width):
                sets.append(s)
                held += len(s)
                if held > COUNTED:
                    yield frequent(sets)
                    sets, held = [], 0
        if sets:
            yield frequent(sets)

    counted = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_MOST).select("shingle").toArrow()
    return np.sort(top.column("shingle").to_numpy().view(np.uint64))


def _meetings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the hashes of sets that share a part, each to the least one there."""

    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for s in shingle_sets(batch.column(1), width):
                if len(s):
                    parts += (own := part_keys(s, common.value, percent))
                    owners.append(np.full(sum(map(len, own)), mix(s).sum(dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (parts, owners)], ["part", "h1"])

    rows = docs.mapInArrow(keys, "part long, h1 long")
    least = F.min("h1").over(Window.partitionBy("part"))
    return rows.select(F.col("h1").alias("a"), least.alias("b")).filter("a <> b").distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """Deal members (cluster, key, n_shingles, copies) to tiles: one for each block and each two blocks."""
    half = BLOCK_SHINGLES / 2
    large = members.groupBy("cluster").agg(F.sum("n_shingles").alias("size")).filter(
        F.col("size") > BLOCK_SHINGLES).select("cluster", F.ceil(F.col("size") / half).alias("blocks"))
    rows = members.join(large, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        (F.least("block", other) * F.col("blocks") + F.greatest("block", other)).alias("tile"),
        (F.col("block") != other).alias("across")))
    return rows.select("cluster", "key", "copies", "block", F.inline(tiles))


def _chosen(rows: DataFrame, keys: DataFrame, chosen: bool = True) -> DataFrame:
    """The rows whose ``key`` is among ``keys``, or with ``chosen`` false the others.

    The keys travel as bitmaps, a bit for each row, to where the rows are read; so
    the texts are not shuffled to find them.
    """
    bits = keys.groupBy(F.bitmap_bucket_number("key").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("_bits"))
    at = F.bitmap_bit_position("key")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_bucket", F.bitmap_bucket_number("key")).join(F.broadcast(bits), "_bucket", "left").filter(
        found if chosen else ~found).select(*rows.columns)


def _linked(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Group the stored rows (key, id, text) connected by links.

    Returns key, id, n_shingles, n_links and ``least``: the id and key of the component's
    first row, by id with nulls last, then by key.
    """
    spark = rows.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = rows.select("key", "text")

    measured = _measured(rows, width).checkpoint()
    rank = F.struct(F.isnull("id").alias("nameless"), "id", "key")
    classes = measured.filter("n_shingles > 0").groupBy("n_shingles", "h1", "h2").agg(
        F.min(rank).alias("first"), F.count("*").alias("copies")).withColumn("node", F.col("first.key"))
    clusters = components(_meetings(texts, width, percent)).withColumnsRenamed({"node": "h1", "label": "cluster"})
    members = classes.join(clusters, "h1").select("cluster", F.col("node").alias("key"), "n_shingles", "copies").checkpoint()
    links = _tile_links(_chosen(texts, members).join(_tiles(members), "key"), width, percent).checkpoint()

    groups = components(links).checkpoint()
    least = classes.join(groups, "node").groupBy("label").agg(F.min("first").alias("least"))
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = groups.join(least, "label").join(others, "node").select("node", "least", "others")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return measured.join(classes, ["n_shingles", "h1", "h2"], "left").join(groups, "node", "left").select(
        "key", "id", "n_shingles", n_links.alias("n_links"), F.coalesce("least", "first", rank).alias("least"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                   percent: int = 85) -> DataFrame:
    """Group documents connected by links; one row per input row.

    Returns the id, n_shingles (size of its set), component_id, the least id that links
    reach from it, and n_links, the number of other documents it links to.
    """
    rows = _keyed(docs, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _linked(rows, width, percent).select(
        F.col("id").alias(id_col), "n_shingles", F.col("least.id").alias("component_id"), "n_links")


def near_duplicate_survivors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                             percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the row with the least id stays.

    A null id comes after all others.  Rows go only for their texts, never for their ids.
    """
    rows = _keyed(docs, F.struct("*").alias("row"))
    row = F.col("row")
    linked = _linked(rows.select("key", row[id_col].alias("id"), row[text_col].alias("text")), width, percent)
    gone = linked.filter("key <> least.key").select("key")
    return _chosen(rows, gone, chosen=False).select("row.*")
