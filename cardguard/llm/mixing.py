"""Mix sources to target weights, exactly and without central sorting.

Targets: the total size of all sources (in words) is divided by weight.  A source
gives at most ``MAX_PASSES`` times its size; what it cannot give goes to the others
by weight.

Drawing: each source is cut into blocks of documents by a hash, about ``blocks`` in
all.  A target of 2.3 sizes takes every block twice and a random 0.3 once; of one
block, only some documents, and of one document only its first words, so that the
source meets its target to the word.  The drawn blocks are then dealt to output
shards down a binary tree: at each node a multivariate hypergeometric draw says how
many blocks of each source go left.  Shards thus get disjoint blocks in the mix's
proportions, and each is shuffled locally.

Only sums per source and block reach the driver: at most ``blocks`` rows and one
for each source.  All draws come from ``seed`` and the documents' own hashes, so a
rerun gives the same mix.  A null text has size 0 and a null source is a source of
its own, last in order.  Repeated rows are drawn one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardguard.llm.expressions import word_count
from cardguard.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# Share of its target that a source may miss so that the document at its end stays whole.
MAX_MISS = 0.01

PLAN = T.StructType([
    T.StructField("m_source", T.StringType()), T.StructField("m_block", T.IntegerType()),
    T.StructField("block_size", T.LongType()), T.StructField("source_size", T.LongType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("passes", T.ArrayType(T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("words", T.LongType())]))),
])


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_PASSES) -> np.ndarray:
    """Divide the sum of ``sizes`` by weight, none above ``most`` times its size."""
    out, free, rest = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = np.where(free, rest * weights / weights[free].sum(), 0)
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, out)
        out[over] = most * sizes[over]
        free &= ~over
        rest = float(sizes.sum()) - out.sum()
    return out


def deal(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split ``counts`` (blocks by source) among shards; rows are shards.

    Each node of the tree gives its left half of the shards a share of the blocks
    proportional to their number, drawn without replacement.
    """
    if shards == 1:
        return counts[None, :]
    left, total = shards // 2, int(counts.sum())
    taken = rng.multivariate_hypergeometric(counts, total * left // shards, method="marginals")
    return np.vstack([deal(taken, left, rng), deal(counts - taken, shards - left, rng)])


def _draw(sizes: np.ndarray, target: float, rng: np.random.Generator) -> list[tuple[int, int]]:
    """Blocks to take as (block, words), in random order for each pass over the source."""
    full, rest = divmod(round(target), max(int(sizes.sum()), 1))
    drawn = [(int(b), int(sizes[b])) for _ in range(full) for b in rng.permutation(len(sizes))]
    for b in rng.permutation(len(sizes)):
        if rest <= 0:
            break
        drawn.append((int(b), int(min(rest, sizes[b]))))
        rest -= int(sizes[b])
    return drawn


def _in_blocks(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the block of each row, counted within its source."""
    return rows.join(cuts, F.col("m_source").eqNullSafe(F.col("c_source"))).withColumn(
        "m_block", F.pmod("m_hash", "m_blocks").cast("int")).drop("c_source", "m_blocks")


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, blocks: int = 4096, shards: int = 64,
             seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of rows with m_source, m_size and m_hash.

    Returns the number of blocks by source, and for each block the passes over it:
    the shard that gets it and the words taken.
    """
    spark = sized.sparkSession
    sums = {r[0]: r[1] for r in sized.groupBy("m_source").agg(F.sum("m_size")).collect()}
    names = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = np.array([sums[s] for s in names], dtype=np.int64)
    aims = targets(sizes, np.array([weights[i % len(weights)] for i in range(len(names))], dtype=float))
    parts = [max(1, int(blocks * n / max(sizes.sum(), 1))) for n in sizes]
    cuts = spark.createDataFrame(list(zip(names, parts, strict=True)), "c_source string, m_blocks int")

    content = [np.zeros(n, dtype=np.int64) for n in parts]
    where = {s: i for i, s in enumerate(names)}
    for source, block, size in _in_blocks(sized, cuts).groupBy("m_source", "m_block").agg(F.sum("m_size")).collect():
        content[where[source]][block] = size
    rng = np.random.default_rng(seed)
    drawn = [_draw(c, t, rng) for c, t in zip(content, aims, strict=True)]
    quotas = deal(np.array([len(d) for d in drawn], dtype=np.int64), shards, rng) if names else None

    rows = []
    for i, source in enumerate(names):
        passes: list[list[tuple[int, int]]] = [[] for _ in content[i]]
        for shard, (block, words) in zip(np.repeat(np.arange(shards), quotas[:, i]).tolist(), drawn[i], strict=True):
            passes[block].append((shard, words))
        rows += [(source, b, int(content[i][b]), int(sizes[i]), float(aims[i]), p) for b, p in enumerate(passes)]
    return cuts, spark.createDataFrame(rows, PLAN)


def _draws(sized: DataFrame, cuts: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``passes`` to every row: the shard and the words it gives in each pass.

    Only the rows of blocks taken in part are ordered, to find where to stop.
    """
    blocks = F.broadcast(plan.withColumnsRenamed({"m_source": "b_source", "m_block": "b_block", "passes": "b_passes"}))
    rows = _in_blocks(sized, F.broadcast(cuts)).join(
        blocks, F.col("m_source").eqNullSafe(F.col("b_source")) & (F.col("m_block") == F.col("b_block")))
    order = Window.partitionBy("m_source", "m_block").orderBy("m_hash", "m_size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cut = F.exists("b_passes", lambda p: p["words"] < F.col("block_size"))
    before = rows.filter(~cut).withColumn("m_before", F.lit(0).cast("long")).unionByName(
        rows.filter(cut).withColumn("m_before", F.sum("m_size").over(order) - F.col("m_size")))
    given = F.transform("b_passes", lambda p: F.struct(p["shard"].alias("shard"), F.least(
        F.greatest(p["words"] - F.col("m_before"), F.lit(0).cast("long")), F.col("m_size")).alias("words")))
    return before.withColumn("passes", F.filter(given, lambda p: p["words"] > 0)).drop(
        "b_source", "b_block", "b_passes", "m_block", "m_before", "block_size")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.withColumns({
        "m_source": F.col(source_col), "m_size": word_count(F.coalesce(F.col(text_col), F.lit(""))),
        "m_hash": F.xxhash64(F.col(id_col), F.lit(seed))})


def draw_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               seed: int = 1, **options) -> DataFrame:
    """What the mix takes from each document, without the texts.

    Returns the id, size (words), source_size, target (of its source, in words) and
    taken: the words drawn, repeats counted.  Options are those of ``mix_plan``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs.select(F.col(id_col), F.col(text_col), F.col(source_col)), id_col, text_col, source_col,
                   seed).select(id_col, "m_source", "m_size", "m_hash").checkpoint()
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return _draws(sized, *mix_plan(sized, seed=seed, **options)).select(
        id_col, F.col("m_size").alias("size"), "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 1, shards: int = 64, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document stands once for each pass that takes it.  The one document per source at
    which the target is met is taken or left whole, whichever is nearer.  It is cut to the
    words drawn only if the source would else miss its target by more than MAX_MISS of it.
    Output partitions hold whole shards, in random order within each.
    """
    names = {name: f"d_{i}" for i, name in enumerate(docs.columns)}  # free of clashes with the columns added
    rows = docs.withColumnsRenamed(names)
    body = F.col(names[text_col])
    sized = _sized(rows, names[id_col], names[text_col], names[source_col], seed)
    drawn = _draws(sized, *mix_plan(sized.select("m_source", "m_size", "m_hash"), seed=seed, shards=shards, **options))
    start = F.array_join(F.slice(F.regexp_extract_all(body, F.lit(r"\s*+\S++"), F.lit(0)), F.lit(1),
                                 F.col("give.words").cast("int")), "")
    words, size = F.col("give.words"), F.col("m_size")
    cut = F.least(words, size - words) > MAX_MISS * F.col("target")
    return drawn.select("*", F.posexplode("passes").alias("nth", "give")).filter(cut | (2 * words >= size)).withColumns({
        names[text_col]: F.when(cut, start).otherwise(body),
        "m_shard": F.col("give.shard"), "m_at": F.xxhash64("m_hash", "nth"),
    }).repartition(shards, "m_shard").sortWithinPartitions("m_shard", "m_at").select(
        *[F.col(new).alias(name) for name, new in names.items()])
