"""Approximate nearest neighbours by balanced posting lists.

A bounded sample of vectors is halved again and again, each time across the line
between two means, so that its cells are equal in size; the mean of a cell is the
centroid of a posting list.  A neighbour graph over the centroids, small enough for
memory, finds the lists near a vector.  Every vector of the table is indexed: in
its nearest list, and also in other lists that are almost as near, since neighbours
of a vector on a border lie on both sides.  A query searches the lists whose
distance is within a ratio of its nearest one, and more if those hold too few
vectors.  Distances to the vectors found are exact.

Lists that grow large, as when one vector is very common, are split over several
tasks.  Vectors that are null, zero, or hold null or non-finite components take no
part.  Vectors of different lengths have no distance, so each length has an index of its
own.  Rows that repeat an id and its vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardguard.session import ensure_checkpoint_dir, ship_package

SAMPLE = 32_768
LIST_SIZE = 64
DEGREE = 24
BEAM = 64
COPIES = 4
COPY_RATIO = 1.1
SEARCH_RATIO = 1.6
TASK_VECTORS = 4096


def balanced_centroids(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Means of equal cells of at most ``size`` points."""
    if len(points) <= size:
        return points.mean(axis=0, keepdims=True)
    means = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(6):
        side = ((points - means[0]) ** 2).sum(axis=1) > ((points - means[1]) ** 2).sum(axis=1)
        if side.all() or not side.any():
            break
        means = np.stack([points[~side].mean(axis=0), points[side].mean(axis=0)])
    order = np.argsort(points @ (means[1] - means[0]), kind="stable")
    half = len(points) // 2
    return np.vstack([balanced_centroids(points[order[:half]], size, rng),
                      balanced_centroids(points[order[half:]], size, rng)])


class CentroidGraph:
    """Centroids with links to their nearest ones and to a few random ones."""

    def __init__(self, centroids: np.ndarray, seed: int = 1):
        self.centroids, n = centroids, len(centroids)
        near = min(DEGREE, n)
        links = np.empty((n, near), dtype=np.int64)
        norms = (centroids ** 2).sum(axis=1)
        for a in range(0, n, 1024):
            d = norms - 2 * centroids[a:a + 1024] @ centroids.T
            links[a:a + 1024] = np.argpartition(d, near - 1, axis=1)[:, :near]
        rng = np.random.default_rng(seed)
        self.links = np.hstack([links, rng.integers(0, n, (n, 4))])
        self.entries = np.unique(rng.integers(0, n, min(n, 32)))

    def _distance(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.centroids[lists] - vectors[:, None, :]) ** 2).sum(axis=2))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Near lists of each vector and their distances, nearest first.

        Best-first search of all vectors in step: each expands its nearest list not
        expanded yet, until the whole beam is expanded.  Unused places have infinite distance.
        """
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        lists = np.broadcast_to(self.entries, (len(vectors), len(self.entries))).copy()
        seen[:, self.entries] = True
        distance, expanded = self._distance(vectors, lists), np.zeros(lists.shape, dtype=bool)
        while True:
            open_ = np.where(expanded, np.inf, distance)
            best = open_.argmin(axis=1)[:, None]
            active = np.isfinite(open_[rows, best])
            if not active.any():
                return lists, distance
            expanded[rows, best] = True
            new = np.sort(self.links[lists[rows, best][:, 0]], axis=1)
            fresh = active & ~seen[rows, new] & np.hstack([np.ones((len(new), 1), bool), new[:, 1:] != new[:, :-1]])
            seen[rows, new] |= active
            lists, expanded = np.hstack([lists, new]), np.hstack([expanded, ~fresh])
            distance = np.hstack([distance, np.where(fresh, self._distance(vectors, new), np.inf)])
            keep = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            lists, distance, expanded = lists[rows, keep], distance[rows, keep], expanded[rows, keep]


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _posted(rows: DataFrame, graph: CentroidGraph, copies: int, ratio: float, sizes: np.ndarray | None,
            need: int) -> DataFrame:
    """Rows (id, vector) with each list they go to: those within ``ratio`` of the nearest, and with
    ``sizes`` given also the next ones until the lists hold ``need`` vectors."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lists, distance = graph.search(_matrix(batch.column(1)), max(copies, BEAM // 4))
                lists, distance = lists[:, :copies], distance[:, :copies]
                take = distance <= ratio * distance[:, :1]
                if sizes is not None:
                    take |= np.cumsum(sizes[lists], axis=1) - sizes[lists] < need
                row, place = np.nonzero(take & np.isfinite(distance))
                chosen = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[row, place]), chosen.column(0), chosen.column(1)], ["list", "id", "vector"])

    return rows.mapInArrow(post, "list long, id long, vector array<double>")


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors found for every query row, the query's own id excluded.

    Returns query_id, rank (from 1), the neighbour's id and score, the Euclidean
    distance; nearest first, ties to the smaller id.  The lists are fitted on at most
    ``sample`` vectors of each length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("query"),
                          F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("vectors"), F.count_if("query").alias("queries")).filter("queries > 0").collect()
    found = [_search(rows.filter(F.size("vector") == n["length"]), n["vectors"], k, sample) for n in lengths]
    if not found:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return reduce(DataFrame.union, found).distinct().withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(rows: DataFrame, vectors: int, k: int, sample: int) -> DataFrame:
    """Rows (query_id, id, score): the nearest in each list that a query searches, for vectors of one length."""
    spark = rows.sparkSession
    fitted = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    points = _matrix(fitted.column("vector").combine_chunks())
    per_list = max(LIST_SIZE * len(points) // vectors, 8)
    graph = CentroidGraph(balanced_centroids(points, per_list, np.random.default_rng(1)))

    postings = _posted(rows.select("id", "vector"), graph, COPIES, COPY_RATIO, None, 0).checkpoint()
    counted = dict(postings.groupBy("list").count().collect())  # one row per list
    sizes = np.array([counted.get(i, 0) for i in range(len(graph.centroids))])
    splits = np.maximum(-(-sizes // TASK_VECTORS), 1)
    split_of = lambda: F.broadcast(spark.createDataFrame(list(enumerate(splits.tolist())), "list long, splits long"))

    # A vector stands in up to COPIES lists, hence the larger number to look for.
    probes = _posted(rows.filter("query").select("id", "vector"), graph, BEAM, SEARCH_RATIO, sizes, COPIES * (k + 1))
    probes = probes.join(split_of(), "list").withColumn("split", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)))
    postings = postings.join(split_of(), "list").withColumn("split", F.pmod(F.xxhash64("id"), "splits"))

    def measure(queries: pa.Table, posted: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and posted.num_rows:
            ids, body = posted.column("id").to_numpy(), _matrix(posted.column("vector").combine_chunks())
            order = np.argsort(ids, kind="stable")
            ids, body = ids[order], body[order]
            for query, vector in zip(queries.column("id").to_pylist(),
                                     _matrix(queries.column("vector").combine_chunks()), strict=True):
                score = np.sqrt(((body - vector) ** 2).sum(axis=1))
                score[ids == query] = np.inf
                best = np.argsort(score, kind="stable")[:k]
                out += [(query, int(i), float(s)) for i, s in zip(ids[best], score[best], strict=True) if s < np.inf]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "id", "score"])

    return probes.groupBy("list", "split").cogroup(postings.groupBy("list", "split")).applyInArrow(
        measure, "query_id long, id long, score double")
