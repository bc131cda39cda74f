"""Connected components of linked records, in logarithmically many rounds.

Every round each record picks the best of itself and its neighbours (most links,
then a hash that changes with the round, then the id), each pick is replaced by its
own pick, and the graph is contracted onto what was picked.  At most half of
the linked records can be better than all their neighbours, so long chains shrink
by a constant factor each round and a hub swallows its neighbours at once.  The
picks of all rounds, followed in order, give each record its component.

All steps are joins and aggregations with map-side combining.  Lineage is cut
with reliable checkpoints under the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardguard.session import ensure_checkpoint_dir


def identifier_links(records: DataFrame, node: str, identifiers: Sequence[str]) -> DataFrame:
    """Links (a, b) that join the records sharing an identifier, compared after trimming.

    Each record is linked to the least record with the same value, so a value
    shared by n records gives n links.  A record that shares nothing is linked to itself.
    """
    pairs = records.select(F.col(node).alias("a"), F.explode(F.array(*[
        F.concat(F.lit(c + ":"), F.trim(F.col(c))) for c in identifiers])).alias("ident")).filter(
        F.col("ident").isNotNull())
    least = pairs.groupBy("ident").agg(F.min("a").alias("b"))
    return pairs.join(least, "ident").select("a", "b").distinct()


def contract(edges: DataFrame, round_no: int) -> tuple[DataFrame, DataFrame]:
    """One round over edges (a, b) that stand in both directions, without loops.

    Returns the picks (a, pick) of all linked records and the edges that remain.
    """
    degrees = edges.groupBy("a").agg(F.count("*").alias("n"))
    rank = F.struct((-F.col("n")).alias("n"), F.xxhash64("a", F.lit(round_no)).alias("h"), F.col("a").alias("pick"))
    ranks = degrees.select("a", rank.alias("rank"))
    best = edges.join(ranks.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("rank").alias("near"))
    first = best.join(ranks, "a").select("a", F.least("near", "rank")["pick"].alias("pick")).checkpoint()
    second = first.select(F.col("a").alias("pick"), F.col("pick").alias("next"))
    picks = first.join(second, "pick").select("a", F.col("next").alias("pick")).checkpoint()
    to = picks.select(F.col("a").alias("b"), F.col("pick").alias("pick_b"))
    left = edges.join(picks, "a").join(to, "b").filter("pick <> pick_b").select(
        F.col("pick").alias("a"), F.col("pick_b").alias("b")).distinct().checkpoint()
    return picks, left


def components(links: DataFrame) -> DataFrame:
    """Map every record of the links (a, b) to the least record of its component: (node, label)."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").checkpoint()
    edges = links.filter("a <> b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        picks, edges = contract(edges, len(rounds))
        rounds.append(picks)
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    for picks in rounds:
        labels = labels.join(picks.withColumnsRenamed({"a": "at", "pick": "next"}), "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"))
    labels = labels.checkpoint()
    least = labels.groupBy("at").agg(F.min("node").alias("label"))
    return labels.join(least, "at").select("node", "label")


def linked_groups(records: DataFrame, node: str, identifiers: Sequence[str]) -> DataFrame:
    """Records in groups of two or more, with the group's least id and size."""
    labels = components(identifier_links(records, node, identifiers))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sized.filter(F.col("group_size") >= 2), "label")
            .select(F.col("node").alias(node), F.col("label").alias("group_id"), "group_size"))
