"""Risk scores on the network of cards and terminals, by how closely each is tied to misused cards.

A card and a terminal are linked by the card's operations there.  All scores together solve

    score = (1 - DAMPING) * flagged + DAMPING * (weighted mean score of the linked nodes)

Cards meet only terminals, so their scores follow from the terminals' and only the latter are
solved for: x = g + M x, where M averages twice and has its eigenvalues in [0, DAMPING**2].
With such known bounds Chebyshev's iteration needs no sums over all nodes and gains about half
a digit a round.

Each round also gives the residual g + M x - x.  The rounds end when it proves that every score
is right to within ``tolerance`` of itself, the smallest ones included (:func:`relative_error`).
Nodes without any chain of links to a flagged card stay exactly 0.

Links are counted once and stay spread by card.  A round sends the terminals' scores to them (to
all tasks if they are small, which Spark tells from the written table; else by a join, which it
splits at terminals that serve a large share of the cards) and adds up map-side what comes back.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.session import new_work_dir

DAMPING = 0.85


def weighted_links(operations: DataFrame) -> DataFrame:
    """Links (card_num, terminal) with their share of the card's and of the terminal's operations."""
    links = operations.filter("terminal is not null").groupBy("card_num", "terminal").agg(F.count("*").alias("n"))
    totals = links.groupBy("terminal").agg(F.sum("n").alias("terminal_n"))
    card_n = F.sum("n").over(Window.partitionBy("card_num"))
    return links.join(totals, "terminal").select(
        "card_num", "terminal", (F.col("n") / card_n).alias("card_share"), (F.col("n") / F.col("terminal_n")).alias("terminal_share"))


def _card_scores(links: DataFrame, terminals: DataFrame) -> DataFrame:
    """The links with their card's score, given the terminals' scores x."""
    near = F.sum(F.col("card_share") * F.col("x")).over(Window.partitionBy("card_num"))
    return links.join(terminals.select("terminal", "x"), "terminal").withColumn(
        "score", (1 - DAMPING) * F.col("flagged").cast("double") + DAMPING * near)


def proximity_scores(operations: DataFrame, flagged: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """node_type ('card' or 'terminal'), node_id, flagged and score of every node.

    ``operations`` holds card_num and terminal, ``flagged`` the distinct card_num of misused cards.
    """
    spark = operations.sparkSession
    folder = new_work_dir(spark, "proximity")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    marked = weighted_links(operations).join(flagged.select("card_num", F.lit(True).alias("flagged")), "card_num", "left")
    links = written(marked.withColumn("flagged", F.coalesce("flagged", F.lit(False))), "links").repartition("card_num").persist()
    try:
        nothing = links.select("terminal", F.lit(0.0).alias("x"), F.lit(0.0).alias("before")).distinct()
        solved = _solve(links, written(nothing, "round=0"), written, tolerance)
        cards = _card_scores(links, solved).groupBy("card_num").agg(F.max("flagged").alias("flagged"), F.max("score").alias("score"))
        node = lambda kind, name, *values: [F.lit(kind).alias("node_type"), F.col(name).alias("node_id"), *values]
        return written(cards.select(*node("card", "card_num", "flagged", "score")).union(
            solved.select(*node("terminal", "terminal", F.lit(False), F.col("x")))), "scores")
    finally:
        links.unpersist()


def relative_error(residual: float, least: float) -> float:
    """Bound on the error of any score, relative to it.

    ``residual`` is the largest residual relative to its score, ``least`` the least score above 0.
    For 0 < p < 1 the powers x**p obey M x**p <= DAMPING**(2 - 2p) (M x)**p, as M is an average
    times DAMPING**2.  So the errors are at most residual * x**p / (1 - DAMPING**(2 - 2p)), and p
    is chosen so that x**p is at most e times x.
    """
    n = max(1.0, -math.log(least))
    left = 1 - DAMPING ** (2 / n) * (1 + residual)
    return math.e * residual / left if left > 0 else math.inf


def _solve(links: DataFrame, terminals: DataFrame, written, tolerance: float) -> DataFrame:
    """The terminals' scores x, within ``tolerance`` of each."""
    contraction = DAMPING ** 2
    gamma, sigma = 2 / (2 - contraction), contraction / (2 - contraction)
    weight = 1.0
    for number in count(1):
        averaged = _card_scores(links, terminals).groupBy("terminal").agg(
            (DAMPING * F.sum(F.col("terminal_share") * F.col("score"))).alias("image"))
        step = F.col("image") - F.col("x")
        better = weight * (F.col("x") + gamma * step) + (1 - weight) * F.col("before")
        terminals = written(terminals.select("terminal", "x", "before").join(averaged, "terminal").select(
            "terminal", better.alias("x"), F.col("x").alias("before"), F.abs(step).alias("residual")), f"round={number}")
        # the residual belongs to the scores before this round, so those are what is returned
        positive = F.col("before") > 0
        residual, least, unfinished = terminals.agg(
            F.max(F.when(positive, F.col("residual") / F.col("before"))), F.min(F.when(positive, F.col("before"))),
            F.count_if(~positive & (F.col("residual") > 0))).first()
        if not unfinished and (least is None or relative_error(residual, least) <= tolerance):
            return terminals.select("terminal", F.col("before").alias("x"))
        weight = 1 / (1 - sigma ** 2 / 2) if number == 1 else 1 / (1 - sigma ** 2 * weight / 4)
