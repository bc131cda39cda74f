"""Features and network scores of operations against direct calculations."""

import datetime as dt
import random

import numpy as np
import pytest
from cardguard.plans.proximity import proximity_scores

START = dt.datetime(2024, 3, 1)


def direct_scores(operations, flagged):
    """Scores of all nodes from the dense linear system."""
    nodes = sorted({("card", c) for c, t in operations} | {("terminal", t) for c, t in operations})
    at = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for c, t in operations:
        w[at["card", c], at["terminal", t]] += 1
        w[at["terminal", t], at["card", c]] += 1
    f = np.array([n[0] == "card" and n[1] in flagged for n in nodes], float)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w / w.sum(1, keepdims=True), 0.15 * f)
    return {n: (bool(f[i]), scores[i]) for n, i in at.items()}


def check_scores(rows, expected):
    assert {(r["node_type"], r["node_id"]): r["flagged"] for r in rows} == {n: f for n, (f, _) in expected.items()}
    for r in rows:
        assert r["score"] == pytest.approx(expected[r["node_type"], r["node_id"]][1], rel=1e-3, abs=1e-15)
    assert len(rows) == len(expected)


def test_scores_of_a_long_chain_and_a_separate_part(spark):
    ops = [(f"c{i}", f"t{i}") for i in range(14)] + [(f"c{i + 1}", f"t{i}") for i in range(13)] * 2
    ops += [("far1", "far"), ("far2", "far")]
    frame = spark.createDataFrame([*ops, ("c1", None), ("alone", None)], "card_num string, terminal string")
    rows = proximity_scores(frame, spark.createDataFrame([("c0",), ("unknown",)], "card_num string")).collect()
    check_scores(rows, direct_scores(ops, {"c0"}))
    assert [r["score"] for r in rows if r["node_id"].startswith("far")] == [0, 0, 0]


def test_nothing_flagged_and_no_operations(spark):
    nobody = spark.createDataFrame([], "card_num string")
    rows = proximity_scores(spark.createDataFrame([("c", "t")], "card_num string, terminal string"), nobody).collect()
    assert [r["score"] for r in rows] == [0, 0]
    assert proximity_scores(spark.createDataFrame([], "card_num string, terminal string"), nobody).collect() == []
