"""The prefix trie against a plain walk over made-up conversations."""

import hashlib
import random

import pytest

from cardguard.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, hi string"


def plain_trie(conversations):
    """{(least member, depth): (parent's, n_convs, n_children, n_leaves, saved, ends)} from {id: [(role, text)]}."""
    members, ends = {}, {}
    for c in sorted(conversations):
        path = tuple(conversations[c])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
        ends.setdefault(path, []).append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            saved, hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
    return out


def found(frame):
    rows = frame.collect()
    out = {(r["conv_id"], r["depth"]): tuple(r[c] for c in (
        "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("cells", [None, 4])
def test_equals_a_plain_trie(spark, cells):
    rng = random.Random(3)
    turns = [("user", "hé"), ("user", "h"), ("assistant", "héllo"), ("", "userh"), ("assistant", "")]
    conversations = {c: [rng.choice(turns[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 6))] for c in range(150)}
    conversations |= {c: [("user", "hé")] * 4 for c in range(200, 220)}  # copies
    conversations |= {300: [("user", f"long {i}") for i in range(3000)]}
    rows = [(c, d, r, t, 7, "x") for c, path in conversations.items() for d, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    if cells:
        conversations[300], rows = conversations[300][:30], [r for r in rows if r[1] < 30]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, cells))
    expected = plain_trie({c: p[:30] for c, p in conversations.items()})
    if not cells:
        assert {k: v for k, v in trie.items() if k[1] > 30} == {(300, d): (
            300, 1, int(d < 3000), 1, 0, hashlib.sha256(b"300" if d == 3000 else b"").hexdigest()) for d in range(31, 3001)}
        expected[300, 30] = trie[300, 30]
    assert {k: v for k, v in trie.items() if k[1] <= 30} == expected


def test_nulls_repeated_turns_and_no_rows(spark):
    rows = [(1, None, None, None, 0, ""), (1, 2, "user", "a", 0, ""), (1, 2, "user", "a", 0, ""), (2, 1, "", "", 0, ""),
            (None, 1, "user", "a", 0, "")]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(
        {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
