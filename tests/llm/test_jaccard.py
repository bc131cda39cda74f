"""The similarity join against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest
from brute import components, link_counts, shingles

from cardguard.llm import jaccard


def edited(words, share, rng):
    return [rng.choice("pqrstuv") * 3 if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Families of near copies at all distances, a passage many texts share, exact copies and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(3000)]
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, out = write(60), []
    for size in (3, 4, 5, 8, 13, 30, 90, 250, 700):
        base = write(size)
        out += [" ".join(edited(base, share, rng)) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.04, 0.06)]
        out.append(" ".join(base[: size - 1]))
    out += [" ".join(write(40) + passage + write(40)) for _ in range(30)]
    out += [None, "", " \n ", "One", "one", "ONE ", "one two", "\u00a0", "é É"]
    return dict(enumerate(out))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(make_docs, texts, width, percent):
    got = jaccard.link_documents(make_docs(texts.items()), width=width, percent=percent).collect()
    expected = components(texts, width, percent)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_links for r in got} == link_counts(texts, width, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, width)) for i, t in texts.items()}


@pytest.mark.parametrize("percent", [30, 50])
def test_low_thresholds_link_sets_of_very_different_size(make_docs, percent):
    numbered = lambda n: " ".join(f"w{i}" for i in range(n))
    docs = {i: numbered(n) for i, n in enumerate((14, 23, 4, 8, 40, 75, 130))}
    got = jaccard.link_documents(make_docs(docs.items()), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == components(docs, 4, percent)
    assert {r.doc_id: r.n_links for r in got} == link_counts(docs, 4, percent)


def test_a_split_tile_gives_the_same_components(make_docs, texts, monkeypatch):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    copies = {i: " ".join(edited(base, rng.choice((0.01, 0.03, 0.05)), rng)) for i in range(150)}
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 3000)
    copies |= {150 + i: copies[i] for i in range(5)}
    got = jaccard.link_documents(make_docs(copies.items())).collect()
    assert {r.doc_id: r.component_id for r in got} == components(copies, 4, 85)
    assert {r.doc_id: r.n_links for r in got} == link_counts(copies, 4, 85)


def test_a_tile_across_blocks_leaves_links_within_a_block_out():
    sets = [np.arange(k, 100, dtype=np.uint64) for k in range(4)]
    n = lambda blocks, across: jaccard.Tile(sets, np.array(blocks), np.array([1, 1, 1, 5]), across, 85).links()[2].tolist()
    assert sorted(n([0, 0, 0, 0], False)) == [3, 7, 7, 7] and n([0, 0, 0, 0], True) == []
    assert sorted(n([0, 0, 0, 1], True)) == [3, 5, 5, 5]


def test_survivors_keep_their_columns_and_empty_texts(make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    docs = make_docs([(3, text), (2, text + " more"), (2, text + " more"), (5, None), (6, None), (7, "")])
    kept = jaccard.near_duplicate_survivors(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 7]


def test_rows_go_for_their_texts_and_never_for_their_ids(make_docs):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(50)) for c in "abcd")
    docs = make_docs([(None, one), (None, two), (None, two + " more"), (4, three), (4, four), (None, four + " more"),
                      (4, None), (4, None), (None, "")])
    kept = sorted(r.text or "" for r in jaccard.near_duplicate_survivors(docs).collect())
    assert len(kept) == 7 and kept[:3] == ["", "", ""] and {one, three, four} < set(kept)
    assert len({two, two + " more"} & set(kept)) == 1


def test_survivors_are_found_without_shuffling_the_documents(spark, make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = jaccard.near_duplicate_survivors(make_docs([(1, text), (2, text), (3, "other words")]).repartition(3))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "Join" in line)
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_rows_give_no_rows(make_docs):
    assert jaccard.link_documents(make_docs([])).count() == 0
