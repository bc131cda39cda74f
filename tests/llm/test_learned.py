"""Language identification, text scoring and nearest neighbours: held-out accuracy and brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from brute import words
from pyspark.sql import functions as F

from cardguard.llm import language, neighbours, scoring


def test_languages_of_held_out_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-1, None, "en"), (-2, "", None), (-3, "12 ... 34", "fr"), (-4, "the " * 40_000, None)]
    rows = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    held_out = F.pmod("doc_id", F.lit(5)) == 0
    got = language.identify_languages(rows, ~held_out, per_language=100)
    found = {r.doc_id: r for r in got.collect()}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[-i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[-4].lang_pred != "und"
    truth = [(r.doc_id, r.lang) for r in docs.filter(held_out & F.col("lang").isNotNull()).collect()]
    assert sum(found[i].lang_pred == lang for i, lang in truth) >= 0.97 * len(truth)
    unlabelled = language.identify_languages(docs.limit(5).withColumn("lang", F.lit(None).cast("string")), F.lit(True))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_unigram_scores_equal_brute_force(documents, make_docs):
    own = [(-1, None), (-2, ""), (-3, "The THE the"), (-4, "a " * 60_000), (-5, "unseen-in-training"), (-6, " é É")]
    docs = documents.select("doc_id", "text").union(make_docs(own).select("doc_id", "text"))
    training = F.pmod("doc_id", F.lit(7)) != 2
    rows = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter()
    for i, text in rows.items():
        if i % 7 != 2:
            counts.update([*words(text), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in scoring.score_texts(docs, training).collect():
        tokens = [*words(rows[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score < 0


def plain_probability(ngrams, order, history, symbol):
    """The smoothed probability by its recursive definition."""
    levels = {order: ngrams}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    p = 1 / 256
    for k in range(1, order + 1):
        context = tuple(history[len(history) - k + 1:])
        after = {g[-1]: n for g, n in levels[k].items() if g[:-1] == context}
        if after:
            total = sum(after.values())
            p = max(after.get(symbol, 0) - 0.75, 0) / total + 0.75 * len(after) / total * p
    return p


def test_the_automaton_follows_the_smoothed_model(make_docs):
    order, train = 3, ["abra cadabra", "a bra", "cab"]
    spell = lambda text: [scoring.BEFORE] * (order - 1) + [
        b for w in words(text) for b in [*w.encode(), 32]] + [scoring.END]
    ngrams = Counter()
    for text in train:
        s = spell(text)
        ngrams.update(tuple(s[i - order + 1:i + 1]) for i in range(order - 1, len(s)))
    texts = ["Abra  cab", "", "zebra", "dab " * 300]
    docs = make_docs([*enumerate(train), *[(10 + i, t) for i, t in enumerate(texts)]])
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, F.col("doc_id") < 10, order=order).collect()}
    for i, text in enumerate(texts):
        s = spell(text)
        expected = sum(math.log10(plain_probability(ngrams, order, s[:j], s[j])) for j in range(order - 1, len(s)))
        assert got[10 + i] == pytest.approx(expected, rel=1e-5)


def test_scoring_without_training_or_rows(make_docs):
    r = scoring.score_texts(make_docs([(1, "ab")]), F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (2, 0, 0) and r.score == pytest.approx(-4 * math.log10(256))
    assert scoring.score_texts(make_docs([]), F.lit(True)).count() == 0


def test_neighbours_reach_the_recall_and_exact_distances(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.6).tolist() for i in range(3000)]
    vectors[100:400] = [vectors[0]] * 300  # one very common vector: ties go to the smaller id
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    data, hits = np.array(vectors), 0
    assert set(found) == set(range(0, 3000, 50))
    for q, got in found.items():
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert sorted(got) == list(range(1, 11)) and all(s == pytest.approx(distance[i]) for i, s in got.values())
        hits += len(set(best) & {i for i, _ in got.values()})
    assert hits >= 0.9 * 10 * len(found)
    few = neighbours.nearest_neighbours(table.limit(4), F.lit(True))
    assert few.count() == 12 and neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_each_length_are_searched_among_themselves(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(10 + i, [1.0, float(i), 2.0]) for i in range(3)] + [(20, [7.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 10, 20), k=2).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == {
        (0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 1.0), (10, 2, 12, 2.0)}
