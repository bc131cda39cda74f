"""Source mixing and packing: exact sums, disjoint shards, exact round trips. All texts are made up."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardguard.llm import mixing, packing


def test_targets_share_by_weight_and_stop_at_the_cap():
    sizes, weights = np.array([100, 100, 1000, 0]), np.array([5.0, 2.0, 1.0, 5.0])
    # 1200 * 5/8 and then 900 * 2/3 are over the cap of 300
    assert mixing.targets(sizes, weights).tolist() == [300, 300, 600, 0]
    assert mixing.targets(np.array([8, 8]), np.array([3.0, 1.0])).tolist() == [12, 4]
    assert mixing.targets(np.array([0, 0]), np.array([1.0, 1.0])).tolist() == [0, 0]


def test_dealing_gives_every_block_to_one_shard():
    counts = np.array([1000, 10, 0, 333])
    shards = mixing.deal(counts, 7, np.random.default_rng(1))
    assert shards.shape == (7, 4) and (shards.sum(axis=0) == counts).all()
    assert np.ptp(shards.sum(axis=1)) <= 2 and (abs(shards[:, 0] - 1000 / 7) < 10).all()


def test_every_source_meets_its_target(documents):
    rows = mixing.draw_sizes(documents, blocks=64).join(documents.select("doc_id", "source"), "doc_id").collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    again = mixing.draw_sizes(documents.repartition(5), blocks=64).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_mixed_documents_hold_the_words_drawn(spark):
    rows = [(i, f"{'w ' * (i % 7 + 1)}end", s, 1) for i, s in enumerate(["a", "b", None, "a", "a", "b"] * 10)]
    rows += [(100, None, "a", 1), (101, "", "c", 1), (7, "twice the same", "b", 1), (7, "twice the same", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, passes int")
    drawn = mixing.draw_sizes(docs, blocks=8)
    mixed = mixing.mix_documents(docs, blocks=8, shards=4)
    assert mixed.columns == docs.columns
    words = F.coalesce(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")), F.lit(0))
    total = drawn.agg(F.sum("taken")).first()[0]
    assert abs(mixed.agg(F.sum(words)).first()[0] - total) <= mixing.MAX_MISS * total
    assert mixing.draw_sizes(docs.limit(0)).count() == 0 and mixing.mix_documents(docs.limit(0)).count() == 0


def test_a_document_at_the_target_stays_whole(spark):
    texts = {i: "w " * (20 + i * 37 % 400) for i in range(3000)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    mixed, taken = mixing.mix_documents(docs, blocks=64).collect(), defaultdict(int)
    for r in mixed:
        assert r.text == texts[r.doc_id]
        taken[r.source] += len(r.text) // 2
    for source, target in {r.source: r.target for r in mixing.draw_sizes(docs, blocks=64).join(
            docs.select("doc_id", "source"), "doc_id").collect()}.items():
        assert abs(taken[source] - target) <= 420 / 2


def test_packing_long_runs_of_white_space(make_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b", "a" + "\n" * 1_000_000):
        pieces = sorted(packing.pack_documents(make_docs([(1, text)])).collect(), key=lambda p: p.start)
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        assert b"".join(p.ids for p in pieces) == ids.tobytes()


ODD = [None, "", " ", "one", "word " * 5000, "x" * 3000, "é漢字😀\n\n\t  a's", "a <|endoftext|> b", "twice", "twice"]


def test_packing_is_an_exact_round_trip(make_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(enumerate(ODD * 12))
    pieces = packing.pack_documents(make_docs(texts.items()).repartition(3)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in texts.items():
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert b"".join(p.ids for p in parts) == ids.tobytes()
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) <= 1024
    total = sum(p.length for p in pieces)
    assert total / (1024 * len(by_sequence)) > 0.9
    one = packing.packing_digest(make_docs([(1, "one")]).transform(packing.pack_documents)).first()
    assert one.ids_crc32 == zlib.crc32(np.array([*tokenizer.encode("one").ids, 0], dtype="<u4").tobytes())


def test_classes_have_a_fixed_number_of_pieces():
    lengths = [n for tokens in range(1, 3000, 7) for n in packing.cut_lengths(tokens, 1024)]
    assert sum(packing.cut_lengths(2900, 1024)) == 2900
    sequences = packing.Sequences(1024, 0)
    for n in lengths:
        sequences.add((0, 0, n, b"", 0))
    full = Counter(row[5] for row in sequences.done)
    first = {row[5]: row[2] for row in sequences.done}
    assert all(full[s] == 1024 // first[s] for s in full)


def test_no_rows_give_no_rows(make_docs):
    assert packing.pack_documents(make_docs([])).count() == 0
