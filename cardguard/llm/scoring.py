"""Score texts with a smoothed n-gram model run as a weighted automaton.

A text is read as its lower-cased (A-Z) words, one blank after each, and an end
mark.  All byte n-grams of the training texts are counted, none left out, and
smoothed by absolute discounting with continuation counts.  Each context seen is a
state; an n-gram is an arc with its log-probability to the state of the longest
known suffix; where no arc fits, a failure arc leads to the next shorter context at
the cost of its back-off weight.  One pass from left to right carries the state and
adds up the weights; many pieces of text advance in step, each after reading the few
bytes before it that determine its state.

Beside it stands a unigram model of whole words with add-one smoothing.  Its counts
grow with the vocabulary, so they are never gathered in one place: texts are grouped
into blocks, the distinct words of a block are counted, the counts are summed over
all blocks and each block gets back the totals of its own words.

A null text counts as empty and has only the end mark.  Repeated rows are scored and
counted one by one.  Without training rows every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardguard.llm.hashing import LOWER, SPACE, chunks, text_bytes, word_hashes
from cardguard.session import ship_package

ORDER = 5
DISCOUNT = 0.75
BLOCK_CHARS = 12_000_000
LANE = 512
MERGE = 4_000_000

# Bytes that never occur in UTF-8 mark what comes before a text and its end.
BEFORE, END = 0xFE, 0xFF


def symbol_stream(texts: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as symbols to score, each after ``order - 1`` marks BEFORE.

    Yields (first row, symbols, bounds) for one range of rows after another.
    """
    data, ends = text_bytes(texts)
    for first, last in chunks(ends):
        parts = []
        for a, b in zip(ends[first:last].tolist(), ends[first + 1:last + 1].tolist(), strict=True):
            text = LOWER[data[a:b]]
            inside = ~SPACE[text]
            blank = np.append(~inside, True) & np.append(False, inside)  # the first blank after a word
            out = np.append(text, 32).astype(np.uint8)
            out[blank] = 32
            parts += [np.full(order - 1, BEFORE, np.uint8), out[np.append(inside, False) | blank],
                      np.array([END], np.uint8)]
        sizes = np.array([len(p) for p in parts]).reshape(-1, 3).sum(axis=1)
        yield first, np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, where = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(where, weights=np.concatenate(counts), minlength=len(unique)).astype(np.int64)


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts of all byte n-grams in rows (text): (ngram, n), the n-gram as one number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, symbols, _ in symbol_stream(batch.column(0), order):
                codes = np.zeros(len(symbols) - order + 1, dtype=np.int64)
                for k in range(order):
                    codes = codes << 8 | symbols[k:len(codes) + k]
                found, n = np.unique(codes[symbols[order - 1:] != BEFORE], return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > MERGE:
                    key, n = _merged(keys, counts)
                    keys, counts, held = [key], [n], 0
        key, n = _merged(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["ngram", "n"])

    return texts.mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


class BackoffAutomaton:
    """States are contexts: their length, then their bytes, in one number."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.order = order
        levels = [(ngrams, counts.astype(np.float64))]
        for k in range(order - 1, 0, -1):  # continuation counts: different bytes before the shorter n-gram
            shorter, n = np.unique(levels[-1][0] & ((1 << 8 * k) - 1), return_counts=True)
            levels.append((shorter, n.astype(np.float64)))
        states, backoff, arcs, weights = [], [], [], []
        lower_keys, lower = np.arange(256), np.full(256, 1 / 256)
        for length, (keys, n) in enumerate(reversed(levels)):
            context, where = np.unique(keys >> 8, return_inverse=True)
            total = np.bincount(where, weights=n, minlength=len(context))
            rest = DISCOUNT * np.bincount(where, minlength=len(context)) / np.maximum(total, 1)
            shorter = keys & ((1 << 8 * max(length, 1)) - 1)
            lower = (n - DISCOUNT) / total[where] + rest[where] * lower[_find(lower_keys, shorter)[0]]
            lower_keys = keys
            states.append(length << 48 | context)
            backoff.append(rest)
            arcs.append((length << 48 | keys >> 8) << 8 | keys & 255)
            weights.append(lower)
        self.states, self.backoff = np.concatenate(states), np.log10(np.concatenate(backoff))
        self.arcs, self.weights = np.concatenate(arcs), np.log10(np.concatenate(weights)).astype(np.float32)
        self.next = np.zeros(len(self.arcs), dtype=np.int64)
        open_ = np.ones(len(self.arcs), dtype=bool)
        for length in range(order - 1, 0, -1):
            history = (self.arcs >> 56) + 1  # bytes known after the arc
            body = self.arcs & ((1 << 8 * length) - 1)
            fits = open_ & (history >= length) & _find(self.states, length << 48 | body)[1]
            self.next[fits] = length << 48 | body[fits]
            open_ &= ~fits
        marks = sum(BEFORE << 8 * k for k in range(order - 1))
        self.start = self._longest(marks)

    def _longest(self, marks: int) -> int:
        for length in range(self.order - 1, 0, -1):
            state = length << 48 | marks & ((1 << 8 * length) - 1)
            if _find(self.states, np.array([state]))[1][0]:
                return state
        return 0

    def step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one symbol from each state: (next state, log10 probability)."""
        at, hit = _find(self.arcs, state << 8 | symbol)
        weight = np.where(hit, self.weights[at], 0.0) if len(self.arcs) else np.zeros(len(state))
        after = np.where(hit, self.next[at], 0) if len(self.arcs) else np.zeros(len(state), np.int64)
        failed = np.flatnonzero(~hit)
        here = state[failed]
        while len(failed):
            where, known = _find(self.states, here)
            if len(self.states):
                weight[failed] += np.where(known, self.backoff[where], 0.0)
            length = here >> 48
            lost = length == 0  # not even the empty context knows the symbol
            weight[failed[lost]] -= np.log10(256)
            failed, here, length = failed[~lost], here[~lost], length[~lost]
            here = length - 1 << 48 | here & ((1 << 8 * (length - 1)) - 1)
            at, hit = _find(self.arcs, here << 8 | symbol[failed])
            weight[failed[hit]] += self.weights[at[hit]]
            after[failed[hit]] = self.next[at[hit]]
            failed, here = failed[~hit], here[~hit]
        return after, weight

    def score(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each text in a symbol stream."""
        warm = self.order - 1
        lanes = -(-len(symbols) // LANE)
        padded = np.full(warm + lanes * LANE, BEFORE, dtype=np.int64)
        padded[warm:warm + len(symbols)] = symbols
        state = np.zeros(lanes, dtype=np.int64)
        out = np.zeros((LANE, lanes))
        begin = np.arange(lanes) * LANE
        for t in range(-warm, LANE):
            symbol = padded[begin + warm + t]
            state, weight = self.step(state, symbol)
            mark = symbol == BEFORE
            state[mark] = self.start
            if t >= 0:
                out[t] = np.where(mark, 0.0, weight)
        return np.add.reduceat(out.T.ravel()[:len(symbols)], bounds[:-1])


def _word_totals(rows: DataFrame) -> DataFrame:
    """Rows (block, word, total, first): training count of each word of a block over all blocks."""

    def count(table: pa.Table) -> pa.Table:
        words, seen = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for batch in table.select(["text", "training"]).to_batches():
            training = batch.column(1).to_numpy(zero_copy_only=False)
            for first, hashes, bounds in word_hashes(batch.column(0)):
                words.append(hashes)
                seen.append(np.repeat(training[first:first + len(bounds) - 1], np.diff(bounds)))
        found, where = np.unique(np.concatenate(words), return_inverse=True)
        n = np.bincount(where, weights=np.concatenate(seen), minlength=len(found)).astype(np.int64)
        return pa.table({"block": pa.array(np.full(len(found), table.column("block")[0].as_py(), np.int64)),
                         "word": pa.array(found.view(np.int64)), "n": pa.array(n)})

    of_word = Window.partitionBy("word")
    counted = rows.groupBy("block").applyInArrow(count, "block long, word long, n long")
    return counted.select("block", "word", F.sum("n").over(of_word).alias("total"),
                          (F.min("block").over(of_word) == F.col("block")).alias("first"))


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER) -> DataFrame:
    """Score every text with both models, learned from the training rows.

    Returns the id, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (unigram model) and score (automaton), both log10.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("training"))
    sums = rows.agg(F.sum(F.length("text")).alias("chars"), F.count_if("training").alias("ends")).first()
    blocks, ends = (sums["chars"] or 0) // BLOCK_CHARS + 1, sums["ends"]

    ngrams = count_ngrams(rows.filter("training").select("text"), order).orderBy("ngram").toArrow()
    model = spark.sparkContext.broadcast(BackoffAutomaton(
        ngrams.column("ngram").to_numpy(), ngrams.column("n").to_numpy(), order))

    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    totals = _word_totals(rows)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words = counts.column("word").to_numpy().view(np.uint64)
        order_ = np.argsort(words)
        words, total = words[order_], counts.column("total").to_numpy()[order_]
        parts = []
        for batch in texts.select(["id", "text"]).to_batches():
            tokens, known, logs, scores = [], [], [], []
            for _, hashes, bounds in word_hashes(batch.column(1)):
                n = total[np.searchsorted(words, hashes)] if len(hashes) else np.zeros(0, np.int64)
                sums = lambda x, b=bounds: np.diff(np.concatenate([[0], np.cumsum(x)])[b])
                tokens.append(np.diff(bounds) + 1)
                known.append(sums(n > 0) + (ends > 0))
                logs.append(sums(np.log10(n + 1.0)) + np.log10(ends + 1.0))
            for _, symbols, bounds in symbol_stream(batch.column(1), order):
                scores.append(model.value.score(symbols, bounds))
            if tokens:
                parts.append(pa.table([batch.column(0), *[pa.array(np.concatenate(x)) for x in (
                    tokens, known, logs, scores)]], names=["id", "n_tokens", "n_known", "logs", "score"]))
        return pa.concat_tables(parts)

    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, logs double, score double")
    size = totals.filter("first").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("words"),
                                      F.count_if(F.col("total") > 0).alias("kinds"))
    train = F.col("words") + ends
    kinds = F.col("kinds") + int(ends > 0)
    return scored.crossJoin(F.broadcast(size)).select(
        F.col("id").alias(id_col), "n_tokens", "n_known", train.alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10((train + kinds + 1).cast("double"))).alias("base_score"), "score")
