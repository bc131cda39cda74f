"""Language identification with a small convolutional network over bytes.

Filters two to four bytes wide slide over windows of a fixed length; each filter's
highest response in the window feeds a softmax over the languages.  A filter of
width w on single bytes is a sum of w table entries, so applying the network is
table lookup.  It is trained with numpy on windows from a bounded number of labelled
documents for each language (``PER_LANGUAGE`` on average) and applied to all windows
of every text; the text's language is the one most probable over its windows.

A text that is null or has no letter gets ``und`` with score 0, as do all texts if
nothing is labelled.  Repeated rows are predicted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.llm.hashing import text_bytes
from cardguard.session import ship_package

WINDOW = 160
WIDTHS = (2, 3, 4)
FILTERS = 16
PER_LANGUAGE = 500
WINDOWS_PER_TEXT = 6
UNKNOWN = "und"


def windows(text: np.ndarray) -> np.ndarray:
    """All windows of a text's bytes; the last one is filled up with zeros."""
    count = max(-(-len(text) // WINDOW), 1)
    out = np.zeros(count * WINDOW, dtype=np.uint8)
    out[:len(text)] = text
    return out.reshape(count, WINDOW)


class ByteNetwork:
    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype(np.float32)
        self.bias = np.zeros(classes, dtype=np.float32)

    def features(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of every filter, and where it occurred."""
        best, places = [], []
        for table in self.tables:
            last = x.shape[1] - len(table) + 1
            response = table[0][x[:, :last]]
            for k in range(1, len(table)):
                response += table[k][x[:, k:last + k]]
            places.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0])
        return np.hstack(best), places

    def pooled(self, x: np.ndarray) -> np.ndarray:
        out = []
        for table in self.tables:
            last = x.shape[1] - len(table) + 1
            response = table[0][x[:, :last]]
            for k in range(1, len(table)):
                response += table[k][x[:, k:last + k]]
            out.append(response.max(axis=1))
        return np.hstack(out)

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.tanh(pooled) @ self.weights + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
            seed: int = 2) -> None:
        """Minimise cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.weights, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                pooled, places = self.features(x[rows])
                hidden = np.tanh(pooled)
                error = np.exp(self.log_probabilities(pooled))
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (1 - hidden ** 2)
                grads = []
                for i, (table, place) in enumerate(zip(self.tables, places, strict=True)):
                    grad, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(len(table)):
                        byte = np.take_along_axis(x[rows], place + k, axis=1)
                        np.add.at(grad[k], (byte, np.arange(FILTERS)[None, :]), part)
                    grads.append(grad)
                grads += [hidden.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def train_network(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], ByteNetwork]:
    """Fit a network on rows (id, text, lang); about ``per_language`` rows of each are used."""
    rows = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = dict(rows.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return [], ByteNetwork(1)
    shares = labelled.sparkSession.createDataFrame(
        [(name, per_language / n) for name, n in counts.items()], "lang string, share double")
    spread = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda i: F.substring(
        F.col("text"), (i * F.length("text") / WINDOWS_PER_TEXT).cast("int") + 1, F.lit(WINDOW)))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(shares), "lang").filter(chance < F.col("share")).select(
        "lang", F.array_distinct(spread).alias("parts")).orderBy("lang", "parts").collect()
    data = [(windows(np.frombuffer(part.encode()[:WINDOW], dtype=np.uint8)), languages.index(r["lang"]))
            for r in sample for part in r["parts"]]
    network = ByteNetwork(len(languages))
    if data:
        network.fit(np.vstack([w for w, _ in data]), np.array([y for _, y in data]))
    return languages, network


def identify_languages(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> DataFrame:
    """Predict the language of every text from the labels of the training rows.

    Returns one row per input row: the id, lang_pred and score, the mean probability of
    that language over the text's windows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    languages, network = train_network(docs.filter(is_training).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            names, scores = [], []
            for at, letter in enumerate(batch.column(2).to_pylist()):
                name, score = UNKNOWN, 0.0
                if letter and languages:
                    x = windows(data[ends[at]:ends[at + 1]])
                    logs = np.vstack([network.log_probabilities(network.pooled(x[i:i + 64])) for i in range(0, len(x), 64)])
                    best = int(logs.sum(axis=0).argmax())
                    name, score = languages[best], min(float(np.exp(logs[:, best]).mean()), 1.0)
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [id_col, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return rows.select("id", "text", letters).mapInArrow(
        predict, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
