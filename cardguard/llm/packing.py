"""Pack documents into training sequences of a fixed number of tokens.

Harmonic packing: a document gives as many full sequences as it can; the rest is
cut at the sizes capacity/2, capacity/3, ... down to capacity/32, the largest that
fits each time.  Pieces of size capacity/k form class k, and k of them fill a
sequence almost exactly.  What is shorter than all these sizes forms a class by its
own length.  A sequence is complete once it has its class's fixed number of pieces,
so no search is needed and every task packs its documents on its own.  Only the
incomplete sequences of a task, at most one for each class, are packed together by
size at its end.

A null text counts as empty and gives only the closing token.  Repeated rows are
packed one by one.  No shuffle, and no state but the open sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardguard.session import ship_package

END = 0
CLASSES = 32
EMIT = 4096

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The fast encoder gives up on very long runs of white space; texts with such a run take the tokenizer itself.
LONG_RUN = re.compile(r"\s{10000}")


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary: printable ones for
    themselves, the others in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text, by a byte-level vocabulary file of the tokenizers library."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    exact = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if len(text) >= 10000 and LONG_RUN.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces, in order."""
    sizes = [capacity // k for k in range(2, CLASSES + 1) if capacity // k > 0]
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    for size in sizes:
        while rest >= size:
            out.append(size)
            rest -= size
    return out + [rest] * (rest > 0)


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """Bin number of each piece, filling by decreasing length."""
    room: list[int] = []
    bins = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        if b == len(room):
            room.append(capacity)
        room[b] -= lengths[i]
        bins[i] = b
    return bins


class Sequences:
    """The open sequences of one task; complete ones collect in ``done``."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> None:
        """Add (row id, start, length, ids, document's tokens) to its class."""
        number = self.capacity // piece[2]
        self.open[number].append(piece)
        if len(self.open[number]) == number:
            self.close(self.open.pop(number))

    def finish(self) -> None:
        rest = [piece for pieces in self.open.values() for piece in pieces]
        bins: dict[int, list[tuple]] = defaultdict(list)
        for piece, b in zip(rest, first_fit([p[2] for p in rest], self.capacity), strict=True):
            bins[b].append(piece)
        for pieces in bins.values():
            self.close(pieces)
        self.open.clear()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                   vocabulary: str | None = None) -> DataFrame:
    """Tokenize and pack; one row per piece.

    Returns the id, start, length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset.  ``vocabulary`` is a byte-level vocabulary file
    that every worker can read, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 40)
        kind = None

        def emit() -> pa.RecordBatch:
            columns = list(zip(*sequences.done, strict=True))
            sequences.done = []
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind)] + [pa.array(c, pa.binary() if i == 2 else pa.int64())
                                                for i, c in enumerate(columns[1:])], names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.array([*encode(text.as_py() or ""), END], dtype="<u4")
                start, key = 0, row.as_py()
                for length in cut_lengths(len(tokens), capacity):
                    sequences.add((key, start, length, tokens[start:start + length].tobytes(), len(tokens)))
                    start += length
                if len(sequences.done) >= EMIT:
                    yield emit()
        sequences.finish()
        if sequences.done:
            yield emit()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def packing_digest(packed: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their token ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
