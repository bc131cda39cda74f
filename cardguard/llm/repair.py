"""Repair of damaged conversations: the cheapest edits that restore alternating roles.

A sound conversation is empty or an optional system turn followed by pairs of a user and an
assistant turn.  Roles are told by their first letter.  A turn is faulty if it is blank, if
role and text were seen earlier in the conversation, or if its text breaks off (the last
character other than white space is not one of . ! ?); the first of these counts.

Edits, by the letter that the audit gives them: Keep a turn, Rerole it to user or
assistant, Delete it, Insert an empty turn.  Blank and repeated turns must be deleted, and a
turn that breaks off may stay at a price.  Of all cheapest repairs the one whose audit comes
first in ASCII order is made.

Each kind of turn is a 4 x 4 matrix of costs between the states of the role pattern, and
equal turns in a row are one power of it, put together from cached powers of two.  Going
back over the runs gives the least costs from every state; going forward, each turn takes
the first letter that still attains them.

Null roles and texts count as empty.  Turns stand in order of ``turn`` (null first), then of
their digests; rows without a conversation are left out.  Texts of a conversation are never
held together, whatever its length: its turns' marks arrive first, the texts after them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardguard.session import ship_package

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]
NEVER = 1 << 60
# States: nothing yet, after system, after user, after assistant; a repair may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what an inserted or renamed turn becomes
KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
FOLLOWS = frozenset(["su", "ua", "au"])
GONE = "-"  # the mark of a turn that must be deleted; others are the role's letter, upper case if broken off


def _options(mark: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, in ASCII order: (letter, state after it, cost)."""
    yield "D", state, DELETE
    if mark != GONE:
        extra = CUT_OFF if mark.isupper() else 0
        kept = KEEPS.get(mark.lower(), {}).get(state)
        if kept is not None:
            yield "K", kept, extra
        yield "R", NEXT[state], RENAME + extra


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(row[k] + b[k][j] for k in STATES) for j in STATES) for row in a)


def _apply(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(row[k] + costs[k] for k in STATES) for row in a)


ONCE = tuple(tuple(0 if i == j else INSERT if NEXT[i] == j else NEVER for j in STATES) for i in STATES)
INSERTS = _times(ONCE, _times(ONCE, ONCE))  # any useful number of inserted turns
END = _apply(INSERTS, (0, NEVER, NEVER, 0))


@lru_cache(maxsize=None)
def power(mark: str, exponent: int) -> Matrix:
    """Costs of 2**exponent equal turns, with the turns inserted before them."""
    if exponent:
        return _times(power(mark, exponent - 1), power(mark, exponent - 1))
    turn = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, after, cost in _options(mark, state):
            turn[state][after] = min(turn[state][after], cost)
    return _times(INSERTS, tuple(map(tuple, turn)))


def before_run(mark: str, length: int, costs: Costs) -> Costs:
    """Least costs before a run of equal turns from those after it."""
    powers = [power(mark, e) for e in range(length.bit_length()) if length >> e & 1]
    return reduce(lambda after, matrix: _apply(matrix, after), powers, costs)


@lru_cache(maxsize=1 << 16)
def _unroll_short(mark: str, length: int, after: Costs, state: int) -> tuple[str, int]:
    costs = [after]
    for _ in range(length):
        costs.append(before_run(mark, 1, costs[-1]))
    letters = []
    while len(costs) > 1:
        left = costs[-1][state]
        edits = [(letter, to, cost + costs[-2][to]) for letter, to, cost in _options(mark, state)]
        edits.append(("I", NEXT[state], INSERT + costs[-1][NEXT[state]]))
        letter, state, _ = min(e for e in edits if e[2] == left)
        letters.append(letter)
        if letter != "I":
            costs.pop()
    return "".join(letters), state


def unroll(mark: str, length: int, after: Costs, state: int) -> Iterator[tuple[str, int]]:
    """The edits of a run, piece by piece, each with the state after it."""
    while length:
        piece = min(length, 64)
        length -= piece
        costs = before_run(mark, length, after)
        least = min(costs)
        letters, state = _unroll_short(mark, piece, tuple(c - least for c in costs), state)
        yield letters, state


def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and audit of the repair of a conversation, given one mark for each turn."""
    runs = [(mark, sum(1 for _ in turns)) for mark, turns in groupby(marks)]
    costs = [END]
    for mark, length in reversed(runs):
        costs.append(before_run(mark, length, costs[-1]))
    total, state, letters = costs.pop()[START], START, []
    for mark, length in runs:
        for piece, state in unroll(mark, length, costs.pop(), state):
            letters.append(piece)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = NEXT[state]
    return total, "".join(letters)


class Conversation:
    """One conversation, fed with the marks of all its turns and then with the turns."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.marks: list[str] = []
        self.turns: list[int] = []  # least, largest, number of distinct ones
        self.counts = dict(blank=0, duplicate=0, truncated=0, illegal=0)
        self.previous = ""
        self.audit: str | None = None
        self.cost = self.at = 0
        self.state = START

    def mark(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns[1:] = turn, self.turns[2] + 1
        if self.marks and self.previous + initial not in FOLLOWS:
            self.counts["illegal"] += 1
        self.previous = initial
        if fault:
            self.counts[fault] += 1
        known = initial if initial in KEEPS else "x"
        self.marks.append(GONE if fault in ("blank", "duplicate") else known.upper() if fault else known)

    def _insert(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, NEXT[self.state]
            yield "user" if self.state == USER else "assistant", ""

    def repaired(self, role: str | None, text: str | None) -> Iterator[tuple[str, str]]:
        """What the next turn becomes, after the turns inserted before it."""
        yield from self._insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter == "K":
            self.state = KEEPS[role[0]][self.state]
            yield role, text or ""
        elif letter == "R":
            self.state = NEXT[self.state]
            yield "user" if self.state == USER else "assistant", text or ""

    def solve(self) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest_repair("".join(self.marks))
            self.marks.clear()

    def rest(self) -> Iterator[tuple[str, str]]:
        self.solve()
        yield from self._insert()

    @property
    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[tuple[str, str]], bool]]:
    """(conversation, repaired turns, whether it is complete) in order."""
    now: Conversation | None = None
    for batch in batches:
        for conv_id, turn, initial, fault, role, text, is_text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield now, list(now.rest()), True
                now = Conversation(conv_id)
            if is_text:
                now.solve()
                yield now, list(now.repaired(role, text)), False
            elif initial is not None:
                now.mark(turn, initial, fault)
    if now is not None:
        yield now, list(now.rest()), True


REPORT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("repaired_sha256", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
# Rows and characters after which a batch of results is handed on.
BATCH_ROWS, BATCH_CHARACTERS = 10_000, 1 << 24


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, digest, first = [], hashlib.sha256(), True
    for conversation, turns, complete in _repairs(batches):
        for role, text in turns:
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
        if complete:
            rows.append((conversation.conv_id, conversation.gaps, *conversation.counts.values(), conversation.cost,
                         conversation.audit, digest.hexdigest()))
            digest, first = hashlib.sha256(), True
            if len(rows) == BATCH_ROWS:
                yield _batch(rows, REPORT)
                rows = []
    if rows:
        yield _batch(rows, REPORT)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size, number = [], 0, 0
    for conversation, turns, complete in _repairs(batches):
        for role, text in turns:
            rows.append((conversation.conv_id, number, role, text))
            number, size = number + 1, size + len(text)
        if complete:
            number = 0
        if len(rows) >= BATCH_ROWS or size > BATCH_CHARACTERS:
            yield _batch(rows, TURNS)
            rows, size = [], 0
    if rows:
        yield _batch(rows, TURNS)


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For each conversation the marks of its turns, then the turns themselves, both in the same order."""
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))
    written = F.rtrim("text", F.lit(WHITE))
    cut_off = ~F.right(written, F.lit(1)).isin(".", "!", "?")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    marks = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "digest",
                        F.when(written == "", "blank").when(cut_off, "truncated").alias("fault")).withColumn(
        "again", again).withColumn("fault", F.when(F.col("again") & ~F.col("fault").eqNullSafe("blank"), "duplicate")
                                   .otherwise(F.col("fault")))
    nothing = lambda *names: [F.lit(None).cast("string").alias(n) for n in names]
    columns = ["conv_id", "turn", "initial", "fault", "role", "text", "is_text"]
    both = marks.select(*columns[:4], *nothing("role", "text"), F.lit(False).alias("is_text"), "digest", "again").union(
        rows.select("conv_id", "turn", *nothing("initial", "fault"), "role", "text", F.lit(True), "digest", F.lit(False)))
    if conversations is not None:
        both = both.union(conversations.filter("conv_id is not null").select(
            "conv_id", F.lit(None).cast("long"), *nothing(*columns[2:6]), F.lit(False), F.lit(None).cast("binary"), F.lit(False)))
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_text", F.asc_nulls_first("turn"), "digest", "again").select(columns)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults found and edits made.

    ``conversations`` (conv_id) adds conversations without turns, whose repair is empty.
    gaps counts the missing turn numbers; blank, duplicate and truncated the faulty turns;
    illegal the neighbours whose roles may not follow each other.  repaired_sha256 is the hash
    of the repaired turns as role:text lines.
    """
    return _in_order(turns, conversations).mapInArrow(_report, ", ".join(
        f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text."""
    return _in_order(turns, None).mapInArrow(_turns, "conv_id long, turn long, role string, text string")
