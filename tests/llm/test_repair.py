"""Conversation repair against a plain search; all conversations are made up for the tests."""

import hashlib
import random
import re
import time
from functools import lru_cache

from cardguard.llm.repair import cheapest_repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string, digest int"


def plain_repair(turns):
    """Least (cost, audit, repaired roles and texts) over all edits of (role, text, fault)."""

    @lru_cache(maxsize=None)
    def best(i, roles, inserted):
        out = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            out.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if fits(roles + role[0]):
                    cost, audit, rest = best(i, shorter(roles + role[0]), inserted + 1)
                    out.append((cost + 5, "I" + audit, ((role, ""), *rest)))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, audit, rest = best(i + 1, roles, 0)
            out.append((cost + 2, "D" + audit, rest))
            for letter, to, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                if fault not in ("blank", "duplicate") and to and fits(roles + to[0]):
                    cost, audit, rest = best(i + 1, shorter(roles + to[0]), 0)
                    out.append((cost + price + 5 * (fault == "truncated"), letter + audit, ((to, text), *rest)))
        return min(out, default=(10**9, "", ()))

    fits = lambda roles: re.fullmatch("s?(ua)*u?", roles)
    shorter = lambda roles: roles if len(roles) < 6 else roles[:-4] + roles[-2:]
    return best(0, "", 0)


def plain_report(rows):
    """rows: (turn, role, text) in order."""
    faulty, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faulty.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen else
                       None if words[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    cost, audit, repaired = plain_repair(tuple(faulty))
    numbers = {t for t, _, _ in rows if t is not None}
    count = lambda fault: sum(f == fault for _, _, f in faulty)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"),
            count("truncated"), sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()), repaired


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["One.", "Two!", "Three? \n", "cut off", "", " \t", "Four…", "Fünf."]
    conversations = {}
    for c in range(400):
        turn, rows = rng.randint(0, 3), []
        for i in range(rng.randint(0, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool", "User"])
            rows.append((turn if i or rng.random() < 0.9 else None, role, rng.choice(texts[:4]) + rng.choice(["", f" {i}."])
                         if rng.random() < 0.8 else rng.choice(texts)))
            turn += rng.choice([1, 1, 1, 2])
        conversations[c] = rows
    table = [(c, t, r, x, "", 0) for c, rows in conversations.items() for t, r, x in rows]
    rng.shuffle(table)
    turns = spark.createDataFrame(table, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = {c: plain_report(rows) for c, rows in conversations.items()}
    assert {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()} == {c: e[0] for c, e in expected.items()}
    repaired = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in repaired_turns(turns).collect()}
    assert repaired == {(c, i): turn for c, e in expected.items() for i, turn in enumerate(e[1])}


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    assert cheapest_repair("ua" * 200_000) == (0, "K" * 400_000)
    cost, audit = cheapest_repair("u" * 1_000_000)
    assert (cost, audit) == (500_000, "KR" * 500_000)
    assert time.perf_counter() - start < 30


def test_nulls_copies_and_no_rows(spark):
    rows = [(1, None, None, None, "", 0), (1, 3, "user", "Hi.", "", 0), (1, 3, "user", "Hi.", "", 0), (1, 5, "assistant", "Yes.", "", 0),
            (None, 1, "user", "Hi.", "", 0)]
    out = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:8] for r in out] == [(1, 1, 1, 1, 0, 2, 4, "DKDK")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
