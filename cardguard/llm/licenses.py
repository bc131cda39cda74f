"""Licence scan: ordered signature rules over whole texts.

A text is lower-cased (A-Z) and cut into words.  The rule keywords that occur in
it select the rules to run.  Every match is an interval of words with the level of
its rule, and a match inside the interval of one with a higher level, or of an
earlier and longer one with the same level, is suppressed: "GNU General Public
License version 3" hides the bare mention of the licence within it.

The phrases of ``PHRASES`` always count, suppressed or not.  A null text counts as
empty: no words, no matches, score 0.  Repeated rows are scanned one by one.
Everything is computed within the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.llm.expressions import ascii_lower, bind, match_spans
from cardguard.llm.license_rules import signature_rules

# What separates words in a lower-cased text: all ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
LEVELS = (4, 3, 2, 1)

HIT = "struct<start:int,end:int,level:int,label:string,text:string>"


def _words(text: Column) -> Column:
    """Number of words in a piece of blank-separated words that each follow a blank."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _hits(words: Column, level: Column, label: Column, pattern: Column) -> Column:
    """Matches of one rule in ``words`` (" w1 w2 ... "), as intervals of word numbers."""
    whole = F.concat(F.lit(" (?:"), pattern, F.lit(")(?= )"))
    return F.transform(match_spans(words, whole, _words), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), level.alias("level"), label.alias("label"),
        F.trim(s["text"]).alias("text")))


def _unsuppressed(hits: Column) -> Column:
    """Drop the hits inside a hit of a higher level, or inside an earlier one of the same level.

    In order of start, longest and highest first, a hit is inside another exactly
    if some earlier hit ends no sooner; the furthest end so far of each level tells.
    """
    order = F.array_sort(F.transform(hits, lambda h: F.struct(
        h["start"].alias("start"), (-h["end"]).alias("until"), (-h["level"]).alias("rank"), h.alias("hit"))))
    ends = [f"end{n}" for n in LEVELS]
    first = F.struct(*[F.lit(-1).alias(e) for e in ends], F.array().cast(f"array<{HIT}>").alias("kept"))

    def step(acc: Column, item: Column) -> Column:
        hit = item["hit"]
        furthest = F.greatest(*[F.when(F.lit(n) >= hit["level"], acc[e]).otherwise(-1)
                                for n, e in zip(LEVELS, ends, strict=True)])
        return F.struct(
            *[F.when(hit["level"] == n, F.greatest(acc[e], hit["end"])).otherwise(acc[e]).alias(e)
              for n, e in zip(LEVELS, ends, strict=True)],
            F.when(furthest >= hit["end"], acc["kept"]).otherwise(F.concat(acc["kept"], F.array(hit))).alias("kept"))

    return F.aggregate(order, first, step, lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find licence notices; one row per input row.

    Returns the ``keep`` columns, n_words (long), ``phrases`` and ``detections``:
    arrays of struct<start, end, level, label, text> with word numbers from 0, end
    exclusive.  Phrases have level 0.
    """
    rules = signature_rules()
    keywords = sorted({r[2] for r in rules} | {max(phrase.split(), key=len) for _, phrase in PHRASES})
    rule_array = F.array(*[F.struct(F.lit(n).alias("level"), F.lit(label).alias("label"), F.lit(word).alias("keyword"),
                                    F.lit(pattern).alias("pattern")) for n, label, word, pattern in rules])
    text = F.coalesce(F.col("__text"), F.lit(""))

    def scan(words: Column) -> Column:
        present = F.array_intersect(F.split(words, " "), F.array(*map(F.lit, keywords)))
        found = bind(present, lambda p: F.flatten(F.transform(
            F.filter(rule_array, lambda r: F.array_contains(p, r["keyword"])),
            lambda r: _hits(words, r["level"], r["label"], r["pattern"]))))
        phrases = F.concat(*[_hits(words, F.lit(0), F.lit(label), F.lit(phrase)) for label, phrase in PHRASES])
        return F.struct(phrases.alias("phrases"), _unsuppressed(found).alias("detections"))

    normal = F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), BETWEEN, " ")), F.lit(" "))
    gate = f" (?:{'|'.join(keywords)}) "
    none = F.array().cast(f"array<{HIT}>")
    return docs.select(F.struct(*keep).alias("__row"), F.col(text_col).alias("__text")).select(
        "__row", bind(normal, lambda words: F.struct(
            F.when(words == "  ", 0).otherwise(_words(words) - 1).cast("long").alias("n_words"),
            F.when(words.rlike(gate), scan(words)).alias("scan"))).alias("__found"),
    ).select("__row.*", "__found.n_words", F.coalesce("__found.scan.phrases", none).alias("phrases"),
             F.coalesce("__found.scan.detections", none).alias("detections"))


def license_digest(scanned: DataFrame) -> DataFrame:
    """Counts, first and last phrase, labels and a score from the result of ``scan_licenses``."""
    starts = F.transform("phrases", lambda h: h["start"])
    base = F.transform("phrases", lambda h: h["label"])
    every = F.concat(base, F.transform("detections", lambda h: h["label"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    levels = F.concat(F.transform("detections", lambda h: h["level"]), F.transform("phrases", lambda h: F.lit(3)))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(every).alias("labels"),
        F.coalesce(F.array_max(levels) / 4.0, F.lit(0.0)).alias("score"))
