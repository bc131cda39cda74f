"""Column expressions over whole texts: words, match positions, value binding."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of running text is a run of anything but ASCII white space; Java's \S
# excludes exactly the space and the characters 9 to 13.
WORD = r"\S++"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SPAN = "struct<start:int,end:int,text:string>"
# Matches whose positions are summed together.
SPAN_GROUP = 200


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that no other character changes or grows."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column, word: str = WORD) -> Column:
    return F.regexp_count(text, F.lit(word)).cast("long")


def contains_any(text: Column, phrases: tuple[str, ...]) -> Column:
    """Whether a lower-cased text holds one of the phrases; plain searches beat one regular expression."""
    return bind(F.lower(text), lambda low: reduce(or_, [low.contains(p) for p in phrases]))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used.

    Inside a lambda a repeated expression would be computed for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def match_spans(text: Column, pattern: Column,
                measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches of a regular expression, with positions.

    Returns array<struct<start, end, text>>; positions are in the unit of
    ``measure`` (code points by default), ``end`` exclusive.  Text between the
    matches and the matches themselves alternate, so a running sum of their
    measures gives each position.  The pattern must not match the empty string.

    Adding to an array copies it, so positions are summed within groups of matches
    first, and the groups are then moved to their places.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, match: F.struct(measure(gap).alias("gap"), match.alias("match")))
    place = lambda begin, end, text: F.struct(begin.alias("start"), end.alias("end"), text.alias("text"))
    nothing = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + measure(part["match"])
        return F.when(part["match"].isNull(), acc).otherwise(F.struct(
            end.alias("at"), F.concat(acc["spans"], F.array(place(begin, end, part["match"]))).alias("spans")))

    def shift(acc: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda s: place(s["start"] + acc["at"], s["end"] + acc["at"], s["text"]))
        return F.struct((acc["at"] + group["at"]).alias("at"), F.concat(acc["spans"], F.array(moved)).alias("spans"))

    def grouped(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.array_size(parts) - 1) / SPAN_GROUP).cast("int"))
        groups = F.transform(numbers, lambda i: F.aggregate(
            F.slice(parts, i * SPAN_GROUP + 1, F.lit(SPAN_GROUP)), nothing(SPAN), step))
        return F.aggregate(groups, nothing(f"array<{SPAN}>"), shift, lambda acc: F.flatten(acc["spans"]))

    return bind(parts, grouped)
