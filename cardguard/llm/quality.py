"""Line-first quality rules: clean each text line by line, then judge what is left.

Every line that holds a word is tested by three rules:

* punctuation: more than one mark in every eight characters (one closing mark
  is free), as in decorated or shouted filler;
* navigation: columns of short items between separators, or a short line of
  nothing but menu words;
* boilerplate: stock phrases of web pages (cookie notices, copyright footers), in a
  line of at most ``STOCK_WORDS`` words or making up ``STOCK_SHARE`` of a longer one.
  A paragraph that only mentions such a phrase stays.

Failing lines are removed.  A document is rejected if it loses more than
``max_lost`` of its word characters that way, if it has fewer than ``MIN_WORDS``
words, or if more than ``MAX_REPEATED`` percent of its words stand in five-word
windows that occur more than once in it.

A null text counts as a text without words and is rejected.  Repeated rows are
judged one by one.  Everything is computed within the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.llm.expressions import WORD, bind, contains_any

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20
MARK_SHARE = 0.125
STOCK_WORDS = 25
STOCK_SHARE = 0.2

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MARK = r"[!-/:-@\[-`{-~]"
SEPARATOR = r"[|>»•·]"

MENU_WORDS = ("home", "menu", "login", "logout", "register", "search", "next", "previous", "back", "top",
              "about", "contact", "help", "faq", "sitemap", "share", "print", "rss", "blog", "news", "more")
BOILERPLATE = ("all rights reserved", "accept cookies", "uses cookies", "cookie policy", "privacy policy",
               "terms of use", "terms of service", "enable javascript", "javascript is disabled",
               "click here to", "subscribe to our newsletter", "follow us on", "sign up for our",
               "lorem ipsum", "page not found", "skip to content", "powered by")

MENU_LINE = rf"(?i)^\W*(?:(?:{'|'.join(MENU_WORDS)})\b\W*){{2,12}}$"
BOILERPLATE_LINE = rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b"


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a five-word window found twice or more among ``words``."""

    def pairs(hashes: Column, other: Column, shift: int) -> Column:
        """Hash each element with the one ``shift`` places on in ``other``."""
        size = F.size(other) - shift
        return F.zip_with(F.slice(hashes, 1, size), F.slice(other, shift + 1, size), lambda x, y: F.xxhash64(x, y))

    def windows(one: Column) -> Column:
        two = pairs(one, one, 1)
        four = bind(two, lambda h: pairs(h, h, 2))
        return pairs(four, one, WINDOW - 1)

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda o: F.aggregate(
            F.array_sort(F.transform(F.filter(
                F.transform(o, lambda w, k: F.struct(
                    w["i"].alias("i"),
                    (F.coalesce(F.get(o, k - 1)["h"] == w["h"], F.lit(False))
                     | F.coalesce(F.get(o, k + 1)["h"] == w["h"], F.lit(False))).alias("again"))),
                lambda w: w["again"]), lambda w: w["i"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["words"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("words")),
            lambda acc: acc["words"]))

    count = F.when(F.size(words) > WINDOW, bind(
        bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))))
    return F.coalesce(count, F.lit(0)).cast("long")


def _line_passes(line: Column, stock: Column) -> Column:
    """``stock``: whether the whole text holds a stock phrase, so that most lines skip that search."""
    decorated = F.regexp_count(line, F.lit(MARK)) - 1 > F.length(line) * MARK_SHARE
    columns = bind(F.regexp_count(line, F.lit(SEPARATOR)),
                   lambda n: (n >= 2) & (n >= F.regexp_count(line, F.lit(WORD)) * 0.25))
    other = F.length(F.regexp_replace(line, BOILERPLATE_LINE, ""))
    boilerplate = stock & line.rlike(BOILERPLATE_LINE) & (
        (F.regexp_count(line, F.lit(WORD)) <= STOCK_WORDS) | (other <= F.length(line) * (1 - STOCK_SHARE)))
    return ~(decorated | columns | line.rlike(MENU_LINE) | boilerplate)


def judge_quality(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  max_lost: float = 0.3) -> DataFrame:
    """Judge every document; one row per input row.

    Returns the ``keep`` columns, then n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (long), base_failed, kept (boolean),
    n_removed_lines (int), lost_share (double) and clean_text: the text without
    its failing lines, null if the text is null.
    """
    text = F.coalesce(F.col("__text"), F.lit(""))
    of_words = bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    of_lines = bind(F.struct(F.split(text, "\n", -1).alias("all"), contains_any(text, BOILERPLATE).alias("stock")),
                    lambda x: bind(F.filter(x["all"], lambda line: line.rlike(r"\S")), lambda worded: F.struct(
                        (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
                        F.filter(x["all"], lambda line: _line_passes(line, x["stock"])).alias("clean"),
                        F.size(x["all"]).alias("n_lines"))))
    found = docs.select(F.struct(*keep).alias("__row"), F.col(text_col).alias("__text")).select(
        "__row", "__text", of_words.alias("__words"), of_lines.alias("__lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    ).select("__row", "__text", "__words.*", "n_symbols", "__lines.n_dup_lines",
             (F.col("__lines.n_lines") - F.size("__lines.clean")).alias("n_removed_lines"),
             F.array_join("__lines.clean", "\n").alias("__clean"))
    lost = F.when(F.col("n_removed_lines") == 0, F.lit(0.0)).otherwise(
        1 - F.length(F.regexp_replace("__clean", SPACE, "")) / F.col("word_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return found.select(
        "__row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "n_removed_lines",
        lost.alias("lost_share"),
        F.when(F.col("__text").isNotNull(), F.col("__clean")).alias("clean_text"),
    ).select("__row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             (~F.col("base_failed") & (F.col("lost_share") <= max_lost)).alias("kept"),
             "n_removed_lines", "lost_share", "clean_text")
