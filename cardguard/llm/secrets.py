"""Secret scan: known credential forms, and strings too random to be writing.

Three known forms are found by pattern: ``assign`` (a value given to a password,
token or key), ``access`` (cloud access key ids) and ``hex`` (long hex digests).
Any other long unbroken string of letters and digits, or of letters in changing case,
is tested for randomness.  Its characters tell the encoding (hex, base32 or base64);
then three statistics are compared with what ordinary writing in that alphabet shows:

* chi-squared distance from uniform use of the alphabet, which writing exceeds;
* runs: how often case or kind changes between neighbours, rare in writing;
* serial correlation of neighbouring characters, which changes of kind destroy.

The three scores are combined into one p-value of "this is ordinary writing".
Within a text the Benjamini-Hochberg procedure, weighted by string length (short
strings say less), picks what to report at false-discovery rate ``FDR``.

A null text counts as empty.  Repeated rows are scanned one by one.  Everything is
computed within the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardguard.llm.expressions import bind, contains_any, match_spans

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 8
# Letters without digits are tested too if their case keeps changing, and not only at the start of words.
CHANGING_CASE, INNER_CAPITAL = "(?:[a-z]+[A-Z]+){3}", "[A-Z](?![a-z])"

FDR = 0.001
# Ordinary writing: chance that two characters agree, by alphabet size; share of
# neighbours that differ in kind; correlation of neighbouring characters.
COINCIDENCE = {16: 0.12, 32: 0.066, 64: 0.066}
CHANGES = 0.08
CORRELATION = 0.3

FOUND = "array<struct<start:int,end:int,rank:int,kind:string>>"


def _tag(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("rank"),
        F.lit(kind).alias("kind")))


def _known(text: Column) -> Column:
    """Spans of the three known forms."""
    none = F.array().cast(FOUND)
    long_enough = lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= MIN_VALUE
    return F.concat(
        F.when(contains_any(text, NAMES), _tag(F.filter(match_spans(text, F.lit(ASSIGN)), long_enough), "assign"))
        .otherwise(none),
        F.when(text.contains("AKIA"), _tag(match_spans(text, F.lit(ACCESS)), "access")).otherwise(none),
        F.when(text.rlike(HEX), _tag(match_spans(text, F.lit(HEX)), "hex")).otherwise(none))


def _writing_p(token: Column) -> Column:
    """p-value of the hypothesis that a string is ordinary writing."""
    size = F.when(token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64)
    expected = F.when(size == 16, COINCIDENCE[16]).when(size == 32, COINCIDENCE[32]).otherwise(COINCIDENCE[64])

    def scores(codes: Column) -> Column:
        n = F.size(codes)
        # sum over characters of (count * count), from runs in sorted order
        squares = F.aggregate(
            F.array_sort(codes),
            F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("sum")),
            lambda acc, c: bind(F.when(c == acc["last"], acc["run"] + 1).otherwise(F.lit(1).cast("long")),
                                lambda run: F.struct(c.alias("last"), run.alias("run"),
                                                     (acc["sum"] + 2 * run - 1).alias("sum"))),
            lambda acc: acc["sum"])
        excess = (expected * size - 1) * n
        chi = squares * size / n - n
        z_chi = (size - 1 + excess - chi) / F.sqrt(2 * (size - 1) + 4 * excess)

        kind = lambda c: F.when(c < 65, 0).when(c < 97, 1).otherwise(2)
        kinds = F.transform(F.filter(codes, lambda c: c.between(48, 57) | c.between(65, 90) | c.between(97, 122)), kind)
        changed = bind(kinds, lambda k: F.size(F.filter(F.zip_with(
            k, F.slice(k, 2, F.greatest(F.size(k) - 1, F.lit(0))), lambda a, b: a != b), lambda x: x)))
        z_runs = (changed - CHANGES * (n - 1)) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))

        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        serial = bind(F.transform(codes, lambda c: c - mean), lambda d: F.aggregate(
            F.zip_with(d, F.slice(d, 2, n - 1), lambda a, b: F.coalesce(a * b, F.lit(0.0))),
            F.lit(0.0), lambda a, x: a + x) / F.greatest(
            F.aggregate(d, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9)))
        z_serial = (CORRELATION - serial) * F.sqrt(n)
        return (z_chi + z_runs + z_serial) / 3 ** 0.5

    codes = F.transform(F.sequence(F.lit(1), F.length(token)), lambda i: F.ascii(F.substring(token, i, F.lit(1))))
    # upper tail of the normal distribution, by its logistic approximation
    return bind(bind(codes, scores), lambda z: 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0)))))


def _random(text: Column, known: Column) -> Column:
    """Spans of random strings that touch no known secret."""
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    mixed = lambda s: (s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]")) | (
        s["text"].rlike(CHANGING_CASE) & s["text"].rlike(INNER_CAPITAL))
    tested = F.transform(F.filter(match_spans(text, F.lit(CANDIDATE)), lambda s: mixed(s) & apart(s)),
                         lambda s: F.struct(_writing_p(s["text"]).alias("p"), s["start"].alias("start"),
                                            s["end"].alias("end")))

    def discoveries(tests: Column) -> Column:
        total = F.aggregate(tests, F.lit(0), lambda a, t: a + t["end"] - t["start"])
        weighted = F.array_sort(F.transform(tests, lambda t: F.struct(
            (t["p"] * total / (F.size(tests) * (t["end"] - t["start"]))).alias("p"),
            t["start"].alias("start"), t["end"].alias("end"))))
        passed = lambda w: F.coalesce(F.array_max(F.transform(
            w, lambda t, i: F.when(t["p"] <= (i + 1) * FDR / F.size(w), i + 1))), F.lit(0))
        return bind(weighted, lambda w: _tag(F.slice(w, F.lit(1), passed(w)), "random"))

    return F.when(text.rlike(CANDIDATE), bind(tested, discoveries)).otherwise(F.array().cast(FOUND))


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find secrets; one row per input row.

    Returns the ``keep`` columns and ``secrets``: array<struct<start, end, rank,
    kind>> in order of start, then kind; positions in code points, end exclusive.
    """
    text = F.coalesce(F.col("__text"), F.lit(""))
    return docs.select(F.struct(*keep).alias("__row"), F.col(text_col).alias("__text")).select(
        "__row", bind(_known(text), lambda known: F.array_sort(F.concat(known, _random(text, known)))).alias("secrets"),
    ).select("__row.*", "secrets")


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts per known kind, a digest of the known spans and all spans as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return scanned.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every span of ``secrets`` (in order of start) replaced by ``mark``.

    Overlapping spans become one mark.  A null text stays null.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"), F.concat(acc["parts"], F.array(gap, F.lit(mark))).alias("parts"))).otherwise(
            F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts")))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))))
