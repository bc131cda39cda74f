"""Column expressions shared by the loaders and rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardguard.schemas import AMOUNT_TYPE, FEED_PREFIXES

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A plain amount: digits with an optional part of one or two decimals.
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?$"
# The delivery date in a file name is the first run of exactly eight digits.
FILE_DATE_PATTERN = r"(?<!\d)(\d{8})(?!\d)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove every white-space character (card numbers come grouped or not)."""
    return F.regexp_replace(col_(c), r"\s", "")


def blank_to_null(c) -> Column:
    """Trim and turn an empty result into NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def is_blank(c) -> Column:
    return col_(c).isNull() | (F.trim(col_(c)) == "")


def parse_time(c) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz; NULL when invalid.

    The regular expression pins the layout (two-digit fields, one blank) and
    the cast rejects impossible calendar times.
    """
    c = col_(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def normalized_amount_text(c) -> Column:
    return F.translate(F.trim(col_(c)), ",", ".")


def parse_amount(c) -> Column:
    """Amount text with ``.`` or ``,`` as decimal mark to decimal(10,2).

    NULL when the text is not a plain number with at most two decimals or
    does not fit decimal(10,2).
    """
    t = normalized_amount_text(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))


def file_date(c) -> Column:
    """Delivery date of a file: its first eight-digit run read as DDMMYYYY."""
    return F.try_to_date(F.regexp_extract(col_(c), FILE_DATE_PATTERN, 1), "ddMMyyyy")


def feed_of(c) -> Column:
    """Feed name from a file name prefix, NULL for unknown files."""
    c = col_(c)
    expr = None
    for prefix, feed in FEED_PREFIXES:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


def parse_listing_date(c) -> Column:
    """Blacklist listing date: ``dd.MM.yy`` text or a ``yyyy-MM-dd`` date cell.

    Two-digit years 69 to 99 are 1969 to 1999 and 00 to 68 are 2000 to 2068,
    as Python's ``%y`` reads them; Spark's ``yy`` reads all of them as 20yy,
    so those from 2069 on move back a century (leap days agree across it).
    """
    c = F.trim(col_(c))
    short = F.when(c.rlike(r"^\d{2}\.\d{2}\.\d{2}$"), F.try_to_date(c, "dd.MM.yy"))
    short = F.when(F.year(short) >= 2069, F.add_months(short, -1200)).otherwise(short)
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(short, iso)


def full_name(last, first, patronymic) -> Column:
    """Last, first and patronymic joined by single blanks; NULL if any is NULL."""
    return F.concat(col_(last), F.lit(" "), col_(first), F.lit(" "), col_(patronymic))


def midnight(c) -> Column:
    """Midnight of a date as timestamp_ntz."""
    return col_(c).cast("timestamp_ntz")


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def one_second_before(c) -> Column:
    return col_(c) - F.expr("INTERVAL 1 SECOND")


def seconds_between(earlier, later) -> Column:
    return F.timestamp_diff("SECOND", col_(earlier), col_(later))


def differs(left: dict | list, right: list | None = None, null_safe: bool = True) -> Column:
    """True when any pair differs; NULL equals NULL unless ``null_safe`` is off."""
    pairs = list(zip(left, right)) if right is not None else list(left)
    terms = []
    for a, b in pairs:
        a, b = col_(a), col_(b)
        terms.append(~a.eqNullSafe(b) if null_safe else (a != b))
    return reduce(lambda x, y: x | y, terms)


def null_safe_equal(pairs) -> Column:
    terms = [col_(a).eqNullSafe(col_(b)) for a, b in pairs]
    return reduce(lambda x, y: x & y, terms)
