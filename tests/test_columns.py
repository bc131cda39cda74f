"""Scalar parsing rules on hand-made values, including malformed ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardguard.functions import columns as C


def one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts(spark):
    got = one(spark, C.parse_amount, ["12,50", "12.50", " 7.3 ", "5", "-", "n/a", "", None,
                                      "12.3.4", "1234567890.00", "99999999.99", "1.234"])
    assert got == [Decimal("12.50"), Decimal("12.50"), Decimal("7.30"), Decimal("5.00"), None,
                   None, None, None, None, None, Decimal("99999999.99"), None]


def test_times(spark):
    got = one(spark, C.parse_time, ["2024-02-29 23:59:59", "2024-02-30 10:00:00",
                                    "2024-03-01T12:00:00", "01.03.2024 09:15", "", None,
                                    "2024-3-01 10:00:00", " 2024-03-01 10:00:00"])
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59)] + [None] * 7


def test_listing_dates(spark):
    got = one(spark, C.parse_listing_date, ["06.02.24", "01.01.68", "01.01.69", "31.12.99",
                                           "2024-02-11", "31.02.24", "1.1.24", None])
    assert got == [dt.date(2024, 2, 6), dt.date(2068, 1, 1), dt.date(1969, 1, 1),
                   dt.date(1999, 12, 31), dt.date(2024, 2, 11), None, None, None]


def test_file_dates_order_as_dates(spark):
    got = one(spark, C.file_date, ["transactions_01042024_000.txt", "terminals_02032024.xlsx",
                                   "passport_blacklist_31022024_000.xlsx", "notes.txt"])
    assert got == [dt.date(2024, 4, 1), dt.date(2024, 3, 2), None, None]
    assert got[0] > got[1]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ivanova  ", "Anna", "Petrovna"), ("A", "B", None)],
                               "l string, f string, p string")
    got = [r[0] for r in df.select(C.full_name("l", "f", "p")).collect()]
    assert got == ["Ivanova   Anna Petrovna", None]


def test_feed_names(spark):
    got = one(spark, C.feed_of, ["transactions_01042024_000.txt", "terminals_01042024.xlsx",
                                 "passport_blacklist_01042024.xlsx", "other.csv"])
    assert got == ["transactions", "terminals", "passport_blacklist", None]
