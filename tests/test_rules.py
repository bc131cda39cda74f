"""Fraud rule boundaries on small operation sequences built here.

All card numbers, names and passports below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardguard.plans import rules

ENRICHED = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
            "amt decimal(10,2), oper_result string, terminal string, account_num string, "
            "account_valid_to date, client_id string, passport_num string, "
            "passport_valid_to date, fio string, phone string, terminal_city string")
T0 = dt.datetime(2024, 3, 1, 23, 50, 0)


def op(spark_rows, i, seconds, card, result, amt, city="Alpha", passport_to=None, acc_to=None,
       client="c1", passport="P1"):
    spark_rows.append((str(i), T0 + dt.timedelta(seconds=seconds), card, "PAYMENT",
                       Decimal(amt), result, "T1", "A1", acc_to, client, passport, passport_to,
                       "Made Up Name", "+0 000", city))


def frame(spark, rows):
    return spark.createDataFrame(rows, ENRICHED)


def ids(df):
    return sorted(r.trans_id for r in df.collect())


def test_probe_window_boundary_and_amounts(spark):
    rows = []
    # hit: 3 falling rejects then success, exactly 1200 s from the first
    for i, (s, r, a) in enumerate([(0, "REJECT", "40"), (400, "REJECT", "30"),
                                   (800, "REJECT", "20"), (1200, "SUCCESS", "10")]):
        op(rows, 10 + i, s, "C1", r, a)
    # miss: 1201 s
    for i, (s, r, a) in enumerate([(0, "REJECT", "40"), (400, "REJECT", "30"),
                                   (800, "REJECT", "20"), (1201, "SUCCESS", "10")]):
        op(rows, 20 + i, s, "C2", r, a)
    # miss: equal amounts
    for i, (s, r, a) in enumerate([(0, "REJECT", "40"), (1, "REJECT", "30"),
                                   (2, "REJECT", "30"), (3, "SUCCESS", "10")]):
        op(rows, 30 + i, s, "C3", r, a)
    # miss: a success inside the chain; hit: five rejects, last four falling
    for i, (s, r, a) in enumerate([(0, "REJECT", "50"), (1, "SUCCESS", "45"),
                                   (2, "REJECT", "40"), (3, "SUCCESS", "10")]):
        op(rows, 40 + i, s, "C4", r, a)
    for i, (s, r, a) in enumerate([(0, "REJECT", "10"), (1, "REJECT", "50"), (2, "REJECT", "40"),
                                   (3, "REJECT", "30"), (4, "SUCCESS", "20")]):
        op(rows, 50 + i, s, "C5", r, a)
    hits = rules.amount_probe_hits(frame(spark, rows))
    assert ids(hits) == ["13", "54"]


def test_city_gap_boundary_and_a_b_a(spark):
    rows = []
    op(rows, 1, 0, "C1", "SUCCESS", "1", city="Alpha")
    op(rows, 2, 3600, "C1", "SUCCESS", "1", city="Beta")       # hit at 3600 s, across midnight
    op(rows, 3, 7201, "C1", "SUCCESS", "1", city="Alpha")      # miss at 3601 s
    op(rows, 4, 7300, "C1", "REJECT", "1", city="Beta")        # hit (rejects count)
    op(rows, 5, 7400, "C1", "SUCCESS", "1", city="Alpha")      # hit: A-B-A gives two
    op(rows, 6, 7450, "C1", "SUCCESS", "1", city=None)         # unknown terminal is skipped
    op(rows, 7, 7500, "C1", "SUCCESS", "1", city="alpha")      # case matters: hit
    op(rows, 8, 0, "C2", "SUCCESS", "1", city="Alpha")
    op(rows, 9, 10, "C2", "SUCCESS", "1", city="Alpha")        # same city: miss
    hits = rules.city_hits(frame(spark, rows))
    assert ids(hits) == ["2", "4", "5", "7"]


def test_expiry_boundaries(spark):
    rows = []
    exp = dt.date(2024, 3, 1)
    op(rows, 1, 0, "C1", "SUCCESS", "1", passport_to=exp)                 # day of expiry: hit
    op(rows, 2, -86400, "C1", "SUCCESS", "1", passport_to=exp)            # day before: miss
    op(rows, 3, 0, "C1", "SUCCESS", "1", passport_to=None)                # no expiry: miss
    op(rows, 4, 0, "C1", "REJECT", "1", passport_to=exp, client=None)     # no client: miss
    op(rows, 5, 0, "C1", "SUCCESS", "1", acc_to=exp)
    op(rows, 6, -86400, "C1", "SUCCESS", "1", acc_to=exp)
    e = frame(spark, rows)
    bl = e.sparkSession.createDataFrame([("P1", dt.date(2024, 3, 2), 1)],
                                        "passport_num string, first_entry_dt date, n_listings long")
    assert ids(rules.passport_hits(e, bl)) == ["1"]
    assert ids(rules.account_hits(e)) == ["5"]
    listed_before = e.sparkSession.createDataFrame(
        [("P1", dt.date(2024, 2, 1), 1)], "passport_num string, first_entry_dt date, n_listings long")
    assert ids(rules.passport_hits(e, listed_before)) == ["1", "2", "3", "5", "6"]


def test_report_dedupes_and_keeps_types(spark):
    rows = []
    exp = dt.date(2024, 3, 1)
    op(rows, 1, 0, "C1", "SUCCESS", "1", passport_to=exp, acc_to=exp)
    e = frame(spark, rows)
    bl = spark.createDataFrame([], "passport_num string, first_entry_dt date, n_listings long")
    rep = rules.report_rows(rules.all_hits(e, bl), dt.datetime(2024, 3, 2))
    assert sorted(r.event_type for r in rep.collect()) == ["1", "2"]
