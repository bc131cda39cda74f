"""Duplicate-free appends, and the legacy insert they replace.

Operation values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from cardguard.operators.facts import new_rows
from cardguard.schemas import OPERATION_COLUMNS

DDL = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
       "amt decimal(10,2), oper_result string, terminal string")
T = dt.datetime(2024, 3, 1, 10, 0, 0)


def test_replay_adds_nothing_but_a_corrected_amount_is_new(spark):
    stored = spark.createDataFrame([("1", T, "C1", "PAYMENT", Decimal("5.00"), "SUCCESS", None)], DDL)
    batch = spark.createDataFrame([
        ("1", T, "C1", "PAYMENT", Decimal("5.00"), "SUCCESS", None),     # replayed, NULL terminal
        ("1", T, "C1", "PAYMENT", Decimal("6.00"), "SUCCESS", None),     # corrected amount
        ("1", T, "C1", "PAYMENT", Decimal("6.00"), "SUCCESS", None),     # repeated in the file
    ], DDL)
    got = new_rows(batch, stored, OPERATION_COLUMNS).collect()
    assert [r.amt for r in got] == [Decimal("6.00")]
    legacy = new_rows(batch, stored, OPERATION_COLUMNS, null_safe=False, distinct=False).collect()
    assert sorted(r.amt for r in legacy) == [Decimal("5.00"), Decimal("6.00"), Decimal("6.00")]


def test_lines_are_not_aggregated_before_they_are_brought_together(spark, small):
    """A densely packed input split may hold more operations than a task can keep at once."""
    from cardguard import jobs

    plan = jobs.warehouse(spark, small).facts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("hashpartitioning")[-1]
