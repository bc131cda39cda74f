"""The hot-key path of the sequence operator equals a plain window."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardguard.operators.sequences import find_hot_keys, running_max, with_neighbors
from cardguard.plans import rules
from cardguard.plans.warehouse import Warehouse
from cardguard.sources.tables import BankTables


def test_hot_path_equals_plain_window(spark, medium):
    facts = Warehouse(BankTables(spark, medium)).facts
    hot = find_hot_keys(facts, "card_num", hot_key_rows=40)
    assert hot.count >= 1
    cols = ["oper_result", "amt", "trans_date"]
    plain = with_neighbors(facts, "card_num", rules.CARD_ORDER, cols, lags=3, leads=2)
    split = with_neighbors(facts, "card_num", rules.CARD_ORDER, cols, lags=3, leads=2, hot=hot,
                           time_col="trans_date", bucket_seconds=1800)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()),
                                                                  key=str)


def test_running_max_hot_path(spark, medium):
    facts = Warehouse(BankTables(spark, medium)).facts
    hot = find_hot_keys(facts, "card_num", hot_key_rows=40)
    v = F.when(F.col("oper_result") == "REJECT", F.col("trans_date"))
    plain = running_max(facts, "card_num", rules.CARD_ORDER, v, "m")
    split = running_max(facts, "card_num", rules.CARD_ORDER, v, "m", hot=hot,
                        time_col="trans_date", bucket_seconds=900)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()),
                                                                  key=str)


def test_rules_hot_path(spark, medium):
    from cardguard.jobs import enriched_operations

    wh = Warehouse(BankTables(spark, medium))
    e = enriched_operations(wh)
    hot = find_hot_keys(wh.facts, "card_num", hot_key_rows=40)
    for f in (rules.city_hits, rules.amount_probe_hits):
        a = f(e)
        b = f(e, hot=hot)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_line_counted_hot_cards_cover_fact_counts_and_keep_results(spark, odd):
    wh = Warehouse(BankTables(spark, odd), hot_key_rows=3)
    by_facts = {r.card_num for r in find_hot_keys(wh.facts, "card_num", 3).keys.collect()}
    by_lines = {r.card_num for r in wh.hot_cards.keys.collect()}
    assert by_facts and by_facts <= by_lines
    from cardguard.jobs import enriched_operations

    e = enriched_operations(wh)
    for f in (rules.city_hits, rules.amount_probe_hits):
        a = f(e)
        b = f(e, hot=wh.hot_cards)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
