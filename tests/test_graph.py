"""Connected components on chains, hubs and shared identifiers."""

import random

import pytest
from pyspark.sql import functions as F

from cardguard.operators.graph import components, contract, linked_groups


def chain(order):
    return [(order[i], order[i + 1]) for i in range(len(order) - 1)]


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_a_long_chain_is_one_component(spark, order):
    nodes = list(range(1000))
    if order == "descending":
        nodes.reverse()
    if order == "shuffled":
        random.Random(5).shuffle(nodes)
    labels = components(spark.createDataFrame(chain(nodes), "a long, b long")).collect()
    assert len(labels) == 1000 and {r.label for r in labels} == {0}


def test_rounds_grow_with_the_logarithm_of_a_chain(spark):
    edges = chain(list(range(1000)))
    edges = spark.createDataFrame(edges + [(b, a) for a, b in edges], "a long, b long")
    rounds = 0
    while not edges.isEmpty():
        _, edges = contract(edges, rounds)
        rounds += 1
    assert rounds <= 14


def test_hubs_loops_and_separate_groups(spark):
    links = [(1, n) for n in range(2, 300)] + [(500, 501), (501, 500), (700, 700)]
    labels = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert labels == {n: 1 for n in range(1, 300)} | {500: 500, 501: 500, 700: 700}


def test_no_links_give_no_rows(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_clients_chained_by_phone_and_passport_form_one_group(spark):
    rows = [(f"{i:04d}", f"p{i // 2}", f" f{(i + 1) // 2} ") for i in range(100)]
    clients = spark.createDataFrame(rows + [("9999", None, None)], "client_id string, passport string, phone string")
    groups = linked_groups(clients, "client_id", ["passport", "phone"])
    assert groups.agg(F.count("*"), F.min("group_id"), F.max("group_id"), F.max("group_size")).first() == (
        100, "0000", "0000", 100)
