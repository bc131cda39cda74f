"""Approximate monitors stay within their error bounds; graph groups equal a
brute-force union-find; the classifier separates held-out findings."""

from collections import defaultdict

from pyspark.sql import functions as F

from cardguard import jobs


def test_approx_distinct_cards(spark, medium):
    est = jobs.approx_cards_per_city_day(spark, medium)
    e = jobs.enriched_operations(jobs.warehouse(spark, medium)).filter(
        F.col("terminal_city").isNotNull())
    exact = e.groupBy("terminal_city", F.to_date("trans_date").alias("day")).agg(
        F.count_distinct("card_num").alias("n"))
    j = exact.join(est, ["terminal_city", "day"], "full_outer").collect()
    assert all(r.n is not None and r.n_cards_est is not None for r in j)
    assert all(abs(r.n_cards_est - r.n) <= 0.05 * r.n for r in j)


def test_quantiles_rank_error(spark, medium):
    q = {r.oper_type: r for r in jobs.amount_quantiles_by_oper_type(spark, medium).collect()}
    f = jobs.warehouse(spark, medium).facts.filter(
        (F.col("oper_result") == "SUCCESS") & F.col("oper_type").isNotNull())
    for t, r in q.items():
        amts = sorted(x.amt for x in f.filter(F.col("oper_type") == t).select("amt").collect())
        n = len(amts)
        assert r.n_ops == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(a < v for a in amts)
            hi = sum(a <= v for a in amts)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, medium):
    got = {r.terminal: r for r in jobs.approx_top_terminals(spark, medium).collect()}
    f = jobs.warehouse(spark, medium).facts.filter(F.col("terminal").isNotNull())
    counts = {r.terminal: r["count"] for r in f.groupBy("terminal").count().collect()}
    n = sum(counts.values())
    for t, c in counts.items():
        if c >= 0.015 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, r in got.items():
        assert abs(r.n_ops_est - counts[t]) <= 0.005 * n
        assert abs(r.share_est - r.n_ops_est / n) < 1e-9


def test_linked_groups_equal_union_find(spark, odd):
    got = {r.client_id: (r.group_id, r.group_size)
           for r in jobs.linked_client_groups(spark, odd).collect()}
    clients = jobs.dim_clients_current(spark, odd).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = defaultdict(list)
    for c in clients:
        for k in ("passport_num", "phone"):
            if c[k] is not None:
                by_ident[(k, c[k].strip())].append(c.client_id)
    for members in by_ident.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in clients:
        groups[find(c.client_id)].append(c.client_id)
    expect = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expect[m] = (min(members), len(members))
    assert got == expect


def test_classifier_holdout(spark, medium):
    scores = jobs.fraud_classifier(spark, medium)
    auc = scores.select(F.max("holdout_auc")).first()[0]
    assert auc > 0.7  # the model does not see what the rules test
    assert scores.count() == jobs.warehouse(spark, medium).facts.count()
