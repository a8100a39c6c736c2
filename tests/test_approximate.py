"""Approximate and sampled analyses checked against exact answers, and basket mining
checked against brute-force counting."""

import itertools
import math

import pytest

from strata.plans import baskets, jobs
from strata.plans.reference_sql import compose

from tests.sql_compare import assert_same_bag, duckdb_rows


def test_distinct_customer_estimates_within_five_percent(spark, sf001):
    est = {r.order_month: (r.lines, r.customers_estimate) for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        compose("SELECT date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_key) FROM fact_sales GROUP BY 1"),
    )
    assert len(exact) == len(est)
    for month, lines, customers in exact:
        got_lines, got = est[month]
        assert got_lines == lines
        assert (got == 0) if customers == 0 else abs(got - customers) <= 0.05 * customers


def test_order_value_quantiles_within_rank_error(spark, sf001):
    out = {r.order_year: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        compose(
            "SELECT year(min(order_date)) AS y, sum(sales_amount) AS v FROM fact_sales "
            "WHERE order_number IS NOT NULL GROUP BY order_number HAVING min(order_date) IS NOT NULL"
        ),
    )
    by_year = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(v)
    assert set(by_year) == set(out)
    for year, values in by_year.items():
        r = out[year]
        assert r.orders == len(values)
        ordered = sorted(v for v in values if v is not None)
        n = len(ordered)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_products_exact(spark, sf001):
    assert_same_bag(jobs.approx_top_products(spark, sf001), sf001, "approx_top_products")
    assert "BO-H100" in {r.product_number for r in jobs.approx_top_products(spark, sf001).collect()}


def _brute_force_itemsets(sf_dir, share):
    _, rows = duckdb_rows(
        sf_dir,
        "SELECT sls_ord_num, list(DISTINCT upper(rtrim(sls_prd_key, ' '))) FILTER (WHERE sls_prd_key IS NOT NULL) "
        "FROM crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY 1",
    )
    sets = [frozenset(items or []) for _, items in rows]
    orders = len(sets)
    frequent, size = {}, 1
    candidates = {frozenset([i]) for s in sets for i in s}
    while candidates:
        counts = {c: sum(1 for s in sets if c <= s) for c in candidates}
        level = {c: n for c, n in counts.items() if n * 1000 >= share * 1000 * orders}
        frequent.update(level)
        size += 1
        items = sorted({i for c in level for i in c})
        candidates = {frozenset(c) for c in itertools.combinations(items, size) if all(frozenset(x) in level for x in itertools.combinations(c, size - 1))}
    return frequent, orders


def test_frequent_itemsets_match_brute_force(spark, sf0001):
    expected, orders = _brute_force_itemsets(sf0001, 0.005)
    got = {frozenset(r["items"]): r for r in jobs.frequent_itemsets(spark, sf0001).collect()}
    assert set(got) == set(expected)
    for items, r in got.items():
        assert r["orders"] == expected[items] and r["size"] == len(items)
        assert list(r["items"]) == sorted(items)
        assert r["support"] == pytest.approx(expected[items] / orders)


def test_frequent_pairs_match_reference_sql(spark, sf0001):
    assert_same_bag(jobs.frequent_product_pairs(spark, sf0001), sf0001, "frequent_product_pairs")


def test_baskets_on_invented_orders(spark):
    # Invented order lines: case and trailing blanks do not split a product; NULLs are ignored.
    rows = [("SO1", "a"), ("SO1", "A "), ("SO1", "b"), ("SO2", "a"), ("SO2", "b"), ("SO3", None), ("SO3", "c"), (None, "a")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(sales, 0.5).collect()}
    assert got == {("A",): 2, ("B",): 2, ("A", "B"): 2}
    pairs = baskets.frequent_product_pairs(sales, 0.5).collect()
    assert [(p.product_a, p.product_b, p.orders) for p in pairs] == [("A", "B", 2)]
    assert pairs[0].lift == pytest.approx((2 / 3) / ((2 / 3) * (2 / 3)))
