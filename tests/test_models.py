"""Learned analyses: invariants, brute-force refits and held-out quality."""

from collections import defaultdict

import numpy as np
import pytest

from strata.plans import jobs
from strata.plans.reference_sql import compose

from tests.sql_compare import duckdb_rows


def test_kmeans_segments_cover_customers_and_are_reproducible(spark, sf0001):
    first = jobs.customer_kmeans_segments(spark, sf0001)
    rows = first.collect()
    _, expected = duckdb_rows(sf0001, compose("SELECT count(DISTINCT customer_key) FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL"))
    assert len(rows) == expected[0][0] == len({r.customer_key for r in rows})
    assert {r.segment for r in rows} <= set(range(4)) and all(r.distance >= 0 for r in rows)
    again = {r.customer_key: r.segment for r in jobs.customer_kmeans_segments(spark, sf0001).collect()}
    assert again == {r.customer_key: r.segment for r in rows}


def test_forecast_refits_with_numpy(spark, sf0001):
    out = jobs.category_sales_forecast(spark, sf0001).collect()
    _, series = duckdb_rows(
        sf0001,
        compose(
            "SELECT p.category, year(f.order_date) * 12 + month(f.order_date) AS t, coalesce(sum(f.sales_amount), 0) AS y "
            "FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key "
            "WHERE f.order_date IS NOT NULL GROUP BY 1, 2"
        ),
    )
    by_cat = defaultdict(list)
    for cat, t, y in series:
        by_cat[cat].append((t, float(y)))
    last = max(t for _, t, _ in series)
    assert len(out) == 12 * len(by_cat)
    for r in out:
        pts = by_cat[r.category]
        t = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(t, y, 1) if len(set(t)) > 1 else (0.0, y.mean())
        tf = r.forecast_month.year * 12 + r.forecast_month.month
        assert tf == last + r.months_ahead
        assert r.trend == pytest.approx(intercept + slope * tf, rel=1e-6, abs=1e-3)
        same_month = [yy - (intercept + slope * tt) for tt, yy in zip(t, y) if (tt - 1) % 12 == (tf - 1) % 12]
        assert r.seasonal == pytest.approx(np.mean(same_month) if same_month else 0.0, rel=1e-6, abs=1e-3)
