"""Reports over the gold star against their reference SQL."""

import pytest

from strata.plans import reports

from tests.sql_compare import assert_same_bag

REPORTS = [
    "sales_by_month",
    "running_total_sales",
    "moving_average_price",
    "order_fulfillment_times",
    "late_shipments",
    "sales_by_category",
    "sales_by_country",
    "sales_by_customer_profile",
    "category_share_of_sales",
    "sales_rollup_cube",
    "order_size_distribution",
    "top_products_by_revenue",
    "top_customers_by_revenue",
    "product_yoy_performance",
    "customer_segments",
    "customer_report",
    "product_report",
    "product_cost_segments",
    "new_vs_returning_customers",
    "monthly_cohort_retention",
    "repeat_purchase_intervals",
    "rfm_scores",
]


def report(name, star):
    return getattr(reports, name)(star.dim_products if name == "product_cost_segments" else star)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, star_cache, sf001, name):
    assert_same_bag(report(name, star_cache(sf001)), sf001, name)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_rows(spark, star_cache, odd, name):
    assert_same_bag(report(name, star_cache(odd)), odd, name)


ATTRIBUTE_REPORTS = [
    "sales_by_category",
    "sales_by_country",
    "sales_by_customer_profile",
    "category_share_of_sales",
    "sales_rollup_cube",
    "product_yoy_performance",
]


@pytest.mark.parametrize("name", ATTRIBUTE_REPORTS)
def test_report_with_attributes_from_the_fact_lookups(spark, sf001, name):
    from strata.plans import jobs

    assert_same_bag(getattr(jobs, name)(spark, sf001), sf001, name)
