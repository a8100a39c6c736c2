"""Data-quality checks and profiles against their reference SQL."""

import pytest

from strata.plans import jobs, quality

from tests.sql_compare import assert_same_bag

CHECKS = [
    "dedupe_sales_lines",
    "dq_customer_id_duplicates",
    "dq_unwanted_spaces",
    "dq_code_values",
    "dq_invalid_sales_dates",
    "dq_date_order",
    "dq_sales_consistency",
    "dq_product_checks",
    "dq_birthdate_range",
    "dq_unmatched_customer_keys",
    "dq_unmatched_category_ids",
    "profile_bronze_columns",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference_sql(spark, sf001, name):
    assert_same_bag(getattr(jobs, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", CHECKS)
def test_check_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(jobs, name)(spark, odd), odd, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dimension_key_fanout(spark, star_cache, folder, request):
    source = request.getfixturevalue(folder)
    assert_same_bag(quality.dq_dimension_key_fanout(star_cache(source)), source, "dq_dimension_key_fanout")
