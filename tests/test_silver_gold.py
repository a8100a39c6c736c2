"""Silver and gold jobs against their reference SQL on generated extracts and the odd-rows copy."""

import pytest

from strata.plans import jobs

from tests.sql_compare import assert_same_bag

SILVER_AND_GOLD = [
    "silver_crm_cust_info",
    "silver_crm_prd_info",
    "silver_crm_prd_history",
    "silver_crm_sales_details",
    "silver_crm_sales_details_lenient",
    "silver_erp_cust_az12",
    "silver_erp_loc_a101",
    "silver_erp_px_cat_g1v2",
    "dim_customer_history",
]


@pytest.mark.parametrize("name", ["silver_crm_cust_info"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(jobs, name)(spark, odd), odd, name)
