"""The gold star from a few invented silver rows, worked out by hand."""

from datetime import date

from strata.plans import gold, reports
from strata.plans.star import Star
from strata.sources.extracts import GOLD_SCHEMAS, SILVER_SCHEMAS
from strata.sources.warehouse import conform
from pyspark.sql import functions as F


def rows_of(spark, schema, rows):
    """Rows with the named values and NULL elsewhere."""
    df = spark.createDataFrame([(k,) for k in range(len(rows))], "k int")
    for f in schema.fields:
        value = F.lit(None)
        for k, row in enumerate(rows):
            value = F.when(F.col("k") == k, F.lit(row.get(f.name))).otherwise(value)
        df = df.withColumn(f.name, value.cast(f.dataType))
    return conform(df, schema)


def test_star_keys_lookups_and_fan_out(spark):
    silver = lambda name, *rows: rows_of(spark, SILVER_SCHEMAS[name], rows)
    customers = gold.dim_customer(
        silver("crm_cust_info", {"cst_id": 7, "cst_key": "cu1 ", "cst_gndr": "n/a"}, {"cst_id": 3, "cst_key": "CU2", "cst_gndr": "Male"}),
        silver("erp_cust_az12", {"cid": "CU1", "gen": "Female"}, {"cid": "CU2", "gen": "Female"}),
        silver("erp_loc_a101", {"cid": "CU1", "cntry": "France"}, {"cid": "CU1", "cntry": "Spain"}),
    )
    got = [(r.customer_key, r.customer_id, r.gender, r.country) for r in customers.orderBy("customer_key").collect()]
    assert got == [(1, 3, "Male", None), (2, 7, "Female", "France"), (3, 7, "Female", "Spain")]
    products = gold.dim_products(
        silver("crm_prd_info", {"prd_id": 1, "prd_key": "P1", "cat_id": "ca_te"}, {"prd_id": 2, "prd_key": "P2", "prd_end_dt": "2020-01-01"}),
        silver("erp_px_cat_g1v2", {"id": "CA_TE", "cat": "Camping"}),
    )
    assert [(r.product_key, r.product_number, r.category) for r in products.collect()] == [(1, "P1", "Camping")]
    sales = silver("crm_sales_details", {"sls_ord_num": "a", "sls_prd_key": "p1 ", "sls_cust_id": 7}, {"sls_ord_num": "b", "sls_prd_key": "P2", "sls_cust_id": None})
    facts = [(r.order_number, r.product_key, r.customer_key) for r in gold.fact_sales(sales, products, customers).orderBy("order_number", "customer_key").collect()]
    assert facts == [("a", 1, 2), ("a", 1, 3), ("b", None, None)]


def test_orphans_and_versions_valid_on_the_order_date(spark):
    silver = lambda name, *rows: rows_of(spark, SILVER_SCHEMAS[name], rows)
    customers = rows_of(spark, GOLD_SCHEMAS["dim_customer"], [{"customer_key": 1, "customer_id": 7, "country": "France"}])
    products = rows_of(spark, GOLD_SCHEMAS["dim_products"], [{"product_key": 1, "product_number": "P1", "cost": 4}])
    sales = silver(
        "crm_sales_details",
        {"sls_ord_num": "a", "sls_prd_key": "P1", "sls_cust_id": 7, "sls_order_dt": "2020-06-30", "sls_sales": 50, "sls_quantity": 2},
        {"sls_ord_num": "b", "sls_prd_key": "p1", "sls_cust_id": 8, "sls_order_dt": "2020-07-01", "sls_sales": 50, "sls_quantity": 2},
        {"sls_ord_num": "c", "sls_prd_key": "P3", "sls_cust_id": 7, "sls_order_dt": "2019-01-01"},
        {"sls_ord_num": "d", "sls_prd_key": "P1", "sls_cust_id": 7},
    )
    orphans = gold.find_orphan_facts(gold.fact_sales(sales, products, customers), customers, products)
    assert len(orphans.columns) == 28
    assert sorted((r.order_number, r.country, r.cost) for r in orphans.collect()) == [("b", None, 4), ("c", "France", None)]
    history = silver(
        "crm_prd_info",
        {"prd_id": 1, "prd_key": "P1", "prd_cost": 10, "prd_start_dt": "2020-01-01", "prd_end_dt": "2020-06-30"},
        {"prd_id": 2, "prd_key": "P1", "prd_cost": 30, "prd_start_dt": "2020-07-01"},
    )
    versions = gold.dim_product_versions(history, silver("erp_px_cat_g1v2", {"id": "none"}))
    valid = gold.fact_sales_point_in_time(sales, versions, customers)
    assert sorted((r.order_number, r.product_version_key, r.customer_key, r.gross_margin) for r in valid.fillna(-1).collect()) == [
        ("a", 1, 1, 30), ("b", 2, -1, -10), ("c", -1, 1, -1), ("d", -1, 1, -1)]


def small_star(spark, facts):
    """A star of two customers and two products whose facts are (order, product, customer, date, amount)."""
    customers = rows_of(spark, GOLD_SCHEMAS["dim_customer"], [{"customer_key": k, "customer_id": 10 * k} for k in (1, 2)])
    products = rows_of(spark, GOLD_SCHEMAS["dim_products"], [{"product_key": k, "product_number": f"P{k}", "cost": k} for k in (1, 2)])
    names = ("order_number", "product_key", "customer_key", "order_date", "sales_amount")
    return Star(customers, products, rows_of(spark, GOLD_SCHEMAS["fact_sales"], [dict(zip(names, f)) for f in facts]))


def test_customer_months_are_filled_and_add_up(spark):
    star = small_star(spark, [
        ("a", 1, 1, "2024-01-31", 5), ("a", 1, 1, "2024-03-01", 7), (None, 1, 1, "2024-03-02", None), ("b", 1, 1, "2024-03-09", 1), ("b", 2, 1, "2024-03-09", 1),
        ("c", 1, 2, "2024-05-31", 3), ("d", 1, 2, "2024-06-01", 9), ("e", 1, None, "2024-01-01", 9), ("f", 1, 2, None, 9),
    ])
    months = reports.fact_customer_month(star, date(2024, 5, 31)).orderBy("customer_key", "month_end").collect()
    assert [(r.customer_key, r.month_end.month, r.orders, r.revenue, r.orders_to_date, r.revenue_to_date, r.last_order_date.month, r.days_since_order) for r in months] == [
        (1, 1, 1, 5, 1, 5, 1, 0), (1, 2, 0, 0, 1, 5, 1, 29), (1, 3, 2, 9, 2, 14, 3, 22), (1, 4, 0, 0, 2, 14, 3, 52), (1, 5, 0, 0, 2, 14, 3, 83),
        (2, 5, 1, 3, 1, 3, 5, 0)]
