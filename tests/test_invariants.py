"""Invariants of the silver and gold builders on generated extracts."""

from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.sources.extracts import read_extracts


def test_silver_keeps_rows_and_dedupes_customers(spark, sf001):
    raw = read_extracts(spark, sf001)
    built = silver.build_silver(raw)
    for name in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert built[name].count() == raw[name].count(), name
    customers = built["crm_cust_info"]
    distinct_ids = raw["crm_cust_info"].where(F.col("cst_id").isNotNull()).select("cst_id").distinct().count()
    assert customers.count() == customers.select("cst_id").distinct().count() == distinct_ids


def _keys(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def test_surrogate_keys_are_one_to_n(spark, sf001):
    built = silver.build_silver(read_extracts(spark, sf001))
    customers = gold.dim_customer(built["crm_cust_info"], built["erp_cust_az12"], built["erp_loc_a101"])
    products = gold.dim_products(built["crm_prd_info"], built["erp_px_cat_g1v2"])
    for df, key in ((customers, "customer_key"), (products, "product_key")):
        keys = _keys(df, key)
        assert keys == list(range(1, len(keys) + 1))


def _products(tables):
    built = silver.build_silver(tables)
    return sorted(tuple(r) for r in gold.dim_products(built["crm_prd_info"], built["erp_px_cat_g1v2"]).collect())


def test_repartitioned_input_gives_the_same_dimensions(spark, sf001):
    raw = read_extracts(spark, sf001)
    shuffled = {name: df.repartition(13) for name, df in raw.items()}
    assert _products(shuffled) == _products(raw)


def test_fact_has_one_row_per_sale_when_lookups_are_unique(spark, sf001):
    built = silver.build_silver(read_extracts(spark, sf001))
    customers = gold.dim_customer(built["crm_cust_info"], built["erp_cust_az12"], built["erp_loc_a101"])
    products = gold.dim_products(built["crm_prd_info"], built["erp_px_cat_g1v2"])
    unique_customers = customers.groupBy("customer_id").count().where("count = 1").select("customer_id")
    unique_products = products.withColumn("_k", F.upper(F.rtrim("product_number"))).groupBy("_k").count().where("count = 1").select("_k")
    c = customers.join(unique_customers, "customer_id", "left_semi")
    p = products.withColumn("_k", F.upper(F.rtrim("product_number"))).join(unique_products, "_k", "left_semi").drop("_k")
    fact = gold.fact_sales(built["crm_sales_details"], p, c)
    assert fact.count() == built["crm_sales_details"].count()
