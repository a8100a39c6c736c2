"""Runnable jobs over a folder of raw extracts.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds the six raw
extracts as ``<table>.parquet``, and returns a DataFrame; nothing is collected
to the driver.  Jobs that store tables take an optional warehouse folder and
otherwise use a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.config import DEFAULT_AS_OF
from strata.plans import approximate, baskets, changes, gold, models, pipeline, quality, reconciliation, reports, silver
from strata.plans.star import Star, build_star, star_from_extracts
from strata.sources.extracts import SILVER_SCHEMAS, read_extract, read_extracts
from strata.sources.warehouse import Warehouse, open_warehouse


# Silver ----------------------------------------------------------------------


def _refill_silver(spark: SparkSession, name: str, df: DataFrame, warehouse_dir: str | None) -> DataFrame:
    """Empty and refill one silver table with ``df`` (atomically) and return its contents."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.create_namespaces()
    warehouse.replace("silver", name, df, SILVER_SCHEMAS[name])
    return warehouse.table("silver", name)


def silver_crm_cust_info(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_crm_cust_info(read_extract(spark, source_dir, "crm_cust_info"), as_of)
    return _refill_silver(spark, "crm_cust_info", built, warehouse_dir)


def silver_crm_prd_info(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_crm_prd_info(read_extract(spark, source_dir, "crm_prd_info"), as_of)
    return _refill_silver(spark, "crm_prd_info", built, warehouse_dir)


def silver_crm_prd_history(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return silver.silver_crm_prd_history(read_extract(spark, source_dir, "crm_prd_info"), as_of)


def silver_crm_sales_details(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_crm_sales_details(read_extract(spark, source_dir, "crm_sales_details"), as_of)
    return _refill_silver(spark, "crm_sales_details", built, warehouse_dir)


def silver_crm_sales_details_lenient(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return silver.silver_crm_sales_details(read_extract(spark, source_dir, "crm_sales_details"), as_of, strict=False)


def silver_erp_cust_az12(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_erp_cust_az12(read_extract(spark, source_dir, "erp_cust_az12"), as_of)
    return _refill_silver(spark, "erp_cust_az12", built, warehouse_dir)


def silver_erp_loc_a101(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_erp_loc_a101(read_extract(spark, source_dir, "erp_loc_a101"), as_of)
    return _refill_silver(spark, "erp_loc_a101", built, warehouse_dir)


def silver_erp_px_cat_g1v2(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    built = silver.silver_erp_px_cat_g1v2(read_extract(spark, source_dir, "erp_px_cat_g1v2"), as_of)
    return _refill_silver(spark, "erp_px_cat_g1v2", built, warehouse_dir)


# Gold ------------------------------------------------------------------------


def published_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, objects=("dim_customer", "dim_products", "fact_sales")
) -> Warehouse:
    """Clean the extracts, then store and publish gold objects in a warehouse."""
    warehouse = open_warehouse(spark, warehouse_dir)
    pipeline.publish_gold(warehouse, silver.build_silver(read_extracts(spark, source_dir)), tuple(objects))
    return warehouse


def dim_customer(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return published_star(spark, source_dir, warehouse_dir, ("dim_customer",)).table("gold", "dim_customer")


def dim_products(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return published_star(spark, source_dir, warehouse_dir, ("dim_products",)).table("gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return published_star(spark, source_dir, warehouse_dir).table("gold", "fact_sales")


def check_gold_integrity(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    warehouse = published_star(spark, source_dir, warehouse_dir)
    return gold.find_orphan_facts(
        warehouse.table("gold", "fact_sales"), warehouse.table("gold", "dim_customer"), warehouse.table("gold", "dim_products")
    )


def dim_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    history = silver.silver_crm_prd_history(raw["crm_prd_info"])
    categories = silver.silver_erp_px_cat_g1v2(raw["erp_px_cat_g1v2"])
    return gold.dim_product_versions(history, categories)


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    tables = silver.build_silver(raw)
    history = silver.silver_crm_prd_history(raw["crm_prd_info"])
    versions = gold.dim_product_versions(history, tables["erp_px_cat_g1v2"])
    customers = gold.dim_customer(tables["crm_cust_info"], tables["erp_cust_az12"], tables["erp_loc_a101"])
    return gold.fact_sales_point_in_time(tables["crm_sales_details"], versions, customers)


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customer_history(read_extract(spark, source_dir, "crm_cust_info"))


# Reports ---------------------------------------------------------------------


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(star_from_extracts(spark, source_dir))


def running_total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_total_sales(star_from_extracts(spark, source_dir))


def moving_average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.moving_average_price(star_from_extracts(spark, source_dir))


def order_fulfillment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_fulfillment_times(star_from_extracts(spark, source_dir))


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_shipments(star_from_extracts(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category(star_from_extracts(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country(star_from_extracts(spark, source_dir))


def sales_by_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_customer_profile(star_from_extracts(spark, source_dir))


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_of_sales(star_from_extracts(spark, source_dir))


def sales_rollup_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_rollup_cube(star_from_extracts(spark, source_dir))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_size_distribution(star_from_extracts(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(star_from_extracts(spark, source_dir))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(star_from_extracts(spark, source_dir))


def product_yoy_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_yoy_performance(star_from_extracts(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(star_from_extracts(spark, source_dir))


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_report(star_from_extracts(spark, source_dir))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_report(star_from_extracts(spark, source_dir))


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    products = silver.silver_crm_prd_info(read_extract(spark, source_dir, "crm_prd_info"))
    categories = silver.silver_erp_px_cat_g1v2(read_extract(spark, source_dir, "erp_px_cat_g1v2"))
    return reports.product_cost_segments(gold.dim_products(products, categories))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning_customers(star_from_extracts(spark, source_dir))


def fact_customer_month(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stores the monthly customer snapshot as ``gold.fact_customer_month`` and returns it."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.create_namespaces()
    snapshot = reports.fact_customer_month(star_from_extracts(spark, source_dir))
    warehouse.replace("gold", "fact_customer_month", snapshot, snapshot.schema)
    return warehouse.table("gold", "fact_customer_month")


def compare_gold_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current gold against one whose open product versions are the newest instead of the oldest."""
    raw = read_extracts(spark, source_dir)
    tables = silver.build_silver(raw)
    current = build_star(tables)
    products = gold.dim_products(silver.silver_crm_prd_history(raw["crm_prd_info"]), tables["erp_px_cat_g1v2"])
    fact = gold.fact_sales(current.sales, products, current.dim_customer)
    return changes.compare_gold_builds(current, Star(current.dim_customer, products, fact, current.sales))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_cohort_retention(star_from_extracts(spark, source_dir))


def repeat_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_intervals(star_from_extracts(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_scores(star_from_extracts(spark, source_dir))


# Data quality ----------------------------------------------------------------


def dedupe_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_sales_lines(read_extract(spark, source_dir, "crm_sales_details"))


def dq_customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_customer_id_duplicates(read_extract(spark, source_dir, "crm_cust_info"))


def dq_unwanted_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_unwanted_spaces(read_extracts(spark, source_dir))


def dq_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_code_values(read_extracts(spark, source_dir))


def dq_invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_invalid_sales_dates(read_extract(spark, source_dir, "crm_sales_details"))


def dq_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_date_order(read_extract(spark, source_dir, "crm_sales_details"))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_sales_consistency(read_extract(spark, source_dir, "crm_sales_details"))


def dq_product_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_checks(read_extract(spark, source_dir, "crm_prd_info"))


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_birthdate_range(read_extract(spark, source_dir, "erp_cust_az12"))


def dq_unmatched_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    return quality.dq_unmatched_customer_keys(
        silver.silver_crm_cust_info(raw["crm_cust_info"]),
        silver.silver_erp_cust_az12(raw["erp_cust_az12"]),
        silver.silver_erp_loc_a101(raw["erp_loc_a101"]),
    )


def dq_unmatched_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    return quality.dq_unmatched_category_ids(
        silver.silver_crm_prd_info(raw["crm_prd_info"]),
        silver.silver_erp_px_cat_g1v2(raw["erp_px_cat_g1v2"]),
        raw["crm_sales_details"],
    )


def dq_dimension_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_dimension_key_fanout(star_from_extracts(spark, source_dir))


def profile_bronze_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_bronze_columns(read_extracts(spark, source_dir))


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_extracts(spark, source_dir)
    return reconciliation.reconcile_sales_layers(read_extract(spark, source_dir, "crm_sales_details"), star.sales, star.fact_sales)


def reconcile_sales_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return reconciliation.reconcile_sales_by_source_file(read("crm_sales_landing"), read("crm_sales_manifest"))


# Approximate, sampled and basket analyses -------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(star_from_extracts(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(star_from_extracts(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_products(read_extract(spark, source_dir, "crm_sales_details"))


def stratified_sales_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.stratified_sales_sample(star_from_extracts(spark, source_dir))


def frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_product_pairs(read_extract(spark, source_dir, "crm_sales_details"))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(read_extract(spark, source_dir, "crm_sales_details"))


# Models ----------------------------------------------------------------------


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(star_from_extracts(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    return models.product_recommendations(
        raw["crm_sales_details"],
        silver.silver_crm_cust_info(raw["crm_cust_info"]),
        silver.silver_crm_prd_info(raw["crm_prd_info"]),
    )


def category_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.category_sales_forecast(star_from_extracts(spark, source_dir))


def customer_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_churn_model(star_from_extracts(spark, source_dir))
