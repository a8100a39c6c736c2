"""Declared schemas of the three layers and readers for the raw extracts.

Every schema is fixed and declared; nothing is inferred from the data.  Every
column is nullable because the source systems enforce no constraint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw extracts in the order the bronze load processes them.
EXTRACT_LOAD_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
    "erp_loc_a101",
)

# Silver tables in the order the silver load rebuilds them.
SILVER_LOAD_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_OBJECTS = ("dim_customer", "dim_products", "fact_sales")

LONG, STRING, INT, DATE, TS = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Longest text a source field may hold; longer values are rejected on load.
MAX_TEXT_LENGTH = 50

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", LONG),
        ("cst_key", STRING),
        ("cst_firstname", STRING),
        ("cst_lastname", STRING),
        ("cst_marital_status", STRING),
        ("cst_gndr", STRING),
        ("cst_create_date", DATE),
    ),
    "crm_prd_info": _schema(
        ("prd_id", LONG),
        ("prd_key", STRING),
        ("prd_nm", STRING),
        ("prd_cost", INT),
        ("prd_line", STRING),
        ("prd_start_dt", TS),
        ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", STRING),
        ("sls_prd_key", STRING),
        ("sls_cust_id", LONG),
        ("sls_order_dt", INT),
        ("sls_ship_dt", INT),
        ("sls_due_dt", INT),
        ("sls_sales", INT),
        ("sls_quantity", INT),
        ("sls_price", INT),
    ),
    "erp_cust_az12": _schema(
        ("cid", STRING),
        ("bdate", DATE),
        ("gen", STRING),
    ),
    "erp_loc_a101": _schema(
        ("cid", STRING),
        ("cntry", STRING),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", STRING),
        ("cat", STRING),
        ("subcat", STRING),
        ("maintenance", STRING),
    ),
}

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", LONG),
        ("cst_key", STRING),
        ("cst_firstname", STRING),
        ("cst_lastname", STRING),
        ("cst_marital_status", STRING),
        ("cst_gndr", STRING),
        ("cst_create_date", DATE),
        ("dwh_create_date", TS),
    ),
    "crm_prd_info": _schema(
        ("prd_id", LONG),
        ("cat_id", STRING),
        ("prd_key", STRING),
        ("prd_nm", STRING),
        ("prd_cost", INT),
        ("prd_line", STRING),
        ("prd_start_dt", DATE),
        ("prd_end_dt", DATE),
        ("dwh_create_date", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", STRING),
        ("sls_prd_key", STRING),
        ("sls_cust_id", LONG),
        ("sls_order_dt", DATE),
        ("sls_ship_dt", DATE),
        ("sls_due_dt", DATE),
        ("sls_sales", INT),
        ("sls_quantity", INT),
        ("sls_price", INT),
        ("dwh_create_date", TS),
    ),
    "erp_cust_az12": _schema(
        ("cid", STRING),
        ("bdate", DATE),
        ("gen", STRING),
        ("dwh_create_date", TS),
    ),
    "erp_loc_a101": _schema(
        ("cid", STRING),
        ("cntry", STRING),
        ("dwh_create_date", TS),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", STRING),
        ("cat", STRING),
        ("subcat", STRING),
        ("maintenance", STRING),
        ("dwh_create_date", TS),
    ),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_key", LONG),
        ("customer_id", LONG),
        ("customer_number", STRING),
        ("firstname", STRING),
        ("lastname", STRING),
        ("country", STRING),
        ("status", STRING),
        ("gender", STRING),
        ("birthdate", DATE),
        ("create_date", DATE),
    ),
    "dim_products": _schema(
        ("product_key", LONG),
        ("product_id", LONG),
        ("product_number", STRING),
        ("product_name", STRING),
        ("category_id", STRING),
        ("category", STRING),
        ("subcategory", STRING),
        ("maintenance", STRING),
        ("cost", INT),
        ("product_line", STRING),
        ("start_date", DATE),
    ),
    "fact_sales": _schema(
        ("order_number", STRING),
        ("product_key", LONG),
        ("customer_key", LONG),
        ("order_date", DATE),
        ("shipping_date", DATE),
        ("due_date", DATE),
        ("sales_amount", INT),
        ("quantity", INT),
        ("price", INT),
    ),
}


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract stored as ``{source_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(BRONZE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw extracts of one source folder, keyed by table name."""
    return {name: read_extract(spark, source_dir, name) for name in EXTRACT_LOAD_ORDER}

# Winning raw record per customer id, kept next to the silver table so that a later batch
# is ranked against the raw values (trimmed and decoded silver values no longer carry the
# raw tie order).
CURRENT_CUSTOMER_RECORDS = "crm_cust_info_records"
