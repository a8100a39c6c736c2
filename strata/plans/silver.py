"""Silver builders: one cleaned table per raw extract.

Each builder is a pure ``DataFrame -> DataFrame`` function.  Only the customer
builder removes rows; the product builder shuffles once on the product key; the
sales and ERP builders are a single narrow projection with no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF
from strata.functions import cleanse as C
from strata.functions.keys import match_key
from strata.operators.ranking import latest_per_key
from strata.operators.relational import drop_null_keys
from strata.operators.versions import derive_end_date

CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def stamp_load_time(df: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fill ``dwh_create_date`` with the run's load time on every row."""
    return df.withColumn("dwh_create_date", F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))


def current_customer_records(raw: DataFrame) -> DataFrame:
    """One raw record per non-null ``cst_id``: the latest by create date (NULL dates lose),
    ties to the smallest raw key, names and codes (NULLs first)."""
    return latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK)


def clean_customer_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "cst_id",
        "cst_key",
        C.trim_name("cst_firstname").alias("cst_firstname"),
        C.trim_name("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def clean_current_customers(records: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers from the raw records that ``current_customer_records`` chose."""
    return stamp_load_time(clean_customer_columns(records), as_of)


def silver_crm_cust_info(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current customer record per id with trimmed names and decoded status and gender."""
    return clean_current_customers(current_customer_records(raw), as_of)


def silver_crm_prd_info(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF, chronological: bool = False) -> DataFrame:
    """Product versions with category id, product number, decoded line, default cost
    and end dates derived from the neighbouring version of the same raw key.

    The end date is derived on the full raw key (before it is shortened), with
    keys compared ignoring case and trailing blanks.
    """
    versions = derive_end_date(
        raw, match_key("prd_key"), "prd_start_dt", "prd_id", chronological=chronological, end_name="_end"
    )
    cleaned = versions.select(
        "prd_id",
        C.extract_category_id("prd_key").alias("cat_id"),
        C.extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_cost("prd_cost").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        C.truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )
    return stamp_load_time(cleaned, as_of)


def silver_crm_prd_history(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with chronological validity: the newest version is open."""
    return silver_crm_prd_info(raw, as_of, chronological=True)


def clean_sales_columns(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sales cleansing as one projection; both repairs read the raw row.  Columns in
    ``keep`` come along as they are."""
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_crm_sales_details(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF, strict: bool = True) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices; every line kept.

    ``strict`` fails the job on an 8-digit value that is no calendar date;
    otherwise such a date becomes NULL.
    """
    return stamp_load_time(clean_sales_columns(raw, strict), as_of)


def silver_erp_cust_az12(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Demographics with the legacy id prefix removed, future birth dates nulled, gender standardised."""
    cleaned = raw.select(
        C.strip_id_prefix("cid").alias("cid"),
        C.null_future_date("bdate", as_of).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
    )
    return stamp_load_time(cleaned, as_of)


def silver_erp_loc_a101(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Locations with hyphen-free customer ids and country codes written as names."""
    cleaned = raw.select(
        C.remove_id_separators("cid").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
    )
    return stamp_load_time(cleaned, as_of)


def silver_erp_px_cat_g1v2(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Categories copied unchanged."""
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), as_of)


SILVER_BUILDERS = {
    "crm_cust_info": silver_crm_cust_info,
    "crm_prd_info": silver_crm_prd_info,
    "crm_sales_details": silver_crm_sales_details,
    "erp_cust_az12": silver_erp_cust_az12,
    "erp_loc_a101": silver_erp_loc_a101,
    "erp_px_cat_g1v2": silver_erp_px_cat_g1v2,
}


def build_silver(raw: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF, strict: bool = True) -> dict[str, DataFrame]:
    """All six silver tables from the six raw tables, with one load time."""
    out = {}
    for name, builder in SILVER_BUILDERS.items():
        if name == "crm_sales_details":
            out[name] = builder(raw[name], as_of, strict=strict)
        else:
            out[name] = builder(raw[name], as_of)
    return out
