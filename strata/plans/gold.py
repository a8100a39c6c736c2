"""Gold builders: the customer and product dimensions, the sales fact and checks on them.

Surrogate keys are positions in a declared order (1..N without gaps), computed
by range partitioning rather than a single-partition window, so they are valid
for one load only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import resolve_gender
from strata.functions.keys import match_key
from strata.operators.lookup import left_lookup
from strata.operators.numbering import assign_sequence
from strata.operators.ranking import Order, top_one_per_key
from strata.operators.relational import open_versions, project_columns
from strata.plans.silver import CUSTOMER_TIE_BREAK, clean_customer_columns

FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def _category_lookup(categories: DataFrame) -> DataFrame:
    """Category attributes keyed for matching."""
    return categories.select(
        match_key("id").alias("_cat_key"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )


def join_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Birth date and ERP gender of every demographics row with the customer's number
    (ignoring case and trailing blanks); repeated ERP ids multiply the customer."""
    demo = demographics.select(match_key("cid").alias("_demo_key"), "bdate", "gen")
    return left_lookup(customers, demo, match_key("cst_key") == F.col("_demo_key")).drop("_demo_key")


def join_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Country of every location row with the customer's number; no match gives NULL."""
    loc = locations.select(match_key("cid").alias("_loc_key"), "cntry")
    return left_lookup(customers, loc, match_key("cst_key") == F.col("_loc_key")).drop("_loc_key")


def join_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category, subcategory and maintenance of the product's category id (NULL if unknown)."""
    return left_lookup(products, _category_lookup(categories), match_key("cat_id") == F.col("_cat_key")).drop("_cat_key")


CUSTOMER_COLUMNS = (
    ("cst_id", "customer_id"),
    ("cst_key", "customer_number"),
    ("cst_firstname", "firstname"),
    ("cst_lastname", "lastname"),
    ("cntry", "country"),
    ("cst_marital_status", "status"),
    ("gender", "gender"),
    ("bdate", "birthdate"),
    ("cst_create_date", "create_date"),
)


def assign_customer_key(df: DataFrame) -> DataFrame:
    """customer_key 1..N by customer id, country, gender and birth date (NULLs first),
    remaining columns as tie-breakers."""
    order = ["customer_id", "country", "gender", "birthdate", "customer_number", "firstname", "lastname", "status", "create_date"]
    return assign_sequence(df, [F.col(c).asc_nulls_first() for c in order], "customer_key")


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension from silver customers, demographics and locations.

    Each customer is paired with every demographics and location row of the same
    customer number (compared ignoring case and trailing blanks); repeated ERP
    ids multiply the customer on purpose.  Gender comes from the CRM unless it is
    unknown there.  ``customer_key`` numbers rows by customer_id, country, gender
    and birthdate (NULLs first).  Both joins use the same key, so the customers
    are shuffled once for the two of them.
    """
    joined = join_location(join_demographics(customers, demographics), locations)
    resolved = joined.withColumn("gender", resolve_gender("cst_gndr", "gen"))
    return assign_customer_key(project_columns(resolved, CUSTOMER_COLUMNS))


PRODUCT_COLUMNS = (
    ("prd_id", "product_id"),
    ("prd_key", "product_number"),
    ("prd_nm", "product_name"),
    ("cat_id", "category_id"),
    ("category", "category"),
    ("subcategory", "subcategory"),
    ("maintenance", "maintenance"),
    ("prd_cost", "cost"),
    ("prd_line", "product_line"),
    ("prd_start_dt", "start_date"),
)


def _product_columns(products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = join_category(products, categories)
    return project_columns(joined, PRODUCT_COLUMNS + (("prd_end_dt", "_end_date"),))


def assign_product_key(df: DataFrame) -> DataFrame:
    """product_key 1..N by start date, product number (as stored) and product id,
    remaining columns as tie-breakers."""
    order = [
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ]
    return assign_sequence(df, [F.col(c).asc_nulls_first() for c in order], "product_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: open product versions with their category.

    ``product_key`` numbers rows by start date, product number (as stored) and
    product id.  A product number under two category prefixes appears twice.
    """
    projected = _product_columns(open_versions(products, "prd_end_dt"), categories).drop("_end_date")
    return assign_product_key(projected)


def product_key_lookup(dim: DataFrame, attributes=()) -> DataFrame:
    return dim.select(match_key("product_number").alias("_pn_key"), "product_key", *attributes)


def customer_key_lookup(dim: DataFrame, attributes=()) -> DataFrame:
    return dim.select(F.col("customer_id").alias("_cust_id"), "customer_key", *attributes)


def lookup_product_key(sales: DataFrame, dim_products_df: DataFrame, attributes=()) -> DataFrame:
    """``product_key`` (and ``attributes``) of every dimension row whose product number
    equals the sale's, ignoring case and trailing blanks; the open version is used."""
    lookup = product_key_lookup(dim_products_df, attributes)
    return left_lookup(sales, lookup, match_key("sls_prd_key") == F.col("_pn_key")).drop("_pn_key")


def lookup_customer_key(sales: DataFrame, dim_customer_df: DataFrame, attributes=()) -> DataFrame:
    """``customer_key`` (and ``attributes``) of every dimension row of the sale's customer id."""
    lookup = customer_key_lookup(dim_customer_df, attributes)
    return left_lookup(sales, lookup, F.col("sls_cust_id") == F.col("_cust_id")).drop("_cust_id")


def fact_sales(
    sales: DataFrame,
    dim_products_df: DataFrame,
    dim_customer_df: DataFrame,
    product_attributes: tuple[str, ...] = (),
    customer_attributes: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Sales fact: silver sales lines with product and customer surrogate keys.

    Only the key columns of each dimension are read, plus any requested
    attributes, which ride along in the same lookup joins (a report that needs
    the category then needs no second join of the facts).  A missing match
    keeps the sale with a NULL key; several matches multiply it.  The open
    product version is used whatever the order date.  Columns of the sales in
    ``keep`` come along as they are.
    """
    with_product = lookup_product_key(sales, dim_products_df, product_attributes)
    with_customer = lookup_customer_key(with_product, dim_customer_df, customer_attributes)
    return with_customer.select(
        *keep,
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attributes,
        *customer_attributes,
    )


def find_orphan_facts(fact: DataFrame, dim_customer_df: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Facts that found no customer or no product, with the columns of both dimensions.

    Fact keys are taken from the dimensions, so a non-NULL fact key always finds
    its dimension row; the orphans are exactly the facts with a NULL key.  They
    are filtered before the dimensions are joined, so only orphans are shuffled.
    """
    orphans = fact.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    customer_cols = [c for c in dim_customer_df.columns if c != "customer_key"]
    product_cols = [c for c in dim_products_df.columns if c != "product_key"]
    # Only the dimension rows some orphan points to are needed: the orphans'
    # keys (few) are shipped to the dimensions in a semi-join, so the
    # dimensions are scanned but never shuffled.
    orphan_customers = orphans.where(F.col("customer_key").isNotNull()).select(F.col("customer_key").alias("_ck")).distinct()
    orphan_products = orphans.where(F.col("product_key").isNotNull()).select(F.col("product_key").alias("_pk")).distinct()
    cust = dim_customer_df.join(orphan_customers, F.col("customer_key") == F.col("_ck"), "left_semi").select(
        F.col("customer_key").alias("_ck"), *customer_cols
    )
    prod = dim_products_df.join(orphan_products, F.col("product_key") == F.col("_pk"), "left_semi").select(
        F.col("product_key").alias("_pk"), *product_cols
    )
    joined = left_lookup(orphans, cust, F.col("customer_key") == F.col("_ck"))
    joined = left_lookup(joined, prod, F.col("product_key") == F.col("_pk"))
    return joined.select(*FACT_COLUMNS, *customer_cols, *product_cols)


def dim_product_versions(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Type-2 product dimension: every version with its validity range and current flag.

    ``history`` is the silver product table with chronological end dates.
    ``product_version_key`` numbers rows by product number, valid_from, product id.
    """
    projected = _product_columns(history, categories).select(
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        F.col("start_date").alias("valid_from"),
        F.col("_end_date").alias("valid_to"),
        F.col("_end_date").isNull().alias("is_current"),
    )
    order = [
        "product_number",
        "valid_from",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        "valid_to",
    ]
    return assign_sequence(projected, [F.col(c).asc_nulls_first() for c in order], "product_version_key")


def fact_sales_point_in_time(sales: DataFrame, versions: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Sales resolved to the product version valid on the order date, with the cost then
    in force and the gross margin.

    The join is an equi-join on the product number with the validity range as an
    extra condition, so it partitions on the product and checks the range only
    among the few versions of one product.
    """
    v = versions.select(
        match_key("product_number").alias("_pn_key"),
        "product_version_key",
        F.col("cost").alias("unit_cost"),
        "valid_from",
        "valid_to",
    )
    order_date = F.col("sls_order_dt")
    cond = (
        (match_key("sls_prd_key") == F.col("_pn_key"))
        & (F.col("valid_from") <= order_date)
        & (F.col("valid_to").isNull() | (order_date <= F.col("valid_to")))
    )
    joined = left_lookup(sales, v, cond)
    joined = left_lookup(joined, customer_key_lookup(dim_customer_df), F.col("sls_cust_id") == F.col("_cust_id"))
    margin = F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("unit_cost").cast("long")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_version_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "unit_cost",
        margin.alias("gross_margin"),
    )


def dim_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 customer history: one row per dated customer record with the period it was current.

    Records of one (id, date) collapse to one, chosen as the silver customer rule
    breaks ties; each record is valid until the day before the next later record.
    """
    dated = raw_customers.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    per_day = top_one_per_key(dated, ["cst_id", "cst_create_date"], [Order(c) for c in CUSTOMER_TIE_BREAK])
    cleaned = clean_customer_columns(per_day)
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    valid_to = F.date_sub(F.lead("cst_create_date").over(w), 1)
    return cleaned.select(
        "cst_id",
        "cst_key",
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
