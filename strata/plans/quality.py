"""Data-quality checks and profiles of the raw extracts and the gold star.

Every check is an aggregation or a filter over whole tables.  Where rows are
grouped, the grouping is combined on the map side first, so a hot key costs one
partial row per input partition; where a small result must meet a large table
(unmatched product numbers against sales), the large side is aggregated to one
row per key before the join.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import DEFAULT_AS_OF
from strata.functions import cleanse as C
from strata.functions.keys import match_key
from strata.plans.silver import clean_sales_columns
from strata.plans.star import Star

OLDEST_PLAUSIBLE_BIRTHDATE = date(1925, 1, 1)
# Calendar range accepted for sales dates.
SALES_DATE_RANGE = (date(1900, 1, 1), date(2050, 12, 31))
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
VALID_PRODUCT_LINES = ("M", "R", "S", "T")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedupe_sales_lines(sales: DataFrame) -> DataFrame:
    """One row per distinct raw sales line (NULLs equal, exact strings) with its number of copies."""
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))


def dq_customer_id_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one raw record, and the NULL id, with their record statistics.

    Whole rows are counted first (one partial row per distinct record), then
    rolled up per id: records, dated records, distinct dates and exact repeats.
    """
    rows = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = rows.groupBy("cst_id").agg(
        F.sum("_copies").cast("long").alias("records"),
        F.sum(F.when(F.col("cst_create_date").isNotNull(), F.col("_copies")).otherwise(0)).cast("long").alias("dated_records"),
        F.countDistinct("cst_create_date").alias("distinct_dates"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
    )
    return per_id.where((F.col("records") > 1) | F.col("cst_id").isNull())


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def dq_unwanted_spaces(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column of each raw table: values with outer U+0020 spaces, and blank values.

    One pass per table computes the counts of all its text columns together.
    """
    frames = []
    for name, df in tables.items():
        cols = _string_columns(df)
        aggs = []
        for c in cols:
            v = F.col(c)
            aggs.append(F.count(F.when(v != F.trim(v), 1)).alias(f"a_{c}"))
            aggs.append(F.count(F.when(F.trim(v) == "", 1)).alias(f"b_{c}"))
        counts = df.agg(*aggs)
        entries = ", ".join(f"'{c}', `a_{c}`, `b_{c}`" for c in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {entries}) as (column_name, rows_affected, blank_values)").select(
                F.lit(name).alias("table_name"), "column_name", "rows_affected", "blank_values"
            )
        )
    return _union_all(frames)


# Coded columns and the silver rule that standardises each.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status", C.decode_marital_status),
    ("crm_cust_info", "cst_gndr", C.decode_crm_gender),
    ("crm_prd_info", "prd_line", C.decode_product_line),
    ("erp_cust_az12", "gen", C.decode_erp_gender),
    ("erp_loc_a101", "cntry", C.standardize_country),
    ("erp_px_cat_g1v2", "maintenance", lambda c: F.col(c) if isinstance(c, str) else c),
)


def dq_code_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw value of the coded columns with its frequency and its silver standard value."""
    frames = []
    for table, column, rule in CODED_COLUMNS:
        counted = tables[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                "rows",
                rule(F.col("raw_value")).alias("standard_value"),
            )
        )
    return _union_all(frames)


def _date_issue(c: Column) -> Column:
    eight_chars, is_date, year, month, day = C.int_date_parts(c)
    low, high = SALES_DATE_RANGE
    parsed = F.make_date(year, month, day)
    return (
        F.when(c.isNull(), "null")
        .when(c == 0, "zero")
        .when(~eight_chars, "not_8_digits")
        .when(~is_date, "not_a_date")
        .when((parsed < F.lit(low)) | (parsed > F.lit(high)), "out_of_range")
    )


def dq_invalid_sales_dates(sales: DataFrame) -> DataFrame:
    """Unusable integer dates per date column and kind of problem, with the smallest example."""
    entries = ", ".join(f"'{c}', {c}" for c in SALES_DATE_COLUMNS)
    long = sales.selectExpr(f"stack({len(SALES_DATE_COLUMNS)}, {entries}) as (column_name, value)")
    classified = long.select("column_name", "value", _date_issue(F.col("value")).alias("issue"))
    return (
        classified.where(F.col("issue").isNotNull())
        .groupBy("column_name", "issue")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("value").cast("int").alias("example"))
    )


def dq_date_order(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they shipped or fell due, after lenient date cleaning."""
    cleaned = clean_sales_columns(sales, strict=False)
    after_ship = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
    after_due = F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    issue = F.when(after_ship & after_due, "after_both").when(after_ship, "after_ship").when(after_due, "after_due")
    return cleaned.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def dq_sales_consistency(sales: DataFrame) -> DataFrame:
    """Raw sales lines with a missing, non-positive or inconsistent amount, quantity or price,
    next to the values the silver repair gives them."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    flagged = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)
    )
    repaired = sales.where(flagged).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        C.repair_sales(s, q, p).alias("repaired_sales"),
        C.repair_price(s, q, p).alias("repaired_price"),
    )
    rs, rp = F.col("repaired_sales"), F.col("repaired_price")
    still = F.when(rs.isNotNull() & q.isNotNull() & rp.isNotNull(), rs != q * rp)
    return repaired.withColumn("still_inconsistent", still)


def dq_product_checks(products: DataFrame) -> DataFrame:
    """Raw product versions with missing or negative cost, unknown line code, a start date
    shared with another version of the same key, or no start date; one row per problem."""
    key = match_key("prd_key")
    shared = (
        products.where(F.col("prd_start_dt").isNotNull() & F.col("prd_key").isNotNull())
        .groupBy(key.alias("_k"), F.col("prd_start_dt").alias("_s"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    flagged = products.join(shared, (key == F.col("_k")) & (F.col("prd_start_dt") == F.col("_s")), "left")
    line = C.normalize_code("prd_line")
    issues = F.array(
        F.when(F.col("prd_cost").isNull(), F.lit("cost_missing")),
        F.when(F.col("prd_cost") < 0, F.lit("cost_negative")),
        F.when(line.isNull() | ~line.isin(*VALID_PRODUCT_LINES), F.lit("line_unknown")),
        F.when(F.col("_n").isNotNull(), F.lit("start_shared")),
        F.when(F.col("prd_start_dt").isNull(), F.lit("start_missing")),
    )
    return (
        flagged.select("prd_id", "prd_key", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def dq_birthdate_range(demographics: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP rows whose birth date is after the load day or before 1925-01-01."""
    b = F.col("bdate")
    issue = F.when(b > F.lit(as_of.date()), "future").when(b < F.lit(OLDEST_PLAUSIBLE_BIRTHDATE), "too_old")
    return demographics.select("cid", "bdate", issue.alias("issue")).where(F.col("issue").isNotNull())


def _unmatched(side: DataFrame, side_key: str, other: DataFrame, other_key: str, check: str) -> DataFrame:
    keys = other.where(F.col(other_key).isNotNull()).select(match_key(other_key).alias("_other")).distinct()
    missing = side.where(F.col(side_key).isNotNull()).join(keys, match_key(side_key) == F.col("_other"), "left_anti")
    return missing.groupBy(F.col(side_key).alias("customer_number")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(check).alias("check_name"), "customer_number", "rows"
    )


def dq_unmatched_customer_keys(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers present in one source system and missing from another (silver keys)."""
    return _union_all(
        [
            _unmatched(demographics, "cid", customers, "cst_key", "demographics_without_customer"),
            _unmatched(locations, "cid", customers, "cst_key", "location_without_customer"),
            _unmatched(customers, "cst_key", demographics, "cid", "customer_without_demographics"),
            _unmatched(customers, "cst_key", locations, "cid", "customer_without_location"),
        ]
    )


def dq_unmatched_category_ids(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Category ids of silver products with no category row, with affected products,
    versions and raw sales lines.  Sales are counted per product number before the join."""
    cat_keys = categories.where(F.col("id").isNotNull()).select(match_key("id").alias("_cat")).distinct()
    orphan = products.join(cat_keys, match_key("cat_id") == F.col("_cat"), "left_anti").withColumn(
        "_pn", match_key("prd_key")
    )
    per_cat = orphan.groupBy("cat_id").agg(
        F.countDistinct("_pn").alias("products"), F.count(F.lit(1)).alias("versions")
    )
    lines_per_product = (
        sales.where(F.col("sls_prd_key").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("_pn"))
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    pairs = orphan.where(F.col("_pn").isNotNull()).select("cat_id", "_pn").distinct()
    lines = (
        pairs.join(lines_per_product, "_pn")
        .groupBy("cat_id")
        .agg(F.sum("_lines").cast("long").alias("sales_lines"))
    )
    joined = per_cat.join(lines, per_cat["cat_id"].eqNullSafe(lines["cat_id"]), "left").select(
        per_cat["cat_id"], "products", "versions", F.coalesce(F.col("sales_lines"), F.lit(0)).alias("sales_lines")
    )
    return joined


def dq_dimension_key_fanout(star: Star) -> DataFrame:
    """Natural keys on more than one row of a gold dimension and the facts those rows carry."""
    cust_nk = star.dim_customer.select("customer_key", F.col("customer_id").cast("string").alias("natural_key"))
    prod_nk = star.dim_products.select("product_key", match_key("product_number").alias("natural_key"))
    # Counted by both keys once; the two sums reuse that shuffle.
    counted = star.fact_sales.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("_facts"))
    facts_per_customer = counted.groupBy("customer_key").agg(F.sum("_facts").alias("_facts"))
    facts_per_product = counted.groupBy("product_key").agg(F.sum("_facts").alias("_facts"))

    def fanout(nk: DataFrame, key: str, facts: DataFrame, dimension: str) -> DataFrame:
        dup = nk.groupBy("natural_key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        members = nk.join(dup.select("natural_key"), "natural_key").join(facts, key, "left")
        fact_rows = members.groupBy("natural_key").agg(F.coalesce(F.sum("_facts"), F.lit(0)).cast("long").alias("fact_rows"))
        return dup.join(fact_rows, "natural_key").select(
            F.lit(dimension).alias("dimension"), "natural_key", "rows", "fact_rows"
        )

    return _union_all(
        [
            fanout(cust_nk, "customer_key", facts_per_customer, "dim_customer"),
            fanout(prod_nk, "product_key", facts_per_product, "dim_products"),
        ]
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_bronze_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULLs, distinct values, range and longest text of every raw column.

    Counts, NULLs, minima, maxima and lengths come from one typed pass per table
    (so numbers and dates compare as numbers and dates).  Exact distinct counts
    come from all tables unpivoted to (table, column, value) triples: the
    triples are de-duplicated by one map-side-combined aggregation and counted
    per column, instead of expanding every row once per counted column.
    """
    stats_frames, pair_frames = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f.name)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
                _as_text(F.min(c), f.dataType).alias(f"lo{i}"),
                _as_text(F.max(c), f.dataType).alias(f"hi{i}"),
                (F.max(F.length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("int").alias(f"len{i}"),
            ]
        entries = ", ".join(f"'{f.name}', n{i}, lo{i}, hi{i}, len{i}" for i, f in enumerate(fields))
        stats_frames.append(
            df.agg(*aggs)
            .selectExpr("_rows", f"stack({len(fields)}, {entries}) as (column_name, nulls, min_value, max_value, max_length)")
            .withColumn("table_name", F.lit(name))
        )
        pairs = ", ".join(f"'{f.name}', cast(`{f.name}` as string)" for f in fields)
        pair_frames.append(
            df.selectExpr(f"stack({len(fields)}, {pairs}) as (column_name, value)").withColumn("table_name", F.lit(name))
        )
    distinct = (
        _union_all(pair_frames)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    stats = _union_all(stats_frames)
    return stats.join(distinct, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.col("_rows").alias("rows"),
        F.col("nulls").cast("long"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        "min_value",
        "max_value",
        F.col("max_length").cast("int"),
    )
