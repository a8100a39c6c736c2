"""Reports over the gold star: trends, rankings, segments, cohorts and fulfilment.

All reports read the sales fact and join the dimensions by surrogate key (a
NULL key finds no row).  Revenue is the sum of ``sales_amount`` ignoring NULLs,
repeated fact rows counted each time.  Aggregations are combined on the map
side before any shuffle; windows run either per customer or product over
already-aggregated rows, or over one row per month, so none of them gathers the
raw facts into one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import assign_sequence
from strata.plans.star import Star

# Reference day for ages, recency and "months since" figures.
REPORT_DATE = date(2025, 1, 1)


def revenue(c: str = "sales_amount") -> Column:
    return F.sum(c).cast("long")


def month_of(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that month differences are plain subtraction."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def month_diff(start: str | Column, end: str | Column) -> Column:
    """12 x (year difference) + (month difference)."""
    return (month_index(end) - month_index(start)).cast("int")


def whole_years(birth: str | Column, on: date = REPORT_DATE) -> Column:
    """Completed years of age on ``on``."""
    b = F.col(birth) if isinstance(birth, str) else birth
    before_birthday = (F.month(b) > on.month) | ((F.month(b) == on.month) & (F.dayofmonth(b) > on.day))
    return (F.lit(on.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _with_product(star: Star, *cols: str) -> DataFrame:
    return star.fact_with(product=cols)


def _with_customer(star: Star, *cols: str) -> DataFrame:
    return star.fact_with(customer=cols)


def _totals_and_counts(star: Star, facts: DataFrame, key: str, totals: list[Column], counts: list[Column]) -> DataFrame:
    """``totals`` and the distinct ``counts`` of the facts per ``key`` (never NULL).

    In one aggregation, a task holds every fact once per counted column, each time beside
    all totals.  Stored facts are cheap to read again, so there each count is an aggregation
    of its own that holds only the key and the counted column; facts that come out of
    lookup joins are gone through once.
    """
    if star.sales is not None:
        return facts.groupBy(key).agg(*totals, *counts)
    out = facts.groupBy(key).agg(*totals)
    for count in counts:
        out = out.join(facts.groupBy(key).agg(count), key)
    return out


# Trends ----------------------------------------------------------------------


def sales_by_month(star: Star) -> DataFrame:
    """Revenue, customers, orders and units per order month (NULL dates form one row)."""
    return (
        star.fact_sales.groupBy(month_of("order_date").alias("order_month"))
        .agg(
            revenue().alias("revenue"),
            F.countDistinct("customer_key").alias("customers"),
            F.countDistinct("order_number").alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def running_total_sales(star: Star) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals.

    The windows run over one row per month, so their single partition holds at
    most a few hundred rows whatever the data volume.
    """
    monthly = (
        star.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(revenue().alias("revenue"))
    )
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(*upto)
    total = Window.orderBy("order_month").rowsBetween(*upto)
    return monthly.select(
        "order_month",
        "revenue",
        F.sum("revenue").over(ytd).cast("long").alias("year_to_date"),
        F.sum("revenue").over(total).cast("long").alias("running_total"),
    )


def moving_average_price(star: Star) -> DataFrame:
    """Monthly mean selling price and its mean over this and the two previous calendar months."""
    monthly = (
        star.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(F.avg("price").alias("avg_price"))
    )
    w = Window.orderBy(month_index("order_month")).rangeBetween(-2, 0)
    return monthly.select("order_month", "avg_price", F.avg("avg_price").over(w).alias("moving_avg_3"))


def order_fulfillment_times(star: Star) -> DataFrame:
    """Days from order to shipment per order month."""
    shipped = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    within = F.when((days >= 0) & (days <= 7), 1).otherwise(0)
    return shipped.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.min(days).cast("int").alias("min_days"),
        F.avg(within).alias("within_7_days"),
    )


def late_shipments(star: Star) -> DataFrame:
    """Lines shipped after their due date, per order month."""
    facts = star.fact_sales.where(F.col("order_date").isNotNull())
    late = F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull() & (F.col("shipping_date") > F.col("due_date"))
    counted = facts.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("sales_amount"))), F.lit(0)).cast("long").alias("late_revenue"),
    )
    return counted.select("order_month", "lines", "late_lines", ratio(F.col("late_lines"), F.col("lines")).alias("late_share"), "late_revenue")


# Breakdowns ------------------------------------------------------------------


def sales_by_category(star: Star) -> DataFrame:
    """Revenue, units, lines and products per category and subcategory of the fact's product."""
    return (
        _with_product(star, "category", "subcategory")
        .groupBy("category", "subcategory")
        .agg(
            revenue().alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("product_key").alias("products"),
        )
    )


def sales_by_country(star: Star) -> DataFrame:
    """Revenue, customers and orders per customer country, exactly as stored."""
    grouped = _with_customer(star, "country").groupBy("country").agg(
        revenue().alias("revenue"),
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
    )
    return grouped.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def _band(age: Column, bands, top: str, unknown: str | None) -> Column:
    expr = F.when(age.isNull(), F.lit(unknown))
    for upper, label in bands:
        expr = expr.when(age < upper, label)
    return expr.otherwise(top)


def sales_by_customer_profile(star: Star) -> DataFrame:
    """Revenue and customers per gender, marital status and age band."""
    facts = _with_customer(star, "gender", "status", "birthdate")
    band = _band(whole_years("birthdate"), AGE_BANDS, "65+", "unknown")
    grouped = facts.groupBy("gender", "status", band.alias("age_band")).agg(
        F.countDistinct("customer_key").alias("customers"),
        revenue().alias("revenue"),
    )
    return grouped.withColumn("revenue_per_customer", ratio(F.col("revenue"), F.col("customers")))


def category_share_of_sales(star: Star) -> DataFrame:
    """Each category's share of all revenue; the total is a window over the category rows."""
    per_category = _with_product(star, "category").groupBy("category").agg(revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return per_category.select("category", "revenue", ratio(F.col("revenue"), total).alias("share"))


def sales_rollup_cube(star: Star) -> DataFrame:
    """Revenue and lines for every combination of category, country and order year,
    with ``level`` telling rolled-up columns (4 category, 2 country, 1 year) from NULL values.

    Facts are summed by the three columns first, so that only those few rows are repeated
    for the eight combinations."""
    joined = star.fact_with(product=("category",), customer=("country",))
    finest = joined.groupBy("category", "country", F.year("order_date").alias("order_year")).agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return (
        finest.cube("category", "country", "order_year")
        .agg(F.grouping_id().cast("int").alias("level"), revenue("revenue").alias("revenue"), F.sum("lines").alias("lines"))
        .select("category", "country", F.col("order_year").cast("int"), "level", "revenue", "lines")
    )


def order_size_distribution(star: Star) -> DataFrame:
    """Orders by number of lines, with their mean revenue and units."""
    orders = (
        star.fact_sales.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("rev"), F.sum("quantity").alias("units"))
    )
    sizes = orders.groupBy(F.col("n").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("rev").alias("avg_order_revenue"),
        F.avg("units").alias("avg_units"),
    )
    share = ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy(F.lit(0))))
    return sizes.select("lines_per_order", "orders", share.alias("share"), "avg_order_revenue", "avg_units")


# Rankings --------------------------------------------------------------------


def _top_ten(per_key: DataFrame, key: str) -> DataFrame:
    """The ten keys first by revenue (descending) and key; ranks 1-10.

    ``orderBy().limit()`` plans a per-partition top-10 followed by a merge of
    those few rows, so the full key set is never sorted in one task.
    """
    top = per_key.orderBy(F.col("revenue").desc_nulls_last(), F.col(key).asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_products_by_revenue(star: Star) -> DataFrame:
    per_product = (
        star.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(revenue().alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    )
    top = _top_ten(per_product, "product_key")
    dim = star.dim_products.select("product_key", "product_number", "product_name", "category")
    return top.join(dim, "product_key", "left").select(
        "rank", "product_key", "product_number", "product_name", "category", "revenue", "units"
    )


def top_customers_by_revenue(star: Star) -> DataFrame:
    per_customer = (
        star.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(revenue().alias("revenue"), F.countDistinct("order_number").alias("orders"))
    )
    top = _top_ten(per_customer, "customer_key")
    dim = star.dim_customer.select("customer_key", "customer_number", "firstname", "lastname")
    return top.join(dim, "customer_key", "left").select(
        "rank", "customer_key", "customer_number", "firstname", "lastname", "revenue", "orders"
    )


def product_yoy_performance(star: Star) -> DataFrame:
    """Yearly revenue per product name against its own mean and the previous calendar year."""
    facts = _with_product(star, "product_name").where(
        F.col("order_date").isNotNull() & F.col("product_key").isNotNull()
    )
    yearly = facts.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name").agg(
        revenue().alias("revenue")
    )
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    prev_year = F.lag("order_year").over(ordered)
    prev_rev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(ordered))
    out = yearly.select(
        "order_year",
        "product_name",
        "revenue",
        F.avg("revenue").over(by_name).alias("avg_revenue"),
        prev_rev.cast("long").alias("prev_revenue"),
    )
    diff = F.col("revenue") - F.col("avg_revenue")
    change = F.col("revenue") - F.col("prev_revenue")
    return out.select(
        "order_year",
        "product_name",
        "revenue",
        "avg_revenue",
        diff.alias("diff_from_avg"),
        F.when(diff > 0, "Above Avg").when(diff < 0, "Below Avg").otherwise("Avg").alias("vs_avg"),
        "prev_revenue",
        change.alias("yoy_change"),
        F.when(F.col("prev_revenue").isNull(), F.lit(None).cast("string"))
        .when(change > 0, "Increase")
        .when(change < 0, "Decrease")
        .otherwise("No Change")
        .alias("direction"),
    )


# Customers -------------------------------------------------------------------


def _customer_activity(star: Star) -> DataFrame:
    """Per customer key: revenue, orders, quantity, products, first and last order date."""
    facts = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    totals = [
        revenue().alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    counts = [F.countDistinct("order_number").alias("total_orders"), F.countDistinct("product_key").alias("total_products")]
    return _totals_and_counts(star, facts, "customer_key", totals, counts)


def customer_segment(lifespan: Column, spend: Column) -> Column:
    """VIP: a year or more of history and spend above 5000; Regular: a year or more; else New."""
    return F.when((lifespan >= 12) & (spend > 5000), "VIP").when(lifespan >= 12, "Regular").otherwise("New")


def customer_segments(star: Star) -> DataFrame:
    activity = _customer_activity(star)
    seg = customer_segment(month_diff("first_order_date", "last_order_date"), F.col("total_sales"))
    return activity.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").cast("long").alias("revenue")
    )


CUSTOMER_AGE_GROUPS = ((20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"))


def customer_report(star: Star) -> DataFrame:
    """One row of purchase KPIs per customer key."""
    activity = _customer_activity(star)
    dim = star.dim_customer.select("customer_key", "customer_number", "firstname", "lastname", "birthdate")
    joined = activity.join(dim, "customer_key", "left")
    lifespan = month_diff("first_order_date", "last_order_date")
    age = whole_years("birthdate")
    return joined.select(
        "customer_key",
        "customer_number",
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("customer_name"),
        age.alias("age"),
        _band(age, CUSTOMER_AGE_GROUPS, "50 and above", None).alias("age_group"),
        customer_segment(lifespan, F.col("total_sales")).alias("segment"),
        "last_order_date",
        month_diff(F.col("last_order_date"), F.lit(REPORT_DATE)).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        ratio(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales").cast("double"))
        .otherwise(ratio(F.col("total_sales"), lifespan))
        .alias("avg_monthly_spend"),
    )


def product_report(star: Star) -> DataFrame:
    """One row of sales KPIs per product key."""
    facts = star.fact_sales.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    unit_price = F.when(
        (F.col("quantity") != 0) & F.col("sales_amount").isNotNull(),
        ratio(F.col("sales_amount"), F.col("quantity")),
    )
    totals = [
        F.max("order_date").alias("last_sale_date"),
        F.min("order_date").alias("first_sale_date"),
        revenue().alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.avg(unit_price).alias("avg_selling_price"),
    ]
    counts = [F.countDistinct("order_number").alias("total_orders"), F.countDistinct("customer_key").alias("total_customers")]
    activity = _totals_and_counts(star, facts, "product_key", totals, counts)
    dim = star.dim_products.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = activity.join(dim, "product_key", "left")
    lifespan = month_diff("first_sale_date", "last_sale_date")
    total = F.col("total_sales")
    return joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        month_diff(F.col("last_sale_date"), F.lit(REPORT_DATE)).alias("recency"),
        F.when(total > 50000, "High-Performer").when(total >= 10000, "Mid-Range").otherwise("Low-Performer").alias("segment"),
        lifespan.alias("lifespan"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "avg_selling_price",
        ratio(total, F.col("total_orders")).alias("avg_order_revenue"),
        F.when(lifespan == 0, total.cast("double")).otherwise(ratio(total, lifespan)).alias("avg_monthly_revenue"),
    )


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Rows of the product dimension per cost band."""
    cost = F.col("cost")
    band = (
        F.when(cost.isNull(), "unknown")
        .when(cost < 100, "Below 100")
        .when(cost <= 500, "100-500")
        .when(cost <= 1000, "500-1000")
        .otherwise("Above 1000")
    )
    return products.groupBy(band.alias("cost_range")).agg(F.count(F.lit(1)).alias("products"))


def _customer_months(star: Star) -> DataFrame:
    """One row per customer key and order month with that month's revenue, and the
    customer's first order month (a window over a customer's months only)."""
    facts = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    months = facts.groupBy("customer_key", month_of("order_date").alias("order_month")).agg(
        revenue().alias("revenue")
    )
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    return months.withColumn("first_month", first)


def new_vs_returning_customers(star: Star) -> DataFrame:
    months = _customer_months(star)
    is_new = F.col("order_month") == F.col("first_month")
    return months.groupBy("order_month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("long").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast("long").alias("returning_revenue"),
    )


def monthly_cohort_retention(star: Star) -> DataFrame:
    """Share of each first-purchase cohort ordering again in each later month."""
    months = _customer_months(star)
    active = months.groupBy(
        F.col("first_month").alias("cohort_month"),
        month_diff("first_month", "order_month").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    sized = active.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_intervals(star: Star) -> DataFrame:
    """Gaps in days between successive distinct order dates of each repeat customer."""
    days = (
        star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    gaps = days.withColumn("gap", gap)
    per_customer = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return per_customer.where(F.col("order_days") >= 2)


def _ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """ntile(tiles) of a 1-based position among ``total`` rows: groups of sizes that
    differ by at most one, larger groups first."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Quintiles need each customer's global position in three orders; positions
    come from the range-partitioned numbering, not from a single-partition
    ``ntile`` window.
    """
    facts = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per_customer = facts.groupBy("customer_key").agg(
        F.datediff(F.lit(REPORT_DATE), F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_number").alias("frequency"),
        revenue().alias("monetary"),
    )
    r = assign_sequence(per_customer, [F.col("recency_days").desc_nulls_last(), F.col("customer_key")], "_r", first=False)
    # The numbered rows are read back from the checkpoint, so counting them is cheap.
    customers = F.lit(r.count())
    f = assign_sequence(r, [F.col("frequency").asc_nulls_first(), F.col("customer_key")], "_f", first=False)
    m = assign_sequence(f, [F.col("monetary").asc_nulls_first(), F.col("customer_key")], "_m", first=False)
    scores = m.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        _ntile_from_position(F.col("_r"), customers, 5).alias("r_score"),
        _ntile_from_position(F.col("_f"), customers, 5).alias("f_score"),
        _ntile_from_position(F.col("_m"), customers, 5).alias("m_score"),
    )
    return scores.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def fact_customer_month(star: Star, last_month: date = date(2024, 12, 31)) -> DataFrame:
    """Each customer's purchases of the month and to date, for every month from the first
    purchase to ``last_month`` (its last day), months without purchases included.

    An order with lines in several months counts in each of them, but once to date.  Facts
    shrink to one row per customer and month before any window; a month without purchases
    is filled in from the row before it.
    """
    known = F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(last_month))
    facts = star.fact_sales.where(known).select("customer_key", "order_number", "sales_amount", "order_date", F.last_day("order_date").alias("month_end"))
    orders = facts.groupBy("customer_key", "order_number", "month_end").agg(F.sum("sales_amount").alias("revenue"), F.max("order_date").alias("last"))
    first = F.col("month_end") == F.min("month_end").over(Window.partitionBy("customer_key", "order_number"))
    months = orders.withColumn("first", first).groupBy("customer_key", "month_end").agg(
        F.count("order_number").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.count(F.when(F.col("first"), F.col("order_number"))).alias("new_orders"),
        F.max("last").alias("last_order_date"),
    )
    in_time = Window.partitionBy("customer_key").orderBy("month_end")
    to_date = in_time.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(in_time), "month"), -1), F.trunc(F.lit(last_month), "month"))
    running = months.select(
        "customer_key", "month_end", "orders", "revenue", "last_order_date",
        F.sum("new_orders").over(to_date).alias("orders_to_date"), F.sum("revenue").over(to_date).alias("revenue_to_date"), until.alias("until"),
    )
    month = F.explode(F.sequence(F.trunc("month_end", "month"), "until", F.expr("interval 1 month"))).alias("month")
    filled = running.select("*", month).withColumn("bought", F.last_day("month") == F.col("month_end"))
    return filled.select(
        "customer_key", F.last_day("month").alias("month_end"),
        F.when(F.col("bought"), F.col("orders")).otherwise(0).alias("orders"),
        F.when(F.col("bought"), F.col("revenue")).otherwise(0).alias("revenue"),
        "orders_to_date", "revenue_to_date", "last_order_date",
        F.datediff(F.last_day("month"), "last_order_date").alias("days_since_order"),
    )
