"""Cleansing rules and table operators on small invented rows with hand-worked answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.keys import match_key
from strata.operators.numbering import assign_sequence
from strata.plans import gold, silver


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, rule, values, dtype="string"):
    df = one_column(spark, values, dtype).withColumn("_i", F.monotonically_increasing_id())
    return [r.out for r in df.select("_i", rule(F.col("v")).alias("out")).orderBy("_i").collect()]


def test_trim_name(spark):
    assert apply(spark, C.trim_name, [" Ana ", "A  B", None, "\tTab "]) == ["Ana", "A  B", None, "\tTab"]


def test_code_decoders(spark):
    assert apply(spark, C.decode_marital_status, ["M", " s ", "Married", None]) == ["Married", "single", "n/a", "n/a"]
    assert apply(spark, C.decode_crm_gender, ["m", "F ", "Female", None]) == ["Male", "Female", "n/a", "n/a"]
    assert apply(spark, C.decode_product_line, ["M ", "r", "S ", "T", "X", None]) == [
        "Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a",
    ]
    assert apply(spark, C.decode_erp_gender, ["female", " F", "MALE ", " ", None, "Woman"]) == [
        "Female", "Female", "Male", "n/a", "n/a", "n/a",
    ]


def test_product_key_split(spark):
    assert apply(spark, C.extract_category_id, ["AA-BB-PN-1", "A-B", None]) == ["AA_BB", "A_B", None]
    assert apply(spark, C.extract_product_number, ["AA-BB-PN-1", "A-B", None]) == ["PN-1", "", None]


def test_cost_and_start(spark):
    assert apply(spark, C.default_cost, [None, -5, 7], "int") == [0, -5, 7]
    got = apply(spark, C.truncate_to_date, [dt.datetime(2020, 3, 1, 23, 59, 59), None], "timestamp_ntz")
    assert got == [dt.date(2020, 3, 1), None]


def test_int_dates(spark):
    values = [20120229, 0, 2013011, 201301011, None, 19000101]
    expected = [dt.date(2012, 2, 29), None, None, None, None, dt.date(1900, 1, 1)]
    assert apply(spark, lambda c: C.parse_int_date(c, strict=True), values, "int") == expected
    lenient = apply(spark, lambda c: C.parse_int_date(c, strict=False), [20130231, -2013011, 20210431, 20000229], "int")
    assert lenient == [None, None, None, dt.date(2000, 2, 29)]
    for bad in (20130231, -2013011, 19000229):
        with pytest.raises(Exception, match="not a calendar date"):
            apply(spark, lambda c: C.parse_int_date(c, strict=True), [bad], "int")


REPAIRS = [
    # sales, qty, price -> sales, price
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((90, 2, -50), (100, 45)),
    ((100, 2, 0), (0, 50)),
    ((None, 2, -50), (100, None)),
    ((None, 2, None), (None, None)),
    ((100, 0, None), (100, None)),
    ((100, None, 50), (100, 50)),
    ((100, -2, 50), (-100, 50)),
]


def test_sales_and_price_repair_read_the_raw_row(spark):
    rows = [r[0] for r in REPAIRS]
    df = spark.createDataFrame(rows, "s int, q int, p int").withColumn("_i", F.monotonically_increasing_id())
    got = df.select(
        "_i", C.repair_sales("s", "q", "p").alias("s2"), C.repair_price("s", "q", "p").alias("p2")
    ).orderBy("_i").collect()
    assert [(r.s2, r.p2) for r in got] == [r[1] for r in REPAIRS]


def test_erp_ids_dates_and_countries(spark):
    assert apply(spark, C.strip_id_prefix, ["NASCU1", "nasCU1", "NASNAS1", " NAS1", "NAS", None]) == [
        "CU1", "CU1", "NAS1", " NAS1", "", None,
    ]
    as_of = dt.datetime(2025, 1, 1, 12)
    dates = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(1900, 1, 1)]
    assert apply(spark, lambda c: C.null_future_date(c, as_of), dates, "date") == [dates[0], None, dates[2]]
    assert apply(spark, C.remove_id_separators, ["CU-00-1", None]) == ["CU001", None]
    assert apply(spark, C.standardize_country, ["de", "US", " USA", " ", None, " France", ""]) == [
        "Germany", "United States", "United States", "n/a", "n/a", " France", "n/a",
    ]


def test_resolve_gender_and_match_key(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r[0] for r in df.select(C.resolve_gender("crm", "erp")).collect()] == ["Male", "Female", "n/a"]
    keys = spark.createDataFrame([("cu-1 ",), ("CU-1",), ("Cu-1\t",)], "k string")
    assert [r[0] for r in keys.select(match_key("k")).collect()] == ["CU-1", "CU-1", "CU-1\t"]


def test_current_customer_record(spark):
    rows = [
        (1, "CU1", "a", "x", "M", "F", dt.date(2020, 1, 1)),
        (1, "CU1", "b", "x", "M", "F", dt.date(2020, 2, 1)),
        (1, "CU1", "c", "x", "M", "F", None),
        (2, "CU2", "d", "y", "S", "M", None),
        (None, "CU3", "e", "z", "S", "M", dt.date(2021, 1, 1)),
        (3, "CU3b", "f", "z", "S", "M", dt.date(2021, 1, 1)),
        (3, "CU3a", "g", "z", "S", "M", dt.date(2021, 1, 1)),
        (3, None, "h", "z", "S", "M", dt.date(2021, 1, 1)),
    ]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                "cst_marital_status string, cst_gndr string, cst_create_date date")
    got = {r.cst_id: r.cst_firstname for r in silver.silver_crm_cust_info(raw).collect()}
    assert got == {1: "b", 2: "d", 3: "h"}


def test_version_end_dates_both_orders(spark):
    rows = [(1, "AA-BB-PN-1", dt.datetime(2019, 3, 1)), (2, "aa-bb-pn-1 ", dt.datetime(2020, 3, 1)), (3, "AA-BB-PN-1", dt.datetime(2021, 3, 1))]
    raw = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_start_dt timestamp_ntz").select(
        "prd_id", "prd_key", F.lit("n").alias("prd_nm"), F.lit(1).alias("prd_cost"), F.lit("M").alias("prd_line"),
        "prd_start_dt", F.lit(None).cast("timestamp_ntz").alias("prd_end_dt"),
    )
    default = {r.prd_id: r.prd_end_dt for r in silver.silver_crm_prd_info(raw).collect()}
    assert default == {1: None, 2: dt.date(2019, 2, 28), 3: dt.date(2020, 2, 29)}
    history = {r.prd_id: r.prd_end_dt for r in silver.silver_crm_prd_history(raw).collect()}
    assert history == {1: dt.date(2020, 2, 29), 2: dt.date(2021, 2, 28), 3: None}


def test_gap_free_numbering_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1009).alias("a"), (F.col("id") % 13).alias("b"), "id")
    numbered = assign_sequence(df.repartition(17), [F.col("a"), F.col("b"), F.col("id")], "k")
    got = sorted((r.k, r.a, r.b, r.id) for r in numbered.collect())
    expected = sorted((a, b, i) for a, b, i in [(r.a, r.b, r.id) for r in df.collect()])
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [g[1:] for g in got] == expected


def test_fan_out_and_orphans(spark):
    customers = spark.createDataFrame(
        [(1, "CU1", "A", "B", "n/a", "n/a", dt.date(2020, 1, 1)), (2, "CU2", "C", "D", "Married", "Male", None)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date",
    )
    demo = spark.createDataFrame([("cu1 ", None, "Female")], "cid string, bdate date, gen string")
    locs = spark.createDataFrame([("CU1", "Germany"), ("CU1", "France")], "cid string, cntry string")
    dim_c = gold.dim_customer(customers, demo, locs)
    rows = sorted((r.customer_key, r.customer_id, r.country, r.gender) for r in dim_c.collect())
    assert rows == [(1, 1, "France", "Female"), (2, 1, "Germany", "Female"), (3, 2, None, "Male")]
    products = spark.createDataFrame(
        [(10, "AA_BB", "PN-1", "p", 5, "Road", dt.date(2020, 1, 1), None), (11, "CC_DD", "PN-1", "q", 6, "Road", dt.date(2020, 1, 1), None)],
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    cats = spark.createDataFrame([("aa_bb", "C", "S", "Yes")], "id string, cat string, subcat string, maintenance string")
    dim_p = gold.dim_products(products, cats)
    assert sorted((r.product_id, r.category) for r in dim_p.collect()) == [(10, "C"), (11, None)]
    sales = spark.createDataFrame(
        [("SO1", "pn-1 ", 2), ("SO2", "PN-1", 9), ("SO3", "PN-X", 2), ("SO4", "PN-X", 9)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint",
    ).select("*", *[F.lit(None).cast(t).alias(c) for c, t in [("sls_order_dt", "date"), ("sls_ship_dt", "date"), ("sls_due_dt", "date"), ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int")]])
    fact = gold.fact_sales(sales, dim_p, dim_c)
    assert sorted(r.order_number for r in fact.collect()) == ["SO1", "SO1", "SO2", "SO2", "SO3", "SO4"]
    orphans = gold.find_orphan_facts(fact, dim_c, dim_p)
    assert sorted(r.order_number for r in orphans.collect()) == ["SO2", "SO2", "SO3", "SO4"]
