"""Physical plan properties that matter at scale: no Python in the data path, narrow
silver builders, pushed-down filters, pruned columns, and no single-partition exchange
of table rows."""

import contextlib
import io
import re

import pytest

from strata.plans import jobs, silver
from strata.plans.star import star_from_extracts
from strata.sources.extracts import read_extract
from strata.plans import reports


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def sections(text: str) -> list[str]:
    return re.split(r"\n(?=\(\d+\) )", text)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name", ["silver_crm_sales_details", "dim_customer", "fact_sales", "customer_report", "sales_rollup_cube", "rfm_scores"]
)
def test_no_python_in_the_data_path(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
def test_narrow_silver_builders_do_not_shuffle(spark, sf0001, name):
    built = silver.SILVER_BUILDERS[name](read_extract(spark, sf0001, name))
    assert "Exchange" not in plan_text(built)


def test_null_id_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(silver.silver_crm_cust_info(read_extract(spark, sf0001, "crm_cust_info")))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    star = star_from_extracts(spark, sf0001)
    text = plan_text(reports.sales_by_month(star))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "sls_ord_num" in line]
    assert schemas and all("sls_ship_dt" not in s and "sls_due_dt" not in s for s in schemas)


@pytest.mark.parametrize("name", ["dim_customer", "dim_products", "rfm_scores"])
def test_single_partition_exchanges_carry_only_partition_counts(spark, sf0001, name):
    star = star_from_extracts(spark, sf0001)
    df = reports.rfm_scores(star) if name == "rfm_scores" else getattr(star, name)
    text = plan_text(df)
    single = [s for s in sections(text) if "Arguments: SinglePartition" in s]
    assert single
    for section in single:
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", section).group(1)
        assert {re.sub(r"#\d+L?", "", c.strip()) for c in inputs.split(",")} <= {"_part", "_rows"}, section


def test_a_small_dimension_is_broadcast_and_the_facts_stay_in_place(spark, sf0001):
    plan = star_from_extracts(spark, sf0001).fact_sales._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_builds_are_compared_without_spelling_out_every_sale(spark, sf0001):
    text = plan_text(jobs.compare_gold_builds(spark, sf0001))
    dealt = re.findall(r"hashpartitioning\((order_number[^)]*)\)", text)
    assert dealt and not any("product_name" in keys or "country" in keys for keys in dealt)


def test_a_task_reads_a_bounded_part_of_a_table(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    spark.range(6_000_000).selectExpr("xxhash64(id) AS n").coalesce(1).write.parquet(path)  # some 48 MB
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
