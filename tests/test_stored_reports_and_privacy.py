"""Stored reports and the erasure of customers in a small warehouse of invented records."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.config import apply_recommended_conf
from strata.plans import pipeline, privacy, report_tables, reports
from strata.plans.star import Star
from strata.sources.extracts import GOLD_SCHEMAS
from strata.sources.warehouse import Warehouse
from tests.test_pipeline import LINES, write_files


@pytest.fixture()
def loaded(spark, scratch_dir, request):
    lines = LINES | {
        "crm_cust_info": ["1,CU1,Annabella,Leeuwenhoek,M,F,2020-01-01", "1,cu1 ,Annabella,Leeuwenhoek,S,F,2021-01-01", ",CU1,Annabella,Leeuwenhoek,,,", "2,CU2,Bo,Quill,,M,2020-01-01", ",,No,Number,,,"],
        "crm_sales_details": ["SO1,PN-1,1,20210105,20210110,20210120,200,2,100", "SO2,PN-1,2,20210205,0,20210220,5,1,5", "SO3,PN-1,1,0,0,0,1,1,1"],
    }
    rejected = {"crm_cust_info": ["1,CU1,Annabella,Leeuwenhoek,S,F,2021-01-01,more"]}
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"), f"p_{request.node.name[:40]}".lower())
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")  # so that no name hides from files_with
    pipeline.build_warehouse(warehouse, write_files(os.path.join(scratch_dir, "in"), lines, rejected))
    yield warehouse
    spark.conf.set("spark.sql.parquet.compression.codec", codec)


def files_with(root, text):
    found = []
    for folder, _, names in os.walk(root):
        found += [os.path.join(folder, n) for n in names if text.encode() in open(os.path.join(folder, n), "rb").read()]
    return found


def test_erased_customers_leave_no_trace_in_any_file(spark, loaded):
    report_tables.refresh_report_tables(loaded)
    assert len(files_with(loaded.root, "Leeuwenhoek")) > 3
    requests = spark.createDataFrame([(1,), (1,), (None,), (77,)], "cst_id bigint")
    got = {(r.layer, r.table_name): (r.rows_before, r.rows_after, r.rows_masked) for r in privacy.erase_customers(loaded, requests).collect()}
    assert len(got) == 15
    assert got["bronze", "crm_cust_info"] == (5, 2, 0) and got["bronze", "crm_sales_details"] == (3, 3, 2)
    assert got["bronze", "erp_cust_az12"] == (2, 1, 0) and got["bronze", "erp_loc_a101"] == (2, 1, 0)
    assert got["silver", "crm_sales_details"] == (3, 3, 2) and got["gold", "dim_customer"] == (2, 1, 0) and got["gold", "fact_sales"] == (3, 3, 0)
    assert files_with(loaded.root, "Leeuwenhoek") == [] and len(files_with(loaded.root, "Quill")) > 3
    assert loaded.table("reports", "customer_report").count() == 1
    again = privacy.erase_customers(loaded, requests).collect()
    assert all(r.rows_before == r.rows_after and r.rows_masked == 0 for r in again)


def test_versions_of_an_earlier_run_are_named_not_deleted(spark, loaded):
    later = Warehouse(spark, loaded.root, loaded.name)
    privacy.erase_customers(later, spark.createDataFrame([(1,)], "cst_id bigint"))
    left = later.remove_old_versions()
    holding = files_with(loaded.root, "Leeuwenhoek")
    assert holding and all(any(f.startswith(folder.removeprefix("file:")) for folder in left) for f in holding)


def test_reports_are_switched_together(spark, loaded, monkeypatch):
    session = spark.newSession()
    apply_recommended_conf(session)
    later = Warehouse(session, loaded.root, loaded.name)
    got = {r.report_name: (r.row_count, r.revenue) for r in report_tables.refresh_report_tables(later).collect()}
    assert got == {"customer_report": (2, 205), "product_report": (1, 205), "sales_by_month": (3, 206)}
    read = lambda: {name: sorted(map(str, later.table("reports", name).collect())) for name in got}
    before = read()
    loaded.replace("gold", "fact_sales", loaded.table("gold", "fact_sales").limit(1), loaded.table("gold", "fact_sales").schema)
    commit, calls = Warehouse.commit_version, []

    def third_fails(self, *version):
        calls.append(version)
        if len(calls) == 3:
            raise OSError("catalog away")
        return commit(self, *version)

    monkeypatch.setattr(Warehouse, "commit_version", third_fails)
    with pytest.raises(OSError):
        report_tables.refresh_report_tables(later)
    assert read() == before


def test_sales_are_not_shuffled_for_a_few_requests(spark):
    wide = spark.range(10**7).where("id < 3").selectExpr("id AS cst_id")  # few rows, but planned as many
    found = spark.range(10**9).join(privacy.requested_ids(wide), F.col("id") == F.col("_id"), "left")
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_of_stored_facts_hold_each_fact_once(spark, scratch_dir):
    day = date(2024, 5, 1)
    sale = lambda order, product, customer, amount: (order, product, customer, day, day, day, amount, 1, amount)
    rows = [sale("SO1", 1, 1, 5), sale("SO1", 1, 1, 5), sale("SO2", 2, 1, None), sale(None, 1, None, 7), sale(None, None, 2, 9)]
    facts = spark.createDataFrame(rows, GOLD_SCHEMAS["fact_sales"])
    customers, products = (spark.createDataFrame([], GOLD_SCHEMAS[name]) for name in ("dim_customer", "dim_products"))
    star = Star(customers, products, facts)
    by_customer, by_product = reports.customer_report(star), reports.product_report(star)
    seen = by_customer.select("customer_key", "total_orders", "total_products", "total_sales", "total_quantity")
    assert sorted(map(tuple, seen.collect())) == [(1, 2, 2, 10, 3), (2, 0, 0, 9, 1)]
    seen = by_product.select("product_key", "total_orders", "total_customers", "total_sales", "total_quantity")
    assert sorted(map(tuple, seen.collect())) == [(1, 1, 1, 17, 3), (2, 1, 1, None, 1)]
    for report in (by_customer, by_product):
        assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
