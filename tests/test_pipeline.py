"""Pipeline behaviour on small hand-written extracts: reject budget, stop at the first
failure with an audit trail, atomic replacement and reruns."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, pipeline, reports
from strata.plans.star import star_from_warehouse
from strata.sources.csv import read_source_csv
from strata.sources.extracts import BRONZE_SCHEMAS, EXTRACT_LOAD_ORDER, GOLD_SCHEMAS, SILVER_SCHEMAS
from strata.sources.warehouse import ForeignTable, Warehouse

HEADERS = {
    "crm_cust_info": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
    "crm_prd_info": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
    "crm_sales_details": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
    "erp_cust_az12": "CID,BDATE,GEN",
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE",
    "erp_loc_a101": "CID,CNTRY",
}

# Invented extract lines, including padding, quotes as data and empty fields.
LINES = {
    "crm_cust_info": [
        "1,CU1, Ana ,Lee ,M,F,2020-01-01",
        "1,CU1,Ana,Lee,S,F,2021-01-01",
        "2,CU2,Bo,\"Quoted\",,m ,",
        ",CU3,No,Id,M,M,2020-01-01",
    ],
    "crm_prd_info": [
        "10,AB-CD-PN-1,Tent,100,M ,2020-01-01 00:00:00,",
        "11,AB-CD-PN-1,Tent v2,,r,2021-01-01 08:30:00,2019-01-01 00:00:00",
        "12,ZZ-QQ-PN-2,Stove,5,X,2020-06-01 00:00:00,",
    ],
    "crm_sales_details": [
        "SO1,PN-1,1,20210105,20210110,20210120,200,2,100",
        "SO1,pn-2 ,2,20210105,0,20210120,,1,5",
        "SO2,PN-9,7,2021011,20210110,,100,2,0",
    ],
    "erp_cust_az12": ["NASCU1,1980-05-05,female", "cu2,2999-01-01, M"],
    "erp_px_cat_g1v2": ["AB_CD,Camping,Tents,Yes"],
    "erp_loc_a101": ["CU-1,DE", "cu-2 , France"],
}


def write_files(root, lines=LINES, extra=None):
    files = {}
    for name in EXTRACT_LOAD_ORDER:
        folder = os.path.join(root, name)
        os.makedirs(folder)
        body = lines[name] + (extra or {}).get(name, [])
        with open(os.path.join(folder, "part-0.csv"), "w") as f:
            f.write("\r\n".join([HEADERS[name], *body]) + "\r\n")
        files[name] = folder
    return files


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), f"t{uuid.uuid4().hex[:6]}")


def test_build_and_rerun_give_the_same_tables(spark, scratch_dir, warehouse):
    files = write_files(os.path.join(scratch_dir, "in"))
    first = sorted(pipeline.build_warehouse(warehouse, files).collect())
    counts = sorted(pipeline.layer_row_counts(warehouse).collect())
    second = sorted(pipeline.build_warehouse(warehouse, files).collect())
    assert first == second
    assert counts == sorted(pipeline.layer_row_counts(warehouse).collect())
    assert len(first) == 3
    silver_customers = warehouse.table("silver", "crm_cust_info").orderBy("cst_id").collect()
    assert [(r.cst_id, r.cst_firstname, r.cst_marital_status) for r in silver_customers] == [
        (1, "Ana", "single"),
        (2, "Bo", "n/a"),
    ]
    assert silver_customers[1].cst_lastname == '"Quoted"'
    # Every session finds the views of the stored gold tables.
    other = spark.newSession()
    view = lambda name: other.table(warehouse.qualified("reporting", name))
    assert [view(name).count() for name in ("fact_sales", "dim_products", "dim_customer")] == [3, 2, 2]
    orphans = gold.find_orphan_facts(view("fact_sales"), view("dim_customer"), view("dim_products"))
    assert [r.order_number for r in orphans.collect()] == ["SO2"]  # neither its product nor its customer exists
    assert reports.order_size_distribution(star_from_warehouse(warehouse)).count() == 2


def test_reject_budget(spark, scratch_dir, warehouse):
    ten_bad = {"crm_cust_info": [f"x{i},CU9,A,B,M,F,2020-01-01" for i in range(10)]}
    files = write_files(os.path.join(scratch_dir, "ten"), extra=ten_bad)
    out = {r.table_name: r for r in pipeline.load_bronze(warehouse, files).collect()}
    assert out["crm_cust_info"].rows_loaded == 4 and out["crm_cust_info"].rows_rejected == 10
    rejects = warehouse.table("audit", "load_rejects").collect()
    assert len(rejects) == 10 and all(r.reason == "not convertible: cst_id" for r in rejects)

    eleven_bad = {"crm_prd_info": ["1,K,N,1,M,2020-01-01 00:00:00,,extra"] * 6 + ["2,K,N,notanint,M,,"] * 5}
    files = write_files(os.path.join(scratch_dir, "eleven"), extra=eleven_bad)
    run = pipeline.LoadRun(warehouse)
    with pytest.raises(pipeline.LoadFailed):
        pipeline.load_bronze(warehouse, files, run=run)
    status = {r.table_name: (r.status, r.error is not None) for r in run.audit().collect()}
    assert status["crm_cust_info"] == ("loaded", False)
    assert status["crm_prd_info"] == ("failed", True)
    assert all(status[n] == ("skipped", False) for n in EXTRACT_LOAD_ORDER[2:])
    assert warehouse.table("bronze", "crm_prd_info").count() == 0
    assert warehouse.table("audit", "load_rejects").where(F.col("run_id") == run.run_id).count() == 11


def test_blank_lines_and_control_characters(spark, scratch_dir):
    for k, body in enumerate((["a,b", "", "  "], ["c\u0001d,e", "CID,CNTRY,x"])):
        with open(os.path.join(scratch_dir, f"part-{k}.csv"), "w") as f:
            f.write("\n".join(["CID,CNTRY", *body]) + "\n")
    read = read_source_csv(spark, scratch_dir, BRONZE_SCHEMAS["erp_loc_a101"])
    assert sorted(tuple(r) for r in read.rows.collect()) == [("a", "b"), ("c\u0001d", "e")]
    assert sorted(r.line for r in read.rejects.collect()) == ["", "  ", "CID,CNTRY,x"]


def test_a_line_with_too_few_fields_is_rejected(spark, scratch_dir, warehouse):
    # Made-up broken lines: cut off, blank, not convertible, too long.
    long = "x" * 51
    broken = ["SO1,PN-1,1", "", "SO1,PN-1,one,,,,,,", f"{long},,,,,,,,x"]
    files = write_files(os.path.join(scratch_dir, "in"), extra={"crm_sales_details": broken + [",,,,,,,,"]})
    out = {r.table_name: r for r in pipeline.load_bronze(warehouse, files).collect()}
    assert (out["crm_sales_details"].rows_loaded, out["crm_sales_details"].rows_rejected) == (4, 4)
    assert warehouse.table("bronze", "crm_sales_details").where("sls_ord_num IS NULL AND sls_price IS NULL").count() == 1
    reasons = {r.line: r.reason for r in warehouse.table("audit", "load_rejects").collect()}
    assert [reasons[line] for line in broken] == [
        "expected 9 fields, found 3", "expected 9 fields, found 1", "not convertible: sls_cust_id", "too long: sls_ord_num",
    ]


def test_each_field_is_converted_once(spark, scratch_dir):
    files = write_files(scratch_dir)
    checked = read_source_csv(spark, files["crm_sales_details"], BRONZE_SCHEMAS["crm_sales_details"]).checked
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 7


def test_only_the_first_line_of_each_file_is_a_header(spark, scratch_dir):
    bodies = [["CID,CNTRY", "a,b", "CID,CNTRY"], ["cid,cntry", "c,d", "CID,CNTRY"], ["", "e,f"], ["x,y"] + [f"k{i},v" for i in range(500)] + ["x,y"]]
    for k, lines in enumerate(bodies):
        with open(os.path.join(scratch_dir, f"part-{k}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    expected = sorted(tuple(line.split(",")) for lines in bodies for line in lines[1:])
    for block in ("128m", "1000b"):  # whole files, then files of several blocks
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            read = read_source_csv(spark, scratch_dir, BRONZE_SCHEMAS["erp_loc_a101"])
            assert sorted(tuple(r) for r in read.rows.collect()) == expected
            assert read.rejects.count() == 0
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_warehouses_in_one_catalog_keep_to_their_own_tables(spark, scratch_dir, warehouse):
    schema = BRONZE_SCHEMAS["erp_loc_a101"]
    row = spark.createDataFrame([("a", "b")], schema)
    same = Warehouse(spark, warehouse.root, warehouse.name)
    warehouse.create_namespaces()
    warehouse.replace("bronze", "erp_loc_a101", row, schema)
    same.replace("bronze", "erp_loc_a101", row, schema)
    warehouse.append("bronze", "erp_loc_a101", row, schema)
    assert same.table("bronze", "erp_loc_a101").count() == 2
    other = Warehouse(spark, os.path.join(scratch_dir, "other"), warehouse.name)
    for use in (lambda: other.table("bronze", "erp_loc_a101"), lambda: other.replace("bronze", "erp_loc_a101", row, schema), lambda: other.recreate("bronze", "erp_loc_a101", schema)):
        with pytest.raises(ForeignTable):
            use()
    assert warehouse.table("bronze", "erp_loc_a101").count() == 2


def test_a_root_given_as_a_url_is_the_same_folder(spark, scratch_dir):
    schema = BRONZE_SCHEMAS["erp_loc_a101"]
    row = spark.createDataFrame([("a", "b")], schema)
    for k, root in enumerate((f"file://{scratch_dir}/wh", f"file:{scratch_dir}/wh", f"{scratch_dir}/wh")):
        warehouse = Warehouse(spark, root, f"u{k}_{uuid.uuid4().hex[:6]}")
        warehouse.create_namespaces()
        warehouse.append("bronze", "erp_loc_a101", row, schema)
        warehouse.append("bronze", "erp_loc_a101", row, schema)
        assert warehouse.table("bronze", "erp_loc_a101").count() == 2


def test_export_replaces_the_earlier_one(spark, warehouse):
    fact = lambda *days: spark.createDataFrame([(day,) for day in days], "day string").select(
        *[(F.to_date("day") if f.name == "order_date" else F.lit(None).cast(f.dataType)).alias(f.name) for f in GOLD_SCHEMAS["fact_sales"].fields]
    )
    pipeline.export_fact_sales_by_month(warehouse, fact("2020-01-05"))
    again = pipeline.export_fact_sales_by_month(warehouse, fact("2021-02-01", "2021-02-01", None))
    assert sorted((r.order_year or 0, r.order_month or 0) for r in again.collect()) == [(0, 0), (2021, 2), (2021, 2)]


def test_impossible_date_fails_silver_and_keeps_later_tables(spark, scratch_dir, warehouse):
    files = write_files(os.path.join(scratch_dir, "ok"))
    pipeline.build_warehouse(warehouse, files)
    before = warehouse.table("silver", "erp_cust_az12").collect()
    bad = {"crm_sales_details": ["SO3,PN-1,1,20230231,20230301,20230310,10,1,10"]}
    files = write_files(os.path.join(scratch_dir, "bad"), extra=bad)
    pipeline.load_bronze(warehouse, files)
    run = pipeline.LoadRun(warehouse)
    with pytest.raises(pipeline.LoadFailed):
        pipeline.load_silver(warehouse, run=run)
    status = {r.table_name: r.status for r in run.audit().collect()}
    assert status["crm_sales_details"] == "failed" and status["erp_cust_az12"] == "skipped"
    assert warehouse.table("silver", "erp_cust_az12").collect() == before
    lenient = pipeline.load_silver(warehouse, strict=False)
    assert {r.status for r in lenient.collect()} == {"loaded"}
    dates = warehouse.table("silver", "crm_sales_details").where(F.col("sls_ord_num") == "SO3").first()
    assert dates.sls_order_dt is None and dates.sls_ship_dt is not None


def test_failed_gold_publish_keeps_previous_gold(spark, scratch_dir, warehouse):
    files = write_files(os.path.join(scratch_dir, "in"))
    pipeline.build_warehouse(warehouse, files)
    before = sorted(warehouse.table("gold", "fact_sales").collect())
    spark.sql(f"DROP TABLE {warehouse.qualified('silver', 'erp_loc_a101')}")
    with pytest.raises(Exception):
        pipeline.publish_gold(warehouse)
    assert sorted(warehouse.table("gold", "fact_sales").collect()) == before
    warehouse.replace("silver", "erp_loc_a101", spark.createDataFrame([], SILVER_SCHEMAS["erp_loc_a101"]), SILVER_SCHEMAS["erp_loc_a101"])


def test_recreate_layer_tables_empties_every_table(spark, scratch_dir, warehouse):
    files = write_files(os.path.join(scratch_dir, "in"))
    pipeline.build_warehouse(warehouse, files)
    listing = pipeline.recreate_layer_tables(warehouse)
    assert listing.where("layer = 'gold' and table_name = 'dim_products'").count() == 11
    assert {r.row_count for r in pipeline.layer_row_counts(warehouse).collect()} == {0}


def test_tables_are_stored_with_zstd(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, "zstd_" + uuid.uuid4().hex[:8])
    exported = pipeline.export_fact_sales_by_month(warehouse, spark.createDataFrame([], GOLD_SCHEMAS["fact_sales"]).unionAll(
        spark.createDataFrame([("SO1", 1, 1, None, None, None, 5, 1, 5)], GOLD_SCHEMAS["fact_sales"])
    ))
    assert exported.count() == 1 and all(f.endswith(".zstd.parquet") for f in exported.inputFiles())
