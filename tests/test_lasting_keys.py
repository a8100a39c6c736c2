"""Refreshes of gold whose keys never change, on a few invented records."""

import pytest
from pyspark.sql import functions as F

from strata.plans import lasting_keys
from strata.sources.extracts import BRONZE_SCHEMAS
from strata.sources.warehouse import Warehouse
from tests.test_gold_rules import rows_of


@pytest.fixture()
def refresh(spark, scratch_dir, request):
    warehouse = Warehouse(spark, scratch_dir, f"keys_{request.node.name}".lower())

    def run(batch, customers=(), products=(), sales=()):
        make = lambda name, rows: rows_of(spark, BRONZE_SCHEMAS[name], rows) if rows else spark.createDataFrame([], BRONZE_SCHEMAS[name])
        facts = lasting_keys.refresh_with_stable_keys(
            warehouse, batch, make("crm_cust_info", [{"cst_id": c, "cst_firstname": f"in {batch}", "cst_create_date": f"202{batch[0]}-01-01"} for c in customers]),
            make("crm_prd_info", [{"prd_id": 1, "prd_key": f"AB-CD-{p}"} for p in products]),
            make("crm_sales_details", [{"sls_ord_num": o, "sls_prd_key": p, "sls_cust_id": c, "sls_order_dt": 0} for o, p, c in sales]),
        )
        return sorted((r.order_number, r.product_key, r.customer_key) for r in facts.fillna(-1).collect())

    run.warehouse = warehouse
    return run


def test_keys_stay_and_earlier_sales_get_theirs(refresh):
    first = refresh("1", [30, 10], ["P2", "P1"], [("a", "p1 ", 10), ("b", "P9", 20), ("b", "P9", 20), ("c", None, 99), ("d", "P2", None)])
    assert first == [("a", 1, 1), ("b", -1, -1), ("b", -1, -1), ("c", -1, -1), ("d", 2, -1)]
    second = refresh("2", [20, 10, None], ["P0"], [("e", "P0", 30)])
    assert second == [("a", 1, 1), ("b", -1, 3), ("b", -1, 3), ("c", -1, -1), ("d", 2, -1), ("e", 3, 2)]
    third = refresh("3", [5], ["P9", "p2"], [])
    assert third == [("a", 1, 1), ("b", 4, 3), ("b", 4, 3), ("c", -1, -1), ("d", 2, -1), ("e", 3, 2)]
    assert refresh("2", [1], ["P5"], [("x", "P1", 1)]) == third  # a batch counts once
    names = {r.customer_id: (r.customer_key, r.firstname) for r in refresh.warehouse.table("gold", "lasting_customers").collect()}
    assert names == {10: (1, "in 2"), 30: (2, "in 1"), 20: (3, "in 2"), 5: (4, "in 3")}


def test_a_stopped_refresh_leaves_no_trace_and_can_be_repeated(refresh, monkeypatch):
    before = refresh("1", [1], ["P1"], [("a", "P1", 1), ("b", "P2", 2)])
    replace = Warehouse.replace

    def fails_at_the_ledger(self, layer, table, *rest):
        if table == lasting_keys.LOADS:
            raise OSError("disk full")
        return replace(self, layer, table, *rest)

    monkeypatch.setattr(Warehouse, "replace", fails_at_the_ledger)
    with pytest.raises(OSError):
        refresh("2", [2], ["P2"], [("c", "P2", 2)])
    assert sorted((r.order_number, r.product_key, r.customer_key) for r in lasting_keys.lasting_sales(refresh.warehouse).fillna(-1).collect()) == before
    monkeypatch.undo()
    assert refresh("2", [2], ["P2"], [("c", "P2", 2)]) == [("a", 1, 1), ("b", 2, 2), ("c", 2, 2)]


def test_final_lines_are_written_once(refresh):
    refresh("1", [1], ["P1"], [("a", "P1", 1), ("b", "P1", 7)])
    files = lambda: {r[0] for r in refresh.warehouse.table("gold", "lasting_sales").where(~F.col("waiting")).select(F.input_file_name()).distinct().collect()}
    earlier = files()
    refresh("2", [7], [], [("c", "P1", 1)])
    assert earlier and earlier < files()


def test_sales_are_not_sorted_to_part_waiting_lines(spark, refresh):
    refresh("1", [1], ["P1"], [("a", "P1", 1)])
    table = refresh.warehouse.qualified("gold", "lasting_sales")
    columns = ", ".join(c for c in lasting_keys.SALES_SCHEMA.names if c not in ("load", "waiting"))
    insert = f"INSERT INTO {table} PARTITION (load = 9, waiting) SELECT {columns}, waiting FROM {table}"
    plan = spark.sql(f"EXPLAIN {insert}").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
