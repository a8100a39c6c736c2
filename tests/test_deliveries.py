"""Sales files taken in as they land: any split into runs, replays and stops give the same fact."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries
from strata.sources.extracts import GOLD_SCHEMAS
from strata.sources.warehouse import Warehouse
from tests.test_gold_rules import rows_of

COLUMNS = (
    "src_file string, landed_at timestamp_ntz, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
    "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)


def landed(spark, rows):
    day = lambda d: dt.datetime(2024, 1, d)
    return spark.createDataFrame([(f, day(d), o, "P1", 7, 20240101, None, None, 5, 1, 5) for f, d, orders in rows for o in orders], COLUMNS)


# Invented deliveries: b repeats a's lines, A is delivered again with others, c twice with the same, d by another name.
LANDED = [("a", 1, "xxy"), ("b", 2, "yxx"), ("A ", 3, "z"), ("c", 4, "pq"), ("c", 5, "qp"), ("d", 5, "p"), ("d_2", 6, "p"), ("e", 7, "qp")]
COUNTED = sorted([("b", "x"), ("b", "x"), ("b", "y"), ("a", "z"), ("c", "p"), ("c", "q"), ("d", "p")])


@pytest.fixture()
def warehouse(spark, scratch_dir, request):
    made = Warehouse(spark, scratch_dir, f"deliveries_{abs(hash(request.node.name)) % 10**8}")
    made.create_namespaces()
    for name, row in (("dim_products", {"product_key": 1, "product_number": "P1"}), ("dim_customer", {"customer_key": 2, "customer_id": 7})):
        made.replace("gold", name, rows_of(spark, GOLD_SCHEMAS[name], [row]), GOLD_SCHEMAS[name])
    return made


def facts(df):
    rows = df.collect()
    assert all((r.product_key, r.customer_key, r.sales_amount) == (1, 2, 5) for r in rows)
    return sorted((r.source_file, r.order_number) for r in rows)


def test_one_run_and_a_repetition(spark, warehouse):
    landing = landed(spark, LANDED)
    assert facts(deliveries.ingest_sales_deliveries(warehouse, landing)) == COUNTED
    assert facts(deliveries.ingest_sales_deliveries(warehouse, landing)) == COUNTED
    assert warehouse.table("silver", deliveries.SALES).count() == landing.count()


def test_many_runs_in_any_order_leave_earlier_files_alone(spark, warehouse):
    parts = random.Random(3).sample(LANDED, len(LANDED))
    files = lambda: {r[0] for r in warehouse.table("gold", deliveries.SALES).select(F.input_file_name()).distinct().collect()}
    earlier = set()
    for k in range(0, len(parts), 3):
        out = deliveries.ingest_sales_deliveries(warehouse, landed(spark, parts[k : k + 3]))
        assert earlier < files()
        earlier = files()
    assert facts(out) == COUNTED


def test_a_stop_between_silver_and_gold(spark, warehouse, monkeypatch):
    before = facts(deliveries.ingest_sales_deliveries(warehouse, landed(spark, LANDED[:2])))
    write = Warehouse.write_load

    def stops_at_gold(self, layer, *rest):
        if layer == "gold":
            raise OSError("stopped")
        return write(self, layer, *rest)

    monkeypatch.setattr(Warehouse, "write_load", stops_at_gold)
    with pytest.raises(OSError):
        deliveries.ingest_sales_deliveries(warehouse, landed(spark, LANDED))
    assert facts(deliveries.counted_sales(warehouse)) == before
    monkeypatch.undo()
    assert facts(deliveries.ingest_sales_deliveries(warehouse, landed(spark, LANDED))) == COUNTED
    assert warehouse.table("silver", deliveries.SALES).count() == sum(len(orders) for _, _, orders in LANDED)
