"""Reconciliation of sales layers and delivered files, worked out by hand on invented rows."""

import datetime as dt

from strata.plans.reconciliation import SALES_COLUMNS, reconcile_sales_by_source_file, reconcile_sales_layers


def test_layers_show_repairs_fan_out_and_orphans(spark):
    raw = spark.createDataFrame([(20240105, 10), (20240120, None), (20240120, -5), (0, 7), (None, 1), (20240201, None)], "sls_order_dt int, sls_sales int")
    silver = spark.createDataFrame(
        [("2024-01-05", 10), ("2024-01-20", 3), ("2024-01-20", 5), (None, 7), (None, 1), ("2024-02-01", None)], "d string, sls_sales int"
    ).selectExpr("cast(d as date) sls_order_dt", "sls_sales")
    fact = spark.createDataFrame(
        [("2024-01-05", 10, 1, 1), ("2024-01-05", 10, 1, 2), ("2024-01-20", 3, None, 1), ("2024-01-20", 5, None, None), (None, 7, 1, None), (None, 1, 1, 1), ("2024-02-01", None, 1, 1)],
        "d string, sales_amount int, product_key bigint, customer_key bigint",
    ).selectExpr("cast(d as date) order_date", "sales_amount", "product_key", "customer_key")
    got = {r[0]: tuple(r)[1:] for r in reconcile_sales_layers(raw, silver, fact).collect()}
    assert got == {
        dt.date(2024, 1, 1): (3, 3, 4, 5, 18, 28, 13, 1, 10, 2, 8),
        None: (2, 2, 2, 8, 8, 8, 0, 0, 0, 1, 7),
        dt.date(2024, 2, 1): (1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_deliveries_against_their_notes(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    line = lambda order, sales=5, product="P": (order, product, 1, 20240101, None, None, sales, 1, None)
    landed = [
        ("A.csv ", day(1), [line("1"), line("1"), line("2")]),
        ("a.csv", day(2), [line("2"), line("1"), line("1")]),  # the same lines in another order
        ("b.csv", day(3), [line("1"), line("2"), line("2")]),  # other numbers of copies
        ("c.csv", day(3), [line("3", None)]),
        ("d.csv", day(3), [line(None, 5, "3")]),  # a null elsewhere than in e.csv
        ("e.csv", day(3), [line("3", 5, None)]),
    ]
    rows = [(name, at, *values) for name, at, lines in landed for values in lines]
    types = ["string", "string", "bigint", "int", "int", "int", "int", "int", "int"]
    landing = spark.createDataFrame(rows, "src_file string, landed_at timestamp_ntz, " + ", ".join(f"{c} {t}" for c, t in zip(SALES_COLUMNS, types)))
    notes = [("a.csv", day(1), 9, 9), ("A.CSV", day(2), 3, 15), ("b.csv", None, 3, 16), ("c.csv", day(1), 1, None), ("e.csv", day(1), 1, 5),
             ("f.csv", day(1), 4, 4), ("g.csv", day(1), 0, 0), ("h.csv", day(1), None, None)]
    manifest = spark.createDataFrame(notes, "file_name string, sent_at timestamp_ntz, line_count bigint, amount_total bigint")
    got = {(r.file_name, r.landed_at and r.landed_at.day): (r.lines, r.amount, r.repeat_of, r.status) for r in reconcile_sales_by_source_file(landing, manifest).collect()}
    assert got == {
        ("a.csv", 1): (3, 15, None, "complete"), ("a.csv", 2): (3, 15, "a.csv", "repeated"), ("b.csv", 3): (3, 15, None, "different"),
        ("c.csv", 3): (1, 0, None, "complete"), ("d.csv", 3): (1, 5, None, "unannounced"), ("e.csv", 3): (1, 5, None, "complete"),
        ("f.csv", None): (0, 0, None, "missing"), ("g.csv", None): (0, 0, None, "complete"), ("h.csv", None): (0, 0, None, "missing"),
    }
