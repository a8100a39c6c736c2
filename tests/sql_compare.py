"""Comparison of a Spark result with the reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import functools
import math
import tempfile

import duckdb

from pyspark.sql import SparkSession

from strata.plans import jobs
from strata.plans.reference_sql import reference_sql
from strata.plans.star import star_from_extracts
from strata.sources.extracts import EXTRACT_LOAD_ORDER


@functools.cache
def stored_gold(source_dir: str) -> dict[str, str]:
    """The gold tables of some extracts, written once; their own rules are tested by hand-worked rows."""
    spark = SparkSession.getActiveSession()
    star, folder = star_from_extracts(spark, source_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "dim_customer": star.dim_customer, "dim_products": star.dim_products, "fact_sales": star.fact_sales,
        "dim_product_versions": jobs.dim_product_versions(spark, source_dir),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}/*.parquet" for name in tables}


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in EXTRACT_LOAD_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    if "dim_" in sql or "fact_sales" in sql:
        for name, files in stored_gold(source_dir).items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_bag(spark_df, source_dir: str, name: str, sql: str | None = None):
    sql = sql or reference_sql(name)
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = normalized(tuple(r) for r in spark_df.collect())
    expected = normalized(expected)
    assert len(actual) == len(expected), (name, len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (name, a, e)
