"""Nightly refresh of gold in which a surrogate key, once given, never changes.

``publish_gold`` numbers its dimensions anew on every load.  Here each customer id and each
product number gets its key when it first arrives and keeps it:

* ``gold.lasting_customers`` and ``gold.lasting_products`` hold one row per customer id or
  product number: its key and its latest attributes.  New ones are numbered on from the
  largest key given, in ascending order of id or number.
* ``gold.lasting_sales`` is partitioned by load.  A line whose customer or product is not
  known yet *waits*: each later load looks it up again, so its key is filled in once the
  customer or product arrives.  All other lines are written once and not touched again.
* ``gold.lasting_loads`` lists the loads.  Replacing it is the one step that makes a load
  count: a load that stopped before leaves nothing that readers see, and a batch that is
  listed is not applied again.

``reporting.lasting_sales`` is the sales fact over these tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import DEFAULT_AS_OF
from strata.functions.keys import match_key
from strata.operators.lookup import left_lookup
from strata.operators.numbering import assign_sequence
from strata.operators.ranking import Order, top_one_per_key
from strata.plans import silver
from strata.plans.gold import FACT_COLUMNS
from strata.sources.extracts import GOLD_SCHEMAS
from strata.sources.warehouse import REPORTING, Warehouse

CUSTOMERS = "lasting_customers"
PRODUCTS = "lasting_products"
SALES = "lasting_sales"
LOADS = "lasting_loads"

LOADS_SCHEMA = T.StructType().add("load", "long").add("batch", "string").add("lines", "long").add("waiting", "long")
# The fact's columns, the natural keys by which a waiting line is looked up again, and the partition.
SALES_SCHEMA = (
    T.StructType(list(GOLD_SCHEMAS["fact_sales"].fields))
    .add("sls_prd_key", "string")
    .add("sls_cust_id", "long")
    .add("load", "long")
    .add("waiting", "boolean")
)


def number_new_ids(known: DataFrame | None, current: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """``current`` (one row per non-null id) with the key that ``known`` gives its id, or else
    the next free keys in ascending order of id."""
    if known is None:
        return assign_sequence(current, [F.col(id_column)], key_column)
    given = known.select(id_column, key_column)
    # A key whose row was emptied stays taken, so the largest key counts all rows.
    last = given.agg(F.max(key_column)).first()[0] or 0
    old = current.join(given, id_column)
    new = assign_sequence(current.join(given, id_column, "left_anti"), [F.col(id_column)], key_column)
    return old.select(key_column, *current.columns).unionByName(new.withColumn(key_column, F.col(key_column) + last))


def _refresh_dimension(warehouse: Warehouse, table: str, batch: DataFrame, id_column: str, key_column: str, newest: str) -> None:
    """Merge the batch's rows into the dimension: per id the newest row stays (null dates lose)."""
    schema = T.StructType([T.StructField(key_column, T.LongType()), *batch.schema.fields])
    known = warehouse.table("gold", table) if warehouse.exists("gold", table) else None
    rows = batch.where(F.col(id_column).isNotNull())
    emptied = None
    if known is not None:
        rows = rows.unionByName(known.where(F.col(id_column).isNotNull()).drop(key_column))
        emptied = known.where(F.col(id_column).isNull())
    current = top_one_per_key(rows, [id_column], [Order(newest, descending=True, nulls_last=True)])
    keyed = number_new_ids(known, current, id_column, key_column)
    warehouse.replace("gold", table, keyed if emptied is None else keyed.unionByName(emptied), schema)


def customer_rows(raw: DataFrame) -> DataFrame:
    """Raw customer records as rows of the lasting customer dimension, one per id."""
    cleaned = silver.clean_customer_columns(silver.current_customer_records(raw))
    return cleaned.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cst_marital_status").alias("status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(raw: DataFrame) -> DataFrame:
    """Raw product versions as rows of the lasting product dimension; numbers are compared
    ignoring case and trailing blanks, so they are stored in upper case without those."""
    return silver.silver_crm_prd_info(raw).select(
        match_key("prd_key").alias("product_number"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def _with_keys(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the lasting keys, and whether a named customer or product is still unknown."""
    products = products.where(F.col("product_number").isNotNull()).select(F.col("product_number").alias("_number"), "product_key")
    customers = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_id"), "customer_key")
    keyed = left_lookup(lines, products, match_key("sls_prd_key") == F.col("_number"))
    keyed = left_lookup(keyed, customers, F.col("sls_cust_id") == F.col("_id")).withColumns({
        "product_key": F.coalesce("product_key", "given_product_key"),
        "customer_key": F.coalesce("customer_key", "given_customer_key"),
        # A natural key is kept only until its surrogate key is known.
        "sls_prd_key": F.when(F.col("product_key").isNull(), F.col("sls_prd_key")),
        "sls_cust_id": F.when(F.col("customer_key").isNull(), F.col("sls_cust_id")),
    })
    waiting = F.col("sls_prd_key").isNotNull() | F.col("sls_cust_id").isNotNull()
    return keyed.select(*FACT_COLUMNS, "sls_prd_key", "sls_cust_id", waiting.alias("waiting"))


def lasting_sales(warehouse: Warehouse) -> DataFrame:
    """The sales fact with lasting keys, as of the last complete load."""
    return warehouse.spark.table(warehouse.qualified(REPORTING, SALES))


def _publish_sales_view(warehouse: Warehouse) -> None:
    last = f"(SELECT max(load) FROM {warehouse.qualified('gold', LOADS)})"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.qualified(REPORTING, SALES)} AS "
        f"SELECT {', '.join(FACT_COLUMNS)} FROM {warehouse.qualified('gold', SALES)} "
        f"WHERE (NOT waiting AND load <= {last}) OR (waiting AND load = {last})"
    )


def refresh_with_stable_keys(
    warehouse: Warehouse,
    batch: str,
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = True,
) -> DataFrame:
    """Add a batch of raw customer records, product versions and sales lines to gold.

    ``batch`` names the delivery; a batch that was applied before changes nothing.  Returns
    the whole sales fact: each line ever added once, with its lasting keys, which are null
    only while no batch has brought the customer or product.
    """
    warehouse.create_namespaces()
    known = warehouse.exists("gold", LOADS)
    last = 0
    if known:
        loads = warehouse.table("gold", LOADS)
        last, applied = loads.agg(F.max("load"), F.max(F.col("batch") == batch)).first()
        if applied:
            return lasting_sales(warehouse)
    _refresh_dimension(warehouse, CUSTOMERS, customer_rows(customers), "customer_id", "customer_key", "create_date")
    _refresh_dimension(warehouse, PRODUCTS, product_rows(products), "product_number", "product_key", "start_date")

    lines = silver.silver_crm_sales_details(sales, as_of, strict=strict).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "sls_prd_key",
        "sls_cust_id",
        F.lit(None).cast("long").alias("given_product_key"),
        F.lit(None).cast("long").alias("given_customer_key"),
    )
    warehouse.create_partitioned("gold", SALES, SALES_SCHEMA, ["load", "waiting"])
    if known:
        stored = warehouse.table("gold", SALES).where((F.col("load") == last) & F.col("waiting"))
        given = {"product_key": "given_product_key", "customer_key": "given_customer_key"}
        lines = lines.unionByName(stored.withColumnsRenamed(given).select(*lines.columns))
    keyed = _with_keys(lines, warehouse.table("gold", CUSTOMERS), warehouse.table("gold", PRODUCTS))
    written = Observation(f"lasting_sales_{uuid.uuid4().hex[:6]}")
    folder = f"{warehouse.location('gold', SALES)}/{uuid.uuid4().hex}"
    counted = keyed.observe(written, F.count_if(~F.col("waiting")).alias("final"), F.count_if("waiting").alias("waiting"))
    counted.write.mode("errorifexists").partitionBy("waiting").parquet(folder)
    final, waiting = written.get["final"], written.get["waiting"]

    load = last + 1
    parts = {f"load={load}, waiting={flag}": rows for flag, rows in (("false", final), ("true", waiting))}
    filled = {spec: f"{folder}/{spec.split(', ')[1]}" for spec, rows in parts.items() if rows}
    # A load that stopped before it was listed may have left partitions of the same number.
    warehouse.replace_partitions("gold", SALES, list(parts), filled)
    row = warehouse.spark.createDataFrame([(load, batch, final, waiting)], LOADS_SCHEMA)
    warehouse.replace("gold", LOADS, warehouse.table("gold", LOADS).unionByName(row) if known else row, LOADS_SCHEMA)
    _publish_sales_view(warehouse)
    warehouse.replace_partitions("gold", SALES, [f"load={last}, waiting=true"], {})
    return lasting_sales(warehouse)
