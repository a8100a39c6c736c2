"""Erasing customers' personal data from the whole warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, ensure_checkpoint_dir
from strata.functions.cleanse import remove_id_separators, strip_id_prefix
from strata.functions.keys import match_key
from strata.operators.storage import stored
from strata.plans import pipeline
from strata.plans.lasting_keys import CUSTOMERS
from strata.plans.report_tables import STORED_REPORTS, refresh_report_tables
from strata.sources.extracts import BRONZE_SCHEMAS
from strata.sources.warehouse import AUDIT, REPORTS, Warehouse

ERASED_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")


def requested_ids(requests: DataFrame) -> DataFrame:
    """The distinct ids asked for, stored so that the planner knows their true size: a few
    are broadcast, and the sales are not shuffled to find them."""
    ids = requests.select(F.col("cst_id").cast("long").alias("_id")).where(F.col("_id").isNotNull())
    return stored(ids.distinct(), "requests")


def _masked_lines(warehouse: Warehouse, layer: str, ids: DataFrame) -> DataFrame:
    sales = warehouse.table(layer, "crm_sales_details").where(F.col("sls_cust_id").isNotNull())
    hit = sales.join(ids, F.col("sls_cust_id") == F.col("_id"), "left_semi")
    return hit.agg(F.count(F.lit(1)).alias("rows_masked")).select(F.lit(layer).alias("layer"), F.lit("crm_sales_details").alias("table_name"), "rows_masked")


def _erase_stored(warehouse: Warehouse, ids: DataFrame) -> None:
    """Write the affected tables without the requested customers and switch them together."""
    raw = {name: warehouse.table("bronze", name) for name in (*ERASED_TABLES, "crm_sales_details")}
    customers = raw["crm_cust_info"]
    requested = customers.join(ids, F.col("cst_id") == F.col("_id"), "left_semi")
    numbers = requested.select(match_key("cst_key").alias("_number")).where(F.col("_number").isNotNull()).distinct()
    numbers = stored(numbers, "numbers")
    without = lambda df, number: df.join(numbers, number == F.col("_number"), "left_anti")

    named = customers.where(F.col("cst_id").isNotNull()).join(ids, F.col("cst_id") == F.col("_id"), "left_anti")
    sales = raw["crm_sales_details"].join(ids, F.col("sls_cust_id") == F.col("_id"), "left")
    remaining = {
        "crm_cust_info": named.unionByName(without(customers.where(F.col("cst_id").isNull()), match_key("cst_key"))),
        "erp_cust_az12": without(raw["erp_cust_az12"], match_key(strip_id_prefix("cid"))),
        "erp_loc_a101": without(raw["erp_loc_a101"], match_key(remove_id_separators("cid"))),
        "crm_sales_details": sales.withColumn("sls_cust_id", F.when(F.col("_id").isNull(), F.col("sls_cust_id"))).drop("_id"),
    }
    versions = []
    for name, df in remaining.items():
        location, _ = warehouse.write_version("bronze", name, df, BRONZE_SCHEMAS[name])
        versions.append(("bronze", name, location, BRONZE_SCHEMAS[name]))
    # Rejected lines of the customer extracts cannot be tied to a customer with certainty, so all go.
    if warehouse.exists(AUDIT, pipeline.REJECTS_TABLE):
        rejects = warehouse.table(AUDIT, pipeline.REJECTS_TABLE).where(~F.col("table_name").isin(*ERASED_TABLES))
        location, _ = warehouse.write_version(AUDIT, pipeline.REJECTS_TABLE, rejects, pipeline.REJECTS_SCHEMA)
        versions.append((AUDIT, pipeline.REJECTS_TABLE, location, pipeline.REJECTS_SCHEMA))
    # A lasting key stays taken, but its row no longer says whose it was.
    if warehouse.exists("gold", CUSTOMERS):
        known = warehouse.table("gold", CUSTOMERS)
        marked = known.join(ids, F.col("customer_id") == F.col("_id"), "left")
        emptied = [F.when(F.col("_id").isNull(), F.col(c)).alias(c) for c in known.columns if c != "customer_key"]
        location, _ = warehouse.write_version("gold", CUSTOMERS, marked.select("customer_key", *emptied), known.schema)
        versions.append(("gold", CUSTOMERS, location, known.schema))
    warehouse.commit_versions(versions)


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime = DEFAULT_AS_OF, strict: bool = True
) -> DataFrame:
    """Erase the customers whose ``cst_id`` is in ``requests`` and return what each table lost.

    Bronze loses their CRM records, records without an id that carry the same customer
    number, and the ERP rows of that number; their sales lines stay without the customer's
    id.  Silver, gold and the stored reports are then built anew from that bronze, so
    revenue stays whole.  Repeating a request changes nothing.

    Finally the table versions that this warehouse object wrote and that still hold erased
    data are deleted.  Versions written by earlier runs are not deleted from here: pass
    the folders that ``Warehouse.remove_old_versions`` returns to the storage's own tools.
    """
    ensure_checkpoint_dir(warehouse.spark)
    ids = requested_ids(requests)
    before = pipeline.layer_row_counts(warehouse).withColumnRenamed("row_count", "rows_before").checkpoint()
    masked = _masked_lines(warehouse, "bronze", ids).unionAll(_masked_lines(warehouse, "silver", ids)).checkpoint()
    _erase_stored(warehouse, ids)
    pipeline.load_silver(warehouse, as_of, strict)
    pipeline.publish_gold(warehouse)
    if all(warehouse.exists(REPORTS, name) for name in STORED_REPORTS):
        refresh_report_tables(warehouse)
    after = pipeline.layer_row_counts(warehouse).withColumnRenamed("row_count", "rows_after")
    keys = ["layer", "table_name"]
    changed = before.join(after, keys).join(masked, keys, "left").fillna(0, ["rows_masked"]).checkpoint()
    warehouse.remove_old_versions()
    return changed
