"""Sales files taken into silver and the fact as they land, each counted once.

Lines are stored under the load that took them and never rewritten:
``silver.delivered_sales`` and ``gold.delivered_sales`` are partitioned by load.  Which
deliveries count is said by the ledger ``gold.sales_deliveries`` alone, so replacing the
ledger is the one step that makes a load effective.  A run that stops before, even between
silver and gold, changes nothing that readers see, and its repetition replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import gold, silver
from strata.plans.reconciliation import delivered_files, file_name
from strata.sources.extracts import GOLD_SCHEMAS, SILVER_SCHEMAS
from strata.sources.warehouse import REPORTING, Warehouse, conform

SALES = "delivered_sales"
LEDGER = "sales_deliveries"

_SOURCE = [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
SILVER_SCHEMA = T.StructType([*_SOURCE, *SILVER_SCHEMAS["crm_sales_details"].fields, T.StructField("load", T.LongType())])
FACT_SCHEMA = T.StructType([*_SOURCE, *GOLD_SCHEMAS["fact_sales"].fields, T.StructField("load", T.LongType())])
LEDGER_SCHEMA = (
    T.StructType()
    .add("file_name", "string").add("landed_at", "timestamp_ntz").add("lines", "long").add("amount", "long")
    .add("fingerprint", "string").add("load", "long").add("counts", "boolean")
)


def mark_counting(deliveries: DataFrame) -> DataFrame:
    """Which deliveries count: of each file name the latest, and of those with the same lines the earliest."""
    latest = F.max("landed_at").over(Window.partitionBy("file_name"))
    current = deliveries.withColumn("_current", F.col("landed_at") == latest)
    # Outdated deliveries stand apart, so that they do not hide a later one with the same lines.
    same = Window.partitionBy("_current", "fingerprint")
    first = F.min(F.struct("landed_at", "file_name")).over(same)
    return current.withColumn("counts", F.col("_current") & (F.struct("landed_at", "file_name") == first)).drop("_current")


def counted_sales(warehouse: Warehouse) -> DataFrame:
    """The fact rows of all deliveries that count, with the file each came in."""
    return warehouse.spark.table(warehouse.qualified(REPORTING, SALES))


def ingest_sales_deliveries(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Take the deliveries in ``landing`` that the ledger does not list yet into silver and the fact.

    Keys come from the stored dimensions ``dim_products`` and ``dim_customer``.  A file
    delivered again replaces its earlier delivery; a file with the lines of an earlier one,
    under whatever name, adds nothing.  The order and number of runs do not matter.
    """
    known = warehouse.table("gold", LEDGER) if warehouse.exists("gold", LEDGER) else None
    last = 0
    new = delivered_files(landing)
    landed = landing.withColumn("source_file", file_name("src_file"))
    if known is not None:
        last = known.agg(F.max("load")).first()[0] or 0
        new = new.join(known, ["file_name", "landed_at"], "left_anti")
        listed = known.select(F.col("file_name").alias("source_file"), "landed_at")
        landed = landed.join(listed, ["source_file", "landed_at"], "left_anti")
    new = new.withColumns({"load": F.lit(last + 1).cast("long"), "counts": F.lit(False)}).checkpoint()
    if known is not None and new.isEmpty():
        return counted_sales(warehouse)

    cleaned = silver.stamp_load_time(silver.clean_sales_columns(landed, strict=False, keep=("source_file", "landed_at")))
    warehouse.write_load("silver", SALES, cleaned, SILVER_SCHEMA, last + 1)
    stored = warehouse.table("silver", SALES).where(F.col("load") == last + 1)
    dimensions = warehouse.table("gold", "dim_products"), warehouse.table("gold", "dim_customer")
    warehouse.write_load("gold", SALES, gold.fact_sales(stored, *dimensions, keep=("source_file", "landed_at")), FACT_SCHEMA, last + 1)

    ledger = conform(new, LEDGER_SCHEMA)
    ledger = mark_counting(ledger if known is None else known.unionByName(ledger))
    warehouse.replace("gold", LEDGER, ledger, LEDGER_SCHEMA)
    columns = ", ".join(["source_file", *gold.FACT_COLUMNS])
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.qualified(REPORTING, SALES)} AS SELECT {columns} FROM {warehouse.qualified('gold', SALES)} AS f "
        f"LEFT SEMI JOIN {warehouse.qualified('gold', LEDGER)} AS d ON f.source_file = d.file_name AND f.landed_at = d.landed_at AND f.load = d.load AND d.counts"
    )
    return counted_sales(warehouse)
