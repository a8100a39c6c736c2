"""The load pipeline: CSV extracts to bronze, bronze to silver, silver to the gold star.

Each stage runs its tables in a fixed order and stops at the first failure.
Every step is recorded in a lasting audit table (layer, table, status, rows,
seconds, error) before a failure is raised, so a broken run leaves a trace.
Writes replace whole tables atomically (see ``Warehouse``), so rerunning a
stopped load brings every table to its clean-run state.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import DEFAULT_AS_OF
from strata.plans import gold, silver
from strata.sources.csv import read_source_csv
from strata.sources.extracts import (
    BRONZE_SCHEMAS,
    CURRENT_CUSTOMER_RECORDS,
    EXTRACT_LOAD_ORDER,
    GOLD_OBJECTS,
    GOLD_SCHEMAS,
    SILVER_LOAD_ORDER,
    SILVER_SCHEMAS,
)
from strata.sources.warehouse import AUDIT, Warehouse

AUDIT_TABLE = "load_audit"
REJECTS_TABLE = "load_rejects"
MAX_ERRORS = 10

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("step_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class LoadFailed(RuntimeError):
    """A pipeline step failed; the audit table holds the details."""


@dataclass
class StepResult:
    layer: str
    table_name: str
    step_order: int
    status: str
    rows_written: int | None = None
    rows_rejected: int | None = None
    seconds: int = 0
    error: str | None = None


@dataclass
class LoadRun:
    """One run of the pipeline: its id and the outcome of each step so far."""

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    steps: list[StepResult] = field(default_factory=list)

    def record(self, step: StepResult) -> None:
        """Keep the step and append it to the lasting audit table at once."""
        self.steps.append(step)
        spark = self.warehouse.spark
        row = [(self.run_id, step.layer, step.table_name, step.step_order, step.status,
                step.rows_written, step.seconds, step.error)]
        self.warehouse.append(AUDIT, AUDIT_TABLE, spark.createDataFrame(row, AUDIT_SCHEMA), AUDIT_SCHEMA)

    def audit(self) -> DataFrame:
        """This run's audit rows, read back from the audit table."""
        return self.warehouse.table(AUDIT, AUDIT_TABLE).where(F.col("run_id") == self.run_id)


def _elapsed(start: float) -> int:
    return max(0, int(round(time.monotonic() - start)))


def _skip_rest(run: LoadRun, layer: str, names, start_index: int) -> None:
    for order, name in enumerate(names[start_index:], start=start_index + 1):
        run.record(StepResult(layer, name, order, "skipped"))


def recreate_layer_tables(warehouse: Warehouse) -> DataFrame:
    """Create the namespaces (keeping existing ones) and drop and recreate the fifteen
    layer tables empty with their declared schemas; returns the catalog's columns."""
    warehouse.create_namespaces()
    layout = [("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS), ("gold", GOLD_SCHEMAS)]
    for layer, schemas in layout:
        for name, schema in schemas.items():
            warehouse.recreate(layer, name, schema)
    rows = []
    for layer, schemas in layout:
        for name in schemas:
            for pos, col in enumerate(warehouse.spark.catalog.listColumns(warehouse.qualified(layer, name)), start=1):
                rows.append((layer, name, pos, col.name, col.dataType))
    schema = "layer string, table_name string, position int, column_name string, data_type string"
    return warehouse.spark.createDataFrame(rows, schema)


def load_bronze(
    warehouse: Warehouse, files: dict[str, str], max_errors: int = MAX_ERRORS, run: LoadRun | None = None
) -> DataFrame:
    """Load each CSV extract into its bronze table, emptied and refilled.

    ``files`` maps each raw table to its CSV path.  A table with more than
    ``max_errors`` rejected lines fails and is left empty; later tables are
    skipped and the job raises.  Rejected lines are kept with their reason.
    Returns one row per table: status, rows loaded and rows rejected.
    """
    run = run or LoadRun(warehouse)
    warehouse.create_namespaces()
    spark = warehouse.spark
    for index, name in enumerate(EXTRACT_LOAD_ORDER):
        start = time.monotonic()
        schema = BRONZE_SCHEMAS[name]
        rejected = None
        try:
            parsed = read_source_csv(spark, files[name], schema)
            # One pass: the accepted rows are written as a new, not yet visible
            # version while the rejected lines are counted alongside.
            counter = Observation(f"rejects_{name}_{uuid.uuid4().hex[:6]}")
            observed = parsed.checked.observe(counter, F.count(F.col("_reject")).alias("rejected"))
            accepted = observed.where(F.col("_reject").isNull()).select(*[f.name for f in schema.fields])
            location, rows = warehouse.write_version("bronze", name, accepted, schema)
            rejected = int(counter.get["rejected"])
            if rejected:
                kept = parsed.rejects.select(F.lit(run.run_id).alias("run_id"), F.lit(name).alias("table_name"), "line", "reason")
                warehouse.append(AUDIT, REJECTS_TABLE, kept, REJECTS_SCHEMA)
            if rejected > max_errors:
                warehouse.empty("bronze", name, schema)
                raise LoadFailed(f"{name}: {rejected} rejected lines exceed the limit of {max_errors}")
            warehouse.commit_version("bronze", name, location, schema)
            run.record(StepResult("bronze", name, index + 1, "loaded", rows, rejected, _elapsed(start)))
        except Exception as exc:
            run.record(StepResult("bronze", name, index + 1, "failed", 0, rejected, _elapsed(start), str(exc)))
            _skip_rest(run, "bronze", EXTRACT_LOAD_ORDER, index + 1)
            raise LoadFailed(f"bronze load stopped at {name}") from exc
    return _outcome(spark, run, "bronze", "rows_loaded", with_rejects=True)


def load_silver(
    warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF, strict: bool = True, run: LoadRun | None = None
) -> DataFrame:
    """Rebuild the six silver tables from bronze in fixed order with one load time.

    Each table is emptied and refilled with columns bound by name.  On a failure
    the step is recorded, later tables are left untouched and the job raises.
    """
    run = run or LoadRun(warehouse)
    warehouse.create_namespaces()
    for index, name in enumerate(SILVER_LOAD_ORDER):
        start = time.monotonic()
        try:
            raw = warehouse.table("bronze", name)
            builder = silver.SILVER_BUILDERS[name]
            if name == "crm_cust_info":
                # A later customer batch is ranked against the raw records that won here.
                records = silver.current_customer_records(raw)
                warehouse.replace("silver", CURRENT_CUSTOMER_RECORDS, records, BRONZE_SCHEMAS[name])
                built = silver.clean_current_customers(warehouse.table("silver", CURRENT_CUSTOMER_RECORDS), as_of)
            else:
                built = builder(raw, as_of, strict=strict) if name == "crm_sales_details" else builder(raw, as_of)
            rows = warehouse.replace("silver", name, built, SILVER_SCHEMAS[name])
            run.record(StepResult("silver", name, index + 1, "loaded", rows, None, _elapsed(start)))
        except Exception as exc:
            run.record(StepResult("silver", name, index + 1, "failed", 0, None, _elapsed(start), str(exc)))
            _skip_rest(run, "silver", SILVER_LOAD_ORDER, index + 1)
            raise LoadFailed(f"silver load stopped at {name}") from exc
    return _outcome(warehouse.spark, run, "silver", "rows_written")


def publish_gold(
    warehouse: Warehouse,
    silver_tables: dict[str, DataFrame] | None = None,
    objects: tuple[str, ...] = GOLD_OBJECTS,
) -> DataFrame:
    """Build gold objects from silver, store them and publish a view of each.

    Silver comes from the warehouse unless ``silver_tables`` are given.
    ``objects`` selects what to publish; the fact always needs both dimensions,
    which are then stored too.  Everything is written as new versions first and
    made current together only when every write succeeded, so a failure leaves
    the previous gold in place.  The fact is built from the stored dimensions.
    """
    warehouse.create_namespaces()
    s = silver_tables or {name: warehouse.table("silver", name) for name in SILVER_LOAD_ORDER}
    wanted = set(objects) | ({"dim_customer", "dim_products"} if "fact_sales" in objects else set())
    spark = warehouse.spark
    versions, counts = {}, {}
    if "dim_customer" in wanted:
        customers = gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
        versions["dim_customer"], counts["dim_customer"] = warehouse.write_version(
            "gold", "dim_customer", customers, GOLD_SCHEMAS["dim_customer"]
        )
    if "dim_products" in wanted:
        products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        versions["dim_products"], counts["dim_products"] = warehouse.write_version(
            "gold", "dim_products", products, GOLD_SCHEMAS["dim_products"]
        )
    if "fact_sales" in wanted:
        stored_customers = spark.read.schema(GOLD_SCHEMAS["dim_customer"]).parquet(versions["dim_customer"])
        stored_products = spark.read.schema(GOLD_SCHEMAS["dim_products"]).parquet(versions["dim_products"])
        fact = gold.fact_sales(s["crm_sales_details"], stored_products, stored_customers)
        versions["fact_sales"], counts["fact_sales"] = warehouse.write_version(
            "gold", "fact_sales", fact, GOLD_SCHEMAS["fact_sales"]
        )
    published = [name for name in GOLD_OBJECTS if name in wanted]
    warehouse.commit_versions([("gold", name, versions[name], GOLD_SCHEMAS[name]) for name in published])
    for name in published:
        warehouse.publish_view(name, "gold", name)
    return spark.createDataFrame([(n, counts[n]) for n in published], "object_name string, row_count bigint")


def build_warehouse(
    warehouse: Warehouse,
    files: dict[str, str],
    as_of: datetime = DEFAULT_AS_OF,
    max_errors: int = MAX_ERRORS,
    strict: bool = True,
    run: LoadRun | None = None,
) -> DataFrame:
    """Load CSV extracts to bronze, clean them into silver, publish gold; returns the fact.

    Any failed stage stops the run with an error and leaves later stages unrun.
    Running it again on the same files gives the same tables.
    """
    run = run or LoadRun(warehouse)
    load_bronze(warehouse, files, max_errors, run)
    load_silver(warehouse, as_of, strict, run)
    publish_gold(warehouse)
    return warehouse.table("gold", "fact_sales")


def layer_row_counts(warehouse: Warehouse) -> DataFrame:
    """Rows currently in each bronze, silver and gold table (fifteen rows)."""
    spark = warehouse.spark
    frames = []
    layout = [("bronze", EXTRACT_LOAD_ORDER), ("silver", SILVER_LOAD_ORDER), ("gold", GOLD_OBJECTS)]
    for layer, names in layout:
        for name in names:
            frames.append(
                warehouse.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_fact_sales_by_month(warehouse: Warehouse, fact: DataFrame, name: str = "fact_sales_by_month") -> DataFrame:
    """Write the fact as Parquet in one folder per order year and month and publish it as
    ``exports.<name>``; a new export replaces the earlier one atomically.

    Rows without an order date land in the NULL partition and are kept.
    """
    warehouse.create_namespaces()
    schema = T.StructType(
        list(GOLD_SCHEMAS["fact_sales"].fields)
        + [T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType())]
    )
    dated = fact.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    return warehouse.export_partitioned(name, dated, schema, ["order_year", "order_month"])


def _outcome(spark: SparkSession, run: LoadRun, layer: str, rows_name: str, with_rejects: bool = False) -> DataFrame:
    steps = [s for s in run.steps if s.layer == layer]
    if with_rejects:
        data = [(s.table_name, s.status, s.rows_written, s.rows_rejected) for s in steps]
        return spark.createDataFrame(
            data, f"table_name string, status string, {rows_name} bigint, rows_rejected bigint"
        )
    data = [(s.table_name, s.status, s.rows_written) for s in steps]
    return spark.createDataFrame(data, f"table_name string, status string, {rows_name} bigint")
