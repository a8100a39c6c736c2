"""Stored reports behind the dashboards, refreshed from the published gold views alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.star import Star
from strata.sources.extracts import GOLD_SCHEMAS
from strata.sources.warehouse import REPORTING, REPORTS, Warehouse

# Each stored report, how it is built and which of its columns is revenue.
STORED_REPORTS = {
    "customer_report": (reports.customer_report, "total_sales"),
    "product_report": (reports.product_report, "total_sales"),
    "sales_by_month": (reports.sales_by_month, "revenue"),
}


def refresh_report_tables(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored reports from the views ``reporting.dim_customer``, ``dim_products``
    and ``fact_sales``; returns the rows and revenue of each.

    The session needs nothing but the catalog: raw, bronze and silver tables are not read.
    All reports are written before the first one is switched, and they are switched
    together, so a failure leaves every earlier report as it was.
    """
    spark = warehouse.spark
    warehouse.create_namespaces()
    star = Star(*(spark.table(warehouse.qualified(REPORTING, name)) for name in GOLD_SCHEMAS))
    versions, frames = [], []
    for name, (build, revenue) in STORED_REPORTS.items():
        report = build(star)
        location, rows = warehouse.write_version(REPORTS, name, report, report.schema)
        versions.append((REPORTS, name, location, report.schema))
        total = F.coalesce(F.sum(revenue), F.lit(0)).cast("long").alias("revenue")
        stored = spark.read.schema(report.schema).parquet(location)
        frames.append(stored.agg(total).select(F.lit(name).alias("report_name"), F.lit(rows).cast("long").alias("row_count"), "revenue"))
    warehouse.commit_versions(versions)
    return frames[0].unionAll(frames[1]).unionAll(frames[2])
