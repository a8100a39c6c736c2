"""Builds the gold star (two dimensions and the fact) straight from a folder of raw extracts.

Reports, checks and exports read this star.  Silver is computed in the same
plan; the two dimensions are materialised once by their numbering step, so the
fact and every report reuse them instead of recomputing the joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF
from strata.plans import gold, silver
from strata.sources.extracts import read_extracts
from strata.sources.warehouse import Warehouse


@dataclass
class Star:
    dim_customer: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    # Silver sales the fact was built from, when at hand.
    sales: DataFrame | None = None

    def fact_with(self, product: tuple[str, ...] = (), customer: tuple[str, ...] = ()) -> DataFrame:
        """The fact plus the named attributes of its product and customer rows.

        Built from silver sales, the attributes come out of the fact's own
        lookup joins; otherwise the fact is joined to the dimensions by
        surrogate key (a NULL key finds no row).
        """
        if self.sales is not None:
            return gold.fact_sales(self.sales, self.dim_products, self.dim_customer, tuple(product), tuple(customer))
        out = self.fact_sales
        if product:
            dim = self.dim_products.select(F.col("product_key").alias("_pk"), *product)
            out = out.join(dim, F.col("product_key") == F.col("_pk"), "left").drop("_pk")
        if customer:
            dim = self.dim_customer.select(F.col("customer_key").alias("_ck"), *customer)
            out = out.join(dim, F.col("customer_key") == F.col("_ck"), "left").drop("_ck")
        return out


def build_star(silver_tables: dict[str, DataFrame]) -> Star:
    """The three gold objects from the six silver tables."""
    customers = gold.dim_customer(
        silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"]
    )
    products = gold.dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"])
    fact = gold.fact_sales(silver_tables["crm_sales_details"], products, customers)
    return Star(customers, products, fact, silver_tables["crm_sales_details"])


def star_from_extracts(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, strict: bool = True
) -> Star:
    """Read the raw extracts under ``source_dir``, clean them and build the star."""
    return build_star(silver.build_silver(read_extracts(spark, source_dir), as_of, strict=strict))


def star_from_warehouse(warehouse: Warehouse) -> Star:
    """The star as stored in the warehouse's gold tables."""
    return Star(*(warehouse.table("gold", name) for name in ("dim_customer", "dim_products", "fact_sales")))
