"""People registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.components import connected_components
from strata.operators.fuzzy import one_edit_links
from strata.operators.lookup import left_lookup


def customers_with_birthdate(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Silver customers, each with the earliest birth date that demographics has for its number."""
    born = demographics.groupBy(match_key("cid").alias("_number")).agg(F.min("bdate").alias("bdate"))
    return left_lookup(customers, born, match_key("cst_key") == F.col("_number")).drop("_number")


def match_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Give customers who are one person the same master id, the least of their ids.

    ``customers`` has cst_id, cst_firstname, cst_lastname and bdate.  Two match if they were
    born on the same day and their full names, ignoring case, are at most one inserted,
    deleted or replaced character apart; matches chain.  A customer without a name or birth
    date matches nobody.  Equal names are brought together first, so a name that many
    customers share counts once in the search.
    """
    name = F.lower(F.concat(F.col("cst_firstname"), F.lit(" "), F.col("cst_lastname")))
    named = customers.select(F.col("cst_id").alias("customer_id"), name.alias("name"), "bdate")
    known = F.col("name").isNotNull() & F.col("bdate").isNotNull()
    names = named.where(known).groupBy("bdate", "name").agg(F.min("customer_id").alias("node"), F.count(F.lit(1)).alias("n")).checkpoint()
    linked = connected_components(one_edit_links(names, "node", "name", ["bdate"]))
    people = left_lookup(names, linked.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"))
    people = people.select("bdate", "name", "n", F.coalesce("component", "node").alias("master_id"))
    sizes = people.groupBy("master_id").agg(F.sum("n").alias("ids"))
    people = people.join(sizes, "master_id").select(F.col("bdate").alias("_born"), F.col("name").alias("_name"), "master_id", "ids")
    matched = left_lookup(named, people, (F.col("bdate") == F.col("_born")) & (F.col("name") == F.col("_name")))
    return matched.select(
        "customer_id",
        F.coalesce("master_id", "customer_id").alias("master_id"),
        F.coalesce("ids", F.lit(1)).cast("long").alias("ids"),
    )
