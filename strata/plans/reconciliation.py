"""Whether all sales arrived: by layer of the warehouse and by delivered extract file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import parse_int_date

SALES_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
)


def reconcile_sales_layers(raw: DataFrame, silver: DataFrame, fact: DataFrame, strict: bool = True) -> DataFrame:
    """Lines and amounts per order month in the raw extract, in silver and in the sales fact.

    A raw line belongs to the month of its cleaned order date; lines without one form a
    month of their own (null).  ``repair_amount`` is what cleansing changed, ``fanout_*``
    what repeated dimension rows added, and ``orphan_*`` what lacks a customer or product.
    Each layer is reduced to one row per month and task before the single shuffle.
    """
    measures = ("raw_lines", "silver_lines", "fact_lines", "raw_amount", "silver_amount", "fact_amount", "orphan_lines", "orphan_amount")

    def layer(df: DataFrame, date, **values) -> DataFrame:
        month = F.trunc(date, "month").alias("order_month")
        return df.select(month, *[values.get(m, F.lit(None)).cast("long").alias(m) for m in measures])

    orphan = F.col("customer_key").isNull() | F.col("product_key").isNull()
    lines = (
        layer(raw, parse_int_date("sls_order_dt", strict), raw_lines=F.lit(1), raw_amount=F.col("sls_sales"))
        .unionAll(layer(silver, F.col("sls_order_dt"), silver_lines=F.lit(1), silver_amount=F.col("sls_sales")))
        .unionAll(
            layer(
                fact, F.col("order_date"), fact_lines=F.lit(1), fact_amount=F.col("sales_amount"),
                orphan_lines=F.when(orphan, 1), orphan_amount=F.when(orphan, F.col("sales_amount")),
            )
        )
    )
    months = lines.groupBy("order_month").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    return months.select(
        "order_month", *measures[:6],
        (F.col("silver_amount") - F.col("raw_amount")).alias("repair_amount"),
        (F.col("fact_lines") - F.col("silver_lines")).alias("fanout_lines"),
        (F.col("fact_amount") - F.col("silver_amount")).alias("fanout_amount"),
        *measures[6:],
    )


def file_name(name: str) -> Column:
    """A delivered file's name as names are compared: in lower case, without trailing blanks."""
    return F.rtrim(F.lower(name))


def delivered_files(landing: DataFrame) -> DataFrame:
    """One row per delivery, that is, all lines of one file name and landing time: file_name,
    landed_at, lines, amount and a fingerprint.

    Deliveries with the same lines, whatever their order, have the same fingerprint: the
    number of lines and two sums of independent 64-bit line hashes, which any task can add
    up in part.
    """
    # Hashing skips nulls, so whether each value is null goes into the hash as well.
    values = [F.col(c) for c in SALES_COLUMNS] + [F.col(c).isNull() for c in SALES_COLUMNS]
    line_hash = lambda seed: F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")
    total = lambda seed: F.sum(line_hash(seed)).cast("string")
    return landing.groupBy(file_name("src_file").alias("file_name"), "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"),
        F.concat_ws(" ", F.count(F.lit(1)).cast("string"), total(1), total(2)).alias("fingerprint"),
    )


def reconcile_sales_by_source_file(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each delivered extract file against the source's delivery note.

    The first that applies is the ``status``: missing, repeated (``repeat_of`` names the
    earliest delivery with the same lines), unannounced, different from the note, or complete.
    """
    delivered = delivered_files(landing)
    earliest = delivered.groupBy(F.col("fingerprint").alias("_same")).agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    delivered = delivered.join(earliest, F.col("fingerprint") == F.col("_same")).select(
        "file_name", "landed_at", "lines", "amount",
        F.when(F.struct("landed_at", "file_name") != F.col("_first"), F.col("_first.file_name")).alias("repeat_of"),
    )
    newest = F.max(F.struct("sent_at", "line_count", "amount_total"))  # a null is the least value
    notes = manifest.groupBy(file_name("file_name").alias("file_name")).agg(newest.alias("_note")).select(
        "file_name", F.lit(True).alias("_noted"), F.col("_note.line_count").alias("announced_lines"), F.col("_note.amount_total").alias("announced_amount")
    )
    both = delivered.join(notes, "file_name", "full_outer")
    absent = F.col("landed_at").isNull()
    differs = (F.col("lines") != F.col("announced_lines")) | (F.col("amount") != F.col("announced_amount"))
    both = both.withColumns({"lines": F.coalesce("lines", F.lit(0)).cast("long"), "amount": F.coalesce("amount", F.lit(0)).cast("long")})
    status = (
        F.when(absent & (F.coalesce("announced_lines", F.lit(-1)) != 0), "missing")
        .when(F.col("repeat_of").isNotNull(), "repeated")
        .when(F.col("_noted").isNull(), "unannounced")
        .when(differs, "different")
        .otherwise("complete")
    )
    return both.select("file_name", "landed_at", "lines", "amount", "announced_lines", "announced_amount", "repeat_of", status.alias("status"))
