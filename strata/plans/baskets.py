"""Market-basket analysis of sales orders.

A basket is the set of distinct product numbers (upper-cased, trailing blanks
removed) of one order.  Frequent sets are mined with Spark's parallel
FP-growth, which partitions conditional transactions by item instead of
emitting every combination of a basket's products.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.storage import stored

# FP-growth is asked for a slightly lower support than requested; the exact
# threshold is applied afterwards in integer arithmetic.
_SUPPORT_SLACK = 0.98


def order_baskets(sales: DataFrame) -> DataFrame:
    """One row per non-NULL order number with its set of product numbers (possibly empty).

    ``collect_set`` is combined on the map side, so a basket never holds more
    than the number of distinct products, however many lines the order has.
    """
    product = F.when(F.col("sls_prd_key").isNotNull(), match_key("sls_prd_key"))
    return (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.collect_set(product).alias("items"))
    )


def _without_rare_products(sales: DataFrame, least: int) -> DataFrame:
    """``sales`` with the product left out where fewer than ``least`` lines name it.

    No frequent set holds such a product, and without them a task that mines baskets keeps
    little in memory.  Few products remain, so the sales are not shuffled for this.
    """
    lines = sales.where(F.col("sls_prd_key").isNotNull()).groupBy(match_key("sls_prd_key").alias("_common")).count()
    common = stored(lines.where(F.col("count") >= least).select("_common"), "common_products")
    joined = sales.join(common, match_key("sls_prd_key") == F.col("_common"), "left")
    return joined.select("sls_ord_num", F.col("_common").alias("sls_prd_key"))


def _mine(sales: DataFrame, min_share: float) -> tuple[DataFrame, int]:
    orders = sales.select("sls_ord_num").where(F.col("sls_ord_num").isNotNull()).distinct().count()
    baskets = order_baskets(_without_rare_products(sales, int(orders * min_share * _SUPPORT_SLACK)))
    model = FPGrowth(itemsCol="items", minSupport=min_share * _SUPPORT_SLACK, minConfidence=1.0).fit(baskets)
    return model.freqItemsets, orders


def _at_least(freq: F.Column, orders: int, min_share: float) -> F.Column:
    # freq >= min_share * orders, evaluated exactly on decimals.
    return freq.cast("decimal(38,10)") >= F.lit(orders).cast("decimal(38,10)") * F.lit(str(min_share)).cast("decimal(38,10)")


def frequent_itemsets(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Every product set contained in at least ``min_share`` of the orders, of any size."""
    itemsets, orders = _mine(sales, min_share)
    exact = itemsets.where(_at_least(F.col("freq"), orders, min_share))
    return exact.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(orders)).alias("support"),
    )


def frequent_product_pairs(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products bought in the same order in at least ``min_share`` of the orders,
    with support, confidence in both directions and lift."""
    itemsets, orders = _mine(sales, min_share)
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("_item"), F.col("freq").alias("_single")
    )
    pairs = itemsets.where((F.size("items") == 2) & _at_least(F.col("freq"), orders, min_share)).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"), F.col("freq").alias("orders")
    )
    a = singles.select(F.col("_item").alias("product_a"), F.col("_single").alias("_na"))
    b = singles.select(F.col("_item").alias("product_b"), F.col("_single").alias("_nb"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    n = float(orders)
    return joined.select(
        "product_a",
        "product_b",
        F.col("orders").cast("long").alias("orders"),
        (F.col("orders") / n).alias("support"),
        (F.col("orders") / F.col("_na")).alias("confidence_ab"),
        (F.col("orders") / F.col("_nb")).alias("confidence_ba"),
        ((F.col("orders") / n) / ((F.col("_na") / n) * (F.col("_nb") / n))).alias("lift"),
    )
