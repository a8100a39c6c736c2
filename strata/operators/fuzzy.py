"""Texts that differ by at most one typing error, found without comparing pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for "at this place" in a variant; no cleaned name holds it.
_GAP = "\u0000"


def one_edit_variants(text: Column) -> Column:
    """Every form of ``text`` with a gap at one place: in place of a character, or between two.

    Two different texts share a form exactly if one inserted, deleted or replaced character
    turns one into the other, since the gap then covers all that differs.
    """
    size = F.length(text)
    replaced = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.left(text, i - 1), F.lit(_GAP), F.substr(text, i + 1)))
    between = F.transform(F.sequence(F.lit(0), size), lambda i: F.concat(F.left(text, i), F.lit(_GAP), F.substr(text, i + 1)))
    return F.when(size > 0, F.concat(replaced, between)).otherwise(between)


def one_edit_links(df: DataFrame, node: str, text: str, within: list[str]) -> DataFrame:
    """Links (a, b) that join every two rows with equal ``within`` columns whose texts are one
    edit apart, directly or through a third such row.

    Rows must have distinct texts per ``within`` value.  All rows of one form are at most one
    edit apart from each other, so each is linked to the least of them only: a form gives
    one link per row, and no more rows share it than there are characters to put in its gap.
    """
    forms = df.select(F.col(node).alias("_node"), *within, F.explode(one_edit_variants(F.col(text))).alias("_form"))
    hubs = forms.groupBy(*within, "_form").agg(F.min("_node").alias("a"), F.collect_list("_node").alias("_nodes"))
    return hubs.where(F.size("_nodes") > 1).select("a", F.explode("_nodes").alias("b")).where("a <> b").distinct()
