"""A Merkle tree over a dataset, stored as tables, and proofs that climb it.

Rows hash to leaves.  Within a group (say, a language) they are ordered, and every
``FAN_OUT`` neighbours become one node, level by level, until one node is left; the nodes
of the groups become one root in the same way.  All hashes are lower-case hex SHA-256.

``write_manifest`` stores the tree below a folder:

* ``runs``: neighbouring leaves that share a parent, with that parent's name;
* ``nodes``: for every node above, its children in order;
* ``groups`` and ``root``: the last node of each group, and of all.

``prove`` lets the leaves that somebody presents climb from node to parent in a recursive
query, folding each with its siblings; a leaf belongs to the dataset if it ends at the
root.  The leaves of a run climb together, since above their parent all siblings are the
same, so a step moves one row for every ``FAN_OUT`` leaves.

No group is gathered anywhere: positions come from a range-partitioned sort, and a node
from at most ``FAN_OUT`` rows.  Null groups form a group of their own, which comes first;
null or repeated order keys are ordered by their leaf.  An empty dataset has no root and
no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir
from strata.operators.numbering import assign_sequence

FAN_OUT = 8

#: Stored nodes: one row per parent, with its children in order.
NODES = "tree bigint, place bigint, size bigint, parent string, members array<struct<place: bigint, node: string, hash: string>>"


def field_hash(values: list[Column]) -> Column:
    """One hash of several fields: each is written as its length in bytes and its value, or ``-`` if null."""
    written = []
    for value in values:
        value = value.cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _siblings(hashes: Column, place: Column) -> tuple[Column, Column]:
    """The hashes before and after ``place`` (from 0), each written one after another."""
    return _joined(F.slice(hashes, 1, place)), _joined(F.slice(hashes, place + 2, FAN_OUT))


def _node_name(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(level)), place.cast("string"))


def _build_levels(nodes: DataFrame, level: int, folder: str) -> tuple[DataFrame, int]:
    """Build all levels above ``nodes`` (tree, place, size of its level, node, hash) and store them.

    Returns the last node of each tree and the next free level number.
    """
    spark = nodes.sparkSession
    size = nodes.agg(F.max("size")).first()[0]
    tops = nodes.where("size = 1")
    while size > 1:
        run = F.floor(F.col("place") / FAN_OUT).alias("place")
        runs = nodes.where("size > 1").groupBy("tree", run, "size").agg(F.sort_array(F.collect_list(F.struct("place", "node", "hash"))).alias("members"))
        parent = _node_name(F.col("tree"), level, F.col("place")).alias("parent")
        path = f"{folder}/nodes/level={level}"
        runs.select("tree", "place", F.ceil(F.col("size") / FAN_OUT).alias("size"), parent, "members").write.parquet(path)
        stored = spark.read.parquet(path)
        nodes = stored.select("tree", "place", "size", F.col("parent").alias("node"), F.sha2(_joined(F.col("members.hash")), 256).alias("hash"))
        tops = tops.unionAll(nodes.where("size = 1"))
        size, level = -(-size // FAN_OUT), level + 1
    return tops, level


def write_manifest(leaves: DataFrame, folder: str) -> str | None:
    """Store the tree over ``leaves`` (group, key, leaf, presented) in the new ``folder``; returns its root.

    ``presented`` is the leaf that ``prove`` lets climb in place of ``leaf``; null means the same.
    """
    spark = leaves.sparkSession
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf"), F.col("presented")]
    placed = assign_sequence(leaves.select("group", "key", "leaf", "presented"), order, "sequence")
    # A group's first position names its tree, so trees are in the order of their groups.
    groups = placed.groupBy(F.col("group").alias("_group")).agg(F.min("sequence").alias("tree"), F.count(F.lit(1)).alias("size"))
    placed = placed.join(groups, F.col("group").eqNullSafe(F.col("_group"))).withColumn("place", F.col("sequence") - F.col("tree"))
    members = F.sort_array(F.collect_list(F.struct("place", "key", "leaf", "presented"))).alias("members")
    runs = placed.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), "size").agg(members)
    runs.withColumn("node", _node_name(F.col("tree"), 0, F.col("place"))).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    spark.createDataFrame([], NODES).write.parquet(f"{folder}/nodes/level=0")
    if runs.isEmpty():
        return None
    # A group's only leaf is its last node as it is.
    hashed = F.when(F.col("size") == 1, F.col("members")[0]["leaf"]).otherwise(F.sha2(_joined(F.col("members.leaf")), 256))
    first = runs.select("tree", "place", F.ceil(F.col("size") / FAN_OUT).alias("size"), "node", hashed.alias("hash"))
    tops, level = _build_levels(first, 1, folder)
    assign_sequence(tops.select("tree", "node", "hash"), [F.col("tree")], "sequence").write.parquet(f"{folder}/groups")
    tops = spark.read.parquet(f"{folder}/groups")
    above = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("sequence") - 1).alias("place"), F.lit(tops.count()).alias("size"), "node", "hash")
    root, _ = _build_levels(above, level, folder)
    root.select("node", "hash").write.parquet(f"{folder}/root")
    return spark.read.parquet(f"{folder}/root").first()["hash"]


_CLIMB = """
WITH RECURSIVE climb(run, node, folded, siblings) AS (
    SELECT node, node, folded, X'' FROM {runs}
    UNION ALL
    SELECT run, parent, transform(folded, f -> sha2(concat(before, f, after), 256)), concat(siblings, unhex(concat(before, after)))
    FROM climb JOIN {links} AS links ON climb.node = links.node
)
SELECT run, folded, siblings FROM climb WHERE node = :root
"""


def _climb(runs: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """Every run's presented leaves at the root, and the siblings met on the way."""
    spark = runs.sparkSession
    ensure_checkpoint_dir(spark)
    limit = "spark.sql.cteRecursionRowLimit"  # by default a recursive query may return a million rows
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return spark.sql(_CLIMB, {"root": root}, runs=runs, links=links).checkpoint()
    finally:
        spark.conf.set(limit, before)


def prove(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each leaf of the stored manifest: key, leaf, subroot (the last node of its
    group), root, proof (a hash of all siblings on its way up, level by level), folded (where
    the presented leaf ends) and verified (whether that is the root)."""
    runs = spark.read.parquet(f"{folder}/runs")
    if runs.isEmpty():
        nothing = F.lit(None).cast("string")
        empty = runs.select(F.explode("members").alias("m")).select("m.key", "m.leaf", *[nothing.alias(c) for c in ("subroot", "root", "proof", "folded")])
        return empty.withColumn("verified", F.lit(None).cast("boolean"))
    root = spark.read.parquet(f"{folder}/root").first()
    groups = spark.read.parquet(f"{folder}/groups").select("tree", F.col("hash").alias("subroot"))

    before, after = _siblings(F.col("members.hash"), F.col("slot"))
    children = spark.read.parquet(f"{folder}/nodes").select("parent", "members", F.posexplode("members").alias("slot", "member"))
    links = children.select(F.col("member.node").alias("node"), "parent", before.alias("before"), after.alias("after"))

    def fold(member: Column, slot: Column) -> Column:
        presented = F.coalesce(member["presented"], member["leaf"])
        left, right = _siblings(F.col("members.leaf"), slot)
        return F.when(F.col("size") == 1, presented).otherwise(F.sha2(F.concat(left, presented, right), 256))

    climbed = _climb(runs.select("node", F.transform("members", fold).alias("folded")), links, root["node"])
    ended = runs.join(climbed, F.col("node") == F.col("run")).join(groups, "tree")
    leaves = ended.select("subroot", "siblings", "members", "folded", F.posexplode("members").alias("slot", "member"))
    before, after = _siblings(F.col("members.leaf"), F.col("slot"))
    return leaves.select(
        "member.key", "member.leaf", "subroot", F.lit(root["hash"]).alias("root"),
        F.sha2(F.concat(before, after, F.lower(F.hex("siblings"))), 256).alias("proof"),
        F.col("folded")[F.col("slot")].alias("folded"),
    ).withColumn("verified", F.col("folded") == F.col("root"))
