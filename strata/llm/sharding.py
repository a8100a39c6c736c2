"""Shards of nearly equal bytes whose documents are alike, by k-d tree partitioning.

All documents start in one cell.  A cell that should become n shards is cut along its
widest metadata dimension where the lower part holds n // 2 of n shares of its bytes:
a weighted median, found by summing bytes by 16 bits of the sort key at a time.  Each
sum is combined before the shuffle, and a table of cells and cuts is all that grows
with the number of shards.

Copies of a text take the metadata of one of them, and sort keys end in a checksum of the
text and then of the id.  So equal texts share a shard, unless a cut falls among copies
that hold over ``MAX_TILT`` of a cell: those are cut to keep the sizes equal, however many
documents share a text or a source.  Null texts count as empty; repeated rows are placed like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir
from strata.operators.numbering import assign_sequence

#: Share of a cell's bytes by which a cut may move to keep equal texts together.
MAX_TILT = 0.002
_DIGIT = 16
_ID_BITS = 19


def _key(position: Column, text_crc: Column, doc: Column) -> Column:
    """63 bits: 24 of the position between 0 and 1, 20 of the text, 19 of the id."""
    value = F.least(F.floor(position * (1 << 24)), F.lit((1 << 24) - 1)).cast("long")
    return (
        F.shiftleft(value, 39)
        + F.shiftleft(F.shiftright(text_crc, 12), _ID_BITS)
        + F.shiftright(F.crc32(F.coalesce(doc.cast("string"), F.lit("")).cast("binary")), 13)
    )


def category(column: Column) -> Column:
    """A place between 0 and 1 for a text value; equal values have the same."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) / F.lit(float(1 << 32))


def assign_shards(documents: DataFrame, shards: int, dimensions: dict[str, Column], doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, size, text_crc32, shard, slot) for each document.

    ``dimensions`` are numbers; each is scaled by its range over all documents.  ``size``
    is the text's bytes plus one, ``slot`` the place within the shard in order of id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    names = list(dimensions)
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    places = [f"_{n}" for n in names]
    points = documents.select(
        F.col(doc).alias("doc"), F.xxhash64(body).alias("copy"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"_{n}") for n, c in dimensions.items()],
    ).checkpoint()
    shared = points.groupBy("copy").agg(F.min(F.struct(*places)).alias("at")).select("copy", "at.*")
    points = points.drop(*places).join(shared, "copy")
    ranges = points.agg(*[F.min(f"_{n}").alias(f"lo_{n}") for n in names], *[F.max(f"_{n}").alias(f"hi_{n}") for n in names]).first()
    scaled = [
        (F.col(f"_{n}") - (ranges[f"lo_{n}"] or 0.0)) / ((ranges[f"hi_{n}"] or 0.0) - (ranges[f"lo_{n}"] or 0.0) or 1.0)
        for n in names
    ]
    keys = F.array(*[_key(p, F.col("text_crc32"), F.col("doc")) for p in scaled])
    points = points.select("doc", "size", "text_crc32", keys.alias("keys"), F.lit(0).alias("shard"), F.lit(shards).alias("share")).checkpoint()
    for _ in range((shards - 1).bit_length()):
        points = _halve(points, len(names)).checkpoint()
    numbered = assign_sequence(points.select("doc", "size", "text_crc32", "shard"), [F.col("shard"), F.col("doc"), F.col("text_crc32")], "_row")
    first = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(first, "shard").select(
        F.col("doc").alias(doc), "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def _halve(points: DataFrame, dimensions: int) -> DataFrame:
    """Cuts every cell that stands for more than one shard; there are fewer cells than shards."""
    value = lambda k: F.shiftright(F.col("keys")[k], 39)
    widths = F.array(*[F.max(value(k)) - F.min(value(k)) for k in range(dimensions)])
    cells = points.where("share > 1").groupBy("shard", "share").agg(F.sum("size").alias("bytes"), widths.alias("widths"))
    cells = cells.select(
        "shard", F.array_position("widths", F.array_max("widths")).cast("int").alias("axis"),
        (F.col("bytes") * F.floor(F.col("share") / 2) / F.col("share")).alias("target"),
        F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("below"),
    ).checkpoint()
    key = F.element_at("keys", F.col("axis"))
    for digit in range(4):
        shift = 64 - _DIGIT * (digit + 1)
        inside = F.lit(True) if digit == 0 else F.shiftright(key, shift + _DIGIT) == F.col("cut")
        sums = (
            points.join(F.broadcast(cells), "shard").where(inside)
            .groupBy("shard", "axis", "target", "cut", "below", F.shiftright(key, shift).alias("next"))
            .agg(F.sum("size").alias("bytes"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("next"))  # 65,536 rows a cell at most
        reached = sums.withColumn("upto", F.col("below") + upto).where(F.col("upto") >= F.col("target"))
        cells = (
            reached.groupBy("shard", "axis", "target")
            .agg(F.min(F.struct("next", (F.col("upto") - F.col("bytes")).alias("below"))).alias("at"))
            .select("shard", "axis", "target", F.col("at.next").alias("cut"), F.col("at.below").alias("below"))
            .checkpoint()
        )
    # Copies of the text at the cut all go below it if they are few enough.
    same_text = F.shiftright(key, _ID_BITS) == F.shiftright(F.col("cut"), _ID_BITS)
    copies = points.join(F.broadcast(cells), "shard").where(same_text).groupBy("shard").agg(F.sum("size").alias("copies"))
    cells = cells.join(copies, "shard").withColumn(
        "cut", F.when(F.col("copies") <= MAX_TILT * F.col("target"), F.col("cut").bitwiseOR((1 << _ID_BITS) - 1)).otherwise(F.col("cut"))
    )
    lower = F.floor(F.col("share") / 2).cast("int")
    above = F.coalesce(key > F.col("cut"), F.lit(False))
    return points.join(F.broadcast(cells.select("shard", "axis", "cut")), "shard", "left").select(
        "doc", "size", "text_crc32", "keys",
        F.when(above, F.col("shard") + lower).otherwise(F.col("shard")).alias("shard"),
        F.when(F.col("cut").isNull(), F.col("share")).when(above, F.col("share") - lower).otherwise(lower).alias("share"),
    )
