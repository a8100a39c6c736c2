"""Reading raw CSV extracts with declared schemas and a reject budget.

The extracts are comma-separated with one header line, bound to the schema by
position.  Quotes are ordinary data, padding is kept and an empty field is
NULL.  A line is rejected when its field count is wrong (a blank line has one
field), a value does not convert to its column type, or a text value is longer
than the source allows.
Lines are split and converted with native expressions, so the whole check runs
inside the scan's tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.extracts import MAX_TEXT_LENGTH


@dataclass
class CsvRead:
    rows: DataFrame  # accepted rows with the declared schema
    rejects: DataFrame  # line, reason
    checked: DataFrame  # every line with its typed fields and reason (NULL when accepted)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the extract's files, whole and as written, but for the first of each file.

    The first line is known by its position alone, so a later line that repeats the
    header is kept.  Lines are numbered in reading order; a first pass, which reads no
    more than those numbers, finds where each file begins (one row per file).
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_number"),
        F.col("_metadata.file_path").alias("_file"),
        (F.col("_metadata.file_block_start") == 0).alias("_at_start"),
    )
    first = lines.where("_at_start").groupBy("_file").agg(F.min("_number").alias("_number")).select("_number")
    return lines.join(F.broadcast(first), "_number", "left_anti").select("line")


def read_source_csv(
    spark: SparkSession, path: str, schema: T.StructType, max_text_length: int = MAX_TEXT_LENGTH
) -> CsvRead:
    """Parse an extract into accepted rows and rejected lines with a reason.

    ``checked`` lets a caller count rejects while it writes the accepted rows.
    """
    lines = read_lines(spark, path)
    n = len(schema.fields)
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.select("line", fields.alias("_f"))
    typed, problems = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get("_f", F.lit(i))
        text = isinstance(f.dataType, T.StringType)
        typed.append(F.when(raw != "", raw if text else raw.try_cast(f.dataType)).alias(f.name))
        problem = F.length(f.name) > max_text_length if text else (raw != "") & F.col(f.name).isNull()
        problems.append(F.when(problem, F.lit(f"{'too long' if text else 'not convertible'}: {f.name}")))
    reason = F.when(F.size("_f") != n, F.concat(F.lit(f"expected {n} fields, found "), F.size("_f").cast("string")))
    # The reason reads the converted fields in a step of its own, so that none is converted twice.
    converted = parsed.select("line", "_f", *typed)
    checked = converted.select("line", *schema.names, F.coalesce(reason, *problems).alias("_reject"))
    rows = checked.where(F.col("_reject").isNull()).select(*[f.name for f in schema.fields])
    rejects = checked.where(F.col("_reject").isNotNull()).select("line", F.col("_reject").alias("reason"))
    return CsvRead(rows=rows, rejects=rejects, checked=checked)
