"""The corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import scratch_path
from strata.llm import (
    decontamination,
    license_scan,
    merkle_manifest,
    near_duplicates,
    packing,
    quality_lines,
    quality_model,
    ranked_search,
    secret_scan,
    sharding,
    substring_dedup,
    text,
    token_files,
    url_templates,
)

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions, also re-parameterised ones."""
    return decontamination.find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def token_files_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files, and their checksum as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))

    def digest(doc_ids: list[int], start: int, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        columns = [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path, digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 ids."""
    return packing.pack_documents(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for each document."""
    judged = read(spark, source_dir, "documents").select("doc_id", quality_lines.line_quality(F.col("text"), with_text=False).alias("lines"))
    return judged.select("doc_id", "lines.*").drop("cleaned")


def shards_by_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, each of documents of like size, source and language."""
    documents = read(spark, source_dir, "documents")
    dimensions = {
        "size": F.log2(F.octet_length("text") + 1),
        "source": sharding.category(F.col("source")),
        "lang": sharding.category(F.col("lang")),
    }
    return sharding.assign_shards(documents, 8, dimensions).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has, and a digest of the rest."""
    parsed = substring_dedup.parse_documents(read(spark, source_dir, "documents").select("doc_id", "text"))
    return parsed.select("doc_id", "parsed.n_words", "parsed.n_removed", F.sha2("parsed.kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of each document and how many documents it is linked to."""
    found = near_duplicates.near_duplicates(read(spark, source_dir, "documents"))
    id_ = lambda name: F.when(F.col(name) != text.LAST_ID, F.col(name))
    return found.select(id_("doc").alias("doc_id"), id_("class_doc").alias("class_id"), "n_links")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the listed rules or else by its template."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in each document, masked but for their first characters."""
    found = secret_scan.find_secrets(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        F.when(F.col("doc") != text.LAST_ID, F.col("doc")).alias("doc_id"), "place", F.length("found").alias("length"),
        F.concat(F.left("found", F.lit(4)), F.lit("...")).alias("begins"), F.sha2("found", 256).alias("sha256"), "score",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document from a model that never saw a fifth of the labels."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # The bounded sample is drawn from the labels, so only the texts it names are looked up.
    labels = read(spark, source_dir, "labels").select("doc_id", "quality").where(~held_out & F.col("quality").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality_model.MAX_TRAINING_ROWS)
    model = quality_model.train(documents.join(F.broadcast(sample), "doc_id"), "text", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in each document: the three that most texts use, all labels, and how far they restrict use."""
    common = ["cc by", "general public license", "all rights reserved"]
    found = read(spark, source_dir, "documents").select("doc_id", license_scan.licence_notices(F.col("text")).alias("found"))
    found = found.select("doc_id", "found.*").withColumn("base", F.filter("notices", lambda n: n["phrase"].isin(common)))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.col(f"{notices}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.restriction"), F.lit(0.0)).alias("score"),
    )


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proof of each document against the corpus manifest, a third of them with their text in lower case."""
    documents = read(spark, source_dir, "documents")
    fields = lambda text: merkle_manifest.field_hash([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = documents.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), fields(F.col("text")).alias("leaf"), F.when(tampered, fields(lowered)).alias("presented")
    )
    folder = scratch_path(spark, "manifest")
    merkle_manifest.write_manifest(leaves, folder)
    names = {"key": "doc_id", "proof": "proof_sha256", "folded": "folded_root"}
    return merkle_manifest.prove(spark, folder).withColumnsRenamed(names)
