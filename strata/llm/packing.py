"""Packs documents into sequences of fixed length by cutting-stock column generation.

Documents are cut into whole sequences as far as they reach, and the rest once more into
whole quarters of a sequence and a short end, because long odd pieces leave gaps that few
others fit.  The pieces pose a cutting-stock problem over a histogram of piece lengths: a linear program chooses how
often to use each filling pattern, and a knapsack by dynamic programming prices new
patterns until none improves it.  Whole multiples of the patterns are taken as they
are, the few pieces left over are placed largest first, and ranked pieces of each length
class are then assigned to the places in the patterns.

Only the histogram, whose size is fixed by ``SEQUENCE`` and ``GRAIN``, reaches the driver.
Every id lies in exactly one piece.  Null and empty texts hold the end id alone.
Rows that repeat a document are packed once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir
from strata.llm import text as T
from strata.llm.encoding import piece_encoder

SEQUENCE = 2048
QUARTER = SEQUENCE // 4
#: Lengths count in steps of this many ids, rounded up; half a step a piece is lost on average.
GRAIN = 8
#: Pieces that the encoder remembers within a task: some 200 MB when full.
CACHED_PIECES = 200_000
#: The linear program ends when no pattern would save more than this share of a sequence.
TOLERANCE = 1e-3

PIECES = "part int, rank bigint, size_class int, doc bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of at most SEQUENCE ids, ranked within their input partition and length class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer, end_id, keeps_spaces=False, cached=CACHED_PIECES), TaskContext.get().partitionId()
        ranks = np.zeros(SEQUENCE // GRAIN + 1, np.int64)
        for batch in batches:
            for first, texts in T.slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                tokens = np.diff(bounds)
                full, rest = np.divmod(tokens, SEQUENCE)
                quarters = rest // QUARTER * QUARTER
                pieces = full + (quarters > 0) + (rest > quarters)
                owner = np.repeat(np.arange(len(texts)), pieces)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # In order: whole sequences, then the quarters if any, then the short end.
                short = (nth > full[owner]) | ((nth == full[owner]) & (quarters[owner] == 0))
                start = np.where(short, tokens[owner] - rest[owner] % QUARTER, nth * SEQUENCE)
                length = np.where(short, rest[owner] % QUARTER, np.where(nth < full[owner], SEQUENCE, quarters[owner]))
                at, raw = (bounds[owner] + start) * 4, memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at.tolist(), length.tolist())]
                size_class = -(-length // GRAIN)
                rank = np.zeros(len(owner), np.int64)
                order = np.argsort(size_class, kind="stable")
                counts = np.bincount(size_class, minlength=len(ranks))
                rank[order] = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - ranks, counts)
                ranks += counts
                docs = batch.column(0)[first : first + len(texts)].take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(owner), part, np.int32)), pa.array(rank), pa.array(size_class.astype(np.int32)), docs,
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(tokens[owner])],
                    names=[c.split()[0] for c in PIECES.split(", ")],
                )
        encoder.forget()
        T.release_memory()

    return documents.select(F.col(doc).cast("long"), F.col(text).cast("binary")).mapInArrow(cut, PIECES)


def best_pattern(values: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: how many pieces of each class fill a sequence with the most value."""
    capacity = len(values) - 1
    best, choice, worth = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64), values[classes]
    for room in range(int(classes[0]), capacity + 1):
        fit = classes[: np.searchsorted(classes, room, "right")]
        options = best[room - fit] + worth[: len(fit)]
        k = int(options.argmax())
        choice[room], best[room] = fit[k], options[k]
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0 and best[room] > 0:
        pattern[choice[room]] += 1
        room -= choice[room]
    return pattern


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each in the linear program; ``demand[k]``: pieces of class k."""
    capacity = len(demand) - 1
    classes = np.flatnonzero(demand)
    fits = capacity // np.maximum(classes, 1)
    patterns = np.diag(fits).astype(float)  # column j uses only pieces of classes[j]
    inverse, amount = np.diag(1.0 / fits), demand[classes] / fits
    for _ in range(50 * capacity):
        prices = np.zeros(capacity + 1)
        prices[classes] = np.maximum(inverse.sum(0), 0)  # every pattern costs one sequence
        new = best_pattern(prices, classes)[classes].astype(float)
        if prices[classes] @ new <= 1 + TOLERANCE:
            break
        direction = inverse @ new
        ratio = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount -= step * direction
        amount[out] = step
        patterns[:, out] = new
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
    full = np.zeros((len(classes), capacity + 1), np.int64)
    full[:, classes] = patterns.T
    return [(p, float(x)) for p, x in zip(full, np.maximum(amount, 0))]


def plan_sequences(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole repeats that place every piece exactly once."""
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, amount in solve_patterns(demand) if demand.any() else []:
        used = pattern > 0
        times = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()) if used.any() else 0)
        if times:
            plan.append((pattern, times))
            left -= pattern * times
    while left.any():  # fewer sequences than there are classes, about
        pattern, room = np.zeros_like(left), len(left) - 1
        for size in np.flatnonzero(left)[::-1]:
            if size <= room:
                pattern[size] = min(left[size], room // size)
                room -= size * pattern[size]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def places(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, end rank, first sequence, pieces a sequence) of each pattern's places."""
    out, taken, sequence = [], {}, 0
    for pattern, times in plan:
        for size in np.flatnonzero(pattern).tolist():
            first, each = taken.get(size, 0), int(pattern[size])
            taken[size] = first + each * times
            out.append((size, first, taken[size], sequence, each))
        sequence += times
    return out


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a piece: its document and place there, and its sequence and offset in it."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = cut_documents(documents, tokenizer, end_id, doc, text).checkpoint()
    counts = pieces.groupBy("part", "size_class").agg(F.count(F.lit(1)).alias("n"))
    demand = np.zeros(SEQUENCE // GRAIN + 1, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect():  # one row a class at most
        demand[row.size_class] = row.n
    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "size_class", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    table = np.array(places(plan_sequences(demand)), np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    span = np.int64(demand.max(initial=0) + 1)

    @F.arrow_udf("bigint")
    def sequence(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False).astype(np.int64), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(table[:, 0] * span + table[:, 1], size * span + rank, "right") - 1
        return pa.array(table[at, 3] + (rank - table[at, 1]) // table[at, 4])

    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc", "start", "part", "rank")
    return (
        pieces.join(counts, ["part", "size_class"])
        .withColumn("sequence_id", sequence("size_class", F.col("rank") + F.col("earlier")))
        .withColumn("offset", F.coalesce(F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(F.col("doc").alias(doc), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
