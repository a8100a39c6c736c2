"""Token-id files compressed by a grammar: repeated id pairs become nonterminals (Re-Pair).

The file format is Parquet, one row for each shard of some megabytes of text, in
ascending document order:

=============== ======================================================================
``part, seq``   position of the shard: range partition, then number within it
``start``       ids of the same partition that lie before the shard
``rules``       uint32 pairs; rule k says what symbol ``first_rule + k`` stands for
``expansion``   uint32 length in ids of each rule
``symbols``     uint32 symbols of all documents, one after another
``doc_ids``     ids of the shard's documents
``doc_symbols`` how many symbols each document has; none spans two documents
``doc_tokens``  how many ids each document has
=============== ======================================================================

Pairs are replaced, the most frequent first, until no further one saves space.  Prose repeats its words, so pairs
inside a word are counted and replaced once for each distinct word, weighted by how often
it occurs; then pairs of the symbols that remain are replaced throughout the documents.

One document, or a part of it, can be decoded alone (:func:`read_documents`): its symbols
are found by summing ``doc_symbols``, a position inside it by summing expansion lengths.
Null and empty texts hold the end id only.  Rows that repeat a document id are stored one
after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import text as T
from strata.llm.encoding import Pieces, piece_encoder

#: A rule takes three numbers (its pair and its length) and saves one wherever it is used.
MIN_USES = 4
#: Pairs at least this fraction as frequent as the most frequent one are replaced in the same round.
SAME_ROUND = 256
_SLOT_BITS = 20
_NO_RANK = np.iinfo(np.int64).max

FILE_COLUMNS = (
    "part int, seq int, start bigint, first_rule int, rules binary, expansion binary, symbols binary, "
    "doc_ids array<bigint>, doc_symbols array<int>, doc_tokens array<int>"
)


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``length[k]`` values from ``start[k]`` on, for each k in turn."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(length.sum())]


class Grammar:
    """Rules for symbols from ``first`` on; each refers to ids and earlier rules only."""

    def __init__(self, first: int, rules: np.ndarray | None = None, expansion: np.ndarray | None = None):
        self.first = first
        self.rules = np.zeros((0, 2), np.uint32) if rules is None else rules
        self.expansion = np.zeros(0, np.uint32) if expansion is None else expansion

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        out, rule = np.ones(len(symbols), np.int64), np.flatnonzero(symbols >= self.first)
        out[rule] = self.expansion[symbols[rule] - self.first]
        return out

    def shorten(self, symbols: np.ndarray, ends: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Replace pairs within the texts that end at ``ends`` until none saves space; ``weight``: uses of each symbol, if not one.

        Symbols are linked to their neighbours, so a round costs only as much as the pairs that may still be replaced.
        """
        none = len(symbols)
        symbols, after, before = symbols.copy(), np.arange(1, none + 2), np.arange(-1, none)
        after[ends[ends > 0] - 1] = before[ends] = before[0] = none
        ranks, gone, near = np.full(none + 1, _NO_RANK), np.zeros(none + 1, bool), np.zeros(none + 1, bool)
        at = np.flatnonzero(after[:none] < none)
        while len(at):
            keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[after[at]]
            # A pair occurs at most as often as its slot: rare ones go before the sort.
            slot = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            often = np.bincount(slot, None if weight is None else weight[at])[slot] >= MIN_USES
            at, keys = at[often], keys[often]
            if not len(at):
                break
            order = np.argsort(keys)
            at, keys = at[order], keys[order]
            begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            size = np.diff(np.append(begins, len(keys)))
            uses = size if weight is None else np.add.reduceat(weight[at], begins)
            chosen = uses >= max(MIN_USES, uses.max() // SAME_ROUND)
            pairs = keys[begins[chosen]]
            rank = np.empty(len(pairs), np.int64)
            # Ties in no regular order: along a repeated passage they would leave one pair a round.
            rank[np.lexsort((T.mixed(pairs), -uses[chosen]))] = np.arange(len(pairs))
            ranks[at[np.repeat(chosen, size)]] = np.repeat(rank, size[chosen])
            place, rule = self._without_overlap(np.sort(at[np.repeat(chosen, size)]), before, after, ranks)
            worth = np.bincount(rule, None if weight is None else weight[place], len(pairs)) >= MIN_USES
            place, rule = place[worth[rule]], rule[worth[rule]]
            stays = uses >= MIN_USES
            stays[chosen] = worth[rank]  # beside the pairs that it overlaps, another one saves nothing
            at = at[np.repeat(stays, size)]

            symbols[place] = (self.first + len(self.rules) + np.cumsum(worth) - 1)[rule]
            self._add(pairs[np.argsort(rank)][worth])
            second = after[place]
            gone[second] = True
            after[place] = after[second]
            before[after[place]] = place
            # New symbols form new pairs with their neighbours.
            near[place] = near[before[place]] = True
            new = np.flatnonzero(near[:none])
            near[new] = False
            new = new[after[new] < none]
            known = gone.copy()
            known[new] = known[place] = True
            at = np.concatenate([at[~known[at]], new])
        left = np.concatenate([[0], np.cumsum(~gone[:none])])
        return symbols[~gone[:none]], left[ends]

    def _add(self, pairs: np.ndarray) -> None:
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        length = self.lengths(new[:, 0]) + self.lengths(new[:, 1])
        self.rules = np.concatenate([self.rules, new])
        self.expansion = np.concatenate([self.expansion, length.astype(np.uint32)])

    @staticmethod
    def _without_overlap(place: np.ndarray, before: np.ndarray, after: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of overlapping pairs the one of least rank; of a run of one pair every other.  Clears ``ranks``."""
        own, left, right = ranks[place], ranks[before[place]], ranks[after[place]]
        ranks[place] = _NO_RANK
        number = np.arange(len(place))
        in_run = number - np.maximum.accumulate(np.where(own != left, number, 0))
        kept = (own <= left) & (own <= right) & (in_run % 2 == 0)
        return place[kept], own[kept]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for; each rule among them is expanded once."""
        used = np.unique(symbols[symbols >= self.first])
        ids = used
        while len(at := np.flatnonzero(ids >= self.first)):
            pair = self.rules[ids[at] - self.first]
            repeats = np.ones(len(ids), np.int64)
            repeats[at] = 2
            ids, place = np.repeat(ids, repeats), at + np.arange(len(at))
            ids[place], ids[place + 1] = pair[:, 0], pair[:, 1]
        length = self.lengths(used)
        # Plain ids follow the expanded rules in one table.
        start = np.arange(self.first + len(self.rules)) + len(ids)
        start[used] = np.cumsum(length) - length
        return gather(np.concatenate([ids, np.arange(self.first, dtype=np.uint32)]), start[symbols], self.lengths(symbols))

    def expand_range(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` of what ``symbols`` stand for, expanding no others than those there."""
        ends = np.cumsum(self.lengths(symbols))
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first:last])[max(start - skipped, 0) : max(stop - skipped, 0)]


def compress(pieces: Pieces) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """(grammar, symbols of all texts, where each text ends in them)."""
    count = np.bincount(pieces.numbers, minlength=len(pieces.length))
    used = np.flatnonzero(count)
    length = pieces.length[used]
    ids = gather(pieces.ids, pieces.start[used], length)
    grammar = Grammar(int(ids.max(initial=0)) + 1)
    symbols, ends = grammar.shorten(ids, np.cumsum(length), np.repeat(count[used], length))

    own = np.zeros((2, len(count)), np.int64)  # start and number of symbols of each piece
    own[1, used] = np.diff(ends, prepend=0)
    own[0, used] = ends - own[1, used]
    start, length = own[:, pieces.numbers]
    texts = np.concatenate([[0], np.cumsum(length)])[pieces.bounds[1:]]
    symbols = gather(symbols, start, length)
    return grammar, *grammar.shorten(symbols, texts)


def _shard(part: int, seq: int, start: int, docs: list[int], pieces: Pieces) -> tuple[pa.RecordBatch, int]:
    """The file's row for these documents, and how many ids they have."""
    grammar, symbols, ends = compress(pieces)
    tokens = np.diff(np.concatenate([[0], np.cumsum(pieces.length[pieces.numbers])])[pieces.bounds])
    values = {
        "part": (part, pa.int32()), "seq": (seq, pa.int32()), "start": (start, pa.int64()), "first_rule": (grammar.first, pa.int32()),
        "rules": (grammar.rules.astype("<u4").tobytes(), pa.binary()),
        "expansion": (grammar.expansion.astype("<u4").tobytes(), pa.binary()),
        "symbols": (symbols.astype("<u4").tobytes(), pa.binary()),
        "doc_ids": (docs, pa.list_(pa.int64())),
        "doc_symbols": (np.diff(ends, prepend=0).tolist(), pa.list_(pa.int32())),
        "doc_tokens": (tokens.tolist(), pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in values.values()], list(values)), int(tokens.sum())


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the files below ``path``."""
    spark = documents.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq, start = piece_encoder(tokenizer, end_id, keeps_spaces=True), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, texts in T.slices(batch.column(1)):
                docs = batch.column(0)[row : row + len(texts)].to_pylist()
                shard, tokens = _shard(part, seq, start, docs, encoder.encode_pieces(texts))
                yield shard
                seq, start = seq + 1, start + tokens

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
        .repartitionByRange(partitions, "doc")
        .sortWithinPartitions("doc")
        .mapInArrow(encode, FILE_COLUMNS)
        .write.parquet(path)
    )


def _grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    rules, expansion, symbols = (np.frombuffer(row[c], "<u4") for c in ("rules", "expansion", "symbols"))
    return Grammar(row["first_rule"], rules.reshape(-1, 2), expansion), symbols


def read_token_files(spark: SparkSession, path: str, digest, schema: str) -> DataFrame:
    """Decodes the files; ``digest(doc_ids, start, ids, bounds)`` makes an Arrow batch of each shard.

    ``start`` is the number of ids in all documents before the shard.
    """
    files = spark.read.parquet(path)
    own = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each partition: the window and the broadcast are bounded by their number, not by the data.
    before = files.groupBy("part").agg(F.max(F.col("start") + own).alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar, symbols = _grammar(row)
                bounds = np.concatenate([[0], np.cumsum(row["doc_tokens"])])
                yield digest(row["doc_ids"], row["before"] + row["start"], grammar.expand(symbols), bounds)

    return files.drop("doc_symbols").join(F.broadcast(before), "part").mapInArrow(decode, schema)


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The ids of chosen parts of documents: (doc_id, start, ids) for each row (doc_id, start, length) of ``wanted``.

    Only the symbols that hold these parts are expanded.  A part that reaches beyond its
    document ends with it; a document id stored more than once gives a row for each.
    """
    files = spark.read.parquet(path)
    places = files.select("part", "seq", F.posexplode("doc_ids").alias("place", "doc_id"))
    parts = wanted.select("doc_id", F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"))
    parts = places.join(parts, "doc_id").select("part", "seq", F.struct("doc_id", "place", "start", "length").alias("wanted"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar, symbols = _grammar(row)
                ends = np.cumsum(row["doc_symbols"])
                w = row["wanted"]
                own = symbols[ends[w["place"]] - row["doc_symbols"][w["place"]] : ends[w["place"]]]
                ids = grammar.expand_range(own, w["start"], w["start"] + w["length"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["doc_id"]], pa.int64()), pa.array([w["start"]], pa.int64()), pa.array([ids.tolist()], pa.list_(pa.int64()))],
                    names=["doc_id", "start", "ids"],
                )

    shards = files.select("part", "seq", "first_rule", "rules", "expansion", "symbols", "doc_symbols")
    return shards.join(parts, ["part", "seq"]).mapInArrow(decode, "doc_id bigint, start bigint, ids array<bigint>")
