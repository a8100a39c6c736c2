"""Removes word passages that an earlier document already has, by relative Lempel-Ziv parsing.

The reference is every document of the corpus, indexed in blocks.  A text is parsed
greedily against all blocks at once: a factor grows as long as its next window of
``WINDOW`` words also begins in a document with a smaller id, and other words are
literals.  Windows across the joint of two factors are looked up like any other, so a
passage that continues in another reference document is found as well.

Windows reach their block by an anchor, the smallest hash of the ``GRAM``-word runs
inside, which neighbouring windows mostly share: an anchor travels once for its run of
windows and each window adds four bytes.  A task first answers what its own texts
decide among themselves and sends each distinct window once, so a passage that a third
of the corpus shares costs one entry a task.

Null and empty texts have no words and lose none.  Rows that repeat an id do not make
each other duplicates; a null id counts as larger than all others.
"""

from __future__ import annotations

import itertools
import operator
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import text as T

WINDOW = 13
GRAM = 6  # an anchor is the least of the WINDOW - GRAM + 1 = 8 runs in a window

_U4, _U8, _I8 = np.dtype("<u4"), np.dtype("<u8"), np.dtype("<i8")
#: Windows on their way to an index block have anchors and prints.  Answers have neither: they
#: are on their way to the documents, and ``counts`` says how many runs each document has.
_ROWS = "block int, ids binary, runs binary, anchors binary, prints binary, counts binary"
_NAMES = [c.split()[0] for c in _ROWS.split(", ")]
RESULT = "n_words bigint, n_removed bigint, factors array<struct<start int, length int>>, kept string"


def runs_of(starts: np.ndarray) -> np.ndarray:
    """(first, count) of each run of consecutive ascending positions."""
    begins = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return np.stack([starts[begins], np.diff(np.append(begins, len(starts)))], 1)


def positions(runs: np.ndarray) -> np.ndarray:
    first, count = runs[:, 0].astype(np.int64), runs[:, 1].astype(np.int64)
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def later(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry of smaller rank has too; ``rank`` ascends."""
    order = np.argsort(keys, kind="stable")
    keys, rank = keys[order], rank[order]
    begins = np.ones(len(keys), bool)
    begins[1:] = keys[1:] != keys[:-1]
    first = rank[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
    out = np.zeros(len(keys), bool)
    out[order] = rank > first
    return out


def _answers(ids: np.ndarray, owner: np.ndarray, place: np.ndarray, blocks: int) -> Iterator[dict]:
    """The matched windows, packed by the block that their document belongs to.

    ``owner`` and, for each owner, ``place`` ascend.
    """
    begins = np.ones(len(owner), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (np.diff(place) != 1)
    begins = np.flatnonzero(begins)
    runs = np.stack([place[begins], np.diff(np.append(begins, len(owner)))], 1)
    docs, first, counts = np.unique(owner[begins], return_index=True, return_counts=True)
    block = ids[docs, 0] % blocks
    for k in np.unique(block):
        at = np.flatnonzero(block == k)
        own = positions(np.stack([first[at], counts[at]], 1))
        yield {
            "block": int(k), "ids": ids[docs[at]].astype(_I8).tobytes(), "runs": runs[own].astype(_U4).tobytes(),
            "counts": counts[at].astype(_U4).tobytes(),
        }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(_NAMES, kinds)], names=_NAMES)


def _send(ids: np.ndarray, texts: list[bytes], blocks: int) -> Iterator[dict]:
    """What one slice of texts answers itself, and its distinct windows by block."""
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], [texts[k] for k in order]
    words, bounds = T.split_words(texts)
    starts = T.window_starts(bounds, WINDOW)
    if not len(starts):
        return
    codes = np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))
    if len(_CODES) > T.VOCABULARY_LIMIT:
        _CODES.clear()
    prints = T.window_hashes(codes, WINDOW)[starts]
    anchor = T.window_hashes(codes, GRAM)
    for step in (1, 2, 4):
        anchor = np.minimum(anchor[:-step], anchor[step:])
    anchor = anchor[starts]
    owner = np.searchsorted(bounds, starts, "right") - 1
    place = starts - bounds[owner]
    known = later(prints, ids[owner])
    keys = np.stack([ids, np.fromiter(map(T.text_hash, texts), np.int64, len(texts))], 1)
    yield from _answers(keys, owner[known], place[known], blocks)
    anchor, prints, owner, place = (x[~known] for x in (anchor, prints, owner, place))
    block = (anchor % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    for k in range(blocks):
        at = order[cuts[k] : cuts[k + 1]]
        if len(at):
            a, o, p = anchor[at], owner[at], place[at]
            begins = np.ones(len(at), bool)
            begins[1:] = (a[1:] != a[:-1]) | (o[1:] != o[:-1]) | (np.diff(p) != 1)
            begins = np.flatnonzero(begins)
            docs, local = np.unique(o[begins], return_inverse=True)
            runs = np.stack([local, p[begins], np.diff(np.append(begins, len(at)))])
            yield {
                "block": k, "ids": keys[docs].astype(_I8).tobytes(), "anchors": a[begins].astype(_U8).tobytes(),
                "runs": runs.astype(_U4).tobytes(), "prints": prints[at].astype(_U4).tobytes(),
            }


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        code = self[word] = T.word_code(word)
        return code


_CODES = _Codes()


def _match(rows: list[dict], blocks: int) -> Iterator[dict]:
    """Looks up all windows of one block among each other."""
    ids, anchors, runs, prints, seen = [], [], [], [], 0
    for r in rows:
        ids.append(np.frombuffer(r["ids"], _I8).reshape(-1, 2))
        anchors.append(np.frombuffer(r["anchors"], _U8))
        own = np.frombuffer(r["runs"], _U4).reshape(3, -1).astype(np.int64)
        own[0] += seen
        seen += len(ids[-1])
        runs.append(own)
        prints.append(np.frombuffer(r["prints"], _U4))
    ids, anchors, runs, prints = np.concatenate(ids), np.concatenate(anchors), np.concatenate(runs, 1), np.concatenate(prints)
    doc, first, count = runs
    begin = np.cumsum(count) - count
    order = np.argsort(ids[doc, 0], kind="stable")  # runs by ascending document id
    doc, first, count, anchors = doc[order], first[order], count[order], anchors[order]
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    prints = prints[np.repeat(begin[order], count) + inside].astype(np.uint64)
    keys = np.repeat(T.mixed(anchors), count) ^ T.mixed(prints + np.uint64(1))
    owner = np.repeat(doc, count)
    found = later(keys, ids[owner, 0])
    owner, place = owner[found], (np.repeat(first, count) + inside)[found]
    order = np.lexsort((place, owner))
    yield from _answers(ids, owner[order], place[order], blocks)


def _merge(rows: list[dict]) -> pa.RecordBatch:
    """All runs of each document, in one row."""
    found: dict[tuple[int, int], list[bytes]] = defaultdict(list)
    for r in rows:
        ends = (np.cumsum(np.frombuffer(r["counts"], _U4), dtype=np.int64) * 8).tolist()
        for key, a, b in zip(np.frombuffer(r["ids"], _I8).reshape(-1, 2).tolist(), [0, *ends], ends):
            found[tuple(key)].append(r["runs"][a:b])
    doc, text_hash = zip(*found)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(text_hash, pa.int64()), pa.array([b"".join(x) for x in found.values()], pa.binary())],
        names=["doc", "hash", "runs"],
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, which come one after another."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(own) for _, own in itertools.groupby(rows, operator.itemgetter("block")))


def matched_windows(documents: DataFrame, doc: str, text: str) -> DataFrame:
    """(doc, hash, runs): windows of each document that begin in an earlier one too."""
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in T.slices(batch.column(1)):
                ids = batch.column(0)[first : first + len(texts)].to_numpy(zero_copy_only=False)
                if rows := list(_send(ids, texts, blocks)):
                    yield _batch(rows)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_block(batches):
            answers = [r for r in rows if r["anchors"] is None]
            windows = [r for r in rows if r["anchors"] is not None]
            if answers := answers + (list(_match(windows, blocks)) if windows else []):
                yield _batch(answers)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_merge, _by_block(batches))

    sent = documents.select(T.document_key(documents, doc, text)[0], F.col(text).cast("binary")).mapInArrow(send, _ROWS)
    answers = sent.repartition(blocks, "block").sortWithinPartitions("block").mapInArrow(match, _ROWS)
    return answers.repartition(blocks, "block").sortWithinPartitions("block").mapInArrow(merge, "doc bigint, hash bigint, runs binary")


def parse_documents(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with a struct ``parsed`` (see RESULT): factors, and the text that is left.

    The left text is the remaining words joined by one space.
    """

    @F.arrow_udf(RESULT)
    def parse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts, runs):
            words = (value.as_py() or b"").split()
            gone, factors = np.zeros(len(words), bool), []
            if own := own.as_py():
                starts = positions(np.frombuffer(own, _U4).reshape(-1, 2))
                gone = T.covered_by(starts, WINDOW, len(words))
                factors = [{"start": a, "length": n + WINDOW - 1} for a, n in runs_of(np.unique(starts)).tolist()]
                words = [w for w, cut in zip(words, gone.tolist()) if not cut]
            out.append({"n_words": len(gone), "n_removed": int(gone.sum()), "factors": factors, "kept": b" ".join(words).decode("utf-8", "replace")})
        factor = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("factors", factor), ("kept", pa.string())]))

    found = T.unused_name(documents, "_runs")
    matches = matched_windows(documents, doc, text).withColumnRenamed("runs", found)
    id_, hash_ = T.document_key(documents, doc, text)
    joined = documents.join(matches, (id_ == matches["doc"]) & (hash_ == matches["hash"]), "left").select(*[documents[c] for c in documents.columns], found)
    return joined.withColumn("parsed", parse(documents[text].cast("binary"), F.col(found))).drop(found)
