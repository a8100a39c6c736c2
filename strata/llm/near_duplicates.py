"""Near-duplicate documents: an n-gram Jaccard self-join over a MinHash LSH forest.

A document is the set of its five-word shingles; a text of one to four words is one
shingle.  Documents with equal sets are copies and go on as one.  Each of ``TREES``
trees sorts the sets by a prefix of ``PREFIX`` MinHash values, a fixed length: two sets of
Jaccard similarity ``SIMILARITY`` share one in some tree with a chance of 99.997 %.

Within a shared prefix a set is compared by signature with the first set of each kind,
its leaders, not with all others: a first pass does so inside each input partition, so
of a very large group only the leaders are compared again.  Groups with a set between
them are joined.  The resulting groups are then verified
exactly: all shingles of their texts are compared, in blocks of ``BLOCK`` sets where a
group is larger.  Links are counted, not listed, since they grow with the square of a
group.

Null and empty texts have no shingle and no links.  Ties and repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir
from strata.llm import text as T
from strata.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
TREES, PREFIX = 20, 4
#: Signatures that agree less than this are not compared exactly: four standard errors below SIMILARITY.
LOOSE = 0.6
#: What a set still shares with a leader if a set of SIMILARITY to it shares LOOSE: distances add up.
BETWEEN = LOOSE + SIMILARITY - 1
BLOCK = 1000
_SEEDS = T.mixed(np.arange(1, 2 * TREES * PREFIX + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1)


def shingle_sets(texts: list[bytes], vocabulary: T.Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and the texts' bounds in them."""
    words, bounds = T.split_words(texts)
    numbers = vocabulary.number(words)
    codes = vocabulary.columns["code"][numbers]
    starts, windows = T.window_starts(bounds, SHINGLE), T.window_hashes(codes, SHINGLE)
    counts = np.diff(np.searchsorted(starts, bounds))
    parts = np.split(windows[starts], np.cumsum(counts)[:-1])
    sets = []
    for k, part in enumerate(parts):
        if len(part):
            sets.append(np.unique(part))
        else:
            few = codes[bounds[k] : bounds[k + 1]]
            sets.append(T.window_hashes(few, len(few)) if len(few) else part)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.astype(np.uint64).view(np.int64))


def sketches(documents: DataFrame, doc: str, text: str) -> DataFrame:
    """(doc, hash, set, shingles, signature, prefixes): what the forest needs of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = T.Vocabulary(T.codes_of)
        for batch in batches:
            for first, texts in T.slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, vocabulary)
                some = np.flatnonzero(np.diff(bounds))
                least = np.zeros((_SEEDS.shape[1], len(texts)), np.uint64)
                if len(some):
                    for k in range(_SEEDS.shape[1]):
                        least[k, some] = np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1)), bounds[some])
                running = np.concatenate([[np.uint64(0)], np.cumsum(T.mixed(shingles), dtype=np.uint64)])
                key = T.mixed(running[bounds[1:]] - running[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
                trees = least.reshape(TREES, PREFIX, -1)
                prefix = np.stack([T.window_hashes(np.append(t[:, k], np.uint64(n)), PREFIX + 1)[0] for k in range(len(texts)) for n, t in enumerate(trees)])
                signature = np.ascontiguousarray((T.mixed(least) >> np.uint64(56)).astype(np.uint8).T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(texts)], pa.array(list(map(T.text_hash, texts)), pa.int64()), _signed(key), pa.array(np.diff(bounds)),
                     pa.array([s.tobytes() for s in signature], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * TREES), _signed(prefix))],
                    names=["doc", "hash", "set", "shingles", "signature", "prefixes"],
                )
        vocabulary.clear()
        T.release_memory()

    schema = "doc bigint, hash bigint, set bigint, shingles bigint, signature binary, prefixes array<bigint>"
    return documents.select(T.document_key(documents, doc, text)[0], F.col(text).cast("binary")).mapInArrow(sketch, schema)


def follow_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives each set the first earlier one with its prefix and a similar signature as leader.

    Rows come sorted by prefix.  Leaders stay without one; rows that have one pass through.
    Two leaders with a set between them get a row of their own, with one as leader of the other.
    """
    names = ["prefix", "set", "signature", "leader"]
    held = None  # leaders of the prefix at which the last batch ended
    for batch in batches:
        done = batch.filter(pc.is_valid(batch.column("leader")))
        if len(done):
            yield done
        batch = batch.filter(pc.is_null(batch.column("leader")))
        if not len(batch):
            continue
        prefix, sets = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        signature = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(batch), -1)
        new = len(prefix)
        if held is not None and held[0][0] == prefix[0]:
            prefix, sets, signature = (np.concatenate([a, b]) for a, b in zip(held, (prefix, sets, signature)))
        old = len(prefix) - new
        group = np.concatenate([[0], np.cumsum(prefix[1:] != prefix[:-1])])
        leads = np.full(len(prefix), -1)  # the row that leads each row
        between = []
        while len(left := np.flatnonzero(leads < 0)):
            first = np.full(group[-1] + 1, -1)
            first[group[left[::-1]]] = left[::-1]
            rows = np.flatnonzero(first[group] >= 0)
            by = first[group[rows]]
            alike = (signature[rows] == signature[by]).mean(1)
            follows = (leads[rows] < 0) & (alike >= LOOSE)
            leads[rows[follows]] = by[follows]
            near = ~follows & (alike >= BETWEEN)
            between.append(np.stack([rows[near], by[near]]))
        is_leader = leads == np.arange(len(prefix))
        one, other = np.concatenate(between, axis=1)
        one, other = np.unique(np.sort(np.stack([leads[one], other]), axis=0), axis=1)
        joined = (one != other) & (other >= old)  # earlier leaders were joined with the last batch
        one, other = one[joined], other[joined]
        last = is_leader & (prefix == prefix[-1])
        held = prefix[last], sets[last], signature[last]
        # Leaders held from the last batch were passed on then.
        lead = np.concatenate([is_leader[old:], np.zeros(len(one), bool)])
        rows, by = np.concatenate([np.arange(old, len(prefix)), other]), np.concatenate([leads[old:], one])
        signatures = [signature[k].tobytes() if own else None for k, own in zip(rows, lead)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix[rows]), pa.array(sets[rows]), pa.array(signatures, pa.binary()), pa.array(sets[by], mask=lead)], names=names
        )


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component) of all sets that may have a link, from (set, signature, prefixes)."""
    schema = "prefix bigint, set bigint, signature binary, leader bigint"
    rows = sets.select(F.explode("prefixes").alias("prefix"), "set", "signature", F.lit(None).cast("long").alias("leader"))
    led = rows.sortWithinPartitions("prefix").mapInArrow(follow_leaders, schema)
    led = led.repartition("prefix").sortWithinPartitions("prefix", "set").mapInArrow(follow_leaders, schema)
    return connected_components(led.where("leader is not null").select(F.col("set").alias("a"), F.col("leader").alias("b")))


def links_within(shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets ``left[i]`` and ``right[j]`` have at least SIMILARITY, exactly."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    values, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # shingles of one set alone are in no intersection
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for first in range(0, int(times[times > 1].size), width):
        a, b = np.searchsorted(column, (first, first + width))
        part = np.zeros((len(size), width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        both += part[left] @ part[right].T
    union = size[left][:, None] + size[right][None, :] - both
    return both >= SIMILARITY * union - 1e-6 * union


def _verify_group(first: int, second: int, rows: list[dict], vocabulary: T.Vocabulary) -> Iterator[tuple[int, int, int]]:
    """(set, links, root) over the pairs that two blocks decide; linked sets share their root."""
    shingles, bounds = shingle_sets([r["text"] or b"" for r in rows], vocabulary)
    block = np.array([r["block"] for r in rows])
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    if not len(left) or not len(right):
        return
    linked = links_within(shingles, bounds, left, right)
    if first == second:
        np.fill_diagonal(linked, False)
    copies, number, root = np.array([r["copies"] for r in rows]), np.zeros(len(rows), np.int64), np.arange(len(rows))
    number[right] = copies[left] @ linked
    number[left] = linked @ copies[right]
    while True:
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right], len(rows)).min(1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], len(rows)).min(0))
        if (root == before).all():
            break
    for k in np.flatnonzero(number):
        yield rows[k]["set"], int(number[k]), rows[root[k]]["set"]


def verified_links(documents: DataFrame, sets: DataFrame, doc: str, text: str) -> DataFrame:
    """(set, links, root) from the whole text of one document of each set in a group."""
    groups = candidate_groups(sets)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = sets.select("set", "copies", "first_doc.*").join(groups.withColumnRenamed("node", "set"), "set").join(sizes, "component")
    members = members.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    id_, hash_ = T.document_key(documents, doc, text)
    texts = documents.select(id_.alias("doc"), hash_.alias("hash"), F.col(text).cast("binary").alias("text"))
    placed = members.join(texts, ["doc", "hash"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "set", "copies", "text"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, key, waiting = T.Vocabulary(T.codes_of), None, []

        def finished() -> Iterator[pa.RecordBatch]:
            found = list(_verify_group(key[1], key[2], list({r["set"]: r for r in waiting}.values()), vocabulary)) if len(waiting) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["set", "links", "root"])

        for batch in batches:
            for row in batch.to_pylist():
                if key != (own := (row["component"], row["first"], row["second"])):
                    yield from finished()
                    key, waiting = own, []
                waiting.append(row)
        yield from finished()
        vocabulary.clear()
        waiting.clear()
        T.release_memory()

    keys = ["component", "first", "second"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "set bigint, links bigint, root bigint")


def near_duplicates(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, hash, class_doc, class_hash, n_links) for every document.

    Documents linked directly or over others are one class, named by its document with
    the least id; ``n_links`` counts the other documents of at least SIMILARITY.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sketched = sketches(documents, doc, text).checkpoint()
    sets = sketched.where("shingles > 0").groupBy("set").agg(
        F.min(F.struct("doc", "hash")).alias("first_doc"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature"), F.first("prefixes").alias("prefixes"),
    )
    links = verified_links(documents, sets, doc, text).checkpoint()
    groups = connected_components(links.select(F.col("set").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set").agg(F.sum("links").alias("links"))
    classes = (
        sets.select("set", "first_doc", "copies").join(counts, "set", "left").join(groups.withColumnRenamed("node", "set"), "set", "left")
        .select("set", "first_doc", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "set").alias("component"))
    )
    least = classes.groupBy("component").agg(F.min("first_doc").alias("class"))
    classes = classes.join(least, "component").select("set", "class", "n_links")
    return sketched.select("doc", "hash", F.when(F.col("shingles") > 0, F.col("set")).alias("set")).join(classes, "set", "left").select(
        "doc", "hash", F.coalesce("class.doc", "doc").alias("class_doc"), F.coalesce("class.hash", "hash").alias("class_hash"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_class(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the one with the least id stays."""
    kept = near_duplicates(documents, doc, text).where("doc = class_doc and hash = class_hash").select("doc", "hash")
    id_, hash_ = T.document_key(documents, doc, text)
    key = [T.unused_name(documents, name) for name in ("_doc", "_hash")]
    keyed = documents.withColumns(dict(zip(key, (id_, hash_))))
    same = (keyed[key[0]] == kept["doc"]) & (keyed[key[1]] == kept["hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(key).drop(*key)
