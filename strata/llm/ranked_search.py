"""The documents that answer each query text best, by an exact integer form of BM25.

Documents are reduced to the query terms they hold.  A task keeps such vectors in an
FP-tree: terms stand in order of frequency, so documents that begin with the same common
terms share a path.  Every subtree knows the greatest count of each term and the least
length factor in it, which bound the score of all its documents.  For each query text the
tree is searched depth first, most promising subtree first, and a subtree whose bound
cannot reach the tenth best score so far is left out.  The best of all tasks are then ranked.

Queries are taken in blocks of ``ITEMS_AT_ONCE``; only one block is held outside Spark's
tables at a time, and each costs one pass over the documents.  Null or empty texts have no
terms: as documents they are never found and do not count, as queries they find nothing.
Every row of either table stands for itself, also where ids repeat; a null document id
comes last among equal scores.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import scratch_path
from strata.llm import text as T
from strata.operators.numbering import assign_sequence

ITEMS_AT_ONCE = 500
#: Subtrees of at most so many documents are scored as a whole.
LEAF = 64
#: Counts that the nodes of one tree may hold; a task starts another tree beyond that.
TREE_CELLS = 8 << 20

# Lower-cases A-Z and blanks every ASCII character that is not a letter or digit.
_TERMS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
VECTOR = "struct<n: bigint, terms: array<int>, counts: array<int>>"
_I4 = pa.list_(pa.int32())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERMS_ONLY).split()


def term_vectors(text: Column, numbers: dict[bytes, int]) -> Column:
    """How many terms each whole text has, and how often those in ``numbers`` occur."""
    size = max(len(numbers), 1)

    def vectors(part: list[bytes]) -> pa.StructArray:
        words, bounds = T.split_words([t.translate(_TERMS_ONLY) for t in part])
        found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        keys, counts = np.unique((owner * size + found)[found >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(part) + 1) * size).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (keys % size, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), *lists], ["n", "terms", "counts"])

    @F.arrow_udf(VECTOR)
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([vectors(part) for _, part in T.slices(texts)] or [vectors([])])

    return count.asNondeterministic()(text.cast("binary"))


def gain(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight; grows with its count, falls with the length factor."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * m)


class TermTree:
    """An FP-tree over documents, given by id, length factor, and their terms with counts.

    Terms are numbered by frequency, the most frequent first, and ascend in each document.
    ``bounds`` says where each document's terms begin; every document has at least one.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        raw = terms.astype(">u4").tobytes()
        paths = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        paths = [paths[k] for k in order]
        sizes = np.diff(bounds)[order]
        self.ids, self.m = ids[order], m[order]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(bounds[:-1][order] - self.bounds[:-1], sizes) + np.arange(len(terms))
        self.terms = terms[at]
        counts = counts[at].astype(np.int64)
        self.gains = gain(counts, np.repeat(self.m, sizes))
        self._grow(paths)
        self.most = np.zeros((len(self.first), n_terms), np.int32)
        self.least_m = np.empty(len(self.first), np.int64)
        for node in reversed(range(len(self.first))):  # children come after their parent
            low, high = self.children[node]
            if low < high:
                self.most[node] = self.most[low:high].max(0)
                self.least_m[node] = self.least_m[low:high].min()
            else:
                inside = slice(self.bounds[self.first[node]], self.bounds[self.last[node]])
                np.maximum.at(self.most[node], self.terms[inside], counts[inside].astype(np.int32))
                self.least_m[node] = self.m[self.first[node] : self.last[node]].min()

    def _grow(self, paths: list[bytes]) -> None:
        """Split the sorted paths where they part; ``children`` are a range of later nodes."""
        self.first, self.last, self.children = [0], [len(paths)], []
        for node, _ in enumerate(self.first):  # grows as nodes are split
            low, high = self.first[node], self.last[node]
            begin = len(self.first)
            if high - low > LEAF and paths[low] != paths[high - 1]:
                shared = len(os.path.commonprefix([paths[low], paths[high - 1]])) // 4 * 4
                start = branch = low
                for k in range(low + 1, high + 1):
                    if k < high and paths[k][shared : shared + 4] == paths[branch][shared : shared + 4]:
                        continue
                    # A branch ends at k.  Small neighbouring branches stay together.
                    if branch > start and k - start > LEAF:
                        self.first.append(start)
                        self.last.append(branch)
                        start = branch
                    branch = k
                self.first.append(start)
                self.last.append(high)
            self.children.append((begin, len(self.first)))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The ``top`` best (-score, id) among ``best`` and the tree's documents with a score above 0."""
        by_term = np.zeros(self.most.shape[1], np.int64)
        by_term[terms] = weights
        waiting = [(math.inf, 0)]
        while waiting:
            bound, node = waiting.pop()
            if len(best) == top and bound < -best[-1][0]:
                continue
            low, high = self.children[node]
            if low < high:
                bounds = gain(self.most[low:high][:, terms].astype(np.int64), self.least_m[low:high, None]) @ weights
                order = np.argsort(bounds)
                waiting += [(b, k) for b, k in zip(bounds[order].tolist(), (order + low).tolist()) if b > 0]
                continue
            first, last = self.first[node], self.last[node]
            begin, end = self.bounds[first], self.bounds[last]
            scores = np.add.reduceat(self.gains[begin:end] * by_term[self.terms[begin:end]], self.bounds[first:last] - begin)
            least = -best[-1][0] if len(best) == top else 1
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted(best + list(zip((-scores[good]).tolist(), self.ids[first:last][good].tolist())))[:top]
        return best


def _search_block(vectors: DataFrame, items: list[tuple[int, list[bytes]]], numbers: dict[bytes, int], top: int) -> DataFrame:
    """(item, doc, score) of the best documents of each task for each of ``items``."""
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, length = totals[0], totals[1] or 1
    holding = np.zeros(len(numbers), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        holding[row["term"]] = row["count"]
    rank = np.empty(len(numbers), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()]
    queries = []
    for item, terms in items:
        repeats = Counter(numbers[t] for t in terms)
        known = [t for t in repeats if holding[t] and weight[t]]
        queries.append((item, rank[known], np.array([repeats[t] * weight[t] for t in known], np.int64)))
    n_terms = len(numbers)
    at_once = max(LEAF, TREE_CELLS // n_terms * LEAF // 4)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def look_through(table: pa.Table) -> None:
            column = lambda name: table.column(name).combine_chunks()
            terms, counts = column("terms"), column("counts")
            sizes = np.diff(terms.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            ranked = rank[terms.flatten().to_numpy()]
            order = np.lexsort((ranked, owner))
            m = 25 + (75 * column("n").to_numpy() * n_docs) // length
            tree = TermTree(column("doc").to_numpy(), m, np.concatenate([[0], np.cumsum(sizes)]), ranked[order], counts.flatten().to_numpy()[order], n_terms)
            for k, (_, query, weights) in enumerate(queries):
                if len(query):
                    best[k] = tree.search(query, weights, best[k], top)

        held, rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), at_once):
                held.append(batch.slice(start, at_once))
                rows += len(held[-1])
                if rows >= at_once:
                    look_through(pa.Table.from_batches(held))
                    held, rows = [], 0
        if held:
            look_through(pa.Table.from_batches(held))
        found = [(item, doc, -score) for (item, _, _), docs in zip(queries, best) for score, doc in docs]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["item", "doc", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item bigint, doc bigint, score bigint")


def ranked_search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score."""
    spark = documents.sparkSession
    numbered = assign_sequence(items.select("item_id", "text"), [F.col("item_id"), F.col("text")], "item")
    found = spark.createDataFrame([], "item bigint, doc bigint, score bigint")
    for first in range(1, numbered.count() + 1, ITEMS_AT_ONCE):
        block = numbered.where(F.col("item").between(first, first + ITEMS_AT_ONCE - 1)).select("item", "text").collect()
        queries = [(row["item"], terms_of(row["text"])) for row in block]
        numbers = {term: k for k, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
        if not numbers:
            continue
        path = scratch_path(spark, "term-vectors")
        doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(T.LAST_ID)).alias("doc")
        documents.select(doc, term_vectors(documents["text"], numbers).alias("v")).select("doc", "v.*").write.parquet(path)
        found = found.unionAll(_search_block(spark.read.parquet(path), queries, numbers, top))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    answers = ranked.join(numbered.select("item", "item_id"), "item")
    return answers.select("item_id", "rank", F.when(F.col("doc") != T.LAST_ID, F.col("doc")).alias("doc_id"), "score")
