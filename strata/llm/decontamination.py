"""Finds benchmark questions in documents, also with other numbers, names and units in them.

Texts become templates: numbers, units and names are replaced by typed placeholders,
other words lose case and outer punctuation.  Template windows of ``WINDOW`` words are
hashed, and the documents' windows are looked up among those of the benchmark.  A
document leaks an item if it holds at least ``MIN_SHARE`` of the item's windows, or an
unbroken run of ``RUN`` of its words whatever share that is, and the slots are
consistent: each number or name of the question stands for one value throughout, as in
a copy or a re-parameterised question.

The benchmark goes to the tasks in blocks of at most ``BLOCK_BYTES`` of text; a larger
benchmark takes more passes over the documents, never more memory.  Windows with
fewer than ``MIN_LITERALS`` plain words say nothing and are left out.  Items without any
such window (very short ones, or mostly numbers and names) are found by their own words,
whole or ``RUN`` of them in a row, with nothing replaced.  Null and empty items cannot
be found; null and empty documents leak nothing.  Repeated documents are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import text as T

WINDOW = 5
MIN_SHARE = 0.8
MIN_LITERALS = 3
#: Words in a row that give a part of an item away.
RUN = 13
#: Share of an item's slots that may disagree before the slots count as inconsistent.
MAX_SLOT_CONFLICTS = 0.2
BLOCK_BYTES = 8 << 20

UNITS = frozenset(
    b"mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz ton tons ml l liter liters "
    b"litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
    b"months year years mph kmh hz w kw v a degree degrees percent cent cents dollar dollars euro euros pound pounds".split()
)
_NUMBER = re.compile(rb"[+-]?[$\xe2\x82\xac\xc2\xa3]*\d[\d.,:/]*%?")
_EDGES = b".,;:!?\"'()[]{}"
_LITERAL, _NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = range(4)
_SLOT_CODES = np.array([0] + [T.word_code(b"\0slot%d" % k) for k in (1, 2, 3)], np.uint64)

LEAKS = "array<struct<item bigint, share double, reparameterised boolean>>"


def _describe(words: list[bytes]) -> dict[str, np.ndarray]:
    cores = [w.strip(_EDGES) or w for w in words]
    text = [c.decode("utf-8", "replace") for c in cores]
    low = [t.lower() for t in text]
    kind = [
        _NUMBER_SLOT if _NUMBER.fullmatch(c) else _UNIT_SLOT if t.encode() in UNITS else _LITERAL
        for c, t in zip(cores, low)
    ]
    return {
        "literal": np.fromiter((T.word_code(t.encode()) for t in low), np.uint64, len(words)),
        "kind": np.array(kind, np.int8),
        "capital": np.array([t[:1].isupper() for t in text], bool),
        "ends": np.array([w.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b":") for w in words], bool),
    }


class Templates:
    """The templates of some texts and their windows."""

    def __init__(self, texts: list[bytes], vocabulary: T.Vocabulary):
        words, self.bounds = T.split_words(texts)
        numbers = vocabulary.number(words)
        column = lambda name: vocabulary.columns[name][numbers]
        self.value, self.kind = column("literal"), column("kind")
        inside = np.zeros(len(words), bool)  # not at the start of a sentence
        inside[1:] = ~column("ends")[:-1]
        inside[self.bounds[:-1][self.bounds[:-1] < len(words)]] = False
        self.kind[column("capital") & inside & (self.kind == _LITERAL)] = _NAME_SLOT
        self.codes = np.where(self.kind == _LITERAL, self.value, _SLOT_CODES[self.kind])
        self.literals = np.concatenate([[0], np.cumsum(self.kind == _LITERAL)])

    def windows(self, size: int, verbatim: bool = False) -> Windows:
        """The windows of ``size`` words: of the words themselves, or of templates with enough plain words."""
        starts = T.window_starts(self.bounds, size)
        if not verbatim:
            starts = starts[(self.literals[starts + size] - self.literals[starts]) * WINDOW >= MIN_LITERALS * size]
        hashes = T.window_hashes(self.value if verbatim else self.codes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
        return Windows(starts, np.searchsorted(self.bounds, starts, "right") - 1, hashes)


class Windows(NamedTuple):
    start: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray


class Lookup:
    """Windows of benchmark items by hash, one entry for each window and item."""

    def __init__(self, windows: Windows):
        order = np.lexsort((windows.owner, windows.hashes))
        self.start, self.owner, self.hashes = (column[order] for column in windows)
        first = np.ones(len(order), bool)
        first[1:] = (self.hashes[1:] != self.hashes[:-1]) | (self.owner[1:] != self.owner[:-1])
        self.start, self.owner, self.hashes = self.start[first], self.owner[first], self.hashes[first]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``hashes``, entry) of every match."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        n = np.searchsorted(self.hashes, hashes[at], "right") - low
        return np.repeat(at, n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def _alignments(pair: np.ndarray, shift: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(pair, shifts, matches) for each pair of document and item, the shift of most matches first."""
    order = np.argsort(pair, kind="stable")
    pair, shift = pair[order], shift[order]
    bounds = np.flatnonzero(np.diff(pair, prepend=-1, append=-1)) if len(pair) else pair
    for a, b in pairwise(bounds.tolist()):
        shifts, matches = np.unique(shift[a:b], return_counts=True)
        best = np.argsort(-matches, kind="stable")
        yield int(pair[a]), shifts[best], matches[best]


class BenchmarkIndex:
    """The template windows of one block of benchmark items."""

    def __init__(self, items: list[int], texts: list[bytes]):
        self.items = np.array(items, np.int64)
        self.templates = t = Templates(texts, T.Vocabulary(_describe))
        self.windows, self.runs = Lookup(t.windows(WINDOW)), Lookup(t.windows(RUN))
        self.size = np.bincount(self.windows.owner, minlength=len(texts))
        # Parts of RUN words, and shorter items as a whole where no template window stands for them.
        length = np.diff(t.bounds)
        self.verbatim = {RUN: Lookup(t.windows(RUN, verbatim=True))}
        for n in np.unique(length[(self.size == 0) & (length > 0) & (length < RUN)]).tolist():
            whole = t.windows(n, verbatim=True)
            chosen = (length[whole.owner] == n) & (self.size[whole.owner] == 0)
            self.verbatim[n] = Lookup(Windows(*(column[chosen] for column in whole)))

    def find(self, texts: list[bytes], vocabulary: T.Vocabulary) -> list[list[dict]]:
        docs, changed = Templates(texts, vocabulary), {}
        pair_of = lambda own, at, lookup, entry: own.owner[at] * len(self.items) + lookup.owner[entry]

        own = docs.windows(WINDOW)
        at, entry = self.windows.find(own.hashes)
        pair = pair_of(own, at, self.windows, entry)
        # A window counts once for a document and item, however often the document repeats it.
        pairs, number = np.unique(np.unique(np.stack([pair, entry]), axis=1)[0], return_counts=True)
        share = dict(zip(pairs.tolist(), (number / self.size[pairs % len(self.items)]).tolist()))
        many = np.isin(pair, pairs[number >= MIN_SHARE * self.size[pairs % len(self.items)]])
        for key, shifts, matches in _alignments(pair[many], own.start[at[many]] - self.windows.start[entry[many]]):
            doc, item = divmod(key, len(self.items))
            whole = matches >= MIN_SHARE * self.size[item]
            whole[0] = True
            for shift in shifts[whole].tolist():
                consistent, other = self._slots(docs, self._overlap(docs, doc, item, shift), shift)
                if consistent:
                    changed[key] = other
                    break

        own = docs.windows(RUN)
        at, entry = self.runs.find(own.hashes)
        for key, shifts, _ in _alignments(pair_of(own, at, self.runs, entry), own.start[at] - self.runs.start[entry]):
            if key not in changed:
                parts = (self._slots(docs, part, shift) for shift in shifts.tolist() for part in self._parts(docs, *divmod(key, len(self.items)), shift))
                other = next((other for consistent, other in parts if consistent), None)
                if other is not None:
                    changed[key] = other

        for size, lookup in self.verbatim.items():
            own = docs.windows(size, verbatim=True)
            at, entry = lookup.find(own.hashes)
            for key in np.unique(pair_of(own, at, lookup, entry)).tolist():
                changed.setdefault(key, False)

        leaks = [[] for _ in texts]
        for key, other in sorted(changed.items()):
            doc, item = divmod(key, len(self.items))
            leaks[doc].append({"item": int(self.items[item]), "share": share.get(key, 0.0) if self.size[item] else 1.0, "reparameterised": other})
        return leaks

    def _overlap(self, docs: Templates, doc: int, item: int, shift: int) -> np.ndarray:
        """The item's words that lie in the document when moved by ``shift``."""
        first = max(self.templates.bounds[item], docs.bounds[doc] - shift)
        return np.arange(first, min(self.templates.bounds[item + 1], docs.bounds[doc + 1] - shift))

    def _parts(self, docs: Templates, doc: int, item: int, shift: int) -> Iterator[np.ndarray]:
        """The item's unbroken runs of at least RUN words whose templates the document repeats."""
        own = self._overlap(docs, doc, item, shift)
        same = np.concatenate([[0], self.templates.codes[own] == docs.codes[own + shift], [0]])
        for a, b in np.flatnonzero(np.diff(same)).reshape(-1, 2).tolist():
            if b - a >= RUN:
                yield own[a:b]

    def _slots(self, docs: Templates, own: np.ndarray, shift: int) -> tuple[bool, bool]:
        """Whether the slots among these words have one value each in the document, and whether any differs."""
        kind = self.templates.kind[own]
        slot = own[(kind != _LITERAL) & (kind == docs.kind[own + shift])]
        stands_for: dict = {}
        conflicts = sum(
            stands_for.setdefault(a, b) != b
            for a, b in zip(self.templates.value[slot].tolist(), docs.value[slot + shift].tolist())
        )
        return conflicts <= MAX_SLOT_CONFLICTS * len(slot), any(a != b for a, b in stands_for.items())


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> list[BenchmarkIndex]:
    """Indexes over all items, each of at most about BLOCK_BYTES of text."""
    rows = benchmark.select(F.col(item).cast("long").alias("item"), F.col(text).cast("binary").alias("text")).where(
        F.col("text").isNotNull() & F.col("item").isNotNull()
    )
    blocks, items, texts = [], [], []
    for row in rows.toLocalIterator():
        items.append(row.item)
        texts.append(bytes(row.text))
        if sum(map(len, texts[-1:])) and sum(map(len, texts)) >= BLOCK_BYTES:
            blocks.append(BenchmarkIndex(items, texts))
            items, texts = [], []
    return [*blocks, BenchmarkIndex(items, texts)] if texts else blocks


def leaks(text: Column, index: BenchmarkIndex) -> Column:
    """The benchmark items of one block that each text leaks (see LEAKS)."""

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        vocabulary = T.Vocabulary(_describe)
        found = [x for _, part in T.slices(texts) for x in index.find(part, vocabulary)]
        kind = pa.struct([("item", pa.int64()), ("share", pa.float64()), ("reparameterised", pa.bool_())])
        return pa.array(found, pa.list_(kind))

    return find(text.cast("binary"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it."""
    out = None
    for index in benchmark_blocks(benchmark, item, text):
        found = documents.select(F.col(doc), F.explode(leaks(F.col(text), index)).alias("leak")).select(
            F.col(doc), F.col("leak.item").alias(item), F.col("leak.share").alias("window_share"), "leak.reparameterised"
        )
        out = found if out is None else out.unionAll(found)
    if out is None:
        return documents.select(doc, F.lit(None).cast("long").alias(item), F.lit(0.0).alias("window_share"), F.lit(False).alias("reparameterised")).where(F.lit(False))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, unchanged."""
    for index in benchmark_blocks(benchmark, item, text):
        documents = documents.where(F.size(leaks(documents[text], index)) == 0)
    return documents
