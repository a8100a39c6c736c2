"""Words and word windows of whole texts as NumPy arrays, for work inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, which is what ``bytes.split`` separates.  Distinct words are looked at
once: a :class:`Vocabulary` numbers them and keeps what a job wants to know about each,
so the work per occurrence is one dictionary lookup and a few array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once inside a task; bounds its memory whatever the batch size.
SLICE_BYTES = 3 << 20
#: Distinct words after which a vocabulary starts anew (it is a cache: results stay the same).
VOCABULARY_LIMIT = 500_000

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)


#: Stands for a null document id: no id is larger.
LAST_ID = (1 << 63) - 1


def release_memory() -> None:
    """Hand freed memory back to the system at the end of a task.

    Spark keeps Python workers for later tasks.  One that is idle would otherwise sit on
    what its largest task needed while others work.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc
    if trim is not None:
        trim(0)


def word_code(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def text_hash(text: bytes) -> int:
    """The value of Spark's ``xxhash64`` for a string."""
    value = xxhash.xxh64_intdigest(text, 42)
    return value - (1 << 64) if value >> 63 else value


def document_key(documents: DataFrame, doc: str, text: str) -> list[Column]:
    """What tells documents apart even where ids repeat or are null: id and text hash."""
    return [F.coalesce(documents[doc].cast("long"), F.lit(LAST_ID)), F.xxhash64(F.coalesce(documents[text].cast("string"), F.lit("")))]


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Vocabulary(dict):
    """Numbers words in order of appearance; ``columns[name][number]`` describes each.

    ``describe`` gets the new words and returns one array per column name.  Beyond ``limit``
    words it starts anew.
    """

    def __init__(self, describe: Callable[[list], dict[str, np.ndarray]], limit: int = VOCABULARY_LIMIT):
        super().__init__()
        self.describe, self.limit = describe, limit
        self.columns: dict[str, np.ndarray] = {}
        self._new: list = []

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self._new.append(word)
        return number

    def number(self, words: list) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.columns = {}
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self._new or not self.columns:
            new = self.describe(self._new)
            self.columns = {k: np.concatenate([self.columns[k], v]) if self.columns else v for k, v in new.items()}
            self._new = []
        return numbers


def codes_of(words: list[bytes]) -> dict[str, np.ndarray]:
    return {"code": np.fromiter(map(word_code, words), np.uint64, len(words))}


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) for consecutive rows of about SLICE_BYTES; null reads as empty."""
    texts = texts.cast(pa.large_binary())
    start, size, out = 0, 0, []
    for row, value in enumerate(texts):
        value = value.as_py() or b""
        out.append(value)
        size += len(value)
        if size >= SLICE_BYTES:
            yield start, out
            start, size, out = row + 1, 0, []
    if out:
        yield start, out


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words one after another, and the bounds of each text in them (one more than texts)."""
    split = [t.split() for t in texts]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) for w in split], out=bounds[1:])
    return [w for words in split for w in words], bounds


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive codes, by doubling the hashed length."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    part, length, out, covered = codes, 1, None, 0
    while True:
        if size & length:
            if out is None:
                out = part
            else:
                n = len(codes) - covered - length + 1
                out = out[:n] * power(length) + part[covered : covered + n]
            covered += length
        if length * 2 > size:
            break
        part = part[:-length] * power(length) + part[length:]
        length *= 2
    return mixed(out)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    return codes ^ (codes >> _SHIFT)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` words of one text begin."""
    total = int(bounds[-1])
    if total < size:
        return np.zeros(0, np.int64)
    open_ = np.ones(total - size + 1, bool)
    for back in range(1, size):  # windows that would run over the end of a text
        at = bounds[1:-1] - back
        open_[at[(at >= 0) & (at < len(open_))]] = False
    # A text shorter than the window closes starts of its predecessors only; close its own too.
    short = np.flatnonzero(np.diff(bounds) < size)
    for i in short:
        open_[bounds[i] : bounds[i + 1]] = False
    return np.flatnonzero(open_)


def covered_by(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """True for each of ``total`` words that a window beginning at one of ``starts`` covers."""
    begun = np.bincount(starts, minlength=total + 1)
    ended = np.bincount(starts + size, minlength=total + 1)
    return np.cumsum(begun - ended)[:total] > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]
