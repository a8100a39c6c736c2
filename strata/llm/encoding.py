"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct piece once.

Neither kind of tokenizer joins text across the start of a space-led word, so a text can
be encoded piece by piece.  Prose repeats its words, and a lookup is many times faster
than merging again.  Texts with unusual white space, where pieces could depend on their
neighbours, are encoded whole.  Plain words go straight to the vocabulary's merge model,
which the general way reaches only after several steps that change nothing in them.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from typing import NamedTuple

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already

from tokenizers import Tokenizer

from strata.llm.text import Vocabulary

#: Byte-level vocabularies write bytes that do not print as the characters from 256 on.
_UNPRINTABLE = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
#: A word of letters below U+0130, and the marks that may end it; either kind of tokenizer splits between them.
_PLAIN = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+")
_MARKS = b".,;:!?#$%&*|()"
#: Pieces, and as many words in them, that a worker remembers unless told otherwise: some 350 MB when full.
CACHED_PIECES = 900_000
#: Texts given to the tokenizer at once.
_ENCODE_AT_ONCE = 20_000


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@functools.cache
def piece_encoder(path: str, end_id: int, keeps_spaces: bool, cached: int = CACHED_PIECES) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it has seen."""
    return PieceEncoder(path, end_id, keeps_spaces, cached)


class Pieces(NamedTuple):
    """Texts as ``numbers`` of pieces; piece k stands for ``length[k]`` ids from ``start[k]`` on."""

    ids: np.ndarray
    start: np.ndarray
    length: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


class PieceEncoder:
    """``keeps_spaces``: whether white space is part of the tokens (byte-level vocabularies);
    ``cached``: pieces to remember before starting anew (results stay the same)."""

    def __init__(self, path: str, end_id: int, keeps_spaces: bool, cached: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.end_id, self.keeps_spaces = end_id, keeps_spaces
        self.merge = self.tokenizer.model.tokenize
        self.flat, self.words, self.marks = np.zeros(0, np.uint32), {}, {}
        self.cached = cached
        self.vocabulary = Vocabulary(self._describe, cached)

    def forget(self) -> None:
        """Empty the cache, for a worker that may stay idle after this task."""
        self.flat, self.words, self.marks = np.zeros(0, np.uint32), {}, {}
        self.vocabulary = Vocabulary(self._describe, self.cached)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for k in range(0, len(texts), _ENCODE_AT_ONCE)
            for e in self.tokenizer.encode_batch(texts[k : k + _ENCODE_AT_ONCE], add_special_tokens=False)
        ]

    def _merged(self, text: str) -> bytes:
        """The ids of a text that the tokenizer would not split."""
        shown = text.replace(" ", "\u0120") if text.isascii() else text.encode().decode("latin-1").translate(_UNPRINTABLE)
        return _packed([t.id for t in self.merge(shown)])

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Words are merged once, whatever marks follow them."""
        ids, others = [], []
        if len(self.words) > self.cached:
            self.words.clear()
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            own = self.words.get(word)
            if own is None:
                text = word.decode("utf-8", "replace")
                if _PLAIN.fullmatch(text) is None:
                    others.append(len(ids))
                    ids.append(b"")
                    continue
                own = self.words[word] = self._merged(text if self.keeps_spaces else text.lower())
            if len(word) < len(piece):
                marks = piece[len(word) :]
                if marks not in self.marks:
                    self.marks[marks] = self._merged(marks.decode())
                own += self.marks[marks]
            ids.append(own)
        for k, own in zip(others, self._ids([pieces[k].decode("utf-8", "replace") for k in others])):
            ids[k] = _packed(own)
        return ids

    def _describe(self, pieces: list[bytes]) -> dict[str, np.ndarray]:
        if len(pieces) == len(self.vocabulary):  # the vocabulary is new or starts anew
            self.flat, self.marks = np.zeros(0, np.uint32), {}
        ids = self._piece_ids(pieces)
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = len(self.flat) + np.cumsum(length) - length
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(ids), np.uint32)])
        odd = np.zeros(len(pieces), bool)  # white space that may belong to a longer run
        for k, piece in enumerate(pieces):
            if piece.removeprefix(b" ").isalpha():
                continue
            body = piece.decode("utf-8", "replace").removeprefix(" ")
            odd[k] = body != "\n" and (not body or body != body.strip())
        return {"start": start, "length": length, "odd": odd}

    def _numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each piece, the texts' bounds in them, and the texts to encode whole instead."""
        split = [self._pieces(t) for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        numbers = self.vocabulary.number([p for pieces in split for p in pieces])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        if not self.keeps_spaces:
            return numbers, bounds, np.zeros(0, np.int64)
        odd = np.concatenate([[0], np.cumsum(self.vocabulary.columns["odd"][numbers])])
        return numbers, bounds, np.flatnonzero((odd[bounds[1:]] > odd[bounds[:-1]]) & (counts > 0))

    def encode_pieces(self, texts: list[bytes]) -> Pieces:
        """What ``encode`` gives, with the ids of each distinct piece once."""
        numbers, bounds, whole = self._numbered(texts)
        # A text encoded whole is one piece, and so is the end id after each text.
        alone = np.zeros(len(texts), bool)
        alone[whole] = True
        counts = np.diff(bounds)
        numbers, counts = numbers[np.repeat(~alone, counts)], np.where(alone, 0, counts)
        end = len(self.vocabulary)
        more = np.full(len(texts) + len(whole), end)
        more[whole + np.arange(len(whole))] = end + 1 + np.arange(len(whole))
        numbers = np.insert(numbers, np.repeat(np.cumsum(counts), 1 + alone), more)
        own = [np.array(ids, np.uint32) for ids in self._ids([texts[k].decode("utf-8", "replace") for k in whole])]
        new = np.array([1, *map(len, own)])
        length = np.concatenate([self.vocabulary.columns["length"], new])
        start = np.concatenate([self.vocabulary.columns["start"], len(self.flat) + np.cumsum(new) - new])
        ids = np.concatenate([self.flat, np.array([self.end_id], np.uint32), *own])
        return Pieces(ids, start, length, numbers, np.concatenate([[0], np.cumsum(counts + 1 + alone)]))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, each text followed by the end id, and the texts' bounds."""
        numbers, bounds, whole = self._numbered(texts)
        # The end id is a piece of its own after each text.
        start = np.insert(self.vocabulary.columns["start"][numbers], bounds[1:], len(self.flat))
        length = np.insert(self.vocabulary.columns["length"][numbers], bounds[1:], 1)
        flat = np.append(self.flat, np.uint32(self.end_id))
        before = np.concatenate([[0], np.cumsum(length)])
        ids = flat[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        ends = before[bounds[1:] + np.arange(1, len(texts) + 1)]
        if len(whole):
            parts = np.split(ids, ends[:-1])
            for k, own in zip(whole, self._ids([texts[k].decode("utf-8", "replace") for k in whole])):
                parts[k] = np.array([*own, self.end_id], np.uint32)
            ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        return ids, np.concatenate([[0], ends]).astype(np.int64)

    def _pieces(self, text: bytes) -> list[bytes]:
        if not self.keeps_spaces:
            return text.lower().split()  # these vocabularies have lower case only
        if b"\0" in text:
            return [b" "]  # zero bytes mark the cuts here, so this text is encoded whole
        # A space begins a piece, and a line feed is one: neither joins what stands before it.
        return text.replace(b" ", b"\0 ").replace(b"\n", b"\0\n\0").split(b"\0") if text else []
