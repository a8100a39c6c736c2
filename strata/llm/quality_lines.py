"""Line-first cleaning: drop lines that fail a rule, then documents that lost too much.

Each line with a word is judged alone:

* *punctuation*: most of its words carry runs of marks (``!!``, ``$$$``), as spam does;
* *navigation*: separators such as ``|`` or ``>`` stand between its words, as in menus;
* *boilerplate*: it repeats an earlier line of the document, asks for cookies or
  scripts, or says the same word again and again.

A document is kept unless the base rules fail (fewer than ``min_words`` words, or too
many words in repeated eight-word windows) or the failing lines hold more than
``max_lost`` of its words.  Null and empty texts have no words, so the base rules
reject them.
"""

from __future__ import annotations

import operator
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import text as T

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LOST = 0.5
#: Share of a line's words with marks, or of separators among its words, that fails it.
MARKED_SHARE = 0.3
#: A line of at least so many words fails if more than this share of them repeat the word before.
STUTTER_WORDS, STUTTER_SHARE = 8, 0.3

SYMBOLS = b"#*$%&|<>"
_MARKED = re.compile(rb"[!?]{2}|[#*$%&<>=~^]{2}")
_SEPARATORS = frozenset((b"|", b">", b"<", b">>", b"<<", b"/", b"\\", b"-", b"*", "»".encode(), "«".encode(), "›".encode(), "•".encode(), "·".encode()))
_NOTICES = re.compile(rb"(?i)\b(accept (all )?cookies|enable javascript|cookie (policy|settings)|privacy policy|terms of (use|service)|click here|sign in|log in|subscribe now)\b")

RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines_removed bigint, n_words_lost bigint, base_failed boolean, kept boolean, cleaned string"
)


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line with words fails the punctuation, navigation or notice rules."""
    n = len(words)
    if sum(w in _SEPARATORS for w in words) > MARKED_SHARE * n:
        return True
    if _MARKED.search(line) and sum(_MARKED.search(w) is not None for w in words) > MARKED_SHARE * n:
        return True
    if n >= STUTTER_WORDS and sum(map(operator.eq, words, words[1:])) > STUTTER_SHARE * n:
        return True
    return n < 12 and _NOTICES.search(line) is not None


def clean_text(text: bytes) -> tuple[int, int, int, bytes]:
    """(repeated lines, lines removed, words lost, remaining text)."""
    seen: set[bytes] = set()
    left, repeated, removed, lost = [], 0, 0, 0
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            left.append(line)
            continue
        if line in seen:
            repeated += 1
        elif not line_fails(line, words):
            seen.add(line)
            left.append(line)
            continue
        seen.add(line)
        removed += 1
        lost += len(words)
    return repeated, removed, lost, b"\n".join(left)


def _describe(words: list[bytes]) -> dict[str, np.ndarray]:
    return T.codes_of(words) | {
        "chars": np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, len(words)),
        "symbols": np.fromiter((len(w) - len(w.translate(None, SYMBOLS)) for w in words), np.int64, len(words)),
    }


def repeated_words(codes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Per text, the words inside ``size``-word windows that occur twice or more in it."""
    starts = T.window_starts(bounds, size)
    if not len(starts):
        return np.zeros(len(bounds) - 1, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = T.window_hashes(codes, size)[starts] ^ T.mixed(owner[starts] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return T.sums(T.covered_by(starts[twice], size, int(bounds[-1])), bounds)


def _judge(vocabulary: T.Vocabulary, texts: list[bytes], with_text: bool) -> dict[str, list | np.ndarray]:
    words, bounds = T.split_words(texts)
    numbers = vocabulary.number(words)
    n = np.diff(bounds)
    column = lambda name: vocabulary.columns[name][numbers]
    repeats = repeated_words(column("code"), bounds, REPEAT_WINDOW)
    repeated, removed, lost, cleaned = zip(*map(clean_text, texts))
    lost = np.array(lost, np.int64)
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n)
    return {
        "n_words": n, "word_chars": T.sums(column("chars"), bounds), "n_symbols": T.sums(column("symbols"), bounds),
        "n_dup_lines": np.array(repeated, np.int64), "n_repeat_words": repeats,
        "n_lines_removed": np.array(removed, np.int64), "n_words_lost": lost,
        "base_failed": failed, "kept": ~failed & (lost <= MAX_LOST * n),
        "cleaned": pa.array(cleaned if with_text else [None] * len(texts), pa.binary()).cast(pa.string()),
    }


def line_quality(text: Column, with_text: bool = True) -> Column:
    """A struct of counts, verdict and remaining text for each whole text (see RESULT)."""

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        vocabulary = T.Vocabulary(_describe)
        parts = [_judge(vocabulary, part, with_text) for _, part in T.slices(texts)] or [_judge(vocabulary, [b""], False)]
        columns = {k: pa.concat_arrays([pa.array(p[k]) for p in parts]) for k in parts[0]}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))[: len(texts)]

    # So marked, the optimizer does not run it a second time for a filter on its result.
    return judge.asNondeterministic()(text.cast("binary"))


def clean_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, all their columns unchanged but for failing lines, which are gone."""
    lines = T.unused_name(documents, "_lines")
    judged = documents.withColumn(lines, line_quality(documents[text]))
    return judged.where(F.col(f"{lines}.kept")).withColumn(text, F.col(f"{lines}.cleaned")).drop(lines)
