"""Licence notices in whole texts, and how far they restrict use.

One Aho-Corasick automaton over the words of a text finds all notice phrases at once,
whatever stands between their words, and the tag that announces a licence expression.
The expression behind a tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is
brought into postfix order by a shunting yard and evaluated: of alternatives the freest
counts, of joint licences the strictest, and an exception loosens a copyleft licence.

Null and empty texts have no words and no notices.  A repeated phrase is a notice each
time.  An expression ends where it stops being well formed; what came before counts.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm import text as T

#: How far a licence restricts use, from 0 (none) to 1 (all rights reserved).
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.2,
    "cc-by": 0.3, "cc-by-sa": 0.6, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "mpl": 0.5, "lgpl": 0.5, "epl": 0.5, "gpl": 0.7, "agpl": 0.8,
    "reserved": 1.0, "other": 1.0,
}
#: An exception makes a stricter copyleft licence no stricter than this.
WITH_EXCEPTION = 0.5

#: Notice phrases as lower-case words, and the label that each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "dedicated to the public domain": "public-domain",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "alle rechte vorbehalten": "reserved",
}
TAG = "spdx license identifier"

NOTICES = "struct<n_words: bigint, notices: array<struct<phrase: string, label: string, word: bigint, restriction: double>>>"
_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("restriction", pa.float64())]))),
])

# Lower-cases A-Z and blanks every ASCII character that is not a letter or digit; lengths stay.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
_BINDING = {"or": 1, "and": 2, "with": 3}


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    """Phrases between blanks, a character for each byte of their UTF-8 form."""
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def licence_label(name: str) -> str:
    """The family of a licence id such as ``gpl-2.0-only``: the longest known name that begins it."""
    known = [k for k in RESTRICTION if name == k or name.startswith(k + "-")]
    return max(known, key=len, default="other")


def to_postfix(expression: bytes) -> list[str]:
    """The licence ids and operators at the start of ``expression`` (lower case) in postfix order."""
    out: list[str] = []
    waiting: list[str] = []
    complete: list[str] = []  # the longest beginning that is an expression of its own
    wants_licence, at = True, 0
    while found := _TOKEN.match(expression, at):
        token, at = found[1].decode(), found.end()
        if token == "(" and wants_licence:
            waiting.append(token)
            continue
        if token == ")" and not wants_licence and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                out.append(operator)
        elif token in _BINDING and not wants_licence:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                out.append(waiting.pop())
            waiting.append(token)
            wants_licence = True
            continue
        elif token not in "()" and token not in _BINDING and wants_licence:
            out.append(token.rstrip(".-"))
            wants_licence = False
        else:
            break
        complete = out + [w for w in reversed(waiting) if w != "("]
    return complete


def evaluate(postfix: list[str]) -> tuple[float, list[str]]:
    """(restriction, labels) of a licence expression in postfix order."""
    values: list[float] = []
    labels: list[str] = []
    for token in postfix:
        if token not in _BINDING:
            label = licence_label(token)
            labels.append(label)
            values.append(RESTRICTION[label])
            continue
        right, left = values.pop(), values.pop()
        if token == "with":
            labels.pop()  # the name of an exception is no licence
            values.append(min(left, WITH_EXCEPTION))
        else:
            values.append(min(left, right) if token == "or" else max(left, right))
    return (values[0], labels) if values else (0.0, labels)


def find_notices(text: bytes) -> tuple[int, list[tuple[str, str, int, float]]]:
    """(words, notices); a notice is (phrase, label, first word, restriction)."""
    plain = text.translate(_WORDS_ONLY)
    words = plain.split()  # no white space but blanks is left
    joined = b" %b " % b" ".join(words)
    hits = [(end + 1 - len(p.encode()) - 2, p) for end, p in _automaton().iter(joined.decode("latin-1"))]
    if not hits:
        return len(words), []
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    first = np.searchsorted(blanks, [start for start, _ in hits]).tolist()
    notices = []
    for (_, phrase), word in zip(hits, first):
        if phrase != TAG:
            notices.append((phrase, PHRASES[phrase], word, RESTRICTION[PHRASES[phrase]]))
    tags = [word for (_, phrase), word in zip(hits, first) if phrase == TAG]
    if tags:
        inside = np.frombuffer(plain, np.uint8) != 32
        ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
        for word in tags:
            line = text[ends[word + 2] :].split(b"\n", 1)[0].lstrip(b" \t:=")
            restriction, labels = evaluate(to_postfix(line.lower()))
            notices += [(TAG, label, word, restriction) for label in labels]
    return len(words), notices


def licence_notices(text: Column) -> Column:
    """The number of words and all licence notices of each whole text (see NOTICES)."""

    @F.arrow_udf(NOTICES)
    def scan(texts: pa.Array) -> pa.Array:
        found = [find_notices(t) for _, part in T.slices(texts) for t in part]
        keys = ("phrase", "label", "word", "restriction")
        rows = [{"n_words": n, "notices": [dict(zip(keys, notice)) for notice in notices]} for n, notices in found]
        return pa.array(rows, _TYPE)

    # So marked, the optimizer does not run it again for each use of its result.
    return scan.asNondeterministic()(text.cast("binary"))
