"""Ranked search, licence notices and manifest proofs on small invented texts, against brute force."""

import hashlib
import math
import random
import re
import uuid
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import license_scan, merkle_manifest, ranked_search

ODD = [None, "", " ", "\n", "one", "a b c d", "a b c d", "é  ß\n\n x", "z\0z y", "word " * 20000]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def best_by_brute_force(docs, items, top=10):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return out


def rows_of(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_search_matches_brute_force(spark, docs, monkeypatch):
    rng = random.Random(1)
    word = lambda: f"W{int(rng.expovariate(0.03))}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(700)] + [" ".join(f"w{k}" for k in range(60))] * 150 + ODD
    ids = [*range(1, len(texts)), None]
    items = [(k, " ".join(word() for _ in range(12))) for k in range(7)] + [(7, "W3 w3 unknown"), (8, "unknown"), (9, None), (9, "a, B. c"), (None, "w5")]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted(best_by_brute_force(zip(ids, texts), items), key=str)
    corpus = docs(texts, ids)
    assert rows_of(ranked_search.ranked_search(corpus, queries)) == expected
    # Many small trees and blocks of queries give the same answers.
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 5)
    monkeypatch.setattr(ranked_search, "TREE_CELLS", 1)
    assert rows_of(ranked_search.ranked_search(corpus, queries)) == expected


def test_search_in_empty_tables(docs):
    some = docs(["a b"]).withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_search(docs([]), some).collect() == []
    assert ranked_search.ranked_search(docs([None, ""]), some).collect() == []
    assert ranked_search.ranked_search(docs(["a b"]), some.limit(0)).collect() == []


def test_notices_are_found_whatever_stands_between_their_words(docs):
    texts = ["Licensed: CC-BY 4.0, cc by!", "ALL RIGHTS,\nreserved", "all rights are reserved, accby by", "Tous droits réservés"]
    found = {r.doc_id: r.found for r in docs(texts + ODD).select("doc_id", license_scan.licence_notices(F.col("text")).alias("found")).collect()}
    notices = {k: [(n.label, n.word) for n in f.notices] for k, f in found.items()}
    assert notices[0] == [("cc-by", 1), ("cc-by", 5)] and notices[1] == [("reserved", 0)] and notices[3] == [("reserved", 0)]
    assert all(not notices[k] for k in notices if k not in (0, 1, 3))
    assert [found[k].n_words for k in range(4, len(found))] == [len(terms(t)) for t in ODD]


def test_expressions_take_the_freest_alternative_and_the_strictest_part():
    value = lambda text: license_scan.evaluate(license_scan.to_postfix(text.lower().encode()))
    assert value("MIT OR GPL-3.0-only") == (0.2, ["mit", "gpl"])
    assert value("MIT AND GPL-3.0-only OR CC-BY-NC-4.0") == (0.7, ["mit", "gpl", "cc-by-nc"])
    assert value("MIT AND (GPL-3.0-only OR Apache-2.0)") == (0.2, ["mit", "gpl", "apache"])
    assert value("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT") == (0.5, ["gpl", "mit"])
    assert value("LicenseRef-own") == (1.0, ["other"])
    assert value("MIT or") == value("(MIT") == value("MIT see the file") == value("MIT.") == (0.2, ["mit"])
    assert value("") == value("or MIT") == value(")") == (0.0, [])
    text = b"a b\n# SPDX-License-Identifier: MIT OR\tGPL-2.0-only\nall rights reserved"
    assert license_scan.find_notices(text)[1] == [
        ("all rights reserved", "reserved", 11, 1.0), ("spdx license identifier", "mit", 2, 0.2), ("spdx license identifier", "gpl", 2, 0.2)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_over(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, k):
    for level in levels[:-1]:
        start = k // 8 * 8
        yield level[start:k], level[k + 1 : start + 8]
        k //= 8


def test_proofs_match_a_tree_built_in_memory(spark, scratch_dir):
    sizes = {None: 9, "a": 1, "b": 8, "c": 65, "d": 530, **{f"x{k}": 2 for k in range(10)}}
    trees = {g: levels_over([digest(str(g), str(k)) for k in range(n)]) for g, n in sizes.items()}
    top = levels_over([tree[-1][0] for tree in trees.values()])
    expected = []
    for place, (group, tree) in enumerate(trees.items()):
        for k, leaf in enumerate(tree[0]):
            path = [*siblings(tree, k), *siblings(top, place)]
            folded = "forged" if k % 5 == 1 else leaf
            for before, after in path:
                folded = digest(*before, folded, *after)
            expected.append((k, leaf, tree[-1][0], top[-1][0], digest(*[h for pair in path for part in pair for h in part]), folded, k % 5 != 1))
    rows = [(g, k, digest(str(g), str(k)), "forged" if k % 5 == 1 else None) for g, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "group string, key bigint, leaf string, presented string").repartition(5)
    assert merkle_manifest.write_manifest(leaves, scratch_dir + "/m") == top[-1][0]
    assert sorted(tuple(r) for r in merkle_manifest.prove(spark, scratch_dir + "/m").collect()) == sorted(expected)


def test_manifests_of_one_row_equal_rows_and_none(spark, scratch_dir):
    def prove(rows):
        folder = f"{scratch_dir}/{uuid.uuid4().hex}"
        root = merkle_manifest.write_manifest(spark.createDataFrame(rows, "group string, key bigint, leaf string, presented string"), folder)
        return root, merkle_manifest.prove(spark, folder).collect()

    assert prove([]) == (None, [])
    root, proofs = prove([(None, None, "leaf", None)])
    assert root == "leaf" and [(p.proof, p.folded, p.verified) for p in proofs] == [(digest(), "leaf", True)]
    root, proofs = prove([("g", 1, "leaf", None)] * 2)
    assert root == digest("leafleaf") and [(p.proof, p.verified) for p in proofs] == [(digest("leaf"), True)] * 2


def test_fields_of_a_row_cannot_run_into_each_other(spark):
    row = spark.createDataFrame([(1, None, "é-", "")], "a bigint, b string, c string, d string")
    assert row.select(merkle_manifest.field_hash([F.col(c) for c in row.columns])).first()[0] == digest("1:1", "-", "3:é-", "0:")
