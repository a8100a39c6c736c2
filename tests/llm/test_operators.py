"""Corpus operators on small invented texts, against brute force, round trips or held-out labels."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (
    decontamination, near_duplicates, packing, quality_lines, quality_model, secret_scan, sharding, substring_dedup,
    token_files, url_templates,
)

ODD = [None, "", " ", "\n", "one", "a b c d", "a b c d", "é  ß\n\n x", "z\0z y", "word " * 3000]


def prose(seed, n=60, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n)) + "."


def words(text):
    return (text or "").encode().split()


def test_line_rules_keep_prose_and_drop_menus(docs):
    clean, menu = prose(1) + "\n" + prose(2), " | ".join(f"item{k}" for k in range(40))
    out = {r.doc_id: r.q for r in docs([clean, menu, clean + "\n" + menu.replace("item", "x")[:60], *ODD]).select("doc_id", quality_lines.line_quality(F.col("text")).alias("q")).collect()}
    assert out[0].kept and out[0].cleaned == clean and out[0].n_lines_removed == 0
    assert not out[1].kept and not out[1].base_failed
    assert out[2].kept and out[2].cleaned == clean
    assert all(not out[k].kept for k in range(3, 3 + len(ODD)))
    assert out[3].n_words == 0 and out[8].n_words == 4


def test_repeated_window_words_match_brute_force(docs):
    texts = [prose(3, 80, 3), prose(4, 40) + " " + prose(4, 40), prose(5)]
    got = {r.doc_id: r.n for r in docs(texts).select("doc_id", quality_lines.line_quality(F.col("text")).n_repeat_words.alias("n")).collect()}
    for k, t in enumerate(texts):
        w = words(t)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        assert got[k] == len({j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)})


def test_passages_match_brute_force(docs):
    shared = prose(6, 20)
    texts = [prose(7) + " " + shared, shared + " " + prose(8), prose(7), prose(8, 12), *ODD]
    ids = [5, 9, 3, 1, *range(20, 20 + len(ODD))]
    first = {}
    for i, t in sorted(zip(ids, texts)):
        for k in range(len(words(t)) - 12):
            first.setdefault(tuple(words(t)[k : k + 13]), i)
    for r in substring_dedup.parse_documents(docs(texts, ids)).collect():
        w = words(r.text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.parsed.n_words, r.parsed.n_removed) == (len(w), len(gone))
        assert r.parsed.kept.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_near_duplicates_match_brute_force(docs):
    base = prose(9, 200, 5000).split()
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in (10, 90, 150)]
    texts = [" ".join(base), *near, " ".join(base), prose(10, 200, 5000), *ODD]
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in map(words, texts)]
    found = {r.doc: r for r in near_duplicates.near_duplicates(docs(texts)).collect()}
    for i, a in enumerate(shingles):
        links = sum(j != i and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(shingles))
        assert found[i].n_links == links
    assert {found[k].class_doc for k in range(5)} == {0} and found[5].class_doc == 5
    kept = {r.doc_id for r in near_duplicates.one_of_each_class(docs(texts + texts, [*range(len(texts))] * 2)).collect()}
    assert kept & set(range(6)) == {0, 5}


def test_links_at_the_least_similarity_are_found(docs):
    pairs = []
    for k in range(1000):  # 80 of 100 shingles are shared
        same = [f"a{k}x{n}" for n in range(84)]
        pairs += [" ".join(same + [f"{end}{k}x{n}" for n in range(10)]) for end in "bc"]
    found = near_duplicates.near_duplicates(docs(pairs)).where("n_links = 1").count()
    assert found == len(pairs)


def test_leaders_with_a_set_between_them_are_joined():
    signature = lambda ones: bytes([1] * ones + [0] * (100 - ones))
    # The third set is led by the first and differs by 20 of 100 values from the fourth, which the second leads.
    rows = [signature(0), signature(95), signature(38), signature(58)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7] * 4), pa.array([1, 2, 3, 4]), pa.array(rows), pa.nulls(4, pa.int64())], names=["prefix", "set", "signature", "leader"]
    )
    links = {(r["set"], r["leader"]) for out in near_duplicates.follow_leaders(iter([batch])) for r in out.to_pylist()}
    assert links == {(1, None), (2, None), (3, 1), (4, 2), (2, 1)}


def test_decontamination_finds_other_numbers_and_names(spark, docs):
    question = "The farmer Anna sells 12 baskets of apples for 30 dollars and then Anna buys 12 more baskets from the market"
    other = question.replace("12", "45").replace("30", "99").replace("Anna", "Boris")
    mixed = question.replace("12", "45", 1).replace("Anna", "Boris", 1).replace("30", "7")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id bigint, text string")
    texts = [prose(11) + " " + question, other, prose(12), *ODD]
    found = {(r.doc_id, r.item_id, r.reparameterised) for r in decontamination.find_leaks(docs(texts), benchmark).collect()}
    assert found == {(0, 7, False), (1, 7, True)}
    assert not decontamination.find_leaks(docs([mixed]), benchmark).collect()
    assert decontamination.without_leaks(docs(texts), benchmark).count() == len(texts) - 2
    assert decontamination.find_leaks(docs(texts), benchmark.where("item_id > 7")).count() == 0


def test_decontamination_finds_parts_and_items_without_plain_words(spark, docs):
    passage = prose(21, 59)
    part = " ".join(passage.split()[9:49])
    numbered = "the sum of 3 and 5 is added to the price of 8 pears and then " + prose(22, 60)
    items = [(1, passage), (2, "Who wrote Hamlet?"), (3, "Great Expectations By Charles Dickens Penguin Books London"), (4, numbered)]
    texts = [
        f"{prose(23)} {part} {prose(24)}", "They asked who wrote Hamlet and left.", "Who wrote Macbeth?",
        "See Great Expectations by Charles Dickens, Penguin Books, London.", "See Great Adventures By Charles Darwin Penguin Books Leeds.",
        "Here the sum of 4 and 6 is added to the price of 9 pears and then more", " ".join(passage.split()[:12]),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.reparameterised) for r in decontamination.find_leaks(docs(texts), benchmark).collect()}
    assert found == {(0, 1, False), (1, 2, False), (3, 3, False), (5, 4, True)}


# The keys below are made up for the test.
def test_secrets_are_masked_and_numbers_stay(docs):
    rng = random.Random(1)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) + "7a" for _ in range(30)]
    texts = [f'{prose(k, 9)} token = "{key}" {prose(k + 50, 9)}' for k, key in enumerate(keys)]
    numbers = [f"Order {rng.randrange(10**15, 10**16)} was sent. See https://host.example/{k}/file00000000000{k}" for k in range(30)]
    out = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs(texts + numbers + ODD)).collect()}
    assert all(keys[k] not in out[k] and secret_scan.MASK in out[k] for k in range(30))
    assert all(out[30 + k] == n for k, n in enumerate(numbers + ODD))


# The keys and passwords below are made up for the test.
def test_short_and_assigned_secrets_are_masked(docs):
    rng = random.Random(2)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choice(letters) for _ in range(n))
    usual = [f'{prose(k, 9)} token = "{key(40)}7a" {prose(k + 50, 9)}' for k in range(30)]
    numbers = [f"Order {rng.randrange(10**15, 10**16)} was sent. The secret: patience and care. Password: required for all." for _ in range(30)]
    secrets = ["hunter2horse", "qwzrtplkmnbvcxyqwrtz", "AKIA" + key(16, "ABCDEFGH2345"), key(32) + "5b", key(30) + "6c", "blorp"]
    forms = ['password: "{}"', 'api_key = "{}"', "AWS_ACCESS_KEY_ID={}", "API_KEY={}", "https://host.example/a?token={}&b=1", 'the blorpings. password="{}"']
    texts = [f"{prose(k)} {form.format(secret)} {prose(k + 9)}" for k, (form, secret) in enumerate(zip(forms, secrets))]
    out = [r.text for r in secret_scan.mask_secrets(docs(texts + numbers + usual)).orderBy("doc_id").collect()]
    assert out[:6] == [t.replace(s, secret_scan.MASK) if s != "blorp" else t.replace('"blorp"', f'"{secret_scan.MASK}"') for t, s in zip(texts, secrets)]
    assert out[6:36] == numbers


# The keys below are made up for the test.
def test_rare_label_stays_in_a_bounded_sample(docs, monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_TRAINING_ROWS", 5)
    rows = docs([f"Order {10**15 + k} was sent" for k in range(300)] + ["Order 2000000000000000 was sent"] * 50 + [f'token = "{"9f3a7c" * 6}"'])
    assert not isinstance(secret_scan.train(secret_scan.certain_labels(secret_scan.findings(rows))), float)


def test_quality_model_on_held_out_texts(docs):
    good = [prose(k, 50) for k in range(120)]
    bad = [" ".join(f"{w}%%%" for w in prose(k + 500, 50).split()) for k in range(120)]
    texts, labels = good + bad, [1] * 120 + [0] * 120
    table = docs(texts).withColumn("quality", (F.col("doc_id") < 120).cast("int"))
    model = quality_model.train(table.where("doc_id % 3 <> 0"), "text", "quality")
    scores = {r.doc_id: r.s for r in docs(texts + ODD).select("doc_id", quality_model.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[k] > 0.5) == bool(labels[k]) for k in range(0, 240, 3))
    assert all(0 <= s <= 1 for s in scores.values())


def test_factorisation_machine_sums_all_pairs():
    model = quality_model.FactorisationMachine(0.3)
    numbers, values = np.array([1, 5, 9]), np.array([0.5, 1.0, 2.0])
    pairs = sum(model.factors[numbers[a]] @ model.factors[numbers[b]] * values[a] * values[b] for a in range(3) for b in range(a))
    assert model.margins(numbers, values, np.array([0, 3]))[0][0] == pytest.approx(0.3 + pairs)


def test_shards_hold_equal_bytes_and_whole_copies(docs):
    texts = [prose(k, 5 + k % 40) for k in range(900)] + ["same text"] * 3 + ODD
    rows = sharding.assign_shards(docs(texts), 4, {"size": F.length("text")}).collect()
    size = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert len(rows) == len(texts) and max(size) < 1.15 * min(size)  # one of the texts is long
    for k in range(4):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert len({r.shard for r in rows if 900 <= r.doc_id < 903}) == 1


def test_token_files_round_trip(spark, docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(k, 300, 30) for k in range(20)] + ODD + ["a   b", " lead", "trail\n", "don't <|endoftext|>"]
    token_files.write_token_files(docs(texts), f"{scratch_dir}/tokens", path)

    def listed(doc_ids, start, ids, bounds):
        lists = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + bounds[:-1]), pa.array(lists, pa.list_(pa.int64()))], names=["doc", "start", "ids"])

    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens", listed, "doc bigint, start bigint, ids array<bigint>").collect())
    plain, before = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0] and row.start == before
        before += len(row.ids)


def test_grammar_leaves_no_pair_that_saves_space():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 50, 400)
    texts = [passage, rng.integers(0, 50, 300), passage, np.full(37, 7), passage[5:], np.zeros(0, int), passage, passage, np.array([7])]
    ends, ids = np.cumsum([len(t) for t in texts]), np.concatenate(texts).astype(np.uint32)
    grammar = token_files.Grammar(50)
    symbols, new_ends = grammar.shorten(ids, ends)
    parts = np.split(symbols, new_ends[:-1])
    for text, part in zip(texts, parts, strict=True):
        assert grammar.expand(part).tolist() == text.tolist() and grammar.lengths(part).sum() == len(text)
    assert len(symbols) + 3 * len(grammar.rules) < len(ids) / 1.5
    left = Counter(pair for part in parts for pair in zip(part.tolist(), part[1:].tolist()))
    assert sum(n - 3 for n in left.values() if n > 3) <= 0.01 * len(ids)


def test_chosen_parts_of_documents_are_read_alone(spark, docs, scratch_dir, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(k % 7, 300, 30) for k in range(20)] + ODD
    token_files.write_token_files(docs(texts), f"{scratch_dir}/parts", path)
    plain = Tokenizer.from_file(path)
    wanted = [(doc, start, length) for doc in (0, 7, 13, 20, 21, 29) for start, length in ((0, 1), (3, 40), (100, 10_000))]
    found = token_files.read_documents(spark, f"{scratch_dir}/parts", spark.createDataFrame([*wanted, (999, 0, 5)], "doc_id long, start long, length long"))
    rows = {(r.doc_id, r.start): r.ids for r in found.collect()}
    assert len(rows) == len(wanted)
    for doc, start, length in wanted:
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert rows[doc, start] == ids[start : start + length]

    expanded = []
    grammar = token_files.Grammar(10)
    symbols, _ = grammar.shorten(np.tile(np.arange(10, dtype=np.uint32), 100), np.arange(10, 1001, 10))
    whole = token_files.Grammar.expand
    monkeypatch.setattr(token_files.Grammar, "expand", lambda self, s: expanded.append(len(s)) or whole(self, s))
    assert grammar.expand_range(symbols, 503, 508).tolist() == [3, 4, 5, 6, 7] and sum(expanded) <= 2


def test_packing_places_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(k, 20 + 37 * (k % 50)) for k in range(200)] + ODD
    rows, plain = packing.pack_documents(docs(texts), path).collect(), Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.SEQUENCE
    assert len(sequences) <= 1.05 * sum(sequences.values()) / packing.SEQUENCE + 1


def test_urls_follow_rules_then_templates(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    urls = [f"http://a.bad.com/x/{k}" for k in range(40)] + [f"HTTP://A.bad.com/X/{k}?q" for k in range(3)] + ["https://b.org/x/1", None, "no url", "http://bad.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("verdict", F.lit("old"))
    out = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert out[0].rule == "bad.com/x/" and out[0].verdict == "block"
    assert (out[40].host, out[40].path, out[40].rule, out[40].verdict) == ("a.bad.com", "/X/0", "com/", "allow")
    assert [(out[k].host, out[k].path, out[k].rule, out[k].verdict) for k in (43, 44, 45, 46)] == [
        ("b.org", "/x/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.com", "", None, "allow")]
    blocked = url_templates.judge_urls(pages, {"bad.com/x/": "block"}).where("page_id in (40, 41, 42)")
    assert {r.verdict for r in blocked.collect()} == {"block"}  # the template that the rule's pages follow


def test_urls_without_labels_follow_siblings_of_the_same_form(spark):
    numbered = [f"http://a.net/{lang}/{k}" for lang in ("es", "fr") for k in range(20)]
    unlabelled = {"http://a.net/de/7": "block", "http://a.net/about/team": "allow", "http://b.net/de/7": "allow", "http://a.net/": "allow"}
    mixed = [f"http://c.net/{lang}/{k}" for lang in ("es", "it") for k in range(20)]
    urls = [*numbered, *unlabelled, *unlabelled, *mixed, "http://c.net/de/7", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    out = url_templates.judge_urls(pages, {"net/es/": "block", "net/fr/": "block", "net/it/": "allow"})
    verdicts = {r.url: r.verdict for r in out.where("rule is null").collect()}
    # Half of the labelled pages of c.net are allowed, so its others are too.
    assert verdicts == {**unlabelled, "http://c.net/de/7": "allow", None: "allow"}
    assert out.count() == len(urls)


def test_columns_with_names_used_inside_stay(docs):
    names = ["_lines", "_doc", "_HASH", "_secrets", "_runs"]
    text = prose(1, 40) + '\n' + prose(2, 40)
    # An invented credential.
    texts = docs([text, text, prose(3, 60) + ' password: "hunter2horse"']).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    steps = {
        quality_lines.clean_documents: {0, 1, 2}, near_duplicates.one_of_each_class: {0, 2},
        secret_scan.mask_secrets: {0, 1, 2}, substring_dedup.parse_documents: {0, 1, 2},
    }
    for step, kept in steps.items():
        rows = step(texts).collect()
        assert {r.doc_id for r in rows} == kept
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_empty_tables(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    none = docs(["x"]).where("doc_id < 0")
    assert quality_lines.clean_documents(none).count() == 0
    assert near_duplicates.one_of_each_class(none).count() == 0
    assert substring_dedup.parse_documents(none).count() == 0
    assert secret_scan.mask_secrets(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert sharding.assign_shards(none, 8, {"size": F.length("text")}).count() == 0
    assert quality_model.train(none.withColumn("q", F.lit(1)), "text", "q").bias == 0
