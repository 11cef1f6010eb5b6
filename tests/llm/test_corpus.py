"""Each corpus operator against a plain Python version, over small made-up rows."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlog.llm import bpe, jaccard, language, licenses, line_dedup, mixing, personal_data, quality, substring_dedup, top_products

SPACE = r"[^\x20\x09-\x0D]+"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("operator", [
    mixing.mixing_plan, mixing.mix_sources, line_dedup.dedup_lines, quality.judge_documents, jaccard.group_similar,
    substring_dedup.dedup_passages, licenses.scan_licenses, personal_data.find_personal_data])
def test_an_empty_table_gives_an_empty_result(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_counts_of_repeated_words_lines_and_symbols(odd_docs):
    got = by_id(quality.judge_documents(odd_docs))
    for row in odd_docs.collect():
        text = row["text"] or ""
        words = re.findall(SPACE, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        r = got[row["doc_id"]]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_similar_documents_meet_in_one_component(odd_docs):
    for words, percent in ((4, 85), (2, 50)):
        got = by_id(jaccard.group_similar(odd_docs, words, percent))
        sets = {}
        for row in odd_docs.collect():
            parts = (row["text"] or "").lower().split()
            sets[row["doc_id"]] = {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
        lowest = {i: i for i in sets}
        for _ in sets:
            for i, a in sets.items():
                for j, b in sets.items():
                    if a & b and 100 * len(a & b) >= percent * len(a | b):
                        lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_tree_links_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(jaccard, "LEAF_DOCS", 3)
    monkeypatch.setattr(jaccard, "FAN_OUT", 2)
    draw = random.Random(4)
    sets = [np.unique(np.array(draw.sample(range(60), draw.randint(20, 50)), dtype=np.uint64)) for _ in range(40)]
    sizes = [len(s) for s in sets]
    found = jaccard.tree_links(sets, sizes, [0] * 40, list(range(40)), 70)
    group = list(range(40))
    for i, j in found:
        group = [group[i] if g == group[j] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= 70 * len(np.union1d(a, b)):
                assert group[i] == group[j]


def test_repeated_line_passages_go_from_the_later_document(odd_docs):
    got = by_id(line_dedup.dedup_lines(odd_docs))
    assert got[10]["text"] == "end" and got[10]["lines_removed"] == 6
    assert [i for i, r in got.items() if r["lines_removed"]] == [10]


def test_copies_meet_targets_and_never_pass_two(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "a" if i < 600 else "b" if i < 800 else None) for i in range(900)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["doc_id"] for r in plan) == list(range(900)) and max(r["copies"] for r in plan) <= 2
    total = sum(r["size"] for r in plan)
    targets = {r["source"]: r["target"] for r in plan}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r["size"] * r["copies"] for r in plan if r["source"] == source) - target) <= 0.02 * target + 90


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_vocabulary()
    with open(path, encoding="utf-8") as file:
        mine, theirs = bpe.WordBpe(json.load(file)), tokenizers.Tokenizer.from_file(path)
    draw = random.Random(2)
    texts = ["", " ", "x" * 3000, "a<|endoftext|>b", "ΣΑΣ İ é é don't 42"]
    texts += ["".join(draw.choices("abcdeinthsor'!?.,- é0 9ßΣ\n<|>", k=draw.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert mine.encode(text).tolist() == ids
        assert mine.decode(np.array(ids, dtype=np.int32)).decode() == theirs.decode(ids, skip_special_tokens=False)


def test_an_encoder_remembers_few_words_and_pairs(monkeypatch):
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        definition = json.load(file)
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeinthsor", k=draw.randint(3, 12))) for _ in range(400)]
    text = " ".join(draw.choices(words, k=2000))
    whole = bpe.WordBpe(definition).encode(text).tolist()
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 30)
    small = bpe.WordBpe(definition)
    assert small.encode(text).tolist() == whole
    assert len(small.known) + len(small.older) <= 40 and len(small.compatible) <= 30


def test_plain_spans_equal_a_plain_search(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(5)
    parts = [*"0123456789 ..@@+-()ab", "\U0001F600", "1.2.3.4", "a@b.c", "+1 702 555 0742", "4785380592391139"]
    texts = {i: "".join(draw.choices(parts, k=draw.randint(0, 40))) for i in range(3000)} | {3000: None, 3001: "1." * 3000, 3002: "a" * 50000}
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    for i, text in texts.items():
        expected = []
        for k, kind in enumerate(personal_data.KINDS):
            for m in re.finditer(patterns[kind], text or "") if i < 3002 else ():
                digits = re.sub("[^0-9]", "", m.group())
                doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
                if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m.group().split(".")), "phone": 10 <= len(digits) <= 15,
                        "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]:
                    expected.append((m.start(), k, m.end()))
        assert [tuple(s) for s in got[i]["plain"]] == sorted(expected), text


def test_shortened_ipv6_addresses(spark):
    # Made-up texts.
    found = ["2001:db8::1", "fe80::1ff:fe23:4567:890a", "::1", "2001:db8:1:2:3:4:5:6"]
    texts = [f"host {x} up" for x in found] + ["std::cout << a::b", "1:2:3:4:5:6:7::8:9", "at 12::30 then"]
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[texts[i][s["start"]:s["end"]] for s in got[i]["added"]] for i in range(len(texts))] == [*([x] for x in found), [], [], []]


def test_one_of_overlapping_spans_stays(spark):
    draw = random.Random(9)
    rows = {0: [(0, 2, 19, 0.9), (0, 3, 19, 0.9)], 1: [(0, 0, 5, 0.7), (4, 1, 9, 0.8), (8, 2, 12, 0.9)], 2: [(0, 3, 9, 2.0), (3, 2, 12, 0.9), (10, 1, 14, 0.6)], 3: None, 4: []}
    for i in range(5, 60):
        starts = [draw.randrange(2000 if i % 2 else 60) for _ in range(draw.choice([5, 40, 300]) if i % 2 else 12)]
        rows[i] = sorted({(a, draw.randrange(4), a + draw.randint(1, 12), draw.choice([0.6, 0.8, 0.9, 2.0])) for a in starts})
    df = spark.createDataFrame(list(rows.items()), "doc_id long, spans array<struct<start:int,kind_no:int,end:int,score:double>>")
    got = by_id(df.select("doc_id", personal_data.best_apart(F.col("spans")).alias("kept")))
    for i, spans in rows.items():
        kept = []
        for s in sorted(spans or [], key=lambda s: (-s[3], s[1], s[0])):
            if s[3] > 1 or not any(k[0] < s[2] and s[0] < k[2] for k in kept):
                kept.append(s)
        assert [tuple(s) for s in got[i]["kept"] or []] == sorted(s for s in kept if s[3] <= 1)


def test_shared_passages_are_found_and_cut_once(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(20000)]
    passage = " ".join(draw.choices(words, k=80))
    texts = [" ".join([*draw.choices(words, k=50), *([passage] if i < 3 else []), *draw.choices(words, k=50)]) for i in range(20)]
    got = by_id(substring_dedup.dedup_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert sorted(got) == [0, 1, 2]
    assert got[0]["removed_bytes"] == 0 and min(got[1]["removed_bytes"], got[2]["removed_bytes"]) > len(passage) / 2


def test_exact_copies_of_uncut_texts_meet(spark):
    draw = random.Random(8)
    drawn = ["".join(draw.choices("abcdefgh ", k=90)) for _ in range(400)]
    uncut = [text for text in [*drawn, "ab" * 500] if len(substring_dedup.cut_points(text.encode())) == 1]
    assert len(uncut) > 5
    rows = list(enumerate([*uncut, *uncut, "short", "short", "", ""]))
    got = by_id(substring_dedup.dedup_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in got.items()} == {i: uncut[i] if i < len(uncut) else "" for i in range(2 * len(uncut))}


def test_license_statements(odd_docs):
    assert [(r["doc_id"], r["license"]) for r in licenses.scan_licenses(odd_docs).collect()] == [(12, "MIT")]


def test_bands_find_half_a_window_as_often_as_independent_ones(spark):
    window = F.array(*[F.xxhash64("id", F.lit(k)) for k in range(6)])
    missed = spark.range(40000).select(window.alias("w")).filter(~F.arrays_overlap(licenses._minima(F.col("w")), licenses._minima(F.slice("w", 1, 3))))
    assert missed.count() < 40000 * (0.5 ** 8 + 0.001)


def test_standard_license_notices(spark):
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or later"
    texts = [("GPL-3.0", gnu.format("", "3")), ("GPL-2.0", gnu.format("", "2")), ("LGPL-2.1", gnu.format("Lesser ", "2.1")), ("LGPL-3.0", gnu.format("Lesser ", "3")),
             ("AGPL-3.0", gnu.format("Affero ", "3")), ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
             ("CC-BY-SA-3.0", "licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License"), ("CC-BY-NC-2.5", "Licensed under CC BY-NC 2.5."),
             ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n Copyright (C)"), (None, "the general public has a license to publish software")]
    rows = [(i, f"some words before it stand here {text} and more words follow") for i, (_, text) in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["license"]) for r in got.collect()) == [(i, name) for i, (name, _) in enumerate(texts) if name]


def test_top_products_equal_all_products(spark):
    draw = random.Random(1)
    vectors = {i: [draw.randint(-9, 9) * (1 + i % 3) for _ in range(6)] for i in range(300)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products.top_products(df, df.filter("vec_id % 20 = 0"), 5).collect()}
    for q in range(0, 300, 20):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scored]


def test_language_of_unseen_documents(spark, odd_docs):
    kinds = {"xx": "abcde", "yy": "vwxyz"}
    draw = random.Random(6)
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=5)) for _ in range(20)), k) for i in range(100) for k in [list(kinds)[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(df.filter("doc_id < 50"))
    assert language.identify_language(df.filter("doc_id >= 50"), *model).filter("lang = lang_pred").count() == 50
    nothing = language.identify_language(odd_docs.filter(F.col("doc_id") < 4), *model).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


def test_unlabelled_documents_stay(odd_docs):
    for label in (None, "und"):
        docs = odd_docs.withColumn("lang", F.lit(label).cast("string"))
        kept = by_id(corpus_pipeline.keep_known_languages(docs.sparkSession, docs, ""))
        assert sorted(kept) == list(range(4, 13)) and {r["lang"] for r in kept.values()} == {label}


def test_near_copies_keep_rows_without_id_and_one_of_repeated_rows(odd_docs):
    rows = odd_docs.filter("doc_id IN (0, 4, 5, 11)")
    docs = rows.union(rows).union(rows.withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.keep_one_of_similar(docs.sparkSession, docs, "").collect()
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept) == [-1, -1, -1, -1, 0, 4, 11]


def test_texts_without_letters_have_no_language(spark):
    languages, matrix = language.learn_languages(spark.createDataFrame([(1, "aa bb", "x"), (2, "cc dd", "y")], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "½ ² ① 12 _"), (None, "aa"), (3, "ª"), (4, None)], "doc_id long, text string")
    got = by_id(language.identify_language(docs.withColumn("held_out", language.held_out(F.col("doc_id"))), languages, matrix))
    assert {i: r["lang_pred"] == "und" for i, r in got.items()} == {1: True, None: False, 3: False, 4: True}
    assert got[None]["held_out"] is False


def components(sets, percent):
    """Lowest id reachable over links, from all pairs."""
    lowest = {i: i for i in sets}

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and 100 * (both := len(a & b)) >= percent * (len(a) + len(b) - both) and both:
                low, high = sorted((root(i), root(j)))
                lowest[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("with_origin", [True, False])
def test_a_family_of_near_copies_over_many_blocks(spark, monkeypatch, with_origin):
    monkeypatch.setattr(jaccard, "KEY_BLOCK_DOCS", 40)
    monkeypatch.setattr(jaccard, "SET_BLOCK_DOCS", 30)
    draw = random.Random(12)
    base = [f"b{i}" for i in range(70)]
    texts = [base] if with_origin else []
    for _ in range(350):
        copy = list(base)
        for _ in range(draw.randint(1, 4)):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randint(0, 2)] = [f"n{draw.randrange(30)}"]
        texts.append(copy)
    texts += [[f"n{draw.randrange(500)}" for _ in range(draw.randint(1, 60))] for _ in range(150)]
    draw.shuffle(texts)
    sets = {i: {tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} for i, t in enumerate(texts)}
    got = by_id(jaccard.group_similar(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in got.items()} == components(sets, 80)


def test_lines_of_first_occurrences_stay(spark):
    draw = random.Random(2)
    texts = ["same\n" * 4, "a\nb\nc\nd", "x\na\nb\n\nc\ny"] + ["\n".join(draw.choices("pqrs", k=draw.randint(0, 12))) for _ in range(60)]
    got = by_id(line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("covered", F.lit(1))))
    held = [[k for k, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    seen, keep, cut = {}, set(), set()
    for i, places in enumerate(held):
        lines = texts[i].split("\n")
        for at in range(len(places) - 2):
            window = places[at:at + 3]
            first = seen.setdefault(tuple(lines[k] for k in window), (i, window))
            if first != (i, window):
                keep |= {(first[0], k) for k in first[1]}
                cut |= {(i, k) for k in window}
    for i, text in enumerate(texts):
        assert got[i]["text"] == "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in cut - keep)
    assert got[0]["text"] == "same\n" * 3 and got[2]["text"] == "x\n\ny"


def test_repeated_rows_each_have_a_place_in_the_mix(spark):
    rows = [(i // 3, "w " * (5 + i // 3 % 20), "ab"[i % 2 if i > 300 else 0], 7) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies long")
    plan = mixing.mixing_plan(docs).collect()
    assert Counter((r["doc_id"], r["source"]) for r in plan) == Counter((r[0], r[2]) for r in rows)
    for source in "ab":
        mine = [r for r in plan if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in mine) - mine[0]["target"]) <= 0.02 * mine[0]["target"] + 75
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == sum(r["copies"] for r in plan) and mixed.columns == docs.columns


def test_added_spans_stay_with_their_row(spark):
    # Made-up texts.
    rows = [(1, "host 2001:db8::1 up"), (1, "nothing here"), (None, "host 2001:db8::1 up"), (None, None), (2, "ratio 1024 768 600 wide")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["added"])) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]


def test_licenses_with_common_text(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met "
    third = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
    texts = [("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + third), ("ISC", "It is licensed under the ISC License."),
             ("EPL-2.0", "It is licensed under the Eclipse Public License 2.0 as a whole"), ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.")]
    got = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string"))
    assert sorted((r["doc_id"], r["license"]) for r in got.collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_stages_keep_columns_that_operators_would_replace(odd_docs):
    extra = {c: F.lit(5) for c in ("score", "lang_pred", "lines_removed", "covered", "copy", "_copies", "others")}
    docs = odd_docs.withColumns(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(docs.sparkSession, docs, "")
        assert docs.columns == odd_docs.columns + list(extra)
    assert docs.count() and docs.filter(" OR ".join(f"{c} <> 5" for c in extra)).count() == 0


def test_hosts_are_judged_by_more_than_chance(spark):
    # 400 hosts of 3 documents that all fail at one rate, then the same hosts beside bad ones.
    draw = random.Random(7)
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    alike = [(f"h{i}", bad if draw.random() < 0.3 else good) for i in range(400) for _ in range(3)]
    table = lambda rows: spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    got = quality.judge_documents(table(alike)).collect()
    assert all(r["kept"] != r["base_failed"] for r in got) and max(r["host_failure_rate"] for r in got) < 0.4
    spam = [(f"s{i}", good if k % 10 == 0 else bad) for i in range(20) for k in range(20)]
    got = quality.judge_documents(table(alike + spam + [(None, good)] * 5)).collect()
    assert {r["host"] for r in got if not r["kept"] and not r["base_failed"]} == {f"s{i}" for i in range(20)}


def test_prior_of_host_rates():
    draw = np.random.default_rng(3)
    n = draw.integers(1, 30, 20000)
    failed = draw.binomial(n, draw.beta(2, 6, 20000))
    mean, weight = quality.prior(len(n), int(n.sum()), int(failed.sum()), float((failed ** 2 / n).sum()), float((n ** 2).sum()))
    assert abs(mean - 0.25) < 0.01 and abs(weight - 8) < 1
    assert quality.prior(0, 0, 0, 0.0, 0.0) == (0.0, 20.0) and quality.prior(1, 9, 3, 1.0, 81.0)[1] == 20.0


def test_top_products_over_blocks_of_falling_length(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", 16)
    rounds, searched = [], top_products.stored
    monkeypatch.setattr(top_products, "stored", lambda df, name: rounds.append(name) or searched(df, name))
    draw = np.random.default_rng(5)
    for lengths, ends_early in ((draw.pareto(1.0, 1500) + 1, True), (np.ones(1500), False)):
        vectors = np.floor(draw.normal(size=(1500, 8)) * 20 * lengths[:, None]).astype(int)
        vectors[40:80], vectors[80] = vectors[40], 0
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
        rounds.clear()
        got = sorted(map(tuple, top_products.top_products(df, df.filter("vec_id % 20 = 0 AND vec_id <> 80"), 5).collect()))
        expected = []
        for q in range(0, 1500, 20):
            scores = vectors @ vectors[q]
            best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
            expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)] if q != 80 else []
        assert got == expected
        assert (rounds.count("best-products") < 4) == ends_early


@pytest.mark.parametrize("listed", [2, 6, 40])
def test_similar_documents_of_small_groups_meet_as_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(jaccard, "LISTED_DOCS", listed)
    cells = []
    open_cells = jaccard._open_cells
    monkeypatch.setattr(jaccard, "_open_cells", lambda *args: cells.append(open_cells(*args)) or cells[-1])
    draw = random.Random(5)
    parts = [[f"p{k}w{i}" for i in range(12)] for k in range(30)]
    texts = []
    for _ in range(30):
        base = [w for part in draw.sample(parts, 5) for w in part]
        for _ in range(draw.randint(1, 4)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"x{draw.random()}"
            texts.append(copy)
    sets = {i: {tuple(t[k:k + 3]) for k in range(len(t) - 2)} for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard.group_similar(docs, words=3, percent=75).collect()}
    assert got == components(sets, 75)
    assert cells[0].isEmpty() == (listed == 40)


def test_documents_that_share_a_few_phrases_do_not_meet(spark, monkeypatch):
    met = []
    stored = jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, name: [met.append((name, found := stored(df, name))), found][1])
    draw = random.Random(9)
    phrases = [f"a{k} b{k} c{k} d{k}" for k in range(60)]
    texts = [" ".join(x for k in draw.sample(range(60), 4) for x in [phrases[k], *(f"w{draw.random()}" for _ in range(16))]) for _ in range(200)]
    texts += [texts[7].replace("w0", "changed", 1), texts[90] + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(jaccard.group_similar(docs, words=4, percent=85))
    assert {i: r["component_id"] for i, r in got.items()} == {i: i for i in range(200)} | {200: 7, 201: 90}
    assert {r["doc_id"] for r in dict(met)["similar-shared"].collect()} == {7, 90, 200, 201}


def test_similar_documents_are_fetched_without_moving_all_texts(spark, monkeypatch):
    plans = []
    stored = jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, name: [plans.append((name, df._jdf.queryExecution().executedPlan().toString())), stored(df, name)][1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if every list of ids was too long to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(5)]
        texts += [texts[1] + " end", texts[3] + " end", texts[3] + " other end"]
        got = by_id(jaccard.group_similar(spark.createDataFrame([(i - 4, t) for i, t in enumerate(texts)], "doc_id int, text string"), words=4, percent=85))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {i: r["component_id"] for i, r in got.items()} == {-4: -4, -3: -3, -2: -2, -1: -1, 0: 0, 1: -3, 2: -1, 3: -1}
    fetched = [plan for name, plan in plans if name in ("similar-sets", "similar-firsts")]
    assert len(fetched) == 2 and not any("SortMergeJoin" in plan or "ShuffledHashJoin" in plan for plan in fetched)


def test_marks_cover_all_ids(spark):
    ids = [*range(-50, 5000, 7), 2 ** 62]
    rows = spark.createDataFrame([(i, "x") for i in [*range(-50, 5000), 2 ** 62, None]], "doc_id long, text string")
    marked = {r["doc_id"] for r in jaccard.with_marks(rows, spark.createDataFrame([(i,) for i in ids], "doc_id long")).filter("marked").collect()}
    assert marked >= set(ids) and len(marked) < len(ids) + 5
