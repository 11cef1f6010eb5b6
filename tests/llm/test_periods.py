"""Periodic runs of words against a search at every place for every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from playlog.llm.periods import WaveletTree, collapse_runs, text_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if i > start and length >= max(6, 4 * period) and not any(
                        period % p == 0 and words[start:start + period - p] == words[start + p:start + period] for p in range(1, period)):
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def made_up_texts(seed):
    """Random words, most texts with a part that repeats itself up to the end."""
    draw = random.Random(seed)
    for _ in range(60):
        words = [b"w%d" % draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.choice([0, 1, 5, 6, 7, 30, 90, 250]))]
        if len(words) > 10:
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.choice([3, 4, 5, 9])
            for i in range(start, len(words)):
                words[i] = words[start + (i - start) % period]
        yield words


def test_runs_equal_a_search_for_every_period():
    for seed in range(8):
        texts = list(made_up_texts(seed)) * 2
        assert [[tuple(r) for r in runs.tolist()] for runs in text_runs(texts)] == [plain_runs(t) for t in texts]


def test_successor_is_the_next_number_in_a_range():
    values = np.random.default_rng(1).permutation(300)
    low, high, least = np.array([(a, b, x) for a in range(0, 300, 17) for b in range(a, 301, 23) for x in range(0, 302, 31)]).T
    expected = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert WaveletTree(values).successor(low, high, least).tolist() == expected


def test_repeats_are_cut_to_one_period(spark, odd_docs, no_docs):
    texts = ["so a b  a b\na b a b end", "no no no no no no", "no no no no no", None, "", "x " * 9 + "y " * 9]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in collapse_runs(rows).collect()}
    assert [got[i]["collapsed"] for i in range(6)] == ["so a b end", "no", "no no no no no", "", "", "x y"]
    assert [tuple(r) for r in got[0]["runs"]] == [(1, 8, 2)] and [tuple(r) for r in got[5]["runs"]] == [(0, 9, 1), (9, 9, 1)]
    # The longest of these texts says the same 400 words 60 times; each last word runs into the next first one.
    long = collapse_runs(odd_docs).orderBy(F.desc("n_words")).first()
    assert [tuple(r) for r in long["runs"]] == [(1, 60 * 399 - 1, 399)] and len(long["collapsed"].split()) == 401
    assert collapse_runs(no_docs).count() == 0
