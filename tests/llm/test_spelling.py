"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from playlog.llm.spelling import group_spellings, text_words


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_version(occurrences, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: sorted((v for v in counts if one_edit_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("seed", [1, 2])
def test_words_near_each_other_equal_a_comparison_of_all(spark, seed):
    # Made-up words over few letters, so that many are near and runs of one letter are common.
    draw = random.Random(seed)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randint(3, 7))) for _ in range(150)] + [None]
    occurrences = [w for w in words for _ in range(draw.choice([1, 1, 2, 5, 15, 60, 300]))]
    rows = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_spellings(rows, 4, 2, 3).collect()}
    assert got == plain_version(occurrences, 4, 2, 3)
    assert any(form and root != form for form, root, *_ in got.values())


def test_a_chain_of_forms_ends_at_the_most_frequent(spark):
    occurrences = ["writting"] + ["writing"] * 10 + ["writings"] * 100 + ["waitings"] * 1000
    got = {r["word"]: (r["form"], r["root"]) for r in group_spellings(spark.createDataFrame([(w,) for w in occurrences], "word string"), 7, 1).collect()}
    assert got == {"writting": ("writing", "waitings"), "writing": ("writings", "waitings"), "writings": ("waitings", "waitings"), "waitings": (None, "waitings")}


def test_words_are_runs_of_letters_in_lower_case(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Ünder_THE größte-Éclair's 2nd"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in text_words(docs).collect()] == ["Ünder", "the", "größte", "Éclair", "s", "nd"]
    assert group_spellings(text_words(odd_docs)).filter("form IS NULL AND root <> word").isEmpty()
    assert group_spellings(text_words(no_docs)).isEmpty()
