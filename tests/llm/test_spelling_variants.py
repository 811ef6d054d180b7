"""Spelling variants against a comparison of all words, on words made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm.spelling_variants import count_words, group_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def compared(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_letter_apart(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


def test_variants_equal_the_comparison_of_all_words(spark):
    r = random.Random(12)
    counts = {"".join(r.choice("abé") for _ in range(r.randrange(1, 8))): int(10 ** r.uniform(0, 7)) for _ in range(500)}
    counts |= {"aaaa" + "b" * k + "ccc": 10 ** (6 - k) for k in range(7)}  # a long way from form to form
    counts |= {"日本": 3, "日本語": 40, "x": 1, "y": 1}
    rows = [(w, n - n // 2, 0) for w, n in counts.items()] + [(w, n // 2, 1) for w, n in counts.items()] + [(None, 5, 0), ("gone", 0, 0)]
    words = spark.createDataFrame(rows, "word string, n long, root int")  # repeated words, and a column with a result's name
    got = {r.word: tuple(r)[1:] for r in group_variants(words).collect()}
    assert got == compared(counts)
    assert group_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(words, form_factor=1)


def test_words_of_whole_texts(spark):
    texts = [None, "", "--", "Straßen STRASSEN strassen, straßen", "ÉCLAIRS éclairs Éclairs ÉclAirs", "short words " * 3,
             "departement_departement 7departement", "lengthy " * 50000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    runs = [w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    expected = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
    assert count_words(docs.limit(0)).count() == 0
