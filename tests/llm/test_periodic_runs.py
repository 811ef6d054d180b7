"""Periodic runs against a search over every period, on texts made up here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.periodic_runs import find_runs, run_digests, word_runs


def every_run(words, min_length=6, min_repeats=4):
    """Runs by trying each period from small to large at every place."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, period))
            if at > start and length >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, length, period))
            at = max(at, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(r: random.Random) -> list[str]:
    words = [r.choice("abc") for _ in range(r.randrange(30))]
    while len(words) < 90 and r.random() < 0.7:
        at, period = r.randrange(len(words) + 1), r.randrange(1, 9)
        words[at:at] = (words[at:at + period] or ["a"]) * r.randrange(2, 7)
    return words


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (3, 2), (9, 3)])
def test_word_runs_equal_the_search_over_periods(min_length, min_repeats):
    r = random.Random(min_length)
    for _ in range(1500):
        words = looping_words(r)
        assert word_runs(words, min_length, min_repeats) == every_run(words, min_length, min_repeats)


def test_runs_of_whole_texts(spark):
    r = random.Random(11)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é 日 " * 2000, "x y z " * 20000]
    texts += [" ".join([*looping_words(r), "once", *looping_words(r)]) for _ in range(60)] * 2
    rows = [(i // 2, text, "old") for i, text in enumerate(texts)]  # ids repeat, and a column has a result's name
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r.doc_id, r.text or "", [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), len(set(words)))]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, text or "", runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(expected)
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, min_length=4, min_repeats=4)


def test_digests_name_the_longest_run(spark):
    text = "a b a b a b a b x c d e c d e c d e c d e y f f f f f f"
    docs = spark.createDataFrame([(1, text), (2, "plain words")], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(find_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (3, 9, 12, 3, 4000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    expected = spark.range(1).select(F.sha2(F.lit("0,8,2\n9,12,3\n22,6,1\n"), 256), F.sha2(F.lit("a b x c d e y f"), 256)).first()
    assert tuple(rows[1])[6:] == tuple(expected)
