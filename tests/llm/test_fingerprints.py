"""Fingerprints against the shingle sets themselves, on texts made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.fingerprints import SIZE, containment, fingerprint, fingerprint_text, merge_fingerprints, resemblance, shingle_count


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(3000)}" for _ in range(n)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def pairs(spark):
    texts = [(None, ""), ("", "one"), ("one two", "One\n\tTWO"), ("a " * 300, "a a a a a"), ("é 日本 x", "é 日本 y")]
    for k in range(40):
        base, size = words(k, 3000), random.Random(k).choice([20, 60, 400, 3000])
        kept = random.Random(-k).randrange(size + 1)
        texts.append((" ".join(base[:size]), " ".join(base[:kept] + words(100 + k, size - kept))))
    rows = spark.createDataFrame([(i, a, b, 0) for i, (a, b) in enumerate(texts)], "id long, a string, b string, fingerprint int")
    return texts, rows.withColumns({"fa": fingerprint("a"), "fb": fingerprint("b")})


def test_estimates_follow_the_shingle_sets(pairs):
    texts, rows = pairs
    rows = rows.select("id", resemblance("fa", "fb"), containment("fa", "fb"), shingle_count("fa"), "fa", "fb").collect()
    for i, alike, inside, count, fa, fb in rows:
        a, b = map(shingles, texts[i])
        share, part = (len(a & b) / len(a | b) if a | b else 1.0), (len(a & b) / len(a) if a else 1.0)
        if len(a | b) <= SIZE:  # small sets are kept whole
            assert (alike, inside, count) == (share, part, len(a))
        assert abs(alike - share) < 0.2 and abs(inside - part) < 0.25 and abs(count - len(a)) <= 0.35 * len(a)
        assert fa == sorted(set(fa)) and len(fa) == min(SIZE, len(a))


def test_equal_texts_have_equal_strings(spark, pairs):
    _, rows = pairs
    found = [tuple(r) for r in rows.select(fingerprint_text("fa"), fingerprint_text("fb"), F.col("fa") == F.col("fb")).collect()]
    assert all((a == b) == same for a, b, same in found)
    assert found[0][0] == "" and found[2][2] and not found[4][2]


@pytest.mark.parametrize("copies", [1, 700])
def test_merged_fingerprints_equal_those_of_all_texts(spark, copies):
    r = random.Random(copies)
    texts = [(g, " ".join(words(r.randrange(10**6), 5))) for g in ("hot",) * copies + ("cold", None)] + [("cold", None)]
    rows = spark.createDataFrame(texts * 2, "source string, text string").withColumn("fingerprint", fingerprint("text"))
    alone = {x.text: x.fingerprint for x in rows.collect()}
    got = {x.source: x.fingerprint for x in merge_fingerprints(rows, ["source"]).collect()}
    assert got == {g: sorted({h for source, text in texts if source == g for h in alone[text]})[:SIZE] for g in ("hot", "cold", None)}
    assert merge_fingerprints(rows.limit(0), ["source"]).count() == 0
