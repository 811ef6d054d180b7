"""The quality rules leave clean prose alone in languages they know nothing about."""

from __future__ import annotations

import random

from tessera.llm.quality import MAX_CHAR_DISTANCE, assess_quality

# Made-up sentences: the words are real, their order is chance.
ITALIAN = """il mare era calmo quando la barca tornò verso porto con pochi pesci e molte storie da raccontare ai bambini che
aspettavano sulla riva mentre nonna preparava zuppa di fagioli per tutti quelli vicini""".split()
POLISH = """stary dom stał nad rzeką i każdego ranka słychać było śpiew ptaków oraz głosy dzieci które szły do szkoły przez
zielony las pełen grzybów gdzie dziadek zbierał drewno na zimę""".split()
ENGLISH = """the old house stood by a river and every morning people heard the song of birds in that wood which is known to
children who walk to school while their father gathers some dry branches""".split()


def prose(words: list[str], seed: int, n: int = 180) -> str:
    r = random.Random(seed)
    return ". ".join(" ".join(r.choices(words, k=9)).capitalize() for _ in range(n // 9)) + "."


def test_clean_texts_without_a_reference_stay(spark):
    texts = [(k, prose(ENGLISH, k), "en") for k in range(20)] + [
        (30, prose(ITALIAN, 1), "it"), (31, prose(POLISH, 2), "pl"), (32, prose(ITALIAN, 3), None),
        (40, prose(["xq", "zzk", "qpf", "wwv"] + [f"k{n}" for n in range(90)], 4), "en")]
    rows = {r.doc_id: r for r in assess_quality(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()}
    assert all(rows[k].kept for k in [*range(20), 30, 31, 32])
    assert rows[30].word_distance is None and rows[30].char_distance < MAX_CHAR_DISTANCE
    assert not rows[40].kept
