"""Repeated passages where rows share a doc_id, and test items against a plain edit distance, on rows made up here."""

from __future__ import annotations

import random
import re

from tessera.llm import benchmark_leaks, repeated_passages

LINE = "this line of eight words stands in several texts"


def test_texts_that_share_an_id_lose_only_what_repeats(spark):
    own = [" ".join(f"{name}{i}" for i in range(70)) for name in "abc"]
    rows = [(1, f"{LINE}\n{own[0]}", 7), (2, f"{LINE}\n{own[1]}", 7), (2, own[2], 7), (2, own[2], 7), (None, LINE, 7), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places int")  # a column with a helper's name
    found = repeated_passages.cut_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted(
        [(1, f"{LINE}\n{own[0]}"), (2, f"\n{own[1]}"), (2, own[2]), (2, own[2]), (0, LINE), (3, "")])
    assert all(r.places == 7 for r in found)


def _fewest_edits(item: list[str], text: list[str]) -> int:
    """Edits between ``item`` and the run of words in ``text`` most like it."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (word != other)))
    return min(row)


def test_leaks_equal_a_plain_search(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    items = [[r.choice(words) for _ in range(n)] for n in (1, 3, 5, 7, 8, 9, 10, 19, 20, 35, 60) for _ in range(3)]
    texts = []
    for _ in range(60):
        text = [r.choice(words) for _ in range(r.randrange(60))]
        copy = list(r.choice(items))
        for _ in range(r.randrange(4)):
            at = r.randrange(len(copy) + 1)
            copy[at:at + r.randrange(2)] = [r.choice(words)] * r.randrange(2)
        at = r.randrange(len(text) + 1)
        texts.append([*text[:at], *copy, *text[at:]])
    docs = spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in enumerate(texts)] + [(98, ""), (99, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, ""), (99, None)], "item_id long, text string")
    expected = {(d, i): _fewest_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {key: n for key, n in expected.items() if n <= len(items[key[1]]) * benchmark_leaks.ERROR_PERCENT // 100}
    found = benchmark_leaks.find_leaks(docs, tests).collect()
    assert {(f.doc_id, f.item_id): f.edits for f in found} == expected and len(found) == len(expected)
    for f in found:
        span = re.findall(r"\w+", ", ".join(texts[f.doc_id])[f.start:f.end])
        assert _fewest_edits(items[f.item_id], span) == f.edits
    long = {d for d, i in expected if len(items[i]) >= benchmark_leaks.MIN_ITEM_WORDS}
    kept = benchmark_leaks.drop_leaking_documents(docs, tests).collect()
    assert {k.doc_id for k in kept} == {*range(len(texts)), 98, 99} - long


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_WORDS", 5)
    items = [" ".join(f"{name}{i}" for i in range(9)) for name in "xyz"]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in enumerate([*items, "nothing"])], "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(f.doc_id, f.item_id) for f in benchmark_leaks.find_leaks(docs, tests).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [k.doc_id for k in benchmark_leaks.drop_leaking_documents(docs, tests).collect()] == [3]
