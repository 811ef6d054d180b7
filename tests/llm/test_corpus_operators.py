"""Corpus operators against brute force, the tokenizer libraries and exact round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import benchmark_leaks, chat, language_id, licenses, near_duplicates, pseudo_likelihood, quality
from tessera.llm import repeated_passages, sentence_pieces, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COMMON = "the of and to in a is that".split()


def prose(seed: int, n: int, rare: int = 400) -> list[str]:
    r = random.Random(seed)
    return [r.choice(COMMON) if r.random() < 0.4 else f"w{chr(97 + r.randrange(26))}{r.randrange(rare)}" for _ in range(n)]


def texts() -> list[str | None]:
    """Odd texts, exact copies, near copies with a few changed words, and shared passages."""
    base, passage = prose(1, 150), prose(2, 60)
    out = [None, "", " \n\t", "one", "one", "one two three", "a " * 300, "x" * 5000, "é̂ 日本 😀 \x1c b c", " ".join(prose(3, 5000))]
    for k in range(12):
        words = list(base)
        for _ in range(k % 5):
            words[random.Random(k).randrange(150)] = f"new{k}"
        out.append(" ".join(words))
    out += [" ".join(prose(20 + k, 80) + passage + prose(40 + k, 30)) for k in range(4)]
    return out + ["THE end. " + " ".join(base)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")  # "kept" clashes on purpose


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def lowered(text: str | None) -> list[str]:
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in enumerate(texts()):
        w = lowered(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_repeated_passages_keep_the_first(docs, empty):
    rows = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(docs).collect()}
    first = {}
    for i, text in enumerate(texts()):
        words, spans = lowered(text), [m.span() for m in WORD.finditer(text or "")]
        cut = [False] * len(words)
        for k in range(len(words) - 49):
            doc, at = first.setdefault(tuple(words[k:k + 50]), (i, k))
            if doc != i or k >= at + 50:
                cut[k:k + 50] = [True] * 50
        inside = [any(s.start <= a and b <= s.end for s in rows[i].removed) for a, b in spans]
        assert inside == cut
        assert lowered(rows[i].text) == [w for w, c in zip(words, cut) if not c]
    assert rows[0].text is None and rows[0].removed == []
    assert repeated_passages.cut_repeated_passages(empty).count() == 0


def test_repeated_lines_and_paragraphs_keep_the_first(spark):
    line, other, own = "Sign up for our weekly letter", "one two\nthree four\n five six", "this line stands only here, once"
    rows = [(1, f"{own} 1\n{line}\n{own} 2"), (2, f"{line.upper()}  \r\n{own} 3\nRead more"), (3, f"Read more\n\n{other}\n\n{own} 4\n{line}\n{line}"),
            (4, f"{own} 5\n\n{other}"), (5, f"{own} 6 {line}"), (None, line)]
    found = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    cut = {i: [t[s.start:s.end] for s in found[i].removed] for i, t in rows}
    assert cut == {1: [], 2: [line.upper()], 3: [f"{line}\n{line}"], 4: [other], 5: [], None: []}
    assert found[2].text.split() == f"{own} 3 Read more".split() and found[1].text == rows[0][1]


def test_benchmark_leaks_allow_few_edits(spark):
    item = prose(5, 40)
    edited = item[:10] + ["changed"] + item[11:20] + item[21:30] + ["added"] + item[30:]
    broken = [w if k % 5 else "other" for k, w in enumerate(item)]
    around = " ".join(prose(6, 30))
    rows = [(0, f"{around} {' '.join(item)} {around}"), (1, f"{around}. {' '.join(edited).upper()}! {around}"),
            (2, f"{around} {' '.join(broken)}"), (3, around), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert {i: (r.item_id, r.edits) for i, r in found.items()} == {0: (9, 0), 1: (9, 3)}
    assert rows[0][1][found[0].start:found[0].end] == " ".join(item)
    assert {r.doc_id for r in benchmark_leaks.drop_leaking_documents(docs, items).collect()} == {2, 3, 4, 5}
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_best_match_equals_the_edit_table(seed):
    r = random.Random(seed)
    item, text = [r.randrange(4) for _ in range(r.randrange(1, 80))], [r.randrange(4) for _ in range(r.randrange(90))]
    row, ends = list(range(len(item) + 1)), []
    for word in text:
        new = [0]
        for i, w in enumerate(item):
            new.append(min(row[i] + (w != word), row[i + 1] + 1, new[i] + 1))
        row = new
        ends.append(row[-1])
    best = min(ends, default=99)
    expected = (best, ends.index(best) + 1) if best <= 20 else None
    assert benchmark_leaks.best_match(item, text, 20) == expected


def test_quality_counts_equal_brute_force(docs, empty):
    rows = {r.doc_id: r for r in quality.assess_quality(docs).collect()}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = Counter(windows)
        repeat = {k + j for k, w in enumerate(windows) if twice[w] > 1 for j in range(5)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeat))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeat) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert rows[9].kept
    assert quality.assess_quality(empty).count() == 0
    assert quality.drop_low_quality(docs).columns == docs.columns


def test_sentence_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    rows = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, path), path).collect()
    library = SentencePieceProcessor(model_file=path)
    assert [r.piece_ids for r in rows] == [library.encode(r.text or "") for r in rows]
    assert all(r.decoded == (r.text or "") for r in rows)


def test_piece_paths_equal_the_library():
    """Texts made up for the test: words ended by marks, digits, unknown letters and runs of one letter."""
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    letters, draw = "aeinrstbcd  \n.,²()[]{}\"'/=<#*_-%éñ漢🙂\t▁AZ019", random.Random(4)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(5000)] + ["a" * 5000, 'ab²."' * 999, "(" * 300]
    ids, model = SentencePieceProcessor(model_file=path).encode(texts), sentence_pieces.PieceTransducer(path)
    assert [np.frombuffer(model.encode(t), np.int32).tolist() for t in texts] == ids


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_token_files(docs.orderBy(F.desc("doc_id")), f"{scratch}/ids", path, 2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
    start, library = 0, Tokenizer.from_file(path)
    for row, text in zip(rows, texts(), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_word_ids_equal_the_library():
    """Texts made up for the test: letters that change with case or marks, punctuation and special strings."""
    words = token_files.WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    letters, draw = "aeinrstAEKHT  \n.,()\"'<>=#-éñüÜİß漢🙂\tΣς\u0331\u030c\u0307019|§", random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(5000)]
    texts += ["it's don't I'LL", "(<|endoftext|>) x<|endoftext|>y <|ENDOFTEXT|>", "a" * 5000, "a\xa0b\u3000c\x85d"]
    for text, ids in zip(texts, words.encode(pa.array(texts))):
        assert np.frombuffer(ids, words.kind).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_learned_once_for_all_cases():
    words = token_files.WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    words.encode(pa.array(["One one", None, "ONE oNe"]))
    assert {word for word in words if word} == {b"one"}


def test_packed_ranks_of_all_lengths():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 3], dtype=np.uint32)
    assert (token_files.unpack(*token_files.pack(ranks), len(ranks)) == ranks).all()


def test_chat_texts_give_every_turn_back(spark):
    # Turns made up to hold the template's own marks and escapes.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, None, None),
             (2, 1, "assistant", "<\\/s> <\\\\/s> $1 \n x</s"), (2, 2, "a\n</s>%0A", "a<"), (3, 5, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for row in chat.conversation_digests(chat.format_conversations(rows)).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learned = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_license_notices_by_line(spark):
    rows = [(0, "Some prose here.\nReleased under the MIT license\nmore"), (1, None), (2, "The license of the city of Mit."), (3, "")]
    found = {r.doc_id: [(n.line, n.license) for n in r.notices]
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: [(1, "MIT")], 1: [], 2: [], 3: []}


def test_license_notices_across_lines(spark):
    texts = {name: text for name, text, _ in licenses.full_texts()}
    header = next(t for n, t, _ in licenses.NOTICES if n == "GPL-3.0" and "WARRANTY" in t)
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(header, 60))
    around = " ".join(prose(7, 200))
    rows = [(name, f"{around}\n{text}\n{around}") for name, text in texts.items()]
    rows += [("header", f"{around}\n{wrapped}\n{around}"), ("inside", f"{around} it is released under the\nMIT License and {around}"),
             ("twice", f"All rights reserved. {around}\n{around} all rights\nreserved."), ("other", "It is licensed under the terms of the city.")]
    found = {r.doc_id: [(n.line, n.license) for n in r.notices]
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {name: {n for _, n in found[name]} for name in texts} == {name: {name} for name in texts}
    assert found["header"] == [(1, "GPL-3.0")] and found["inside"] == [(0, "MIT")] and found["other"] == []
    assert found["twice"] == [(0, "all-rights-reserved"), (1, "all-rights-reserved")]


def test_long_licenses_without_their_opening(spark):
    around, rows = " ".join(prose(7, 200)), []
    texts = {name: text.split() for name, text, _ in licenses.full_texts() if len(text.split()) > 1000}
    for name, words in texts.items():
        rows += [(f"{name} whole", f"{around}\n{' '.join(words)}\n{around}"), (f"{name} rest", f"{around}\n{' '.join(words[400:])}\n{around}")]
    found = {r.doc_id: [(n.line, n.license) for n in r.notices]
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {f"{name} {part}": [(1, name)] for name in texts for part in ("whole", "rest")}


def test_languages_use_text_and_address(spark):
    english, german = "the house is on the hill and that was it ", "das haus ist auf dem berg und der weg war weit "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), (german, None)], "text string, lang string")
    pages = [(i, "https://a.example.org/x", f"<html lang='en'><p>{english * 3}</p></html>") for i in range(20)]
    pages += [(50, "https://b.example.net/", f"<html lang=\"en\"><p>{german * 3}</p>"), (51, "https://a.example.org/", None), (52, None, "")]
    rows = {r.page_id: r for r in language_id.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), labelled).collect()}
    assert len(rows) == 23 and rows[0].lang == "en" and rows[50].lang == "de" and rows[51].lang == "en"


def test_pseudo_likelihood_prefers_order(spark):
    r = random.Random(3)
    sentences = ["the cat sat on a mat today", "my dog ran to that old park", "we like red wine with hot food"]
    rows = [(i, " ".join(r.choice(sentences) for _ in range(60)), None) for i in range(120)]
    mixed = [" ".join(r.sample(t.split(), len(t.split()))) for _, t, _ in rows[:5]]
    rows += [(1000 + i, t, None) for i, t in enumerate(mixed)] + [(2000, None, None), (2001, "", None)]
    scored = {x.doc_id: x for x in pseudo_likelihood.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(2)).collect()}
    assert len(scored) == len(rows) and scored[2000].mean_log_likelihood is None and scored[2001].log_likelihood == 0
    assert min(scored[i].mean_log_likelihood for i in range(5)) > max(scored[1000 + i].mean_log_likelihood for i in range(5))


def test_pseudo_likelihood_predicts_single_words(spark):
    # Made-up words: 34 frequent ones, and 48 equally rare pairs that always stand together.
    r = random.Random(5)
    texts = [" ".join(f"left{k} right{k} common{r.randrange(34)} common{r.randrange(34)} common{r.randrange(34)}"
                      for k in (r.randrange(48) for _ in range(400))) for _ in range(600)]
    right = [" ".join([f"left{i} right{i} common1 common2 common3"] * 5) for i in range(48)]
    wrong = [" ".join([f"left{i} right{(i + 1) % 48} common1 common2 common3"] * 5) for i in range(48)]
    rows = spark.createDataFrame(list(enumerate(right + wrong + texts)), "doc_id long, text string").repartition(2)
    scores = {x.doc_id: x.log_likelihood for x in pseudo_likelihood.score_documents(rows).where("doc_id < 96").collect()}
    assert all(scores[i] > scores[48 + i] + 5 for i in range(48))


def test_pseudo_likelihood_counts_words_beyond_the_list(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "LISTED_WORDS", 3)
    texts = ["a b c a b c a b c"] * 30 + [f"rare{i} rare{i % 7} seldom" for i in range(50)] + [None, "", "a b"]
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = {r.word: r.n for r in pseudo_likelihood.count_words(rows).collect()}
    expected = Counter(w for t in texts for w in (t or "").split())
    assert sorted(counts.values()) == sorted(expected.values())
    vocabulary, least = pseudo_likelihood.vocabulary_of(pseudo_likelihood.count_words(rows))
    assert len(vocabulary.words) == 3 and least == 90 and vocabulary.totals.sum() == sum(expected.values())
    scored = pseudo_likelihood.score_documents(rows).collect()
    assert sorted(r.doc_id for r in scored) == sorted(i // 2 for i in range(len(texts)))
    assert sorted(r.n_words for r in scored) == sorted(len((t or "").split()) for t in texts)
    assert all(r.log_likelihood < 0 if r.n_words else r.log_likelihood == 0 for r in scored)
