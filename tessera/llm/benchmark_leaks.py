"""Documents that contain test items of a benchmark, with small edits allowed.

Texts are compared as words: runs of characters other than white space and ASCII punctuation, with ASCII
letters lower-cased.  A document holds an item if some passage of it can be turned into the item by changing,
adding or dropping at most one word in ten.  With a budget of k such edits, at least one of k + 1 pieces of the
item stays unchanged, so every piece is looked up exactly, and the surroundings of each hit are verified with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import stored
from tessera.llm.words import LOWER, WHITE, batches_of, text_bytes, window_hashes, word_hashes, word_spans

ERROR_PERCENT = 10
#: Items with fewer words occur by chance; a document isn't left out for them.
MIN_ITEM_WORDS = 8
BLOCK_WORDS = 2_000_000

_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32
_FILTER_BITS = 20


def _plain_words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    starts, ends, bounds = word_spans(data, offsets)
    return offsets, starts, ends, bounds, word_hashes(data, starts, ends)


def best_match(item: list[int], text: list[int], budget: int) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and any run of words in ``text``, and the end of that run (the first of
    the best); None above ``budget``."""
    at: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        at[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, errors, best = full, 0, len(item), None
    for end, word in enumerate(text, 1):
        equal = at.get(word, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        errors += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if errors <= budget and (best is None or errors < best[0]):
            best = errors, end
    return best


class PieceTable:
    """Pieces of one length by their hashes."""

    def __init__(self):
        self.by_hash: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, digest: int, item: int, offset: int) -> None:
        self.by_hash[digest].append((item, offset))

    def close(self) -> None:
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known = np.array(sorted(self.by_hash), dtype=np.uint64)
        self.seen[self.known & np.uint64(len(self.seen) - 1)] = True

    def hits(self, found: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Places whose hash is known, with the items and offsets behind it."""
        maybe = self.seen[found & np.uint64(len(self.seen) - 1)]
        found, at = found[maybe], at[maybe]
        hit = np.isin(found, self.known)
        for digest, place in zip(found[hit].tolist(), at[hit].tolist()):
            yield place, self.by_hash[digest]


class ItemIndex:
    """A block of test items with the hashes of their pieces; small enough to travel with every task."""

    def __init__(self, item_ids: list, texts: list[str | None], min_words: int = 1):
        *_, bounds, hashes = _plain_words(pa.array(texts, pa.string()))
        self.items, pieces = [], []
        for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
            n = int(last - first)
            if n >= min_words:
                budget = n * ERROR_PERCENT // 100
                pieces += [(len(self.items), k * (n // (budget + 1))) for k in range(budget + 1)]
                self.items.append((item_ids[i], hashes[first:last].tolist(), budget))
        # Long items are looked up by the shortest piece of any; short ones, which have no edits, by their own length.
        sizes = [len(words) // (budget + 1) for _, words, budget in self.items]
        common = min((size for size, (_, words, _) in zip(sizes, self.items) if len(words) >= MIN_ITEM_WORDS), default=0)
        self.tables: dict[int, PieceTable] = defaultdict(PieceTable)
        for item, offset in pieces:
            words = self.items[item][1]
            width = common if len(words) >= MIN_ITEM_WORDS else len(words)
            begin = np.array(words[offset:offset + width], dtype=np.uint64)
            self.tables[width].add(int(window_hashes(begin, np.array([0, width]), width)[0][0]), item, offset)
        for table in self.tables.values():
            table.close()

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, edits, and the first and last byte (exclusive) of the best match of each item in a text."""
        if not self.items:
            return
        offsets, starts, ends, bounds, hashes = _plain_words(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried = set()
        for place, known in (hit for width, table in self.tables.items() for hit in table.hits(*window_hashes(hashes, bounds, width))):
            row = int(np.searchsorted(bounds, place, side="right")) - 1
            for item, offset in known:
                _, words, budget = self.items[item]
                if (row, item, place - offset) in tried or best.get((row, item), (1,))[0] == 0:
                    continue
                tried.add((row, item, place - offset))
                begin = max(bounds[row], place - offset - budget)
                text = hashes[begin:min(bounds[row + 1], place - offset + len(words) + budget)].tolist()
                match = best_match(words, text, budget)
                if match and (match[0], begin) < best.get((row, item), (budget + 1,)):
                    back = best_match(words[::-1], text[:match[1]][::-1], match[0])
                    best[row, item] = match[0], begin + match[1] - back[1], begin + match[1]
        for (row, item), (errors, first, last) in best.items():
            yield row, item, errors, int(starts[first] - offsets[row]), int(ends[last - 1] - offsets[row])


def _blocks(benchmark: DataFrame, min_words: int = 1) -> Iterator[ItemIndex]:
    """The items of ``min_words`` or more in blocks of about ``BLOCK_WORDS`` words, so that what a task holds is bounded."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "") // 5 + 1
        if size >= BLOCK_WORDS:
            yield ItemIndex(ids, texts, min_words)
            ids, texts, size = [], [], 0
    yield ItemIndex(ids, texts, min_words)


def _finder(index) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of(batch, "text"):
                rows = []
                for row, item, errors, start, end in index.value.matches(part["text"]):
                    text = part["text"][row].as_py().encode()
                    begin = len(text[:start].decode())
                    rows.append((part["doc_id"][row].as_py(), index.value.items[item][0], errors, begin,
                                 begin + len(text[start:end].decode())))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "start", "end"])
    return find


def _cleaner(index) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of(batch, "text"):
                keep = np.ones(len(part), dtype=bool)
                keep[[row for row, *_ in index.value.matches(part["text"])]] = False
                yield part.filter(pa.array(keep))
    return clean


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every item of ``benchmark`` (``item_id``, ``text``) found in a text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``edits`` (words changed, added or dropped) and the best match's place in
    the text as characters, ``start`` to ``end`` (exclusive).  Items under ten words must occur unchanged.  Null and empty texts match nothing, on either
    side; repeated items and repeated rows are reported each time.
    """
    spark, found = docs.sparkSession, None
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for block in _blocks(benchmark):
        part = docs.mapInArrow(_finder(spark.sparkContext.broadcast(block)),
                               "doc_id long, item_id long, edits long, start long, end long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds an item of ``benchmark`` of at least ``min_words`` words."""
    for i, block in enumerate(_blocks(benchmark, min_words)):
        # Each block has its own pass, so that a task never holds two.
        docs = stored(docs, "clean_so_far") if i else docs
        docs = docs.mapInArrow(_cleaner(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
