"""Token ids of a corpus in compact files, and back.

Texts are encoded with a public tokenizer and laid out in ascending doc_id order as one long sequence of ids.
Ids are replaced by their rank of frequency over the whole corpus, so the most frequent 256 take one byte, the
next 65,280 two, and so on.  The lengths, two bits each, stand in control bytes apart from the data bytes; four
ids share a control byte.  Reading a block looks its control bytes up in a table and gathers all ids at once.

The files are Parquet tables: ``blocks`` with the documents of a block, its place in the sequence, its control
and data bytes, and ``ranks`` with the id of each rank.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stages import stored
from tessera.llm.words import batches_of, text_bytes

BLOCK_IDS = 1 << 20
#: Words a worker remembers at most, about 150 bytes each; beyond that it starts anew.
MAX_KNOWN_WORDS = 1_000_000

#: The first byte of marks that may join a small letter but not its capital.
MARKS = re.compile(b"[\xcc\xcd]")

#: The four lengths (less one) that each control byte stands for.
_LENGTHS = np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8) & 3


class Letters(dict):
    """What a tokenizer makes of each letter (by code point) before it merges them, for ``str.translate``."""

    def __init__(self, split):
        super().__init__()
        self.split = split

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(part for part, _ in self.split(chr(letter)))
        return self[letter]


class WordTokenizer(dict):
    """Token ids of texts with a tokenizer whose tokens never span white space.

    Maps each word to its ids.  A word is encoded when it is first looked up and then remembered, which gives the
    ids of the whole text several times faster.  If the tokenizer also ignores case and parts letters from
    punctuation, ``Word`` and ``word,`` share the work for ``word``, and words of letters go straight to the
    vocabulary's merges.
    """

    OUTER = b".,;:!?()[]{}\"#*$%&|<>=+/"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.code, self.kind = ("H", "<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("I", "<u4")
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)").search
        if self._ids("one two\nthree") != self._ids("one") + self._ids("two") + self._ids("three"):
            raise ValueError(f"tokens of {path} depend on the white space around words")
        self.merge = self.tokenizer.model.tokenize
        self.letters = Letters(self.tokenizer.pre_tokenizer.pre_tokenize_str) if self.tokenizer.pre_tokenizer else {}
        self.parted = self._ids("(One),") == self._ids("(") + self._ids("one") + self._ids("),") and all(
            self._merged(w) == self._ids(w) for w in ("a", "übermäßig", "Étonnante", "internationalisation"))

    def _ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, text: str) -> bytes | None:
        """The ids of a word of letters without the steps that only matter for other text."""
        lower = text.lower()
        if not lower.isalpha():
            return None
        if not lower.isascii():
            if "Σ" in text or not is_normalized("NFC", text):
                return None
            lower = lower.translate(self.letters)
        return array(self.code, [token.id for token in self.merge(lower)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = None
        if self.parted and not self.special(word):
            inner = word.strip(self.OUTER)
            text = inner.decode()
            core = inner.lower() if text.isalpha() else inner  # a mark may join the small letter before it only
            if core == word:
                ids = self._merged(text)
            elif inner and text[0].isalpha() and text[-1].lower()[-1].isalpha():  # İ ends in a mark
                if len(inner) == len(word):
                    ids = self[core]
                else:
                    before, after = word.split(inner, 1)
                    ids = (self[before] if before else b"") + self[core] + (self[after] if after else b"")
        if ids is None:
            ids = self._ids(word.decode())
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian integers of type ``kind``."""
        data, offsets = text_bytes(texts)
        data = data.tobytes()
        if self.parted and not MARKS.search(data):
            small = data.lower()
            data = data if self.special(small) else small
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        words = pc.ascii_split_whitespace(pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
        places = words.flatten().dictionary_encode()  # each word is looked up once
        distinct = places.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        data = data.to_pybytes() if data else b""
        cuts = np.frombuffer(ends, np.int64)[np.asarray(words.offsets)].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


_tokenizers: dict[str, WordTokenizer] = {}


def _encode(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
        tokenizer = _tokenizers[tokenizer_file]
        shard, place, end = TaskContext.get().partitionId(), 0, np.array([end_id], dtype=tokenizer.kind).tobytes()
        for batch in batches:
            for part in batches_of(batch, "text"):
                ids = [x + end for x in tokenizer.encode(part["text"])]
                sizes = np.array([len(x) // len(end) for x in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard, np.int32)), pa.array(place + np.cumsum(sizes) - sizes),
                     part["doc_id"], pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["shard", "place", "doc_id", "n_tokens", "ids"])
                place += int(sizes.sum())
    return encode


def _joined(ids: list[bytes], sizes: list[int]) -> np.ndarray:
    """The ids of several documents in a row."""
    return np.frombuffer(b"".join(ids), "<u2" if len(ids[0]) == 2 * sizes[0] else "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _tokenizers.clear()  # workers are reused, and encoding has ended
    total = np.zeros(0, np.int64)
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            counts = np.bincount(_joined(part["ids"].to_pylist(), part["n_tokens"].to_pylist()), minlength=len(total))
            counts[:len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a sequence of ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[:len(ranks)] = extra
    four = padded.reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    extra = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    data = np.frombuffer(data + b"\0\0\0", np.uint8)
    first = np.cumsum(extra + np.int64(1)) - extra - 1
    ranks = data[first].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(extra >= k)
        ranks[more] |= data[first[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _pack_blocks(shared):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizers.clear()
        ranks, shard_starts = shared.value

        def block(rows: list) -> pa.RecordBatch:
            control, data = pack(ranks[_joined([r[4] for r in rows], [r[3] for r in rows])])
            return pa.RecordBatch.from_arrays([
                pa.array([shard_starts[rows[0][0]] + rows[0][1]], pa.int64()), pa.array([[r[2] for r in rows]], pa.list_(pa.int64())),
                pa.array([[r[3] for r in rows]], pa.list_(pa.int64())), pa.array([control], pa.binary()), pa.array([data], pa.binary()),
            ], names=["start", "doc_ids", "sizes", "control", "data"])

        waiting, size = [], 0
        slices = (batch.slice(begin, 1000) for batch in batches for begin in range(0, len(batch), 1000))
        for batch in slices:
            for row in zip(*(batch[c].to_pylist() for c in ("shard", "place", "doc_id", "n_tokens", "ids"))):
                follows = waiting and waiting[-1][0] == row[0] and waiting[-1][1] + waiting[-1][3] == row[1]
                if waiting and (size >= BLOCK_IDS or not follows):
                    yield block(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += row[3]
        if waiting:
            yield block(waiting)
    return blocks


def _unpack_blocks(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            for start, docs, sizes, control, data in zip(*(batch[c].to_pylist() for c in ("start", "doc_ids", "sizes", "control", "data"))):
                sizes = np.array(sizes, dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = tokens[unpack(control, data, int(ends[-1]))].astype("<u4")
                cuts = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every ``text`` of ``docs`` (``doc_id``, ``text``) and write the ids below the new folder ``path``.

    ``end_id`` closes each document; a null or empty text has no other id.  Rows with equal doc_id follow each
    other, null ones come first.  Other columns are ignored.  ``tokenizer_file`` must be readable on every
    executor.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = stored(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _encode(tokenizer_file, end_id), "shard int, place long, doc_id long, n_tokens long, ids binary"), "token_ids")

    counts = ids.select("ids", "n_tokens").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.orderBy(F.desc("n"), "token").toPandas()  # one row per id of the vocabulary at most
    ranks = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, dtype=np.uint32)
    ranks[counts["token"].to_numpy()] = np.arange(len(counts))
    shards = ids.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # one row per task
    starts = dict(zip([s.shard for s in shards], np.cumsum([0, *[s.n for s in shards]]).tolist()))

    spark.createDataFrame(list(enumerate(counts["token"].tolist())), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    stored(ids.mapInArrow(_pack_blocks(spark.sparkContext.broadcast((ranks, starts))),
                          "start long, doc_ids array<long>, sizes array<long>, control binary, data binary"), "", f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back from ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian 32-bit integers)."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    tokens = spark.sparkContext.broadcast(ranks["token"].to_numpy(dtype=np.uint32))
    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        _unpack_blocks(tokens), "doc_id long, start long, n_tokens long, ids binary")
