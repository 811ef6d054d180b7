"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything here works on the flat UTF-8 buffer of a
column, so a batch of texts costs a fixed number of numpy calls, not one Python
step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Upper-case ASCII letters to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_HASH_BYTES = 1 << 20


def batches_of(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into slices of about ``max_bytes`` of text (one text at least)."""
    texts = batch.column(column)
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    slot = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(sizes)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them (one more than texts); null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (with the total last)."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    word = ~WHITE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | fresh[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: a polynomial over random byte codes, scrambled."""
    out = np.empty(len(starts), dtype=np.uint64)
    lengths = ends - starts
    if not len(starts):
        return out
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    total = np.cumsum(lengths)
    cuts = [0, *(np.flatnonzero(np.diff(total // _HASH_BYTES)) + 1).tolist(), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            size = lengths[a:b]
            first = np.cumsum(size) - size
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            codes = _BYTE_CODES[data[place + np.repeat(starts[a:b], size)]] * powers[place]
            out[a:b] = np.add.reduceat(codes, first)
    return mix(out)


def run_hashes(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` (one at least) words from ``first`` on."""
    if not len(first):
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.full(int(size.max()), _BASE))
    begin = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begin, size)
    return mix(np.add.reduceat(hashes[place + np.repeat(first, size)] * powers[place], begin))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words inside one text, and the index of each window's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = hashes[:n] * _PLACES[0]
    for k in range(1, width):
        rolled = rolled + hashes[k:n + k] * _PLACES[k % 64]
    inside = np.ones(n, dtype=bool)
    for back in range(1, width):
        cut = bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(inside)
    return mix(rolled[at]), at
