"""Removal of lines, paragraphs and passages that repeat, within a text or across documents.

Two kinds of unit are compared, with ASCII letters lower-cased and white space ignored: whole lines and
paragraphs of at least 5 words (shorter ones are headings, or repeat by chance), and passages of 50 consecutive
words, which find a longer copy wherever it begins in a line.  Units are hashed and grouped over all documents;
the occurrence in the smallest doc_id stays, and the words of every later one are cut out.

Hashing every passage of every text would move many times the input.  A first pass therefore marks about one
position in sixteen by a rule that depends on the surrounding words only and picks at least one in any 50
words.  Only passages around marks that occur twice or more are hashed and grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.stages import stored
from tessera.llm.words import LOWER, batches_of, run_hashes, text_bytes, window_hashes, word_hashes, word_spans

PASSAGE_WORDS = 50
MARK_WORDS = 20
LINE_WORDS = 5

#: What tells texts apart: rows that share a doc_id have the hashes of their texts as versions, all others 0.
KEY = ["doc_id", "version"]

_REACH = PASSAGE_WORDS - MARK_WORDS + 1
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, in a logarithmic number of steps."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:len(out) - step], out[step:])
        done += step
    return out


def _words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return data, offsets, starts, ends, bounds, word_hashes(LOWER[data], starts, ends)


def _lines(data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of every line, and of every paragraph with more than one line."""
    breaks = np.diff(np.searchsorted(np.flatnonzero(data == 10), starts), prepend=0)
    breaks[bounds[bounds < len(starts)]] = 2
    lines, paragraphs = np.flatnonzero(breaks > 0), np.flatnonzero(breaks > 1)
    sizes, whole = np.diff(lines, append=len(starts)), np.diff(paragraphs, append=len(starts))
    several = sizes[np.searchsorted(lines, paragraphs)] < whole
    return np.concatenate([lines, paragraphs[several]]), np.concatenate([sizes, whole[several]])


def _keys(part: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [part[name].take(pa.array(rows)) for name in KEY]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_of(batch, "text"):
            data, _, starts, _, bounds, hashes = _words(part["text"])
            found, at = window_hashes(hashes, bounds, MARK_WORDS)
            order = np.full(len(hashes) + 2 * _REACH, 2**64 - 1, dtype=np.uint64)
            order[at + _REACH] = found
            lowest = _sliding(order, _REACH, np.minimum)
            chosen = found == _sliding(lowest, _REACH, np.maximum)[at + 1]
            first, size = _lines(data, starts, bounds)
            first, size = first[size >= LINE_WORDS], size[size >= LINE_WORDS]
            found = np.concatenate([found[chosen], run_hashes(hashes, first, size)])
            words = np.concatenate([np.zeros(int(chosen.sum()), np.int64), size])
            at = np.concatenate([at[chosen], first])
            doc = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, doc), pa.array(found.view(np.int64)), pa.array((at - bounds[doc]).astype(np.int32)),
                 pa.array(words.astype(np.int32))], names=[*KEY, "mark", "place", "words"])


def _listed(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The values of all lists in one array, and for each the index of its list."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def _covered(doc: np.ndarray, first: np.ndarray, last: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag the words from ``first`` to before ``last`` of each text ``doc``, kept inside it."""
    steps = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(steps, bounds[doc] + np.maximum(first, 0), 1)
    np.add.at(steps, bounds[doc] + np.minimum(last, np.diff(bounds)[doc]), -1)
    return np.cumsum(steps)[:-1] > 0


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_of(batch, "text"):
            *_, bounds, hashes = _words(part["text"])
            found, at = window_hashes(hashes, bounds, PASSAGE_WORDS)
            doc, places = _listed(part["places"])
            places = places.to_numpy(zero_copy_only=False).astype(np.int64)
            near = _covered(doc, places - _REACH + 1, places + 1, bounds)[at]
            found, at = found[near], at[near]
            doc = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, doc), pa.array(found.view(np.int64)), pa.array((at - bounds[doc]).astype(np.int32))],
                names=[*KEY, "digest", "place"])


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """Cut byte spans out of a text, with one of two spaces that would meet; also the spans as characters."""
    kept, at, removed = [], 0, []
    for start, end in spans:
        removed.append({"start": len(text[:start].decode()), "end": len(text[:end].decode())})
        if text[end:end + 1] == b" " and (start == 0 or text[start - 1:start].isspace()):
            end += 1
        elif start > at and text[start - 1:start] == b" " and (end == len(text) or text[end:end + 1].isspace()):
            start -= 1
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]).decode(), removed


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in batches_of(whole, "text"):
            rows = pc.fill_null(pc.greater(pc.list_value_length(batch["removed"]), 0), False)
            touched = batch.filter(rows)
            texts, removed = [], []
            if len(touched):
                data, offsets, starts, ends, bounds, _ = _words(touched["text"])
                doc, places = _listed(touched["removed"])
                first, words = (pc.struct_field(places, k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                gone = _covered(doc, first, first + words, bounds)
                for i in range(len(touched)):
                    first, last = bounds[i], bounds[i + 1]
                    edge = np.diff(gone[first:last].astype(np.int8), prepend=0, append=0)
                    spans = zip(starts[first + np.flatnonzero(edge == 1)] - offsets[i],
                                ends[first + np.flatnonzero(edge == -1) - 1] - offsets[i])
                    text, spans = _without(data[offsets[i]:offsets[i + 1]].tobytes(), [(int(a), int(b)) for a, b in spans])
                    texts.append(text)
                    removed.append(spans)
            new = pc.replace_with_mask(batch["text"], rows, pa.array(texts, pa.string()))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            at = np.cumsum(np.asarray(rows)) - 1
            spans = pa.array([*removed, []], kind).take(pa.array(np.where(np.asarray(rows), at, len(removed))))
            columns = [new if n == "text" else spans if n == "removed" else batch[n] for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut lines, paragraphs and longer passages out of ``docs`` (``doc_id``, ``text``, ...) where they occurred before.

    Returns ``docs`` with the shortened ``text`` and a column ``removed``, the spans (start, end) that were
    cut, as characters of the original text; it replaces a column of that name.  "Before" means in a smaller
    doc_id or earlier in the same text, for passages at least 50 words.  Rows without repeats, also null and
    empty texts, come back as they are, with no spans.  Rows with a null doc_id are left alone.  Different texts
    that share a doc_id are compared like other texts, in a fixed order; rows equal in both count as one text.
    """
    docs = docs.drop("removed").withColumn("text", F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    shared = stored(texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1"), "shared_ids")
    texts = texts.join(shared, "doc_id", "left").select(
        "doc_id", F.when(F.col("n") > 1, F.xxhash64("text")).otherwise(F.lit(0)).alias("version"), "text")
    found = stored(texts.mapInArrow(_marks, "doc_id long, version long, mark long, place int, words int"), "marks")
    marks, lines = found.where("words = 0").drop("words"), found.where("words > 0").withColumnRenamed("mark", "digest")
    # Counts are written before they are joined, so that Spark can split the rows of a very common mark.
    common = stored(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), "common_marks")
    places = marks.join(common, "mark").groupBy(*KEY).agg(F.collect_set("place").alias("places"))
    passages = stored(texts.join(places, KEY).mapInArrow(
        _passages, "doc_id long, version long, digest long, place int"), "passages").withColumn("words", F.lit(PASSAGE_WORDS))

    def later(units: DataFrame, name: str, apart: int) -> DataFrame:
        first = stored(units.groupBy("digest").agg(
            F.min(F.struct(*KEY, "place")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), name)
        return units.join(first, "digest").where(
            (F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version"))
            | (F.col("place") >= F.col("first.place") + apart)).select(*KEY, "place", "words")

    again = later(passages, "first_passages", PASSAGE_WORDS).union(later(lines, "first_lines", 1))
    cuts = stored(again.groupBy(*KEY).agg(F.collect_set(F.struct("place", "words")).alias("removed")), "cuts")
    mine = (F.col("docs.doc_id") == F.col("cuts.doc_id")) & F.col("cuts.version").isin(F.lit(0), F.xxhash64("docs.text"))
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", SPANS)])
    return docs.alias("docs").join(cuts.alias("cuts"), mine, "left").select("docs.*", "removed").mapInArrow(_cut, schema)
