"""Near-duplicate documents by min-max hashing of word shingles.

A document is its set of distinct five-word shingles (ASCII letters lower-cased).  Two documents are linked
when their sets have a Jaccard similarity of at least 0.75, and linked documents form groups.

Every random order of the shingles gives two values per document, its smallest and its largest, so 64 orders
make a signature of 128 values.  Both values are equal in two documents about as often as the sets are
similar.  Signatures are cut into 32 bands of four values; documents that agree in a band are candidates,
which a pair of similarity 0.75 misses with a chance of 5 in a million.  Candidates are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import stored
from tessera.llm.words import LOWER, batches_of, mix, text_bytes, window_hashes, word_hashes, word_spans
from tessera.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
ORDERS = 64
BANDS = 32

_DOCS_AT_ONCE = 4096
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text in order, and where each text's shingles begin.

    A text with fewer words than a shingle has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    begin, end, bounds = word_spans(data, offsets)
    hashes = word_hashes(data, begin, end)
    words = np.diff(bounds)
    counts = np.where(words >= SHINGLE_WORDS, words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(first[-1]), dtype=np.uint64)
    windows, _ = window_hashes(hashes, bounds, SHINGLE_WORDS)
    out[np.repeat(words >= SHINGLE_WORDS, counts)] = windows
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words == n)
        whole = np.full(len(short), n, dtype=np.uint64)
        for k in range(n):
            whole = mix(whole * np.uint64(31) + hashes[bounds[short] + k])
        out[first[short]] = whole
    return out >> np.uint64(12), first


def _distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles sorted, without repeats."""
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keyed = np.sort(values | owner << np.uint64(52))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    counts = np.bincount((keyed >> np.uint64(52)).astype(np.int64), minlength=len(first) - 1)
    return keyed & np.uint64(2**52 - 1), np.concatenate([[0], np.cumsum(counts)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small_batches(batches):
        values, first = _distinct(*shingles(batch["text"]))
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        digests = np.zeros((2, len(sizes)), dtype=np.uint64)
        keys = np.zeros((len(full), BANDS), dtype=np.uint64)
        if len(full):
            at = first[full]
            spread = mix(values)
            digests[0, full] = np.add.reduceat(spread, at)
            digests[1, full] = np.add.reduceat(mix(spread ^ np.uint64(0x5851F42D4C957F2D)), at)
            for k in range(ORDERS):
                order = spread * _FACTORS[k] + _SHIFTS[k]
                band = k * BANDS // ORDERS
                for ends in (np.minimum, np.maximum):
                    keys[:, band] = mix(keys[:, band] + ends.reduceat(order, at) + np.uint64(band + 1))
        list_at = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(sizes), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(list_at), pa.array(keys.reshape(-1).view(np.int64))),
        ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"])


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_of(batch, "text"):
            for begin in range(0, len(part), _DOCS_AT_ONCE):
                yield part.slice(begin, _DOCS_AT_ONCE)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small_batches(batches):
        values, first = _distinct(*shingles(batch["text"]))
        packed = pa.Array.from_buffers(pa.large_binary(), len(batch), [
            None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(values)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], packed.cast(pa.binary())], names=["doc_id", "shingles"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = np.zeros(len(batch), dtype=np.int64)
        for i, (left, right) in enumerate(zip(batch["left_set"], batch["right_set"])):
            both = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right)])
            both.sort()
            shared[i] = np.count_nonzero(both[1:] == both[:-1])
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["union_max"], pa.array(shared)],
                                         names=["a", "b", "total", "shared"])


def _close_in_size(a: str, b: str):
    """Sets of more different sizes can't be similar enough."""
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact similarity of each pair: ``a``, ``b``, ``shared`` and ``total`` (the size of the union)."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
    sized = pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("union_max"))
    return sized.join(left, "a").join(right, "b").select("a", "b", "union_max", "left_set", "right_set").mapInArrow(
        _overlaps, "a long, b long, total long, shared long").withColumn("total", F.col("total") - F.col("shared"))


def _rows_of_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.divide(pc.binary_length(batch["shingles"]), 8).to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(batch["shingles"].to_pylist()), dtype=np.int64)
        at = np.repeat(np.arange(len(batch)), sizes)
        for begin in range(0, len(at), 1 << 18):
            part = slice(begin, begin + (1 << 18))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at[part])), pa.array(sizes[at[part]], pa.int64()), pa.array(values[part])],
                names=["doc_id", "size", "shingle"])


def _links_between_groups(members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All links among ``members`` that join different ``groups``: columns ``a`` and ``b``.

    Sets of sizes s and t are similar if they share at least ``need = 0.75 * (s + t) / 1.75`` shingles, so
    at least one of the ``s - need + 1`` rarest of the first is among the ``t - need + 1`` rarest of the
    second; only such pairs are compared.  For each shingle the largest group stays on one side, so it is
    never paired with itself.
    """
    rows = stored(members.mapInArrow(_rows_of_sets, "doc_id long, size long, shingle long"), "shingle_rows")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    rare = rows.join(counts, "shingle").groupBy("doc_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    take = F.col("size") - F.ceil(F.col("size") * SIMILAR_PERCENT / 100) + 1
    rare = stored(rare.select("doc_id", "size", F.posexplode(F.slice("rarest", F.lit(1), take.cast("int"))).alias("place", "x"))
                  .where("x.n > 1").select("doc_id", "size", "place", "x.shingle")
                  .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")), "rare_shingles")
    largest = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    shared = rare.join(largest, "shingle")
    x, y = shared.where("component != largest").alias("x"), shared.alias("y")
    need = F.ceil(SIMILAR_PERCENT * (F.col("x.size") + F.col("y.size")) / (100 + SIMILAR_PERCENT))
    pairs = x.join(y, "shingle").where(
        (F.col("x.component") != F.col("y.component")) & _close_in_size("x.size", "y.size")
        & (F.col("x.place") <= F.col("x.size") - need) & (F.col("y.place") <= F.col("y.size") - need)).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"),
        (F.col("x.size") + F.col("y.size")).alias("size_a"), F.lit(0).alias("size_b")).distinct()
    return _similarities(stored(pairs, "open_pairs"), sets).where(
        100 * F.col("shared") >= SIMILAR_PERCENT * F.col("total")).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the near-duplicates among ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns for every row ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest
    doc_id that links lead to, the document itself included) and ``kept`` (true for that smallest one).
    Documents without words are linked with nothing.  Rows that share a doc_id count as one document; a row
    with a null doc_id is kept and has a null component.

    Documents with equal sets are one class from the start, whatever their number.  In a band, every class is
    compared with the smallest one there, so groups of near copies cost about one comparison per member.
    Where these results leave open whether two others are similar, links between the groups found so far are
    sought by the rarest shingles of their members, which finds all there are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = stored(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"), "signatures")
    same = ["digest_a", "digest_b", "n_shingles"]
    named = marks.where("doc_id is not null and n_shingles > 0")
    classes = stored(named.groupBy(*same).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select(
        *same, F.col("first.doc_id").alias("rep"), F.col("first.keys").alias("keys")), "classes")

    places = classes.select(F.explode("keys").alias("key"), "rep", F.col("n_shingles").alias("size"))
    pivots = places.groupBy("key").agg(F.min(F.struct("rep", "size")).alias("pivot"), F.count("*").alias("members")) \
        .where("members > 1").select("key", F.col("pivot.rep").alias("pivot"), F.col("pivot.size").alias("pivot_size"))
    buckets = stored(places.join(pivots, "key").where("rep != pivot"), "buckets")
    first_pairs = buckets.where(_close_in_size("size", "pivot_size")).select(
        F.col("pivot").alias("a"), F.col("rep").alias("b"), F.col("pivot_size").alias("size_a"),
        F.col("size").alias("size_b")).distinct()

    wanted = buckets.select(F.explode(F.array("rep", "pivot")).alias("doc_id")).distinct()
    sets = stored(docs.join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _sets, "doc_id long, shingles binary"), "shingle_sets")
    tested = stored(_similarities(first_pairs, sets), "tested_pairs")

    links = tested.where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("total")).select("a", "b")
    groups = stored(connected_components(links), "first_groups")

    # Pairs of two other members of a band are still open.  With distances 1 - J, a member at over 0.5 from
    # the pivot can't be similar to one at 0.25 or less, which leaves few bands in question.
    known = buckets.join(tested.select(F.col("a").alias("pivot"), F.col("b").alias("rep"), "shared", "total"),
                         ["pivot", "rep"], "left")
    linked = F.coalesce(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("total"), F.lit(False))
    at_most = F.coalesce(F.col("shared") / F.col("total"),
                         F.least("size", "pivot_size") / F.greatest("size", "pivot_size"))
    in_question = known.groupBy("key").agg(
        F.count_if(~linked).alias("apart"), F.count("*").alias("members"),
        F.max(F.when(~linked, at_most)).alias("nearest"),
    ).where((F.col("apart") > 1) | (F.col("members") > 1) & (F.col("nearest") >= 2 * SIMILAR_PERCENT / 100 - 1))
    members = buckets.join(in_question, "key", "left_semi").select(F.col("rep").alias("doc_id")).distinct()
    more = _links_between_groups(sets.join(members, "doc_id", "left_semi"), sets, groups)
    edges = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    groups = connected_components(edges)
    labels = classes.select(*same, "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("class_component"))
    component = F.coalesce("class_component", "doc_id")
    return marks.select("doc_id", *same).join(labels, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    extra = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
