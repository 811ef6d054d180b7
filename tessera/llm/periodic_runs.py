"""Stretches of a text that repeat the same words over and over, found exactly and collapsed to one turn.

A run is a stretch of words with a period: words ``period`` apart are equal, no smaller period fits, and neither
neighbour could join.  Runs are found one text at a time with a suffix automaton.  Its suffix links form a tree in
which the path from a prefix to the root holds all suffixes of that prefix.  Word by word, the path of the new
prefix is coloured with its end.  The colours found on the way show where each suffix ended last time.  If a suffix
of length L ended ``period`` words earlier and L is at least the period, the text repeats itself there.

Colouring is the access operation of a link-cut tree: it meets a number of colours that grows with the logarithm of
the text, on average.  The tree no longer changes when it is coloured, so its paths are laid out once, by subtree
size, and each keeps its colours as a stack.

Most text has no runs.  Three words in a row that lie inside a run occur again a period on, so triples that are too
rare in their stretch of text part it, and only stretches in which every triple recurs reach the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import batches_of, mix, text_bytes, window_hashes, word_hashes, word_spans

MIN_LENGTH = 6
MIN_REPEATS = 4

_TRIPLE = 3
_RUN = ("start", "length", "period")
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _RUN]))


def _suffix_tree(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's longest length and suffix link of every state, and the state of every prefix."""
    length, link, step = [0], [-1], [{}]
    prefixes, last = [], 0
    for end, word in enumerate(words, 1):
        new = len(length)
        length.append(end)
        link.append(0)
        step.append({})
        prefixes.append(new)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            old = step[at][word]
            if length[old] > length[at] + 1:  # the shorter strings of this state get one of their own
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                step.append(step[old].copy())
                link[old] = part
                while at >= 0 and step[at].get(word) == old:
                    step[at][word] = part
                    at = link[at]
                old = part
            link[new] = old
        last = new
    return length, link, prefixes


def _path_heads(length: list[int], link: list[int]) -> list[int]:
    """Lay the tree out in paths that go on into the largest subtree; the state nearest the root of each one's path."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, largest = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not largest[above] or size[state] > size[largest[above]]:
            largest[above] = state
    head = list(range(len(length)))
    for state in order[1:]:
        if link[state] and largest[link[state]] == state:
            head[state] = head[link[state]]
    return head


def word_runs(words: Sequence[int], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Every run (start, length, period) of at least ``min_length`` words and ``min_repeats`` periods, in order."""
    length, link, prefixes = _suffix_tree(words)
    head = _path_heads(length, link)
    colours: list[list[tuple[int, int]]] = [[] for _ in length]
    runs, n = [], len(words)
    for end, state in enumerate(prefixes):
        seen = -1
        while state:
            longest, path = length[state], colours[head[state]]
            newest = path[-1][1] if path else seen
            while path:
                reach, before = path[-1]
                period, common = end - before, min(reach, longest)
                if (before > seen and common >= (min_repeats - 1) * period and common + period >= min_length
                        and (end + 1 == n or words[end + 1] != words[end + 1 - period])):
                    runs.append((end + 1 - common - period, common + period, period))
                if reach > longest:
                    break
                path.pop()
                if reach == longest:
                    break
            path.append((longest, end))
            seen, state = newest, link[head[state]]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def recurring_stretches(hashes: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int]]:
    """First and last word (exclusive) of the stretches that can hold runs; every run lies inside one of them."""
    found, at = window_hashes(hashes, bounds, _TRIPLE)
    stretch = np.searchsorted(bounds, at, side="right")
    while len(at):
        _, same, n = np.unique(mix(found + stretch.astype(np.uint64)), return_inverse=True, return_counts=True)
        enough = n[same] >= min_repeats - 1
        found, at, stretch = found[enough], at[enough], stretch[enough]
        parts = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
        enough = np.bincount(parts)[parts] >= min_length - _TRIPLE + 1 if len(at) else np.zeros(0, bool)
        if len(enough) == len(same) and enough.all() and np.array_equal(np.diff(parts) > 0, np.diff(stretch) > 0):
            break
        found, at, stretch = found[enough], at[enough], parts[enough]
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    last = np.append(first[1:], len(at)) - 1
    return list(zip(at[first].tolist(), (at[last] + _TRIPLE).tolist())) if len(at) else []


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that only repeat a run's first period."""
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = compress(words, (np.cumsum(steps) == 0).tolist())
    return b" ".join(words)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the runs of every whole ``text`` of ``docs`` and collapse them.

    Returns the columns of ``docs`` and ``runs``, an array of (``start``, ``length``, ``period``) in words, ordered
    by start and period, and ``collapsed``, the words of the text joined by single spaces, each run cut to its first
    period.  Columns of these names are replaced.  Words are what white space parts, and letter case counts.  A run
    has at least ``min_length`` words and ``min_repeats`` periods (two at least, and fewer than ``min_length``).
    Null, empty and blank texts have no runs and an empty collapsed text.  Rows are looked at one by one, so
    repeated rows are no special case.
    """
    if not 2 <= min_repeats < min_length:
        raise ValueError("min_repeats must be 2 or more, and less than min_length")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, "text"):
                data, offsets = text_bytes(batch["text"])
                starts, ends, bounds = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
                for first, last in recurring_stretches(hashes, bounds, min_length, min_repeats):
                    row = int(np.searchsorted(bounds, first, side="right")) - 1
                    shift = first - int(bounds[row])
                    runs[row] += [(shift + start, *rest) for start, *rest in word_runs(hashes[first:last].tolist(), min_length, min_repeats)]
                data, cuts = data.tobytes(), offsets.tolist()
                texts = [_collapsed(data[a:b].split(), found) for a, b, found in zip(cuts, cuts[1:], runs)]
                found = [[dict(zip(_RUN, run)) for run in row] for row in runs]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in _RUN]))),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "runs", "collapsed"])

    docs = docs.drop("runs", "collapsed").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(runs_of, T.StructType([
        *docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`find_runs` found per ``doc_id``, in a row of fixed size.

    Returns ``n_runs``, the longest run (``start``, ``length``, ``period``, ``exponent_milli``, the number of periods
    times 1000; the earliest of equal ones, null without runs), and checksums of all runs and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[name].cast("string") for name in _RUN]), F.lit("\n"))), "")
    rows = found.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), listed.alias("listed"))
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
