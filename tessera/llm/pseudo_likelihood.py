"""Masked pseudo-likelihood of documents by a small network trained on the corpus itself.

Every word is hidden in turn and predicted from the two words on either side.  A document's score is the sum of
the log-probabilities of its words; divided by their number it tells running text from lists and noise.

The network looks the four neighbours up in an embedding table, passes them through a hidden layer, predicts the class
of the hidden word and then its place among the 128 of that class.  The most frequent words have a place each.  Rarer
ones share theirs, and there a word's chance is its share of the place's count.  Words are counted exactly, in a table
that grows with the corpus; tasks hold the frequent part of it, and the words beyond are joined to it.  Training reads
every document once, in three rounds of disjoint documents: in each, every task improves a copy of the network on its
own documents, and the copies are averaged, weighted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import stored
from tessera.llm.words import LOWER, batches_of, text_bytes, word_hashes, word_spans

#: Most words that every task holds with their counts.
LISTED_WORDS = 1 << 16
CLASSES, PLACES = 24, 128
#: Classes in which every word has its own place; the last class is for words that are not listed.
OWN_CLASSES = 16
OFFSETS = (-2, -1, 1, 2)
EMBEDDING, HIDDEN = 8, 16
ROUNDS = 3
STEP_WORDS = 2048
LEARNING_RATE = 0.004

_PAD = CLASSES * PLACES
_SHAPES = {"embedding": (_PAD + 1, EMBEDDING), "mix": (len(OFFSETS) * EMBEDDING, HIDDEN), "mix_bias": (HIDDEN,),
           "out": (HIDDEN, CLASSES), "out_bias": (CLASSES,), "words": (CLASSES, HIDDEN, PLACES), "words_bias": (CLASSES, PLACES)}


class Vocabulary:
    """Place of every word (128 to a class), and the log of the word's share of the place's count.

    ``words`` are the hashes of the listed words, ascending, with their ``counts``; ``others`` has for each place of the
    last class the count of the words that are not listed.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, others: np.ndarray):
        order, own, last = np.argsort(-counts, kind="stable"), OWN_CLASSES * PLACES, (CLASSES - 1) * PLACES
        self.words, self.places = words, np.empty(len(words), dtype=np.int64)
        self.places[order[:own]] = np.arange(len(order[:own]))
        if len(order) > own:
            mass = np.cumsum(counts[order[own:]], dtype=np.float64)
            classes = OWN_CLASSES + ((CLASSES - 1 - OWN_CLASSES) * (mass - 0.5) / mass[-1]).astype(np.int64)
            self.places[order[own:]] = classes * PLACES + np.arange(len(classes)) % PLACES
        self.totals = np.bincount(self.places, weights=counts, minlength=_PAD).astype(np.float64)
        self.totals[last:] = others
        self.log_share = np.log(counts / self.totals[self.places])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, log share and whether it is listed, for each word; the share of others lacks the word's own count."""
        places = (CLASSES - 1) * PLACES + (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        if not len(self.words):
            return places, -np.log(self.totals[places]), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        listed = self.words[at] == hashes
        places = np.where(listed, self.places[at], places)
        shares = self.log_share[at]
        shares[~listed] = -np.log(self.totals[places[~listed]])
        return places, shares, listed


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return word_hashes(LOWER[data], starts, ends), bounds


def _contexts(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The neighbours of every word, from inside its own text."""
    out = np.full((len(places), len(OFFSETS)), _PAD, dtype=np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k, offset in enumerate(OFFSETS):
        at = np.arange(max(0, -offset), len(places) - max(0, offset))
        at = at[doc[at] == doc[at + offset]]
        out[at, k] = places[at + offset]
    return out


def new_network(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """A network that knows how frequent classes and places are, and nothing of neighbours yet."""
    random = np.random.default_rng(1)
    net = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}
    totals = vocabulary.totals.reshape(CLASSES, PLACES)
    counts = totals.sum(axis=1)
    net["mix_bias"] = np.zeros(HIDDEN, dtype=np.float32)
    net["out_bias"] = np.log(np.maximum(counts, 1e-9) / max(counts.sum(), 1)).astype(np.float32)
    net["words_bias"] = np.log(np.maximum(totals, 1e-9) / np.maximum(counts, 1)[:, None]).astype(np.float32)
    return net


def _forward(net: dict[str, np.ndarray], contexts: np.ndarray):
    """Inputs by word, then everything by unit: one column per word makes sums over units fast."""
    seen = net["embedding"][contexts].reshape(len(contexts), -1)
    hidden = np.tanh(net["mix"].T @ seen.T + net["mix_bias"][:, None])
    scores = net["out"].T @ hidden + net["out_bias"][:, None]
    scores -= scores.max(axis=0)
    chances = np.exp(scores)
    return seen, hidden, scores, chances, chances.sum(axis=0)


def _by_class(net: dict[str, np.ndarray], hidden: np.ndarray, places: np.ndarray):
    """For each class among the ascending ``places``: where its words are, their units and places, and scores and chances."""
    cuts = np.searchsorted(places, np.arange(CLASSES + 1) * PLACES)
    for k in np.flatnonzero(np.diff(cuts)):
        at = slice(cuts[k], cuts[k + 1])
        units = hidden[:, at]
        scores = net["words"][k].T @ units + net["words_bias"][k][:, None]
        scores -= scores.max(axis=0)
        chances = np.exp(scores)
        yield k, at, units, places[at] % PLACES, scores, chances, chances.sum(axis=0)


def log_chances(net: dict[str, np.ndarray], contexts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of each hidden word's place."""
    out = np.empty(len(places))
    for begin in range(0, len(places), 4 * STEP_WORDS):
        order = begin + np.argsort(places[begin:begin + 4 * STEP_WORDS])
        _, hidden, scores, _, total = _forward(net, contexts[order])
        chances = scores[places[order] // PLACES, np.arange(len(total))] - np.log(total)
        for _, at, _, own, scores, _, total in _by_class(net, hidden, places[order]):
            chances[at] += scores[own, np.arange(len(own))] - np.log(total)
        out[order] = chances
    return out


class Trainer:
    """Adam on mini-batches of hidden words."""

    def __init__(self, net: dict[str, np.ndarray]):
        self.net = {k: v.copy() for k, v in net.items()}
        self.first = {k: np.zeros_like(v) for k, v in net.items()}
        self.second = {k: np.zeros_like(v) for k, v in net.items()}
        self.steps = self.words = 0

    def step(self, contexts: np.ndarray, places: np.ndarray) -> None:
        net, n, order = self.net, len(places), np.argsort(places)
        contexts, places = contexts[order], places[order]
        seen, hidden, _, error, total = _forward(net, contexts)
        error /= total
        error[places // PLACES, np.arange(n)] -= 1
        error /= n
        back = net["out"] @ error
        words, words_bias = np.zeros_like(net["words"]), np.zeros_like(net["words_bias"])
        for k, at, units, own, _, missed, total in _by_class(net, hidden, places):
            missed /= total
            missed[own, np.arange(len(own))] -= 1
            missed /= n
            words[k], words_bias[k] = units @ missed.T, missed.sum(axis=1)
            back[:, at] += net["words"][k] @ missed
        back *= 1 - hidden * hidden
        inputs = (net["mix"] @ back).reshape(len(OFFSETS), EMBEDDING, n).transpose(1, 0, 2).reshape(EMBEDDING, -1)
        ids = contexts.T.reshape(-1)
        table = np.stack([np.bincount(ids, weights=row, minlength=_PAD + 1) for row in inputs], axis=1)
        slopes = {"embedding": table.astype(np.float32), "mix": (back @ seen).T, "mix_bias": back.sum(axis=1),
                  "out": hidden @ error.T, "out_bias": error.sum(axis=1), "words": words, "words_bias": words_bias}
        self.steps += 1
        self.words += n
        rate = float(LEARNING_RATE * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps))
        for name, slope in slopes.items():
            self.first[name] += 0.1 * (slope - self.first[name])
            self.second[name] += 0.001 * (slope * slope - self.second[name])
            net[name] -= (rate * self.first[name] / (np.sqrt(self.second[name]) + 1e-8)).astype(np.float32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_of(batch, "text"):
            words, counts = np.unique(_hashes(part["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _improve(shared):
    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, net = shared.value
        trainer = Trainer(net)
        for batch in batches:
            for part in batches_of(batch, "text"):
                hashes, bounds = _hashes(part["text"])
                places, _, _ = vocabulary.find(hashes)
                contexts = _contexts(places, bounds)
                for begin in range(0, len(places), STEP_WORDS):
                    trainer.step(contexts[begin:begin + STEP_WORDS], places[begin:begin + STEP_WORDS])
        if trainer.words:
            flat = np.concatenate([trainer.net[name].reshape(-1) for name in _SHAPES]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), trainer.words))],
                names=["place", "value", "words"])
    return improve


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, net = shared.value
        for batch in batches:
            for part in batches_of(batch, "text"):
                hashes, bounds = _hashes(part["text"])
                places, chances, listed = vocabulary.find(hashes)
                if len(places):
                    chances += log_chances(net, _contexts(places, bounds), places)
                sums = np.concatenate([[0.0], np.cumsum(chances)])
                others = np.concatenate([[0], np.cumsum(~listed)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                     pa.ListArray.from_arrays(pa.array(others), pa.array(hashes[~listed].view(np.int64)))],
                    names=["doc_id", "n_words", "known", "others"])
    return score


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by its hash) occurs in all texts, as a stored table."""
    counts = docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counts, "word_counts")


def vocabulary_of(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary, and the least count of a listed word."""
    sizes = sorted(((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    fitting = np.cumsum([words for _, words in sizes]) <= LISTED_WORDS
    least = min((n for (n, _), fits in zip(sizes, fitting) if fits), default=sizes[0][0] + 1 if sizes else 1)
    listed = counts.where(F.col("n") >= least).toPandas()
    words = listed["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order, others = np.argsort(words), np.zeros(PLACES)
    place = F.col("word").bitwiseAND(F.lit(PLACES - 1)).alias("place")
    for row in counts.where(F.col("n") < least).groupBy(place).agg(F.sum("n").alias("n")).collect():
        others[row.place] = row.n
    return Vocabulary(words[order], listed["n"].to_numpy(dtype=np.int64)[order], others), least


def train(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Fit the network to every ``text`` of ``docs`` (``doc_id``, ``text``)."""
    net, context = new_network(vocabulary), docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        mean = F.sum(F.col("value") * F.col("words")) / F.sum("words")
        copies = own.mapInArrow(_improve(context.broadcast((vocabulary, net))), "place long, value double, words long")
        flat = copies.groupBy("place").agg(mean.alias("value")).toPandas().sort_values("place")["value"].to_numpy()
        if len(flat):
            ends = np.cumsum([int(np.prod(shape)) for shape in _SHAPES.values()])
            net = {name: part.reshape(shape).astype(np.float32)
                   for (name, shape), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}
    return net


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on ``docs`` (``doc_id``, ``text``; other columns are ignored) and score each of its rows.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (0 without words) and ``mean_log_likelihood`` per word
    (null without words, so also for null and empty texts).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = count_words(docs)
    vocabulary, least = vocabulary_of(counts)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, train(docs, vocabulary)))
    scores = docs.mapInArrow(_score(model), "doc_id long, n_words long, known double, others array<long>")
    # Documents without such words get a key of their own, so that they don't meet in one task.
    rows = scores.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_words", "known", F.explode_outer("others").alias("other")).withColumn("word", F.coalesce("other", "row"))
    joined = rows.join(counts.where(F.col("n") < least), "word", "left")
    added = F.coalesce(F.sum(F.when(F.col("other").isNotNull(), F.log("n"))), F.lit(0.0))
    return joined.groupBy("row", "doc_id", "n_words", "known").agg(added.alias("added")).select(
        "doc_id", "n_words", (F.col("known") + F.col("added")).alias("log_likelihood"),
        F.when(F.col("n_words") > 0, (F.col("known") + F.col("added")) / F.col("n_words")).alias("mean_log_likelihood"))
