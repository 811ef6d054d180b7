"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

* The text: how likely its letter triples are in each language, from counts over labelled documents.
* The declared language of the markup, as trustworthy as it proves over all pages.
* The address: how common each language is on the page's host.  Rates of small hosts lean on those of all hosts
  with the same address suffix, and these on the rates of all pages.

The last two come from grouped counts over all pages, each under its most likely language by text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import stored
from tessera.llm.words import LOWER, batches_of, text_bytes
from tessera.operators.pages import plain_text, url_host

TRIPLE_BITS = 15
#: Triples overlap and repeat, so a text counts as this many independent ones at most.
TEXT_WEIGHT = 60
#: Pages' worth of belief that a rate inherits from the level above.
INHERITED = 10

#: Parts of a page that often hold another language than its content.
_ASIDES = r"(?is)<(nav|header|footer|aside)\b.*?</\1\s*>"


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of bytes in lower case, and the bounds of each text's triples (short texts have none)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    joined = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIPLE_BITS)
    inside = np.ones(len(joined) + 2, dtype=bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    inside = inside[:len(joined)]
    return joined[inside].astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(joined))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in batches_of(batch, "text"):
            triples, bounds = _triples(part["text"])
            codes = part["lang"].dictionary_encode()
            owner = np.repeat(codes.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
            counts = np.bincount((owner << TRIPLE_BITS) + triples, minlength=len(codes.dictionary) << TRIPLE_BITS)
            for lang, row in zip(codes.dictionary.to_pylist(), counts.reshape(-1, 1 << TRIPLE_BITS)):
                totals[lang] = totals.get(lang, 0) + row
    for lang, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                                         names=["lang", "triple", "n"])


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (``text``, ``lang``) and the log-likelihood of every hashed triple in each."""
    labelled = docs.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = labelled.mapInArrow(_count, "lang string, triple long, n long").groupBy("lang", "triple").agg(
        F.sum("n").alias("n")).toPandas()  # languages times 32,768 rows at most
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << TRIPLE_BITS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["triple"].astype(int)] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = shared.value
        for batch in batches:
            for part in batches_of(batch, "text"):
                triples, bounds = _triples(part["text"])
                sums = np.concatenate([np.zeros((len(profiles), 1)), np.cumsum(profiles[:, triples], axis=1)], axis=1)
                sizes = np.diff(bounds)
                logs = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]) * np.minimum(1, TEXT_WEIGHT / np.maximum(sizes, 1))
                flat = pa.array(logs.T.reshape(-1))
                lists = pa.ListArray.from_arrays(pa.array((np.arange(len(part) + 1) * len(profiles)).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays([part["page"], lists], names=["page", "text_logs"])
    return score


def _rates(counts: DataFrame, key: list[str], size: int, above: Column) -> DataFrame:
    """Share of each language among the pages with ``key``, drawn towards ``above``."""
    sums = F.array(*[F.sum(F.col("counts")[k]) for k in range(size)])
    return counts.groupBy(*key).agg(sums.alias("own"), F.sum("pages").alias("all"), F.first("above").alias("above")) \
        .withColumn("rates", F.zip_with("own", above, lambda n, p: (n + INHERITED * p) / (F.col("all") + INHERITED)))


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each page in ``pages`` (``page_id``, ``url``, ``html``).

    Text profiles are learned from all of ``labelled`` (``text``, ``lang``), whose languages are the possible
    answers.  Returns ``page_id``, ``lang``, ``probability``, ``text_lang`` (by text alone), ``declared`` (of the
    markup) and ``host``.  A null or empty page is judged by its address; a null address counts as one host.  If
    nothing is labelled, every language is null.  Other columns are ignored.
    """
    languages, profiles = language_profiles(labelled)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            none.alias("text_lang"), none.alias("declared"), none.alias("host"))
    size, names = len(languages), F.array(*map(F.lit, languages))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.coalesce(url_host("url"), F.lit(""))
    page = F.struct("page_id", F.when(declared != "", declared).alias("declared"), host.alias("host"),
                    F.substring_index(host, ".", -1).alias("suffix"))
    texts = pages.select(page.alias("page"), plain_text(F.regexp_replace(html, _ASIDES, " ")).alias("text"))
    schema = texts.schema["page"].dataType.simpleString()
    scored = stored(texts.mapInArrow(_score(pages.sparkSession.sparkContext.broadcast(profiles)),
                                     f"page {schema}, text_logs array<double>").select("page.*", "text_logs"), "page_scores")
    guess = F.array_position("text_logs", F.array_max("text_logs")).cast("int")
    scored = scored.withColumn("guess", guess)

    ones = F.array(*[F.count_if(F.col("guess") == k + 1) for k in range(size)])
    by_host = scored.groupBy("suffix", "host").agg(ones.alias("counts"), F.count("*").alias("pages"))
    even = F.array(*[F.lit(1.0 / size)] * size)
    overall = _rates(by_host.withColumn("above", even), [], size, F.col("above")).select("rates").first()
    top = F.lit(overall.rates if overall and overall.rates else [1.0 / size] * size)
    suffixes = _rates(by_host.withColumn("above", top), ["suffix"], size, F.col("above")).select(
        "suffix", F.col("rates").alias("above"))
    hosts = _rates(by_host.join(suffixes, "suffix"), ["suffix", "host"], size, F.col("above")).select(
        "suffix", "host", F.col("rates").alias("prior"))
    # How often pages of each language declare each language; undeclared pages say nothing.
    claims = scored.where("declared is not null").groupBy("declared").agg(ones.alias("claimed"))
    claims = claims.select("declared", F.zip_with("claimed", top, lambda n, p: n + p).alias("claimed"))

    evidence = scored.join(hosts, ["suffix", "host"]).join(claims, "declared", "left")
    logs = F.zip_with("text_logs", "prior", lambda t, p: t + F.log(p))
    # P(claim | language) is in proportion to the claim's count over the language's.
    logs = F.when(F.col("claimed").isNull(), logs).otherwise(F.zip_with(
        logs, F.zip_with("claimed", top, lambda n, p: F.log(n / p)), lambda a, b: a + b))
    evidence = evidence.withColumn("logs", logs).withColumn("best", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    return evidence.select(
        "page_id", F.element_at(names, F.array_position("logs", F.col("best")).cast("int")).alias("lang"),
        (1 / total).alias("probability"), F.element_at(names, F.col("guess")).alias("text_lang"), "declared", "host")
