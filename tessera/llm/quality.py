"""Quality rules: documents whose text doesn't look like running prose of any known language.

Two base rules reject texts of a few words and texts that repeat themselves.  What remains is compared with
language references, which are the mean character-class and common-word histograms of all documents of a
language.  A text is rejected if it is far from every reference by Jensen-Shannon distance (0 for equal
histograms, 1 for disjoint ones).  Histograms of short texts vary by chance, so each distance counts only from a
minimum length.
Common words say nothing about a language without a reference, so texts that don't declare one of the known languages
are judged by their characters only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import stored

#: Frequent function words of each language with a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Characters and words from which a histogram is compared, and the distance to the nearest reference allowed.
MIN_CHARS_COMPARED = 300
MIN_WORDS_COMPARED = 100
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.21

_WHITE = "[ \\t-\\r]+"
#: What is removed from a text step by step: small letters and white space, capitals, digits, punctuation.
_CLASSES = ["[a-z \\t-\\r\\p{Ll}]+", "[A-Z\\p{Lu}]+", "[0-9\\p{Nd}]+", "[.,;:!?'\"()\\-]+"]
_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _sum(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda a, x: a + x)


def _repeat_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows in order."""
    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"])
                         | F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"]))
        return F.array_sort(F.transform(twice, lambda x: x["place"]))

    def covered(at: Column) -> Column:
        steps = F.zip_with(F.slice(at, 2, F.size(at)), F.slice(at, 1, F.size(at) - 1),
                           lambda b, a: F.least(b - a, F.lit(WINDOW)))
        return _sum(steps, F.lit(WINDOW))

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(_let(ordered, places), covered)).cast("long")


def _measures(docs: DataFrame) -> DataFrame:
    """Add every count that the rules use to ``docs`` (``body``), and both histograms."""
    docs = docs.withColumn("words", F.filter(F.split("body", _WHITE), lambda w: w != "")).withColumn("left_0", F.col("body"))
    for k, pattern in enumerate(_CLASSES):
        docs = docs.withColumn(f"left_{k + 1}", F.regexp_replace(f"left_{k}", pattern, ""))
    rest = f"left_{len(_CLASSES)}"
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW))))
    ).otherwise(F.array().cast("array<long>"))
    docs = docs.withColumn("lines", lines).withColumn("windows", windows) \
        .withColumn("common", F.filter("words", lambda w: w.isin(_COMMON))) \
        .withColumn("n_chars_all", F.length("body")) \
        .withColumn("n_words", F.size("words").cast("long")) \
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long")) \
        .withColumn("n_symbols", (F.length(rest) - F.length(F.translate(rest, "#*$%&|<>", ""))).cast("long")) \
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")) \
        .withColumn("n_repeat_words", _repeat_words(F.col("windows")))
    lengths = [F.length(f"left_{k}") for k in range(len(_CLASSES) + 1)]
    white = F.col("n_chars_all") - F.col("word_chars")
    classes = [white, lengths[0] - lengths[1] - white, *[a - b for a, b in zip(lengths[1:], lengths[2:])], lengths[-1]]
    counts = F.transform(F.array(*map(F.lit, _COMMON)), lambda w: F.size("common") - F.size(F.array_remove("common", w)))
    share = lambda parts, total: F.transform(parts, lambda n: n / F.greatest(total, F.lit(1)))
    return docs.withColumn("chars", share(F.array(*classes), F.col("n_chars_all"))) \
        .withColumn("common_words", share(F.concat(counts, F.array(F.size("words") - F.size("common"))), F.col("n_words")))


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Mean character-class and common-word histograms of each language in ``COMMON_WORDS``.

    Computed over all documents of at least ``MIN_WORDS`` words; the result has one row per language at most.
    """
    named = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= MIN_WORDS))
    shares = named.select("lang", F.posexplode(F.concat("chars", "common_words")).alias("place", "share"))
    means = shares.groupBy("lang", "place").agg(F.avg("share").alias("share")).orderBy("lang", "place").collect()
    by_language: dict[str, list[float]] = {}
    for row in means:
        by_language.setdefault(row.lang, []).append(row.share)
    split = len(_CLASSES) + 2
    return [(shares[:split], shares[split:]) for shares in by_language.values()]


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms with shares as entries, between 0 and 1."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = _sum(F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a)), F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def assess_quality(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``text`` and ``lang``, and any other columns).

    Returns the columns of ``docs`` but ``text``, and ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows that the text has twice or more), ``base_failed``,
    ``kept``, and the distances to the nearest reference, ``char_distance`` and ``word_distance`` (null for
    texts too short to compare, and of words also for texts whose ``lang`` has no reference).  Columns of these names
    are replaced.  A null text counts as empty and fails.

    Each text is read once; its measures are kept in the shared folder and judged from there.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*counts, "base_failed", "kept", "char_distance", "word_distance"]
    own = [c for c in docs.columns if c not in (*added, "text")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *own).alias("row"), F.col("lang").cast("string").alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))
    measured = stored(_measures(rows).select("row", "lang", "n_chars_all", *counts, "chars", "common_words"), "measures")
    references = language_references(measured)
    nearest = F.lit(None).cast("struct<total:double,chars:double,words:double>")
    if references:
        nearest = F.array_min(F.transform(
            F.array(*[F.struct(F.lit(chars).alias("chars"), F.lit(words).alias("words")) for chars, words in references]),
            lambda r: _let(F.struct(jensen_shannon(F.col("chars"), r["chars"]).alias("chars"),
                                    jensen_shannon(F.col("common_words"), r["words"]).alias("words")),
                           lambda d: F.struct((d["chars"] + d["words"]).alias("total"), d["chars"], d["words"]))))
    judged = measured.withColumn("nearest", nearest) \
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))) \
        .withColumn("char_distance", F.when(F.col("n_chars_all") >= MIN_CHARS_COMPARED, F.col("nearest.chars"))) \
        .withColumn("word_distance", F.when((F.col("n_words") >= MIN_WORDS_COMPARED) & F.col("lang").isin(list(COMMON_WORDS)),
                                            F.col("nearest.words"))) \
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return judged.select(*[F.col("row")[c].alias(c) for c in own], *added)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their own columns."""
    rows = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    return assess_quality(rows).where("kept").select("document.*")
