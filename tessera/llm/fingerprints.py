"""Document fingerprints that tell how much two texts share, without the texts.

A fingerprint is a bottom-k sketch: the ``SIZE`` smallest hashes of all different word shingles of a text, in order.
Small hashes are a fair sample of the shingles, and the same shingle has the same hash everywhere, so two
fingerprints tell how alike their texts are, how much of one is in the other, and how many shingles there are.  The
fingerprint of several texts together is made of theirs: the smallest hashes of all.

Everything is a column expression, or grouped aggregation for merging.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col, computed_once
from tessera.llm.stages import stored

SIZE = 128
SHINGLE_WORDS = 5

_LOWEST, _RANGE = -2.0**63, 2.0**64
#: Fingerprints that are merged in one step.
_FAN = 256


def fingerprint(text: str | Column, size: int = SIZE) -> Column:
    """The ``size`` smallest shingle hashes of a text, ascending (array of bigint).

    A shingle is five words in a row, in small letters; a text with fewer words is one shingle.  Texts without words,
    also null ones, have no shingles and an empty fingerprint.
    """
    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE_WORDS)))))

    words = F.filter(F.split(F.lower(F.coalesce(col(text).cast("string"), F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")
    return _smallest(computed_once(words, hashes), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def resemblance(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of two texts together that both have (0 to 1), from their fingerprints.

    Exact if both texts have ``size`` different shingles at most between them.  Two texts without shingles resemble
    each other fully.
    """
    both = _smallest(F.concat(col(a), col(b)), size)
    return computed_once(both, lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(col(a), col(b)))) / F.size(u)))


def containment(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1); 1 if the first has none.

    Only hashes up to the largest of a full second fingerprint are compared.  Null if the first text has none there,
    which happens where it is much shorter than the second.
    """
    a, b = col(a), col(b)
    compared = F.when(F.size(b) < size, a).otherwise(F.filter(a, lambda h: h <= F.element_at(b, -1)))
    return computed_once(compared, lambda h: F.when(F.size(a) == 0, 1.0).when(
        F.size(h) > 0, F.size(F.array_intersect(h, b)) / F.size(h)))


def shingle_count(a: str | Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles (double), exact below ``size``."""
    a = col(a)
    below = (F.element_at(a, -1).cast("double") - F.lit(_LOWEST)) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / below)


def fingerprint_text(a: str | Column) -> Column:
    """A fingerprint as a string: its hashes as eight bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(col(a), lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def merge_fingerprints(rows: DataFrame, by: list[str], size: int = SIZE) -> DataFrame:
    """The fingerprint of all texts of a group together, from the column ``fingerprint`` of ``rows``.

    Returns the columns ``by`` and ``fingerprint``.  Equal fingerprints count once, and null ones not at all; a group
    that has no others is left out.  Large groups are merged in parts, and the parts again, so no task holds a group.
    """
    rows = stored(rows.where("fingerprint is not null").select(*by, "fingerprint").distinct(), "fingerprints")
    while True:
        largest = rows.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        part = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, math.ceil(largest / _FAN))))
        merged = rows.groupBy(*by, part.alias("_part")).agg(
            _smallest(F.flatten(F.collect_list("fingerprint")), size).alias("fingerprint")).drop("_part")
        if largest <= _FAN:
            return merged
        rows = stored(merged, "fingerprints")
