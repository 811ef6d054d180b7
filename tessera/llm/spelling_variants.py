"""Words that differ by one letter, and the frequent form behind each rare one.

Words a letter apart are found through a permuterm index.  Each word is closed with an end mark and rotated to every
place, so that the letter at that place comes last.  Two words with one letter replaced have rotations that agree in
all but this last letter, and a word that lacks the letter has a rotation that ends just before it.  In the sorted
index such rotations stand together: they share a prefix that skips the edited letter.  A scan over each group of
equal prefixes gives every word its number of neighbours and the most frequent one.  A group has one word per letter
of the alphabet and one without the letter at most, so no group grows with the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stages import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times more often a neighbour must occur to be the form of a word.
FORM_FACTOR = 10

_END = "\0"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Count the words (``word``, ``n``) of every whole ``text`` of ``docs``; null texts have none.

    A word is a maximal run of Latin letters, those with accents included.  Only A to Z are lower-cased.
    """
    runs = docs.select(F.explode(F.split(F.col("text").cast("string"), f"[^{LETTERS}]+")).alias("run"))
    spelled = runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """All rotations of a word without the letter at their place, and all whole ones, which lack no letter."""
    def rotation(at: Column, skipped: int) -> Column:
        return F.struct(F.concat(F.substr(word, at + 1 + skipped), F.lit(_END), F.substr(word, F.lit(1), at)).alias("prefix"),
                        F.substr(word, at + 1, F.lit(skipped)).alias("letter"))

    return F.concat(F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda at: rotation(at, 1)),
                    F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: rotation(at, 0)))


def _group_neighbours(group: DataFrame) -> DataFrame:
    """Neighbours that each member of a group has there: their number and the best one.

    Members are (``rank``, ``word``, ``letter``, ``first``) in order of preference.  ``first`` is false where the letter
    before is the same: leaving out either gives the same shorter word, and this pair counts in one group only.
    """
    lettered = F.filter("members", lambda m: m["letter"] != "")
    shorter = F.filter("members", lambda m: m["letter"] == "")
    longer = F.filter("members", lambda m: (m["letter"] != "") & m["first"])

    def found(word: Column, n: Column, best: Column) -> Column:
        return F.struct(word.alias("word"), n.cast("long").alias("n_near"), F.struct(best["rank"].alias("rank"), best["word"].alias("word")).alias("best"))

    def of_lettered(m: Column) -> Column:
        other = F.when(F.get("lettered", F.lit(0))["word"] == m["word"], F.get("lettered", F.lit(1))).otherwise(F.get("lettered", F.lit(0)))
        whole = F.when(m["first"], F.get("shorter", F.lit(0)))
        return found(m["word"], F.size("lettered") - 1 + F.when(whole.isNotNull(), 1).otherwise(0), F.least(other, whole))

    group = group.select(lettered.alias("lettered"), shorter.alias("shorter"), longer.alias("longer"))
    rows = F.concat(F.transform("lettered", of_lettered),
                    F.transform("shorter", lambda m: found(m["word"], F.size("longer"), F.get("longer", F.lit(0)))))
    return group.select(F.inline(rows)).where("n_near > 0")


def neighbours(words: DataFrame) -> DataFrame:
    """Per ``word`` of ``words`` (distinct, with counts ``n``) that has any: how many others are one letter away
    (``n_near``), and the most frequent of them (``best``: ``rank``, its count times -1, and ``word``).

    Equal counts go by code points.  Words with a null character have no neighbours.
    """
    index = words.where(~F.contains("word", F.lit(_END))).select("n", F.inline(_rotations(F.col("word"))))
    shared = index.withColumn("members", F.count("*").over(Window.partitionBy("prefix"))).where("members > 1")
    parts = F.split("prefix", _END)
    shared = shared.select("prefix", F.struct(
        (-F.col("n")).alias("rank"), F.concat(parts[1], "letter", parts[0]).alias("word"), "letter",
        (F.right(parts[1], F.lit(1)) != F.col("letter")).alias("first")).alias("member"))
    groups = shared.groupBy("prefix").agg(F.array_sort(F.collect_list("member")).alias("members"))
    return _group_neighbours(groups).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def group_variants(words: DataFrame, form_factor: int = FORM_FACTOR) -> DataFrame:
    """Find the form and the root of every row of ``words`` (``word``, ``n``).

    The form of a word is its most frequent neighbour, if that occurs at least ``form_factor`` (2 or more) times as
    often, else null.  The root is the last word on the way from form to form, or the word itself.  Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` (neighbours) and ``form_n`` (count of the form).  Repeated words are added
    up, rows without a word or with a count below 1 are left out, and other columns are ignored.
    """
    if form_factor < 2:
        raise ValueError("form_factor must be 2 or more")
    words = stored(words.where("word is not null and n > 0").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    near = words.join(neighbours(words), "word", "left")
    form_n = -F.col("best.rank")
    found = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= form_factor * F.col("n"), F.struct(F.col("best.word").alias("word"), form_n.alias("n"))).alias("form")), "forms")
    roots = found.where("form is not null").select("word", F.col("form.word").alias("root"))
    # Counts grow by the factor with each form, which bounds the way; each join doubles the part that is behind.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, form_factor))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
