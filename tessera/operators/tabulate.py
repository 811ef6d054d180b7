"""Tabulations for area studies and registrations: shares, margins, tallies, counts and top lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div
from tessera.operators.ranking import ordered_position


def vote_margins(votes: DataFrame, a: str = "votes_a", b: str = "votes_b", other: str = "votes_other",
                 total: str = "votes_total") -> DataFrame:
    """Per area: each side's share of a + b + other, the margin a - b, the winner and a total check."""
    base = F.col(a) + F.col(b) + F.col(other)
    winner = F.when(F.col(a) > F.col(b), "a").when(F.col(b) > F.col(a), "b")
    out = votes.withColumn("base", base).withColumns({
        "share_a": safe_div(a, "base"), "share_b": safe_div(b, "base"), "share_other": safe_div(other, "base")})
    return out.select(
        "area_id", "base", "share_a", "share_b", "share_other", (F.col("share_a") - F.col("share_b")).alias("margin"),
        winner.alias("winner"), (F.col(total).isNotNull() & (F.col(total) != F.col("base"))).alias("total_mismatch"),
        a, b, other)


def attach_outcomes(features: DataFrame, outcomes: DataFrame, key: str = "area_id") -> tuple[DataFrame, DataFrame]:
    """Inner match of features to outcomes, and the keys found on one side only.

    Returns (matched rows, unmatched keys with the side they came from).
    """
    matched = features.join(outcomes, key, "inner")
    only_f = features.join(outcomes, key, "left_anti").select(key, F.lit("profile_without_votes").alias("side"))
    only_o = outcomes.join(features, key, "left_anti").select(key, F.lit("votes_without_profile").alias("side"))
    return matched, only_f.unionByName(only_o)


def winner_tally(margins: DataFrame) -> DataFrame:
    """Areas won and total votes per side, with their shares."""
    totals = margins.agg(
        F.count(F.lit(1)).alias("_areas"), F.sum("base").alias("_base"),
        F.count_if(F.col("winner") == "a").alias("won_a"), F.count_if(F.col("winner") == "b").alias("won_b"),
        F.sum("votes_a").alias("votes_a"), F.sum("votes_b").alias("votes_b"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"won_{s}").alias("areas_won"),
                               F.col(f"votes_{s}").alias("votes")) for s in ("a", "b")])
    return totals.select("_areas", "_base", F.inline(sides)).select(
        "side", "areas_won", safe_div("areas_won", "_areas").alias("area_share"), "votes",
        safe_div("votes", "_base").alias("vote_share"))


def allocate_by_share(matched: DataFrame, weight: str) -> DataFrame:
    """Estimate a sub-population's vote: each area's shares applied to its weight, summed."""
    usable = matched.where(F.col(weight).isNotNull() & F.col("share_a").isNotNull())
    return usable.agg(
        F.count(F.lit(1)).alias("areas"), F.sum(weight).alias("weight_total"),
        F.sum(F.col("share_a") * F.col(weight)).alias("est_a"), F.sum(F.col("share_b") * F.col(weight)).alias("est_b"),
        F.sum(F.col("margin") * F.col(weight)).alias("margin_weighted"),
    ).withColumn("est_margin_share", safe_div("margin_weighted", "weight_total"))


def distribution_by_group(df: DataFrame, value: str, by: str) -> DataFrame:
    """n, mean, sample sd, extremes and interpolated quartiles of a value per group; rows without a value are left out.

    The quartiles are read off at their places in the sorted groups, so no task holds all values of a group.
    """
    placed = ordered_position(df.where(F.col(value).isNotNull()).select(by, value), [by], [value])
    stats = placed.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}

    def at(share: float, end: Callable) -> Column:
        return F.max(F.when(F.col("position") == end(F.lit(share) * (F.col("n") - 1)) + 1, F.col(value)))

    ends = placed.join(stats.select(F.col(by).alias("_by"), "n"), F.col(by).eqNullSafe(F.col("_by"))).groupBy("_by").agg(
        *[at(share, end).alias(f"_{name}_{end.__name__}") for name, share in quartiles.items() for end in (F.floor, F.ceil)])

    def between(name: str, share: float) -> Column:
        low, place = F.col(f"_{name}_floor"), F.lit(share) * (F.col("n") - 1)
        return (low + (F.col(f"_{name}_ceil") - low) * (place - F.floor(place))).alias(name)

    return stats.join(ends, F.col(by).eqNullSafe(F.col("_by"))).select(
        by, "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
        *[between(name, share) for name, share in quartiles.items()], "max")


def top_k_composition(df: DataFrame, metric: str, k: int, by: str, key: str) -> DataFrame:
    """Take the top ``k`` rows by ``metric`` (ties by key) and count them per group (NULL is its own group)."""
    top = df.where(F.col(metric).isNotNull()).orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k)
    return top.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


def extremes(df: DataFrame, metric: str, k: int, key: str, keep: Sequence[str]) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``metric`` (ties by key), numbered within each end."""
    hi = Window.orderBy(F.col(metric).desc(), F.col(key).asc())
    lo = Window.orderBy(F.col(metric).asc(), F.col(key).asc())
    top = df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k).select(
        F.lit("highest").alias("end"), F.row_number().over(hi).cast("int").alias("position"), *keep)
    bottom = df.orderBy(F.col(metric).asc(), F.col(key).asc()).limit(k).select(
        F.lit("lowest").alias("end"), F.row_number().over(lo).cast("int").alias("position"), *keep)
    return top.unionByName(bottom)


def cross_counts(df: DataFrame, row: Column, column: Column, row_name: str, column_name: str) -> DataFrame:
    """Two-way counts with each cell's share of its row; NULL is a group of its own."""
    counts = df.groupBy(row.alias(row_name), column.alias(column_name)).agg(F.count(F.lit(1)).alias("n"))
    per_row = Window.partitionBy(row_name)
    return counts.withColumn("row_share", F.col("n") / F.sum("n").over(per_row))


def pattern_share(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows, rows with a value, rows whose value contains ``pattern`` (any case), and that share."""
    hit = F.lower(F.col(column)).contains(pattern.lower())
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(column).alias("with_breed"),
                  F.count_if(hit).alias("matches")).withColumn("share", safe_div("matches", "with_breed"))


def histogram(df: DataFrame, value: str, width: int) -> DataFrame:
    """Rows per fixed-width bin of ``value``; NULL values are left out."""
    start = (F.floor(F.col(value) / width) * width).cast("int")
    return df.where(F.col(value).isNotNull()).groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


def top_values(df: DataFrame, column: Column, by: Column, k: int, column_name: str, by_name: str) -> DataFrame:
    """The ``k`` most frequent values per group, ties by value; planned as a per-group limit."""
    counts = df.groupBy(by.alias(by_name), column.alias(column_name)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(by_name).orderBy(F.col("n").desc(), F.col(column_name).asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def rank_by_total(df: DataFrame, columns: Sequence[str], out: str = "total") -> DataFrame:
    """Sum columns per row (NULL as 0) into ``out``."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns[1:]), F.coalesce(F.col(columns[0]), F.lit(0.0)))
    return df.withColumn(out, total)
