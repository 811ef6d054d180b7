"""Forecast scoring: consensus across sources, outcome groups, ordered rule picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAME = ["season_id", "team", "round"]


def forecast_consensus(forecasts: DataFrame, keys: Sequence[str] = GAME) -> DataFrame:
    """Sources, mean, minimum and maximum probability per game; a missing source is simply absent."""
    return forecasts.groupBy(*keys).agg(
        F.count_distinct("source").alias("sources"), F.avg("probability").alias("mean_p"),
        F.min("probability").alias("min_p"), F.max("probability").alias("max_p"))


def forecast_outcomes(consensus: DataFrame, results: DataFrame, threshold: float = 0.5,
                      keys: Sequence[str] = GAME) -> DataFrame:
    """favorite / upset / shocker / made_the_dance from the expected and the actual result."""
    won = results.groupBy(*keys).agg(F.bool_or("won").alias("won"))
    joined = consensus.join(won, list(keys), "inner")
    expected = F.col("mean_p") >= threshold
    outcome = (F.when(expected & F.col("won"), "favorite").when(~expected & F.col("won"), "upset")
               .when(expected & ~F.col("won"), "shocker").otherwise("made_the_dance"))
    return joined.select(*keys, "mean_p", "won", outcome.alias("outcome"))


def decision_list(df: DataFrame, rules: Sequence[tuple[Column, bool]], default: bool = False,
                  pick: str = "pick_win", rule: str = "rule") -> DataFrame:
    """Apply ordered rules (condition, pick); the first that holds decides, else the default with rule 0."""
    pick_expr = F.lit(default)
    rule_expr = F.lit(0)
    for i, (cond, value) in reversed(list(enumerate(rules, start=1))):
        pick_expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(pick_expr)
        rule_expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(i)).otherwise(rule_expr)
    return df.withColumn(pick, pick_expr).withColumn(rule, rule_expr.cast("int"))


def accuracy_by_split(df: DataFrame, split: Column, correct: Column) -> DataFrame:
    """n, correct and accuracy per split, such as fitted rounds against later rounds."""
    return df.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def calibration(forecasts: DataFrame, by: str = "source", bands: int = 10) -> DataFrame:
    """Per source and band of probability: forecasts, their mean, the share that came true and the Brier score."""
    bounds = F.array(*[F.lit(i / bands) for i in range(1, bands)])
    band = F.size(F.filter(bounds, lambda bound: bound <= F.col("probability")))
    off = F.col("probability") - F.col("won").cast("double")
    return forecasts.where(F.col("probability").isNotNull()).groupBy(by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_p"),
        F.avg(F.col("won").cast("double")).alias("won_share"), F.avg(off * off).alias("brier"))
