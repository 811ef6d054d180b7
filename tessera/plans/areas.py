"""Area studies: vote margins, matching tax profiles to outcomes, tallies and the vote forest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div
from tessera.operators import evaluation, models
from tessera.operators import tabulate as tab
from tessera.session import output_folder
from tessera.sources.schemas import AREA_FEATURES
from tessera.sources.tables import read_table, write_table

FOREST_FEATURES = ["returns", "population", "gross_income", "income_per_return", *AREA_FEATURES]


def _margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tab.vote_margins(read_table(spark, data_dir, "area_votes"))


def _matched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles = read_table(spark, data_dir, "area_profiles")
    matched, unmatched = tab.attach_outcomes(profiles, _margins(spark, data_dir), "area_id")
    return matched.withColumn("income_per_return", safe_div("gross_income", "returns")), unmatched


def vote_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares, margin, winner and total check per area."""
    return _margins(spark, data_dir).drop("votes_a", "votes_b", "votes_other")


def attach_vote_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles matched to outcomes by area; the unmatched ids are written beside as a table."""
    matched, unmatched = _matched(spark, data_dir)
    write_table(unmatched, f"{output_folder(spark, 'attach_vote_outcomes', out_dir)}/unmatched")
    return matched.select("area_id", "state", "returns", "population", "gross_income", "income_per_return",
                          "margin", "winner")


def winner_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas won and votes per side with their shares."""
    return tab.winner_tally(_margins(spark, data_dir))


def allocate_by_share(spark: SparkSession, data_dir: str, weight: str = "schf") -> DataFrame:
    """Farm returns (schf) split between sides by each area's vote shares."""
    return tab.allocate_by_share(_matched(spark, data_dir)[0], weight)


def distribution_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of income per return by winning side."""
    rows = _matched(spark, data_dir)[0].where(F.col("winner").isNotNull() & F.col("income_per_return").isNotNull())
    return tab.distribution_by_group(rows, "income_per_return", "winner")


def top_k_composition(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Winners among the ``k`` areas with the highest income per return."""
    return tab.top_k_composition(_matched(spark, data_dir)[0], "income_per_return", k, "winner", "area_id")


def per_capita_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Areas with the highest and lowest gross income per resident (USD)."""
    profiles = read_table(spark, data_dir, "area_profiles").where(F.col("population") > 0)
    per = profiles.withColumn("per_capita", F.col("gross_income") * 1000.0 / F.col("population"))
    return tab.extremes(per, "per_capita", k, "area_id", ["area_id", "per_capita"])


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = _matched(spark, data_dir)[0].where(F.col("winner").isNotNull())
    return matched.withColumn("split", F.when(F.col("area_id") % 4 == 0, "test").otherwise("train")).withColumn(
        "label", (F.col("winner") == "a").cast("double"))


def vote_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic hold-out: area_id mod 4 = 0 is 'test'."""
    return _labelled(spark, data_dir).select("area_id", "winner", "split")


def _fit(spark: SparkSession, data_dir: str):
    data = models.assemble(_labelled(spark, data_dir), FOREST_FEATURES)
    model = models.fit_forest(data.where(F.col("split") == "train"))
    preds = models.predict(model, data.where(F.col("split") == "test")).select(
        "area_id", F.col("winner").alias("actual"),
        F.when(F.col("prediction") == 1.0, "a").otherwise("b").alias("predicted"), F.col("p1").alias("probability_a"))
    return model, preds


def fit_vote_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the 10-tree forest on 'train' areas, save it, and predict the 'test' areas."""
    model, preds = _fit(spark, data_dir)
    model.write().save(f"{output_folder(spark, 'fit_vote_forest', out_dir)}/model")
    return preds


def cross_validate_vote_forest(spark: SparkSession, data_dir: str, folds: int = 10, parallelism: int = 4) -> DataFrame:
    """Ten-fold accuracy of the forest, fold = area_id mod 10.

    Each fold's forest is an independent distributed fit; up to
    ``parallelism`` of them are submitted at once from driver threads, as
    MLlib's CrossValidator does.
    """
    data = models.assemble(_labelled(spark, data_dir), FOREST_FEATURES).withColumn(
        "fold", (F.col("area_id") % folds).cast("int"))

    def score(f: int) -> DataFrame:
        model = models.fit_forest(data.where(F.col("fold") != f))
        return models.predict(model, data.where(F.col("fold") == f)).select(
            "fold", (F.col("prediction") == F.col("label")).alias("correct"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = list(pool.map(score, range(folds)))
    allp = reduce(DataFrame.unionByName, scored)
    return allp.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("double"))
                                    .alias("accuracy"))


def vote_forest_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: split, fit, save the model, and report per-class scores on the test areas."""
    folder = output_folder(spark, "vote_forest_report", out_dir)
    model, preds = _fit(spark, data_dir)
    model.write().save(f"{folder}/model")
    preds = write_table(preds, f"{folder}/predictions")
    report = evaluation.class_report(preds, [], "actual", "predicted", [("a", "a"), ("b", "b")], with_counts=True)
    return write_table(report.drop("accuracy"), f"{folder}/report")


def vote_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax features ranked by their importance in the fitted forest."""
    model, _ = _fit(spark, data_dir)
    return models.feature_importances(model, FOREST_FEATURES, spark)


VOTE_MARGINS_SQL = """
SELECT area_id, votes_a + votes_b + votes_other AS base,
       votes_a / NULLIF(votes_a + votes_b + votes_other, 0), votes_b / NULLIF(votes_a + votes_b + votes_other, 0),
       votes_other / NULLIF(votes_a + votes_b + votes_other, 0),
       votes_a / NULLIF(votes_a + votes_b + votes_other, 0) - votes_b / NULLIF(votes_a + votes_b + votes_other, 0),
       CASE WHEN votes_a > votes_b THEN 'a' WHEN votes_b > votes_a THEN 'b' END,
       coalesce(votes_total <> votes_a + votes_b + votes_other, false)
FROM area_votes
"""

_MARGINS_CTE = f"""
m AS (SELECT * FROM ({VOTE_MARGINS_SQL}) v(area_id, base, share_a, share_b, share_other, margin, winner, mm))
"""

_MATCHED = f"""{_MARGINS_CTE},
j AS (SELECT p.*, p.gross_income / NULLIF(p.returns, 0) AS income_per_return, m.base, m.share_a, m.share_b,
             m.margin, m.winner FROM area_profiles p JOIN m USING (area_id))
"""

ATTACH_VOTE_OUTCOMES_SQL = f"""WITH {_MATCHED}
SELECT area_id, state, returns, population, gross_income, income_per_return, margin, winner FROM j
"""

WINNER_TALLY_SQL = f"""WITH {_MARGINS_CTE},
t AS (SELECT count(*) AS n, sum(base) AS b FROM m),
v AS (SELECT sum(votes_a) AS va, sum(votes_b) AS vb FROM area_votes)
SELECT 'a', count(*) FILTER (WHERE winner = 'a'), count(*) FILTER (WHERE winner = 'a') / any_value(t.n),
       any_value(v.va), any_value(v.va) / any_value(t.b) FROM m, t, v
UNION ALL
SELECT 'b', count(*) FILTER (WHERE winner = 'b'), count(*) FILTER (WHERE winner = 'b') / any_value(t.n),
       any_value(v.vb), any_value(v.vb) / any_value(t.b) FROM m, t, v
"""

ALLOCATE_BY_SHARE_SQL = f"""WITH {_MATCHED}
SELECT count(*), sum(schf), sum(share_a * schf), sum(share_b * schf), sum(margin * schf),
       sum(margin * schf) / NULLIF(sum(schf), 0)
FROM j WHERE schf IS NOT NULL AND share_a IS NOT NULL
"""

DISTRIBUTION_BY_WINNER_SQL = f"""WITH {_MATCHED}
SELECT winner, count(*), avg(income_per_return), CASE WHEN count(*) >= 2 THEN stddev_samp(income_per_return) END,
       min(income_per_return), quantile_cont(income_per_return, 0.25), quantile_cont(income_per_return, 0.5),
       quantile_cont(income_per_return, 0.75), max(income_per_return)
FROM j WHERE winner IS NOT NULL AND income_per_return IS NOT NULL GROUP BY winner
"""

TOP_K_COMPOSITION_SQL = f"""WITH {_MATCHED}
SELECT winner, count(*) FROM (SELECT * FROM j WHERE income_per_return IS NOT NULL
                              ORDER BY income_per_return DESC, area_id LIMIT 15) GROUP BY winner
"""

PER_CAPITA_EXTREMES_SQL = """
WITH p AS (SELECT area_id, gross_income * 1000.0 / population AS pc FROM area_profiles WHERE population > 0)
SELECT 'highest', CAST(row_number() OVER (ORDER BY pc DESC, area_id) AS INTEGER) AS pos, area_id, pc FROM p
QUALIFY pos <= 10
UNION ALL
SELECT 'lowest', CAST(row_number() OVER (ORDER BY pc, area_id) AS INTEGER) AS pos, area_id, pc FROM p
QUALIFY pos <= 10
"""

VOTE_SPLIT_SQL = f"""WITH {_MATCHED}
SELECT area_id, winner, CASE WHEN area_id % 4 = 0 THEN 'test' ELSE 'train' END FROM j WHERE winner IS NOT NULL
"""
