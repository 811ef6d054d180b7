"""Registration counts and tournament-forecast scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation
from tessera.operators import forecasts as fc
from tessera.operators import tabulate as tab
from tessera.sources.tables import read_table

MARKET_SOURCE = "market_odds"


def _sex(c: str = "sex"):
    """Trimmed and upper-cased; a blank stays apart from NULL."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations by normalised sex and neutered status, with row shares."""
    regs = read_table(spark, data_dir, "registrations")
    return tab.cross_counts(regs, _sex(), F.col("fixed"), "sex", "fixed").select("sex", "fixed", "n", "row_share")


def breed_pattern_share(spark: SparkSession, data_dir: str, pattern: str = "terrier") -> DataFrame:
    """Share of registrations whose breed mentions ``pattern``."""
    return tab.pattern_share(read_table(spark, data_dir, "registrations"), "breed", pattern)


def age_histogram(spark: SparkSession, data_dir: str, width: int = 2) -> DataFrame:
    """Registrations per ``width``-year age bin."""
    return tab.histogram(read_table(spark, data_dir, "registrations"), "age", width)


def top_names(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The ``k`` most frequent names for sex 'M' and 'F'."""
    regs = read_table(spark, data_dir, "registrations")
    rows = regs.where(_sex().isin("M", "F") & F.col("name").isNotNull())
    return tab.top_values(rows, F.trim(F.col("name")), _sex(), k, "name", "sex").select("sex", "position", "name", "n")


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_forecasts")


def forecast_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum win probability across sources per team and round."""
    return fc.forecast_consensus(_forecasts(spark, data_dir))


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """favorite, upset, shocker or made_the_dance per team and round."""
    rows = _forecasts(spark, data_dir)
    return fc.forecast_outcomes(fc.forecast_consensus(rows), rows, 0.5)


def _picks(rows: DataFrame) -> DataFrame:
    consensus = fc.forecast_consensus(rows)
    market = rows.where(F.col("source") == MARKET_SOURCE).groupBy(*fc.GAME).agg(F.max("probability").alias("m"))
    joined = consensus.join(market, fc.GAME, "left")
    rules = [
        (F.col("max_p") >= 0.9, True),
        (F.col("min_p") < 0.1, False),
        (F.col("m").isNotNull() & (F.col("m") >= 0.5), True),
        (F.col("mean_p") >= 0.55, True),
    ]
    return fc.decision_list(joined, rules, default=False)


def decision_list_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rules pick each team's game; the first matching rule decides."""
    return _picks(_forecasts(spark, data_dir)).select(*fc.GAME, "pick_win", "rule")


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rule picks on round 1 ('fitted') against rounds 2 to 6 ('later')."""
    rows = _forecasts(spark, data_dir)
    outcomes = fc.forecast_outcomes(fc.forecast_consensus(rows), rows, 0.5)
    joined = _picks(rows).join(outcomes.select(*fc.GAME, "won"), fc.GAME)
    split = F.when(F.col("round") == 1, "fitted").otherwise("later")
    return fc.accuracy_by_split(joined, split, F.col("pick_win") == F.col("won"))


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir).select("source", F.col("won").alias("actual"),
                                               (F.col("probability") >= 0.5).alias("predicted"))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source's probabilities came true, by tenths."""
    return fc.calibration(read_table(spark, data_dir, "game_forecasts"))


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted per source, with class and source totals."""
    return evaluation.confusion_matrix(_cases(spark, data_dir), ["source"]).select("source", "actual", "predicted", "n")


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, support per class and source, weighted means and accuracy."""
    return evaluation.class_report(_cases(spark, data_dir), ["source"], "actual", "predicted",
                                   [("won", True), ("lost", False)])


_SEX = r"upper(regexp_replace(sex, '^\s+|\s+$', '', 'g'))"

CROSS_COUNTS_SQL = f"""
WITH c AS (SELECT {_SEX} AS sex, fixed, count(*) AS n FROM registrations GROUP BY ALL)
SELECT sex, fixed, n, n / sum(n) OVER (PARTITION BY sex) FROM c
"""

BREED_PATTERN_SQL = """
SELECT count(*), count(breed), count(*) FILTER (WHERE contains(lower(breed), 'terrier')),
       count(*) FILTER (WHERE contains(lower(breed), 'terrier')) / NULLIF(count(breed), 0)
FROM registrations
"""

AGE_HISTOGRAM_SQL = """
SELECT CAST(floor(age / 2) * 2 AS INTEGER), count(*) FROM registrations WHERE age IS NOT NULL GROUP BY ALL
"""

TOP_NAMES_SQL = f"""
WITH c AS (SELECT {_SEX} AS sex, trim(name) AS name, count(*) AS n FROM registrations
           WHERE {_SEX} IN ('M', 'F') AND name IS NOT NULL GROUP BY ALL)
SELECT sex, pos, name, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sex ORDER BY n DESC, name) AS INTEGER) AS pos FROM c)
WHERE pos <= 4
"""

FORECAST_CONSENSUS_SQL = """
SELECT season_id, team, round, count(DISTINCT source), avg(probability), min(probability), max(probability)
FROM game_forecasts GROUP BY ALL
"""

FORECAST_OUTCOMES_SQL = """
SELECT season_id, team, round, avg(probability), bool_or(won),
       CASE WHEN avg(probability) >= 0.5 AND bool_or(won) THEN 'favorite'
            WHEN bool_or(won) THEN 'upset'
            WHEN avg(probability) >= 0.5 THEN 'shocker' ELSE 'made_the_dance' END
FROM game_forecasts GROUP BY ALL
"""

_PICKS = """
picks AS (
  SELECT season_id, team, round,
         CASE WHEN max(probability) >= 0.9 THEN true WHEN min(probability) < 0.1 THEN false
              WHEN max(probability) FILTER (WHERE source = 'market_odds') >= 0.5 THEN true
              WHEN avg(probability) >= 0.55 THEN true ELSE false END AS pick_win,
         CAST(CASE WHEN max(probability) >= 0.9 THEN 1 WHEN min(probability) < 0.1 THEN 2
              WHEN max(probability) FILTER (WHERE source = 'market_odds') >= 0.5 THEN 3
              WHEN avg(probability) >= 0.55 THEN 4 ELSE 0 END AS INTEGER) AS rule,
         bool_or(won) AS won
  FROM game_forecasts GROUP BY ALL)
"""

DECISION_LIST_SQL = f"WITH {_PICKS} SELECT season_id, team, round, pick_win, rule FROM picks"

ACCURACY_BY_SPLIT_SQL = f"""WITH {_PICKS}
SELECT CASE WHEN round = 1 THEN 'fitted' ELSE 'later' END, count(*), count(*) FILTER (WHERE pick_win = won),
       count(*) FILTER (WHERE pick_win = won) / count(*)
FROM picks GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = """
SELECT source, won, probability >= 0.5, count(*) FROM game_forecasts
GROUP BY GROUPING SETS ((source, won, probability >= 0.5), (source, won), (source, probability >= 0.5), (source))
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT source, won AS a, probability >= 0.5 AS p FROM game_forecasts),
k AS (SELECT source, count(*) AS n, count(*) FILTER (WHERE a = p) AS ok,
             count(*) FILTER (WHERE a AND p) AS tp1, count(*) FILTER (WHERE p) AS pp1, count(*) FILTER (WHERE a) AS s1,
             count(*) FILTER (WHERE NOT a AND NOT p) AS tp0, count(*) FILTER (WHERE NOT p) AS pp0,
             count(*) FILTER (WHERE NOT a) AS s0
      FROM c GROUP BY source),
r AS (
  SELECT source, n, ok, 'won' AS class, tp1 / NULLIF(pp1, 0) AS pr, tp1 / NULLIF(s1, 0) AS re, s1 AS sup FROM k
  UNION ALL
  SELECT source, n, ok, 'lost', tp0 / NULLIF(pp0, 0), tp0 / NULLIF(s0, 0), s0 FROM k),
f AS (SELECT *, 2 * pr * re / NULLIF(pr + re, 0) AS f1 FROM r)
SELECT source, class, pr, re, f1, sup, ok / n FROM f
UNION ALL
SELECT source, 'weighted', sum(coalesce(pr, 0) * sup) / sum(sup), sum(coalesce(re, 0) * sup) / sum(sup),
       sum(coalesce(f1, 0) * sup) / sum(sup), any_value(n), any_value(ok) / any_value(n)
FROM f GROUP BY source
"""

FORECAST_CALIBRATION_SQL = """
SELECT source, CAST(CASE WHEN probability >= 0.9::DOUBLE THEN 9 WHEN probability >= 0.8::DOUBLE THEN 8
                         WHEN probability >= 0.7::DOUBLE THEN 7 WHEN probability >= 0.6::DOUBLE THEN 6
                         WHEN probability >= 0.5::DOUBLE THEN 5 WHEN probability >= 0.4::DOUBLE THEN 4
                         WHEN probability >= 0.3::DOUBLE THEN 3 WHEN probability >= 0.2::DOUBLE THEN 2
                         WHEN probability >= 0.1::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS band,
       count(*), avg(probability), avg(won::INTEGER), avg((probability - won::INTEGER) ** 2)
FROM game_forecasts GROUP BY ALL
"""
