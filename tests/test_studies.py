"""Area, registration and forecast jobs against reference SQL, plus golden report values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation
from tessera.plans import areas, studies
from tests.conftest import assert_matches_sql

CASES = [
    (areas, "vote_margins", areas.VOTE_MARGINS_SQL),
    (areas, "winner_tally", areas.WINNER_TALLY_SQL),
    (areas, "allocate_by_share", areas.ALLOCATE_BY_SHARE_SQL),
    (areas, "distribution_by_winner", areas.DISTRIBUTION_BY_WINNER_SQL),
    (areas, "top_k_composition", areas.TOP_K_COMPOSITION_SQL),
    (areas, "per_capita_extremes", areas.PER_CAPITA_EXTREMES_SQL),
    (areas, "vote_train_test_split", areas.VOTE_SPLIT_SQL),
    (studies, "cross_counts", studies.CROSS_COUNTS_SQL),
    (studies, "breed_pattern_share", studies.BREED_PATTERN_SQL),
    (studies, "age_histogram", studies.AGE_HISTOGRAM_SQL),
    (studies, "top_names", studies.TOP_NAMES_SQL),
    (studies, "forecast_consensus", studies.FORECAST_CONSENSUS_SQL),
    (studies, "forecast_outcomes", studies.FORECAST_OUTCOMES_SQL),
    (studies, "forecast_calibration", studies.FORECAST_CALIBRATION_SQL),
    (studies, "decision_list_picks", studies.DECISION_LIST_SQL),
    (studies, "accuracy_by_split", studies.ACCURACY_BY_SPLIT_SQL),
    (studies, "forecast_confusion_matrix", studies.CONFUSION_MATRIX_SQL),
    (studies, "forecast_classification_report", studies.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[n for _, n, _ in CASES])
def test_matches_sql(spark, sf001, odd, mod, name, sql):
    for d in (sf001, odd):
        assert_matches_sql(getattr(mod, name)(spark, d), sql, d)


def test_attach(spark, sf001, odd, scratch):
    for i, d in enumerate((sf001, odd)):
        assert_matches_sql(areas.attach_vote_outcomes(spark, d, out_dir=f"{scratch}/{i}"),
                           areas.ATTACH_VOTE_OUTCOMES_SQL, d)
    unmatched = spark.read.parquet(f"{scratch}/0/unmatched")
    assert set(r["side"] for r in unmatched.collect()) <= {"profile_without_votes", "votes_without_profile"}


def test_report_reproduces_published_matrix(spark):
    # Made-up cases that reproduce a published confusion matrix: TP 52, FN 71, FP 15, TN 641.
    rows = [(1, 1)] * 52 + [(1, 0)] * 71 + [(0, 1)] * 15 + [(0, 0)] * 641
    df = spark.createDataFrame(rows, "actual int, predicted int")
    rep = {r["class"]: r for r in evaluation.class_report(df, [], "actual", "predicted", [("1", 1), ("0", 0)]).collect()}
    assert rep["1"]["accuracy"] == pytest.approx(0.889602, abs=1e-6)
    assert rep["1"]["precision"] == pytest.approx(0.776119, abs=1e-6)
    assert rep["1"]["recall"] == pytest.approx(0.422764, abs=1e-6)
    assert rep["0"]["precision"] == pytest.approx(0.900281, abs=1e-6)
    assert rep["0"]["recall"] == pytest.approx(0.977134, abs=1e-6)
    assert (round(rep["weighted"]["precision"], 2), round(rep["weighted"]["recall"], 2),
            round(rep["weighted"]["f1"], 2)) == (0.88, 0.89, 0.88)


def test_top_names_tie_break(spark):
    # Made-up name counts with a four-way tie for fourth place.
    names = ["Blue"] * 10 + ["King"] * 8 + ["Rocky"] * 7 + ["Max", "Nino", "Zeus", "Charlie"] * 6
    df = spark.createDataFrame([(n, " m") for n in names], "name string, sex string")
    from tessera.operators import tabulate
    got = tabulate.top_values(df, F.trim("name"), F.upper(F.trim("sex")), 4, "name", "sex").orderBy("position").collect()
    assert [r["name"] for r in got] == ["Blue", "King", "Rocky", "Charlie"]


def test_forest_beats_majority(spark, sf001, odd, scratch):
    for i, d in enumerate((sf001, odd)):
        preds = areas.fit_vote_forest(spark, d, out_dir=f"{scratch}/f{i}").collect()
        assert preds and all(p["predicted"] in ("a", "b") for p in preds)
    report = areas.vote_forest_report(spark, sf001, out_dir=f"{scratch}/r").collect()
    assert {r["class"] for r in report} == {"a", "b", "weighted"}
    folds = areas.cross_validate_vote_forest(spark, sf001).collect()
    split = areas.vote_train_test_split(spark, sf001)
    n_by_fold = {r["f"]: r["count"] for r in split.groupBy((F.col("area_id") % 10).alias("f")).count().collect()}
    assert {r["fold"]: r["n"] for r in folds} == n_by_fold
    imp = areas.vote_feature_importances(spark, sf001).collect()
    assert len(imp) == len(areas.FOREST_FEATURES) and abs(sum(r["importance"] for r in imp) - 1) < 1e-6


def test_forest_held_out_accuracy_at_larger_scale(spark):
    from tests.conftest import data_root
    d = f"{data_root()}/sf0.1"
    preds = areas._fit(spark, d)[1].collect()
    acc = sum(p["actual"] == p["predicted"] for p in preds) / len(preds)
    majority = max(sum(p["actual"] == w for p in preds) for w in "ab") / len(preds)
    assert acc >= majority + 0.05
    folds = areas.cross_validate_vote_forest(spark, d).collect()
    labels = areas.vote_train_test_split(spark, d).collect()
    overall = max(sum(r["winner"] == w for r in labels) for w in "ab") / len(labels)
    assert sum(f["accuracy"] for f in folds) / len(folds) >= overall + 0.05


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(4000).withColumnRenamed("id", "area_id")
    a = {r["area_id"]: r["split"] for r in evaluation.hash_split(df, "area_id").collect()}
    b = {r["area_id"]: r["split"] for r in evaluation.hash_split(df.repartition(17), "area_id").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.2 < share < 0.3
