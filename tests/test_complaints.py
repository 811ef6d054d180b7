"""Complaint studies against reference SQL, on the scale tables and the odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import growth

from tessera.plans import complaints as plans
from tests.conftest import assert_matches_sql

CASES = [
    ("daily_complaint_volume", plans.DAILY_VOLUME_SQL),
    ("weekday_profile", plans.WEEKDAY_PROFILE_SQL),
    ("record_days", plans.RECORD_DAYS_SQL),
    ("company_event_impact", plans.COMPANY_EVENT_IMPACT_SQL),
    ("event_impact_by_product", plans.EVENT_IMPACT_BY_PRODUCT_SQL),
    ("appeared_and_vanished_issues", plans.APPEARED_VANISHED_SQL),
    ("category_mix_on_day", plans.CATEGORY_MIX_SQL),
    ("narrative_coverage", plans.NARRATIVE_COVERAGE_SQL),
    ("return_to_baseline", plans.RETURN_TO_BASELINE_SQL),
    ("company_turning_points", plans.TURNING_POINTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_sql(spark, sf001, odd, name, sql):
    for d in (sf001, odd):
        assert_matches_sql(getattr(plans, name)(spark, d), sql, d)


def test_ingest(spark, sf001, odd, scratch):
    for i, d in enumerate((sf001, odd)):
        assert_matches_sql(plans.ingest_complaints(spark, d, out_dir=f"{scratch}/{i}"), plans.INGEST_COMPLAINTS_SQL, d)
    rep = spark.read.parquet(f"{scratch}/0/report").first()
    assert rep["dropped_repeats"] == rep["rows"] - rep["complaints"]


def test_growth_golden(spark):
    row = spark.range(1).select(growth(F.lit(4896), F.lit(3090)).alias("g"), growth(F.lit(3), F.lit(0)).alias("z")).first()
    assert row["g"] == pytest.approx(0.584466, abs=1e-6)
    assert row["z"] is None
