"""Triangle jobs against their reference SQL, and golden values on built cells."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import triangles as tri
from tessera.operators import views
from tessera.plans import triangles as plans
from tessera.sources.schemas import TRIANGLE_DOCS
from tests.conftest import assert_matches_sql, assert_rows_equal, duck_rows

SQL_CASES = [
    ("as_of_filter", plans.AS_OF_FILTER_SQL),
    ("mask_claim_counts_before", plans.MASK_CLAIM_COUNTS_SQL),
    ("loss_ratios", plans.LOSS_RATIOS_SQL),
    ("case_reserve_metric", plans.CASE_RESERVE_SQL),
    ("floor_reported_loss", plans.FLOOR_REPORTED_SQL),
    ("open_claim_share", plans.OPEN_CLAIM_SHARE_SQL),
    ("distinct_dev_lags", plans.DISTINCT_DEV_LAGS_SQL),
    ("triangle_summary", plans.TRIANGLE_SUMMARY_SQL),
    ("period_grid", plans.PERIOD_GRID_SQL),
    ("age_to_age_factors", plans.AGE_TO_AGE_SQL),
    ("cell_at_offset", plans.CELL_AT_OFFSET_SQL),
    ("development_pattern", plans.DEVELOPMENT_PATTERN_SQL),
    ("project_ultimates", plans.PROJECT_ULTIMATES_SQL),
    ("reconcile_triangles", plans.RECONCILE_SQL),
    ("view_heatmap", plans.VIEW_HEATMAP_SQL),
    ("view_completeness", plans.VIEW_COMPLETENESS_SQL),
    ("view_right_edge", plans.VIEW_RIGHT_EDGE_SQL),
    ("view_atas", plans.VIEW_ATAS_SQL),
    ("view_growth_curve", plans.VIEW_GROWTH_CURVE_SQL),
    ("view_sunset", plans.VIEW_SUNSET_SQL),
    ("view_mountain", plans.VIEW_MOUNTAIN_SQL),
    ("view_ballistic", plans.VIEW_BALLISTIC_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[n for n, _ in SQL_CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", SQL_CASES[:14], ids=[n for n, _ in SQL_CASES[:14]])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, odd), sql, odd)


def test_upsert_and_resume(spark, sf001, scratch):
    cur = plans.upsert_triangle_cells(spark, sf001, out_dir=f"{scratch}/a")
    assert_rows_equal([tuple(r) for r in cur.collect()], duck_rows(plans.CURRENT_CELLS_SQL, sf001))
    again = plans.upsert_triangle_cells(spark, sf001, out_dir=f"{scratch}/b", existing=f"{scratch}/a/current")
    assert_rows_equal([tuple(r) for r in again.collect()], [tuple(r) for r in cur.collect()])
    rejected = spark.read.parquet(f"{scratch}/a/quarantine")
    assert rejected.where(F.col("evaluation_date") >= F.col("period_end")).count() == 0


def test_validate_triangle(spark, sf001, odd, scratch):
    for d, sub in ((sf001, "a"), (odd, "b")):
        assert_matches_sql(plans.validate_triangle(spark, d, out_dir=f"{scratch}/{sub}"), plans.VALIDATE_TRIANGLE_SQL, d)
    q = spark.read.parquet(f"{scratch}/a/quarantine")
    assert set(r["rule"] for r in q.select("rule").distinct().collect()) <= {
        "eval_before_end", "reported_below_paid", "open_above_reported", "premium_varies"}


def test_ingest_triangle_docs(spark, sf001, odd, scratch):
    for d, sub in ((sf001, "a"), (odd, "b")):
        assert_matches_sql(plans.ingest_triangle_docs(spark, d, out_dir=f"{scratch}/{sub}"),
                           plans.INGEST_TRIANGLE_DOCS_SQL, d)


def _cells(spark, rows):
    schema = "cedent string, risk_basis string, period_start date, period_end date, evaluation_date date, " \
             "earned_premium double, paid_loss double, reported_loss double, reported_claims double, open_claims double"
    return spark.createDataFrame(rows, schema)


def test_ratios_and_factors_worked_out_by_hand(spark):
    # Made-up cells of one period that skip lags on purpose.
    d = dt.date
    p = ("C", "Accident", d(2023, 1, 1), d(2023, 3, 31))
    rows = [
        (*p, d(2023, 6, 30), 2000.0, 100.0, 400.0, None, None),
        (*p, d(2023, 9, 30), 2000.0, 250.0, 600.0, None, None),
        (*p, d(2024, 6, 30), 2000.0, 600.0, 800.0, None, None),
        (*p, d(2025, 3, 31), 2000.0, 900.0, 950.0, 40.0, 5.0),
    ]
    cells = tri.with_dev_lag(_cells(spark, rows))
    got = {r["dev_lag"]: r for r in tri.loss_ratios(cells).collect()}
    assert sorted(got) == [3, 6, 15, 24]
    assert got[3]["paid_lr"] == pytest.approx(5.0)
    assert got[3]["reported_lr"] == pytest.approx(20.0)
    f12 = {r["dev_lag"]: r["factor"] for r in tri.age_to_age(cells, "paid_loss", 12).collect()}
    f3 = {r["dev_lag"]: r["factor"] for r in tri.age_to_age(cells, "paid_loss", 3).collect()}
    assert f12[3] == pytest.approx(6.0)
    assert f3[3] == pytest.approx(2.5)
    assert f12[6] is None and f3[6] is None
    chart = {r["devLag"]: r for r in views.chart_cells(_cells(spark, rows)).collect()}
    assert chart[3]["fields"] == ["paidLoss", "reportedLoss", "earnedPremium"]
    assert chart[24]["fields"] == ["paidLoss", "reportedLoss", "earnedPremium", "reportedClaims", "openClaims"]
    assert chart[3]["reportedClaims"] is None and chart[6]["paidAta"]["metric"] is None
    assert chart[3]["paidAta"]["field"] == "Paid ATA" and chart[3]["paidLossRatio"]["unit"] == "%"


def test_zero_values_give_null_factor_and_ratio(spark):
    # Made-up cells with zero premium and zero paid loss.
    d = dt.date
    p = ("C", "Report", d(2024, 1, 1), d(2024, 3, 31))
    rows = [(*p, d(2024, 6, 30), 0.0, 0.0, 5.0, None, None), (*p, d(2025, 6, 30), 0.0, 10.0, 12.0, None, None)]
    cells = tri.with_dev_lag(_cells(spark, rows))
    assert all(r["factor"] is None for r in tri.age_to_age(cells, "paid_loss", 12).collect())
    assert all(r["paid_lr"] is None for r in tri.loss_ratios(cells).collect())


def test_grid_shape_without_data(spark):
    slices = spark.createDataFrame([("C", "Accident")], "cedent string, risk_basis string")
    grid = tri.period_grid(slices, dt.date(2023, 1, 1), 12, list(range(3, 37, 3)), dt.date(2026, 6, 30))
    per = {r["period_start"]: r["n"] for r in grid.groupBy("period_start").agg(F.count("*").alias("n")).collect()}
    assert [per[k] for k in sorted(per)] == [12, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2]
    assert grid.count() == 89
    ends = {r["evaluation_date"] for r in grid.collect()}
    assert all((e + dt.timedelta(days=1)).day == 1 for e in ends)


def test_planted_pattern_comes_back(spark):
    # Made-up triangle whose paid losses follow a planted development pattern exactly.
    shares = [1 - 0.75 ** (j + 1) for j in range(12)]
    rows = []
    for i in range(12):
        start = dt.date(2023 + (3 * i) // 12, (3 * i) % 12 + 1, 1)
        end = (dt.date(start.year + (start.month + 2) // 12, (start.month + 2) % 12 + 1, 1) - dt.timedelta(days=1))
        for j, s in enumerate(shares):
            m = end.month + 3 * (j + 1)
            y = end.year + (m - 1) // 12
            m = (m - 1) % 12 + 1
            ev = dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)
            rows.append(("C", "Accident", start, end, ev, 1000.0, 1000.0 * s * (1 + i), 1.0, None, None))
    pat = tri.development_pattern(_cells(spark, rows), "paid_loss", 3, 1 / shares[-1])
    got = {r["dev_lag"]: r["share"] for r in pat.collect()}
    for j, s in enumerate(shares):
        assert got[3 * (j + 1)] == pytest.approx(s, rel=1e-9)


def test_right_edge_of_documents_takes_the_one_received_last(spark, scratch):
    """Two documents, made up for the test, hold the same cell; the one with the smaller id came later."""
    def doc(doc_id: int, hour: int, paid: float) -> dict:
        cell = {"period_start": dt.date(2024, 1, 1), "period_end": dt.date(2024, 3, 31),
                "evaluation_date": dt.date(2024, 6, 30), "values": {"earned_premium": 100.0, "paid_loss": paid}}
        return {"doc_id": doc_id, "cedent": "A", "received_ts": dt.datetime(2024, 7, 1, hour),
                "slices": [{"risk_basis": "Accident", "cells": [cell]}]}

    docs = spark.createDataFrame([doc(1, 9, 30.0), doc(2, 8, 50.0)], TRIANGLE_DOCS)
    docs.write.parquet(f"{scratch}/late_documents/triangle_docs.parquet")
    row, = plans.docs_view_right_edge(spark, f"{scratch}/late_documents").collect()
    assert 30.0 in row.asDict().values() and 50.0 not in row.asDict().values()


def test_view_metrics_by_name(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(plans.view_metrics_by_name(spark, folder), plans.VIEW_METRICS_BY_NAME_SQL, folder)
    with pytest.raises(ValueError, match="'Paid Lsos'"):
        plans.view_metrics_by_name(spark, sf001, {"heatmap": ["Paid Loss", "Paid Lsos"]})


def test_backtest_uses_what_was_known(spark):
    # Made-up cells: paid loss doubles from lag 12 to 24 in both older periods; the newest is known at lag 12 only.
    def cell(year, lag, paid):
        end = dt.date(year, 3, 31)
        return "a", "Accident", dt.date(year, 1, 1), end, dt.date(year + lag // 12, 3, 31), paid
    cells = [cell(2021, 12, 100.0), cell(2021, 24, 200.0), cell(2022, 12, 50.0), cell(2022, 24, 100.0), cell(2023, 12, 10.0)]
    schema = "cedent string, risk_basis string, period_start date, period_end date, evaluation_date date, paid_loss double"
    known, later = dt.date(2024, 6, 30), [cell(2023, 24, 25.0), cell(2022, 36, 1e6)]

    def result(rows):
        df = spark.createDataFrame(rows, schema)
        pattern = tri.development_pattern
        tri.development_pattern = lambda cells, measure, slice_cols: pattern(cells, measure, 12, 1.0, slice_cols)
        try:
            return {r.period_start.year: (r.expected, r.actual, r.error, r.ratio) for r in tri.backtest(df, known).collect()}
        finally:
            tri.development_pattern = pattern
    before, after = result(cells), result(cells + later)
    assert before[2023] == (20.0, None, None, None) and after[2023] == (20.0, 25.0, 5.0, 1.25)
    assert {year: row[0] for year, row in before.items()} == {year: row[0] for year, row in after.items()}


def test_backtest_adds_up_on_submitted_cells(spark, sf001):
    rows = plans.backtest_development(spark, sf001).collect()
    foretold = [r for r in rows if r.ratio is not None]
    assert foretold and all(abs(r.error - (r.actual_paid - r.expected_paid)) < 1e-6 for r in foretold)
    assert all(r.evaluation_date <= dt.date(2025, 6, 30) for r in rows)


def _metrics_by_slice(data_dir: str) -> Counter:
    """Cells with a value, by slice and chart metric, counted cell by cell."""
    rows = duck_rows(plans.CURRENT_CELLS_SQL, data_dir)
    lag = {r[:5]: (r[4].year - r[3].year) * 12 + r[4].month - r[3].month for r in rows}
    paid = {(*r[:3], lag[r[:5]]): r[6] for r in rows}
    found: Counter = Counter()
    for r in rows:
        premium, loss, reported, claims, opened = r[5:10]
        values = {"paidLoss": loss is not None, "reportedLoss": reported is not None, "earnedPremium": premium is not None,
                  "paidLossRatio": loss is not None and bool(premium), "reportedLossRatio": reported is not None and bool(premium),
                  "paidAta": bool(loss) and bool(paid.get((*r[:3], lag[r[:5]] + 12))),
                  "reportedClaims": claims is not None, "openClaims": opened is not None}
        found.update((*r[:2], name) for name, there in values.items() if there)
    return found


def test_present_metrics_and_available_views(spark, sf001, odd):
    needs = {"heatmap": ["paidLoss"], "completeness": [], "right_edge": ["paidLoss", "reportedLoss", "earnedPremium"],
             "atas": ["paidAta"], "growth_curve": ["paidLossRatio"], "sunset": ["paidLoss"], "mountain": ["paidLossRatio"],
             "ballistic": ["paidLoss", "reportedLoss"]}
    for d in (sf001, odd):
        found = _metrics_by_slice(d)
        assert {tuple(r)[:3]: r["cells"] for r in plans.present_metrics(spark, d).collect()} == found
        slices = {r[:2] for r in duck_rows(plans.CURRENT_CELLS_SQL, d)}
        expected = {(*s, view): [m for m in need if (*s, m) not in found] for s in slices for view, need in needs.items()}
        rows = plans.available_views(spark, d).collect()
        assert {tuple(r)[:3]: r["missing"] for r in rows} == expected and len(rows) == len(expected)
        assert all(r["supported"] == (not r["missing"]) for r in rows)


def test_view_bundle_holds_every_view(spark, sf001, scratch):
    bundle = plans.write_view_bundle(spark, sf001, out_dir=f"{scratch}/bundle").collect()
    order = ["heatmap", "completeness", "right_edge", "atas", "growth_curve", "sunset", "mountain", "ballistic"]
    assert {r["view"] for r in bundle} == set(order) and len({(r["view"], r["view_order"], r["group"], r["label"]) for r in bundle}) == 8
    for view in order:
        def key(cedent, basis, data):
            return cedent, basis, json.dumps({k: str(v) if isinstance(v, dt.date) else v for k, v in data.items() if v is not None}, sort_keys=True)
        rows = [r.asDict(recursive=True) for r in getattr(plans, f"view_{view}")(spark, sf001).collect()]
        expected = Counter(key(r.pop("cedent"), r.pop("risk_basis"), r) for r in rows)
        assert Counter(key(r["cedent"], r["risk_basis"], json.loads(r["data"])) for r in bundle if r["view"] == view) == expected
