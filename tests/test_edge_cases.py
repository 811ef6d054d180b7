"""Inputs at the edge of what the jobs accept; all rows are made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tessera.operators.pages import page_metadata
from tessera.operators.triangles import MEASURES, current_cells, merge_cells
from tessera.plans import studies

DAY = dt.date(2025, 3, 31)
CELL = ("cedent string, risk_basis string, period_start date, period_end date, evaluation_date date, "
        + ", ".join(f"{m} double" for m in MEASURES) + ", received_ts timestamp, cell_row_id long")


def cell(cedent: str, paid: float, row_id: int) -> tuple:
    values = [paid if m == "paid_loss" else 1.0 for m in MEASURES]
    return (cedent, "Accident", dt.date(2025, 1, 1), DAY, DAY, *values, dt.datetime(2025, 5, 1), row_id)


def test_cells_of_equal_time_merge_alike_in_any_batches(spark):
    first, second = (spark.createDataFrame([cell("A", paid, i)], CELL) for i, paid in ((1, 5.0), (2, 10.0)))
    at_once = current_cells(first.unionByName(second)).first().paid_loss
    one = merge_cells(current_cells(first, with_row_id=True), second).first().paid_loss
    other = merge_cells(current_cells(second, with_row_id=True), first).first().paid_loss
    assert at_once == one == other == 10.0


def test_html_language_is_the_lang_attribute(spark):
    page = [(1, "https://example.org/x", '<html xml:lang="de" lang="en"><title>t</title></html>')]
    rows = spark.createDataFrame(page, "page_id long, url string, html string")
    assert page_metadata(rows).first().lang == "en"


def test_blank_sex_is_no_missing_sex(spark, scratch):
    rows = [(1, None, " "), (2, None, None), (3, None, " f")]
    spark.createDataFrame(rows, "reg_id long, fixed boolean, sex string").withColumns(
        {"name": F.lit("Rex"), "breed": F.lit("Mix"), "age": F.lit(3), "issued": F.lit(DAY)}).write.parquet(f"{scratch}/registrations.parquet")
    assert {r.sex for r in studies.cross_counts(spark, scratch).collect()} == {"", None, "F"}
