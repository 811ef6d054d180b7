"""Spreadsheet lines of cedents, and the portfolio they are part of."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import bordereaux
from tessera.plans import triangles
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("name,sql", [("conform_bordereaux", triangles.CONFORM_BORDEREAUX_SQL),
                                      ("portfolio_position", triangles.PORTFOLIO_POSITION_SQL)])
def test_matches_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_matches_sql(getattr(triangles, name)(spark, folder), sql, folder)


def line(**fields) -> tuple:
    """A made-up line that can be read, with some fields changed."""
    usual = {"line_id": 1, "source_file": "a", "cedent": " Ærø Re ", "basis": "accident", "quarter": "2024Q3", "months": "3",
             "premium": "1,234.50", "paid": "(300)", "incurred": "0", "claims_reported": None, "claims_open": "-",
             "received_ts": dt.datetime(2026, 1, 1)}
    return tuple((usual | fields).values())


def read(spark, *lines):
    schema = "line_id long, source_file string, cedent string, basis string, quarter string, months string, premium string, " \
             "paid string, incurred string, claims_reported string, claims_open string, received_ts timestamp"
    return bordereaux.read_lines(spark.createDataFrame(list(lines), schema))


def test_a_line_becomes_a_cell(spark):
    row = bordereaux.conformed_cells(read(spark, line(), line(line_id=2, quarter=" q3 2024\t", paid=" (300.0) "))).collect()
    assert [tuple(r)[:10] for r in row] == [(
        " Ærø Re ", "Accident", dt.date(2024, 7, 1), dt.date(2024, 9, 30), dt.date(2024, 12, 31), 1234.5, -300.0, 0.0, None, None)]


@pytest.mark.parametrize("field,text", [
    ("quarter", "2024Q5"), ("quarter", "1899Q1"), ("quarter", "Total"), ("quarter", "2024 Q3"), ("months", None), ("months", ""),
    ("months", "-3"), ("months", "1000"), ("basis", "Calendar"), ("premium", "#REF!"), ("paid", "1.2.3"), ("paid", "(5"), ("incurred", ","),
    ("claims_open", "5-"), ("claims_reported", "1e3"), ("paid", ".5"), ("paid", "-5")])
def test_a_line_that_cannot_be_read_is_set_aside_whole(spark, field, text):
    rows = read(spark, line(), line(line_id=9, received_ts=dt.datetime(2026, 2, 2), **{field: text}))
    assert [(r.line_id, r.reason) for r in rows.where("reason is not null").collect()] == [(9, f"unreadable: {field}")]
    assert bordereaux.conformed_cells(rows).first().received_ts == dt.datetime(2026, 1, 1)  # it replaces nothing


def test_the_cell_received_last_counts_and_then_the_order_of_feeds(spark):
    cells = bordereaux.conformed_cells(read(spark, line()))
    from pyspark.sql import functions as F
    docs = cells.withColumn("doc_id", F.explode(F.array(F.lit(5), F.lit(7)))).withColumn("paid_loss", F.col("doc_id") * 1.0)
    first = cells.withColumn("paid_loss", F.lit(1.0))
    later = cells.withColumn("paid_loss", F.lit(9.0)).withColumn("received_ts", F.lit(dt.datetime(2026, 3, 3)))

    def paid(*feeds):
        return [r.paid_loss for r in bordereaux.combine_feeds(list(feeds)).collect()]
    assert paid(first, docs) == [1.0] and paid(docs, first) == [7.0] and paid(first, docs, later) == [9.0]
    assert paid(first.withColumn("evaluation_date", F.lit(dt.date(2024, 8, 1)))) == []
