"""Claim-ledger jobs: ledger checks, earned premium, triangles from transactions and reserves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import reserving
from tessera.operators import triangles as tri
from tessera.session import output_folder
from tessera.sources.tables import read_table, write_table

AS_OF = dt.date(2026, 6, 30)
SLICE = ["program", "risk_basis"]


def earned_premium_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earned premium, policies and policy-months per program and calendar quarter."""
    return reserving.earned_premium_by_quarter(read_table(spark, data_dir, "premium_months"))


def claim_ledger_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Ledger checks per program; unusable transactions are written to a quarantine table."""
    ledger = read_table(spark, data_dir, "claim_transactions")
    folder = output_folder(spark, "claim_ledger_quality", out_dir)
    write_table(reserving.ledger_quarantine(ledger), f"{folder}/quarantine")
    return reserving.ledger_quality(ledger, as_of)


def _triangles(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    ledger = read_table(spark, data_dir, "claim_transactions")
    premium = reserving.earned_premium_by_quarter(read_table(spark, data_dir, "premium_months"))
    return reserving.triangle_from_transactions(ledger, premium, as_of, SLICE)


def triangle_from_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               as_of: dt.date = AS_OF) -> DataFrame:
    """Whole job: cumulative quarterly triangles per program from the ledger and premium, published."""
    folder = output_folder(spark, "triangle_from_transactions", out_dir)
    return write_table(_triangles(spark, data_dir, as_of), folder)


def ledger_development_pattern(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Volume-weighted chain-ladder pattern of paid loss per program slice, from lag 0 of the ledger triangles."""
    return tri.development_pattern(_triangles(spark, data_dir, as_of), "paid_loss", 3, 1.0, SLICE)


def _project(triangle: DataFrame, pattern: DataFrame) -> DataFrame:
    edge = tri.right_edge(triangle, SLICE)
    return tri.project_ultimates(edge, pattern, "paid_loss", SLICE).select(
        *SLICE, "period_start", "dev_lag", "earned_premium", "paid_loss", "share", "ultimate_loss", "ultimate_lr",
        "reserve")


def reserve_projection(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Ledger to triangle to chain-ladder pattern to ultimates and reserves per program and accident quarter.

    Writes the triangle, the pattern and the projection as tables; each later
    step reads the table the step before wrote, so lineage stays short.
    """
    folder = output_folder(spark, "reserve_projection", out_dir)
    triangle = write_table(_triangles(spark, data_dir, as_of), f"{folder}/triangle")
    pattern = write_table(tri.development_pattern(triangle, "paid_loss", 3, 1.0, SLICE), f"{folder}/pattern")
    return write_table(_project(triangle, pattern), f"{folder}/projection")


def reserve_uncertainty(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Reserve per program and accident quarter with its standard error, from the tables of a reserve projection."""
    folder = output_folder(spark, "reserve_uncertainty", out_dir)
    projection = reserve_projection(spark, data_dir, folder, as_of)
    triangle, pattern = (spark.read.parquet(f"{folder}/{name}") for name in ("triangle", "pattern"))
    return reserving.reserve_uncertainty(projection, triangle, pattern, slice_cols=SLICE).select(
        *SLICE, "period_start", "dev_lag", "paid_loss", "ultimate_loss", "reserve", "standard_error")


def claim_frequency_by_program(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Claims per unit of premium, apart from loss per claim, at each evaluation of each accident quarter."""
    return reserving.claim_frequency(_triangles(spark, data_dir, as_of), SLICE)


def claim_settlement_curve(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of claims still open by months since their report, per program."""
    return reserving.settlement_curve(read_table(spark, data_dir, "claim_transactions"), as_of)


def ledger_reserve_movement(spark: SparkSession, data_dir: str, earlier: dt.date = dt.date(2025, 12, 31),
                            later: dt.date = AS_OF) -> DataFrame:
    """Change in projected ultimate loss and reserve per program and accident quarter between two as-of dates.

    Each date gets its own triangle and pattern; periods new at the later
    date have NULL earlier figures.
    """
    def at(as_of: dt.date, tag: str) -> DataFrame:
        triangle = _triangles(spark, data_dir, as_of)
        proj = _project(triangle, tri.development_pattern(triangle, "paid_loss", 3, 1.0, SLICE))
        return proj.select(*SLICE, "period_start", F.col("ultimate_loss").alias(f"{tag}_ultimate"),
                           F.col("reserve").alias(f"{tag}_reserve"), F.col("paid_loss").alias(f"{tag}_paid"))

    both = at(earlier, "earlier").join(at(later, "later"), [*SLICE, "period_start"], "right")
    return both.withColumns({
        "ultimate_movement": F.col("later_ultimate") - F.col("earlier_ultimate"),
        "reserve_movement": F.col("later_reserve") - F.col("earlier_reserve"),
        "paid_movement": F.col("later_paid") - F.col("earlier_paid"),
    })


def ultimate_loss_ratio_by_program(spark: SparkSession, data_dir: str, earlier: dt.date = dt.date(2025, 12, 31),
                                   later: dt.date = AS_OF) -> DataFrame:
    """Premium-weighted projected ultimate loss ratio per program and accident year, at two as-of dates.

    ratio = 100 * sum(ultimate loss) / sum(earned premium) over the accident
    quarters of the year that have both; ``change`` is the later ratio minus
    the earlier one.
    """
    def at(as_of: dt.date, tag: str) -> DataFrame:
        triangle = _triangles(spark, data_dir, as_of)
        proj = _project(triangle, tri.development_pattern(triangle, "paid_loss", 3, 1.0, SLICE))
        usable = proj.where(F.col("ultimate_loss").isNotNull() & F.col("earned_premium").isNotNull())
        per = usable.groupBy("program", F.year("period_start").alias("accident_year")).agg(
            F.sum("ultimate_loss").alias("_u"), F.sum("earned_premium").alias("_p"))
        return per.select("program", "accident_year",
                          F.try_divide(F.lit(100.0) * F.col("_u"), F.nullif(F.col("_p"), F.lit(0.0))).alias(tag))

    both = at(earlier, "earlier_lr").join(at(later, "later_lr"), ["program", "accident_year"], "full")
    return both.withColumn("change", F.col("later_lr") - F.col("earlier_lr"))


EARNED_PREMIUM_SQL = """
SELECT program, CAST(date_trunc('quarter', earned_month) AS DATE) AS period_start, sum(earned_premium),
       count(DISTINCT policy_id), count(*)
FROM (SELECT DISTINCT ON (policy_id, earned_month) * FROM premium_months)
GROUP BY ALL
"""

LEDGER_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) * FROM claim_transactions),
r AS (SELECT program, count(*) AS n, count(DISTINCT txn_id) AS k FROM claim_transactions GROUP BY ALL)
SELECT d.program, r.n, r.n - r.k,
       count(*) FILTER (WHERE amount IS NULL),
       count(*) FILTER (WHERE booked_date < accident_date),
       count(*) FILTER (WHERE booked_date > DATE '2026-06-30'),
       count(*) FILTER (WHERE txn_kind = 'payment' AND amount < 0),
       count(DISTINCT claim_id)
FROM d JOIN r USING (program) GROUP BY d.program, r.n, r.k
"""

TRIANGLE_FROM_TRANSACTIONS_SQL = """
WITH kept AS (
  SELECT *, CAST(date_trunc('quarter', accident_date) AS DATE) AS period_start
  FROM (SELECT DISTINCT ON (txn_id) * FROM claim_transactions) WHERE booked_date >= accident_date),
periods AS (SELECT DISTINCT program, risk_basis, period_start,
                   CAST(last_day(period_start + INTERVAL 2 MONTH) AS DATE) AS period_end FROM kept),
g AS (SELECT * FROM (SELECT p.*, CAST(last_day(p.period_end + INTERVAL (3 * q) MONTH) AS DATE) AS evaluation_date
                     FROM periods p, range(0, 60) t(q)) WHERE evaluation_date <= DATE '2026-06-30'),
j AS (SELECT g.*, k.claim_id, k.txn_id, k.txn_kind, coalesce(k.amount, 0) AS amount, k.booked_date, k.claim_status
      FROM g LEFT JOIN kept k ON k.program = g.program AND k.risk_basis = g.risk_basis
        AND k.period_start = g.period_start AND k.booked_date <= g.evaluation_date),
amt AS (SELECT program, risk_basis, period_start, period_end, evaluation_date,
               coalesce(sum(amount) FILTER (WHERE txn_kind IN ('payment', 'recovery')), 0) AS paid,
               coalesce(sum(amount) FILTER (WHERE txn_kind = 'case_reserve'), 0) AS cas,
               count(DISTINCT claim_id) AS claims
        FROM j GROUP BY ALL),
st AS (SELECT program, risk_basis, period_start, evaluation_date, claim_id,
              arg_max(claim_status, {'b': booked_date, 't': txn_id}) AS s
       FROM j WHERE claim_id IS NOT NULL GROUP BY ALL),
op AS (SELECT program, risk_basis, period_start, evaluation_date,
              count(*) FILTER (WHERE s IN ('open', 'reopened')) AS o FROM st GROUP BY ALL),
prem AS (SELECT program, CAST(date_trunc('quarter', earned_month) AS DATE) AS period_start, sum(earned_premium) AS ep
         FROM (SELECT DISTINCT ON (policy_id, earned_month) * FROM premium_months) GROUP BY ALL)
SELECT a.program, a.risk_basis, a.period_start, a.period_end, a.evaluation_date,
       CAST((year(a.evaluation_date) - year(a.period_end)) * 12 + month(a.evaluation_date) - month(a.period_end)
            AS INTEGER),
       p.ep, a.paid, a.paid + a.cas, CAST(a.claims AS DOUBLE), CAST(coalesce(o.o, 0) AS DOUBLE)
FROM amt a LEFT JOIN op o USING (program, risk_basis, period_start, evaluation_date)
LEFT JOIN prem p ON p.program = a.program AND p.period_start = a.period_start
"""

CLAIM_FREQUENCY_SQL = f"""
SELECT program, risk_basis, period_start, evaluation_date, lag, ep, claims, loss, claims / NULLIF(ep, 0), loss / NULLIF(claims, 0)
FROM ({TRIANGLE_FROM_TRANSACTIONS_SQL})
  t(program, risk_basis, period_start, period_end, evaluation_date, lag, ep, paid, loss, claims, open_claims)
"""

SETTLEMENT_CURVE_SQL = """
WITH t AS (
  SELECT program, claim_id, booked_date,
         count(*) FILTER (WHERE claim_status <> 'closed') OVER (
           PARTITION BY program, claim_id ORDER BY booked_date, txn_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
  FROM (SELECT DISTINCT ON (txn_id) * FROM claim_transactions)
  WHERE booked_date >= accident_date AND booked_date <= DATE '2026-06-30'),
c AS (SELECT program, min(booked_date) AS reported, min(booked_date) FILTER (WHERE later = 0) AS settled
      FROM t GROUP BY program, claim_id),
a AS (SELECT program, settled IS NOT NULL AS done, (year(e) - year(reported)) * 12 + month(e) - month(reported) AS age
      FROM (SELECT *, coalesce(settled, DATE '2026-06-30') AS e FROM c)),
g AS (SELECT program, unnest(range(max(age) + 1)) AS age FROM a GROUP BY program),
n AS (SELECT g.program, g.age, count(*) AS at_risk, count(*) FILTER (WHERE done AND a.age = g.age) AS settled
      FROM g JOIN a ON a.program = g.program AND a.age >= g.age GROUP BY ALL)
SELECT program, CAST(age AS INTEGER), at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY program ORDER BY age)
FROM n
"""
