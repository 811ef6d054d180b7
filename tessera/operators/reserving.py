"""Reserving from a claim ledger: cumulative triangles, ledger checks and earned premium.

Every cumulative measure of a triangle is built as per-quarter increments
(sums, first appearances, open/closed status changes) aggregated on
(slice, period, evaluation quarter), then a running sum over the period's
evaluations.  The per-period groups hold at most one row per quarter, so no
window ever holds more than the calendar; claims are never crossed with
evaluations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import dev_lag, month_index, quarter_end, quarter_start, safe_div
from tessera.operators.triangles import value_at_offset

OPEN_STATUSES = ["open", "reopened"]
PAID_KINDS = ["payment", "recovery"]
RESERVE_KINDS = ["case_reserve"]


def distinct_transactions(ledger: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per transaction id; re-delivered copies are identical, so any one serves."""
    return ledger.dropDuplicates([key])


def earned_premium_by_quarter(premium: DataFrame, by: Sequence[str] = ("program",)) -> DataFrame:
    """Earned premium per group and calendar quarter, repeated (policy, month) rows counted once.

    The de-duplication is an aggregate on (group, quarter, policy, month), so a
    hot program is combined map-side; cancellations (negative rows) net out.
    """
    months = premium.groupBy(*by, quarter_start("earned_month").alias("period_start"), "policy_id",
                             "earned_month").agg(F.first("earned_premium").alias("earned_premium"))
    return months.groupBy(*by, "period_start").agg(
        F.sum("earned_premium").alias("earned_premium"),
        F.count_distinct("policy_id").alias("policies"),
        F.count(F.lit(1)).alias("months"),
    )


def ledger_quality(ledger: DataFrame, as_of: dt.date, by: str = "program") -> DataFrame:
    """Per program: rows, repeats, missing amounts, impossible dates, late rows, negative payments, claims."""
    per_txn = ledger.groupBy(by, "txn_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("amount", ignorenulls=False).alias("amount"),
        F.first("booked_date").alias("booked_date"),
        F.first("accident_date").alias("accident_date"),
        F.first("txn_kind").alias("txn_kind"),
        F.first("claim_id").alias("claim_id"),
    )
    return per_txn.groupBy(by).agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("booked_date") < F.col("accident_date")).alias("booked_before_accident"),
        F.count_if(F.col("booked_date") > F.lit(as_of)).alias("after_as_of"),
        F.count_if((F.col("txn_kind") == "payment") & (F.col("amount") < 0)).alias("negative_payment"),
        F.count_distinct("claim_id").alias("claims"),
    )


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """Distinct transactions that cannot be used as they are, with the reason."""
    reason = (F.when(F.col("amount").isNull(), F.lit("null_amount"))
              .when(F.col("booked_date") < F.col("accident_date"), F.lit("booked_before_accident")))
    return distinct_transactions(ledger).withColumn("reason", reason).where(F.col("reason").isNotNull())


def _quarter_grid(periods: DataFrame, keys: Sequence[str], as_of: dt.date) -> DataFrame:
    """Every quarter end from each period's end (lag 0) to the as-of quarter end, inclusive."""
    last = F.lit(as_of)
    n = F.floor(F.months_between(F.last_day(last), F.col("period_end")) / 3).cast("int")
    return periods.where(F.col("period_end") <= last).select(
        *keys, "period_end", F.explode(F.sequence(F.lit(0), n)).alias("_q")).select(
        *keys, "period_end", F.last_day(F.add_months("period_end", F.col("_q") * 3)).alias("evaluation_date"))


def triangle_from_transactions(ledger: DataFrame, premium_by_quarter: DataFrame | None, as_of: dt.date,
                               slice_cols: Sequence[str] = ("program", "risk_basis"),
                               premium_key: Sequence[str] = ("program",)) -> DataFrame:
    """Cumulative quarterly triangles per slice and accident quarter, evaluated at each quarter end.

    paid = payments and recoveries booked by the evaluation; reported = paid
    plus case-reserve changes; reported claims = claims with any row by then;
    open claims = claims whose latest row by then is open or reopened.
    Repeated transactions count once, rows booked before their accident are
    dropped and a NULL amount adds 0.  Quiet quarters carry totals forward.
    """
    keys = [*slice_cols, "period_start"]
    tx = distinct_transactions(ledger).where(F.col("booked_date") >= F.col("accident_date")).select(
        *slice_cols, quarter_start("accident_date").alias("period_start"), "claim_id", "txn_id", "booked_date",
        "txn_kind", F.coalesce("amount", F.lit(0.0)).alias("amount"), "claim_status",
        quarter_end(quarter_start("booked_date")).alias("evaluation_date"))

    amounts = tx.groupBy(*keys, "evaluation_date").agg(
        F.sum(F.when(F.col("txn_kind").isin(PAID_KINDS), F.col("amount")).otherwise(0.0)).alias("_paid"),
        F.sum(F.when(F.col("txn_kind").isin(RESERVE_KINDS), F.col("amount")).otherwise(0.0)).alias("_case"))

    status = tx.groupBy(*keys, "claim_id", "evaluation_date").agg(
        F.max_by(F.col("claim_status").isin(OPEN_STATUSES), F.struct("booked_date", "txn_id")).alias("_open"))
    claim_w = Window.partitionBy(*keys, "claim_id").orderBy("evaluation_date")
    status = status.withColumns({
        "_first": (F.row_number().over(claim_w) == 1).cast("long"),
        "_delta": F.col("_open").cast("long") - F.coalesce(F.lag("_open").over(claim_w).cast("long"), F.lit(0)),
    })
    claims = status.groupBy(*keys, "evaluation_date").agg(
        F.sum("_first").alias("_new_claims"), F.sum("_delta").alias("_open_delta"))

    periods = tx.select(*keys).distinct().withColumn("period_end", quarter_end("period_start"))
    grid = _quarter_grid(periods, keys, as_of)
    filled = (grid.join(amounts, [*keys, "evaluation_date"], "left")
              .join(claims, [*keys, "evaluation_date"], "left"))
    running = Window.partitionBy(*keys).orderBy("evaluation_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = filled.select(
        *keys, "period_end", "evaluation_date",
        F.sum(F.coalesce("_paid", F.lit(0.0))).over(running).alias("paid_loss"),
        F.sum(F.coalesce(F.col("_paid") + F.col("_case"), F.lit(0.0))).over(running).alias("_reported"),
        F.sum(F.coalesce("_new_claims", F.lit(0))).over(running).cast("double").alias("reported_claims"),
        F.sum(F.coalesce("_open_delta", F.lit(0))).over(running).cast("double").alias("open_claims"),
    ).withColumnRenamed("_reported", "reported_loss")
    cum = cum.withColumn("dev_lag", dev_lag("period_end", "evaluation_date"))
    if premium_by_quarter is not None:
        prem = premium_by_quarter.select(*premium_key, "period_start", "earned_premium")
        cum = cum.join(prem, [*premium_key, "period_start"], "left")
    else:
        cum = cum.withColumn("earned_premium", F.lit(None).cast("double"))
    return cum.select(*slice_cols, "period_start", "period_end", "evaluation_date", "dev_lag", "earned_premium",
                      "paid_loss", "reported_loss", "reported_claims", "open_claims")


def claim_frequency(triangle: DataFrame, slice_cols: Sequence[str] = ("program", "risk_basis")) -> DataFrame:
    """Reported claims per unit of premium and reported loss per claim, for every cell of ``triangle``."""
    return triangle.select(
        *slice_cols, "period_start", "evaluation_date", "dev_lag", "earned_premium", "reported_claims", "reported_loss",
        safe_div("reported_claims", "earned_premium").alias("frequency"),
        safe_div("reported_loss", "reported_claims").alias("severity"))


def settlement_curve(ledger: DataFrame, as_of: dt.date, by: str = "program") -> DataFrame:
    """Share of claims still open by months since their report (the Kaplan-Meier estimate), per group.

    A claim is settled on the first row from which on all its rows are closed; one that isn't settled by ``as_of``
    counts as at risk up to its age then, and no further.  After one row per claim, everything is bounded by the
    number of months.
    """
    rows = distinct_transactions(ledger).where(
        (F.col("booked_date") >= F.col("accident_date")) & (F.col("booked_date") <= F.lit(as_of)))
    place = F.struct("booked_date", "txn_id")
    last_open = F.max(F.when(F.col("claim_status") != "closed", place)).over(Window.partitionBy(by, "claim_id"))
    closing = F.col("_last_open").isNull() | (place > F.col("_last_open"))
    claims = rows.withColumn("_last_open", last_open).groupBy(by, "claim_id").agg(
        F.min("booked_date").alias("_reported"), F.min(F.when(closing, F.col("booked_date"))).alias("_settled"))
    age = month_index(F.coalesce("_settled", F.lit(as_of))) - month_index("_reported")
    leaving = claims.groupBy(by, age.cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("_leaving"), F.count("_settled").alias("_settled"))
    ages = leaving.groupBy(by).agg(F.max("age").alias("_oldest")).select(
        by, F.explode(F.sequence(F.lit(0), F.col("_oldest"))).alias("age"))
    older = Window.partitionBy(by).orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.partitionBy(by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    counted = ages.join(leaving, [by, "age"], "left").select(
        by, "age", F.sum(F.coalesce("_leaving", F.lit(0))).over(older).alias("at_risk"),
        F.coalesce("_settled", F.lit(0)).alias("settled"))
    return counted.withColumn("open_share", F.product(1 - F.col("settled") / F.col("at_risk")).over(younger))


def _residual_spreads(triangle: DataFrame, pattern: DataFrame, measure: str, step: int,
                      slice_cols: Sequence[str]) -> DataFrame:
    """Per slice an array over its lags in order: factor, volume behind it and the spread of its residuals."""
    paired = value_at_offset(triangle, measure, step, "_next", slice_cols).where(
        F.col(measure).isNotNull() & F.col("_next").isNotNull()).join(
        pattern.select(*slice_cols, "dev_lag", "factor"), [*slice_cols, "dev_lag"])
    value, residual = F.col(measure), F.col("_next") - F.col("factor") * F.col(measure)
    per_lag = paired.groupBy(*slice_cols, "dev_lag", "factor").agg(
        F.sum(value).alias("volume"), F.count_if(value > 0).alias("n"),
        F.sum(F.when(value > 0, residual * residual / value)).alias("squares"))
    ordered = per_lag.groupBy(*slice_cols).agg(
        F.array_sort(F.collect_list(F.struct("dev_lag", "factor", "volume", "n", "squares"))).alias("_lags"))

    def spread(done: Column, lag: Column) -> Column:
        before, last = (F.try_element_at(done, F.lit(k))["spread"] for k in (-2, -1))
        single = F.when(before == 0, F.lit(0.0)).when(
            before.isNotNull() & last.isNotNull(), F.least(before, last, F.try_divide(last * last, before)))
        return F.when(lag["n"] > 1, F.try_divide(lag["squares"], lag["n"] - 1)).when(lag["n"] == 1, single)

    none = F.array().cast("array<struct<dev_lag:int,factor:double,volume:double,spread:double>>")
    return ordered.select(*slice_cols, F.aggregate("_lags", none, lambda done, lag: F.concat(done, F.array(F.struct(
        lag["dev_lag"].alias("dev_lag"), lag["factor"].alias("factor"), lag["volume"].alias("volume"),
        spread(done, lag).alias("spread"))))).alias("_lags"))


def reserve_uncertainty(projection: DataFrame, triangle: DataFrame, pattern: DataFrame, measure: str = "paid_loss",
                        step: int = 3, slice_cols: Sequence[str] = ("program", "risk_basis")) -> DataFrame:
    """``projection`` with the standard error of each period's reserve, after Mack's chain-ladder formula (1993).

    The error sums, over the steps a period still has to go, how far past periods strayed from the factor
    (process) and how little volume the factor rests on (estimation).  A lag seen in one period only has no spread
    of its own and takes one from the two lags before.  Null where a factor, volume or amount isn't positive, or
    where a spread is missing.  The lags of a slice are an array of at most one entry a quarter.
    """
    def ahead(sofar: Column, lag: Column) -> Column:
        usable = (lag["factor"] > 0) & (sofar["amount"] > 0) & (lag["volume"] > 0)
        part = F.when(usable, F.try_divide(lag["spread"], lag["factor"] * lag["factor"]) * (
            F.try_divide(F.lit(1.0), sofar["amount"]) + F.try_divide(F.lit(1.0), lag["volume"])))
        return F.struct((sofar["amount"] * lag["factor"]).alias("amount"), (sofar["variance"] + part).alias("variance"))

    spreads = _residual_spreads(triangle, pattern, measure, step, slice_cols)
    rows = projection.join(spreads, list(slice_cols), "left")
    to_go = F.filter(F.coalesce("_lags", F.array()), lambda lag: lag["dev_lag"] >= F.col("dev_lag"))
    start = F.struct(F.col(measure).alias("amount"), F.lit(0.0).alias("variance")).cast(
        "struct<amount:double,variance:double>")
    variance = F.aggregate(to_go, start, ahead)["variance"]
    return rows.withColumn("standard_error", F.round(F.col("ultimate_loss") * F.sqrt(variance), 2)).withColumn(
        "reserve", F.round("reserve", 2)).drop("_lags")
