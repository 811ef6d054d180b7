"""Loss-triangle operators over wide cells.

A cell is one row: slice columns (``cedent``, ``risk_basis`` by default), the
three dates ``period_start``, ``period_end``, ``evaluation_date`` and one
nullable double per measure.  A missing cell is a missing row and a missing
field is NULL, never 0.  Per-period work (factors, increments) uses windows
partitioned by slice and period: such a group holds one period's evaluations,
so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import dev_lag, factor, month_end_shift, pct, safe_div
from tessera.sources.schemas import MEASURES

SLICE = ["cedent", "risk_basis"]
DATES = ["period_start", "period_end", "evaluation_date"]
MONEY = ["earned_premium", "paid_loss", "reported_loss"]
COUNTS = ["reported_claims", "open_claims"]
PRESENT_ORDER = ["paid_loss", "reported_loss", "earned_premium", "reported_claims", "open_claims"]
"""Base fields in the order a cell lists the ones it has."""


def cell_key(slice_cols: Sequence[str] = SLICE) -> list[str]:
    return [*slice_cols, *DATES]


def with_dev_lag(cells: DataFrame, name: str = "dev_lag") -> DataFrame:
    """Add whole months from period end to evaluation (year * 12 + month, day ignored)."""
    return cells.withColumn(name, dev_lag("period_end", "evaluation_date"))


def round_measures(cells: DataFrame, digits: Mapping[str, int] | None = None) -> DataFrame:
    """Round money to 2 places and claim counts to 1, half away from zero; NULL stays NULL."""
    digits = digits or {**{m: 2 for m in MONEY}, **{c: 1 for c in COUNTS}}
    return cells.withColumns({m: F.round(F.col(m), d) for m, d in digits.items() if m in cells.columns})


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row that is greatest on ``order``.

    A grouped ``max_by`` is combined map-side, so repeated keys never gather in one task.
    """
    pick = F.max_by(F.struct(*values), F.struct(*order)).alias("_v")
    return rows.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def rejected_submissions(cells: DataFrame) -> DataFrame:
    """Submitted rows that cannot be merged: evaluated before their period ends."""
    return cells.where(F.col("evaluation_date") < F.col("period_end")).withColumn(
        "reason", F.lit("evaluation_before_period_end"))


def current_cells(submissions: DataFrame, slice_cols: Sequence[str] = SLICE, with_row_id: bool = False) -> DataFrame:
    """Merge submitted cells into the current table: the latest submission per cell wins.

    Latest means greatest ``received_ts``, then greatest ``cell_row_id``.
    Rows evaluated before their period end are left out (see
    :func:`rejected_submissions`).  The merge is idempotent and order-free,
    so it can be re-run over the union of the current table and a new batch, if that
    table was made ``with_row_id``, which decides between equal times.
    """
    valid = submissions.where(F.col("evaluation_date") >= F.col("period_end"))
    seq = ["received_ts", "cell_row_id"] if "cell_row_id" in submissions.columns else ["received_ts"]
    kept = [*MEASURES, "received_ts", *(["cell_row_id"] if with_row_id else [])]
    merged = latest_per_key(valid, cell_key(slice_cols), seq, kept)
    return round_measures(merged).select(*cell_key(slice_cols), *kept)


def merge_cells(current: DataFrame, batch: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Upsert a batch of submissions into an existing current-cell table."""
    cols = [*cell_key(slice_cols), *MEASURES, "received_ts", "cell_row_id"]
    return current_cells(current.select(*cols).unionByName(batch.select(*cols)), slice_cols, with_row_id=True)


def as_of(cells: DataFrame, date: dt.date | str) -> DataFrame:
    """Cells evaluated on or before ``date`` (inclusive); idempotent."""
    return cells.where(F.col("evaluation_date") <= F.lit(date).cast("date"))


def mask_fields_before(cells: DataFrame, fields: Sequence[str], date: dt.date | str) -> DataFrame:
    """Blank ``fields`` where the evaluation is before ``date``; every cell is kept."""
    before = F.col("evaluation_date") < F.lit(date).cast("date")
    return cells.withColumns({f: F.when(~before, F.col(f)) for f in fields})


def loss_ratios(cells: DataFrame) -> DataFrame:
    """Paid and reported loss as a percentage of earned premium (NULL on a zero premium)."""
    return cells.withColumns({
        "paid_lr": pct("paid_loss", "earned_premium"),
        "reported_lr": pct("reported_loss", "earned_premium"),
    })


def floor_measure(cells: DataFrame, field: str, floor: Column, out: str, digits: int = 2) -> DataFrame:
    """``max(field, floor)`` rounded, where both exist; ``field`` itself when the floor is NULL."""
    floored = (F.when(F.col(field).isNull(), F.lit(None).cast("double"))
               .when(floor.isNull(), F.col(field))
               .otherwise(F.round(F.greatest(F.col(field), floor), digits)))
    return cells.withColumn(out, floored)


def open_claim_share(cells: DataFrame) -> DataFrame:
    """Share of reported claims still open, for cells with claim counts."""
    return cells.where(F.col("reported_claims").isNotNull()).withColumn(
        "open_share", safe_div("open_claims", "reported_claims"))


def present_fields(cells: DataFrame, fields: Sequence[str] = PRESENT_ORDER,
                   out: str = "present", count: str = "n_present") -> DataFrame:
    """List (in the given order) and count the non-NULL base fields of each cell."""
    listed = F.filter(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull())
    return cells.withColumn(out, listed).withColumn(count, F.size(out).cast("int"))


def _period_window(slice_cols: Sequence[str]) -> Window:
    return Window.partitionBy(*slice_cols, "period_start").orderBy("dev_lag")


def value_at_offset(cells: DataFrame, measure: str, months: int, out: str,
                    slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Attach ``measure`` of the same period's cell at exactly ``dev_lag + months``, or NULL.

    A range frame of ``[months, months]`` over ``dev_lag`` looks up that exact
    lag, so gaps are never skipped over the way a positional ``lead`` would.
    Needs a ``dev_lag`` column.
    """
    return cells.withColumn(out, later_value(measure, months, slice_cols))


def later_value(measure: str, months: int, slice_cols: Sequence[str] = SLICE) -> Column:
    """The column behind :func:`value_at_offset`."""
    return F.max(measure).over(_period_window(slice_cols).rangeBetween(months, months))


def age_to_age(cells: DataFrame, measure: str = "paid_loss", step: int = 12,
               slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Factor ``value(lag + step) / value(lag)`` stored on the earlier cell; NULL on a missing or zero value."""
    with_next = value_at_offset(cells, measure, step, "next_value", slice_cols)
    return with_next.withColumn("value", F.col(measure)).withColumn("factor", factor("next_value", "value"))


def cell_at_offset(cells: DataFrame, months: int, measures: Sequence[str],
                   slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Attach the same period's ``measures`` and evaluation date at exactly ``dev_lag + months``."""
    frame = _period_window(slice_cols).rangeBetween(months, months)
    return cells.withColumns({f"later_{m}": F.max(m).over(frame) for m in ["evaluation_date", *measures]})


def increment(cells: DataFrame, measure: str = "paid_loss", out: str = "increment",
              slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """``measure`` minus its value at the period's previous existing lag, whatever the gap."""
    return cells.withColumn(out, F.col(measure) - F.lag(measure).over(_period_window(slice_cols)))


def period_grid(slices: DataFrame, first: dt.date, n_periods: int, lags: Sequence[int],
                as_of_date: dt.date) -> DataFrame:
    """Every expected (period, lag) per slice: quarterly periods from ``first``, month-end evaluations.

    ``slices`` holds the distinct slice rows; the grid adds periods x lags
    (a fixed, small number) to each, so it grows only with the slices.
    """
    idx = F.explode(F.sequence(F.lit(0), F.lit(n_periods - 1))).alias("_i")
    lag = F.explode(F.array(*[F.lit(int(g)) for g in lags])).alias("dev_lag")
    periods = slices.select("*", idx).withColumn("period_start", F.add_months(F.lit(first), F.col("_i") * 3))
    periods = periods.withColumn("period_end", F.last_day(F.add_months("period_start", 2))).drop("_i")
    grid = periods.select("*", lag).withColumn("evaluation_date", month_end_shift("period_end", F.col("dev_lag")))
    return grid.where(F.col("evaluation_date") <= F.lit(as_of_date))


def triangle_summary(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Per slice: cells, distinct periods and lags, possible cells and the distinct field counts."""
    counted = present_fields(with_dev_lag(cells), MEASURES)
    return counted.groupBy(*slice_cols).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("period_start").alias("periods"),
        F.count_distinct("dev_lag").alias("lags"),
        F.sort_array(F.collect_set("n_present")).alias("field_counts"),
    ).select(*slice_cols, "cells", "periods", "lags", (F.col("periods") * F.col("lags")).alias("possible"),
             "field_counts")


def distinct_dev_lags(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Distinct development lags per slice with the number of cells at each."""
    return with_dev_lag(cells).groupBy(*slice_cols, "dev_lag").agg(F.count(F.lit(1)).alias("cells"))


def development_pattern(cells: DataFrame, measure: str = "paid_loss", step: int = 3, tail: float = 1.0,
                        slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Volume-weighted chain ladder: factor, cumulative factor and share of ultimate per slice and lag.

    factor = sum(value at lag + step) / sum(value at lag) over periods with
    both values; cum_factor = tail x product of the non-NULL factors at this
    and all greater lags; share = 1 / cum_factor.  The per-lag table is tiny
    (slices x lags), so the cumulative product is a window over it.
    """
    lagged = cells if "dev_lag" in cells.columns else with_dev_lag(cells)
    paired = value_at_offset(lagged, measure, step, "_next", slice_cols)
    both = F.col(measure).isNotNull() & F.col("_next").isNotNull()
    per_lag = paired.groupBy(*slice_cols, "dev_lag").agg(
        F.count_if(both).alias("pairs"),
        F.sum(F.when(both, F.col("_next"))).alias("_later"),
        F.sum(F.when(both, F.col(measure))).alias("_earlier"),
    )
    per_lag = per_lag.withColumn("factor", F.when(F.col("pairs") > 0, safe_div("_later", "_earlier")))
    rest = Window.partitionBy(*slice_cols).orderBy(F.col("dev_lag").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = F.lit(float(tail)) * F.coalesce(F.product("factor").over(rest), F.lit(1.0))
    return per_lag.withColumn("cum_factor", cum).select(
        *slice_cols, "dev_lag", "pairs", "factor", "cum_factor", safe_div(F.lit(1.0), "cum_factor").alias("share"))


def right_edge(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Latest evaluation of each period (not a filter on the overall latest date)."""
    values = [c for c in cells.columns if c not in (*slice_cols, "period_start")]
    return latest_per_key(cells, [*slice_cols, "period_start"], ["evaluation_date"], values)


def project_ultimates(edge: DataFrame, pattern: DataFrame, measure: str = "paid_loss",
                      slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Ultimate loss, ultimate loss ratio and reserve from each period's latest cell and the pattern."""
    joined = edge.join(pattern.select(*slice_cols, "dev_lag", "share"), [*slice_cols, "dev_lag"], "left")
    ultimate = F.try_divide(F.col(measure), F.col("share"))
    return joined.withColumn("ultimate_loss", ultimate).withColumns({
        "ultimate_lr": pct("ultimate_loss", "earned_premium"),
        "reserve": F.col("ultimate_loss") - F.col(measure),
    })


def field_differences(versions: DataFrame, keys: Sequence[str], fields: Sequence[str], left: str, right: str,
                      tolerance: float = 0.01) -> DataFrame:
    """Field-by-field comparison of two versions of each keyed row, which are struct columns of ``versions``.

    One row per key and field where at least one side has a value; status is
    'equal', 'different', 'left_only' or 'right_only'.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{left}.{f}").cast("double").alias("left_value"),
                               F.col(f"{right}.{f}").cast("double").alias("right_value")) for f in fields])
    lv, rv = F.col("left_value"), F.col("right_value")
    status = (F.when(lv.isNotNull() & rv.isNotNull() & (F.abs(lv - rv) <= tolerance), "equal")
              .when(lv.isNotNull() & rv.isNotNull(), "different")
              .when(lv.isNotNull(), "left_only").otherwise("right_only"))
    return versions.select(*keys, F.inline(pairs)).where(lv.isNotNull() | rv.isNotNull()).withColumn("status", status)


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], fields: Sequence[str],
              tolerance: float = 0.01) -> DataFrame:
    """:func:`field_differences` of two tables; a row that one of them lacks counts as all NULL."""
    both = left.select(*keys, F.struct(*fields).alias("_left")).join(
        right.select(*keys, F.struct(*fields).alias("_right")), list(keys), "full")
    return field_differences(both, keys, fields, "_left", "_right", tolerance)


def custom_metrics(df: DataFrame, metrics: Mapping[str, Callable[[DataFrame], Column]]) -> DataFrame:
    """Add caller-defined metrics; each function gets the DataFrame and returns a Column."""
    out = df
    for name, fn in metrics.items():
        out = out.withColumn(name, fn(out))
    return out


def lag_gaps(cells: DataFrame, slice_cols: Sequence[str] = SLICE, step: int = 3) -> DataFrame:
    """Per slice: multiples of ``step`` strictly between each period's smallest and largest lag that are missing.

    Cells evaluated before their period end are ignored.  The period window and
    the aggregate share one shuffle on (slice, period_start).
    """
    lagged = with_dev_lag(cells.where(F.col("evaluation_date") >= F.col("period_end")))
    period = Window.partitionBy(*slice_cols, "period_start")
    bounded = lagged.withColumns({"_lo": F.min("dev_lag").over(period), "_hi": F.max("dev_lag").over(period)})
    inside = (F.col("dev_lag") > F.col("_lo")) & (F.col("dev_lag") < F.col("_hi")) & (F.col("dev_lag") % step == 0)
    per_period = bounded.groupBy(*slice_cols, "period_start").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count_distinct(F.when(inside, F.col("dev_lag"))).alias("_present"))
    expected = F.floor((F.col("_hi") - 1) / step) - F.floor(F.col("_lo") / step)
    gaps = F.greatest(F.lit(0), expected - F.col("_present")).cast("long")
    return per_period.groupBy(*slice_cols).agg(F.sum(gaps).alias("lag_gaps"))


def backtest(cells: DataFrame, known: dt.date | str, horizon: int = 12, measure: str = "paid_loss",
             slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Project each period ``horizon`` months ahead from what was known at a date, and compare with what came.

    The pattern and the latest cell of each period come from cells evaluated on or before ``known``; later cells give
    ``actual`` only.  ``error`` is actual less expected, ``ratio`` actual over expected.
    """
    before = with_dev_lag(as_of(cells, known))
    pattern = development_pattern(before, measure, slice_cols=slice_cols).select(*slice_cols, "dev_lag", "share")
    ahead = pattern.select(*slice_cols, (F.col("dev_lag") - horizon).alias("dev_lag"), F.col("share").alias("share_ahead"))
    later = with_dev_lag(cells).groupBy(*slice_cols, "period_start", (F.col("dev_lag") - horizon).alias("dev_lag")).agg(
        F.max(measure).alias("actual"))
    rows = right_edge(before, slice_cols).join(pattern, [*slice_cols, "dev_lag"], "left").join(
        ahead, [*slice_cols, "dev_lag"], "left").join(later, [*slice_cols, "period_start", "dev_lag"], "left")
    rows = rows.withColumn("expected", safe_div(F.col(measure) * F.col("share_ahead"), "share"))
    return rows.withColumns({"error": F.col("actual") - F.col("expected"), "ratio": safe_div("actual", "expected")})
