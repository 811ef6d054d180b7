"""Tables behind the triangle charts: chart cells and the eight views.

Nothing is drawn; each view is the DataFrame a chart would plot.  Every
output keeps the slice columns, so all slices are processed together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import factor, pct
from tessera.operators import triangles as tri

SLICE = tri.SLICE

CHART_METRICS = [
    "paidLoss", "reportedLoss", "earnedPremium", "paidLossRatio", "reportedLossRatio", "paidAta",
    "reportedClaims", "openClaims",
]
"""Metric columns of a chart cell."""

VIEW_REQUIREMENTS = [
    ("heatmap", ["paidLoss"]),
    ("completeness", []),
    ("right_edge", ["paidLoss", "reportedLoss", "earnedPremium"]),
    ("atas", ["paidAta"]),
    ("growth_curve", ["paidLossRatio"]),
    ("sunset", ["paidLoss"]),
    ("mountain", ["paidLossRatio"]),
    ("ballistic", ["paidLoss", "reportedLoss"]),
]
"""The eight views and the chart metrics each one needs, in view order."""

VIEW_LABELS = [
    ("heatmap", "Development", "Paid loss heatmap"),
    ("completeness", "Data", "Field completeness"),
    ("right_edge", "Development", "Right edge"),
    ("atas", "Development", "Age-to-age factors"),
    ("growth_curve", "Loss ratio", "Growth curves"),
    ("sunset", "Development", "Sunset"),
    ("mountain", "Loss ratio", "Mountain"),
    ("ballistic", "Loss ratio", "Ballistic"),
]
"""Bundle order, group and label of each view."""

NAMED_METRICS: dict[str, Callable[[Sequence[str]], Column]] = {
    "Paid Loss": lambda slice_cols: F.col("paid_loss"),
    "Reported Loss": lambda slice_cols: F.col("reported_loss"),
    "Earned Premium": lambda slice_cols: F.col("earned_premium"),
    "Paid Loss Ratio": lambda slice_cols: pct("paid_loss", "earned_premium"),
    "Reported Loss Ratio": lambda slice_cols: pct("reported_loss", "earned_premium"),
    "Paid ATA": lambda slice_cols: factor(tri.later_value("paid_loss", 12, slice_cols), "paid_loss"),
    "Reported ATA": lambda slice_cols: factor(tri.later_value("reported_loss", 12, slice_cols), "reported_loss"),
}
"""Metrics by the name a view asks for.  Each is a column over cells with ``dev_lag``, and may look at other cells."""

VIEW_METRICS = {
    "heatmap": ["Paid Loss"],
    "atas": ["Paid ATA"],
    "growth_curve": ["Paid Loss Ratio"],
    "sunset": ["Paid Loss"],
    "mountain": ["Paid Loss Ratio"],
    "ballistic": ["Paid Loss", "Reported Loss"],
}
"""The metrics each view shows."""


def view_metrics(cells: DataFrame, views: Mapping[str, Sequence[str]] = VIEW_METRICS,
                 slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """One row per view, metric it names and cell, with the metric's ``value`` (also when NULL).

    Each metric is computed once, so it is the same in every view that names it.  An unknown name is an error.
    """
    names = sorted({name for wanted in views.values() for name in wanted})
    unknown = [name for name in names if name not in NAMED_METRICS]
    if unknown:
        raise ValueError(f"unknown metric: {', '.join(map(repr, unknown))}; known are {', '.join(NAMED_METRICS)}")
    values = tri.with_dev_lag(cells).select(*tri.cell_key(slice_cols), "dev_lag", *[
        NAMED_METRICS[name](slice_cols).cast("double").alias(f"_{k}") for k, name in enumerate(names)])
    shown = F.array(*[F.struct(F.lit(view).alias("view"), F.lit(name).alias("metric"), F.col(f"_{names.index(name)}").alias("value"))
                      for view, wanted in views.items() for name in wanted])
    return values.select(*tri.cell_key(slice_cols), "dev_lag", F.inline(shown)).select(
        "view", "metric", *tri.cell_key(slice_cols), "dev_lag", "value")


def _metric(value: Column, unit: str, field: str) -> Column:
    return F.struct(value.cast("double").alias("metric"), F.lit(unit).alias("unit"), F.lit(field).alias("field"))


def chart_cells(cells: DataFrame, resolution: int = 3, ata_step: int = 12,
                slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Full chart record per cell: lag, resolutions, amounts, ratios, paid factor, counts and field list."""
    lagged = tri.value_at_offset(tri.with_dev_lag(cells), "paid_loss", ata_step, "_next_paid", slice_cols)
    present = F.filter(F.array(
        F.when(F.col("paid_loss").isNotNull(), F.lit("paidLoss")),
        F.when(F.col("reported_loss").isNotNull(), F.lit("reportedLoss")),
        F.when(F.col("earned_premium").isNotNull(), F.lit("earnedPremium")),
        F.when(F.col("reported_claims").isNotNull(), F.lit("reportedClaims")),
        F.when(F.col("open_claims").isNotNull(), F.lit("openClaims")),
    ), lambda x: x.isNotNull())
    return lagged.select(
        *slice_cols,
        F.col("period_start").alias("periodStart"),
        F.col("evaluation_date").alias("evaluationDate"),
        F.col("dev_lag").alias("devLag"),
        F.lit(resolution).alias("experienceResolution"),
        F.lit(resolution).alias("evaluationResolution"),
        _metric(F.col("paid_loss"), "USD", "Paid Loss").alias("paidLoss"),
        _metric(F.col("reported_loss"), "USD", "Reported Loss").alias("reportedLoss"),
        _metric(F.col("earned_premium"), "USD", "Earned Premium").alias("earnedPremium"),
        _metric(pct("paid_loss", "earned_premium"), "%", "Paid LR").alias("paidLossRatio"),
        _metric(pct("reported_loss", "earned_premium"), "%", "Reported LR").alias("reportedLossRatio"),
        _metric(factor("_next_paid", "paid_loss"), "", "Paid ATA").alias("paidAta"),
        F.when(F.col("reported_claims").isNotNull(),
               _metric(F.col("reported_claims"), "N", "reportedClaims")).alias("reportedClaims"),
        F.when(F.col("open_claims").isNotNull(), _metric(F.col("open_claims"), "N", "openClaims")).alias("openClaims"),
        present.alias("fields"),
    )


def present_metrics(chart: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Chart metrics with at least one value per slice, and how many cells have one."""
    counts = chart.groupBy(*slice_cols).agg(*[F.count(F.col(f"{m}.metric")).alias(m) for m in CHART_METRICS])
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("cells")) for m in CHART_METRICS])
    return counts.select(*slice_cols, F.inline(pairs)).where(F.col("cells") > 0)


def available_views(present: DataFrame, slices: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """For every slice and view: supported, and the needed metrics that are absent (in order)."""
    have = present.groupBy(*slice_cols).agg(F.collect_set("metric").alias("_have"))
    views = F.array(*[F.struct(F.lit(v).alias("view"), F.array(*[F.lit(m) for m in need]).cast("array<string>")
                               .alias("_need")) for v, need in VIEW_REQUIREMENTS])
    per = slices.join(have, list(slice_cols), "left").select(*slice_cols, "_have", F.inline(views))
    missing = F.filter("_need", lambda m: ~F.coalesce(F.array_contains(F.col("_have"), m), F.lit(False)))
    return per.select(*slice_cols, "view", (F.size(missing) == 0).alias("supported"), missing.alias("missing"))


def view_heatmap(cells: DataFrame, lags: Sequence[int], metric: str = "paid_loss",
                 slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Period-by-lag matrix of a metric; column ``lag_N`` holds the cell at lag N."""
    pivoted = tri.with_dev_lag(cells).groupBy(*slice_cols, "period_start").pivot("dev_lag", list(lags)).agg(
        F.max(metric))
    return pivoted.select(*slice_cols, "period_start", *[F.col(str(g)).alias(f"lag_{g}") for g in lags])


def view_completeness(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Fields present in each cell, their number and their share of the five."""
    counted = tri.present_fields(tri.with_dev_lag(cells))
    return counted.select(*slice_cols, "period_start", "evaluation_date", "dev_lag", "present", "n_present",
                          (F.col("n_present") / F.lit(5.0)).alias("share"))


def view_right_edge(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Latest evaluation of each period with premium, losses and loss ratios."""
    edge = tri.right_edge(tri.with_dev_lag(cells), slice_cols)
    return tri.loss_ratios(edge).select(
        *slice_cols, "period_start", "evaluation_date", "dev_lag", "earned_premium", "paid_loss", "reported_loss",
        "paid_lr", "reported_lr")


def view_atas(cells: DataFrame, measure: str = "paid_loss", step: int = 12,
              slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Count, extremes and interpolated quartiles of the age-to-age factors per slice and lag."""
    factors = tri.age_to_age(tri.with_dev_lag(cells), measure, step, slice_cols).where(F.col("factor").isNotNull())
    q = F.percentile("factor", [0.25, 0.5, 0.75])
    return factors.groupBy(*slice_cols, "dev_lag").agg(
        F.count(F.lit(1)).alias("n"), F.min("factor").alias("min"), q.alias("_q"), F.max("factor").alias("max"),
    ).select(*slice_cols, "dev_lag", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")


def view_growth_curve(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """One series per period: paid loss ratio against lag."""
    return tri.with_dev_lag(cells).select(*slice_cols, "period_start", "dev_lag",
                                          pct("paid_loss", "earned_premium").alias("paid_lr"))


def view_sunset(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Paid loss and its increment since the period's previous evaluation."""
    inc = tri.increment(tri.with_dev_lag(cells), "paid_loss", "increment", slice_cols)
    return inc.select(*slice_cols, "period_start", "evaluation_date", "dev_lag", "paid_loss", "increment")


def view_mountain(cells: DataFrame, slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """One series per lag: paid loss ratio against period, numbered by period."""
    w = Window.partitionBy(*slice_cols, "dev_lag").orderBy("period_start")
    return tri.with_dev_lag(cells).select(
        *slice_cols, "dev_lag", "period_start", F.row_number().over(w).cast("int").alias("period_index"),
        pct("paid_loss", "earned_premium").alias("paid_lr"))


def view_ballistic(cells: DataFrame, x: str = "paid_loss", y: str = "reported_loss",
                   slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """Paid against reported loss for every cell."""
    return tri.with_dev_lag(cells).select(*slice_cols, "period_start", "dev_lag", x, y)


def view_bundle(cells: DataFrame, lags: Sequence[int], slice_cols: Sequence[str] = SLICE) -> DataFrame:
    """All eight views in one long table: view, order, group, label and each row as JSON."""
    views = {
        "heatmap": view_heatmap(cells, lags, slice_cols=slice_cols),
        "completeness": view_completeness(cells, slice_cols),
        "right_edge": view_right_edge(cells, slice_cols),
        "atas": view_atas(cells, slice_cols=slice_cols),
        "growth_curve": view_growth_curve(cells, slice_cols),
        "sunset": view_sunset(cells, slice_cols),
        "mountain": view_mountain(cells, slice_cols),
        "ballistic": view_ballistic(cells, slice_cols=slice_cols),
    }
    parts = []
    for order, (name, group, label) in enumerate(VIEW_LABELS, start=1):
        df = views[name]
        payload = F.struct(*[c for c in df.columns if c not in slice_cols])
        parts.append(df.select(F.lit(name).alias("view"), F.lit(order).alias("view_order"),
                               F.lit(group).alias("group"), F.lit(label).alias("label"), *slice_cols,
                               F.to_json(payload).alias("data")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
