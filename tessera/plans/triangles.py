"""Loss-triangle jobs over submitted wide cells (``triangle_cells``) and nested documents.

'Current cells' are the merged submissions: per cell key the latest
submission wins (see :func:`upsert_triangle_cells`).  Every job below starts
from them, processes every slice, and returns one DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div
from tessera.operators import bordereaux
from tessera.operators import triangles as tri
from tessera.operators import views
from tessera.session import output_folder
from tessera.sources import triangle_files as files
from tessera.sources.schemas import MEASURES
from tessera.sources.tables import read_table, write_table

SLICE = tri.SLICE
KEY = tri.cell_key()
LAGS = list(range(3, 37, 3))
FIRST_PERIOD = dt.date(2023, 1, 1)
AS_OF = dt.date(2026, 6, 30)


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triangle_cells")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cells of the submitted triangles."""
    return tri.current_cells(submissions(spark, data_dir))


def upsert_triangle_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          existing: str | None = None) -> DataFrame:
    """Merge submissions into the current cell table; quarantine rows evaluated before period end.

    With ``existing`` (a path of an earlier current table) the submissions are
    merged into it.  The merge is idempotent, so re-running after a stop never
    duplicates a cell: the new table is written to a fresh folder and replaces
    nothing until it is complete.
    """
    folder = output_folder(spark, "upsert_triangle_cells", out_dir)
    subs = submissions(spark, data_dir)
    merged = (tri.merge_cells(spark.read.parquet(existing), subs) if existing
              else tri.current_cells(subs, with_row_id=True))
    write_table(tri.rejected_submissions(subs), f"{folder}/quarantine")
    return write_table(merged, f"{folder}/current").drop("cell_row_id")


def as_of_filter(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Current cells evaluated on or before ``date``."""
    return tri.as_of(current(spark, data_dir), date).drop("received_ts")


def mask_claim_counts_before(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Claim counts blanked for evaluations before ``date``; every cell kept."""
    masked = tri.mask_fields_before(current(spark, data_dir), ["reported_claims", "open_claims"], date)
    return masked.select(*SLICE, "period_start", "evaluation_date", "reported_claims", "open_claims")


def loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and reported loss ratios (percent of earned premium) per current cell."""
    return tri.loss_ratios(current(spark, data_dir)).select(
        *SLICE, "period_start", "evaluation_date", "paid_lr", "reported_lr")


def case_reserve_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-defined metrics on cells: case reserve and its share of reported loss."""
    metrics = {
        "case_reserve": lambda df: F.col("reported_loss") - F.col("paid_loss"),
        "reserve_share": lambda df: safe_div("case_reserve", "reported_loss"),
    }
    return tri.custom_metrics(current(spark, data_dir), metrics).select(
        *SLICE, "period_start", "evaluation_date", "case_reserve", "reserve_share")


def floor_reported_loss(spark: SparkSession, data_dir: str, factor: float = 1.02) -> DataFrame:
    """Reported loss floored at paid loss x ``factor`` (rounded to cents), with a raised flag."""
    floored = tri.floor_measure(current(spark, data_dir), "reported_loss", F.col("paid_loss") * F.lit(factor),
                                "floored_reported")
    return floored.select(*SLICE, "period_start", "evaluation_date", "paid_loss", "reported_loss",
                          "floored_reported", (~F.col("floored_reported").eqNullSafe(F.col("reported_loss")))
                          .alias("raised"))


def open_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open share of reported claims for cells with claim counts."""
    return tri.open_claim_share(tri.with_dev_lag(current(spark, data_dir))).select(
        *SLICE, "period_start", "dev_lag", "reported_claims", "open_claims", "open_share")


def distinct_dev_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct development lags per slice with their cell counts."""
    return tri.distinct_dev_lags(current(spark, data_dir))


def triangle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice: cells, periods, lags, possible cells and distinct field counts."""
    return tri.triangle_summary(current(spark, data_dir))


def period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected periods and evaluations per slice up to the as-of date, with presence flags."""
    subs = submissions(spark, data_dir)
    grid = tri.period_grid(subs.select(*SLICE).distinct(), FIRST_PERIOD, 12, LAGS, AS_OF)
    have = current(spark, data_dir).select(*SLICE, "period_start", "evaluation_date").distinct().withColumn(
        "present", F.lit(True))
    joined = grid.join(have, [*SLICE, "period_start", "evaluation_date"], "left")
    return joined.select(*SLICE, "period_start", "period_end", "dev_lag", "evaluation_date",
                         F.coalesce("present", F.lit(False)).alias("present"))


def age_to_age_factors(spark: SparkSession, data_dir: str, step: int = 12) -> DataFrame:
    """Paid factor to exactly ``step`` months later, on the earlier cell."""
    return tri.age_to_age(tri.with_dev_lag(current(spark, data_dir)), "paid_loss", step).select(
        *SLICE, "period_start", "dev_lag", "value", "next_value", "factor")


def cell_at_offset(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Each cell with the same period's paid, reported and evaluation date ``months`` later."""
    out = tri.cell_at_offset(tri.with_dev_lag(current(spark, data_dir)), months, ["paid_loss", "reported_loss"])
    return out.select(*SLICE, "period_start", "dev_lag", "paid_loss", "reported_loss", "later_evaluation_date",
                      "later_paid_loss", "later_reported_loss")


def development_pattern(spark: SparkSession, data_dir: str, step: int = 3, tail: float = 1.0) -> DataFrame:
    """Volume-weighted chain-ladder pattern of paid loss per slice and lag."""
    return tri.development_pattern(current(spark, data_dir), "paid_loss", step, tail)


def project_ultimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate paid loss, loss ratio and reserve per period from its latest cell and the pattern."""
    cells = current(spark, data_dir)
    edge = tri.right_edge(tri.with_dev_lag(cells))
    out = tri.project_ultimates(edge, tri.development_pattern(cells, "paid_loss", 3, 1.0))
    return out.select(*SLICE, "period_start", "evaluation_date", "dev_lag", "paid_loss", "share", "ultimate_loss",
                      "ultimate_lr", "reserve")


def reconcile_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against latest submission of each cell, field by field."""
    subs = submissions(spark, data_dir)
    seq = F.struct("received_ts", "cell_row_id")
    versions = subs.groupBy(*KEY).agg(F.min_by(F.struct(*MEASURES), seq).alias("_first"),
                                      F.max_by(F.struct(*MEASURES), seq).alias("_last"))
    return tri.field_differences(versions, KEY, MEASURES, "_first", "_last", 0.01)


def _latest_unfiltered(subs: DataFrame) -> DataFrame:
    return tri.latest_per_key(subs, KEY, ["received_ts", "cell_row_id"], [*MEASURES, "cell_row_id"])


def validate_triangle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule breaches per slice; current cells breaking a rule go to a quarantine table.

    Rules: duplicate submissions, evaluation before period end, reported
    below paid, open above reported claims, premium varying within a period,
    and gaps in a period's quarterly lags.
    """
    folder = output_folder(spark, "validate_triangle", out_dir)
    subs = submissions(spark, data_dir)
    dupes = subs.groupBy(*SLICE).agg(
        (F.count(F.lit(1)) - F.count_distinct(*[c for c in KEY if c not in SLICE])).alias("duplicate_cells"))
    cur = _latest_unfiltered(subs)
    rules = {
        "eval_before_end": F.col("evaluation_date") < F.col("period_end"),
        "reported_below_paid": F.col("reported_loss") < F.col("paid_loss"),
        "open_above_reported": F.col("open_claims") > F.col("reported_claims"),
    }
    flagged = cur.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in rules.items()})
    counts = flagged.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("cells"),
                                         *[F.count_if(F.col(k)).alias(k) for k in rules])
    premium = cur.groupBy(*SLICE, "period_start").agg(F.count_distinct("earned_premium").alias("_p")).groupBy(
        *SLICE).agg(F.count_if(F.col("_p") > 1).alias("premium_varies"))
    gaps = tri.lag_gaps(cur)
    report = (counts.join(dupes, SLICE, "left").join(premium, SLICE, "left").join(gaps, SLICE, "left")
              .select(*SLICE, "cells", F.coalesce("duplicate_cells", F.lit(0)).alias("duplicate_cells"),
                      *rules, F.coalesce("premium_varies", F.lit(0)).cast("long").alias("premium_varies"),
                      F.coalesce("lag_gaps", F.lit(0)).cast("long").alias("lag_gaps")))
    varies = cur.groupBy(*SLICE, "period_start").agg(F.count_distinct("earned_premium").alias("_p")).where(
        F.col("_p") > 1).select(*SLICE, "period_start", F.lit(True).alias("premium_varies"))
    bad = flagged.join(varies, [*SLICE, "period_start"], "left").withColumn(
        "premium_varies", F.coalesce("premium_varies", F.lit(False)))
    rule_names = [*rules, "premium_varies"]
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rule_names]), lambda x: x.isNotNull())
    quarantine = bad.select(*KEY, "cell_row_id", *MEASURES, F.explode(broken).alias("rule"))
    write_table(quarantine, f"{folder}/quarantine")
    return write_table(report, f"{folder}/report")


def triangle_chart_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chart cells of every slice, written as JSON lines."""
    chart = views.chart_cells(current(spark, data_dir))
    folder = output_folder(spark, "triangle_chart_cells", out_dir)
    chart.write.mode("errorifexists").json(folder)
    return spark.read.schema(chart.schema).json(folder)


def present_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart metrics with values per slice, and how many cells have one."""
    return views.present_metrics(views.chart_cells(current(spark, data_dir)))


def available_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the eight views each slice supports and what the others miss."""
    cells = current(spark, data_dir)
    present = views.present_metrics(views.chart_cells(cells))
    return views.available_views(present, cells.select(*SLICE).distinct())


def view_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_heatmap(current(spark, data_dir), LAGS)


def view_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_completeness(current(spark, data_dir))


def view_right_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_right_edge(current(spark, data_dir))


def view_atas(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_atas(current(spark, data_dir))


def view_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_growth_curve(current(spark, data_dir))


def view_sunset(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_sunset(current(spark, data_dir))


def view_mountain(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_mountain(current(spark, data_dir))


def view_ballistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_ballistic(current(spark, data_dir))


def write_view_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All eight views with group, label and order, written as JSON partitioned by view."""
    bundle = views.view_bundle(current(spark, data_dir), LAGS)
    folder = output_folder(spark, "write_view_bundle", out_dir)
    bundle.write.mode("errorifexists").partitionBy("view").json(folder)
    return spark.read.schema(bundle.schema).json(folder).select(*bundle.columns)


def write_long_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current cells as long CSV rows with a header, one per cell and present field."""
    folder = output_folder(spark, "write_long_csv", out_dir)
    files.write_long_csv(current(spark, data_dir), folder)
    return spark.read.schema(files.LONG_CELLS).option("header", "true").csv(folder)


def write_triangle_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current cells as one nested JSON document per slice."""
    folder = output_folder(spark, "write_triangle_json", out_dir)
    files.write_triangle_json(current(spark, data_dir), folder)
    return spark.read.schema(files.TRIANGLE_JSON).json(folder)


def ingest_triangle_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested triangle documents (latest version of each) flattened into wide cells and published."""
    docs = read_table(spark, data_dir, "triangle_docs")
    folder = output_folder(spark, "ingest_triangle_docs", out_dir)
    return write_table(files.flatten_documents(docs).drop("received_ts"), folder)


def view_metrics_by_name(spark: SparkSession, data_dir: str, metrics: dict[str, list[str]] | None = None) -> DataFrame:
    """The metrics that each triangle view names, per current cell; ``metrics`` replaces the usual choice."""
    return views.view_metrics(current(spark, data_dir), metrics or views.VIEW_METRICS)


def backtest_development(spark: SparkSession, data_dir: str, known: dt.date = dt.date(2025, 6, 30), horizon: int = 12) -> DataFrame:
    """How well the paid pattern known at a past date foretold what was paid a year later."""
    return tri.backtest(current(spark, data_dir), known, horizon).select(
        *SLICE, "period_start", "evaluation_date", "dev_lag", "paid_loss", F.col("expected").alias("expected_paid"),
        F.col("actual").alias("actual_paid"), "error", "ratio")


def conform_bordereaux(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spreadsheet lines of cedents as triangle cells; lines that can't be read go to a quarantine table with the reason."""
    folder = output_folder(spark, "conform_bordereaux", out_dir)
    lines = read_table(spark, data_dir, "bordereaux")
    read = bordereaux.read_lines(lines)
    write_table(read.where("reason is not null").select(*lines.columns, "reason"), f"{folder}/quarantine")
    return write_table(bordereaux.conformed_cells(read).select(*KEY, *MEASURES, "received_ts"), f"{folder}/cells")


def portfolio_position(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest premium and losses of the whole portfolio per period, from submitted cells, documents and bordereaux.

    Writes the combined cells as a table of their own.
    """
    docs = files.flatten_documents(read_table(spark, data_dir, "triangle_docs"))
    typed = bordereaux.conformed_cells(bordereaux.read_lines(read_table(spark, data_dir, "bordereaux")))
    combined = bordereaux.combine_feeds([current(spark, data_dir), docs, typed])
    cells = write_table(combined, f"{output_folder(spark, 'portfolio_position', out_dir)}/cells")
    return bordereaux.portfolio(cells).select(
        "risk_basis", "period_start", "period_end", "cedents", "oldest_evaluation", "newest_evaluation",
        "earned_premium", "paid_loss", "reported_loss", "paid_lr", "reported_lr")


def docs_view_right_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest evaluation of each period in the nested-document triangles, with loss ratios.

    The document cells (latest version of each document) are merged per cell
    key first, so a cell sent in two documents counts once, as the document received last has it.
    """
    cells = files.flatten_documents(read_table(spark, data_dir, "triangle_docs"))
    merged = tri.latest_per_key(cells, KEY, ["received_ts", "doc_id"], MEASURES)
    return views.view_right_edge(merged)


CURRENT_CELLS_SQL = """
SELECT cedent, risk_basis, period_start, period_end, evaluation_date,
       round(earned_premium, 2) AS earned_premium, round(paid_loss, 2) AS paid_loss,
       round(reported_loss, 2) AS reported_loss, round(reported_claims, 1) AS reported_claims,
       round(open_claims, 1) AS open_claims, received_ts
FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end, evaluation_date
                                   ORDER BY received_ts DESC, cell_row_id DESC) AS rn
      FROM triangle_cells WHERE evaluation_date >= period_end)
WHERE rn = 1
"""

_LAG = ("CAST((year(evaluation_date) - year(period_end)) * 12 + month(evaluation_date) - month(period_end) "
        "AS INTEGER)")
_CUR = f"WITH cur AS ({CURRENT_CELLS_SQL}), lagged AS (SELECT *, {_LAG} AS dev_lag FROM cur)"

AS_OF_FILTER_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss, reported_loss,
       reported_claims, open_claims FROM cur WHERE evaluation_date <= DATE '2025-12-31'
"""

MASK_CLAIM_COUNTS_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, evaluation_date,
       CASE WHEN evaluation_date < DATE '2025-07-01' THEN NULL ELSE reported_claims END,
       CASE WHEN evaluation_date < DATE '2025-07-01' THEN NULL ELSE open_claims END
FROM cur
"""

LOSS_RATIOS_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, evaluation_date,
       100 * paid_loss / NULLIF(earned_premium, 0), 100 * reported_loss / NULLIF(earned_premium, 0)
FROM cur
"""

CASE_RESERVE_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, evaluation_date, reported_loss - paid_loss,
       (reported_loss - paid_loss) / NULLIF(reported_loss, 0)
FROM cur
"""

FLOOR_REPORTED_SQL = f"""{_CUR}, f AS (
  SELECT *, CASE WHEN reported_loss IS NULL THEN NULL WHEN paid_loss IS NULL THEN reported_loss
                 ELSE round(greatest(reported_loss, paid_loss * 1.02), 2) END AS floored_reported FROM cur)
SELECT cedent, risk_basis, period_start, evaluation_date, paid_loss, reported_loss, floored_reported,
       floored_reported IS DISTINCT FROM reported_loss FROM f
"""

OPEN_CLAIM_SHARE_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, dev_lag, reported_claims, open_claims,
       open_claims / NULLIF(reported_claims, 0) FROM lagged WHERE reported_claims IS NOT NULL
"""

DISTINCT_DEV_LAGS_SQL = f"""{_CUR}
SELECT cedent, risk_basis, dev_lag, count(*) FROM lagged GROUP BY ALL
"""

TRIANGLE_SUMMARY_SQL = f"""{_CUR}, n AS (
  SELECT *, CAST((earned_premium IS NOT NULL)::INT + (paid_loss IS NOT NULL)::INT + (reported_loss IS NOT NULL)::INT
         + (reported_claims IS NOT NULL)::INT + (open_claims IS NOT NULL)::INT AS INTEGER) AS k FROM lagged)
SELECT cedent, risk_basis, count(*), count(DISTINCT period_start), count(DISTINCT dev_lag),
       count(DISTINCT period_start) * count(DISTINCT dev_lag), list_sort(list(DISTINCT k))
FROM n GROUP BY ALL
"""

PERIOD_GRID_SQL = f"""{_CUR},
slices AS (SELECT DISTINCT cedent, risk_basis FROM triangle_cells),
periods AS (SELECT i, CAST(DATE '2023-01-01' + INTERVAL (3 * i) MONTH AS DATE) AS period_start FROM range(12) t(i)),
grid AS (
  SELECT s.cedent, s.risk_basis, p.period_start,
         CAST(last_day(p.period_start + INTERVAL 2 MONTH) AS DATE) AS period_end, CAST(l.lag AS INTEGER) AS dev_lag,
         CAST(last_day(last_day(p.period_start + INTERVAL 2 MONTH) + INTERVAL (l.lag) MONTH) AS DATE) AS evaluation_date
  FROM slices s, periods p, (SELECT 3 * (j + 1) AS lag FROM range(12) t(j)) l)
SELECT g.cedent, g.risk_basis, g.period_start, g.period_end, g.dev_lag, g.evaluation_date,
       EXISTS (SELECT 1 FROM cur c WHERE c.cedent = g.cedent AND c.risk_basis = g.risk_basis
               AND c.period_start = g.period_start AND c.evaluation_date = g.evaluation_date) AS present
FROM grid g WHERE g.evaluation_date <= DATE '2026-06-30'
"""

AGE_TO_AGE_SQL = f"""{_CUR}
SELECT a.cedent, a.risk_basis, a.period_start, a.dev_lag, a.paid_loss AS value, b.paid_loss AS next_value,
       NULLIF(b.paid_loss, 0) / NULLIF(a.paid_loss, 0) AS factor
FROM lagged a LEFT JOIN lagged b ON a.cedent = b.cedent AND a.risk_basis = b.risk_basis
  AND a.period_start = b.period_start AND b.dev_lag = a.dev_lag + 12
"""

CELL_AT_OFFSET_SQL = f"""{_CUR}
SELECT a.cedent, a.risk_basis, a.period_start, a.dev_lag, a.paid_loss, a.reported_loss,
       b.evaluation_date, b.paid_loss, b.reported_loss
FROM lagged a LEFT JOIN lagged b ON a.cedent = b.cedent AND a.risk_basis = b.risk_basis
  AND a.period_start = b.period_start AND b.dev_lag = a.dev_lag + 3
"""

_PATTERN_CTES = """
pairs AS (
  SELECT a.cedent, a.risk_basis, a.dev_lag, a.paid_loss AS cur_v, b.paid_loss AS next_v
  FROM lagged a LEFT JOIN lagged b ON a.cedent = b.cedent AND a.risk_basis = b.risk_basis
    AND a.period_start = b.period_start AND b.dev_lag = a.dev_lag + 3),
per AS (
  SELECT cedent, risk_basis, dev_lag,
         count(*) FILTER (WHERE cur_v IS NOT NULL AND next_v IS NOT NULL) AS pairs,
         sum(next_v) FILTER (WHERE cur_v IS NOT NULL AND next_v IS NOT NULL) AS later,
         sum(cur_v) FILTER (WHERE cur_v IS NOT NULL AND next_v IS NOT NULL) AS earlier
  FROM pairs GROUP BY ALL),
f AS (SELECT *, CASE WHEN pairs > 0 THEN later / NULLIF(earlier, 0) END AS factor FROM per),
c AS (SELECT f1.cedent, f1.risk_basis, f1.dev_lag, f1.pairs, f1.factor,
             1.0 * coalesce(product(f2.factor), 1.0) AS cum_factor
      FROM f f1 JOIN f f2 ON f1.cedent = f2.cedent AND f1.risk_basis = f2.risk_basis AND f2.dev_lag >= f1.dev_lag
      GROUP BY ALL),
pat AS (SELECT cedent, risk_basis, dev_lag, pairs, factor, cum_factor, 1.0 / NULLIF(cum_factor, 0) AS share FROM c)
"""

DEVELOPMENT_PATTERN_SQL = f"{_CUR}, {_PATTERN_CTES} SELECT * FROM pat"

PROJECT_ULTIMATES_SQL = f"""{_CUR}, {_PATTERN_CTES},
edge AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start
                                                     ORDER BY evaluation_date DESC) AS r FROM lagged) WHERE r = 1)
SELECT e.cedent, e.risk_basis, e.period_start, e.evaluation_date, e.dev_lag, e.paid_loss, p.share,
       e.paid_loss / p.share AS ultimate_loss, 100 * (e.paid_loss / p.share) / NULLIF(e.earned_premium, 0),
       e.paid_loss / p.share - e.paid_loss
FROM edge e LEFT JOIN pat p ON e.cedent = p.cedent AND e.risk_basis = p.risk_basis AND e.dev_lag = p.dev_lag
"""

RECONCILE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end, evaluation_date
                               ORDER BY received_ts, cell_row_id) AS r_first,
            row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end, evaluation_date
                               ORDER BY received_ts DESC, cell_row_id DESC) AS r_last
  FROM triangle_cells),
l AS (UNPIVOT (SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss,
                      reported_loss, reported_claims, open_claims FROM ranked WHERE r_first = 1)
      ON earned_premium, paid_loss, reported_loss, reported_claims, open_claims INTO NAME field VALUE v),
r AS (UNPIVOT (SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss,
                      reported_loss, reported_claims, open_claims FROM ranked WHERE r_last = 1)
      ON earned_premium, paid_loss, reported_loss, reported_claims, open_claims INTO NAME field VALUE v)
SELECT coalesce(l.cedent, r.cedent), coalesce(l.risk_basis, r.risk_basis), coalesce(l.period_start, r.period_start),
       coalesce(l.period_end, r.period_end), coalesce(l.evaluation_date, r.evaluation_date),
       coalesce(l.field, r.field), l.v, r.v,
       CASE WHEN l.v IS NOT NULL AND r.v IS NOT NULL AND abs(l.v - r.v) <= 0.01 THEN 'equal'
            WHEN l.v IS NOT NULL AND r.v IS NOT NULL THEN 'different'
            WHEN l.v IS NOT NULL THEN 'left_only' ELSE 'right_only' END
FROM l FULL JOIN r ON l.cedent = r.cedent AND l.risk_basis = r.risk_basis AND l.period_start = r.period_start
  AND l.period_end = r.period_end AND l.evaluation_date = r.evaluation_date AND l.field = r.field
"""

VIEW_HEATMAP_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start,
       {", ".join(f"max(paid_loss) FILTER (WHERE dev_lag = {g}) AS lag_{g}" for g in LAGS)}
FROM lagged GROUP BY ALL
"""

VIEW_COMPLETENESS_SQL = f"""{_CUR}, p AS (
  SELECT *, list_filter([CASE WHEN paid_loss IS NOT NULL THEN 'paid_loss' END,
                         CASE WHEN reported_loss IS NOT NULL THEN 'reported_loss' END,
                         CASE WHEN earned_premium IS NOT NULL THEN 'earned_premium' END,
                         CASE WHEN reported_claims IS NOT NULL THEN 'reported_claims' END,
                         CASE WHEN open_claims IS NOT NULL THEN 'open_claims' END], lambda x: x IS NOT NULL) AS present
  FROM lagged)
SELECT cedent, risk_basis, period_start, evaluation_date, dev_lag, present, CAST(len(present) AS INTEGER),
       len(present) / 5.0 FROM p
"""

VIEW_RIGHT_EDGE_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, evaluation_date, dev_lag, earned_premium, paid_loss, reported_loss,
       100 * paid_loss / NULLIF(earned_premium, 0), 100 * reported_loss / NULLIF(earned_premium, 0)
FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start ORDER BY evaluation_date DESC) r
      FROM lagged) WHERE r = 1
"""

VIEW_ATAS_SQL = f"""WITH f AS ({AGE_TO_AGE_SQL})
SELECT cedent, risk_basis, dev_lag, count(*), min(factor), quantile_cont(factor, 0.25), quantile_cont(factor, 0.5),
       quantile_cont(factor, 0.75), max(factor)
FROM f WHERE factor IS NOT NULL GROUP BY ALL
"""

VIEW_GROWTH_CURVE_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, dev_lag, 100 * paid_loss / NULLIF(earned_premium, 0) FROM lagged
"""

VIEW_SUNSET_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, evaluation_date, dev_lag, paid_loss,
       paid_loss - lag(paid_loss) OVER (PARTITION BY cedent, risk_basis, period_start ORDER BY dev_lag)
FROM lagged
"""

VIEW_MOUNTAIN_SQL = f"""{_CUR}
SELECT cedent, risk_basis, dev_lag, period_start,
       CAST(row_number() OVER (PARTITION BY cedent, risk_basis, dev_lag ORDER BY period_start) AS INTEGER),
       100 * paid_loss / NULLIF(earned_premium, 0)
FROM lagged
"""

VIEW_BALLISTIC_SQL = f"""{_CUR}
SELECT cedent, risk_basis, period_start, dev_lag, paid_loss, reported_loss FROM lagged
"""

WRITE_LONG_CSV_SQL = f"""{_CUR}
SELECT cedent, period_start, period_end, evaluation_date, risk_basis, field, value
FROM (UNPIVOT (SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss,
                      reported_loss, reported_claims, open_claims FROM cur)
      ON earned_premium, paid_loss, reported_loss, reported_claims, open_claims INTO NAME field VALUE value)
"""

VALIDATE_TRIANGLE_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end,
                        evaluation_date ORDER BY received_ts DESC, cell_row_id DESC) AS rn FROM triangle_cells)
  WHERE rn = 1),
d AS (SELECT cedent, risk_basis, count(*) - count(DISTINCT (period_start, period_end, evaluation_date)) AS dup
      FROM triangle_cells GROUP BY ALL),
c AS (SELECT cedent, risk_basis, count(*) AS cells,
             count(*) FILTER (WHERE evaluation_date < period_end) AS ebe,
             count(*) FILTER (WHERE reported_loss < paid_loss) AS rbp,
             count(*) FILTER (WHERE open_claims > reported_claims) AS oar
      FROM latest GROUP BY ALL),
pv AS (SELECT cedent, risk_basis, count(*) FILTER (WHERE k > 1) AS pv FROM
       (SELECT cedent, risk_basis, period_start, count(DISTINCT earned_premium) AS k FROM latest GROUP BY ALL)
       GROUP BY ALL),
lg AS (SELECT cedent, risk_basis, period_start, {_LAG} AS dev_lag FROM latest WHERE evaluation_date >= period_end),
b AS (SELECT cedent, risk_basis, period_start, min(dev_lag) AS lo, max(dev_lag) AS hi FROM lg GROUP BY ALL),
g AS (SELECT b.cedent, b.risk_basis, b.period_start,
             (SELECT count(*) FROM range(b.lo + 1, b.hi) t(m) WHERE m % 3 = 0
                AND m NOT IN (SELECT dev_lag FROM lg WHERE lg.cedent = b.cedent AND lg.risk_basis = b.risk_basis
                              AND lg.period_start = b.period_start)) AS gaps
      FROM b),
gs AS (SELECT cedent, risk_basis, sum(gaps) AS gaps FROM g GROUP BY ALL)
SELECT c.cedent, c.risk_basis, c.cells, d.dup, c.ebe, c.rbp, c.oar, coalesce(pv.pv, 0), coalesce(gs.gaps, 0)
FROM c LEFT JOIN d USING (cedent, risk_basis) LEFT JOIN pv USING (cedent, risk_basis)
LEFT JOIN gs USING (cedent, risk_basis)
"""

INGEST_TRIANGLE_DOCS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY received_ts DESC) AS r FROM triangle_docs)
  WHERE r = 1),
s AS (SELECT doc_id, cedent, unnest(slices) AS s FROM latest),
c AS (SELECT doc_id, cedent, s.risk_basis AS risk_basis, unnest(s.cells) AS c FROM s),
w AS (SELECT doc_id, cedent, risk_basis, c.period_start, c.period_end, c.evaluation_date,
             c."values".earned_premium AS earned_premium, c."values".paid_loss AS paid_loss,
             c."values".reported_loss AS reported_loss, c."values".reported_claims AS reported_claims,
             c."values".open_claims AS open_claims FROM c)
SELECT doc_id, cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss,
       reported_loss, reported_claims, open_claims
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, risk_basis, period_start, period_end, evaluation_date
                                   ORDER BY paid_loss DESC NULLS LAST) AS r FROM w) WHERE r = 1
"""

VIEW_METRICS_BY_NAME_SQL = f"""{_CUR},
valued AS (
  SELECT c.*, n.paid_loss AS later_paid FROM lagged c LEFT JOIN lagged n
  ON c.cedent = n.cedent AND c.risk_basis = n.risk_basis AND c.period_start = n.period_start AND n.dev_lag = c.dev_lag + 12),
wanted(view, metric) AS (VALUES ('heatmap', 'Paid Loss'), ('sunset', 'Paid Loss'), ('atas', 'Paid ATA'),
  ('growth_curve', 'Paid Loss Ratio'), ('mountain', 'Paid Loss Ratio'), ('ballistic', 'Paid Loss'), ('ballistic', 'Reported Loss'))
SELECT view, metric, cedent, risk_basis, period_start, period_end, evaluation_date, dev_lag,
       CASE metric WHEN 'Paid Loss' THEN paid_loss WHEN 'Reported Loss' THEN reported_loss
                   WHEN 'Paid Loss Ratio' THEN 100 * paid_loss / NULLIF(earned_premium, 0)
                   ELSE NULLIF(later_paid, 0) / NULLIF(paid_loss, 0) END
FROM valued CROSS JOIN wanted
"""

_CONFORMED = r"""
typed AS (
  SELECT line_id, cedent, received_ts, upper(trim(basis)) AS basis, upper(trim(quarter)) AS q, trim(months) AS months,
         [trim(premium), trim(paid), trim(incurred), trim(claims_reported), trim(claims_open)] AS amounts FROM bordereaux),
cleaned AS (
  SELECT *, regexp_extract(q, '^(\d{4}Q[1-4]|Q[1-4] \d{4})$', 1) AS quarter_text,
         list_transform(amounts, lambda x: replace(replace(replace(CASE WHEN x IN ('', '-') THEN NULL ELSE x END, ',', ''), '(', '-'), ')', '')) AS numbers
  FROM typed),
accepted AS (
  SELECT *, make_date(CAST(regexp_extract(quarter_text, '\d{4}') AS INT), CAST(regexp_extract(quarter_text, 'Q(\d)', 1) AS INT) * 3 - 2, 1) AS period_start
  FROM cleaned
  WHERE quarter_text <> '' AND regexp_full_match(months, '\d{1,3}') AND basis IN ('ACCIDENT', 'UNDERWRITING', 'REPORT')
    AND len(list_filter(numbers, lambda x: x IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NULL)) = 0),
dated AS (
  SELECT *, CAST(period_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS period_end,
         last_day(period_start + to_months(2 + CAST(months AS INT))) AS evaluation_date,
         upper(basis[1]) || lower(basis[2:]) AS risk_basis FROM accepted),
conformed AS (
  SELECT cedent, risk_basis, period_start, period_end, evaluation_date, CAST(numbers[1] AS DOUBLE) AS earned_premium,
         CAST(numbers[2] AS DOUBLE) AS paid_loss, CAST(numbers[3] AS DOUBLE) AS reported_loss,
         CAST(numbers[4] AS DOUBLE) AS reported_claims, CAST(numbers[5] AS DOUBLE) AS open_claims, received_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, evaluation_date
                                     ORDER BY received_ts DESC, line_id DESC) AS r FROM dated) WHERE r = 1)"""

CONFORM_BORDEREAUX_SQL = f"WITH {_CONFORMED} SELECT * FROM conformed"

PORTFOLIO_POSITION_SQL = f"""
WITH {_CONFORMED},
feeds AS (
  SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss, reported_loss, received_ts, 1 AS feed, 0 AS doc_id
  FROM ({CURRENT_CELLS_SQL})
  UNION ALL SELECT d.cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss, reported_loss, v.received_ts, 2, doc_id
  FROM ({INGEST_TRIANGLE_DOCS_SQL}) d JOIN (SELECT doc_id, max(received_ts) AS received_ts FROM triangle_docs GROUP BY doc_id) v USING (doc_id)
  UNION ALL SELECT cedent, risk_basis, period_start, period_end, evaluation_date, earned_premium, paid_loss, reported_loss, received_ts, 3, 0 FROM conformed),
combined AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end, evaluation_date
                                              ORDER BY received_ts DESC, feed, doc_id DESC) AS r
                 FROM feeds WHERE evaluation_date >= period_end) WHERE r = 1),
edge AS (
  SELECT * FROM (SELECT * EXCLUDE r, row_number() OVER (PARTITION BY cedent, risk_basis, period_start, period_end
                                                        ORDER BY evaluation_date DESC) AS r FROM combined) WHERE r = 1)
SELECT risk_basis, period_start, period_end, count(*), min(evaluation_date), max(evaluation_date), sum(earned_premium), sum(paid_loss),
       sum(reported_loss), 100 * sum(paid_loss) / NULLIF(sum(earned_premium), 0), 100 * sum(reported_loss) / NULLIF(sum(earned_premium), 0)
FROM edge GROUP BY ALL
"""
