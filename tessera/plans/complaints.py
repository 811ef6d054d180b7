"""Complaint studies: ingest, daily volume, spikes, event windows and category mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import trimmed_or_null
from tessera.operators import events as ev
from tessera.session import output_folder
from tessera.sources.tables import read_table, write_table

COMPANY = "Nordvik Consumer Finance"
ANCHOR = dt.date(2024, 9, 1)
ANCHORS = [(COMPANY, dt.date(2024, 9, 1)), (COMPANY, dt.date(2025, 1, 20))]
MONTHS = 4
FOCUS_DAY = dt.date(2025, 1, 20)

INGESTED = ["complaint_id", "received", "company", "product", "sub_product", "issue", "state", "responded",
            "narrative", "has_narrative"]


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def clean_complaints(raw: DataFrame) -> DataFrame:
    """One row per complaint id; unknown state 'XX' and blank narratives become NULL."""
    return raw.dropDuplicates(["complaint_id"]).select(
        "complaint_id", "received", "company", "product", "sub_product", "issue",
        F.when(F.col("state") != "XX", F.col("state")).alias("state"), "responded",
        trimmed_or_null("narrative").alias("narrative"),
    ).withColumn("has_narrative", F.col("narrative").isNotNull())


def ingest_complaints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export: de-duplicate, blank to NULL, write partitioned by month; a report counts dropped repeats."""
    folder = output_folder(spark, "ingest_complaints", out_dir)
    raw = complaints(spark, data_dir)
    cleaned = clean_complaints(raw).withColumn("month", F.date_format("received", "yyyy-MM"))
    write_table(cleaned, f"{folder}/complaints", partition_by=["month"])
    report = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("complaint_id").alias("complaints"))
    write_table(report.withColumn("dropped_repeats", F.col("rows") - F.col("complaints")), f"{folder}/report")
    return spark.read.parquet(f"{folder}/complaints").select(*INGESTED)


def daily_complaint_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per calendar day with zero days, and the fitted linear trend."""
    return ev.daily_volume(complaints(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily complaints and share of all complaints per ISO weekday."""
    return ev.weekday_profile(ev.daily_volume(complaints(spark, data_dir)))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days beating every earlier day, and those above twice the earlier record."""
    return ev.record_days(ev.daily_volume(complaints(spark, data_dir)), 2.0)


def company_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company complaints four months before against four months after each anchor date."""
    rows = ev.near_anchors(complaints(spark, data_dir), ANCHORS, MONTHS)
    return ev.event_impact(rows, ev.anchor_table(spark, ANCHORS, MONTHS))


def event_impact_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product counts around the company event, with growth and ranks."""
    rows = ev.near_anchors(complaints(spark, data_dir), [(COMPANY, ANCHOR)], MONTHS)
    return ev.event_impact_by_category(rows, ev.anchor_table(spark, [(COMPANY, ANCHOR)], MONTHS))


def appeared_and_vanished_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and issue pairs seen only after, or only before, the company event."""
    rows = ev.near_anchors(complaints(spark, data_dir), [(COMPANY, ANCHOR)], MONTHS)
    return ev.appeared_and_vanished(rows, ev.anchor_table(spark, [(COMPANY, ANCHOR)], MONTHS), ["product", "issue"])


def category_mix_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of complaints on the focus day against its overall share."""
    return ev.category_mix(complaints(spark, data_dir), FOCUS_DAY)


def narrative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints with a written narrative, per product."""
    return ev.field_coverage(complaints(spark, data_dir), trimmed_or_null("narrative").isNotNull())


def company_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day around which each company's complaints rose most, found without knowing any event."""
    return ev.turning_points(complaints(spark, data_dir), MONTHS)


def return_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-event level, post-event peak and the day the 7-day mean is back to the level."""
    return ev.return_to_baseline(complaints(spark, data_dir), ev.anchor_table(spark, [(COMPANY, ANCHOR)], MONTHS))


_TRIM = r"regexp_replace(narrative, '^\s+|\s+$', '', 'g')"
_DEDUP = "(SELECT DISTINCT ON (complaint_id) * FROM complaints)"

INGEST_COMPLAINTS_SQL = f"""
SELECT complaint_id, received, company, product, sub_product, issue,
       CASE WHEN state = 'XX' THEN NULL ELSE state END, responded,
       CASE WHEN length({_TRIM}) > 0 THEN {_TRIM} END, coalesce(length({_TRIM}) > 0, false)
FROM {_DEDUP}
"""

_DAILY = f"""
daily0 AS (SELECT received AS day, count(DISTINCT complaint_id) AS n FROM complaints GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily0),
daily AS (SELECT cal.day, coalesce(n, 0) AS complaints FROM cal LEFT JOIN daily0 USING (day))
"""

DAILY_VOLUME_SQL = f"""WITH {_DAILY},
t AS (SELECT *, CAST(day - (SELECT min(day) FROM daily) AS DOUBLE) AS t FROM daily),
fit AS (SELECT regr_slope(complaints, t) AS b, regr_intercept(complaints, t) AS a FROM t)
SELECT day, complaints, a + b * t FROM t, fit
"""

WEEKDAY_PROFILE_SQL = f"""WITH {_DAILY}
SELECT CAST(isodow(day) AS INTEGER), count(*), sum(complaints), sum(complaints) / count(*),
       sum(complaints) / (SELECT sum(complaints) FROM daily)
FROM daily GROUP BY ALL
"""

RECORD_DAYS_SQL = f"""WITH {_DAILY},
p AS (SELECT *, max(complaints) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM daily)
SELECT day, complaints, pm, complaints > 2.0 * pm FROM p WHERE complaints > pm
"""

_WINDOWS = """
anchors AS (SELECT * FROM (VALUES ('Nordvik Consumer Finance', DATE '2024-09-01'),
                                  ('Nordvik Consumer Finance', DATE '2025-01-20')) v(company, anchor)),
w AS (SELECT company, anchor, CAST(anchor - INTERVAL 4 MONTH AS DATE) AS b0,
             CAST(anchor + INTERVAL 4 MONTH AS DATE) AS a1 FROM anchors)
"""

COMPANY_EVENT_IMPACT_SQL = f"""WITH {_WINDOWS},
c AS (SELECT w.company, w.anchor, w.b0, w.a1,
             count(DISTINCT complaint_id) FILTER (WHERE received >= b0 AND received < anchor) AS before,
             count(DISTINCT complaint_id) FILTER (WHERE received >= anchor AND received < a1) AS after
      FROM w LEFT JOIN complaints x ON x.company = w.company GROUP BY ALL)
SELECT company, anchor, before, after, CAST(anchor - b0 AS INTEGER), CAST(a1 - anchor AS INTEGER),
       before / (anchor - b0), after / (a1 - anchor), after / NULLIF(before, 0) - 1
FROM c
"""

_ONE_ANCHOR = _WINDOWS.replace(",\n                                  ('Nordvik Consumer Finance', DATE '2025-01-20')", "")

EVENT_IMPACT_BY_PRODUCT_SQL = f"""WITH {_ONE_ANCHOR},
t AS (SELECT x.*, CASE WHEN received >= b0 AND received < anchor THEN 'before'
                       WHEN received >= anchor AND received < a1 THEN 'after' END AS side
      FROM complaints x JOIN w ON x.company = w.company),
p AS (SELECT product, count(DISTINCT complaint_id) FILTER (WHERE side = 'before') AS before,
             count(DISTINCT complaint_id) FILTER (WHERE side = 'after') AS after
      FROM t WHERE side IS NOT NULL GROUP BY ALL)
SELECT product, before, after, after / NULLIF(before, 0) - 1,
       CAST(row_number() OVER (ORDER BY before DESC, product) AS INTEGER),
       CAST(row_number() OVER (ORDER BY after DESC, product) AS INTEGER)
FROM p
"""

APPEARED_VANISHED_SQL = f"""WITH {_ONE_ANCHOR},
t AS (SELECT x.product, x.issue, CASE WHEN received >= b0 AND received < anchor THEN 'before'
                                      WHEN received >= anchor AND received < a1 THEN 'after' END AS side
      FROM complaints x JOIN w ON x.company = w.company),
f AS (SELECT product, issue, bool_or(side = 'before') AS b, bool_or(side = 'after') AS a
      FROM t WHERE side IS NOT NULL GROUP BY ALL)
SELECT product, issue, CASE WHEN a AND NOT b THEN 'appeared' ELSE 'vanished' END FROM f WHERE a <> b
"""

CATEGORY_MIX_SQL = f"""
WITH p AS (SELECT product, count(*) FILTER (WHERE received = DATE '2025-01-20') AS dc, count(*) AS ac
           FROM {_DEDUP} GROUP BY ALL),
t AS (SELECT sum(dc) AS sd, sum(ac) AS sa FROM p)
SELECT product, dc, dc / NULLIF(sd, 0), ac, ac / NULLIF(sa, 0), (dc / NULLIF(sd, 0)) / NULLIF(ac / NULLIF(sa, 0), 0)
FROM p, t
"""

NARRATIVE_COVERAGE_SQL = f"""
SELECT product, count(*), count(*) FILTER (WHERE length({_TRIM}) > 0),
       count(*) FILTER (WHERE length({_TRIM}) > 0) / count(*)
FROM {_DEDUP} GROUP BY ALL
"""

RETURN_TO_BASELINE_SQL = f"""WITH {_ONE_ANCHOR},
d0 AS (SELECT received AS day, count(DISTINCT complaint_id) AS n FROM complaints
       WHERE company = 'Nordvik Consumer Finance' GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d0),
s AS (SELECT cal.day, coalesce(n, 0) AS c,
             avg(coalesce(n, 0)) OVER (ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tr
      FROM cal LEFT JOIN d0 USING (day)),
st AS (SELECT (SELECT avg(c) FROM s, w WHERE day >= b0 AND day < anchor) AS baseline,
              (SELECT day FROM s, w WHERE day >= anchor AND day < a1 ORDER BY c DESC, day LIMIT 1) AS peak_day),
r AS (SELECT min(day) AS rd FROM s, st WHERE day > peak_day AND tr <= baseline)
SELECT 'Nordvik Consumer Finance', DATE '2024-09-01', baseline, peak_day, (SELECT c FROM s WHERE day = peak_day),
       rd, CAST(rd - peak_day AS INTEGER)
FROM st, r
"""

TURNING_POINTS_SQL = f"""
WITH c AS {_DEDUP},
cal AS (SELECT CAST(unnest(generate_series(min(received), max(received) + 200, INTERVAL 1 DAY)) AS DATE) AS anchor,
               min(received) AS lo, max(received) AS hi FROM c),
w AS (SELECT anchor, CAST(anchor - INTERVAL 4 MONTH AS DATE) AS b0, CAST(anchor + INTERVAL 4 MONTH AS DATE) AS a1
      FROM cal WHERE anchor - INTERVAL 4 MONTH >= lo AND anchor + INTERVAL 4 MONTH <= hi + 1),
p AS (SELECT company, anchor, product, count(*) FILTER (WHERE received < anchor) AS b,
             count(*) FILTER (WHERE received >= anchor) AS a
      FROM c JOIN w ON received >= b0 AND received < a1 GROUP BY ALL),
best AS (SELECT DISTINCT ON (company) company, anchor, sum(b) AS b, sum(a) AS a FROM p GROUP BY company, anchor
         HAVING sum(a) > sum(b) ORDER BY company, sum(a) - sum(b) DESC, anchor)
SELECT DISTINCT ON (company) company, anchor, best.b, best.a, best.a / NULLIF(best.b, 0) - 1, product, p.a - p.b
FROM best JOIN p USING (company, anchor) ORDER BY company, p.a - p.b DESC, product
"""
