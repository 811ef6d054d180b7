"""Traffic jobs: downloaded 30-day snapshots and the raw hit log.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs that publish a table write it to ``out_dir`` (or a fresh run folder, see
:func:`tessera.session.output_folder`) and return the table read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clean_key, utc_date
from tessera.operators import snapshots as snap
from tessera.operators.pages import url_host
from tessera.session import output_folder
from tessera.sources.schemas import SNAPSHOT_LINES_CSV
from tessera.sources.snapshots import read_snapshots
from tessera.sources.tables import read_table, write_table

OLD, NEW = "jan", "apr"
HIT_SNAPSHOT_ENDS = {
    "jan": datetime(2026, 1, 31, tzinfo=timezone.utc),
    "apr": datetime(2026, 4, 30, tzinfo=timezone.utc),
}


def _ranked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "domain_snapshots").select(
        "snapshot", "source_file", "line_no", "domain", "visits", "pageviews")
    return snap.snapshot_ranks(rows)


def _comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.comparison(_ranked_snapshots(spark, data_dir), OLD, NEW)


def snapshot_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every domain key within each snapshot after keeping its last listing."""
    return _ranked_snapshots(spark, data_dir)


def traffic_snapshot_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the 'jan' and 'apr' snapshots for every key of 'apr' and publish the table."""
    cmp = _comparison(spark, data_dir)
    return write_table(cmp, output_folder(spark, "traffic_snapshot_comparison", out_dir))


def top_traffic_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight leaderboards of the 20 biggest gains and losses between 'jan' and 'apr'."""
    return snap.top_movers(_comparison(spark, data_dir), k=20)


def domain_lookup(spark: SparkSession, data_dir: str, domain: str = "portal.example.org") -> DataFrame:
    """The comparison row of one domain, matched after trimming and lower-casing the name."""
    return snap.lookup_key(_comparison(spark, data_dir), "domain", domain)


def fill_missing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison ranks with 'jan size + 1' standing in for keys new in 'apr'."""
    ranked = _ranked_snapshots(spark, data_dir)
    return snap.fill_missing_rank(snap.comparison(ranked, OLD, NEW), ranked.where(F.col("snapshot") == OLD))


def persistent_top_domains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Domains in the top ``k`` of both 'jan' and 'apr'."""
    return snap.persistent_top(_ranked_snapshots(spark, data_dir), OLD, NEW, k)


def rank_shift_view(spark: SparkSession, data_dir: str, max_rank: int = 2000) -> DataFrame:
    """Old against new rank, labelled more popular, less popular or unchanged."""
    return snap.rank_shift(_comparison(spark, data_dir), max_rank)


def snapshot_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` ranked rows of each snapshot."""
    return snap.preview(_ranked_snapshots(spark, data_dir), n)


def flag_even_visits(spark: SparkSession, data_dir: str, keep_only: bool = False) -> DataFrame:
    """Every snapshot row with ``is_even`` = visits is even; optionally only the even ones."""
    rows = read_table(spark, data_dir, "domain_snapshots").select(
        "source_file", "line_no", "snapshot", "domain", "visits")
    return snap.flag_rows(rows, F.col("visits") % 2 == 0, "is_even", keep_only)


def approx_visits_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p99 of visits per snapshot."""
    return snap.visits_quantiles(_ranked_snapshots(spark, data_dir))


def _hit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_table(spark, data_dir, "site_hits")
    return snap.rank_snapshot(snap.traffic_snapshot(hits, HIT_SNAPSHOT_ENDS, days=30))


def traffic_snapshot_from_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day snapshots 'jan' and 'apr' built from raw hits: visits, pageviews, visitors, rank."""
    return _hit_snapshots(spark, data_dir).select("snapshot", "domain", "visits", "pageviews", "visitors", "rank")


def hit_traffic_movers(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Whole job from raw hits: both snapshots, their comparison and the top ``k`` visit gainers.

    Publishes the snapshots and the leaderboard as tables.
    """
    folder = output_folder(spark, "hit_traffic_movers", out_dir)
    snaps = write_table(
        _hit_snapshots(spark, data_dir).select("snapshot", "domain", "visits", "pageviews", "visitors", "rank"),
        f"{folder}/snapshots")
    jan = snaps.where(F.col("snapshot") == OLD).select(
        "domain", F.col("rank").alias("jan_rank"), F.col("visits").alias("jan_visits"))
    apr = snaps.where(F.col("snapshot") == NEW).select(
        "domain", F.col("rank").alias("apr_rank"), F.col("visits").alias("apr_visits"))
    cmp = jan.join(apr, "domain", "right").select(
        "domain", "jan_rank", "apr_rank", (F.col("jan_rank") - F.col("apr_rank")).cast("int").alias("rank_diff"),
        "jan_visits", "apr_visits", (F.col("apr_visits") - F.col("jan_visits")).alias("visit_diff"))
    top = cmp.orderBy(F.col("visit_diff").desc_nulls_last(), F.col("domain").asc()).limit(k)
    board = top.select(
        F.row_number().over(Window.orderBy(F.col("visit_diff").desc_nulls_last(), F.col("domain").asc()))
        .cast("int").alias("position"),
        "domain", "jan_rank", "apr_rank", "rank_diff", "jan_visits", "apr_visits", "visit_diff")
    return write_table(board, f"{folder}/leaderboard")


def hit_referrer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each domain's distinct hits per referrer host in the 'jan' and 'apr' 30-day snapshots.

    A missing or unparsable referrer is '(direct)'.  Both counts are distinct
    hit ids aggregated per (snapshot, domain, host) first, so a hot domain is
    spread by host and hit.
    """
    hits = read_table(spark, data_dir, "site_hits")
    tagged = snap.tag_snapshot_windows(hits, HIT_SNAPSHOT_ENDS, days=30)
    host = url_host("referrer")
    tagged = tagged.withColumn("referrer_host", F.when(host != "", host).otherwise(F.lit("(direct)")))
    per = tagged.groupBy("snapshot", "domain", "referrer_host").agg(F.count_distinct("hit_id").alias("hits"))
    totals = tagged.groupBy("snapshot", "domain").agg(F.count_distinct("hit_id").alias("_all"))
    return per.join(totals, ["snapshot", "domain"]).select(
        "snapshot", "domain", "referrer_host", "hits", (F.col("hits") / F.col("_all")).alias("share"))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of January per domain that came back in April, that were lost, and those that are new."""
    return snap.returning_visitors(read_table(spark, data_dir, "site_hits"), HIT_SNAPSHOT_ENDS)


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visits began, per domain: how many left at once and how many led to a download."""
    return snap.landing_pages(read_table(spark, data_dir, "site_hits"))


def domain_rank_history(spark: SparkSession, paths_by_label: dict[str, str]) -> DataFrame:
    """Follow each domain through downloaded snapshot files: rank, visits and pageviews in every one."""
    lines = read_snapshots(spark, paths_by_label, SNAPSHOT_LINES_CSV)
    return snap.rank_history(snap.snapshot_ranks(lines), list(paths_by_label))


def clean_site_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per hit with the domain normalised and a lateness flag; publishes the table.

    Also writes a one-row report of removed repeats and normalised domains
    next to the cleaned table (``<out>/report``).
    """
    folder = output_folder(spark, "clean_site_hits", out_dir)
    hits = read_table(spark, data_dir, "site_hits")
    cleaned = hits.dropDuplicates(["hit_id"]).select(
        "hit_id", "event_ts", "received_ts", clean_key("domain").alias("domain"), "visitor_id", "visit_id",
        "hit_type", "path",
        ((F.unix_micros("received_ts") - F.unix_micros("event_ts")) > 3600 * 1000000).alias("is_late"),
    )
    out = write_table(cleaned, f"{folder}/hits")
    changed = clean_key("domain") != F.col("domain")
    report = hits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("hit_id").alias("hits"),
        F.count_if(changed).alias("changed_domain_rows"),
        F.count_distinct(F.when(changed, F.col("domain"))).alias("changed_domains"),
    ).select("rows", "hits", (F.col("rows") - F.col("hits")).alias("removed_repeats"), "changed_domain_rows",
             "changed_domains")
    write_table(report, f"{folder}/report")
    return out


def approx_daily_visitors(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors and exact distinct hits per domain and UTC day.

    Visitors come from a DataSketches HLL sketch (lg_k 14, about 0.8% relative
    error; small groups stay in its exact sparse mode).  Two aggregation
    stages: one row per (day, domain, hit), which drops re-delivered copies
    and spreads a hot domain by hit id, then per (day, domain) a count and a
    sketch.
    """
    hits = read_table(spark, data_dir, "site_hits")
    per_hit = hits.groupBy(utc_date("event_ts").alias("day"), clean_key("domain").alias("domain"), "hit_id").agg(
        F.first("visitor_id", ignorenulls=True).alias("visitor_id"))
    daily = per_hit.groupBy("day", "domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k)).alias("visitors"), F.count(F.lit(1)).alias("hits"))
    return daily.select("day", "domain", F.least("visitors", "hits").alias("visitors"), "hits")


_DOMAIN_KEY = r"lower(regexp_replace(domain, '^\s+|\s+$', '', 'g'))"

SNAPSHOT_RANKS_SQL = f"""
WITH keyed AS (
  SELECT snapshot, {_DOMAIN_KEY} AS domain, source_file, line_no, visits, pageviews FROM domain_snapshots
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, domain ORDER BY source_file DESC, line_no DESC) AS rn
    FROM keyed) WHERE rn = 1
)
SELECT snapshot, domain,
       CAST(row_number() OVER (PARTITION BY snapshot ORDER BY visits DESC, domain) AS INTEGER) AS rank,
       visits, pageviews
FROM last
"""

SNAPSHOT_COMPARISON_SQL = f"""
WITH ranked AS ({SNAPSHOT_RANKS_SQL})
SELECT n.domain, o.rank AS old_rank, o.visits AS old_visits, o.pageviews AS old_pageviews,
       n.rank AS new_rank, n.visits AS new_visits, n.pageviews AS new_pageviews,
       CAST(o.rank - n.rank AS INTEGER) AS rank_diff,
       n.visits - o.visits AS visit_diff, n.pageviews - o.pageviews AS page_diff,
       n.visits::DOUBLE / NULLIF(o.visits, 0) - 1 AS pct_visit_diff,
       n.pageviews::DOUBLE / NULLIF(o.pageviews, 0) - 1 AS pct_page_diff
FROM (SELECT * FROM ranked WHERE snapshot = 'apr') n
LEFT JOIN (SELECT * FROM ranked WHERE snapshot = 'jan') o ON n.domain = o.domain
"""

TOP_MOVERS_SQL = f"""
WITH cmp AS ({SNAPSHOT_COMPARISON_SQL}),
long AS (
  SELECT domain, b.board, b.value, b.s FROM cmp, (
    SELECT unnest([
      {{'board': 'page_diff_gain', 'value': page_diff::DOUBLE, 's': -page_diff::DOUBLE}},
      {{'board': 'page_diff_loss', 'value': page_diff::DOUBLE, 's': page_diff::DOUBLE}},
      {{'board': 'pct_page_diff_gain', 'value': pct_page_diff, 's': -pct_page_diff}},
      {{'board': 'pct_page_diff_loss', 'value': pct_page_diff, 's': pct_page_diff}},
      {{'board': 'visit_diff_gain', 'value': visit_diff::DOUBLE, 's': -visit_diff::DOUBLE}},
      {{'board': 'visit_diff_loss', 'value': visit_diff::DOUBLE, 's': visit_diff::DOUBLE}},
      {{'board': 'pct_visit_diff_gain', 'value': pct_visit_diff, 's': -pct_visit_diff}},
      {{'board': 'pct_visit_diff_loss', 'value': pct_visit_diff, 's': pct_visit_diff}}
    ]) AS b)
)
SELECT board, position, domain, value FROM (
  SELECT board, domain, value,
         CAST(row_number() OVER (PARTITION BY board ORDER BY s ASC NULLS LAST, domain) AS INTEGER) AS position
  FROM long) WHERE position <= 20
"""

DOMAIN_LOOKUP_SQL = f"SELECT * FROM ({SNAPSHOT_COMPARISON_SQL}) WHERE domain = 'portal.example.org'"

FILL_MISSING_RANK_SQL = f"""
WITH cmp AS ({SNAPSHOT_COMPARISON_SQL}),
old_n AS (SELECT count(DISTINCT {_DOMAIN_KEY}) AS n FROM domain_snapshots WHERE snapshot = 'jan')
SELECT domain, new_rank, CAST(coalesce(old_rank, n + 1) AS INTEGER) AS filled_old_rank,
       CAST(coalesce(old_rank, n + 1) - new_rank AS INTEGER) AS filled_rank_diff,
       old_rank IS NULL AS was_missing
FROM cmp, old_n
"""

PERSISTENT_TOP_SQL = f"""
WITH ranked AS ({SNAPSHOT_RANKS_SQL})
SELECT o.domain, o.rank AS old_rank, n.rank AS new_rank
FROM ranked o JOIN ranked n ON o.domain = n.domain
WHERE o.snapshot = 'jan' AND n.snapshot = 'apr' AND o.rank <= 10 AND n.rank <= 10
"""

RANK_SHIFT_SQL = f"""
SELECT domain, old_rank, new_rank, rank_diff,
       CASE WHEN rank_diff > 0 THEN 'more popular' WHEN rank_diff < 0 THEN 'less popular' ELSE 'unchanged' END AS shift
FROM ({SNAPSHOT_COMPARISON_SQL})
WHERE old_rank IS NOT NULL AND new_rank IS NOT NULL AND old_rank <= 2000 AND new_rank <= 2000
"""

SNAPSHOT_PREVIEW_SQL = f"""
WITH ranked AS ({SNAPSHOT_RANKS_SQL}),
sized AS (SELECT *, max(rank) OVER (PARTITION BY snapshot) AS size FROM ranked)
SELECT snapshot, 'head' AS "end", rank, domain, visits, pageviews FROM sized WHERE rank <= 5
UNION ALL
SELECT snapshot, 'tail' AS "end", rank, domain, visits, pageviews FROM sized WHERE rank > size - 5
"""

FLAG_EVEN_VISITS_SQL = """
SELECT source_file, line_no, snapshot, domain, visits, visits % 2 = 0 AS is_even FROM domain_snapshots
"""

HIT_SNAPSHOTS_SQL = f"""
WITH tagged AS (
  SELECT CASE WHEN event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-31 00:00:00+00'
              THEN 'jan' ELSE 'apr' END AS snapshot,
         {_DOMAIN_KEY} AS domain, hit_id, visit_id, visitor_id, hit_type
  FROM site_hits
  WHERE (event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-31 00:00:00+00')
     OR (event_ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-04-30 00:00:00+00')
), agg AS (
  SELECT snapshot, domain, count(DISTINCT visit_id) AS visits,
         count(DISTINCT CASE WHEN hit_type = 'pageview' THEN hit_id END) AS pageviews,
         count(DISTINCT visitor_id) AS visitors
  FROM tagged GROUP BY snapshot, domain
)
SELECT snapshot, domain, visits, pageviews, visitors,
       CAST(row_number() OVER (PARTITION BY snapshot ORDER BY visits DESC, domain) AS INTEGER) AS rank
FROM agg
"""

HIT_TRAFFIC_MOVERS_SQL = f"""
WITH s AS ({HIT_SNAPSHOTS_SQL}),
cmp AS (
  SELECT a.domain, j.rank AS jan_rank, a.rank AS apr_rank, CAST(j.rank - a.rank AS INTEGER) AS rank_diff,
         j.visits AS jan_visits, a.visits AS apr_visits, a.visits - j.visits AS visit_diff
  FROM (SELECT * FROM s WHERE snapshot = 'apr') a LEFT JOIN (SELECT * FROM s WHERE snapshot = 'jan') j
    ON a.domain = j.domain
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY visit_diff DESC NULLS LAST, domain) AS INTEGER) AS position,
         domain, jan_rank, apr_rank, rank_diff, jan_visits, apr_visits, visit_diff
  FROM cmp) WHERE position <= 20
"""

HIT_REFERRER_MIX_SQL = f"""
WITH tagged AS (
  SELECT CASE WHEN event_ts < TIMESTAMPTZ '2026-01-31 00:00:00+00' THEN 'jan' ELSE 'apr' END AS snapshot,
         {_DOMAIN_KEY} AS domain, hit_id,
         coalesce(nullif(lower(regexp_replace(regexp_replace(regexp_extract(
                    referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')), ''),
                  '(direct)') AS referrer_host
  FROM site_hits
  WHERE (event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-31 00:00:00+00')
     OR (event_ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-04-30 00:00:00+00')),
per AS (SELECT snapshot, domain, referrer_host, count(DISTINCT hit_id) AS hits FROM tagged GROUP BY ALL),
tot AS (SELECT snapshot, domain, count(DISTINCT hit_id) AS n FROM tagged GROUP BY ALL)
SELECT snapshot, domain, referrer_host, hits, hits / n FROM per JOIN tot USING (snapshot, domain)
"""

CLEAN_SITE_HITS_SQL = f"""
SELECT DISTINCT ON (hit_id) hit_id, event_ts, received_ts, {_DOMAIN_KEY} AS domain, visitor_id, visit_id,
       hit_type, path, (epoch_us(received_ts) - epoch_us(event_ts)) > 3600000000 AS is_late
FROM site_hits
"""

RETURNING_VISITORS_SQL = f"""
WITH seen AS (
  SELECT {_DOMAIN_KEY} AS domain, visitor_id,
         bool_or(event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-31 00:00:00+00') AS jan,
         bool_or(event_ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-04-30 00:00:00+00') AS apr
  FROM site_hits WHERE visitor_id IS NOT NULL GROUP BY ALL)
SELECT domain, count(*) FILTER (WHERE jan), count(*) FILTER (WHERE apr), count(*) FILTER (WHERE jan AND apr),
       count(*) FILTER (WHERE jan AND NOT apr), count(*) FILTER (WHERE apr AND NOT jan),
       count(*) FILTER (WHERE jan AND apr) / NULLIF(count(*) FILTER (WHERE jan), 0)
FROM seen WHERE jan OR apr GROUP BY domain
"""

LANDING_PAGES_SQL = f"""
WITH h AS (SELECT DISTINCT ON (hit_id) *, {_DOMAIN_KEY} AS key FROM site_hits),
first AS (SELECT DISTINCT ON (key, visit_id) key, visit_id, regexp_replace(path, '[?#].*$', '', 's') AS page
          FROM h WHERE hit_type = 'pageview' ORDER BY key, visit_id, event_ts, hit_id),
v AS (SELECT key, visit_id, count(*) AS n, count(*) FILTER (WHERE hit_type = 'download') AS d FROM h GROUP BY ALL)
SELECT key, page, count(*), count(*) FILTER (WHERE n = 1), count(*) FILTER (WHERE d > 0), count(*) FILTER (WHERE n = 1) / count(*)
FROM v LEFT JOIN first USING (key, visit_id) GROUP BY ALL
"""
