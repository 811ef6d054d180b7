"""Traffic snapshot jobs against their reference SQL, plus edge cases on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import snapshots as snap
from tessera.plans import traffic
from tests.conftest import assert_matches_sql


def test_snapshot_ranks(spark, sf001):
    assert_matches_sql(traffic.snapshot_ranks(spark, sf001), traffic.SNAPSHOT_RANKS_SQL, sf001)


def test_comparison(spark, sf001, scratch):
    df = traffic.traffic_snapshot_comparison(spark, sf001, out_dir=f"{scratch}/cmp")
    assert_matches_sql(df, traffic.SNAPSHOT_COMPARISON_SQL, sf001)


def test_top_movers(spark, sf001):
    assert_matches_sql(traffic.top_traffic_movers(spark, sf001), traffic.TOP_MOVERS_SQL, sf001)


def test_odd_rows(spark, odd, scratch):
    assert_matches_sql(traffic.snapshot_ranks(spark, odd), traffic.SNAPSHOT_RANKS_SQL, odd)
    assert_matches_sql(traffic.top_traffic_movers(spark, odd), traffic.TOP_MOVERS_SQL, odd)
    assert_matches_sql(traffic.fill_missing_rank(spark, odd), traffic.FILL_MISSING_RANK_SQL, odd)
    assert_matches_sql(traffic.snapshot_preview(spark, odd), traffic.SNAPSHOT_PREVIEW_SQL, odd)
    assert_matches_sql(traffic.traffic_snapshot_from_hits(spark, odd), traffic.HIT_SNAPSHOTS_SQL, odd)
    assert_matches_sql(traffic.hit_traffic_movers(spark, odd, out_dir=f"{scratch}/m"), traffic.HIT_TRAFFIC_MOVERS_SQL, odd)
    assert_matches_sql(traffic.clean_site_hits(spark, odd, out_dir=f"{scratch}/c"), traffic.CLEAN_SITE_HITS_SQL, odd)


def test_lookup_fill_persistent_shift_preview_flag(spark, sf001):
    assert_matches_sql(traffic.domain_lookup(spark, sf001, "  Portal.Example.ORG "), traffic.DOMAIN_LOOKUP_SQL, sf001)
    assert traffic.domain_lookup(spark, sf001, "no-such.example").count() == 0
    assert_matches_sql(traffic.fill_missing_rank(spark, sf001), traffic.FILL_MISSING_RANK_SQL, sf001)
    assert_matches_sql(traffic.persistent_top_domains(spark, sf001), traffic.PERSISTENT_TOP_SQL, sf001)
    assert_matches_sql(traffic.rank_shift_view(spark, sf001), traffic.RANK_SHIFT_SQL, sf001)
    assert_matches_sql(traffic.snapshot_preview(spark, sf001), traffic.SNAPSHOT_PREVIEW_SQL, sf001)
    assert_matches_sql(traffic.flag_even_visits(spark, sf001), traffic.FLAG_EVEN_VISITS_SQL, sf001)


def test_landing_pages(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(traffic.landing_pages(spark, d), traffic.LANDING_PAGES_SQL, d)


def test_hit_snapshots_and_movers(spark, sf001, scratch):
    assert_matches_sql(traffic.traffic_snapshot_from_hits(spark, sf001), traffic.HIT_SNAPSHOTS_SQL, sf001)
    movers = traffic.hit_traffic_movers(spark, sf001, out_dir=f"{scratch}/movers")
    assert_matches_sql(movers, traffic.HIT_TRAFFIC_MOVERS_SQL, sf001)


def test_clean_site_hits(spark, sf001, scratch):
    df = traffic.clean_site_hits(spark, sf001, out_dir=f"{scratch}/clean")
    assert_matches_sql(df, traffic.CLEAN_SITE_HITS_SQL, sf001)
    report = spark.read.parquet(f"{scratch}/clean/report").first()
    assert report["removed_repeats"] == report["rows"] - report["hits"]


def test_approx_daily_visitors_within_tolerance(spark, sf001):
    from tests.conftest import duck_rows
    got = {(r["day"], r["domain"]): (r["visitors"], r["hits"]) for r in traffic.approx_daily_visitors(spark, sf001).collect()}
    exact = duck_rows(r"""
        SELECT CAST(event_ts AS DATE), lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')),
               count(DISTINCT visitor_id), count(DISTINCT hit_id)
        FROM site_hits GROUP BY ALL""", sf001)
    assert len(got) == len(exact)
    for day, dom, visitors, hits in exact:
        v, h = got[(day, dom)]
        assert h == hits
        assert abs(v - visitors) <= 0.05 * visitors + 1e-9


def test_approx_quantiles_within_one_percent(spark, sf001):
    ranked = traffic.snapshot_ranks(spark, sf001).collect()
    by_snap: dict[str, list[int]] = {}
    for r in ranked:
        by_snap.setdefault(r["snapshot"], []).append(r["visits"])
    import math
    for row in traffic.approx_visits_quantiles(spark, sf001).collect():
        values = sorted(by_snap[row["snapshot"]])
        n = len(values)
        assert row["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(1, 0.01 * n)


def test_comparison_edges(spark):
    # Made-up snapshots covering a fall, a zero base, a vanished key and a new key tied with another.
    rows = [
        ("jan", "f1", 1, "a", 100, 200), ("jan", "f1", 2, "b", 80, 0), ("jan", "f1", 3, "c", 10, 10),
        ("apr", "f2", 1, "b", 160, 40), ("apr", "f2", 2, "a", 50, 100), ("apr", "f2", 3, "D ", 50, 60),
    ]
    df = spark.createDataFrame(rows, "snapshot string, source_file string, line_no int, domain string, visits long, pageviews long")
    cmp = snap.comparison(snap.snapshot_ranks(df), "jan", "apr")
    got = {r["domain"]: r for r in cmp.collect()}
    assert set(got) == {"a", "b", "d"}
    assert (got["a"]["rank_diff"], got["a"]["visit_diff"], got["a"]["pct_page_diff"]) == (-1, -50, -0.5)
    assert (got["b"]["rank_diff"], got["b"]["visit_diff"], got["b"]["pct_page_diff"]) == (1, 80, None)
    assert got["d"]["old_rank"] is None and got["d"]["rank_diff"] is None
    assert (got["a"]["new_rank"], got["d"]["new_rank"]) == (2, 3)


def test_last_listing_wins_and_position_is_dense(spark):
    # Made-up listing where 'k005' appears twice; the later line carries the corrected figure.
    rows = [("s", "f", i, f"k{i:03d}", 1000 - i, i) for i in range(1, 200)] + [("s", "f", 500, " K005", 1, 1)]
    df = spark.createDataFrame(rows, "snapshot string, source_file string, line_no int, domain string, visits long, pageviews long")
    ranked = snap.snapshot_ranks(df.repartition(7))
    got = {r["domain"]: (r["rank"], r["visits"]) for r in ranked.collect()}
    assert len(got) == 199
    assert got["k005"] == (199, 1)
    assert sorted(r for r, _ in got.values()) == list(range(1, 200))


def test_read_snapshot_csvs_then_rank(spark, sf001, scratch):
    from tessera.sources.snapshots import read_snapshots
    rows = spark.read.parquet(f"{sf001}/domain_snapshots.parquet")
    paths = {}
    for label in ("jan", "apr"):
        path = f"{scratch}/{label}"
        (rows.where(F.col("snapshot") == label).orderBy("line_no").select("domain", "visits", "pageviews")
         .coalesce(1).write.option("header", "true").csv(path))
        paths[label] = path
    read = read_snapshots(spark, paths)
    assert read.count() == rows.where(F.col("snapshot").isin("jan", "apr")).count()
    assert {r["snapshot"] for r in read.select("snapshot").distinct().collect()} == {"jan", "apr"}
    assert read.where(F.col("source_file").isNull()).count() == 0


def test_hit_referrer_mix(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(traffic.hit_referrer_mix(spark, d), traffic.HIT_REFERRER_MIX_SQL, d)


def test_returning_visitors(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(traffic.returning_visitors(spark, folder), traffic.RETURNING_VISITORS_SQL, folder)
