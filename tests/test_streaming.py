"""Streams against their batch twins and exact bounds, including a stop and restart."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq

from tessera.streaming import traffic as stream_traffic
from tessera.streaming import triangles as stream_triangles
from tests.conftest import assert_rows_equal


def _split_by_arrival(src: str, folder: str, parts: int, order: str) -> list[str]:
    """Write the table as ``parts`` files in arrival order, so each file is one micro-batch."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_right_edge_restart_equals_batch(spark, sf001, scratch):
    files = _split_by_arrival(f"{sf001}/triangle_cells.parquet", f"{scratch}/all", 6, "received_ts")
    live = f"{scratch}/live"
    os.makedirs(live)
    for f in files[:3]:
        os.link(f, f"{live}/{os.path.basename(f)}")
    stream_triangles.stream_right_edge(spark, sf001, out_dir=f"{scratch}/out", source=live)
    for f in files[3:]:
        os.link(f, f"{live}/{os.path.basename(f)}")
    got = stream_triangles.stream_right_edge(spark, sf001, out_dir=f"{scratch}/out", source=live)
    batch = stream_triangles.right_edge_updates(spark.read.parquet(f"{sf001}/triangle_cells.parquet"))
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in batch.select(*got.columns).collect()])


def test_traffic_windows_within_bounds(spark, sf001, scratch):
    _split_by_arrival(f"{sf001}/site_hits.parquet", f"{scratch}/hits", 8, "received_ts")
    got = {(r["window_start"], r["domain"]): (r["hits"], r["pageviews"]) for r in
           stream_traffic.stream_traffic_windows(spark, sf001, out_dir=f"{scratch}/o", source=f"{scratch}/hits").collect()}
    q = r"""
      SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS w, lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) AS d,
             count(DISTINCT hit_id) {f}, count(DISTINCT hit_id) FILTER (WHERE hit_type = 'pageview') {f2}
      FROM '{p}' {where} GROUP BY ALL"""
    p = f"{sf001}/site_hits.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    every = {(w.replace(tzinfo=None), d): (h, pv) for w, d, h, pv in con.execute(q.format(f="", f2="", p=p, where="")).fetchall()}
    ontime = {(w.replace(tzinfo=None), d): (h, pv) for w, d, h, pv in con.execute(q.format(
        f="", f2="", p=p, where="WHERE received_ts - event_ts <= INTERVAL 1 HOUR")).fetchall()}
    assert set(got) <= set(every) and set(ontime) <= set(got)
    for k, (h, pv) in got.items():
        lo = ontime.get(k, (0, 0))
        assert lo[0] <= h <= every[k][0] and lo[1] <= pv <= every[k][1]


def test_rolling_visitors_within_bounds(spark, sf0001, scratch):
    _split_by_arrival(f"{sf0001}/site_hits.parquet", f"{scratch}/hits", 4, "received_ts")
    got = stream_traffic.stream_rolling_visitors(spark, sf0001, out_dir=f"{scratch}/o", source=f"{scratch}/hits").collect()
    assert got
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    p = f"{sf0001}/site_hits.parquet"
    for r in got[:200]:
        start, end, dom = r["window_start"], r["window_end"], r["domain"]
        exact_v, exact_h = con.execute(
            rf"""SELECT count(DISTINCT visitor_id), count(DISTINCT hit_id) FROM '{p}'
                WHERE event_ts >= ?::TIMESTAMPTZ AND event_ts < ?::TIMESTAMPTZ
                  AND lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) = ?
                  AND received_ts - event_ts <= INTERVAL 1 DAY""",
            [start.isoformat() + "+00", end.isoformat() + "+00", dom]).fetchone()
        assert (end - start).days == 30 and start.hour == 0 and start.minute == 0
        assert r["hits"] >= exact_h
        assert abs(r["visitors"] - exact_v) <= 0.05 * max(exact_v, 1) + (r["hits"] - exact_h)


def test_windows_from_spans_equal_all_days_together(spark):
    import datetime as dt

    from pyspark.sql import functions as F
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up visits: two domains with gaps between their days.
    visits = [(first + dt.timedelta(days=d), d % 3 // 2 * "b" or "a", v) for d in (0, 1, 2, 5, 29, 30, 31, 44, 70) for v in range(d, d + 40, 2)]
    rows = spark.createDataFrame(visits, "day_start timestamp, domain string, visitor long")
    daily = rows.groupBy("day_start", "domain").agg(F.hll_sketch_agg("visitor", 14).alias("sketch"), F.count("*").alias("hits"))
    for days in (1, 7, 30):
        expected = {}
        for day, domain, visitor in visits:
            for back in range(days):
                expected.setdefault((day - dt.timedelta(days=back), domain), []).append(visitor)
        got = {(r.window_start.replace(tzinfo=dt.timezone.utc), r.domain): (r.window_end - r.window_start, r.visitors, r.hits)
               for r in stream_traffic.rolling_windows(daily, days).collect()}
        assert got == {k: (dt.timedelta(days=days), len(set(v)), len(v)) for k, v in expected.items()}


def test_windows_shuffle_the_sketches_once(spark):
    daily = spark.createDataFrame([], "day_start timestamp, domain string, sketch binary, hits long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = stream_traffic.rolling_windows(daily, 30)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange hashpartitioning") == 1


def test_sink_reads_the_newest_base_and_later_batches(spark, scratch):
    from tessera.streaming.sinks import current_table, upsert_batches
    write, sink = upsert_batches(f"{scratch}/sink", ["k"], every=3), f"{scratch}/sink"
    for batch_id in (0, 1, 2, 3, 4, 4, 5):  # a restart repeats batch 4, and the last base has no later batch yet
        write(spark.createDataFrame([(batch_id % 4, batch_id), (9, batch_id)], "k int, v int"), batch_id)
    table = current_table(spark, sink, ["k"], ["k", "v"])
    assert {tuple(r) for r in table.collect()} == {(0, 4), (1, 5), (2, 2), (3, 3), (9, 5)}
    # A row put into a batch that the base already holds would only show up if old batches were still read.
    spark.createDataFrame([(77, 0)], "k int, v int").write.mode("append").parquet(f"{sink}/level=batch/batch_id=1")
    assert current_table(spark, sink, ["k"], ["k", "v"]).where("k = 77").count() == 0
