"""Ranked traffic snapshots: build, rank, compare and list the movers.

A snapshot is a table of (snapshot, domain, visits, pageviews).  Ranks are
explicit columns because Spark rows have no order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clean_key, growth, safe_div
from tessera.operators.ranking import ordered_position

BOARD_METRICS = ["page_diff", "pct_page_diff", "visit_diff", "pct_visit_diff"]
"""The four leaderboard metrics: absolute and relative change in pageviews and visits."""


def keep_last(df: DataFrame, keys: Sequence[str], seq: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``seq``.

    Written as ``max_by`` in a grouped aggregate, so a key that repeats many
    times is combined map-side before the shuffle instead of sorted in one task.
    """
    latest = F.max_by(F.struct(*values), F.struct(*seq)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def rank_snapshot(df: DataFrame, key: str = "domain", order_by: Sequence[str | Column] | None = None,
                  group: str = "snapshot", out: str = "rank") -> DataFrame:
    """Rank rows from 1 within each snapshot: visits descending, then key; no shared ranks."""
    order = list(order_by) if order_by else [F.col("visits").desc(), F.col(key).asc()]
    return ordered_position(df, [group], order, out=out)


def snapshot_ranks(snapshots: DataFrame) -> DataFrame:
    """Domain key, last listing of a repeated key, then ranks per snapshot label."""
    keyed = snapshots.select("snapshot", clean_key("domain").alias("domain"), "source_file", "line_no",
                             "visits", "pageviews")
    last = keep_last(keyed, ["snapshot", "domain"], ["source_file", "line_no"], ["visits", "pageviews"])
    return rank_snapshot(last).select("snapshot", "domain", "rank", "visits", "pageviews")


def prefix_measures(df: DataFrame, key: str, measures: Sequence[str], prefix: str) -> DataFrame:
    """Keep the key and the measures, renamed ``<prefix>_<name>``."""
    return df.select(key, *[F.col(m).alias(f"{prefix}_{m}") for m in measures])


def compare_snapshots(old: DataFrame, new: DataFrame, key: str = "domain", how: str = "right") -> DataFrame:
    """Join two keyed snapshots; the default keeps every key of the newer one."""
    return old.join(new, key, how)


def snapshot_deltas(cmp: DataFrame, old: str = "old", new: str = "new") -> DataFrame:
    """``rank_diff = old - new`` (positive means it climbed); measure differences are new - old."""
    return cmp.withColumns({
        "rank_diff": (F.col(f"{old}_rank") - F.col(f"{new}_rank")).cast("int"),
        "visit_diff": F.col(f"{new}_visits") - F.col(f"{old}_visits"),
        "page_diff": F.col(f"{new}_pageviews") - F.col(f"{old}_pageviews"),
    })


def snapshot_growth(cmp: DataFrame, old: str = "old", new: str = "new") -> DataFrame:
    """Relative change ``new / old - 1`` as a fraction; NULL on a zero or missing base."""
    return cmp.withColumns({
        "pct_visit_diff": growth(f"{new}_visits", f"{old}_visits"),
        "pct_page_diff": growth(f"{new}_pageviews", f"{old}_pageviews"),
    })


def comparison(ranked: DataFrame, old_label: str, new_label: str) -> DataFrame:
    """Every key of the newer snapshot with both ranks, differences and growth."""
    measures = ["rank", "visits", "pageviews"]
    old = prefix_measures(ranked.where(F.col("snapshot") == old_label), "domain", measures, "old")
    new = prefix_measures(ranked.where(F.col("snapshot") == new_label), "domain", measures, "new")
    cmp = snapshot_growth(snapshot_deltas(compare_snapshots(old, new, "domain", "right")))
    return cmp.select(
        "domain", "old_rank", "old_visits", "old_pageviews", "new_rank", "new_visits", "new_pageviews",
        "rank_diff", "visit_diff", "page_diff", "pct_visit_diff", "pct_page_diff",
    )


def top_movers(cmp: DataFrame, metrics: Sequence[str] = BOARD_METRICS, k: int = 20, key: str = "domain") -> DataFrame:
    """Leaderboards ``<metric>_gain`` (largest first) and ``<metric>_loss`` (smallest first).

    NULL values sort last and ties go by key.  All boards come from one pass:
    the metrics are unpivoted and ``row_number() <= k`` per board is planned
    as a group limit that trims each partition before the shuffle.
    """
    long = cmp.select(key, F.explode(F.array(*[
        F.struct(F.lit(f"{m}_{d}").alias("board"), F.col(m).cast("double").alias("value"),
                 (F.col(m).cast("double") * (-1.0 if d == "gain" else 1.0)).alias("_sort"))
        for m in metrics for d in ("gain", "loss")
    ])).alias("_b")).select(key, "_b.*")
    w = Window.partitionBy("board").orderBy(F.col("_sort").asc_nulls_last(), F.col(key).asc())
    return (long.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("board", F.col("position").cast("int"), key, "value"))


def lookup_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose key equals ``value`` after trimming and lower-casing it; none if unknown."""
    wanted = value.strip().lower()
    return df.where(F.col(key) == F.lit(wanted))


def fill_missing_rank(cmp: DataFrame, old_ranked: DataFrame) -> DataFrame:
    """Give keys absent from the old snapshot the stand-in rank ``old size + 1``."""
    size = old_ranked.agg(F.count(F.lit(1)).alias("_old_n"))
    filled = F.coalesce(F.col("old_rank"), (F.col("_old_n") + 1).cast("int"))
    return cmp.crossJoin(F.broadcast(size)).select(
        "domain", "new_rank", filled.alias("filled_old_rank"),
        (filled - F.col("new_rank")).cast("int").alias("filled_rank_diff"),
        F.col("old_rank").isNull().alias("was_missing"),
    )


def persistent_top(ranked: DataFrame, old_label: str, new_label: str, k: int = 10) -> DataFrame:
    """Keys ranked at most ``k`` in both snapshots, with both ranks."""
    old = ranked.where((F.col("snapshot") == old_label) & (F.col("rank") <= k)).select(
        "domain", F.col("rank").alias("old_rank"))
    new = ranked.where((F.col("snapshot") == new_label) & (F.col("rank") <= k)).select(
        "domain", F.col("rank").alias("new_rank"))
    return old.join(new, "domain", "inner")


def rank_shift(cmp: DataFrame, max_rank: int = 2000) -> DataFrame:
    """Old against new rank for keys ranked in both, labelled by the sign of the change."""
    kept = cmp.where(F.col("old_rank").isNotNull() & F.col("new_rank").isNotNull()
                     & (F.col("old_rank") <= max_rank) & (F.col("new_rank") <= max_rank))
    shift = (F.when(F.col("rank_diff") > 0, "more popular").when(F.col("rank_diff") < 0, "less popular")
             .otherwise("unchanged"))
    return kept.select("domain", "old_rank", "new_rank", "rank_diff", shift.alias("shift"))


def preview(ranked: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best and ``n`` worst ranked rows of each snapshot (ends 'head' and 'tail')."""
    sizes = ranked.groupBy("snapshot").agg(F.max("rank").alias("_size"))
    with_size = ranked.join(F.broadcast(sizes), "snapshot")
    head = with_size.where(F.col("rank") <= n).withColumn("end", F.lit("head"))
    tail = with_size.where(F.col("rank") > F.col("_size") - n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("snapshot", "end", "rank", "domain", "visits", "pageviews")


def flag_rows(df: DataFrame, predicate: Column, name: str = "flag", keep_only: bool = False) -> DataFrame:
    """Add the boolean ``name``; with ``keep_only`` keep just the rows where it is true."""
    flagged = df.withColumn(name, predicate)
    return flagged.where(F.col(name)) if keep_only else flagged


def visits_quantiles(ranked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n and approximate p25, p50, p75, p99 of visits per snapshot (rank error about 1/accuracy)."""
    q = F.percentile_approx("visits", [0.25, 0.5, 0.75, 0.99], accuracy)
    return ranked.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "snapshot", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def tag_snapshot_windows(hits: DataFrame, ends: dict[str, datetime], days: int = 30) -> DataFrame:
    """Hits inside ``[end - days, end)`` of each label, tagged with it and with the domain key.

    The time windows are a filter on event_ts that reaches the Parquet scan.
    """
    label = None
    window = None
    for name, end in ends.items():
        start = end - timedelta(days=days)
        inside = (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
        label = F.when(inside, F.lit(name)) if label is None else label.when(inside, F.lit(name))
        window = inside if window is None else (window | inside)
    return hits.where(window).withColumn("snapshot", label).withColumn("domain", clean_key("domain"))


def traffic_snapshot(hits: DataFrame, ends: dict[str, datetime], days: int = 30) -> DataFrame:
    """Visits, pageviews and visitors per domain key over ``[end - days, end)`` per label.

    Repeated deliveries of a hit need no separate de-duplication: every
    figure is a distinct count (visit_id, pageview hit_id, visitor_id), which
    Spark plans as an aggregate on (label, key, id) first, so one hot domain
    is still spread over many tasks.
    """
    tagged = tag_snapshot_windows(hits, ends, days)
    return tagged.groupBy("snapshot", "domain").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct(F.when(F.col("hit_type") == "pageview", F.col("hit_id"))).alias("pageviews"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def returning_visitors(hits: DataFrame, ends: dict[str, datetime], days: int = 30) -> DataFrame:
    """Per domain key, how many visitors of the first window came back in the second, and how many didn't or are new.

    ``ends`` holds two labels with the end of their windows.  Each visitor of a domain is first reduced to two flags, so
    a domain with a tenth of all hits is spread by visitor, and the flags are then added up.
    """
    old, new = ends
    seen = tag_snapshot_windows(hits, ends, days).where("visitor_id is not null").groupBy("domain", "visitor_id").agg(
        *[F.max((F.col("snapshot") == label).cast("int")).alias(label) for label in ends])
    counts = seen.groupBy("domain").agg(
        F.sum(old).alias(f"{old}_visitors"), F.sum(new).alias(f"{new}_visitors"), F.sum(F.col(old) * F.col(new)).alias("returned"))
    return counts.withColumns({
        "lost": F.col(f"{old}_visitors") - F.col("returned"), "gained": F.col(f"{new}_visitors") - F.col("returned"),
        "return_share": safe_div("returned", f"{old}_visitors")})


def rank_history(ranked: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per domain key with its rank, visits and pageviews in each snapshot, NULL where it isn't listed."""
    values = ("rank", "visits", "pageviews")
    listed = ranked.where(F.col("snapshot").isin(list(labels)))
    wide = listed.groupBy("domain").agg(
        *[F.max(F.when(F.col("snapshot") == label, F.col(v))).alias(f"{label}_{v}") for label in labels for v in values],
        F.count("*").cast("int").alias("snapshots"))
    return wide.select("domain", *[f"{label}_{v}" for label in labels for v in values], "snapshots")


def landing_pages(hits: DataFrame) -> DataFrame:
    """Visits, bounces and downloads per domain and the page on which a visit began.

    A visit is one domain key and visit_id.  One aggregate per visit tells all: a bounce has equal smallest and
    greatest hit_id, so re-delivered hits need no step of their own, and a hot domain is spread by its visits.
    """
    seen = hits.select(clean_key("domain").alias("domain"), "visit_id", "hit_id", "hit_type", "event_ts",
                       F.regexp_extract("path", "^[^?#]*", 0).alias("_page"))
    viewed = F.when(F.col("hit_type") == "pageview", F.struct("event_ts", "hit_id"))
    visits = seen.groupBy("domain", "visit_id").agg(
        F.min_by("_page", viewed).alias("landing_page"), (F.min("hit_id") == F.max("hit_id")).alias("_bounced"),
        F.bool_or(F.col("hit_type") == "download").alias("_downloaded"))
    return visits.groupBy("domain", "landing_page").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_bounced").alias("bounces"),
        F.count_if("_downloaded").alias("downloads")).withColumn("bounce_share", F.col("bounces") / F.col("visits"))
