"""Dated event studies: daily volume, spikes, event windows and category mix.

Events are rows with a date, an entity (company) and categories (product,
issue).  Copies of one event share an id and count once: every count here
is a distinct count of the id, which Spark aggregates on (group, id) first,
so a hot entity is spread over many tasks.  Daily series are bounded by the
calendar (one row per day), so windows over a series stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import growth, safe_div


def daily_counts(events: DataFrame, day: str, event_id: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct events per day (and group)."""
    return events.groupBy(*by, F.col(day).alias("day")).agg(F.count_distinct(event_id).alias("complaints"))


def fill_calendar(counts: DataFrame, by: Sequence[str] = (), value: str = "complaints") -> DataFrame:
    """Every day from each group's first to last day, with missing days as 0."""
    bounds = counts.groupBy(*by).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = bounds.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return days.join(counts, [*by, "day"], "left").select(*by, "day", F.coalesce(value, F.lit(0)).cast("long")
                                                          .alias(value))


def daily_volume(events: DataFrame, day: str = "received", event_id: str = "complaint_id") -> DataFrame:
    """Events per calendar day, zero days included, with an ordinary least-squares linear trend."""
    daily = fill_calendar(daily_counts(events, day, event_id))
    start = daily.agg(F.min("day").alias("_d0"))
    with_t = daily.crossJoin(F.broadcast(start)).withColumn("_t", F.datediff("day", "_d0").cast("double"))
    fit = with_t.agg(F.regr_slope("complaints", "_t").alias("_b"), F.regr_intercept("complaints", "_t").alias("_a"))
    return with_t.crossJoin(F.broadcast(fit)).select(
        "day", "complaints", (F.col("_a") + F.col("_b") * F.col("_t")).alias("fitted"))


def iso_weekday(day: str | Column) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(day) + 1).cast("int")


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Days, total, mean per day and share of all events for each ISO weekday."""
    per = daily.groupBy(iso_weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("complaints").alias("total"))
    everything = daily.agg(F.sum("complaints").alias("_all"))
    return per.crossJoin(F.broadcast(everything)).select(
        "weekday", "days", "total", (F.col("total") / F.col("days")).alias("mean_daily"),
        safe_div("total", "_all").alias("share"))


def record_days(daily: DataFrame, factor: float = 2.0) -> DataFrame:
    """Days above every earlier day, flagged when above ``factor`` times the earlier record.

    The window runs over the calendar (one row per day), which is small
    whatever the number of events.
    """
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = daily.withColumn("previous_max", F.max("complaints").over(earlier))
    return prev.where(F.col("complaints") > F.col("previous_max")).select(
        "day", "complaints", "previous_max", (F.col("complaints") > F.lit(factor) * F.col("previous_max"))
        .alias("doubled"))


def anchor_table(spark: SparkSession, anchors: Sequence[tuple[str, dt.date]], months: int) -> DataFrame:
    """Entity, anchor date and the before / after window bounds (calendar months)."""
    df = spark.createDataFrame(list(anchors), "company string, anchor date")
    return df.select("company", "anchor",
                     F.add_months("anchor", -months).alias("_b0"),
                     F.add_months("anchor", months).alias("_a1"))


def near_anchors(events: DataFrame, anchors: Sequence[tuple[str, dt.date]], months: int,
                 day: str = "received") -> DataFrame:
    """Only the anchors' entities and the span of their windows: a filter Parquet scans can apply."""
    companies = sorted({c for c, _ in anchors})
    lo = min(d for _, d in anchors)
    hi = max(d for _, d in anchors)
    lo = dt.date(lo.year - (months // 12) - 1, lo.month, 1)
    hi = dt.date(hi.year + (months // 12) + 1, hi.month, 1)
    return events.where(F.col("company").isin(companies) & (F.col(day) >= F.lit(lo)) & (F.col(day) < F.lit(hi)))


def tag_windows(events: DataFrame, anchors: DataFrame, day: str = "received") -> DataFrame:
    """Events of each anchor's entity inside its before or after window, tagged by side.

    The anchor list is a small literal table, so it is broadcast.
    """
    joined = events.join(F.broadcast(anchors), "company")
    side = (F.when((F.col(day) >= F.col("_b0")) & (F.col(day) < F.col("anchor")), F.lit("before"))
            .when((F.col(day) >= F.col("anchor")) & (F.col(day) < F.col("_a1")), F.lit("after")))
    return joined.withColumn("side", side).where(F.col("side").isNotNull())


def event_impact(events: DataFrame, anchors: DataFrame, event_id: str = "complaint_id",
                 day: str = "received") -> DataFrame:
    """Count, daily rate and growth of an entity's events before against after each anchor."""
    tagged = tag_windows(events, anchors, day)
    counts = tagged.groupBy("company", "anchor").agg(
        F.count_distinct(F.when(F.col("side") == "before", F.col(event_id))).alias("before"),
        F.count_distinct(F.when(F.col("side") == "after", F.col(event_id))).alias("after"))
    out = anchors.join(counts, ["company", "anchor"], "left").select(
        "company", "anchor", F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("after", F.lit(0)).alias("after"),
        F.datediff("anchor", "_b0").alias("before_days"), F.datediff("_a1", "anchor").alias("after_days"))
    return out.select("*", (F.col("before") / F.col("before_days")).alias("before_rate"),
                      (F.col("after") / F.col("after_days")).alias("after_rate"),
                      growth("after", "before").alias("growth"))


def event_impact_by_category(events: DataFrame, anchors: DataFrame, category: str = "product",
                             event_id: str = "complaint_id", day: str = "received") -> DataFrame:
    """Per category: counts before and after the anchor, growth, and rank in each window.

    Ranks run over the categories of the output (a small aggregated table).
    """
    tagged = tag_windows(events, anchors, day)
    per = tagged.groupBy(category).agg(
        F.count_distinct(F.when(F.col("side") == "before", F.col(event_id))).alias("before"),
        F.count_distinct(F.when(F.col("side") == "after", F.col(event_id))).alias("after"))
    rb = Window.orderBy(F.col("before").desc(), F.col(category).asc())
    ra = Window.orderBy(F.col("after").desc(), F.col(category).asc())
    return per.select(category, "before", "after", growth("after", "before").alias("growth"),
                      F.row_number().over(rb).cast("int").alias("rank_before"),
                      F.row_number().over(ra).cast("int").alias("rank_after"))


def appeared_and_vanished(events: DataFrame, anchors: DataFrame, pair: Sequence[str],
                          day: str = "received") -> DataFrame:
    """Value pairs seen only after the anchor ('appeared') or only before it ('vanished')."""
    tagged = tag_windows(events, anchors, day)
    flags = tagged.groupBy(*pair).agg(F.max((F.col("side") == "before").cast("int")).alias("_b"),
                                      F.max((F.col("side") == "after").cast("int")).alias("_a"))
    status = F.when((F.col("_a") == 1) & (F.col("_b") == 0), "appeared").when(
        (F.col("_b") == 1) & (F.col("_a") == 0), "vanished")
    return flags.select(*pair, status.alias("status")).where(F.col("status").isNotNull())


def category_mix(events: DataFrame, focus: dt.date, category: str = "product", event_id: str = "complaint_id",
                 day: str = "received") -> DataFrame:
    """Each category's share of events on the focus day against its share over all days."""
    per = events.groupBy(category).agg(
        F.count_distinct(F.when(F.col(day) == F.lit(focus), F.col(event_id))).alias("day_count"),
        F.count_distinct(event_id).alias("all_count"))
    totals = per.agg(F.sum("day_count").alias("_day_total"), F.sum("all_count").alias("_all_total"))
    mixed = per.crossJoin(F.broadcast(totals)).select(
        category, "day_count", safe_div("day_count", "_day_total").alias("day_share"), "all_count",
        safe_div("all_count", "_all_total").alias("all_share"))
    return mixed.withColumn("lift", safe_div("day_share", "all_share"))


def field_coverage(events: DataFrame, filled: Column, by: str = "product", event_id: str = "complaint_id") -> DataFrame:
    """Events and events with a filled field, and their share, per group."""
    per = events.groupBy(by).agg(F.count_distinct(event_id).alias("complaints"),
                                 F.count_distinct(F.when(filled, F.col(event_id))).alias("with_narrative"))
    return per.withColumn("share", safe_div("with_narrative", "complaints"))


def return_to_baseline(events: DataFrame, anchors: DataFrame, window_days: int = 7,
                       event_id: str = "complaint_id", day: str = "received") -> DataFrame:
    """Pre-event mean, the post-event peak and the first later day the trailing mean is back at the mean.

    Works on the entity's daily series (zero days filled), which has one row per day.
    """
    mine = events.join(F.broadcast(anchors.select("company").distinct()), "company")
    daily = fill_calendar(daily_counts(mine, day, event_id, ["company"]), ["company"])
    series = daily.join(F.broadcast(anchors), "company")
    trailing = Window.partitionBy("company", "anchor").orderBy("day").rowsBetween(-(window_days - 1), 0)
    series = series.withColumn("_trail", F.avg("complaints").over(trailing))
    before = (F.col("day") >= F.col("_b0")) & (F.col("day") < F.col("anchor"))
    after = (F.col("day") >= F.col("anchor")) & (F.col("day") < F.col("_a1"))
    stats = series.groupBy("company", "anchor").agg(
        F.avg(F.when(before, F.col("complaints"))).alias("baseline"),
        F.min_by(F.struct("day", "complaints"),
                 F.when(after, F.struct((-F.col("complaints")).alias("c"), F.col("day").alias("d")))).alias("_peak"))
    stats = stats.select("company", "anchor", "baseline", F.col("_peak.day").alias("peak_day"),
                         F.col("_peak.complaints").alias("peak_count"))
    back = series.join(stats, ["company", "anchor"]).where(
        (F.col("day") > F.col("peak_day")) & (F.col("_trail") <= F.col("baseline"))).groupBy(
        "company", "anchor").agg(F.min("day").alias("return_day"))
    return stats.join(back, ["company", "anchor"], "left").select(
        "company", "anchor", "baseline", "peak_day", "peak_count", "return_day",
        F.datediff("return_day", "peak_day").alias("days_to_return"))


def _first_day_past(day: str | Column, months: int) -> Column:
    """The first day that, moved back by ``months``, lies after ``day``; a month's last day stands for all beyond it."""
    moved = F.add_months(day, months)
    return F.date_add(F.when(F.last_day(day) == day, F.last_day(moved)).otherwise(moved), 1)


def turning_points(events: DataFrame, months: int = 4, category: str = "product", event_id: str = "complaint_id",
                   day: str = "received") -> DataFrame:
    """Per company the day around which its events rose most, and the category behind the rise.

    Every day with full windows of ``months`` on both sides is considered.  An event counts as "after" for a run of
    days and as "before" for the next run, so it changes the two counts on three days only: running sums over those
    days cover the whole calendar, and a company has at most three rows for each day on which it has events.
    Companies that never rose are left out; of equal rises the earliest day counts.
    """
    daily = events.groupBy("company", category, F.col(day).alias("day")).agg(F.count_distinct(event_id).alias("n"))
    span = events.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).select(
        _first_day_past(F.date_sub("lo", 1), months).alias("_first"),
        F.date_sub(_first_day_past(F.date_add("hi", 1), -months), 1).alias("_last"))
    total = daily.groupBy("company", "day").agg(F.sum("n").alias("n"))

    def step(at: Column, before: Column, after: Column) -> Column:
        return F.struct(at.alias("anchor"), before.alias("before"), after.alias("after"))

    n, none = F.col("n"), F.lit(0).cast("long")
    steps = total.select("company", F.inline(F.array(
        step(_first_day_past(F.col("day"), -months), none, n), step(F.date_add("day", 1), n, -n),
        step(_first_day_past(F.col("day"), months), -n, none))))
    # One row holds the first and last day to consider.
    steps = steps.crossJoin(F.broadcast(span)).withColumn("anchor", F.greatest("anchor", "_first")).where(
        F.col("anchor") <= F.col("_last")).groupBy("company", "anchor").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    sofar = Window.partitionBy("company").orderBy("anchor").rowsBetween(Window.unboundedPreceding, 0)
    counts = steps.select("company", "anchor", F.sum("before").over(sofar).alias("before"),
                          F.sum("after").over(sofar).alias("after")).where(F.col("after") > F.col("before"))
    best = counts.groupBy("company").agg(F.min_by(
        F.struct("anchor", "before", "after"), F.struct(F.col("before") - F.col("after"), "anchor")).alias("_best")).select(
        "company", "_best.*")
    signed = F.when(F.col("day") >= F.col("anchor"), n).otherwise(-n)
    rises = daily.join(best, "company").where(
        (F.col("day") >= F.add_months("anchor", -months)) & (F.col("day") < F.add_months("anchor", months))).groupBy(
        *best.columns, category).agg(F.sum(signed).alias("_rise"))
    return rises.groupBy(*best.columns).agg(F.min_by(
        F.struct(category, "_rise"), F.struct(-F.col("_rise"), category)).alias("_top")).select(
        *best.columns, growth("after", "before").alias("growth"), f"_top.{category}",
        F.col("_top._rise").alias(f"{category}_rise"))
