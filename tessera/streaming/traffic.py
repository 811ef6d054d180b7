"""Streaming traffic counts from the hit log.

Windows are on event time with a watermark; a re-delivered hit is dropped by
``dropDuplicatesWithinWatermark`` on hit_id, whose state expires with the
watermark.  Exact distinct counts are not available on streams, so hits are
de-duplicated first and then counted; visitors use DataSketches HLL sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clean_key
from tessera.session import checkpoint_root, output_folder
from tessera.sources.schemas import SITE_HITS
from tessera.streaming.sinks import current_table, run_to_end, table_pattern, upsert_batches

WINDOW_COLUMNS = ["window_start", "window_end", "domain"]


def hit_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Hit files under ``path`` (a folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(SITE_HITS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def traffic_windows(hits: DataFrame, window: str = "5 minutes", slide: str | None = None,
                    watermark: str = "1 hour") -> DataFrame:
    """Distinct hits and pageviews per event-time window and domain key, late rows past the watermark dropped."""
    deduped = hits.withWatermark("event_ts", watermark).dropDuplicatesWithinWatermark(["hit_id"])
    win = F.window("event_ts", window, slide) if slide else F.window("event_ts", window)
    agg = deduped.groupBy(win.alias("w"), clean_key("domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("hit_type") == "pageview").alias("pageviews"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "domain", "hits",
                      "pageviews")


def daily_sketches(hits: DataFrame, watermark: str = "1 day", lg_k: int = 14) -> DataFrame:
    """Per UTC day and domain key: a visitor HLL sketch and the distinct hits, late rows past the watermark dropped.

    State holds one sketch per day and domain; sliding windows are unions of
    daily sketches (:func:`rolling_windows`), so a hit is stored once, not in
    every window that covers it.
    """
    deduped = hits.withWatermark("event_ts", watermark).dropDuplicatesWithinWatermark(["hit_id"])
    agg = deduped.groupBy(F.window("event_ts", "1 day").alias("w"), clean_key("domain").alias("domain")).agg(
        F.hll_sketch_agg("visitor_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("hits"))
    return agg.select(F.col("w.start").alias("day_start"), "domain", "sketch", "hits")


def rolling_windows(daily: DataFrame, days: int = 30) -> DataFrame:
    """``days``-day windows sliding daily, from one sketch per day and domain.

    The daily sketches are shuffled once, by domain; everything else happens among the days of a domain.  Each day on
    which a window begins gets the union of 1, 2, 4, ... days from it on, made of two shorter ones.  A window is the
    union of the longest two that it holds; where they overlap, a visitor still counts once.
    """
    by_day = Window.partitionBy("domain").orderBy("day")
    numbered = daily.withColumn("day", F.floor(F.unix_seconds("day_start") / 86400))
    # Every window begins on a day with hits or up to days - 1 before it, but after the day with hits before that.
    first = F.greatest(F.col("day") - (days - 1), F.lag("day").over(by_day) + 1)
    own = numbered.select("domain", "day", "sketch", "hits", first.alias("first"))
    spans = own.select("domain", F.inline(F.transform(F.sequence("first", "day"), lambda start: F.struct(
        start.alias("day"), F.when(start == F.col("day"), F.col("sketch")).alias("sketch"),
        F.when(start == F.col("day"), F.col("hits")).alias("hits")))))
    spans = spans.withColumn("hits", F.sum("hits").over(by_day.rangeBetween(0, days - 1)))
    length = 1
    while True:
        step = min(length, days - length)
        later = F.first("sketch").over(by_day.rangeBetween(step, step))
        pair = spans.withColumn("later", later)
        spans = pair.select("domain", "day", F.hll_union(F.coalesce("sketch", "later"), F.coalesce("later", "sketch")).alias("sketch"), "hits")
        length += step
        if length == days:
            break
    return spans.select(
        F.timestamp_seconds(F.col("day") * 86400).alias("window_start"), F.timestamp_seconds((F.col("day") + days) * 86400).alias("window_end"),
        "domain", F.least(F.hll_sketch_estimate("sketch"), F.col("hits")).alias("visitors"), "hits")


def _run(spark: SparkSession, stream: DataFrame, job: str, out_dir: str | None, keys: list[str],
         columns: list[str]) -> DataFrame:
    folder = output_folder(spark, job, out_dir)
    checkpoint = f"{folder}/_checkpoint" if out_dir else f"{checkpoint_root(spark)}/streams/{folder.rsplit('/', 1)[-1]}"
    builder = stream.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{folder}/sink", keys))
    run_to_end(builder, checkpoint)
    return current_table(spark, f"{folder}/sink", keys, columns)


def stream_traffic_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Five-minute hits and pageviews per domain, kept up to date from the hit stream; returns the sink table."""
    stream = traffic_windows(hit_stream(spark, source or table_pattern(data_dir, "site_hits")))
    return _run(spark, stream, "stream_traffic_windows", out_dir, ["window_start", "domain"],
                [*WINDOW_COLUMNS, "hits", "pageviews"])


def stream_rolling_visitors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Approximate visitors per domain over 30-day windows sliding daily, maintained from the hit stream.

    The stream keeps daily sketches in its sink; the windows are read off them.
    """
    stream = daily_sketches(hit_stream(spark, source or table_pattern(data_dir, "site_hits")))
    daily = _run(spark, stream, "stream_rolling_visitors", out_dir, ["day_start", "domain"],
                 ["day_start", "domain", "sketch", "hits"])
    return rolling_windows(daily, 30)
