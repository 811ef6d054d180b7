"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import output_folder
from tessera.sources.tables import write_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach: columns ``node`` and ``component``.

    Alternates two rewrites of the edge table until it no longer changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  The number of rounds grows with the
    logarithm of a component's longest path, and no node's neighbours are ever gathered in one row.  Each
    round is written to the session's shared folder, so a lost executor costs one round at most.  Loops and
    edges with a null end are ignored.
    """
    spark = edges.sparkSession
    folder = output_folder(spark, "connected_components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df = write_table(df.distinct(), f"{folder}/{name}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())

    a, b = F.col(a), F.col(b)
    links, state = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")), "links")
    turn = 0
    while True:
        turn += 1
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        lowest = both.groupBy("big").agg(F.min("small").alias("low")).select(
            F.col("big").alias("small"), F.least("big", "low").alias("low"))
        large = links.join(lowest, "small").select("big", F.col("low").alias("small"))
        low = large.groupBy("big").agg(F.min("small").alias("low"))
        small = large.join(low, "big").select(
            F.when(F.col("small") == F.col("low"), F.col("big")).otherwise(F.col("small")).alias("big"),
            F.col("low").alias("small"))
        links, new = stored(small, f"round-{turn}")
        if new == state:
            break
        state = new
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(
        links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())
