"""Exact ranks over large groups without putting a group in one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of a
group to one task; with a few huge groups (three snapshot labels, one global
ranking) that task holds a third of the data.  Here the rows are instead
range-partitioned on (group, order), numbered inside each partition, and
shifted by the row counts of the earlier partitions of the same group.  The
table of offsets has at most (partitions + groups) rows, so it is broadcast.

The numbered rows are checkpointed to the shared checkpoint folder: the
upstream work runs once for both the offsets and the numbering, and the
numbers survive the loss of an executor unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def ordered_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in the given order.

    Give ``order_cols`` a total order (end with a unique key) for a
    reproducible numbering.  Intended for few, large groups; many small
    groups are cheaper with a plain window.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = _cols(group_cols) + _cols(order_cols)
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        "_first",
    )
    cond = [ranged["_pid"] == offsets["_opid"]] + [ranged[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols]
    joined = ranged.join(F.broadcast(offsets), cond, "inner")
    return joined.withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_mid", "_opid", "_before", "_first", *[f"_o_{g}" for g in group_cols]
    )


def ordered_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_order: Sequence[str | Column],
    value_cols: Sequence[str],
    tie_cols: Sequence[str | Column],
    out: str = "rank",
) -> DataFrame:
    """Add ``out`` with SQL ``rank()`` semantics: 1 + rows ordered strictly before.

    Rows equal on ``value_cols`` share the rank of the first of them.  Positions
    come from :func:`ordered_position`; the first position per value is an
    aggregate joined back on the value (adaptive execution splits a hot value).
    """
    pos = ordered_position(df, group_cols, list(value_order) + list(tie_cols), out="_pos")
    keys = list(group_cols) + list(value_cols)
    firsts = pos.groupBy(*keys).agg(F.min("_pos").alias(out))
    cond = [pos[k].eqNullSafe(firsts[k]) for k in keys]
    return pos.join(firsts, cond, "inner").select(pos["*"], firsts[out]).drop("_pos")
