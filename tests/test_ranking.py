"""Distributed ranks against Python sorting, on random data spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_position, ordered_rank


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 20), i) for i in range(n)]


def test_position_matches_sort(spark):
    rows = _rows(1, 3000)
    df = spark.createDataFrame(rows, "g string, v int, k long").repartition(13)
    got = {r["k"]: r["position"] for r in
           ordered_position(df, ["g"], [F.col("v").desc(), F.col("k").asc()], num_partitions=11).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_rank_shares_ties(spark):
    rows = _rows(2, 2000)
    df = spark.createDataFrame(rows, "g string, v int, k long").repartition(9)
    got = {r["k"]: r["rank"] for r in
           ordered_rank(df, [], [F.col("v").desc()], ["v"], [F.col("k").asc()]).collect()}
    expected = {r[2]: 1 + sum(1 for o in rows if o[1] > r[1]) for r in rows}
    assert got == expected


def test_single_partition_and_empty(spark):
    df = spark.createDataFrame([("x", 1, 1)], "g string, v int, k long")
    assert ordered_position(df, ["g"], ["v", "k"], num_partitions=1).first()["position"] == 1
    empty = df.where("false")
    assert ordered_position(empty, ["g"], ["v", "k"]).count() == 0
