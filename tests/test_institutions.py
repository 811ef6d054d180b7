"""Research-funding jobs: reference SQL, and DBSCAN against a brute-force check."""

from __future__ import annotations

import math

import duckdb
import pytest
from tessera.sources.schemas import FUNDING_FIELDS
from tessera.sources.tables import write_table
from tests.conftest import assert_matches_sql


def brute_dbscan(pts: dict[int, tuple], eps: float, min_points: int) -> dict[int, tuple[int, bool]]:
    ids = sorted(pts)
    nb = {i: [j for j in ids if math.dist(pts[i], pts[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_points}
    label = {}
    for i in sorted(core):
        if i in label:
            continue
        stack, comp = [i], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack += [y for y in nb[x] if y in core and y not in comp]
        for x in comp:
            label[x] = min(comp)
    out = {}
    for i in ids:
        if i in core:
            out[i] = (label[i], True)
        else:
            near = [label[j] for j in nb[i] if j in core]
            out[i] = (min(near) if near else -1, False)
    return out


def _points(d):
    rows = duckdb.sql(f"SELECT institution_id, {', '.join(f'coalesce({f}, 0)' for f in FUNDING_FIELDS)} "
                      f"FROM '{d}/research_funding.parquet'").fetchall()
    return {r[0]: tuple(r[1:]) for r in rows}


def brute_ward(pts: dict[int, tuple]) -> list[tuple]:
    clusters = {i: (1, tuple(p)) for i, p in pts.items()}
    merges = []
    while len(clusters) > 1:
        best = None
        ids = sorted(clusters)
        for x in range(len(ids)):
            for y in range(x + 1, len(ids)):
                a, b = ids[x], ids[y]
                (sa, ca), (sb, cb) = clusters[a], clusters[b]
                d = math.sqrt(2 * sa * sb / (sa + sb) * sum((u - v) ** 2 for u, v in zip(ca, cb)))
                cand = (d, a, b)
                if best is None or cand < best:
                    best = cand
        d, a, b = best
        (sa, ca), (sb, cb) = clusters.pop(a), clusters.pop(b)
        clusters[a] = (sa + sb, tuple((u * sa + v * sb) / (sa + sb) for u, v in zip(ca, cb)))
        merges.append((len(merges) + 1, a, b, d, sa + sb))
    return merges


def test_ward_in_many_blocks(spark, monkeypatch):
    import random

    from tessera.operators import hierarchy
    monkeypatch.setattr(hierarchy, "BLOCK_CLUSTERS", 24)
    r = random.Random(24)
    # Made-up points: a dense corner, a few far away, and many that share both features the blocks are cut by.
    rows = [(k, r.expovariate(1) ** 3 * 100, r.expovariate(1) ** 3 * 100, r.random()) for k in range(50)]
    rows += [(100 + k, 0.0, 0.0, r.random() * 9) for k in range(30)]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    got = [tuple(m) for m in hierarchy.ward_tree(df, "id", ["x", "y", "z"]).orderBy("step").collect()]
    expected = brute_ward({row[0]: row[1:] for row in rows})
    assert [(g[:3], g[4]) for g in got] == [(e[:3], e[4]) for e in expected]
    assert all(math.isclose(g[3], e[3], rel_tol=1e-9) for g, e in zip(got, expected))


def test_ward_ties_and_duplicates(spark):
    from tessera.operators import hierarchy
    # Made-up points: three copies of one point, two copies of another, and a square with equal sides.
    rows = [(5, 0.0, 0.0), (2, 0.0, 0.0), (9, 0.0, 0.0), (7, 100.0, 0.0), (3, 100.0, 0.0),
            (20, 500.0, 500.0), (21, 510.0, 500.0), (22, 500.0, 510.0), (23, 510.0, 510.0)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    expected = brute_ward({r[0]: r[1:] for r in rows})
    got = [tuple(r) for r in hierarchy.ward_tree(df, "id", ["x", "y"]).orderBy("step").collect()]
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(math.isclose(g[3], e[3], abs_tol=1e-9) and g[4] == e[4] for g, e in zip(got, expected))
