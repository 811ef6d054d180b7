"""Exact Ward merge trees without pairing every point with every other.

Ward linkage is reducible: clusters that are each other's nearest neighbour can merge at once, anywhere, and give the
same tree as merging the closest pair one at a time (Murtagh 1983).  So clusters are dealt into blocks by quantiles of
two features, which follow the density of the points, and each block merges what it can decide alone.  The Ward
distance is never below the distance of the centres, so a neighbour that is nearer than the border of the block is
nearest of all.  Merged centres stay inside the block, whatever others do at the same time.

Where too few pairs are settled that way, each cluster also visits the blocks that could hold a nearer neighbour than
the one it knows.  Once ``BLOCK_CLUSTERS`` clusters are left, they are one block without a border, which ends the tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.clustering import connected_min_labels, points, widest_features
from tessera.operators.ranking import ordered_position
from tessera.session import output_folder
from tessera.sources.tables import write_table

#: Clusters of one block, compared as arrays by one task.
BLOCK_CLUSTERS = 4096
_ROWS = 256
_BOX = ("low_x", "high_x", "low_y", "high_y")


def _written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    A checkpoint would carry the estimated size of its plan along.  Joins multiply these estimates, and over the rounds
    they grow into numbers of millions of digits, which the planner then works with.
    """
    return write_table(df, output_folder(df.sparkSession, "merge_tree"))


def _duplicate_merges(pts: DataFrame, key: str, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Zero-distance merges of identical points, and one cluster per distinct location.

    Within a location with ids i1 < i2 < ... the tie rule merges i1 with i2,
    then with i3, and so on: merge k joins i_k at size k.  Ranks within a
    location come from a global position minus the location's first one, so
    a location holding a third of all points is never gathered in one task.
    """
    pos = ordered_position(pts, [], [*[F.col(f) for f in features], F.col(key)], out="_p")
    first = pos.groupBy(*features).agg(F.min("_p").alias("_p0"), F.min(key).alias("_id"),
                                       F.count(F.lit(1)).alias("size"))
    ranked = pos.join(first, list(features))
    merges = ranked.where(F.col("_p") > F.col("_p0")).select(
        F.lit(0.0).alias("distance"), F.col("_id").alias("left"), F.col(key).alias("right"),
        (F.col("_p") - F.col("_p0") + 1).cast("long").alias("size"))
    clusters = first.select(F.col("_id").alias("id"), "size", *features)
    return merges, clusters


def ward_distances(sizes: np.ndarray, centres: np.ndarray, other_sizes: np.ndarray, other_centres: np.ndarray) -> np.ndarray:
    """Ward distance of each cluster (rows) to each of the others (columns)."""
    squares = sum((centres[:, None, k] - other_centres[None, :, k]) ** 2 for k in range(centres.shape[1]))
    a, b = sizes[:, None], other_sizes[None, :]
    return np.sqrt(2.0 * a * b / (a + b) * squares)


def merge_block(ids: np.ndarray, sizes: np.ndarray, centres: np.ndarray, border) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Merge the clusters of a block, in ascending order of ``ids``, as far as they are nearest to each other.

    ``border(centres)`` is the distance of each centre to the nearest place outside the block.  Changes ``sizes`` and
    ``centres``; a merged cluster takes the place of its smaller id.  Returns the merges (distance, left, right, size),
    the places still in use and the distance of their nearest neighbour in the block.

    Neighbours are kept from round to round: a merge never brings others closer, so only clusters that lost their
    neighbour look for a new one.
    """
    n, merges = len(ids), []
    alive, nearest, distance = np.ones(n, bool), np.zeros(n, np.int64), np.full(n, np.inf)
    margin, looking, fresh = border(centres), np.arange(n), np.zeros(n, bool)
    while len(looking):
        for begin in range(0, len(looking), _ROWS):
            rows = looking[begin:begin + _ROWS]
            found = ward_distances(sizes[rows], centres[rows], sizes, centres)
            found[:, ~alive] = np.inf
            found[np.arange(len(rows)), rows] = np.inf
            nearest[rows] = found.argmin(axis=1)  # the smaller id of equal ones
            distance[rows] = found.min(axis=1)
            new = np.flatnonzero(fresh[rows])
            if len(new):
                which, best = new[found[new].argmin(axis=0)], found[new].min(axis=0)
                closer = (best < distance) | ((best == distance) & (rows[which] < nearest) & np.isfinite(best))
                nearest[closer], distance[closer] = rows[which][closer], best[closer]
        at = np.flatnonzero(alive & (distance < margin))
        left = at[(at < nearest[at]) & (nearest[nearest[at]] == at) & (distance[at] < margin[nearest[at]])]
        right = nearest[left]
        total = sizes[left] + sizes[right]
        merges += zip(distance[left].tolist(), ids[left].tolist(), ids[right].tolist(), total.tolist())
        centres[left] = (centres[left] * sizes[left, None] + centres[right] * sizes[right, None]) / total[:, None]
        sizes[left], alive[right] = total, False
        margin[left] = border(centres[left])
        fresh[:] = False
        fresh[left] = True
        looking = np.flatnonzero(alive & (fresh | ~alive[nearest] | fresh[nearest])) if len(left) else left
    return merges, np.flatnonzero(alive), distance[alive]


def _merge_in_blocks(features: Sequence[str], grid: Sequence[str]):
    x, y = (list(features).index(g) for g in grid)

    def merge(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids, sizes = block["id"].to_numpy(), block["size"].to_numpy(dtype=float)
        centres = np.array(block[list(features)], dtype=float)
        low_x, high_x, low_y, high_y = block[list(_BOX)].iloc[0]
        shared = block["parts"].iloc[0] > 1  # others lie in the same box

        def border(at: np.ndarray) -> np.ndarray:
            sides = np.minimum(np.minimum(at[:, x] - low_x, high_x - at[:, x]), np.minimum(at[:, y] - low_y, high_y - at[:, y]))
            return np.zeros(len(at)) if shared else sides

        merges, left, near = merge_block(ids, sizes, centres, border)
        distance, one, other, size = map(list, zip(*merges)) if merges else ([], [], [], [])
        rows = pd.DataFrame({
            "id": [*one, *ids[left].tolist()], "right": pd.array([*other, *[None] * len(left)], "Int64"),
            "distance": [*distance, *near.tolist()], "size": np.array([*size, *sizes[left].tolist()], dtype=np.int64)})
        rows[list(features)] = np.concatenate([np.full((len(merges), len(features)), np.nan), centres[left]])
        return rows
    return merge


def _deal(active: DataFrame, n: int, grid: Sequence[str]) -> tuple[DataFrame, DataFrame, list[float]]:
    """Deal clusters into boxes by quantiles of two features.

    Returns the clusters with ``strip``, ``piece``, ``part`` of ``parts`` and their box, and for later visits a table
    of the strips with the cuts and the parts of their pieces, and the cuts between strips.  Boxes that equal values
    overfill have several parts.
    """
    slices = math.ceil(math.sqrt(4 * n / BLOCK_CLUSTERS)) if n > BLOCK_CLUSTERS else 1
    shares = [k / slices for k in range(1, slices)]

    def cuts_of(feature: str) -> Column:
        inner = F.array_distinct(F.percentile_approx(feature, shares)) if shares else F.array().cast("array<double>")
        return F.concat(F.array(F.lit(-math.inf)), inner, F.array(F.lit(math.inf)))

    x_cuts = active.agg(cuts_of(grid[0])).first()[0]
    active = active.withColumn("strip", _slot(F.lit(x_cuts), F.col(grid[0])))
    strips = _written(active.groupBy("strip").agg(cuts_of(grid[1]).alias("cuts")))
    dealt = active.join(F.broadcast(strips), "strip").withColumn("piece", _slot(F.col("cuts"), F.col(grid[1])))
    sizes = _written(dealt.groupBy("strip", "piece").agg(F.ceil(F.count("*") / BLOCK_CLUSTERS).cast("int").alias("parts")))
    dealt = dealt.join(F.broadcast(sizes), ["strip", "piece"]).withColumns({
        "part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"),
        "low_x": F.get(F.lit(x_cuts), F.col("strip") - 1), "high_x": F.get(F.lit(x_cuts), F.col("strip")),
        "low_y": F.get("cuts", F.col("piece") - 1), "high_y": F.get("cuts", F.col("piece"))})
    parts = sizes.groupBy("strip").agg(F.map_from_entries(F.collect_list(F.struct("piece", "parts"))).alias("parts"))
    return dealt.drop("cuts"), strips.join(parts, "strip"), x_cuts


def _slot(cuts: Column, value: Column) -> Column:
    """The interval of ascending ``cuts`` that a value lies in, from 1; the lower end belongs to it."""
    return F.size(F.filter(cuts, lambda cut: cut <= value))


def _visits(dealt: DataFrame, strips: DataFrame, x_cuts: list[float]) -> DataFrame:
    """Each cluster in every block that reaches within the distance of the neighbour it knows."""
    reach = F.col("distance") * (1 + 1e-9)

    def slots(cuts: Column, at: Column) -> Column:
        first, last = _slot(cuts, at - reach), _slot(cuts, at + reach)
        return F.explode(F.sequence(F.greatest(first, F.lit(1)), F.least(last, F.size(cuts) - 1)))

    own = dealt.select("id", "size", "distance", "x", "y", "features").withColumn("strip", slots(F.lit(x_cuts), F.col("x")))
    own = own.join(F.broadcast(strips), "strip").withColumn("piece", slots(F.col("cuts"), F.col("y")))
    parts = F.coalesce(F.col("parts")[F.col("piece")], F.lit(1))
    return own.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "strip", "piece", "part", F.col("id").alias("visitor"), F.col("size").alias("visitor_size"), F.col("features").alias("place"))


def _nearest_in_block(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The nearest other member of the block for each visitor."""
    members = members.sort_values("id")
    ids, best, distance = members["id"].to_numpy(), [], []
    if len(ids) and len(visitors):
        sizes, centres = members["size"].to_numpy(dtype=float), np.stack(members["features"].to_numpy())
        for begin in range(0, len(visitors), _ROWS):
            rows = visitors.iloc[begin:begin + _ROWS]
            found = ward_distances(rows["visitor_size"].to_numpy(dtype=float), np.stack(rows["place"].to_numpy()), sizes, centres)
            found[rows["visitor"].to_numpy()[:, None] == ids] = np.inf
            best.append(ids[found.argmin(axis=1)])
            distance.append(found.min(axis=1))
    found = pd.DataFrame({"id": visitors["visitor"].to_numpy() if best else np.zeros(0, np.int64),
                          "other": np.concatenate(best) if best else np.zeros(0, np.int64),
                          "d": np.concatenate(distance) if best else np.zeros(0)})
    return found[np.isfinite(found["d"])]


def _merge_nearest(active: DataFrame, n: int, features: Sequence[str], grid: Sequence[str]) -> DataFrame:
    """Merge all pairs that are each other's nearest neighbour over all blocks; rows as those of the block merges."""
    dealt, strips, x_cuts = _deal(active, n, grid)
    dealt = _written(dealt.select(
        "strip", "piece", "part", "id", "size", "distance", F.col(grid[0]).alias("x"), F.col(grid[1]).alias("y"),
        F.array(*features).alias("features")))
    blocks = ["strip", "piece", "part"]
    found = _visits(dealt, strips, x_cuts).groupBy(*blocks).cogroup(dealt.select(*blocks, "id", "size", "features").groupBy(*blocks)) \
        .applyInPandas(_nearest_in_block, "id long, other long, d double")
    nearest = _written(found.groupBy("id").agg(F.min(F.struct("d", "other")).alias("near")).select("id", "near.*"))
    pairs = nearest.join(nearest.select(F.col("other").alias("id"), F.col("id").alias("other")), ["id", "other"]) \
        .where("id < other").select("id", F.col("other").alias("right"), F.col("d").alias("distance"))
    right = active.select(F.col("id").alias("right"), F.struct("size", *features).alias("r"))
    total = F.col("size") + F.col("r.size")
    merged = _written(pairs.join(active.drop("distance"), "id").join(right, "right").select(
        "id", "right", "distance", total.alias("size"),
        *[((F.col(f) * F.col("size") + F.col(f"r.{f}") * F.col("r.size")) / total).alias(f) for f in features]))
    gone = merged.select("id").unionByName(merged.select(F.col("right").alias("id")))
    rest = active.join(gone, "id", "left_anti").unionByName(merged.drop("right"))
    return merged.unionByName(rest.withColumn("right", F.lit(None).cast("long")))


def ward_tree(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Merge steps (step, left, right, distance, size) of Ward clustering on unscaled features.

    left and right are the smallest member ids of the merged clusters
    (left < right); equal distances merge the pair with the smallest left,
    then the smallest right, first.  Clusters and merges of each round are
    written to the session's shared folder, so a lost executor costs one round.
    """
    dup_merges, active = _duplicate_merges(points(df, key, features), key, features)
    active = _written(active)
    grid = widest_features(active, features, 2)
    grid = (grid * 2)[:2]
    schema = f"id long, right long, distance double, size long, {', '.join(f'`{f}` double' for f in features)}"
    merges, n, last = dup_merges, active.count(), False
    while n > 1 and not last:
        last = n <= BLOCK_CLUSTERS
        blocks = _deal(active.select("id", "size", *features), n, grid)[0].groupBy("strip", "piece", "part")
        merges, active, left = _split(merges, _written(blocks.applyInPandas(_merge_in_blocks(features, grid), schema)))
        if not last and left > 0.9 * n:
            merges, active, left = _split(merges, _written(_merge_nearest(active, left, features, grid)))
        n = left
    ordered = ordered_position(merges, [], [F.col("distance"), F.col("left"), F.col("right")], out="step")
    return ordered.select("step", "left", "right", "distance", "size")


def _split(merges: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Add the merges of a round to the earlier ones; also the clusters that are left, and their number."""
    found = rows.where("right is not null").select("distance", F.col("id").alias("left"), "right", "size")
    active = rows.where("right is null").drop("right")
    return merges.unionByName(found), active, active.count()


def cut_tree(merges: DataFrame, ids: DataFrame, key: str, threshold: float) -> DataFrame:
    """Flat clusters from applying every merge with distance <= threshold: (key, cluster, cluster_size).

    A cluster is a connected component of the applied merges (left and right
    are member ids), named by its smallest id.
    """
    edges = merges.where(F.col("distance") <= threshold).select(F.col("left").alias("a"), F.col("right").alias("b"))
    labels = connected_min_labels(edges, ids.select(F.col(key).alias("node")))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sized, "label").select(F.col("node").alias(key), F.col("label").alias("cluster"),
                                             "cluster_size")
