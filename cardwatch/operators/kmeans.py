"""Seeded k-means on DataFrame columns.

Seeding is k-means++: the first centre is a uniformly drawn row, each next
centre a row drawn with probability proportional to its squared distance
to the nearest chosen centre. Each draw is one aggregate (weighted sampling
by the smallest ``-ln(u) / weight`` key, with ``u`` a seeded hash of the
row key), so no row data leaves the executors. Each Lloyd pass assigns rows
to the nearest centre with a column expression and averages per cluster in
one aggregate; only ``k`` centres travel to the driver per pass.

After the final pass the centres are the means of that pass's members and
the sizes are that pass's counts. Clusters are numbered by sorting centres
lexicographically on their coordinates; distance ties go to the lower
number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = list[float]


def _sq_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, centre):
        d = F.col(f).cast("double") - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, its squared distance); ties to the lower index."""
    dists = [_sq_distance(features, c) for c in centres]
    best_i: Column = F.lit(0)
    best_d: Column = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best_i.cast("int"), best_d


def assign_nearest(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
                   cluster_col: str = "CLUSTER", distance_col: str | None = None) -> DataFrame:
    """Add the nearest centre's index (null when a feature is null) and
    optionally the Euclidean distance to it."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    idx, d2 = nearest_centre(features, centres)
    out = df.withColumn(cluster_col, F.when(complete, idx))
    if distance_col:
        out = out.withColumn(distance_col, F.when(complete, F.sqrt(d2)))
    return out


def _uniform(seed: int, step: int, key: Column) -> Column:
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), key), F.lit(2**52))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**52))


def seed_centres(df: DataFrame, features: Sequence[str], key: str, k: int, seed: int) -> list[Centre]:
    """k-means++ seeding with repeatable draws."""
    point = F.struct(*[F.col(f).cast("double").alias(f) for f in features])
    first = df.agg(F.min_by(point, F.struct(_uniform(seed, 0, F.col(key)), F.col(key))).alias("c")).first()
    if first is None or first["c"] is None:
        raise ValueError("k-means needs at least one complete row")
    centres = [[first["c"][f] for f in features]]
    for step in range(1, k):
        d2 = None
        for c in centres:
            dc = _sq_distance(features, c)
            d2 = dc if d2 is None else F.least(d2, dc)
        draw_key = -F.log(_uniform(seed, step, F.col(key))) / d2
        row = (df.where(d2 > 0)
               .agg(F.min_by(point, F.struct(draw_key, F.col(key))).alias("c")).first())
        if row is None or row["c"] is None:
            break  # fewer distinct points than k
        centres.append([row["c"][f] for f in features])
    return centres


def fit_kmeans(df: DataFrame, features: Sequence[str], key: str, k: int = 5, max_passes: int = 5,
               seed: int = 42) -> tuple[list[Centre], list[int]]:
    """Fit ``k`` centres; returns (centres in cluster order, last-pass sizes).

    The rows are read once per seeding draw and once per pass, so they are
    persisted (memory, spilling to disk) for the duration of the fit; a lost
    executor's blocks are recomputed from the short lineage.
    """
    df = df.select(key, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(df, features, key, k, max_passes, seed)
    finally:
        df.unpersist()


def _fit(df: DataFrame, features: Sequence[str], key: str, k: int, max_passes: int,
         seed: int) -> tuple[list[Centre], list[int]]:
    centres = seed_centres(df, features, key, k, seed)
    sizes = [0] * len(centres)
    for _ in range(max_passes):
        idx, _d2 = nearest_centre(features, centres)
        rows = (df.withColumn("_cw_c", idx).groupBy("_cw_c")
                .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(f).cast("double")).alias(f) for f in features])
                .collect())
        by_cluster = {r["_cw_c"]: r for r in rows}
        new_centres, sizes = [], []
        for i, c in enumerate(centres):
            r = by_cluster.get(i)
            new_centres.append([r[f] for f in features] if r is not None else c)
            sizes.append(r["_n"] if r is not None else 0)
        moved = new_centres != centres
        centres = new_centres
        if not moved:
            break
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    return [centres[i] for i in order], [sizes[i] for i in order]
