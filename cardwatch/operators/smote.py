"""SMOTE oversampling (Chawla et al., 2002) as Spark joins.

Synthetic minority rows are placed at ``x + u * (y - x)`` where ``x`` is a
minority row, ``y`` one of its k nearest minority neighbours (Euclidean over
the raw features, distance ties broken by the smaller id) and ``u`` in
[0, 1). Parents, neighbour choice and ``u`` come from seeded hashes of the
synthetic row's number, so the output is repeatable on any partitioning.

Exact neighbours without comparing all pairs: the minority rows are divided into
cells of about equal row counts by cutting at medians, each time along the
feature that is spread most widely. Then

1. the k nearest rows of its own cell give an upper bound ``r`` on each row's
   k-th neighbour distance, and
2. every row visits the other cells whose bounding box is within ``r``, and
   only rows found there that are no further than ``r`` are kept.

A task holds the rows of one cell at a time, and only ids and distances travel
on, never the pairs that were compared. Identical feature vectors are collapsed
first to their k+1 smallest ids (a top-k window that limits before its
shuffle): ties are broken by the smaller id, so no other member of a group of
copies can be a neighbour. The approximate variant compares only rows that
lie beside each other along several directions.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ordering import HASH_BUCKET_BITS, ranked_by_bucket
from cardwatch.session import share_package, staged

# the neighbour search divides the rows into cells of about so many, at most 2^MAX_CUTS of them
CELL_ROWS = 1_024
MAX_CUTS = 12
# rows for each cell that the cuts are chosen from; cuts decide how even the cells are, not what is found
CUT_SAMPLE = 64
# distances worked out at a time
BLOCK_PAIRS = 1 << 20


class TooFewMinorityRows(ValueError):
    """SMOTE needs more minority rows than neighbours."""


def _sq_dist(features: Sequence[str], a: str, b: str) -> Column:
    total = None
    for f in features:
        d = F.col(f"{a}.{f}") - F.col(f"{b}.{f}")
        total = d * d if total is None else total + d * d
    return total


def _uniform(seed: int, salt: str, n: Column) -> Column:
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), n), F.lit(2**52))
    return bits.cast("double") / F.lit(float(2**52))


def unit_direction(features: Sequence[str], seed: int) -> list[float]:
    """A seeded random unit vector over the features."""
    rnd = random.Random(seed)
    v = [rnd.gauss(0.0, 1.0) for _ in features]
    norm = math.sqrt(sum(x * x for x in v)) or 1.0
    return [x / norm for x in v]


def _project(features: Sequence[str], direction: Sequence[float]) -> Column:
    total = None
    for f, w in zip(features, direction):
        term = F.col(f) * F.lit(float(w))
        total = term if total is None else total + term
    return total


def _rank_window_candidates(pts: DataFrame, features: Sequence[str], proj: Column, k: int) -> DataFrame:
    """(a, b, _d2): ids of rows at most k apart in projection order, and their squared distance."""
    ranked = ranked_by_bucket(pts.withColumn("_p", proj), F.floor(F.col("_p")), [F.col("_p"), F.col("id")],
                              "_rk")
    offsets = F.array(*[F.lit(o) for o in range(-k, k + 1) if o != 0])
    a = ranked.select(F.struct(*[F.col(c) for c in pts.columns]).alias("a"), F.col("_rk").alias("_rk_a"))
    a = a.withColumn("_rk_b", F.explode(F.transform(offsets, lambda o: F.col("_rk_a") + o)))
    b = ranked.select(F.struct(*[F.col(c) for c in pts.columns]).alias("b"), F.col("_rk").alias("_rk_b"))
    return a.join(b, "_rk_b", "inner").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                                              _sq_dist(features, "a", "b").alias("_d2"))


def median_cuts(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """(feature, value) of the cuts that halve ``sample`` so many times.

    Cut ``i`` is followed by cut ``2i + 1`` for rows below its value and by ``2i + 2`` for the others.
    """
    features, values = np.zeros(2**levels - 1, dtype=np.int64), np.zeros(2**levels - 1)
    parts = [sample]
    for i in range(2**levels - 1):
        part = parts[i]
        if len(part):
            features[i] = part.std(axis=0).argmax()
            x = np.sort(part[:, features[i]])
            # of the two places beside the rows that share the middle value, the one nearer to the middle
            first, last = np.searchsorted(x, x[len(x) // 2]), np.searchsorted(x, x[len(x) // 2], "right")
            values[i] = x[first if last == len(x) or len(x) - first <= last else last]
        below = part[:, features[i]] < values[i]
        parts += [part[below], part[~below]]
        parts[i] = None
    return features, values


def _cell_of(x: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each row of ``x``."""
    features, values = cuts
    at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    for _ in range(len(features).bit_length()):
        at = 2 * at + 1 + (x[rows, features[at]] >= values[at])
    return at - len(features)


def _nearest_in_cell(ids: np.ndarray, x: np.ndarray, reach: np.ndarray, member_ids: np.ndarray,
                     members: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Per row its k nearest other members of one cell, none further than its ``reach`` (a squared distance)."""
    step = max(1, BLOCK_PAIRS // len(members))
    columns = np.ascontiguousarray(members.T)
    for start in range(0, len(x), step):
        part = slice(start, start + step)
        # added up feature by feature, as the distances of a join would be
        d2 = np.zeros((len(x[part]), len(members)))
        for f, column in enumerate(columns):
            apart = x[part, f, None] - column
            apart *= apart
            d2 += apart
        d2[ids[part, None] == member_ids] = np.inf
        limit = reach[part]
        if np.isinf(limit).any() and len(members) > k:
            limit = np.minimum(limit, np.partition(d2, k - 1, axis=1)[:, k - 1])
        row, at = np.nonzero((d2 <= limit[:, None]) & (d2 < np.inf))
        found, other = d2[row, at], member_ids[at]
        order = np.lexsort((other, found, row))
        row, found, other = row[order], found[order], other[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield pd.DataFrame({"a": ids[part][row[best]], "b": other[best], "_d2": found[best]})


def _visited(members: DataFrame, visits: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """(a, b, _d2) of the nearest ``members`` in the cells that the rows of ``visits`` go to.

    Both have id, the features and ``_cell``; visits also the squared distance ``_reach``.
    """
    names = list(features)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a cell's members come before the rows that visit it
        cell, ids, held = None, np.zeros(0, dtype=np.int64), np.zeros((0, len(names)))
        for frame in frames:
            for of, part in frame.groupby("_cell", sort=False):
                if of != cell:
                    cell, ids, held = of, ids[:0], held[:0]
                visits_it = part["_reach"].notna().to_numpy()
                part_ids, x = part["id"].to_numpy(), part[names].to_numpy(dtype=np.float64)
                ids, held = np.append(ids, part_ids[~visits_it]), np.concatenate([held, x[~visits_it]])
                if len(ids) and visits_it.any():
                    yield from _nearest_in_cell(part_ids[visits_it], x[visits_it], part["_reach"].to_numpy()[visits_it],
                                                ids, held, k)

    columns = ["_cell", "id", "_reach", *names]
    both = members.withColumn("_reach", F.lit(None).cast("double")).select(columns).unionByName(visits.select(columns))
    return (both.repartition("_cell").sortWithinPartitions("_cell", F.col("_reach").asc_nulls_first())
            .mapInPandas(search, "a long, b long, _d2 double"))


def _exact_candidates(pts: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """(a, b, _d2): pairs of different rows that hold every row's k nearest neighbours."""
    share_package(pts.sparkSession)
    names = list(features)
    copies = Window.partitionBy(*names).orderBy("id")
    members = pts.withColumn("_m", F.row_number().over(copies)).where(F.col("_m") <= k + 1).drop("_m")
    n = members.count()
    levels = min(MAX_CUTS, max(0, math.ceil(math.log2(max(n, 1) / CELL_ROWS))))
    share = F.lit(min(1.0, CUT_SAMPLE * 2**levels / max(n, 1)) * 1_000_000)
    sample = members.where(F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1_000_000)) < share).select(names) if levels else None
    cuts = median_cuts(sample.toPandas().to_numpy(dtype=np.float64) if levels else np.zeros((0, len(names))), levels)
    types = ", ".join(f"`{f}` double" for f in names)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(_cell=_cell_of(frame[names].to_numpy(dtype=np.float64), cuts))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, reach = frame[names].to_numpy(dtype=np.float64), frame["_reach"].to_numpy()
            away = np.zeros((len(x), len(low)))
            for f in range(len(names)):
                apart = np.maximum(np.maximum(low[:, f] - x[:, f, None], x[:, f, None] - high[:, f]), 0.0)
                away += apart * apart
            row, at = np.nonzero((away <= reach[:, None] * (1 + 1e-9)) & (frame["_cell"].to_numpy()[:, None] != cells))
            for start in range(0, len(row), 50_000):
                part = slice(start, start + 50_000)
                yield frame.iloc[row[part]].assign(_cell=cells[at[part]])

    placed = f"id long, {types}, _cell long"
    members = members.select("id", *names).mapInPandas(place, placed)
    rows = pts.select("id", *names).mapInPandas(place, placed)
    own = staged(_visited(members, rows.withColumn("_reach", F.lit(math.inf)), names, k), "own-cell")
    if not levels:
        return own
    boxes = members.groupBy("_cell").agg(*[of(f).alias(f"{of.__name__}_{i}") for of in (F.min, F.max)
                                           for i, f in enumerate(names)]).toPandas()
    cells, ends = boxes["_cell"].to_numpy(), boxes.drop(columns="_cell").to_numpy(dtype=np.float64)
    low, high = ends[:, :len(names)], ends[:, len(names):]
    # without k rows in its own cell, a row has to look everywhere
    bound = own.groupBy(F.col("a").alias("id")).agg(
        F.when(F.count(F.lit(1)) == k, F.max("_d2")).otherwise(F.lit(math.inf)).alias("_reach"))
    reaching = rows.join(bound, "id", "left").withColumn("_reach", F.coalesce("_reach", F.lit(math.inf)))
    visits = reaching.select("id", *names, "_cell", "_reach").mapInPandas(visit, f"{placed}, _reach double")
    return own.unionByName(_visited(members, visits, names, k))


def nearest_neighbours(minority: DataFrame, features: Sequence[str], k: int = 5,
                       approximate: bool = False, projections: int = 3, seed: int = 1234) -> DataFrame:
    """For each minority row (column ``id`` unique), its k nearest other minority rows.

    Returns (a struct of the row, b struct of the neighbour, _d2, _nn) with
    ``_nn`` the neighbour's 0-based order.
    """
    pts = minority.select("id", *[F.col(f).cast("double").alias(f) for f in features])
    if approximate:
        found = None
        for j in range(projections):
            more = _rank_window_candidates(pts, features, _project(features, unit_direction(features, seed + j)), k)
            found = more if found is None else found.unionByName(more)
        found = found.dropDuplicates(["a", "b"])
    else:
        found = _exact_candidates(pts, features, k)
    nearest = Window.partitionBy("a").orderBy("_d2", "b")
    best = found.withColumn("_nn", F.row_number().over(nearest) - 1).where(F.col("_nn") < k)
    row = F.struct(*pts.columns)
    return (best.withColumnsRenamed({"a": "_a", "b": "_b"})
            .join(pts.select(F.col("id").alias("_a"), row.alias("a")), "_a")
            .join(pts.select(F.col("id").alias("_b"), row.alias("b")), "_b").select("a", "b", "_d2", "_nn"))


def smote(train: DataFrame, features: Sequence[str], label: str = "fraud", k: int = 5, seed: int = 1234,
          approximate: bool = False) -> DataFrame:
    """Input rows plus synthetic minority rows until the classes balance.

    ``train`` has a unique ``id``, the label (1 minority, 0 majority) and the
    features, all non-null. Output: id, synthetic, label, features (double).
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    m, big = counts.get(1, 0), counts.get(0, 0)
    if m < k + 1:
        raise TooFewMinorityRows(f"SMOTE needs at least {k + 1} minority rows, found {m}")
    minority = train.where(F.col(label) == 1)
    nn = nearest_neighbours(minority, features, k, approximate=approximate, seed=seed)
    ranked = ranked_by_bucket(minority.select("id"),
                              F.shiftright(F.xxhash64(F.lit(seed), F.col("id")), 64 - HASH_BUCKET_BITS),
                              [F.xxhash64(F.lit(seed), F.col("id")), F.col("id")], "_parent")
    links = (nn.join(ranked.select(F.col("id").alias("_aid"), "_parent"), F.col("a.id") == F.col("_aid"))
             .select("_parent", "_nn", "a", "b"))
    need = max(big - m, 0)
    spark = train.sparkSession
    synth = spark.range(need).select(
        F.col("id").alias("_j"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("parent"), F.col("id")), F.lit(m)) + 1).alias("_parent"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("neighbour"), F.col("id")), F.lit(k)).cast("int").alias("_nn"),
        _uniform(seed, "gap", F.col("id")).alias("_u"))
    made = synth.join(links, ["_parent", "_nn"], "inner").select(
        F.lit(None).cast("long").alias("id"), F.lit(True).alias("synthetic"), F.lit(1).cast("int").alias(label),
        *[(F.col(f"a.{f}") + F.col("_u") * (F.col(f"b.{f}") - F.col(f"a.{f}"))).alias(f) for f in features])
    originals = train.select("id", F.lit(False).alias("synthetic"), F.col(label).cast("int").alias(label),
                             *[F.col(f).cast("double").alias(f) for f in features])
    return originals.unionByName(made)
