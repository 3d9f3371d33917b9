"""Exact top-k search by inner product with a pivot table.

Vectors are turned into whole numbers, so scores are exact. The distances of
every vector to a set of pivots are computed once. For a query, the triangle
inequality turns each pivot into a lower bound on a candidate's distance, and
the largest bound into an upper bound on its inner product:

    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2

Candidates are evaluated in the order of their upper bounds until the next
bound lies below the k-th best score so far; no later candidate can enter.

Vectors are searched in blocks of bounded size. Every block of queries meets
every block of candidates, and the best of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus_table, staged

SCALE = 1024
PIVOTS = 48
BLOCK = 8192
QUERIES = 1024
BEST = 10
STEP = 64


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty, and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.int64) for v in vectors])


def _with_distances(pivots: np.ndarray):
    """Add to each vector its distances to the pivots."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = _matrix(frame["vector"]).astype(np.float64)
                far = np.sqrt(np.maximum(((x[:, None, :] - pivots[None]) ** 2).sum(axis=2), 0)) \
                    if x.size * len(pivots) < 1 << 24 else \
                    np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1)
                yield frame.assign(far=list(far))

    return add


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that differ in id or vector, in an order that depends only on these."""
    data = [np.asarray(v, dtype=np.int64).tobytes() for v in rows["vector"]]
    return rows.assign(data=data).sort_values(["vec_id", "data"]).drop_duplicates(["vec_id", "data"]).drop(columns="data")


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, best: int) -> tuple[pd.DataFrame, int]:
    """The ``best`` candidates of each query and the number of scores computed."""
    none = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
    if queries.empty or candidates.empty:
        return none, 0
    ids = candidates["vec_id"].to_numpy(dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    x = _matrix(candidates["vector"])[order]
    far = np.stack(candidates["far"].to_list())[order]
    norms = (x.astype(np.float64) ** 2).sum(axis=1)
    out, computed = [], 0
    for qid, q, qfar in zip(queries["vec_id"], _matrix(queries["vector"]), queries["far"]):
        gap = np.abs(far - np.asarray(qfar)).max(axis=1)
        norm = float((q.astype(np.float64) ** 2).sum())
        # the margin covers rounding of the square roots
        upper = (norm + norms - gap ** 2) / 2 + 1 + 1e-9 * (norm + norms)
        upper[ids == qid] = -np.inf
        turn = np.argsort(-upper, kind="stable")[:len(ids) - int((ids == qid).sum())]
        top_ids, top = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for i in range(0, len(turn), STEP):
            if len(top) == best and upper[turn[i]] < top[-1]:
                break
            at = turn[i:i + STEP]
            computed += len(at)
            top = np.concatenate([top, x[at] @ q])
            top_ids = np.concatenate([top_ids, ids[at]])
            keep = np.lexsort((top_ids, -top))[:best]
            top, top_ids = top[keep], top_ids[keep]
        out.append(pd.DataFrame({"query_id": np.full(len(top), qid, dtype=np.int64), "vec_id": top_ids, "score": top}))
    return pd.concat(out, ignore_index=True), computed


def top_matches(vectors: DataFrame, is_query: Column, best: int = BEST, id_col: str = "vec_id",
                vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``best`` highest inner products.

    Queries are the rows for which ``is_query`` holds; candidates are all
    rows with another id. Ties go to the smaller id. Vectors that are null,
    empty, or hold a null or non-finite component, and rows with a null id,
    take no part; rows that repeat an id and its vector count once. An id with several vectors is a candidate
    with each of them, and asks with one, always the same. All vectors must have one length. Other columns are
    ignored; without queries or candidates the result is empty.
    """
    whole = staged(vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
                   .select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    # any vectors serve as pivots; those with the smallest hashes are a random, repeatable choice
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toPandas()
    counts = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    schema = "query_id long, vec_id long, score long"
    if not counts["q"]:
        return whole.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = whole.mapInPandas(_with_distances(_matrix(chosen["vector"]).astype(np.float64)),
                              "vec_id long, vector array<long>, asks boolean, far array<double>")
    blocks, turns = 1 + counts["n"] // BLOCK, 1 + counts["q"] // QUERIES
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    turn = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(turns)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = table.withColumn("block", block).withColumn("turn", every(turns)).drop("asks")
    queries = table.where("asks").withColumn("turn", turn).withColumn("block", every(blocks)).drop("asks")

    def search(asked: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(_distinct(asked).drop_duplicates("vec_id"), _distinct(searched), best)[0]

    found = queries.groupBy("block", "turn").cogroup(candidates.groupBy("block", "turn")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth of ``embeddings``."""
    return top_matches(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
