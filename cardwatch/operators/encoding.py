"""Feature encoding: scaling, one-hot indicators, ordinal code tables.

Fitting follows the estimator/model split of MLlib: a fit computes a small,
bounded summary (column statistics, a category list) in one aggregate and
brings it to the driver; applying it is a per-row column expression, so
transforms never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ordering import ranked_by_bucket

SPLITTERS = 255
SPLITTER_SAMPLE = 5_000


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standard_scaled(col: str, stats: tuple[float | None, float | None]) -> Column:
    """(x - mean) / deviation; 0 when the deviation is 0; null stays null."""
    mean, std = stats
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def fit_categories(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of ``col`` in code-point order.

    For encodings with one output column per value; otherwise use
    :func:`ordinal_code_table`, which keeps the values in a table.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct()
    return sorted(r["v"] for r in values.collect())


def one_hot_columns(col: str, categories: Sequence[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 column ``<prefix>_<value>`` per category; null gives all zeros."""
    p = prefix or col
    return [F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{p}_{v}") for v in categories]


def ordinal_code_table(df: DataFrame, col: str) -> DataFrame:
    """(value, code): 0-based rank of each distinct non-null value in code-point
    order, as a double.

    Ranked without a single-task window: the distinct values are bucketed
    between quantiles of a bounded sample of them, so values that share a long
    beginning are spread as well.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value")).distinct()
    sample = sorted(r["value"] for r in values.orderBy(F.xxhash64("value"), "value").limit(SPLITTER_SAMPLE).collect())
    bounds = sample[::max(1, -(-len(sample) // SPLITTERS))]

    def bucket(low: int, high: int) -> Column:
        """The number of bounds not above the value, if it lies in low..high."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col("value") < F.lit(bounds[middle]), bucket(low, middle)).otherwise(bucket(middle + 1, high))

    ranked = ranked_by_bucket(values, bucket(0, len(bounds)), [F.col("value")], "_rank")
    return ranked.select("value", (F.col("_rank") - 1).cast("double").alias("code"))
