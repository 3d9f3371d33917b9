"""Global order without a single-task window.

An unpartitioned ``row_number()`` or ``lead()`` sends every row to one task.
Here rows are first placed in buckets of an order-preserving key (a time
bucket, or the top bits of a hash). Rows are ranked inside their bucket in
parallel; a small table with one row per bucket carries each bucket's
offset (rows in all earlier buckets) and the first value of the next
bucket, and is joined back. The bucket table's size is bounded by the
number of buckets, not by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.time import MICROS_PER_MINUTE, epoch_micros, floor_div, seconds_half_up

# 2^20 hash buckets: about a million rows per ranking task at 10^12 rows;
# only non-empty buckets reach the offsets table.
HASH_BUCKET_BITS = 20


def ranked_by_bucket(df: DataFrame, bucket: Column, order: Sequence[Column], rank_col: str,
                     next_value: Column | None = None, next_col: str | None = None,
                     total_col: str | None = None, counts_from: DataFrame | None = None) -> DataFrame:
    """Add a 1-based global rank over (bucket, *order), computed per bucket.

    With ``next_value``, also add ``next_col``: ``next_value`` of the row
    ranked immediately after (null for the last row). With ``total_col``,
    also add the total number of rows. ``counts_from`` may give a cheaper
    DataFrame holding exactly the same rows (the columns the bucket, order
    and next value need), so the per-bucket counts do not recompute an
    expensive plan behind ``df``.
    """
    b = "_cw_rank_bucket"
    keyed = df.withColumn(b, bucket)
    w = Window.partitionBy(b).orderBy(*order)
    ranked = keyed.withColumn("_cw_rn", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_cw_n")]
    if next_value is not None:
        ranked = ranked.withColumn("_cw_next", F.lead(next_value).over(w))
        # the first row of a bucket in rank order has the smallest order key
        if next_value is order[0]:
            aggs.append(F.min(next_value).alias("_cw_first"))
        else:
            aggs.append(F.min_by(next_value, F.struct(*order)).alias("_cw_first"))
    source = keyed if counts_from is None else counts_from.withColumn(b, bucket)
    counts = source.groupBy(b).agg(*aggs)
    wo = Window.orderBy(b)
    offset_cols = [F.col(b), F.coalesce(F.sum("_cw_n").over(wo.rowsBetween(Window.unboundedPreceding, -1)),
                                        F.lit(0)).alias("_cw_offset")]
    if next_value is not None:
        offset_cols.append(F.lead("_cw_first").over(wo).alias("_cw_next_first"))
    if total_col is not None:
        everything = wo.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        offset_cols.append(F.sum("_cw_n").over(everything).alias(total_col))
    offsets = counts.select(*offset_cols)
    out = ranked.join(offsets, b, "inner").withColumn(rank_col, (F.col("_cw_offset") + F.col("_cw_rn")).cast("long"))
    drop = [b, "_cw_rn", "_cw_offset"]
    if next_value is not None:
        out = out.withColumn(next_col, F.coalesce(F.col("_cw_next"), F.col("_cw_next_first")))
        drop += ["_cw_next", "_cw_next_first"]
    return out.drop(*drop)


def with_time_order(df: DataFrame, ts: str = "payment_at", tiebreak: str = "id",
                    seq_col: str = "seq", gap_col: str = "seconds_to_next",
                    bucket_micros: int = MICROS_PER_MINUTE, counts_from: DataFrame | None = None) -> DataFrame:
    """Number rows 1.. by (ts, tiebreak) and add the seconds to the next row.

    Rows must have a non-null ``ts``. The gap is rounded half up; the last
    row and rows tied with their successor get 0. ``counts_from``: see
    :func:`ranked_by_bucket`.
    """
    us = epoch_micros(ts)
    ranked = ranked_by_bucket(df, floor_div(us, bucket_micros), [us, F.col(tiebreak)], seq_col,
                              next_value=us, next_col="_cw_next_us", counts_from=counts_from)
    gap = F.coalesce(seconds_half_up(F.col("_cw_next_us") - epoch_micros(ts)), F.lit(0).cast("long"))
    return ranked.withColumn(gap_col, gap).drop("_cw_next_us")


def seeded_hash(seed: int, key: Column) -> Column:
    """A repeatable pseudo-random 64-bit number per key, independent of partitioning."""
    return F.xxhash64(F.lit(seed), key)


def _row_at(keys: DataFrame, key: str, h: Column, place: int) -> tuple[int, object] | None:
    """(hash, key) of the row at ``place`` in their order; None before the first.

    Rows are counted by the leading bits of their hash, twice, so only the few that share them are sorted.
    """
    if place < 1:
        return None
    for shift in (52, 40):
        lead = F.shiftright(h, shift)
        for bits, n in sorted(keys.groupBy(lead.alias("bits")).count().collect()):
            if place <= n:
                break
            place -= n
        keys = keys.where(lead == bits)
    return tuple(keys.select(h.alias("h"), key).orderBy("h", key).take(place)[-1])


def with_seeded_split(df: DataFrame, key: str, seed: int,
                      fractions: tuple[float, float] = (0.7, 0.9),
                      names: tuple[str, str, str] = ("train", "validation", "test"),
                      split_col: str = "split", keys: DataFrame | None = None) -> DataFrame:
    """Assign exactly floor(f1*n), floor(f2*n)-floor(f1*n) and the rest of the rows.

    Rows are ordered by a seeded hash of ``key`` (ties by key) and cut at the
    two boundaries computed in double precision. ``keys`` may give the same
    keys, none of them twice, from a cheaper plan: the rows at the boundaries
    are found there, and ``df`` is only compared with them. Otherwise rows are
    ranked with :func:`ranked_by_bucket` over the hash's top bits.
    """
    h = seeded_hash(seed, F.col(key))
    if keys is not None:
        total = float(keys.count())
        label = F.lit(names[2])
        for fraction, name in ((fractions[1], names[1]), (fractions[0], names[0])):
            last = _row_at(keys, key, h, math.floor(fraction * total))
            if last:
                within = (h < last[0]) | ((h == last[0]) & (F.col(key) <= F.lit(last[1])))
                label = F.when(within, F.lit(name)).otherwise(label)
        return df.withColumn(split_col, label)
    bucket = F.shiftright(F.col("_cw_h"), 64 - HASH_BUCKET_BITS)
    ranked = ranked_by_bucket(df.withColumn("_cw_h", h), bucket, [F.col("_cw_h"), F.col(key)], "_cw_pos",
                              total_col="_cw_total")
    cut1 = F.floor(F.lit(fractions[0]) * F.col("_cw_total").cast("double"))
    cut2 = F.floor(F.lit(fractions[1]) * F.col("_cw_total").cast("double"))
    labelled = (ranked
                .withColumn(split_col, F.when(F.col("_cw_pos") <= cut1, F.lit(names[0]))
                            .when(F.col("_cw_pos") <= cut2, F.lit(names[1]))
                            .otherwise(F.lit(names[2]))))
    return labelled.drop("_cw_h", "_cw_pos", "_cw_total")
