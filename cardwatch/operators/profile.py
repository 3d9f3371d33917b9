"""Column profiles: type, row count, non-null count and distinct count.

All columns are profiled in a single pass. The exact profile counts the rows of
each (column, value) first, so a task holds one short key for each distinct
value it meets; the approximate profile uses mergeable HLL sketches, so its
state per column stays a few kilobytes on any table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HLL_LG_K = 14


def _sketchable(c: str, dtype: T.DataType) -> Column:
    """A value the HLL sketch accepts that is equal exactly when the column is."""
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit("="), col)  # sketches skip empty text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return col.cast("int")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are the same value; NaN is one value
        return F.when(col == 0, F.lit("0")).otherwise(col.cast("string"))
    return col.cast("string")


def _as_text(c: str, dtype: T.DataType) -> Column:
    """A text that is equal exactly when the column is."""
    if isinstance(dtype, T.StringType):
        return F.col(c)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.when(F.col(c).isNotNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}))
    return _sketchable(c, dtype).cast("string")


def _exact_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows``, and for each column its non-null rows ``_nn<i>`` and distinct values ``_d<i>``."""
    fields = df.schema.fields
    cells = F.array(*[F.struct(F.lit(i).alias("i"), _as_text(f.name, f.dataType).alias("value")) for i, f in enumerate(fields)])
    values = df.select(F.explode(cells).alias("c")).groupBy("c.i", "c.value").agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.coalesce(F.sum(F.when(F.col("i") == 0, F.col("n"))), F.lit(0)).alias("_rows")]
    for i in range(len(fields)):
        present = (F.col("i") == i) & F.col("value").isNotNull()
        aggs += [F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias(f"_nn{i}"), F.count_if(present).alias(f"_d{i}")]
    return values.agg(*aggs)


def profile_columns(df: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per column: position, column_name, data_type, rows, non_null and
    ``distinct_values`` (exact) or ``approx_distinct`` (HLL estimate)."""
    fields = df.schema.fields
    if approximate:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f.name, f.dataType), HLL_LG_K))
                        .alias(f"_d{i}"))
        wide = df.agg(*aggs)
    else:
        wide = _exact_counts(df)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"),
                 F.coalesce(F.col(f"_d{i}"), F.lit(0)).cast("long").alias("distinct"))
        for i, f in enumerate(fields)])
    distinct_name = "approx_distinct" if approximate else "distinct_values"
    return (wide.select(F.explode(entries).alias("_e"))
            .select("_e.position", "_e.column_name", "_e.data_type", "_e.rows", "_e.non_null",
                    F.col("_e.distinct").alias(distinct_name)))
