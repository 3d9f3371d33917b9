"""Plain CSV tables: headered files, folders of parts, positional matrices.

Readers take a declared schema where the layout is known and fall back to
Spark's type inference only when asked. Training matrices are written
without a header, label first, one folder per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch.sources.csv_export import read_export


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV with a header row; typed by ``schema``, else by inference."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", "false").csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Every part file under ``path`` read once, columns matched by each part's
    header (a column missing from a part reads as null), typed by ``schema``.

    Returns (rows, quarantine of unreadable lines with file and reason).
    """
    return read_export(spark, path, schema)


def read_positional_matrix(spark: SparkSession, path: str, width: int) -> DataFrame:
    """A headerless numeric matrix: columns ``_c0`` .. as doubles (``_c0`` is the label when present)."""
    schema = T.StructType([T.StructField(f"_c{i}", T.DoubleType()) for i in range(width)])
    return spark.read.schema(schema).option("header", "false").csv(path)


def read_named_matrix(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """A headerless numeric matrix read under the given column names."""
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    return spark.read.schema(schema).option("header", "false").csv(path)


def write_compact_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """A headered CSV in ``files`` parts; one part only when a consumer needs a single file."""
    df.repartition(files).write.mode("overwrite").option("header", "true").csv(path)


def write_training_csv(df: DataFrame, path: str, label: str | None, features: Sequence[str],
                       split: str = "split") -> None:
    """Headerless matrix per split folder, label first when there is one."""
    cols = ([label] if label else []) + list(features)
    df.select(*cols, split).write.mode("overwrite").partitionBy(split).option("header", "false").csv(path)
