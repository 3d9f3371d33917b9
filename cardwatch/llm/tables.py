"""Reading corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import share_package, staged

__all__ = ["corpus_table", "free_name", "share_package", "staged"]


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    share_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def free_name(base: str, *frames: DataFrame) -> str:
    """A column name starting with ``base`` that none of ``frames`` has."""
    taken = {c.lower() for df in frames for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name
