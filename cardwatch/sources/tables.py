"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import is_folder
from cardwatch.sources.schemas import SOURCES


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) from which a stream reads the table ``name``,
    which is either one file or a folder of part files."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    schema = SOURCES[name]
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))
