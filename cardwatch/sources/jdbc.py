"""Reading the payment table from a relational database in parallel id ranges.

Spark splits ``[lower, upper)`` of the id column into ``partitions`` strides
and reads each with its own query; the first range also takes ids below
``lower`` and NULL ids, and the last range takes ids from its start upward,
so no row is lost or read twice whatever the bounds. Column types are
declared through ``customSchema`` instead of being taken from the driver's
metadata, and timestamps are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.schemas import PAYMENT


def payment_custom_schema() -> str:
    """The ``customSchema`` option text of the payment table."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in PAYMENT.fields)


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest id, read with one aggregate query pushed to the database."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi) + 1) if lo is not None else (0, 1)


def read_payment_jdbc(spark: SparkSession, url: str, table: str = "payment", partitions: int = 8,
                      lower: int | None = None, upper: int | None = None,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The whole payment table, read as ``partitions`` parallel id ranges."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lower, upper = id_bounds(spark, url, table, props)
    props.setdefault("customSchema", payment_custom_schema())
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PAYMENT.fields])
