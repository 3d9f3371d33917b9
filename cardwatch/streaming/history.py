"""Every version of every payment, with the time for which it was valid."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import work_root
from cardwatch.sources.schemas import PAYMENT
from cardwatch.sources.tables import read_table
from cardwatch.streaming.keyed import KeyedTable

BUCKETS = 64
HISTORY = T.StructType([*PAYMENT.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType()),
                        T.StructField("is_current", T.BooleanType())])


def with_validity(versions: DataFrame) -> DataFrame:
    """Number the versions of each id by ``update_at``, nulls first, and add the time at which the next one replaced it."""
    order = Window.partitionBy("id").orderBy(F.col("update_at").asc_nulls_first())
    names = [f.name for f in PAYMENT.fields]
    once = versions.select(*names).dropDuplicates(["id", "update_at"])
    return once.select(*names, F.row_number().over(order).alias("version"), F.lead("update_at").over(order).alias("valid_to"),
                       F.lead(F.lit(1)).over(order).isNull().alias("is_current"))


def merge_history(spark: SparkSession, feed: DataFrame, root: str, batch_id: str, buckets: int = BUCKETS) -> DataFrame:
    """Add the versions in ``feed`` to the history table below ``root``, and return the table.

    A version is known by its id and ``update_at``. One that is there already
    changes nothing, and validity follows from the versions alone, so batches
    may come in any order and more than once, and a stopped run is simply
    started again. Only buckets with ids of the feed are rewritten.
    """
    table = KeyedTable(spark, os.path.join(root, "payment_history"), HISTORY, ["id"], buckets, os.path.join(root, "stage"))
    table.rewrite(table.touched(feed), lambda stored: with_validity(stored.select(*feed.columns).unionByName(feed)), batch_id)
    return table.read()


def known_at(history: DataFrame, moment: Column | str | datetime) -> DataFrame:
    """The payments as they were known at ``moment``, at most one version of each."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    return history.where((F.col("update_at").isNull() | (F.col("update_at") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def payment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment feed merged into a table of versions with their times of validity."""
    return merge_history(spark, read_table(spark, data_dir, "payment"), work_root(spark, "payment_history"), "feed")


# DuckDB reference SQL: the distinct versions, numbered and with their successor's time.
PAYMENT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM payment)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(update_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY update_at NULLS FIRST)
"""
