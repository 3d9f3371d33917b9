"""Running totals over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import staged


def with_total_before(rows: DataFrame, group: str, order: Sequence[str], size: str, name: str) -> DataFrame:
    """Add ``before``, the sum of ``size`` over the rows of the same group that come earlier, and ``total``, over all of it.

    Nulls form a group of their own. Rows are cut into ranges of
    (group, *order), which should not repeat. Only the sums of each range are
    added up across ranges, so a large group is spread over many tasks.
    ``name`` names the table that is written in between.
    """
    laid = staged(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), name)
    ranges = laid.groupBy(F.col("part").alias("in_part"), F.col(group).alias("of")).agg(F.sum(size).alias("inside"))
    # at most one row for each range and group, plus one for each group
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("in_part", "of", F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("earlier"),
                           F.sum("inside").over(whole).alias("total"))
    within = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (laid.withColumn("within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(ranges, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("before", F.col("within") + F.col("earlier"))
            .drop("part", "within", "in_part", "of", "inside", "earlier"))
