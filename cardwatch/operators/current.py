"""Current state of a versioned feed.

The payment feed delivers some ids several times: exact re-deliveries and
later versions with a newer ``update_at``. Every feature job works on the
*current* payments: per id, the version with the greatest ``update_at``
(a null ``update_at`` ranks below any value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, nulls lowest.

    Rows tied on key and version are identical copies, so whichever wins is
    the same row. Planned as a top-1 window per key; Spark inserts a partial
    group limit before the shuffle, so repeated copies inside a partition
    are dropped before they travel.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_payments(payment: DataFrame) -> DataFrame:
    """Per payment id, the newest version."""
    return latest_version(payment, ["id"], "update_at")


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies."""
    return df.dropDuplicates(list(keys))
