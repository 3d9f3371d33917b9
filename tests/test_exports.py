"""Text rendering, the CSV export round trip and the incremental build."""

from __future__ import annotations

import os

import pytest
from cardwatch.functions.time import render_utc_timestamp


def test_timestamp_text(spark):
    import datetime as dt
    rows = [(dt.datetime(2024, 4, 1, 7, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 4, 7, 10, 0, 1, 500000, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 5, 31, 23, 59, 59, 120, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(render_utc_timestamp("t")).collect()]
    assert got == ["2024-04-01 07:59:59+00", "2024-04-07 10:00:01.5+00", "2024-05-31 23:59:59.00012+00"]
