"""Global order and seeded splits against plain Python references."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.operators.ordering import with_time_order

BASE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _reference(rows):
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    out = {}
    for i, (key, t) in enumerate(ordered):
        nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
        gap = 0 if nxt is None else ((nxt - t) // dt.timedelta(microseconds=1) + 500_000) // 1_000_000
        out[key] = (i + 1, gap)
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3 * 24 * 3600), st.sampled_from([0, 250_000, 500_000, 999_999])),
                min_size=1, max_size=120),
       st.integers(1, 7))
def test_time_order_matches_a_sort(spark, offsets, partitions):
    rows = [(i, BASE + dt.timedelta(seconds=s // 7 * 7, microseconds=us)) for i, (s, us) in enumerate(offsets)]
    df = spark.createDataFrame(rows, "id long, payment_at timestamp").repartition(partitions)
    got = {r.id: (r.seq, r.seconds_to_next) for r in with_time_order(df).collect()}
    assert got == _reference(rows)


def test_time_order_with_hour_buckets_and_a_skeleton(spark):
    rows = [(i, BASE + dt.timedelta(minutes=(i * 37) % 500, microseconds=(i % 3) * 500_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, payment_at timestamp")
    got = {r.id: (r.seq, r.seconds_to_next)
           for r in with_time_order(df, bucket_micros=3_600_000_000, counts_from=df.select("id", "payment_at"))
           .collect()}
    assert got == _reference(rows)
