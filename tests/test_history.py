"""The history of payments: any order of batches, repeats, stops, and the state at a moment."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from cardwatch.operators.current import current_payments
from cardwatch.sources.tables import read_table
from cardwatch.streaming.history import PAYMENT_HISTORY_SQL, known_at, merge_history, payment_history_job


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_matches_reference(spark, odd):
    assert_same_rows(payment_history_job(spark, odd), odd, PAYMENT_HISTORY_SQL)


def test_state_at_a_moment(spark, odd, scratch):
    feed = read_table(spark, odd, "payment")
    history = merge_history(spark, feed, scratch, "all", buckets=4).cache()
    assert _rows(history.where("is_current").drop("version", "valid_to", "is_current")) == _rows(current_payments(feed))
    moments = sorted(r[0] for r in feed.select(F.unix_micros("update_at")).dropna().distinct().collect())
    for moment in (moments[len(moments) // 5], moments[len(moments) // 2]):
        at = F.timestamp_micros(F.lit(moment))
        assert _rows(known_at(history, at).drop("version", "valid_to", "is_current")) == _rows(
            current_payments(feed.where(F.col("update_at").isNull() | (F.col("update_at") <= at))))
