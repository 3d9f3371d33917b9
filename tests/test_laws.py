"""Round trips, held-out accuracy and stated laws of jobs that have no reference SQL."""

from __future__ import annotations
from pyspark.sql import functions as F
from cardwatch.plans import customers as C
from cardwatch.plans import training as T


def test_segment_profile_counts_every_customer(spark, sf001):
    profile = C.customer_segment_profile_job(spark, sf001).collect()
    segments = C.customer_segments_job(spark, sf001).where(F.col("CLIENTNUM").isNotNull())
    assert sum(r.customers for r in profile) == segments.count()
    assert sorted(r.CLUSTER for r in profile) == list(range(len(profile)))
    fitted = {r.cluster: r for r in C.kmeans_fit_job(spark, sf001).collect()}
    assert sum(r.size for r in fitted.values()) == segments.count()
