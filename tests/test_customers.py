"""Customer features, validation, scaling and segmentation."""

from __future__ import annotations

import math

import pytest
from oracle import assert_same_rows

from cardwatch.operators.kmeans import fit_kmeans
from cardwatch.plans import customers as C

CASES = [
    (C.customer_features_job, C.CUSTOMER_FEATURES_SQL),
    (C.validate_customer_profile_job, C.VALIDATE_CUSTOMER_PROFILE_SQL),
    (C.standard_scale_customers_job, C.STANDARD_SCALE_CUSTOMERS_SQL),
    (C.column_transform_customers_job, C.COLUMN_TRANSFORM_CUSTOMERS_SQL),
    (C.kmeans_assign_job, C.KMEANS_ASSIGN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_scaler_on_small_table(spark):
    from cardwatch.operators.encoding import fit_standard_scaler, standard_scaled
    ages = [20, 30, 40, 70]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    stats = fit_standard_scaler(df, ["age"])
    assert math.isclose(stats["age"][0], 40.0)
    assert math.isclose(stats["age"][1], 18.708287, rel_tol=1e-6)
    first = df.select(standard_scaled("age", stats["age"]).alias("s")).first()["s"]
    assert math.isclose(first, -1.0690, abs_tol=1e-4)


def test_kmeans_laws(spark, sf001):
    feats = C.complete_features(C.build_customer_features(C.customers(spark, sf001)))
    pdf = feats.toPandas()
    centres, sizes = fit_kmeans(feats, C.CUSTOMER_FEATURES, "CLIENTNUM", 5, 5, 7)
    again, sizes2 = fit_kmeans(feats, C.CUSTOMER_FEATURES, "CLIENTNUM", 5, 5, 7)
    assert centres == again and sizes == sizes2
    assert sum(sizes) == len(pdf)
    assert centres == sorted(centres)


def test_segments_assign_nearest_saved_centre(spark, sf001, scratch):
    feats = C.build_customer_features(C.customers(spark, sf001))
    seg = C.build_segments(spark, feats, scratch, [C.NEW_CUSTOMER]).toPandas()
    centres = C.load_centres(spark, scratch + "/centres")
    assert len(centres) == 5
    for _, r in seg.iterrows():
        x = [r[f] for f in C.CUSTOMER_FEATURES]
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
        assert d[int(r.CLUSTER)] == min(d)
    assert seg.CLIENTNUM.isna().sum() == 1
    left_out = spark.read.parquet(scratch + "/left_out").count()
    assert left_out + len(seg) - 1 == feats.count()
