"""The linear spend model: laws of least squares, missing values, and points on a plane."""

from __future__ import annotations

import os

from cardwatch.plans.spend import customer_spend, customer_spend_job

SCHEMA = "CLIENTNUM long, Total_Trans_Amt double, Total_Trans_Ct int, Credit_Limit double"


def test_errors_sum_to_zero(spark, odd, sf001):
    for folder in (odd, sf001):
        known = {r.CLIENTNUM: r for r in spark.read.parquet(os.path.join(folder, "customer_profile.parquet")).collect()}
        got = customer_spend_job(spark, folder).collect()
        assert sorted(r.CLIENTNUM for r in got) == sorted(known)
        rows = [(r, known[r.CLIENTNUM]) for r in got]
        assert all((r.predicted_amt is None) == (k.Total_Trans_Ct is None or k.Credit_Limit is None) for r, k in rows)
        errors = [(r.Total_Trans_Amt - r.predicted_amt, k) for r, k in rows if None not in (r.Total_Trans_Amt, r.predicted_amt)]
        for weight in (lambda k: 1, lambda k: k.Total_Trans_Ct, lambda k: k.Credit_Limit):
            total = sum(abs(e * weight(k)) for e, k in errors)
            assert abs(sum(e * weight(k) for e, k in errors)) <= 1e-6 * total


def test_points_on_a_plane_and_missing_values(spark, scratch):
    rows = [(i, 3.0 + 2 * (i % 5) + 0.5 * (i % 7), i % 5, float(i % 7)) for i in range(40)]
    odd = [(100, None, 4, 2.0), (101, 9.0, None, 2.0), (102, 9.0, 1, None)]
    got = {r.CLIENTNUM: r.predicted_amt for r in customer_spend(spark.createDataFrame(rows + odd, SCHEMA), f"{scratch}/m").collect()}
    assert all(abs(got[i] - amount) < 1e-6 for i, amount, _, _ in rows)
    assert abs(got[100] - 12.0) < 1e-6 and got[101] is None and got[102] is None
    assert [r.predicted_amt for r in customer_spend(spark.createDataFrame(odd[1:], SCHEMA), f"{scratch}/n").collect()] == [None, None]
