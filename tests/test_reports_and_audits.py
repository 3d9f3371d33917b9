"""Monitoring reports, audits and profiles against DuckDB reference queries."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from cardwatch.plans import audits as aud
from cardwatch.plans import reports as rep

CASES = [
    (rep.top_cards_by_volume_job, rep.TOP_CARDS_BY_VOLUME_SQL),
    (rep.daily_fraud_summary_job, rep.DAILY_FRAUD_SUMMARY_SQL),
    (rep.fraud_rate_by_calendar_job, rep.FRAUD_RATE_BY_CALENDAR_SQL),
    (rep.terminal_fraud_summary_job, rep.TERMINAL_FRAUD_SUMMARY_SQL),
    (rep.class_counts_job, rep.CLASS_COUNTS_SQL),
    (rep.orphan_terminal_refs_job, rep.ORPHAN_TERMINAL_REFS_SQL),
    (rep.late_arrival_report_job, rep.LATE_ARRIVAL_REPORT_SQL),
    (rep.feed_repeat_report_job, rep.FEED_REPEAT_REPORT_SQL),
    (aud.audit_table_constraints_job, aud.AUDIT_TABLE_CONSTRAINTS_SQL),
    (aud.quarantine_invalid_payments_job, aud.QUARANTINE_INVALID_PAYMENTS_SQL),
    (aud.table_profile_job, aud.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_approximate_profile_within_bounds(spark, sf001):
    approx = aud.approx_table_profile_job(spark, sf001).toPandas()
    exact = aud.table_profile_job(spark, sf001).toPandas()
    m = approx.merge(exact, on=["position", "column_name", "data_type", "rows", "non_null"])
    assert len(m) == 16
    for _, r in m.iterrows():
        if r.distinct_values <= 100:
            assert r.approx_distinct == r.distinct_values, r.column_name
        else:
            assert abs(r.approx_distinct - r.distinct_values) <= 0.05 * r.distinct_values, r.column_name


def test_approximate_cards_per_day(spark, sf001):
    from oracle import duck
    got = rep.approx_distinct_cards_per_day_job(spark, sf001).toPandas()
    want = duck(sf001, "WITH cur AS (" + __import__("cardwatch.plans.payments", fromlist=["x"]).CURRENT_PAYMENTS_SQL
                + ") SELECT CAST(timezone('UTC', payment_at) AS DATE) AS day, count(*) AS payments, "
                  "count(DISTINCT card_number) AS exact FROM cur WHERE payment_at IS NOT NULL GROUP BY 1")
    got["day"] = got["day"].astype(str)
    want["day"] = want["day"].astype(str).str[:10]
    m = got.merge(want, on=["day", "payments"])
    assert len(m) == len(want) == len(got)
    for _, r in m.iterrows():
        if r.exact <= 100:
            assert r.cards == r.exact
        else:
            assert abs(r.cards - r.exact) <= 0.05 * r.exact


def test_approximate_quantiles_rank_error(spark, odd):
    from oracle import duck
    got = rep.approx_amount_quantiles_job(spark, odd).toPandas()
    cur = "WITH cur AS (" + __import__("cardwatch.plans.payments", fromlist=["x"]).CURRENT_PAYMENTS_SQL + ") "
    amounts = duck(odd, cur + "SELECT mcc, amount FROM cur WHERE mcc IS NOT NULL AND amount IS NOT NULL")
    import math
    for _, r in got.iterrows():
        vals = sorted(amounts[amounts.mcc == r.mcc].amount.tolist())
        n = len(vals)
        assert r.amounts == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.mcc, v)
            assert min(abs(k - target) for k in ranks) <= tol, (r.mcc, q)
