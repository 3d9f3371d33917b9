"""Payment feature jobs against independent DuckDB reference queries."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from cardwatch.plans import fraud_dataset as fd
from cardwatch.plans import payments as pay

CASES = [
    (fd.fraud_dataset_job, fd.FRAUD_DATASET_SQL),
    (fd.fraud_dataset_as_of_job, fd.FRAUD_DATASET_AS_OF_SQL),
    (pay.payment_current_job, pay.CURRENT_PAYMENTS_SQL),
    (pay.card_day_totals_job, pay.CARD_DAY_TOTALS_SQL),
    (pay.card_velocity_job, pay.CARD_VELOCITY_SQL),
    (pay.card_gap_seconds_job, pay.CARD_GAP_SECONDS_SQL),
    (pay.card_velocity_as_of_job, pay.CARD_VELOCITY_AS_OF_SQL),
    (pay.global_time_order_job, pay.GLOBAL_TIME_ORDER_SQL),
    (pay.payment_calendar_flags_job, pay.PAYMENT_CALENDAR_FLAGS_SQL),
    (pay.payments_with_terminal_job, pay.PAYMENTS_WITH_TERMINAL_SQL),
    (pay.payments_in_period_job, pay.PAYMENTS_IN_PERIOD_SQL),
    (pay.card_latest_features_job, pay.CARD_LATEST_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sf001(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_lookup_for_chosen_cards(spark, sf001):
    from cardwatch.sources.tables import read_table
    everything = {r.card_number: r for r in pay.card_latest_features_job(spark, sf001).collect()}
    chosen = sorted(everything)[:3] + ["no-such-card"]
    some = pay.build_card_latest_features(read_table(spark, sf001, "payment"), read_table(spark, sf001, "terminal"),
                                          cards=chosen).collect()
    assert {r.card_number: r for r in some} == {c: everything[c] for c in chosen[:3]}
