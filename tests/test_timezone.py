"""Calendar features are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from cardwatch.plans import fraud_dataset as fd
from cardwatch.plans import payments as pay
from cardwatch.plans import reports as rep

CASES = [
    (fd.fraud_dataset_job, fd.FRAUD_DATASET_SQL),
    (pay.payment_calendar_flags_job, pay.PAYMENT_CALENDAR_FLAGS_SQL),
    (pay.card_day_totals_job, pay.CARD_DAY_TOTALS_SQL),
    (rep.late_arrival_report_job, rep.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_session_zone_does_not_matter(spark, sf0001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = job(spark, sf0001)
        keep = [f.name for f in df.schema.fields if f.dataType.simpleString() != "timestamp"]
        assert_same_rows(df.select(*keep), sf0001, f"SELECT {', '.join(keep)} FROM ({sql})")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
