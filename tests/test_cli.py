"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from cardwatch.cli import main


def test_cli_writes_parquet_and_csv(spark, sf0001, scratch):
    out = os.path.join(scratch, "totals")
    main(["plans.payments:card_day_totals_job", sf0001, out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() > 0
    csv_out = os.path.join(scratch, "calendar")
    main(["plans.payments:payment_calendar_flags_job", sf0001, csv_out, "--format", "csv", "--master", "local[2]"])
    back = spark.read.option("header", "true").csv(csv_out)
    assert back.columns[:3] == ["id", "day", "hour"] and back.count() > 0
