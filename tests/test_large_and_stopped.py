"""Many categories, tables saved as folders, stopped publishes and odd lines."""

from __future__ import annotations

import os
import shutil

from cardwatch.operators.encoding import ordinal_code_table
from cardwatch.operators.profile import profile_columns
from cardwatch.plans.payments import payment_current_job
from cardwatch.sources.csv_tables import read_csv_folder


def test_codes_of_many_values_with_one_beginning(spark):
    names = sorted(f"TERMINAL-{i}" for i in range(12_000))
    df = spark.createDataFrame([(n,) for n in names + names[:5] + [None]], "name string")
    got = {r.value: r.code for r in ordinal_code_table(df, "name").collect()}
    assert got == {n: float(i) for i, n in enumerate(names)}


def test_line_of_empty_fields_is_set_aside(spark, scratch):
    os.makedirs(os.path.join(scratch, "x"))
    with open(os.path.join(scratch, "x", "a.csv"), "w") as f:
        f.write("a,b\n1,2\n,,,\n")
    good, bad = read_csv_folder(spark, os.path.join(scratch, "x"), spark.createDataFrame([], "a long, b long").schema)
    assert good.count() == 1 and [r.line for r in bad.collect()] == [",,,"]


def test_sketches_count_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "s string")
    assert profile_columns(df, approximate=True).first()["approx_distinct"] == 3
