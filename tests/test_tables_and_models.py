"""Table helpers, CSV matrices, linear regression and the model plumbing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import tables as TB
from cardwatch.operators.regression import fit_linear_regression, save_model, score_with_saved_model
from cardwatch.sources import csv_tables as CT
from cardwatch.sources.schemas import FRAUD_DATASET


def test_projections_and_positions(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "k long, x double, s string")
    assert TB.select_existing(df, ["s", "nope", "k"]).columns == ["s", "k"]
    with pytest.raises(ValueError):
        TB.select_strict(df, ["s", "nope"])
    assert TB.insert_column_at(df, 1, "d", F.lit(7)).columns == ["k", "d", "x", "s"]
    feats, labels = TB.split_label_first(df)
    assert feats.columns == ["x", "s"] and labels.columns == ["k"]
    f2, l2 = TB.split_label(df, "x", key="k")
    assert f2.columns == ["k", "s"] and l2.columns == ["k", "x"]
    assert TB.table_shape(df).first().asDict() == {"rows": 1, "columns": 3}


def test_unions_keep_rows_and_order(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    new = spark.createDataFrame([(9, "z")], "key long, text string")
    out = TB.union_new_rows(new, old).orderBy("origin", "k").collect()
    assert [(r.k, r.origin) for r in out] == [(9, 0), (1, 1), (2, 1)]
    extra = spark.createDataFrame([("c", 3.5)], "s string, w double")
    both = TB.union_by_name(old, extra)
    assert both.count() == 3 and both.where(F.col("w").isNull()).count() == 2
    assert [r.k for r in TB.head_rows(old.unionByName(old), 3, ["k"]).collect()] == [1, 1, 2]


def test_training_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 0.5, 2.0, "train"), (0, 1.5, -3.0, "test")],
                               "fraud int, a double, b double, split string")
    path = os.path.join(scratch, "m")
    CT.write_training_csv(df, path, "fraud", ["a", "b"])
    back = CT.read_positional_matrix(spark, os.path.join(path, "split=train"), 3).collect()
    assert [tuple(r) for r in back] == [(1.0, 0.5, 2.0)]
    named = CT.read_named_matrix(spark, os.path.join(path, "split=test"), ["y", "a", "b"]).first()
    assert named.asDict() == {"y": 0.0, "a": 1.5, "b": -3.0}


def test_csv_folder_aligns_headers(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('id,name,v\n1,"x, y",2.5\n2,,3\n')
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("v,id\n7,3\nnot-a-number,4\n1,2,3\n")
    rows, bad = CT.read_csv_folder(spark, folder, schema)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, "x, y", 2.5), (2, None, 3.0), (3, None, 7.0)]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_value:v", "wrong_width"]
    assert FRAUD_DATASET.fields[0].name == "id"


def test_linear_regression_known_answers(spark, scratch):
    # made-up points on the plane y = 3 * x1 - x2 + 4
    x1 = [0, 7, 3, 9, 2, 8]
    x2 = [5, 1, 8, 2, 2, 9]
    y = [3 * a - b + 4 for a, b in zip(x1, x2)]
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, y double")
    model = fit_linear_regression(df, ["x1", "x2"], "y")
    lr = model.stages[-1]
    assert [round(c, 9) for c in lr.coefficients] == [3.0, -1.0] and abs(lr.intercept - 4) < 1e-9
    path = os.path.join(scratch, "lr")
    save_model(model, path)
    probe = spark.createDataFrame([(5.0, 5.0), (60.0, 15.0)], "x1 double, x2 double")
    preds = [round(r.prediction, 6) for r in score_with_saved_model(path, probe).collect()]
    assert preds == [14.0, 169.0]
