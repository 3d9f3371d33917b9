"""Training matrices, seeded splits, code tables and SMOTE."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from cardwatch.operators.current import current_payments
from cardwatch.operators.ordering import with_seeded_split
from cardwatch.operators import smote as S
from cardwatch.operators.smote import TooFewMinorityRows, nearest_neighbours, smote
from cardwatch.plans import fraud_dataset as fd
from cardwatch.plans import training as T
from cardwatch.sources.schemas import ONE_HOT_FEATURES, ORDINAL_FEATURES


@pytest.mark.parametrize("n,sizes", [(10, (7, 2, 1)), (90, (62, 19, 9)), (1, (0, 0, 1)), (0, (0, 0, 0))])
def test_split_sizes_are_exact(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "k")
    got = {r.split: r.n for r in with_seeded_split(df, "k", 7).groupBy("split").count()
           .withColumnRenamed("count", "n").collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == sizes


def test_split_is_repeatable_and_partition_independent(spark):
    a = with_seeded_split(spark.range(1000).withColumnRenamed("id", "k").repartition(7), "k", 3)
    b = with_seeded_split(spark.range(1000).withColumnRenamed("id", "k").repartition(2), "k", 3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize("n", [0, 1, 9, 3000])
def test_split_by_boundary_rows_equals_split_by_ranks(spark, n):
    df = spark.range(n)
    by_boundary = with_seeded_split(df, "id", 7, keys=df)
    assert sorted(map(tuple, by_boundary.collect())) == sorted(map(tuple, with_seeded_split(df, "id", 7).collect()))
    assert "Window" not in by_boundary._jdf.queryExecution().toString()


def test_matrix_reads_the_feed_once(spark, sf0001, monkeypatch, scratch):
    searched = []
    monkeypatch.setattr(fd, "current_payments", lambda df: searched.append(1) or current_payments(df))
    matrix, codes = T.period_ordinal_matrix(spark, sf0001, scratch)
    assert len(searched) == 1
    assert matrix.count() == duck(sf0001, f"SELECT count(*) AS n FROM ({fd.FRAUD_DATASET_SQL})").n[0]
    assert_same_rows(codes, sf0001, T.ORDINAL_CODE_TABLE_SQL)


def test_stored_payments_obey_versions_dated_elsewhere(spark):
    # made-up payments: the newest version of 1 left the period, that of 2 entered it
    at = "timestamp'{} 12:00:00'"
    rows = [(1, "2024-04-05", 1), (1, "2024-07-01", 2), (2, "2023-01-01", 1), (2, "2024-04-06", 2), (3, "2024-03-05", 1)]
    feed = spark.sql(" UNION ALL ".join(
        f"SELECT {i}L AS id, {at.format(day)} AS payment_at, {at.format(f'2024-08-0{version}')} AS update_at" for i, day, version in rows))
    for c in ("fk_card_id", "card_number", "fk_terminal_id", "terminal_name", "card_type", "card_model", "mcc", "amount", "fraud"):
        feed = feed.withColumn(c, F.lit(1))
    assert sorted(r.id for r in fd.stored_payments(feed, "2024-04-01", "2024-05-31").collect()) == [2, 3]


def test_one_hot_matrix_features(spark, sf001):
    got = T.training_matrix_one_hot_job(spark, sf001).drop("split")
    sql = f"""WITH f AS ({fd.FRAUD_DATASET_SQL})
    SELECT id, fraud, sqrt(coord_x * coord_x + coord_y * coord_y) AS distance,
           CAST(coalesce(card_model = 'CHIP', false) AS INTEGER) AS card_model_CHIP,
           CAST(coalesce(card_model = 'VIRTUAL', false) AS INTEGER) AS card_model_VIRTUAL,
           CAST(coalesce(card_type = 'CREDIT', false) AS INTEGER) AS card_type_CREDIT,
           amount, tx_1d, avg_1d, tx_7d, avg_7d, tx_30d, avg_30d, time_btw_cc_tx FROM f"""
    n = assert_same_rows(got, sf001, sql)
    counts = duck(sf001, f"SELECT count(*) AS n FROM ({fd.FRAUD_DATASET_SQL})").n[0]
    assert n == counts


def test_missing_category_still_has_its_indicator(spark):
    rows = [(i, 0, 1.0, 2.0, "CHIP", "DEBIT", 5.0, 1, 5.0, 1, 5.0, 1, 5.0, 0) for i in range(1, 4)]
    ds = spark.createDataFrame(rows, "id long, fraud int, coord_x double, coord_y double, card_model string, "
                                     "card_type string, amount double, tx_1d long, avg_1d double, tx_7d long, "
                                     "avg_7d double, tx_30d long, avg_30d double, time_btw_cc_tx long")
    out = T.one_hot_matrix(ds).collect()
    assert all(r.card_model_VIRTUAL == 0 and r.card_type_CREDIT == 0 and r.card_model_CHIP == 1 for r in out)
    assert list(T.one_hot_matrix(ds).columns[2:14]) == ONE_HOT_FEATURES


def test_code_table_matches_reference(spark, odd):
    assert_same_rows(T.ordinal_code_table_job(spark, odd), odd, T.ORDINAL_CODE_TABLE_SQL)


def test_fitted_one_hot_matches_reference(spark, odd):
    assert_same_rows(T.one_hot_encode_fitted_job(spark, odd), odd, T.ONE_HOT_ENCODE_FITTED_SQL)


def _brute_neighbours(points, k):
    out = {}
    for i, p in points.items():
        ds = sorted((sum((a - b) ** 2 for a, b in zip(p, q)), j) for j, q in points.items() if j != i)
        out[i] = [j for _, j in ds[:k]]
    return out


def test_exact_neighbours_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    feats = ["f1", "f2", "f3"]
    points = {}
    for i in range(1, 121):
        # made-up points: clustered, with exact duplicates and ties
        if i % 10 == 0:
            points[i] = points[i - 1]
        else:
            points[i] = (float(rnd.randint(0, 20)), float(rnd.randint(0, 3)), rnd.random() * 50)
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, f1 double, f2 double, f3 double")
    got = nearest_neighbours(df, feats, 5).select("a.id", "_nn", "b.id").collect()
    mine: dict[int, list] = {}
    for a, nn, b in sorted(got, key=lambda r: (r[0], r[1])):
        mine.setdefault(a, []).append(b)
    assert mine == _brute_neighbours(points, 5)


def test_smote_balances_and_interpolates(spark):
    rows = [(i, 1 if i <= 8 else 0, float(i), float(i % 3)) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "id long, fraud int, a double, b double")
    out = smote(df, ["a", "b"], k=5, seed=11).toPandas()
    assert (out.fraud == 1).sum() == (out.fraud == 0).sum() == 22
    synth = out[out.synthetic]
    assert synth.id.isna().all() and len(synth) == 14
    assert synth.a.between(1, 8).all() and synth.b.between(0, 2).all()
    again = smote(df, ["a", "b"], k=5, seed=11).toPandas()
    assert sorted(map(tuple, synth.fillna(-1).values.tolist())) == \
        sorted(map(tuple, again[again.synthetic].fillna(-1).values.tolist()))


def test_smote_needs_six_minority_rows(spark):
    rows = [(i, 1 if i <= 5 else 0, float(i)) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "id long, fraud int, a double")
    with pytest.raises(TooFewMinorityRows):
        smote(df, ["a"])


def test_fraud_rate_by_split_laws(spark, sf0001):
    r = {x.split: x for x in T.fraud_rate_by_split_job(spark, sf0001).collect()}
    n = sum(r[s].rows for s in ("train", "validation", "test"))
    assert r["train"].rows == math.floor(0.7 * n)
    assert r["validation"].rows == math.floor(0.9 * n) - math.floor(0.7 * n)
    assert r["train_oversampled"].fraud_pct == 50.0
    for s in r.values():
        assert math.isclose(s.fraud_pct, 100 * s.frauds / s.rows)
    assert list(itertools.islice(ORDINAL_FEATURES, 2)) == ["hour", "terminal_code"]


def test_neighbours_with_a_large_group_of_copies(spark):
    import random
    rnd = random.Random(9)
    points = {}
    for i in range(1, 41):
        points[i] = (1.0, 2.0, 3.0)  # made-up copies of one vector
    for i in range(41, 101):
        points[i] = (rnd.random() * 5, rnd.random() * 5, rnd.random() * 5)
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, f1 double, f2 double, f3 double")
    nn = nearest_neighbours(df, ["f1", "f2", "f3"], 5)
    got = nn.select("a.id", "_nn", "b.id").collect()
    mine: dict[int, list] = {}
    for a, _, b in sorted(got, key=lambda r: (r[0], r[1])):
        mine.setdefault(a, []).append(b)
    assert mine == _brute_neighbours(points, 5)
    # copies reach only the six smallest ids of their group
    assert {b for a, b in ((r[0], r[2]) for r in got) if a <= 40} <= set(range(1, 7))


def test_one_hot_job_split_sizes(spark, odd):
    matrix = T.training_matrix_one_hot_job(spark, odd)
    sizes = {r.split: r["count"] for r in matrix.groupBy("split").count().collect()}
    n = sum(sizes.values())
    assert n == matrix.select("id").distinct().count()
    assert sizes["train"] == math.floor(0.7 * n)
    assert sizes["validation"] == math.floor(0.9 * n) - math.floor(0.7 * n)


def test_approximate_neighbours_are_mostly_the_true_ones(spark):
    import random
    rnd = random.Random(9)
    # made-up points close to a line in space, so that order along a direction says much
    points = {i: (t := rnd.random() * 1000, 2 * t + rnd.random(), rnd.random()) for i in range(1, 301)}
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, f1 double, f2 double, f3 double")
    got = nearest_neighbours(df, ["f1", "f2", "f3"], 5, approximate=True).select("a.id", "b.id").collect()
    true = _brute_neighbours(points, 5)
    assert len(got) == 5 * len(points)
    assert sum(b in true[a] for a, b in got) >= 0.9 * len(got)


def test_exact_neighbours_across_many_cells(spark, monkeypatch):
    import random
    monkeypatch.setattr(S, "CELL_ROWS", 16)
    rnd = random.Random(4)
    # made-up points: most are zero in the feature that is spread most widely
    points = {i: (rnd.choice([0.0, 0.0, rnd.random() * 1000]), float(rnd.randint(0, 9)), rnd.random() * 5) for i in range(1, 401)}
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, f1 double, f2 double, f3 double")
    got = nearest_neighbours(df, ["f1", "f2", "f3"], 5)
    mine: dict[int, list] = {}
    for a, _, b in sorted(got.select("a.id", "_nn", "b.id").collect()):
        mine.setdefault(a, []).append(b)
    assert mine == _brute_neighbours(points, 5)
    # pairs that were compared do not travel: few more than the neighbours themselves do
    found = S._exact_candidates(df, ["f1", "f2", "f3"], 5)
    assert found.columns == ["a", "b", "_d2"] and found.count() < 5 * 5 * len(points)


def test_cuts_divide_rows_with_a_common_value():
    x = np.zeros((1024, 2))
    x[:400, 0], x[:, 1] = np.arange(400) * 9.0, np.arange(1024) % 64
    sizes = np.bincount(S._cell_of(x, S.median_cuts(x, 4)), minlength=16)
    assert sizes.sum() == 1024 and sizes.max() <= 200
