"""Mixing, sharding and search against their definitions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.mixing import MAX_PASSES, SHARE, WEIGHTS, mixed, mixture
from cardwatch.llm.sharding import sharded
from cardwatch.llm.vector_search import best_in_block, top_matches


def _targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), SHARE * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= MAX_PASSES * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = MAX_PASSES * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_mixed(table, request):
    docs = request.getfixturevalue(table)
    words = [(r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()]
    sizes = defaultdict(int)
    for s, n in words:
        sizes[s] += n
    targets = _targets(sizes)
    got = mixed(docs).collect()
    assert sorted(((r.source, r.size) for r in got), key=str) == sorted(words, key=str)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
        assert r.taken == r.size * r.copies and r.copies <= MAX_PASSES
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    for s, n in taken.items():
        assert abs(n - targets[s]) <= largest[s] / 2 + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mixed(docs.repartition(3)).collect()))
    mix = mixture(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in got)


@pytest.mark.parametrize("seed", range(4))
def test_blank_texts_are_not_taken_once_more(spark, seed):
    # every source is taken twice, so nothing is left for a partial pass
    docs = spark.createDataFrame([(i, "a b c" if i % 4 else " ", "s") for i in range(40)], "doc_id long, text string, source string")
    assert {r.copies for r in mixed(docs, weights=(1.0,), share=2.0, seed=seed).collect()} == {2}


def test_better_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"),
                                    (F.col("id") % 2).cast("string").alias("source"), (F.col("id") % 4 < 2).alias("good"))
    picked = mixed(docs, quality=F.when(F.col("good"), 4.0).otherwise(1.0), weights=(1.0,), share=0.5)
    share = picked.join(docs.select("doc_id", "good"), "doc_id").where("copies > 0").agg(F.avg(F.col("good").cast("int"))).first()[0]
    assert 0.65 < share < 0.8


@pytest.mark.parametrize("table,shards", [("odd_docs", 3), ("corpus", 7)])
def test_sharded(table, shards, request):
    docs = request.getfixturevalue(table)
    rows = docs.select("doc_id", "text").collect()
    got = sharded(docs, shards).collect()
    sizes = [len((r.text or "").encode()) + 16 for r in rows]
    assert sorted(((r.doc_id, r.size) for r in got), key=str) == sorted(zip([r.doc_id for r in rows], sizes), key=str)
    total, slots = defaultdict(int), defaultdict(list)
    for r in got:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(total) <= set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes) / shards
    assert all(abs(total[s] - mean) <= max(sizes) + 0.02 * mean for s in range(shards))


def test_copies_fill_many_shards(spark):
    """One text makes up most of the table; its rows are spread over the shards."""
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, F.lit("same text")).otherwise(
        F.concat(F.lit("text "), "id")).alias("text"))
    sizes = [r["bytes"] for r in sharded(docs, 10).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 10 and max(sizes) < 1.05 * min(sizes)


def test_small_groups_stay_whole_beside_a_large_one(spark):
    """Texts with five copies each share a shard, also where one text fills a third of the table."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("text 00000")).otherwise(
        F.format_string("text %05d", F.col("id") % 4001 + 1)).alias("text"))
    got = sharded(docs, 40).join(docs, "doc_id")
    assert got.count() == 30_000
    shards = {r.text: r.n for r in got.groupBy("text").agg(F.countDistinct("shard").alias("n")).collect()}
    assert shards.pop("text 00000") >= 13
    assert set(shards.values()) == {1}
    sizes = [r["bytes"] for r in got.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 40 and max(sizes) < 1.05 * min(sizes)


def _vectors(spark, n=400, width=8):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, width)) * 2
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(size=width) / 4]) for i in range(n)]
    rows[7:9] = [(7, rows[12][1]), (8, rows[12][1])]
    odd = [(500, None), (510, []), (520, [1.0] * (width - 1) + [None]), (530, [float("nan")] * width), (540, [float("inf")] * width),
           (None, rows[1][1]), (10, rows[10][1])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), rows


def test_search_equals_brute_force(spark):
    df, rows = _vectors(spark)
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    got = top_matches(df.withColumn("far", F.lit(1)), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_matches(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert top_matches(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_every_vector_of_an_id_is_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0])]
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "vec_id long, embedding array<float>").coalesce(1)
        got = sorted((r["rank"], r.vec_id, r.score) for r in top_matches(df, F.col("vec_id") == 0).collect())
        assert got == [(1, 1, 2 << 20), (2, 2, 1 << 20), (3, 1, 1 << 19)]


def test_bounds_save_scores():
    """Only part of a clustered table is evaluated."""
    import pandas as pd

    rng = np.random.default_rng(2)
    x = (rng.normal(size=(2000, 8)) * 50 + rng.choice([-3000, 0, 3000], size=(20, 8))[np.arange(2000) % 20]).astype(np.int64)
    far = np.sqrt(((x[:, None] - x[None, :48]) ** 2).sum(axis=2))
    table = pd.DataFrame({"vec_id": np.arange(2000), "vector": list(x), "far": list(far)})
    found, computed = best_in_block(table.iloc[:20], table, 10)
    assert len(found) == 200 and computed < 0.5 * 20 * 2000
