"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from cardwatch.llm.components import connected_components
from cardwatch.llm.exact_dedup import apart, deduplicated, without_copies
from cardwatch.llm.fuse_filter import FuseFilter
from cardwatch.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups, one_per_group


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 60_000])
def test_fuse_filter(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(-2**63, 2**63 - 1, n, dtype=np.int64)
    f = FuseFilter.build(np.concatenate([keys, keys]))
    assert f.may_contain(keys).all()
    others = rng.integers(-2**63, 2**63 - 1, 20_000, dtype=np.int64)
    assert f.may_contain(others).mean() < 0.01
    assert n < 60_000 or len(f.slots) < 1.25 * n


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_exact(table, request):
    docs = request.getfixturevalue(table)
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[_lower(r.text)].append(r.doc_id)
    expected = defaultdict(list)
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i].append((hashlib.sha256(text.encode()).digest(), keep, len(ids)))
    got = deduplicated(docs).collect()
    assert len(got) == len(rows)
    found = defaultdict(list)
    for r in got:
        found[r.doc_id].append((bytes(r.digest), r.keep_id, r.group_size))
        assert not r.kept or r.doc_id == r.keep_id
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert sum(r.kept for r in got) == len(groups)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted(groups)


def _plain_fingerprint(text, k=3):
    words = _lower(text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def _components(ids, prints, bits):
    distinct = sorted(set(prints))
    parent = {f: f for f in distinct}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= bits:
                parent[root(b)] = root(a)
    low = {}
    for i, f in zip(ids, prints):
        if i is not None:
            low[root(f)] = min(low.get(root(f), i), i)
    return [low.get(root(f)) for f in prints]


@pytest.mark.parametrize("bits", [2, 3])
@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_near(table, bits, request):
    docs = request.getfixturevalue(table)
    rows = docs.select("doc_id", "text").collect()
    prints = [_plain_fingerprint(r.text) for r in rows]
    expected = sorted(zip([r.doc_id for r in rows], prints, _components([r.doc_id for r in rows], prints, bits)), key=str)
    got = near_duplicate_groups(docs, max_bits=bits).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=str) == expected
    kept = one_per_group(docs, max_bits=bits)
    assert kept.columns == docs.columns
    groups = {c for i, _, c in expected if i is not None}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_links_of_close_fingerprints(spark, bits):
    """Every pair of a dense cluster is found, however the bits fall into segments."""
    rng = np.random.default_rng(bits)
    base = int(rng.integers(0, 2**63))
    values = {base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (60, 2))}
    values |= {int(v) for v in rng.integers(0, 2**63, 50)}
    df = spark.createDataFrame([(v,) for v in values], "f long")
    got = {(r.a, r.b) for r in fingerprint_links(df, "f", bits).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits}


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (200, 200), (None, 3), (300, 250)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100, 250: 250, 300: 250}


def test_empty(no_docs):
    assert deduplicated(no_docs).count() == without_copies(no_docs).count() == 0
    assert near_duplicate_groups(no_docs).count() == one_per_group(no_docs).count() == 0


def test_words_and_long_texts():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == 0
    text = "x y z " * 40_000
    assert fingerprint(text) == _plain_fingerprint(text)


def test_grid_points_are_not_broadcast(spark):
    prints = spark.range(1000).selectExpr("xxhash64(id) AS f")
    plan = fingerprint_links(prints, "f")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_rows_that_may_have_an_id_are_set_apart(spark):
    rows = spark.range(10_000).selectExpr("nullif(id, 7) AS doc_id", "'text' AS text")
    touched, rest = apart(rows, "doc_id", spark.range(0, 10_000, 500))
    found = {r.doc_id for r in touched.collect()}
    assert found >= set(range(0, 10_000, 500)) and len(found) < 200
    assert touched.count() + rest.count() == 10_000
    assert "Exchange" not in rest._jdf.queryExecution().executedPlan().toString()
