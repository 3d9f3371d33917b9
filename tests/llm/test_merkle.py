"""The manifest against a plain recomputation, and proofs of chosen documents."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.merkle import folded, manifest, proofs, proven_documents


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """(top, siblings of every node as a list of (before, after), lowest first)."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in spans[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(_hash(*run))
            joined.append(sum(spans[at:at + 16], []))
        nodes, spans = above, joined
    return nodes[0], paths


def _expected(rows):
    """What the manifest says of each row (doc_id, source, lang, n_chars, text), by plain loops."""
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, _leaf(*r), r))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        held = sorted(by_source[s], key=lambda x: x[:3])
        trees.append((held, *_tree([h[2] for h in held])))
    root, ways = _tree([t[1] for t in trees])
    out = []
    for (held, top, paths), way in zip(trees, ways):
        for (_, _, leaf, r), path in zip(held, paths):
            path = path + way
            node = leaf
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[0] is not None:
                text = r[4] and "".join(c.lower() if c.isascii() else c for c in r[4])
                node = _leaf(*r[:4], text)
            for before, after in path:
                node = _hash(before, node, after)
            out.append((r[0], leaf, top, root, _hash(*[a + b for a, b in path]), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [[700, 16, 17, 1], [1], [40] * 18, [256, 257]])
def test_manifest_equals_a_plain_one(spark, scratch, sizes):
    rows, i = [], 0
    for s, n in enumerate(sizes):
        for _ in range(n):
            i += 7 if i % 3 else 2
            rows.append((i, None if s == 1 else f"é{s}" if s % 2 else f"S{s}", "en", i % 50, f"Text {i} É"))
    rows += [rows[0], rows[0], (i + 1, rows[0][1], None, None, None), (i + 2, rows[0][1], "", 0, "")]
    rows += [(None, rows[0][1], "en", 1, "no id")]
    (spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
     .withColumns({c: F.lit(1) for c in ("rank", "tree", "path", "leaf", "top")}).repartition(7)
     .write.parquet(os.path.join(scratch, "documents.parquet")))
    got = [tuple(r) for r in proven_documents(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(_expected(rows), key=str)


def test_empty_manifest(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    assert proven_documents(spark, scratch).count() == 0


def test_proofs_of_chosen_documents(spark):
    leaves = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    known = manifest(leaves)
    got = proofs(known, known.leaves.where("doc_id % 1000 = 1")).withColumn("root", folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted(r.doc_id for r in got) == [1, 1001, 2001, 3001, 4001]
    assert {r.root for r in got} == {known.root}
