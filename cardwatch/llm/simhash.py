"""Near-duplicate groups of documents by SimHash fingerprints.

A document's fingerprint sets a bit where most hashes of its word shingles
set it, so texts that share most shingles get fingerprints a few bits apart.
Fingerprints within a given number of bits are linked, and documents whose
fingerprints are connected form a group.

Links are found on a grid. Each fingerprint is mapped to the number of set
bits in its sixteen 4-bit segments. The Manhattan distance of two such count
vectors is never more than the number of differing bits, so linked
fingerprints have count vectors at most that far apart, and some grid point
lies half-way between them. Every distinct fingerprint is sent to the grid
points within half the distance, pairs that meet at a point are compared
exactly, and no pair is missed.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.components import connected_components
from cardwatch.llm.exact_dedup import apart
from cardwatch.llm.tables import corpus_table, free_name, staged

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 16
# shingles unpacked to bits at a time, which bounds the memory of a long text
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text`` as an unsigned number.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words than a shingle is one shingle; without words (null, empty,
    blank) the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(shingle_words: int):
    """A column function: text to its fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype="<u8").view("<i8"))

    return of


def segment_counts(values: np.ndarray) -> np.ndarray:
    """Set bits of each 4-bit segment, packed into the same segments."""
    v = values.view("<u8")
    twos = (v & np.uint64(0x5555555555555555)) + ((v >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return (twos & np.uint64(0x3333333333333333)) + ((twos >> np.uint64(2)) & np.uint64(0x3333333333333333))


def grid_points(vector: int, radius: int) -> list[int]:
    """Packed count vectors within Manhattan distance ``radius`` of ``vector``."""
    found = frontier = {vector}
    for _ in range(radius):
        step = set()
        for v in frontier:
            for s in range(0, 4 * SEGMENTS, 4):
                n = (v >> s) & 15
                if n < 4:
                    step.add(v + (1 << s))
                if n > 0:
                    step.add(v - (1 << s))
        frontier = step - found
        found = found | step
    return sorted(found)


def _points_column(radius: int):
    @F.pandas_udf("array<long>")
    def of(fingerprints: pd.Series) -> pd.Series:
        vectors = segment_counts(fingerprints.to_numpy(dtype="<i8"))
        return pd.Series([grid_points(int(v), radius) for v in vectors])

    return of


@F.pandas_udf(T.LongType())
def _vector(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(segment_counts(fingerprints.to_numpy(dtype="<i8")).view("<i8"))


def fingerprint_links(fingerprints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``max_bits`` bits apart."""
    distinct = fingerprints.select(F.col(column).alias("f")).where(F.col("f").isNotNull()).distinct()
    placed = distinct.select("f", _vector("f").alias("v"))

    def at_points(name: str, radius: int) -> DataFrame:
        return placed.select(F.col("f").alias(name), F.col("v").alias(f"v{name}"),
                             F.explode(_points_column(radius)("f")).alias("point"))

    left, right = at_points("a", (max_bits + 1) // 2), at_points("b", max_bits // 2)
    # fingerprints with equal counts share every point around them; they are compared at the middle one
    once = (F.col("va") != F.col("vb")) | (F.col("va") == F.col("point"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # a fingerprint has dozens of points, which size estimates leave out: without the hint they would be broadcast
    return left.join(right.hint("merge"), "point").where((F.col("a") < F.col("b")) & once & close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is the signed 64-bit value; ``component_id`` the smallest
    id among documents reachable over links of at most ``max_bits`` bits,
    the document itself included. Documents without words share fingerprint
    zero and are linked like any other. Repeated rows give repeated rows;
    rows with a null id get the group of their fingerprint. Other columns
    of ``docs`` are ignored and an empty table gives an empty result.
    """
    prints = staged(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint_column(shingle_words)(F.col(text_col)).alias("fingerprint")),
                    "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(prints, "fingerprint", max_bits))
    rooted = (firsts.join(roots, firsts["fingerprint"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that remain when each near-duplicate group keeps
    its document with the smallest id (one row of it, if the row is repeated).

    Rows with a null id have no identity to compare and stay as they are.
    """
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), shingle_words, max_bits, id_col, text_col)
    key = free_name("_id", docs)
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("rows"))
    changed = staged(ids.where((F.col("doc_id") != F.col("group")) | (F.col("rows") > 1))
                     .select(F.col("doc_id").alias(key), (F.col("doc_id") == F.col("group")).alias("stays")), "near-copies")
    touched, rest = apart(docs, id_col, changed.select(F.col(key).alias("id")))
    unchanged = touched.join(changed, F.col(id_col) == F.col(key), "left_anti")
    once = touched.join(changed.where("stays"), F.col(id_col) == F.col(key), "left_semi").dropDuplicates([id_col])
    return rest.unionByName(unchanged).unionByName(once)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
