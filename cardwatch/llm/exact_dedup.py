"""Exact deduplication of a new batch of documents against a fixed snapshot.

Texts are equal when they are identical after lower-casing A-Z. Each row is
reduced to the SHA-256 digest of its text; texts themselves move only where
bytes have to be compared.

A snapshot never changes, so its digests are held in static binary fuse
filters, one for each range of digests. The digests of an incoming batch are
grouped among themselves first, so a text repeated in the batch costs one
look-up. Digests that a filter may contain are joined with the snapshot's
exact digests, and for those found there the two texts are compared byte by
byte before their groups are merged.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.fuse_filter import FuseFilter
from cardwatch.llm.tables import corpus_table, free_name, staged

# distinct digests in one filter: about a quarter of a megabyte
FILTER_KEYS = 200_000
# keys whose filters are sent to every task: at most about 25 megabytes
SENT_KEYS = 20_000_000


def normal_bytes(text: str | None) -> bytes:
    """The UTF-8 bytes that are compared: A-Z lower-cased, null as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


@F.pandas_udf(T.BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the normal form of each text."""
    return pd.Series([hashlib.sha256(normal_bytes(t)).digest() for t in texts], dtype=object)


@F.pandas_udf(T.BinaryType())
def normal_form(texts: pd.Series) -> pd.Series:
    return pd.Series([normal_bytes(t) for t in texts], dtype=object)


def _with_key(rows: DataFrame, ranges: int, column: str = "digest") -> DataFrame:
    """Add the 64-bit key that a filter stores for ``column`` and the number of the filter."""
    key = F.xxhash64(column)
    return rows.withColumn("key", key).withColumn("range", F.pmod(key, F.lit(ranges)).cast("int"))


def key_filters(rows: DataFrame, ranges: int, column: str = "digest") -> DataFrame:
    """(range, seed, segment, slots): one filter for each range of the keys of ``column``."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(group["key"].to_numpy())
        return pd.DataFrame({"range": [group["range"].iloc[0]], "seed": [f.seed], "segment": [f.segment],
                             "slots": [f.slots]})

    return (_with_key(rows, ranges, column).select("range", "key").groupBy("range")
            .applyInPandas(build, "range int, seed long, segment int, slots binary"))


def _may_be_in(filters: pd.DataFrame):
    """A column function of (key, range) that looks keys up in filters brought to every task."""
    of_range = {r.range: FuseFilter(r.seed, r.segment, r.slots) for r in filters.itertuples()}

    @F.pandas_udf(T.BooleanType())
    def test(keys: pd.Series, ranges: pd.Series) -> pd.Series:
        out = np.zeros(len(keys), dtype=bool)
        for number in ranges.unique():
            if number in of_range:
                at = (ranges == number).to_numpy()
                out[at] = of_range[number].may_contain(keys.to_numpy(dtype=np.int64)[at])
        return pd.Series(out)

    return test


def screened(digests: DataFrame, filters: DataFrame, ranges: int) -> DataFrame:
    """The rows of ``digests`` that the snapshot's filters may contain."""
    def test(batch: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        if batch.empty or kept.empty:
            return batch.iloc[:0][["digest"]]
        f = FuseFilter(int(kept["seed"].iloc[0]), int(kept["segment"].iloc[0]), kept["slots"].iloc[0])
        return batch.loc[f.may_contain(batch["key"].to_numpy(dtype=np.int64)), ["digest"]]

    keyed = _with_key(digests.select("digest"), ranges)
    return (keyed.groupBy("range").cogroup(filters.groupBy("range"))
            .applyInPandas(test, "digest binary"))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its newest row and the number of rows."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("newest"), F.count(F.lit(1)).alias("n"))


def deduplicated(docs: DataFrame, is_new=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) for every row of ``docs``.

    ``is_new`` is a condition on ``docs`` that tells the incoming batch from
    the snapshot; by default the later half of the ids is the batch. The
    outcome does not depend on it. Of equal texts the row with the largest
    id stays (null ids rank lowest); of rows that repeat that id too, one
    stays. Null texts count as empty. Other columns are ignored, and an
    empty table gives an empty result.
    """
    if is_new is None:
        middle = docs.agg(F.percentile_approx(id_col, 0.5)).first()[0]
        is_new = F.col(id_col) > F.lit(middle)
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                              F.coalesce(is_new, F.lit(False)).alias("new"))
                  .withColumn("row", F.monotonically_increasing_id()), "digests")
    old, new = _groups(rows.where(~F.col("new"))), _groups(rows.where("new"))
    ranges = 1 + rows.where(~F.col("new")).count() // FILTER_KEYS
    found = screened(new, key_filters(old, ranges), ranges)
    matches = staged(found.join(new, "digest").select("digest", F.col("newest").alias("new"), F.col("n").alias("n_new"))
                     .join(old.select("digest", F.col("newest").alias("old"), "n"), "digest"), "matches")
    merged = (matches.join(_equal_texts(matches, docs, id_col, text_col), "digest")
              .select("digest", F.greatest("old", "new").alias("newest_all"), (F.col("n") + F.col("n_new")).alias("n_all")))
    groups = (old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
              .join(merged, "digest", "left")
              .select("digest", "new", F.coalesce("newest_all", "newest").alias("newest"),
                      F.coalesce("n_all", "n").alias("group_size")))
    return (rows.join(groups, ["digest", "new"])
            .select("doc_id", "digest", F.col("newest.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("newest.row")).alias("kept")))


def apart(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have one of the ``ids`` (column ``id``), and others that have none of them.

    Filters of the ids are sent to every task, so the second part can stay
    where it is. There are too many ids for that beyond :data:`SENT_KEYS`;
    then all rows are in the first part.
    """
    n = ids.count()
    if n > SENT_KEYS:
        return rows, rows.where(F.lit(False))
    ranges = 1 + n // FILTER_KEYS
    key = F.xxhash64(id_col)
    likely = _may_be_in(key_filters(ids, ranges, "id").toPandas())(key, F.pmod(key, F.lit(ranges)).cast("int"))
    return rows.where(likely), rows.where(~likely)


def _equal_texts(matches: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The digests of matches whose two texts are equal byte by byte.

    Only one text of either side of a match is moved: a filter of the wanted
    ids, sent to every task while it is small enough, leaves the other texts
    where they are. Rows that share an id but not the text are told apart by
    their digest.
    """
    wanted = matches.select("digest", F.explode(F.array("old.doc_id", "new.doc_id")).alias("id")).distinct()
    texts, _ = apart(docs.select(F.col(id_col).alias("of"), F.col(text_col).alias("text")), "of", wanted)
    found = (texts.join(wanted, texts["of"].eqNullSafe(wanted["id"])).select("digest", normal_form("text").alias("bytes"))
             .where(F.unhex(F.sha2("bytes", 256)) == F.col("digest")))
    return (found.groupBy("digest").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
            .where(F.col("low") == F.col("high")).select("digest"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one row of every text is kept."""
    rows = deduplicated(docs, id_col=id_col, text_col=text_col)
    key, digest = free_name("_id", docs), free_name("_digest", docs)
    states = (rows.groupBy(F.col("doc_id").alias(key), F.col("digest").alias(digest))
              .agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows")))
    changed = staged(states.where(~F.col("stays") | (F.col("rows") > 1)), "copies")
    touched, rest = apart(docs, id_col, changed.select(F.col(key).alias("id")))
    marked = touched.withColumn(digest + "_of", text_digest(F.col(text_col)))

    def same(other: DataFrame):
        return marked[id_col].eqNullSafe(other[key]) & (marked[digest + "_of"] == other[digest])

    repeated = changed.where("stays")
    once = marked.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, digest + "_of"])
    return rest.unionByName(marked.join(changed, same(changed), "left_anti").unionByName(once).drop(digest + "_of"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of ``documents``: which row of each text stays."""
    rows = deduplicated(corpus_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
