"""Shards of nearly equal bytes by sampled splitters.

Documents are laid out on a line by a key, the hash of their text and then
of their id, so equal texts lie side by side. A bounded sample in which a
document's chance grows with its size gives quantiles of the bytes, and these
split the line into many small ranges. The ranges are measured exactly,
those that came out overfull are subdivided, and the line is cut into shards
where the running total of bytes passes each shard's share. Sampling errors
change only how the work is divided, not the balance of the shards.
"""

from __future__ import annotations

import binascii

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.tables import corpus_table, staged

SHARDS = 40
ROW_BYTES = 16
# ranges a task sorts; more shards or larger tables only need more of them
MIN_RANGES = 256
RANGE_ROWS = 250_000
SAMPLE_PER_RANGE = 30
# a group of equal texts stays whole if it is at most this part of a shard
WHOLE_GROUP = 0.01


@F.pandas_udf(T.LongType())
def crc32(texts: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of each text's UTF-8 bytes; null as empty."""
    return pd.Series([binascii.crc32((t or "").encode("utf-8", "surrogatepass")) for t in texts], dtype="int64")


def splitters(rows: DataFrame, ranges: int, total: int) -> np.ndarray:
    """At most ``ranges`` - 1 boundaries at quantiles of the bytes, from a size-weighted sample.

    About ``SAMPLE_PER_RANGE`` keys for each range reach the driver.
    """
    chance = F.col("size") * F.lit(float(ranges * SAMPLE_PER_RANGE) / max(total, 1))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(1), "place", "doc_id"), 11).cast("double") / float(1 << 53)
    # a large document may stand for several draws
    drawn = rows.withColumn("times", F.floor(chance + draw).cast("int")).where("times > 0").select("place", "times")
    sample = drawn.groupBy("place").agg(F.sum("times").alias("times")).toPandas().sort_values("place")
    keys = np.repeat(sample["place"].to_numpy(dtype=np.int64), np.minimum(sample["times"].to_numpy(dtype=np.int64), ranges * SAMPLE_PER_RANGE))
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges])


def _range_of(bounds: np.ndarray):
    @F.pandas_udf("int")
    def of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(dtype=np.int64), side="right").astype(np.int32))

    return of


def sharded(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``. Shards hold nearly
    equal sums of sizes; they differ by about one document or one small group
    of equal texts, whichever is larger. Equal texts share a shard unless
    together they exceed a hundredth of it and lie across a cut. ``slot``
    numbers the rows of a shard from 0 without gaps. Null texts count as
    empty, null ids and repeated rows are placed like any other row, other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.col(text_col)
    rows = staged(docs.select(F.col(id_col).alias("doc_id"),
                              (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
                              crc32(text).alias("text_crc32"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("place")),
                  "shard-keys")
    whole = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    ranges = MIN_RANGES + whole["n"] // RANGE_ROWS
    ranged = rows.withColumn("range", _range_of(splitters(rows, ranges, whole["bytes"]))("place"))

    # subdivide overfull ranges by a hash of the text, which leaves equal texts together; only
    # a text that is itself too much for a part gets parts of its own, filled by a hash of the id
    full = whole["bytes"] / ranges * 3
    needed = F.greatest(F.col("bytes") / full, F.col("n") / (4 * RANGE_ROWS))
    sums = [F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")]
    measured = staged(ranged.groupBy("range").agg(*sums), "shard-ranges")
    large = staged(ranged.join(measured.where(needed > 1).select("range"), "range").groupBy("range", "place").agg(*sums).where(needed > 1)
                   .withColumn("text", F.row_number().over(Window.partitionBy("range").orderBy("place"))), "large-texts")
    rest = (measured.unionByName(large.select("range", (-F.col("bytes")).alias("bytes"), (-F.col("n")).alias("n")))
            .groupBy("range").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
            .select("range", F.greatest(F.ceil(needed), F.lit(1)).cast("int").alias("parts")))
    ranged = (ranged.join(rest, "range")
              .join(F.broadcast(large.select("range", "place", "text", F.ceil(needed).cast("int").alias("own_parts"))), ["range", "place"], "left")
              .withColumn("part", F.when(F.col("text").isNull(), F.pmod(F.xxhash64(F.lit(2), "place"), "parts"))
                          .otherwise(F.pmod(F.xxhash64("doc_id"), "own_parts")).cast("int"))
              .withColumn("text", F.coalesce("text", F.lit(0))))

    place = ["range", "text", "part"]
    line = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    of_text = Window.partitionBy("range", "text")
    offsets = (ranged.groupBy(*place).agg(F.sum("size").alias("bytes"))
               .select(*place, "bytes", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("offset"))
               .select(*place, "offset", F.min("offset").over(of_text).alias("text_start"), F.sum("bytes").over(of_text).alias("text_bytes")))
    order = Window.partitionBy(*place).orderBy("place", "doc_id", "text_crc32")
    group = Window.partitionBy(*place, "place")
    share = F.lit(max(whole["bytes"], 1) / shards)
    until = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (ranged.join(offsets, place)
            .withColumn("start", F.col("offset") + until - F.col("size"))
            .withColumn("group_start", F.when(F.col("text") > 0, F.col("text_start")).otherwise(F.min("start").over(group)))
            .withColumn("group_bytes", F.when(F.col("text") > 0, F.col("text_bytes")).otherwise(F.sum("size").over(group))))
    middle = F.when(F.col("group_bytes") <= share * WHOLE_GROUP, F.col("group_start") + F.col("group_bytes") / 2) \
        .otherwise(F.col("start") + F.col("size") / 2)
    cut = staged(laid.select(*place, "doc_id", "size", "text_crc32", "place",
                             F.least(F.floor(middle / share), F.lit(shards - 1)).cast("int").alias("shard")), "shards")
    before = Window.partitionBy("shard").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (cut.groupBy("shard", *place).agg(F.count(F.lit(1)).alias("n"))
              .select("shard", *place, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy("shard", *place).orderBy("place", "doc_id", "text_crc32"))
    return (cut.withColumn("number", number).join(firsts, ["shard", *place])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each of ``documents``, balanced by bytes."""
    return (sharded(corpus_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
