"""Mixing document sources to target weights by weighted random sampling.

Every source gets a target number of words. A source smaller than its target
is taken in complete passes first; the rest of the target is filled with
documents in the order of exponential random keys, each divided by the
document's quality weight, so better documents tend to come first
(Efraimidis and Spirakis' sampling without replacement).

Only running totals decide, and they are formed in two steps: words are
summed for each source and slice of key values, and only the documents of
the one slice in which a source's budget ends are ordered among themselves.
No task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus_table, free_name, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_PASSES = 2
# slices of key values for each factor of e
SLICES = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters and spaces among the characters, at least 0.05."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L} ]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words. No target exceeds ``max_passes`` times
    its source; the excess is shared again by weight. That fixed point is
    found directly: in the order of capacity per weight, a source is full if
    an equal division of what is left over the remaining weights exceeds its
    capacity. The windows run over the list of sources, not over documents.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(max_passes))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", cap))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    # levels rise up to the first source that is not full and fall after it
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return (levelled.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * common))
            .select("source", "source_size", "target"))


def mixed(docs: DataFrame, quality: Column | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
          max_passes: int = MAX_PASSES, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``copies`` is how often the mix holds the document and ``taken`` its
    words times that. A document is part of the last, partial pass if at
    least half of it lies within the budget, so a source misses its target
    by at most half a document. Keys come from a hash of the id and
    ``seed``, so reruns agree; ties are broken by id and size. Documents
    without words have size 0 and are copied with their key's neighbours.
    Null ids, texts and sources are allowed (a null source is a source of its
    own), other columns are ignored, and an empty table gives an empty result.
    """
    text = F.col(text_col)
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11).cast("double") + 0.5) / float(1 << 53)
    weight = F.greatest(quality if quality is not None else letter_share(text), F.lit(1e-6))
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(text).alias("size"), (-F.log(unit) / weight).alias("key")), "mix-keys")
    # on a log scale a slice holds at most about a ten-thousandth of a source, whatever its weights
    sliced = rows.withColumn("slice", F.floor(F.log("key") * SLICES).cast("int"))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    budgets = (targets.withColumn("passes", passes)
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    running = Window.partitionBy("source").orderBy("slice")
    ends = (sums.withColumn("until", F.sum("words").over(running))
            .join(budgets, F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("until") > F.col("rest")).groupBy("of")
            .agg(F.min(F.struct("slice", (F.col("until") - F.col("words")).alias("before"))).alias("end")))
    plan = (budgets.join(ends.withColumnRenamed("of", "ended"), F.col("of").eqNullSafe(F.col("ended")), "left")
            .select("of", "source_size", "target", "passes", "rest", F.col("end.slice").alias("end"), "end.before"))
    placed = sliced.join(plan, F.col("source").eqNullSafe(F.col("of")))
    within = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    last = placed.where(F.col("slice") == F.col("end")).withColumn("more", (middle <= F.col("rest")).cast("int"))
    rest = placed.where(F.col("end").isNull() | (F.col("slice") != F.col("end"))).withColumn(
        "more", (F.col("end").isNull() & (F.col("rest") > 0) | (F.col("slice") < F.col("end"))).cast("int"))
    # texts without words lie within a budget of nothing, too
    copies = F.col("passes") + F.when(F.col("rest") > 0, F.coalesce("more", F.lit(0))).otherwise(0)
    return (rest.unionByName(last).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixture(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    key, copies = free_name("_id", docs), free_name("_copies", docs)
    plan = (mixed(docs, id_col=id_col, **options).groupBy(F.col("doc_id").alias(key))
            .agg(F.max("copies").alias(copies)).where(F.col(copies) > 0))
    return (docs.join(plan, F.col(id_col).eqNullSafe(F.col(key)))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(key, copies))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part every one of ``documents`` has in the mix of sources."""
    return mixed(corpus_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
