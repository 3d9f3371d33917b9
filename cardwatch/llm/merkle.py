"""A content-addressed manifest of a dataset, and proofs that documents belong to it.

Every document has a digest. Within a source, runs of 16 consecutive digests
are hashed into one, and those again, until one is left: the source's subtree.
The subtrees are hashed in the same way into the root, a single digest that
vouches for every document, its order and its source.

The manifest is a graph of records (digest, children). To prove that a
document belongs to it, a request descends from the root: written in base 16,
the document's rank names the child to follow at each step, and the children
not followed are collected. Reversed, these are the siblings with which the
document's digest is hashed up to the root again. Requests that share the
first steps take them together, so no record is read for every document below it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus_table, staged

# children of a node; a power of two, so that digits of ranks are runs of bits
BITS = 4
FAN_OUT = 1 << BITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of values, each written with its length, so that no two rows are written alike; null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())


@dataclass(frozen=True)
class Manifest:
    """``root`` is the digest of everything, None for an empty dataset.

    ``leaves`` has the given rows with the number of their source (``tree``)
    and their ``rank`` in it. ``nodes`` has the records (digest, children) and
    the ``level`` of each. ``trees`` has for every source its tree, height,
    digest and ``path``, the siblings between it and the root.
    """

    root: str | None
    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``tree``, ``rank`` and the tree's ``height`` to ``leaves``, by source, doc_id and leaf; nulls first.

    Rows are sorted in ranges and numbered where they lie. Only the counts of
    each range and source are added up, so a large source is spread over many tasks.
    """
    order = ["source", "doc_id", "leaf"]
    laid = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    runs = (laid.groupBy(F.col("part").alias("in_part"), F.col("source").alias("of"))
            .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")))
    number = F.row_number().over(Window.orderBy(F.col("of").asc_nulls_first())) - 1
    trees = runs.groupBy("of").agg(F.sum("n").alias("leaves")).select(
        F.col("of").alias("named"), number.cast("long").alias("tree"), _height(F.col("leaves")).alias("height"))
    before = Window.partitionBy("tree").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.join(trees, F.col("of").eqNullSafe(F.col("named")))
            .withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")))
    return (laid.join(runs, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
            .withColumn("rank", F.col("at") + F.col("shift"))
            .drop("part", "at", "in_part", "of", "named", "first", "n", "shift"))


def _height(leaves: Column) -> Column:
    """Levels above ``leaves`` nodes until a single one is left."""
    return F.when(leaves <= 1, 0).otherwise(F.ceil(F.length(F.bin(leaves - 1)) / BITS)).cast("int")


def grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash (tree, height, rank, digest) upwards: (records with their level, top node of each tree).

    Each level is written before the next, which is a sixteenth as large.
    """
    levels = nodes.agg(F.max("height")).first()[0] or 0
    rows, records = [nodes], []
    for level in range(1, levels + 1):
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        made = (rows[-1].where(F.col("height") >= level)
                .groupBy("tree", "height", F.shiftright("rank", BITS).alias("rank")).agg(children.alias("children"))
                .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        rows.append(staged(made, "manifest-nodes"))
        # equal nodes are one record
        records.append(rows[-1].select("digest", "children", F.lit(level).alias("level")).dropDuplicates(["digest"]))
    tops = [r.where(F.col("height") == level).select("tree", "height", "digest") for level, r in enumerate(rows)]
    none = nodes.select("digest", F.array("digest").alias("children"), F.lit(0).alias("level")).where(F.lit(False))
    return reduce(DataFrame.unionByName, records, none), reduce(DataFrame.unionByName, tops)


def descended(trees: DataFrame, nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow requests (tree, rank, request) from the top of their tree: (request, tree, top, path).

    ``trees`` has tree, height, digest and the ``path`` that led there.
    ``path`` lists, from the top down, the siblings before and after the child
    followed in each step.
    """
    trees = trees.withColumn("top", F.col("digest"))
    levels = trees.agg(F.max("height")).first()[0] or 0
    # a lone leaf is the top of its tree
    found = trees.where(F.col("height") == 0).join(requests, "tree").select("request", "tree", "top", "path")
    here = trees.where(F.lit(False)).withColumn("rank", F.lit(0).cast("long"))
    for level in range(levels, 0, -1):
        here = here.unionByName(trees.where(F.col("height") == level).withColumn("rank", F.lit(0).cast("long")))
        step = F.shiftright("rank", BITS * (level - 1)).alias("next")
        # requests join above their leaf, so that a path is copied for each of them only where it is used
        steps = requests.select("tree", step).distinct() if level > 1 else requests.select("tree", step, "request")
        digit = F.col("next").bitwiseAND(FAN_OUT - 1).cast("int")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("after"))
        taken = (here.join(nodes.where(F.col("level") == level).drop("level"), "digest")
                 .join(steps.withColumn("rank", F.shiftright("next", BITS)), ["tree", "rank"])
                 .withColumn("path", F.concat("path", F.array(siblings))))
        if level == 1:
            return found.unionByName(taken.select("request", "tree", "top", "path"))
        here = taken.select("tree", "height", "top", F.col("next").alias("rank"), F.get("children", digit).alias("digest"), "path")
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings of ``path``, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (source, doc_id, leaf and any other columns but those added here).

    Leaves with the same source and id are ordered by digest. Null ids and a
    null source come first. An empty table has no root.
    """
    leaves = staged(ranked(leaves), "manifest-ranks")
    below, tops = grown(leaves.select("tree", "height", "rank", F.col("leaf").alias("digest")))
    tops = staged(tops, "manifest-trees")
    above, top = grown(tops.select(F.lit(0).alias("tree"), _height(F.lit(tops.count())).alias("height"), F.col("tree").alias("rank"), "digest"))
    root = top.first()
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    requests = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.struct("tree", "height", "digest").alias("request"))
    trees = staged(descended(top.withColumn("path", no_path), above, requests).select("request.*", "path"), "manifest-tops")
    return Manifest(root and root["digest"], leaves, below, trees)


def proofs(of: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``leaves`` with ``subroot`` (their source's digest) and ``path`` (siblings from the root down).

    ``requests`` may be any part of the manifest's ``leaves``; only nodes on
    the way to them are read. By default every leaf is requested.
    """
    wanted = (of.leaves if requests is None else requests)
    rows = wanted.select("tree", "rank", F.struct(*[c for c in wanted.columns if c not in ("tree", "rank", "height")]).alias("request"))
    return descended(of.trees, of.nodes, rows).select("request.*", F.col("top").alias("subroot"), "path")


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each of ``documents`` in their manifest, and whether an altered copy of the table matches it.

    In the copy, texts of a fifth of the documents are in lower case. Only
    where that changes a text does the root recomputed from it differ.
    """
    docs = corpus_table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    digests = docs.select("doc_id", "source", row_digest(*FIELDS).alias("leaf"),
                          F.when(altered, row_digest(*FIELDS[:-1], lower_ascii(F.col("text")))).alias("found"))
    known = manifest(staged(digests, "document-digests"))
    root = F.lit(known.root)
    return (proofs(known).withColumn("folded_root", folded(F.coalesce("found", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", root.alias("root"), siblings_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == root).alias("verified")))
