"""Turn raw documents into training tokens, stage by stage.

Each stage is a function of (spark, docs, data_dir) over all documents that
the one before it kept. Stages are written as Parquet and read again, so
each starts from a fixed table:

1. toxicity: leave out documents that the toxicity model rejects;
2. exact duplicates: keep one row of each text;
3. near duplicates: keep one document of each group of similar texts;
4. mixture: take every source to its target share, repeating small ones;
5. tokens: encode the texts, and decode them again to show what the ids hold.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import exact_dedup, mixing, simhash, toxicity, word_trie
from cardwatch.llm.tables import corpus_table, share_package
from cardwatch.session import work_root

SHINGLE_WORDS = 3
MAX_BITS = 2
# executors still hold memory of the stages before when texts are encoded
REMEMBERED_CHUNKS = 60_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    labels = corpus_table(spark, data_dir, "labels").where(toxicity.training_rows())
    return toxicity.without_toxic(docs, toxicity.learned(docs.where(toxicity.training_rows()), labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    share_package(spark)
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    share_package(spark)
    return simhash.one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document in the mix, their number, and the text decoded from them."""
    share_package(spark)
    return word_trie.encoded(docs, word_trie.word_model(), chunks=REMEMBERED_CHUNKS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = work_root(spark, "corpus-pipeline")
    docs = corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
