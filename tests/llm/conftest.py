"""Small made-up tables with odd rows, shared by the tests of the corpus tools."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ab cd efg hij klm nop qrs tuv wxy zab the and of".split()) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: nulls, empty and blank texts, copies in another
    case, repeated rows, one long text, and extra columns with clashing names."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 4}") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0].upper() if i % 2 else texts[0], "en", None) for i in range(15)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", "de", "s1"), (203, "É é É", "fr", "s0"),
             (204, "é É é", "fr", "s0"), (205, sentence(rng, 30_000), "en", "s2"), (206, "12 34 !!", "en", "s3"),
             (None, "no id", "en", "s1"), (5, texts[5], "en", "s1"), (5, texts[5], "en", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clash = {c: F.lit(7) for c in ("size", "score", "key", "digest", "row", "new", "shard", "kept", "of", "id", "copies", "part")}
    return df.withColumns(clash).repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
