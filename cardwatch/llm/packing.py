"""Packing documents into training sequences that all have the same mix of sources.

Every source is a queue of documents. Deficit round-robin serves the queues
window by window: with each window a source earns its share of the window's
tokens, and it is served as long as it has earned more than it has spent.
What it has left, or has overdrawn with its last piece, counts in the next
window. So at any point of the result no source is further than one
piece from its share, and long documents are served in pieces, between which
other sources get their turn.

A piece is served in the window in which its source has earned the tokens
before it. This needs no more than running totals, which Spark forms over
all partitions, so no task walks a queue and what is owed carries over
wherever the data was cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.chunks import in_parts
from cardwatch.llm.tables import corpus_table, staged
from cardwatch.llm.totals import with_total_before
from cardwatch.llm.word_trie import PART_CHARACTERS, WordEncoder, word_model

LENGTH = 2048
END_ID = 1


class LibraryWordEncoder(WordEncoder):
    """A :class:`WordEncoder` whose words are encoded by the tokenizers library."""

    def learn_words(self, spec: dict) -> None:
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        self.library = Tokenizer.from_str(json.dumps(spec | {
            "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "added_tokens": []}))
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True

    def encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        data, cuts = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        return [data[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]


@lru_cache(maxsize=1)
def _encoder(model: str) -> LibraryWordEncoder:
    """The encoder of a worker, which keeps common words from task to task."""
    return LibraryWordEncoder(model, chunks=800_000)


def id_type(model: str, end_id: int) -> str:
    """The smallest of two number types that all ids fit."""
    spec = json.loads(model)
    return "<u2" if max(end_id, *spec["model"]["vocab"].values(), *[t["id"] for t in spec["added_tokens"]]) < 1 << 16 else "<u4"


def encoded_pieces(docs: DataFrame, model: str, end_id: int, length: int, kind: str) -> DataFrame:
    """(row, doc_id, source, doc_tokens, start, length, ids): documents and their end mark in pieces of ``length`` tokens.

    ``ids`` has numbers of the type ``kind``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            done = 0
            for part in in_parts([t or "" for t in batch["text"].to_pylist()], PART_CHARACTERS):
                found = [np.frombuffer(ids + end, dtype="<u4").astype(kind) for ids in encoder.encode(part)]
                sizes = np.array([len(ids) for ids in found], dtype=np.int64)
                pieces = [(done + i, at, ids[at:at + length].tobytes()) for i, ids in enumerate(found) for at in range(0, len(ids), length)]
                of, starts, data = zip(*pieces) if pieces else ((), (), ())
                kept = batch.select(["row", "doc_id", "source"]).take(pa.array(of, pa.int64()))
                widths = np.array([len(d) for d in data], dtype=np.int64) // np.dtype(kind).itemsize
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(sizes[np.array(of, dtype=np.int64) - done]), pa.array(starts, pa.int64()), pa.array(widths),
                     pa.array(data, pa.binary())], names=["row", "doc_id", "source", "doc_tokens", "start", "length", "ids"])
                done += len(part)

    return docs.mapInArrow(encode, "row long, doc_id long, source string, doc_tokens long, start long, length long, ids binary")


def _cut(pieces: DataFrame, total: int, length: int) -> DataFrame:
    """Cut pieces where sequences end, given the place ``before`` at which each starts.

    What is left after the last full sequence is cut into powers of two, so nothing is padded.
    """
    full = total // length
    tail = [full * length]
    for bit in reversed(range(length.bit_length())):
        if (total - full * length) >> bit & 1:
            tail.append(tail[-1] + (1 << bit))
    begin, end = F.col("before"), F.col("before") + F.col("length")
    ends = F.array(*[F.lit(t).cast("long") for t in tail])
    next_full = F.least((F.floor(begin / length) + 1) * length, F.lit(tail[0]))
    cuts = F.array_sort(F.array_distinct(F.filter(F.concat(F.array(next_full.cast("long")), ends), lambda c: (c > begin) & (c < end))))
    bounds = F.concat(F.array(begin), cuts, F.array(end))
    cut = pieces.withColumn("bounds", bounds).withColumn("i", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)))
    at, until = F.element_at("bounds", F.col("i")), F.element_at("bounds", F.col("i") + 1)
    opened = F.filter(ends, lambda e: e <= F.col("at"))
    in_tail = F.col("at") >= tail[0]
    return (cut.withColumn("at", at)
            .withColumn("skip", F.col("at") - F.col("before"))
            .withColumn("length", until - F.col("at"))
            .withColumn("sequence_id", F.when(in_tail, full + F.size(opened) - 1).otherwise(F.floor(F.col("at") / length)).cast("long"))
            .withColumn("offset", F.when(in_tail, F.col("at") - F.array_max(opened)).otherwise(F.col("at") % length)))


def packed(docs: DataFrame, model: str, length: int = LENGTH, end_id: int = END_ID, weights: Mapping[str | None, float] | None = None,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack ``docs`` into sequences of ``length`` tokens, a power of two: one row per piece of a document.

    Returns doc_id, source, doc_tokens, start (in the document), length, ids
    (little-endian 32-bit numbers), sequence_id and offset (in the sequence).
    ``model`` is the text of a word-level tokenizers file and every document
    ends with ``end_id``. By default each source has the same share in all
    sequences as in the whole; ``weights`` sets other shares (sources that it
    does not name weigh 1), which hold until a source is used up and then
    among the others.

    Null texts are empty, a null source is a source of its own, null ids come
    first and repeated rows are packed as often as they occur. Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    kind = id_type(model, end_id)
    pieces = staged(encoded_pieces(rows, model, end_id, length, kind), "packing-pieces")
    queued = with_total_before(pieces.drop("ids"), "source", ["doc_id", "row", "start"], "length", "packing-queues")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    if weights is None:
        earned = F.col("total") * (length / max(total, 1))
    else:
        named = [F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(float(w))) for s, w in weights.items()]
        earned = F.coalesce(*named, F.lit(1.0)) * (length / sum(weights.values()))
    turns = queued.withColumn("window", F.floor(F.col("before") / earned)).withColumnRenamed("before", "served").drop("total")
    laid = with_total_before(turns.withColumn("all", F.lit(0)), "all", ["window", "source", "served"], "length", "packing-order")
    placed = _cut(laid, total, length).select("row", F.col("start").alias("piece"), "skip", "length", "sequence_id", "offset")
    return (pieces.drop("length").join(placed, (pieces["row"] == placed["row"]) & (pieces["start"] == placed["piece"]))
            .select("doc_id", "source", "doc_tokens", (F.col("start") + F.col("skip")).alias("start"), "length", "sequence_id", "offset", "skip", "ids")
            .mapInArrow(_wide(kind), "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"))


def _wide(kind: str):
    """Take each row's tokens out of its piece, as 32-bit numbers."""
    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            skips, lengths = batch["skip"].to_pylist(), batch["length"].to_pylist()
            ids = [np.frombuffer(data, dtype=kind)[a:a + n].astype("<u4").tobytes()
                   for data, a, n in zip(batch["ids"].to_pylist(), skips, lengths)]
            yield batch.drop_columns(["skip", "ids"]).append_column("ids", pa.array(ids, pa.binary()))

    return widen


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences, with a checksum of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    return packed(corpus_table(spark, data_dir, "documents"), word_model(tokenizer)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
