"""Aligning the tokens of two tokenizers, and counting which of their tokens go together.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, a group of tokens ends; all tokens within a group overlap directly or
through others. To find the groups, every token points to the token that
overlaps it and reaches farthest to the right. Replacing each pointer by the
pointer it leads to doubles the distance, so after a few rounds every token
points to the last token of its group, whose number labels it.

Neither tokenizer joins a word to the space after it, so texts are cut there
and each distinct chunk is aligned once, many together. Tokens that share a
group are linked. How many documents hold a link is a question to the whole
corpus: documents are gathered into blocks, each block lists its distinct
links once, and only these lists are counted and given their counts back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.chunks import ChunkCache, in_parts
from cardwatch.llm.tables import corpus_table, staged
from cardwatch.llm.word_trie import byte_symbols

# a space and all up to the next space that follows a visible character
_CHUNK = re.compile(r" \s*(?:\S+(?:[^\S ]\s*(?:\S+|\Z))*)?")
# these bound the memory of a task
CHUNKS = 300_000
PART_CHARACTERS = 1_000_000
BLOCK_CHARACTERS = 16_000_000
# groups with more links than this are counted by distinct tokens
MANY_LINKS = 1024


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, from the bytes at which the tokens of two tokenizers end.

    Tokens must not be empty, and the last ones must end together.
    """
    n = len(ends_a)
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    # the last token that starts before this one ends
    over_a = np.searchsorted(starts_b, ends_a) - 1
    over_b = np.searchsorted(starts_a, ends_b) - 1
    # of tokens that end together, that of the first tokenizer counts as the farther one
    farthest = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b])
    while True:
        farther = farthest[farthest]
        if (farther == farthest).all():
            break
        farthest = farther
    number = np.cumsum(farthest[:n] == np.arange(n)) - 1
    return number[farthest[:n]], number[farthest[n:]]


def links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of all links of tokens ``a`` and ``b``, with the pair of ids as one number."""
    count = int(group_a[-1]) + 1 if len(group_a) else 0
    in_a, in_b = np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)
    first_b = np.cumsum(in_b) - in_b
    many = in_a * in_b > MANY_LINKS
    few = np.flatnonzero(~many[group_a])
    width = in_b[group_a[few]]
    left = np.repeat(few, width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + first_b[group_a[left]]
    found = [(group_a[left], a[left] << 32 | b[right], np.ones(len(left), dtype=np.int64))]
    first_a = np.cumsum(in_a) - in_a
    for g in np.flatnonzero(many):
        ids_a, times_a = np.unique(a[first_a[g]:first_a[g] + in_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g]:first_b[g] + in_b[g]], return_counts=True)
        pairs = (ids_a[:, None] << 32 | ids_b).ravel()
        found.append((np.full(len(pairs), g), pairs, np.outer(times_a, times_b).ravel()))
    of, pairs, times = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(of, kind="stable")
    return of[order], pairs[order], times[order]


class Aligner:
    """Aligns a byte-level tokenizers model with a sentencepiece model that puts a space before each text."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {s: b for b, s in byte_symbols().items()}
        names = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes_a[i] = bytes(byte_of.get(c, 0) for c in name)
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in of]) for of in (self.bytes_a, self.bytes_b))
        # ids as they are written before another token of the group, and at the end of their side
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))], dtype=object)
        self.chunks = ChunkCache(self._align_chunks, limit=CHUNKS)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of ``text``, which starts with a space, or None if they do not stand for its bytes."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:])
        data = text.encode()
        if "▁" in text or b"".join([self.bytes_a[i] for i in a]) != data or b"".join([self.bytes_b[i] for i in b]) != data:
            return None
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)

    def _align_chunks(self, chunks: list[str]) -> list[tuple]:
        """(groups as text, links, tokens a, tokens b, groups) of each chunk; an empty tuple if its tokens are not its bytes."""
        ids = self.tokens("".join(chunks))
        if ids is None:
            half = len(chunks) // 2
            return self._align_chunks(chunks[:half]) + self._align_chunks(chunks[half:]) if half else [()]
        a, b = ids
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        of_a, of_b = groups(ends_a, ends_b)
        of_link, pairs, times = links(a, b, of_a, of_b)
        # all tokens in the order in which they are written: group by group, first those of a
        stride = len(self.written) // 3
        last_a, last_b = np.append(np.diff(of_a) > 0, True), np.append(np.diff(of_b) > 0, True)
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        written = self.written[np.concatenate([a + stride * last_a, b + 2 * stride * last_b])[order]].tolist()
        edges = np.cumsum([len(c.encode()) for c in chunks])
        cut_a, cut_b = (np.append(0, np.searchsorted(ends, edges, side="right")) for ends in (ends_a, ends_b))
        cut_groups = np.append(0, of_a[cut_a[1:] - 1] + 1)
        cut_links = (np.searchsorted(of_link, cut_groups) * 16).tolist()
        data = np.stack([pairs, times], axis=1).tobytes()
        cuts = (cut_a + cut_b).tolist()
        return [("".join(written[i:j]), data[k:m], n_a, n_b, n_groups) for i, j, k, m, n_a, n_b, n_groups in zip(
            cuts, cuts[1:], cut_links, cut_links[1:], np.diff(cut_a).tolist(), np.diff(cut_b).tolist(), np.diff(cut_groups).tolist())]

    def align(self, texts: list[str]) -> list[tuple]:
        """(tokens a, tokens b, groups, groups as text, pairs, times each is linked) of each text; all empty without tokens."""
        out = []
        for found in self.chunks.look_up([_CHUNK.findall(" " + t) if t else [] for t in texts]):
            if not found or () in found:
                out.append((0, 0, 0, "", np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)))
                continue
            written, data, n_a, n_b, n_groups = zip(*found)
            table = np.frombuffer(b"".join(data), dtype=np.int64).reshape(-1, 2)
            pairs, at = np.unique(table[:, 0], return_inverse=True)
            times = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(times, at, table[:, 1])
            out.append((sum(n_a), sum(n_b), sum(n_groups), "".join(written)[:-1], pairs, times))
        return out


_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, slots binary, times binary"
_BLOCK = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()),
                    ("slots", pa.binary()), ("times", pa.binary()), ("block", pa.int64()),
                    ("links", pa.list_(pa.struct([("slot", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])))])


def aligned_blocks(docs: DataFrame, byte_model: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """Documents (doc_id, text) with their alignment, in blocks, and rows with the distinct ``links`` of each block.

    ``slots`` has the places of a document's links in those of its block.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_model, piece_model)
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            done = 0
            for part in in_parts([t or "" for t in batch["text"].to_pylist()], PART_CHARACTERS):
                ids = batch["doc_id"].slice(done, len(part)).to_pylist()
                held += [(i, *row[:3], sha256(row[3].encode()).hexdigest() if digest and row[3] else row[3], *row[4:])
                         for i, row in zip(ids, aligner.align(part))]
                size += sum(map(len, part))
                done += len(part)
                if size > BLOCK_CHARACTERS:
                    yield from _block_rows(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield from _block_rows(block, held)
        # the cache refers back to the aligner; without it all is freed at once
        del aligner.chunks

    return docs.mapInArrow(align, _DOCUMENT + ", block long, links array<struct<slot: int, a: int, b: int, docs: long>>")


def _block_rows(block: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    pairs, slots = np.unique(np.concatenate([r[5] for r in rows]), return_inverse=True)
    ends = np.cumsum([len(r[5]) for r in rows])
    ids, n_a, n_b, n_groups, written, _, times = zip(*rows)
    for i in range(0, len(rows), 1000):
        j = min(i + 1000, len(rows))
        columns = [ids[i:j], n_a[i:j], n_b[i:j], n_groups[i:j], [int(t.sum()) for t in times[i:j]], written[i:j],
                   [slots[e - len(t):e].astype("<i4").tobytes() for e, t in zip(ends[i:j], times[i:j])],
                   [t.astype("<i8").tobytes() for t in times[i:j]], [block] * (j - i), [None] * (j - i)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCK)], schema=_BLOCK)
    docs = np.bincount(slots, minlength=len(pairs))
    for i in range(0, len(pairs), 50_000):
        some = slice(i, i + 50_000)
        fields = [np.arange(len(pairs), dtype=np.int32)[some], (pairs[some] >> 32).astype(np.int32), (pairs[some] & 0xFFFFFFFF).astype(np.int32), docs[some]]
        listed = pa.StructArray.from_arrays([pa.array(f, t.type) for f, t in zip(fields, _BLOCK.field("links").type.value_type)],
                                            fields=list(_BLOCK.field("links").type.value_type))
        empty = [pa.nulls(1, f.type) for f in list(_BLOCK)[:8]]
        yield pa.RecordBatch.from_arrays([*empty, pa.array([block], pa.int64()),
                                          pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed).cast(_BLOCK.field("links").type)],
                                         schema=_BLOCK)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, count, best): in how many documents tokens are linked, and whether that is the most for ``a``."""
    links = blocks.select(F.inline("links")).groupBy("a", "b").agg(F.sum("docs").alias("count"))
    return links.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def aligned(docs: DataFrame, byte_model: str, piece_model: bytes, digest: bool = False, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs``.

    ``groups`` lists the ids of both tokenizers, ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` is the SHA-256 of that. ``n_best`` is the number of links whose
    pair of ids is the one that most documents hold for its first id, ties
    included, and ``count_sum`` adds up the documents of each link's pair.

    Null and empty texts, and those that a tokenizer does not keep byte by
    byte, have no tokens. Repeated rows count as documents of their own, null
    ids are kept, other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = staged(aligned_blocks(rows, byte_model, piece_model, digest), "aligned-blocks")
    counts = link_counts(blocks).withColumnsRenamed({"a": "of_a", "b": "of_b"})
    listed = blocks.where(F.col("links").isNotNull()).select("block", F.inline("links"))
    counted = (listed.join(counts, (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b")))
               .select(F.col("block").alias("of_block"), "slot", "count", "best"))

    def score(texts: pa.Table, links: pa.Table) -> pa.Table:
        slots = links["slot"].to_numpy()
        count, best = np.zeros(len(slots), dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
        count[slots], best[slots] = links["count"].to_numpy(), links["best"].to_numpy()
        sums = [(int(best[s] @ t), int(count[s] @ t)) for s, t in (
            (np.frombuffer(s, dtype="<i4"), np.frombuffer(t, dtype="<i8"))
            for s, t in zip(texts["slots"].to_pylist(), texts["times"].to_pylist()))]
        return (texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
                .append_column("n_best", pa.array([b for b, _ in sums], pa.int64()))
                .append_column("count_sum", pa.array([c for _, c in sums], pa.int64()))
                .append_column("groups", texts["groups"]))

    texts = blocks.where(F.col("links").isNull()).drop("links")
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(spark: SparkSession, data_dir: str, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each of ``documents``, with a digest of the groups.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    with open(byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_model = f.read()
    with open(piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    docs = corpus_table(spark, data_dir, "documents")
    return aligned(docs, byte_model, piece_model, digest=True).withColumnRenamed("groups", "groups_sha256")
