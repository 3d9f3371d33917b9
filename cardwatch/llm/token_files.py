"""Token-id files of packed blocks, and the job that writes a corpus to them.

A file holds the ids of consecutive documents. Ids are cut into blocks of
1,024. Each block stores its minimum and packs the differences to it at a
width that fits all but a few percent of them; the high bits of the rest are
kept in an exception list (patched frame of reference). An index gives the
start of every block, so any range of ids can be read without the others.

Layout, little-endian: magic ``TIDS``, then unsigned 32-bit numbers of
documents, ids and blocks, the documents' lengths (32-bit), the block index
(64-bit offsets into the blocks' part, one more than blocks), and the blocks:
minimum (32-bit), width (8-bit), exceptions (16-bit), packed differences,
exception positions (16-bit) and exception high parts (32-bit).
"""

from __future__ import annotations

import os
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.chunks import ChunkCache, in_parts
from cardwatch.llm.tables import corpus_table, staged
from cardwatch.session import work_root

MAGIC = b"TIDS"
BLOCK = 1024
FITS = 0.92
END_ID = 2
FILE_IDS = 4_000_000
MAX_READERS = 20_000
_HEAD = struct.Struct("<IBH")


def _packed(rows: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each row's numbers, as bytes. Every 64 numbers fill ``width`` 64-bit words."""
    if not width:
        return np.zeros((len(rows), 0), dtype=np.uint8)
    columns = np.ascontiguousarray(rows.reshape(-1, 64).T).astype(np.uint64) & np.uint64((1 << width) - 1)
    words = np.zeros((width, columns.shape[1]), dtype=np.uint64)
    for i, column in enumerate(columns):
        word, shift = divmod(i * width, 64)
        words[word] |= column << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).astype("<u8").view(np.uint8).reshape(len(rows), -1)


def _unpacked(data: np.ndarray, width: int, count: int) -> np.ndarray:
    """The inverse of :func:`_packed`: ``data`` has a row of bytes for each block."""
    if not width:
        return np.zeros((len(data), count), dtype=np.uint32)
    words = np.ascontiguousarray(np.ascontiguousarray(data).view("<u8").reshape(-1, width).T)
    columns = np.empty((64, words.shape[1]), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        column = words[word] >> np.uint64(shift)
        if shift + width > 64:
            column |= words[word + 1] << np.uint64(64 - shift)
        columns[i] = column & mask
    return np.ascontiguousarray(columns.T).reshape(len(data), count)


def encode_ids(lengths: np.ndarray, ids: np.ndarray, block: int = BLOCK) -> bytes:
    """The bytes of a file with documents of the given lengths."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // block)
    rows = np.concatenate([ids, np.repeat(ids[-1:], blocks * block - len(ids))]).reshape(blocks, block)
    low = rows.min(axis=1, initial=2**32 - 1) if blocks else np.zeros(0, dtype=np.uint32)
    rest = rows - low[:, None].astype(np.uint32)
    edge = np.partition(rest, int(FITS * (block - 1)), axis=1)[:, int(FITS * (block - 1))] if blocks else low
    widths = np.ceil(np.log2(edge.astype(np.float64) + 1)).astype(int)
    out: list[bytes] = [b""] * blocks
    for width in np.unique(widths):
        of = np.flatnonzero(widths == width)
        packed = _packed(rest[of], int(width))
        high = rest[of].astype(np.uint64) >> np.uint64(width)
        for i, at in enumerate(of):
            odd = np.flatnonzero(high[i])
            out[at] = b"".join([_HEAD.pack(int(low[at]), int(width), len(odd)), packed[i].tobytes(),
                                odd.astype("<u2").tobytes(), high[i][odd].astype("<u4").tobytes()])
    starts = np.concatenate([[0], np.cumsum([len(b) for b in out], dtype=np.int64)]).astype("<u8")
    head = MAGIC + struct.pack("<III", len(lengths), len(ids), blocks)
    return b"".join([head, np.asarray(lengths).astype("<u4").tobytes(), starts.tobytes(), *out])


def decode_ids(data: bytes, first: int | None = None, last: int | None = None, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """(document lengths, ids) of a file; with ``first`` and ``last``, only the ids from one to before the other."""
    if data[:4] != MAGIC:
        raise ValueError("not a token-id file")
    docs, total, blocks = struct.unpack_from("<III", data, 4)
    at = 16 + 4 * docs
    lengths = np.frombuffer(data, "<u4", docs, 16)
    starts = np.frombuffer(data, "<u8", blocks + 1, at).astype(np.int64) + at + 8 * (blocks + 1)
    first, last = first or 0, total if last is None else min(last, total)
    if last <= first:
        return lengths, np.zeros(0, dtype=np.uint32)
    wanted = range(first // block, -(-last // block))
    raw = np.frombuffer(data, np.uint8)
    heads = [_HEAD.unpack_from(data, starts[b]) for b in wanted]
    widths = np.array([h[1] for h in heads])
    rows = np.empty((len(heads), block), dtype=np.uint32)
    for width in np.unique(widths):
        of = np.flatnonzero(widths == width)
        size = block * int(width) // 8
        begin = starts[wanted.start + of] + _HEAD.size
        rows[of] = _unpacked(raw[begin[:, None] + np.arange(size)], int(width), block)
        for i, b in zip(of, begin + size):
            n = heads[i][2]
            if n:
                where = np.frombuffer(data, "<u2", n, b)
                rows[i, where] |= np.frombuffer(data, "<u4", n, b + 2 * n) << np.uint32(width)
    rows += np.array([h[0] for h in heads], dtype=np.uint32)[:, None]
    return lengths, rows.ravel()[first - wanted.start * block:last - wanted.start * block]


class ByteLevelEncoder:
    """A tokenizers model that splits words at spaces, encoding each chunk once.

    A byte-level model treats a space as part of the word that follows, so a
    text with single spaces is the sequence of its chunks. Texts with runs of
    white space around a space, or with special tokens, are encoded as they are.
    """

    def __init__(self, model: str):
        self.model = Tokenizer.from_str(model)
        self.model.no_truncation()
        self.model.no_padding()
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        opens = np.zeros(self.model.get_vocab_size() + 1, dtype=bool)
        opens[[i for t, i in self.model.get_vocab().items() if t.startswith("Ġ")]] = True
        self.opens = opens
        self.later = ChunkCache(self._encode_chunks, limit=600_000)

    def _ids(self, text: str) -> np.ndarray:
        # the fast variant leaves out offsets, which nothing here needs
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _direct(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes | None]:
        """Ids of each chunk with a space before it, all encoded as one text and
        cut before the spaces; None for chunks that are empty or start with white space."""
        plain = [c for c in chunks if c and not c[0].isspace()]
        ids = self._ids(" " + " ".join(plain))
        cuts = np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4
        data = ids.tobytes()
        found = dict(zip(plain, [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], strict=True)) if plain else {}
        return [found.get(c) for c in chunks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [None if any(s in t for s in self.special) else t.split(" ") for t in texts]
        self.later.learn([s[1:] for s in split if s])
        at = self.later.values.__getitem__
        out = []
        for text, chunks in zip(texts, split):
            ids = None if chunks is None else list(map(at, chunks[1:]))
            # a chunk without ids of its own follows a space that does not simply start a word
            out.append(self._direct(text) if ids is None or None in ids else self._direct(chunks[0]) + b"".join(ids))
        return out


@lru_cache(maxsize=2)
def _encoder(model: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(model)


def _writer(folder: str, model: str, end_id: int, file_ids: int):
    """Write the documents of a partition, in their order, to files below ``folder``."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        end = np.array([end_id], dtype="<u4").tobytes()
        encoder = _encoder(model)
        held: list[tuple[int, bytes]] = []
        size = 0

        def flush() -> pd.DataFrame:
            # a repeated or speculative attempt writes files of its own; only those listed in a finished attempt's rows count
            name = f"{uuid.uuid4().hex}.ids"
            lengths = np.array([len(b) // 4 for _, b in held])
            with store.open_output_stream(posixpath.join(root, name)) as out:
                out.write(encode_ids(lengths, np.frombuffer(b"".join(b for _, b in held), dtype="<u4")))
            return pd.DataFrame({"file": [name], "part": [part], "piece": [piece], "ids": [int(lengths.sum())],
                                 "doc_ids": [[i for i, _ in held]]})

        part = piece = 0
        for frame in frames:
            if not len(frame):
                continue
            part = int(frame["part"].iloc[0])
            texts = [t or "" for t in frame["text"]]
            done = 0
            for run in in_parts(texts):
                for i, data in zip(frame["doc_id"].iloc[done:done + len(run)], encoder.encode(run)):
                    held.append((None if pd.isna(i) else int(i), data + end))
                    size += len(data) // 4 + 1
                    if size >= file_ids:
                        yield flush()
                        held, size, piece = [], 0, piece + 1
                done += len(run)
        if held:
            yield flush()

    return write


def write_token_files(docs: DataFrame, model: str, folder: str, end_id: int = END_ID, file_ids: int = FILE_IDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` in ascending id order into files below ``folder``.

    ``model`` is the text of a byte-level tokenizers file. Every document is
    followed by ``end_id``; null texts are empty. Returns the catalogue: per
    file its name, ids, document ids, and ``start``, the number of ids in all
    files before it. Null ids come first and rows that repeat an id follow
    each other. A file holds about ``file_ids`` ids.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    files = staged(ordered.mapInPandas(_writer(folder, model, end_id, file_ids),
                                       "file string, part int, piece int, ids long, doc_ids array<long>"), "token-files")
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "file")


def read_token_files(catalogue: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files."""
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, doc_ids, start in zip(frame["file"], frame["doc_ids"], frame["start"]):
                with store.open_input_stream(posixpath.join(root, name)) as f:
                    lengths, ids = decode_ids(f.read())
                ends = np.cumsum(lengths, dtype=np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": start + ends - lengths,
                                    "n_tokens": lengths.astype(np.int64), "ids_crc32": crcs})

    files = catalogue.select("file", "doc_ids", "start")
    return (files.repartition(max(1, min(files.count() // 4, MAX_READERS)), "file")
            .mapInPandas(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token-id files and return what the files hold of each.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        model = f.read()
    folder = work_root(spark, "token-ids")
    return read_token_files(write_token_files(corpus_table(spark, data_dir, "documents"), model, folder), folder)
