"""Packed sequences against the tokenizers library and the shares of the sources."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.packing import packed, packed_documents
from cardwatch.llm.word_trie import word_model


def _sequences(pieces):
    """sequence_id -> its pieces by offset, checked to be without gaps."""
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append(p)
    assert sorted(held) == list(range(len(held)))
    for of in held.values():
        of.sort(key=lambda p: p.offset)
        assert [p.offset for p in of] == [0, *accumulate(p.length for p in of[:-1])]
    return held


def test_every_token_lies_in_one_piece(odd_docs, no_docs, tokenizers_dir):
    library = Tokenizer.from_str(word_model())
    pieces = packed(odd_docs, word_model(), length=256).collect()
    held = _sequences(pieces)
    sizes = [sum(p.length for p in of) for of in held.values()]
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes) and sum(n != 256 for n in sizes) <= 8
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        found[p.doc_id].extend(np.frombuffer(p.ids, dtype="<u4").tolist())
    rows = defaultdict(list)
    for r in odd_docs.collect():
        rows[r.doc_id].append([*library.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert rows.keys() == found.keys()
    # repeated rows lie in several pieces with the same starts
    assert all(sorted(found[i]) == sorted(sum(of, [])) for i, of in rows.items())
    assert all(found[i] == of[0] for i, of in rows.items() if len(of) == 1)
    assert packed(no_docs, word_model()).count() == 0


def _largest_lead(pieces, share, length):
    """How far any source is ever from its share of the tokens so far."""
    served, lead, done = defaultdict(int), 0, 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        served[p.source] += p.length
        done += p.length
        lead = max(lead, max(abs(served[s] - done * share[s]) for s in share))
    return lead


def test_sources_keep_their_shares(corpus):
    docs = corpus.select("doc_id", "text", F.concat(F.lit("s"), (F.crc32(F.col("doc_id").cast("string")) % 7 % 3).cast("string")).alias("source"))
    pieces = packed(docs, word_model(), length=512).collect()
    total = sum(p.length for p in pieces)
    share = {s: sum(p.length for p in pieces if p.source == s) / total for s in ("s0", "s1", "s2")}
    assert total > 100 * 512 and _largest_lead(pieces, share, 512) <= 2 * 512
    # s0 has most of the text; with these weights s1 and s2 are used up early
    pieces = sorted(packed(docs, word_model(), length=512, weights={"s0": 1, "s1": 2, "s2": 2}).collect(),
                    key=lambda p: (p.sequence_id, p.offset))
    last = min(max(i for i, p in enumerate(pieces) if p.source == s) for s in ("s1", "s2"))
    assert _largest_lead(pieces[:last], {"s0": 0.2, "s1": 0.4, "s2": 0.4}, 512) <= 3 * 512


def test_checksums_of_pieces(spark, odd_docs, scratch):
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_str(word_model())
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
           for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()}
    got = packed_documents(spark, scratch).collect()
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
