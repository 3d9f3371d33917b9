"""Aligned tokens against a plain walk over the bytes of each text."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardwatch.llm.alignment import aligned, groups, links

# made-up texts with white space, scripts and signs in awkward places
ODD = ["", " ", "  ", "a", "a  b", " lead", "trail ", "trail\n", "a\n b", "a \n b\n\n c \t", "x\x1c y", "▁ and more", "日本語 テスト", "👩‍👩‍👧 x 👧",
       "Ünï é́ \x85 c\xa0d", "<|endoftext|> and <s> </s> <unk> <0x41>", "a" * 70 + "=" * 333 + " " * 99 + ".", "ab " * 50, None,
       "    " * 40 + "x", "\x00 zero", "1234 56,789.0"]


@pytest.fixture(scope="module")
def models(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _plain(rows, models):
    """The result for (doc_id, text) rows, by one pass over the bytes of each whole text."""
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    found, count = [], Counter()
    for i, text in rows:
        cut = []
        if text:
            whole = " " + text
            # offsets in characters do not tell the bytes of a token, so these come from the decoded bytes
            names = [a.id_to_token(t) for t in a.encode(whole, add_special_tokens=False).ids]
            ids = a.encode(whole, add_special_tokens=False).ids, b.encode(text)
            plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
            rest = [x for x in range(256) if x not in plain]
            raw_a = [bytes(ord(c) if ord(c) in plain else rest[ord(c) - 256] for c in n) for n in names]
            raw_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]]
            if b"".join(raw_a) == whole.encode() == b"".join(raw_b):
                ends = [{}, {}]
                for side, raw in enumerate((raw_a, raw_b)):
                    at = 0
                    for k, t in enumerate(raw):
                        at += len(t)
                        ends[side][at] = k + 1
                last = (0, 0)
                for at in sorted(ends[0].keys() & ends[1].keys()):
                    here = ends[0][at], ends[1][at]
                    cut.append((ids[0][last[0]:here[0]], ids[1][last[1]:here[1]]))
                    last = here
        pairs = [(x, y) for xs, ys in cut for x in xs for y in ys]
        count.update(set(pairs))
        found.append((i, cut, pairs))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return sorted((i, sum(len(x) for x, _ in cut), sum(len(y) for _, y in cut), len(cut), len(pairs),
                   sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs),
                   ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in cut)) for i, cut, pairs in found)


def test_equals_a_plain_walk(spark, corpus, models):
    rng = random.Random(4)
    noise = ["".join(rng.choice("aab thein.,'\n\t 1é語<|>") for _ in range(80)) for _ in range(200)]
    rows = list(enumerate(ODD + noise + [r.text for r in corpus.limit(150).collect()]))
    rows += rows[-3:]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in aligned(df, *models).collect())
    want = _plain(rows, models)
    for g, w in zip(got, want, strict=True):
        assert g == w


def test_odd_tables(odd_docs, no_docs, models):
    assert aligned(no_docs, *models).count() == 0
    assert aligned(odd_docs, *models, digest=True).count() == odd_docs.count()


def test_groups_end_where_both_tokens_end():
    a, b = groups(np.array([2, 5, 6, 9]), np.array([1, 2, 4, 7, 9]))
    assert a.tolist() == [0, 1, 1, 1] and b.tolist() == [0, 0, 1, 1, 1]


def test_many_links_of_a_group_are_counted():
    # 100 and 99 tokens that never end together before the last
    a, b = np.arange(100) % 3, np.arange(99) % 2
    of, pairs, times = links(a, b, np.zeros(100, dtype=np.int64), np.zeros(99, dtype=np.int64))
    want = Counter(int(x) << 32 | int(y) for x in a for y in b)
    assert dict(zip(pairs.tolist(), times.tolist())) == want and set(of) == {0}
