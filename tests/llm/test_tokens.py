"""Token ids against the tokenizers library, and files against their round trip."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardwatch.llm import chunks
from cardwatch.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from cardwatch.llm.word_trie import encoded, encoded_documents

# made-up texts with white space, scripts and special tokens in awkward places
ODD = ["", "  ", "a  b", "a   b", "a\n \nb", "a \n b", "x \ny\n", "It's  a <|endoftext|> b<|startoftext|>c", "Ünï ΣΑΣ ς",
       "日本語 テスト", "👩‍👩‍👧 x", "a\x1cb \x85 c\xa0d", " lead", "trail ", "123 4a5", "he'll we're", "́x  ́", "a" * 50,
       "İstanbul", "abababababab bababa..!!??...", None]


@pytest.fixture(scope="module")
def texts(spark, corpus):
    rng = random.Random(1)
    noise = ["".join(rng.choice("aab thein.,'\n 1é<|>") for _ in range(60)) for _ in range(300)]
    rows = list(enumerate(ODD + noise + [r.text for r in corpus.limit(150).collect()]))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(6), dict(rows)


def _model(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def test_words_equal_the_library(texts, tokenizers_dir, no_docs, odd_docs):
    df, text = texts
    model = _model(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(model)
    got = encoded(df, model).collect()
    assert len(got) == len(text)
    for r in got:
        ids = library.encode(text[r.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), ids, back)
    assert encoded(no_docs, model).count() == 0 and encoded(odd_docs, model).count() == odd_docs.count()


def test_digests_of_ids_and_texts(spark, texts, tokenizers_dir, scratch):
    df, text = texts
    df.write.parquet(os.path.join(scratch, "documents.parquet"))
    library = Tokenizer.from_str(_model(tokenizers_dir, "word_bpe_49k.json"))
    got = encoded_documents(spark, scratch).collect()
    assert len(got) == len(text)
    for r in got:
        ids = library.encode(text[r.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(back.encode()).hexdigest())


def test_pipeline_ends_in_token_ids(spark, texts, tokenizers_dir):
    df, text = texts
    library = Tokenizer.from_str(_model(tokenizers_dir, "word_bpe_49k.json"))
    got = {r.doc_id: r.ids for r in corpus_pipeline.encode_tokens(spark, df, "").collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in text.items()}


def test_files_equal_the_library(texts, tokenizers_dir, scratch, no_docs, odd_docs):
    df, text = texts
    model = _model(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_str(model)
    files = write_token_files(df, model, scratch, end_id=2, file_ids=20_000)
    assert files.count() > 4
    got = sorted(read_token_files(files, scratch).collect())
    start = 0
    assert [r.doc_id for r in got] == sorted(text)
    for r in got:
        ids = np.array([*library.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for docs in (no_docs, odd_docs):
        folder = os.path.join(scratch, str(docs.count()))
        assert read_token_files(write_token_files(docs, model, folder), folder).count() == docs.count()


@pytest.mark.parametrize("ids", [[], [0], [2**32 - 1] * 5, list(range(5000)), [7] * 1023 + [2**32 - 1], [2**31, 1] * 3000])
def test_file_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    lengths = np.array([len(ids)])
    data = encode_ids(lengths, ids)
    back, values = decode_ids(data)
    assert (back == lengths).all() and (values == ids).all()
    assert (decode_ids(data, 3, 1500)[1] == ids[3:1500]).all()


def test_pipeline_decodes_what_it_encodes(spark, tokenizers_dir):
    text = "Größe, and THE  other\nwords"
    model = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    ids = model.encode(text, add_special_tokens=False).ids
    row = corpus_pipeline.encode_tokens(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), "").first()
    assert (row.ids, row.decoded) == (ids, model.decode(ids, skip_special_tokens=False))


def test_a_worker_keeps_one_model():
    first = chunks.kept_model(list, "ab")
    assert chunks.kept_model(list, "ab") is first
    chunks.kept_model(list, "cd")
    assert chunks.kept_model(list, "ab") is not first
    chunks.forget_models()
    assert not chunks._kept
