"""BPE encoding of distinct words through a trie of shared prefixes.

The merges of a BPE model have a useful property: the encoding of a word is
that of a shorter prefix plus one token, and that token is the only one that
both ends there and does not merge with the token before it. So all that has
to be remembered about a prefix is its last token. Words are inserted into a
trie and visited depth first; every prefix is worked out once, however many
words start with it, and a word's ids are read off by following last tokens
back to its start.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.chunks import ChunkCache, in_parts, kept_model
from cardwatch.llm.tables import corpus_table

_SPACE = re.compile(r"\s")
# stands between the ids of chunks; no id has a high byte
_BREAK = b"\xff" * 4
# these bound the memory of a task
CHUNKS = 600_000
PART_CHARACTERS = 1_000_000


class PrefixEncoder:
    """Encodes words, given as strings of the model's base symbols, into token strings.

    ``merges`` lists pairs of tokens in the order of their rank. ``suffix``
    marks the last symbol of a word and is part of the tokens that end one.
    """

    def __init__(self, merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in merges}
        self.apart: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.tokens = {t for t in self.made if self.is_whole(t)}
        # by the last two symbols of a token, the lengths that such tokens have, long ones first
        lengths: dict[str, set[int]] = {}
        for t in self.tokens:
            bare, mark = (t.removesuffix(suffix), suffix) if suffix and t.endswith(suffix) else (t, "")
            lengths.setdefault(bare[-2:] + mark, set()).add(len(bare))
        self.lengths = {end: tuple(sorted(of, reverse=True)) for end, of in lengths.items()}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one end of ``token`` while it is built, each
        with the rank of the merge that uses it up."""
        parts, until = [(token, float("inf"))], token
        while until in self.made:
            pair = self.made[until]
            parts.append((pair[side], self.rank[pair]))
            until = pair[side]
        return parts

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        A merge crosses if it comes before both of its parts are used up
        inside their own tokens; of equal ranks the one further left is first.
        """
        known = self.apart.get((left, right))
        if known is None:
            ends, begins = self._edge(left, 1), self._edge(right, 0)
            known = True
            for a, used_a in ends:
                for b, used_b in begins:
                    rank = self.rank.get((a, b))
                    if rank is not None and rank < used_a and rank <= used_b:
                        known = False
            if len(self.apart) > 200_000:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def is_whole(self, token: str) -> bool:
        """Whether the symbols of ``token`` are really merged into it."""
        known = self.whole.get(token)
        if known is None:
            pair = self.made.get(token)
            known = pair is None or (self.is_whole(pair[0]) and self.is_whole(pair[1])
                                     and self._joined(*pair))
            self.whole[token] = known
        return known

    def _joined(self, left: str, right: str) -> bool:
        """Whether the first merge across the border of two tokens joins just these two."""
        crossing = [(self.rank[a, b], -used_a, a, b) for a, used_a in self._edge(left, 1)
                    for b, used_b in self._edge(right, 0)
                    if (a, b) in self.rank and self.rank[a, b] < used_a and self.rank[a, b] <= used_b]
        return bool(crossing) and min(crossing)[2:] == (left, right)

    def last_token(self, prefix: str, lasts: list[str], mark: str = "") -> str:
        """The last token of ``prefix``, whose final symbol carries ``mark``;
        ``lasts`` has the last token of every shorter prefix by its length."""
        apart, n = self.apart, len(prefix)
        for length in self.lengths.get(prefix[-2:] + mark, ()):
            if length <= n:
                token = prefix[n - length:] + mark
                if token in self.tokens:
                    if length == n:
                        return token
                    fits = apart.get((lasts[n - length], token))
                    if fits is None:
                        fits = self.stays_apart(lasts[n - length], token)
                    if fits:
                        return token
        return prefix[-1] + mark

    def encode(self, words: list[str], ids: dict[str, bytes]) -> dict[str, bytes]:
        """For every distinct word its tokens' ``ids``, joined.

        Sorted words are the leaves of their trie in depth-first order.
        ``lasts`` holds the path to the current word: going from one word to
        the next drops the symbols they do not share and adds the new ones.
        """
        out: dict[str, bytes] = {}
        last_token, suffix, shorter = self.last_token, self.suffix, len(self.suffix)
        path, lasts = "", [""]  # lasts: by length, the last token of every prefix of the path
        for word in sorted(words):
            shared = len(lasts) - 1
            while not word.startswith(path[:shared]):
                shared -= 1
            shared = min(shared, len(word) - 1)
            del lasts[shared + 1:]
            for n in range(shared + 1, len(word)):
                lasts.append(last_token(word[:n], lasts))
            path = word
            token = last_token(word, lasts, suffix)
            found, at = [ids[token]], len(word) - len(token) + shorter
            while at:
                token = lasts[at]
                found.append(ids[token])
                at -= len(token)
            found.reverse()
            out[word] = b"".join(found)
        return out


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level models write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordEncoder:
    """Encodes and decodes texts as the tokenizers library does with a word-level
    BPE file: white space only separates words and is dropped.

    The file's normalizer and split pattern turn a text into words, which are
    encoded by :class:`PrefixEncoder`. Without a decoder in the file, a text
    is decoded by joining its tokens with spaces.
    """

    def __init__(self, model: str, chunks: int = CHUNKS, decode: bool = False):
        spec = json.loads(model)
        bpe = spec["model"]
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if (bpe.get("continuing_subword_prefix") or bpe.get("byte_fallback") or bpe.get("dropout") or spec.get("decoder")
                or (split["behavior"], split["invert"], byte_level["use_regex"]) != ("Removed", True, False)):
            raise ValueError("only plain word-level BPE files without a decoder are supported")
        # only the normalizer is needed, so the library is not given the vocabulary
        bare = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.normalizer = Tokenizer.from_str(json.dumps(bare)).normalizer
        self.words = regex.compile(split["pattern"]["Regex"] + "|\n").findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (bpe["vocab"] | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.symbols = byte_symbols()
        self.learn_words(spec)
        self.written = ChunkCache(self._encode_written, limit=chunks)
        self.chunks = ChunkCache(self._encode_chunks, limit=chunks)
        self.decodes = decode

    def learn_words(self, spec: dict) -> None:
        """Prepare :meth:`encode_words` from the parsed file."""
        bpe = spec["model"]
        self.codes = {t: i.to_bytes(4, "little") for t, i in bpe["vocab"].items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in bpe["merges"]]
        self.prefixes = PrefixEncoder(pairs, bpe.get("end_of_word_suffix") or "")

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, which are written in the model's symbols, as little-endian 32-bit numbers."""
        found = self.prefixes.encode(words, self.codes)
        return [found[w] for w in words]

    def _parts(self, chunk: str) -> list[tuple[str, bool]]:
        """The chunk cut at special tokens: (piece, whether it is one)."""
        parts, rest = [], chunk
        while rest:
            found = min(((rest.find(s), -len(s), s) for s in self.special if s in rest), default=None)
            if found is None:
                parts.append((rest, False))
                break
            at, _, token = found
            if at:
                parts.append((rest[:at], False))
            parts.append((token, True))
            rest = rest[at + len(token):]
        return parts

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of text without special tokens.

        All are normalized and split as one text, with a line end after each.
        """
        normalized = self.normalizer.normalize_str
        # of plain characters only the case changes; other pieces without white space are normalized together
        known = {p: p.lower() for p in pieces if p.isascii() and p.isprintable()}
        solid = [p for p in pieces if p and p not in known and not _SPACE.search(p)]
        known |= dict(zip(solid, normalized(" ".join(solid)).split(" "), strict=True)) if solid else {}
        words = self.words("\n".join([known[p] if p in known else normalized(p) for p in pieces]))
        return b"".join(self.written.look_up([words])[0]).split(_BREAK)

    def _encode_written(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words as they are written in a text; of a line end, the break between chunks."""
        written = " ".join([w for w in words if w != "\n"]).encode().decode("latin-1").translate(self.symbols)
        ids = iter(self.encode_words(written.split(self.symbols[0x20]) if written else []))
        return [_BREAK if w == "\n" else next(ids) for w in words]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes] | list[tuple[bytes, str]]:
        """The ids of each chunk, and if the encoder decodes, their tokens with a space after each."""
        marked = {c: self._parts(c) for c in chunks if "<" in c}
        pieces = [c for c in chunks if c not in marked] + [p for parts in marked.values() for p, s in parts if not s]
        found = dict(zip(pieces, self._encode_pieces(pieces)))
        for chunk, parts in marked.items():
            found[chunk] = b"".join([self.special[p].to_bytes(4, "little") if s else found[p] for p, s in parts])
        if not self.decodes:
            return [found[c] for c in chunks]
        names = self.names
        return [(found[c], "".join([names[i] + " " for i in memoryview(found[c]).cast("I")])) for c in chunks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        return [b"".join(values) for values in self._values(texts)]

    def encode_and_decode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids of the texts, and what they are decoded to."""
        found = self._values(texts)
        return [b"".join([ids for ids, _ in f]) for f in found], ["".join([text for _, text in f])[:-1] for f in found]

    def _values(self, texts: list[str]) -> list[list]:
        return self.chunks.look_up([t.replace("\n", " ").split(" ") for t in texts])


def encoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True,
            chunks: int = CHUNKS) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs``.

    ``model`` is the text of the tokenizers file, ``ids`` are the text's token
    ids in order and ``decoded`` is the text read back from them, left out
    without ``decode``. A worker remembers about ``chunks`` chunks of text; fewer
    take less memory and more time. Null and blank texts have no ids. Repeated rows give
    repeated rows, other columns are ignored, and an empty table gives an
    empty result.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_model(WordEncoder, model, chunks, decode)
        for frame in frames:
            start = 0
            # each part is handed on by itself, as ids and decoded texts are larger than the texts
            for part in in_parts([t or "" for t in frame["text"]], PART_CHARACTERS):
                found, texts = encoder.encode_and_decode(part) if decode else (encoder.encode(part), None)
                ids = [np.frombuffer(data, dtype="<i4") for data in found]
                done = pd.DataFrame({"doc_id": frame["doc_id"].array[start:start + len(part)],
                                     "n_tokens": np.array([len(i) for i in ids], dtype=np.int64), "ids": ids})
                yield done.assign(decoded=texts) if decode else done
                start += len(part)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(encode, "doc_id long, n_tokens long, ids array<int>" + (", decoded string" if decode else "")))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of ``documents``, and digests of their ids and decoded texts.

    Ids are hashed as decimal numbers joined by one space, texts as UTF-8.
    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    return encoded(corpus_table(spark, data_dir, "documents"), word_model(tokenizer)).select(
        "doc_id", "n_tokens", F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_model(tokenizer: str | None = None) -> str:
    """The text of a tokenizers file, by default the word-level one in TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
