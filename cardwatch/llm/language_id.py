"""Language labels for texts that may mix languages.

Every word gets a score for each language: the log-likelihood of its
character n-grams under counts learned from labelled documents. The script
of the word's letters first narrows the languages to those written in it. A
Viterbi pass over the words then finds the most likely sequence of
languages, in which each change costs a penalty, so single borrowed words do
not break a span. The language with the most letters is the document's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.chunks import ChunkCache, in_parts
from cardwatch.llm.tables import corpus_table

UNKNOWN = "und"
# documents whose n-grams are counted, at most about so many
TRAINING_DOCS = 20_000
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
SWITCH = 8.0
# languages with under this share of their letters in a script are not written in it
SCRIPT_SHARE = 0.01

# First code points of the blocks of common scripts; a letter belongs to the last entry not above it.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Indic", 0x0E00: "Thai", 0x0E80: "Other", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "Other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana",
    0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other",
}
_STARTS = np.array(list(SCRIPT_STARTS))
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SCRIPT_AT = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_WORD = re.compile(r"\S+")


def letters_of(chunk: str) -> str:
    """The letters of a chunk of text, in lower case."""
    left = _NOT_LETTERS.sub("", chunk.lower())
    # number signs such as fractions are word characters, but no letters
    return left if left.isalpha() else "".join(filter(str.isalpha, left))


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of one to four characters of all ``words``, borders included.

    Returns each n-gram's slot, each n-gram's word number, and each word's
    script. Words must not be empty or hold white space.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    borders = np.cumsum(codes == 32)
    slots, owners = [], []
    hashed = np.zeros(len(codes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in (1, 2, 3, 4):
            n = len(codes) - k + 1
            hashed = hashed[:n] * np.uint64(0x100000001B3) + codes[k - 1:] + np.uint64(k)
            inside = codes != 32 if k == 1 else borders[k - 2:][:n] == borders[:n]
            slots.append(((hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS))[inside].astype(np.int64))
            owners.append(borders[:n][inside] - 1)
    first = codes[np.flatnonzero(codes == 32)[:-1] + 1]
    scripts = _SCRIPT_AT[np.searchsorted(_STARTS, first.astype(np.int64), side="right") - 1]
    owner = np.concatenate(owners)
    real = owner < len(words)
    return np.concatenate(slots)[real], owner[real], scripts


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row for each n-gram slot and a column for each language;
    ``scripts`` tells which languages are written in which script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, chunks: list[str]) -> np.ndarray:
        """A row for each chunk: its score in every language, then its number
        of letters. Chunks without letters score 0 everywhere."""
        out = np.zeros((len(chunks), len(self.languages) + 1), dtype=np.float32)
        letters = [letters_of(c) for c in chunks]
        at = np.flatnonzero(np.array([len(w) > 0 for w in letters], dtype=bool))
        if not len(at) or not self.languages:
            out[:, -1] = [len(w) for w in letters]
            return out
        words = [letters[i] for i in at]
        slots, owner, scripts = grams(words)
        sizes = np.array([len(w) for w in words], dtype=np.float64)
        scale = sizes / np.bincount(owner, minlength=len(words))
        for i in range(len(self.languages)):
            out[at, i] = np.bincount(owner, weights=self.scores[slots, i], minlength=len(words)) * scale
        written = self.scripts[scripts]
        out[at, :-1] -= np.where(written | ~written.any(axis=1, keepdims=True), 0, 1e4)
        out[at, -1] = sizes
        return out


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram and script counts of each language; scripts follow the n-gram slots."""
    found: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            seen: Counter[str] = Counter()
            for text in texts:
                seen.update(text.split())
            chunks = {c: letters_of(c) for c in seen}
            words = [w for w in chunks.values() if w]
            if words:
                times = np.array([seen[c] for c, w in chunks.items() if w], dtype=np.float64)
                slots, owner, scripts = grams(words)
                total = found.setdefault(lang, np.zeros(SLOTS + len(SCRIPTS)))
                total[:SLOTS] += np.bincount(slots, weights=times[owner], minlength=SLOTS)
                total[SLOTS:] += np.bincount(scripts, weights=times * [len(w) for w in words], minlength=len(SCRIPTS))
    for lang, total in found.items():
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})


def learned(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
            at_most: int = TRAINING_DOCS) -> LanguageModel:
    """A model of the languages of labelled ``docs``.

    If there are more than ``at_most`` documents, a random part of about that
    size is counted. Rows without a text or a language are left out; no rows
    give a model without languages, which labels everything ``und``.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = at_most / max(rows.count(), at_most)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (rows.mapInPandas(_counts, "lang string, slot int, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    table[counts["slot"], np.searchsorted(np.array(languages, dtype=object), counts["lang"])] = counts["n"]
    seen, letters = table[:SLOTS] + 0.5, table[SLOTS:]
    written = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32) if languages else seen[:, :0], written)


def spans(scores: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """For each text the best sequence of languages, given its words' scores.

    All texts advance together, one word a step; the longest come first, so
    those that have ended drop off the end of the arrays.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    steps = int(lengths[0]) if len(lengths) else 0
    if not steps:
        return [np.zeros(0, dtype=np.int16) for _ in scores]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    flat = np.concatenate([scores[i] for i in order])
    alive = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
    came = np.empty(flat.shape, dtype=np.int16)  # the language before each word, for each language of the word
    total = flat[starts[:alive[0]]].copy()
    own = np.arange(flat.shape[1], dtype=np.int16)
    ends = np.zeros(len(scores), dtype=np.int16)
    for t in range(1, steps + 1):
        now = alive[t] if t < steps else 0
        if now < len(total):
            ends[now:len(total)] = total[now:].argmax(axis=1)
            total = total[:now]
        if t == steps:
            break
        best = total.argmax(axis=1)
        change = total.max(axis=1) - switch
        stay = total >= change[:, None]
        at = starts[:now] + t
        came[at] = np.where(stay, own, best[:, None])
        total = np.maximum(total, change[:, None]) + flat[at]
    labels = np.empty(len(flat), dtype=np.int16)
    label = ends.copy()
    for t in range(steps - 1, -1, -1):
        at = starts[:alive[t]] + t
        labels[at] = label[:alive[t]]
        if t:
            label[:alive[t]] = came[at, label[:alive[t]]]
    out: list[np.ndarray] = [labels[:0]] * len(scores)
    for i, start, n in zip(order, starts, lengths):
        out[i] = labels[start:start + n]
    return out


def _runs(labels: np.ndarray) -> list[int]:
    """The first word of each run of one language, and the number of words."""
    return [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]


def language_spans(text: str, model: LanguageModel, switch: float = SWITCH) -> list[tuple[str, str]]:
    """The text's words in runs of one language: (language, words joined by spaces)."""
    words = text.split()
    rows = model.word_scores(words)
    if not words or not model.languages:
        return [(UNKNOWN, " ".join(words))] if words else []
    labels = spans([rows[:, :-1]], switch)[0]
    cuts = _runs(labels)
    return [(model.languages[labels[a]], " ".join(words[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]


def _located(text: str, cuts: list[int]) -> list[tuple[int, int]]:
    """Where each run of words starts and ends in ``text``, in characters."""
    if len(cuts) == 2:
        return [(len(text) - len(text.lstrip()), len(text.rstrip()))]
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in zip(cuts[:-1], cuts[1:])]


def _with_main_language(found: DataFrame) -> DataFrame:
    """Add the language with the most letters in ``spans``, its share, and the number of languages."""
    def letters(spans: Column) -> Column:
        return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["letters"])

    def sums(lang: Column) -> Column:
        return F.struct((-letters(F.filter("known", lambda s: s["lang"] == lang))).alias("less"), lang.alias("lang"))

    return (found.withColumn("known", F.filter("spans", lambda s: s["letters"] > 0))
            .withColumn("sums", F.transform(F.array_distinct("known.lang"), sums))
            .withColumn("most", F.array_min("sums"))
            .select("doc_id", F.coalesce("most.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                    F.coalesce(-F.col("most.less") / letters(F.col("known")), F.lit(0.0)).alias("score"),
                    F.size("sums").alias("langs"), "spans"))


def labelled(docs: DataFrame, model: LanguageModel, switch: float = SWITCH, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, langs, spans) for every row of ``docs``.

    ``spans`` are the text's runs of words in one language, in order: (lang,
    start, end, letters), where ``start`` and ``end`` count characters from 0
    and ``end`` is the first one after the span. Words without letters belong
    to a span beside them. A text without letters, or any text if no language
    was learned, is one span of ``und`` with 0 letters; blank texts have none.

    The other columns follow from the spans: ``score`` is the share of letters in spans of the predicted language and
    ``langs`` the number of languages with spans. Texts that are null or have
    no letters are ``und`` with score 0; equal shares go to the language that
    is first in order. Repeated rows give repeated rows, other columns are
    ignored, and an empty table gives an empty result.
    """
    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[np.ndarray] = []

        def numbered(words: list[str]) -> range:
            """Keep the scores of new words as one more table; a word's value is its row number."""
            if len(cache.values) == 0:
                rows.clear()
            first = sum(map(len, rows))
            rows.append(model.word_scores(words))
            return range(first, first + len(words))

        cache = ChunkCache(numbered, limit=150_000, keep=False)
        width = len(model.languages)
        for frame in frames:
            results: list[list[dict[str, object]]] = []
            for part in in_parts([t or "" for t in frame["text"]], 6_000_000):
                words = [t.split() for t in part]
                cache.learn(words)
                rows[:] = [np.concatenate(rows)] if rows else []
                at = cache.values.__getitem__
                scores = [rows[0][np.fromiter(map(at, w), dtype=np.int64, count=len(w))] if w else np.zeros((0, width + 1), np.float32)
                          for w in words]
                labels = spans([s[:, :-1] for s in scores], switch) if width else scores
                for text, row, langs in zip(part, scores, labels):
                    letters = row[:, -1].astype(np.int64)
                    known = bool(width and letters.any())
                    cuts = _runs(langs) if known else [0, len(row)]
                    results.append([{"lang": model.languages[langs[a]] if known else UNKNOWN, "start": start, "end": end,
                                     "letters": int(letters[a:b].sum()) if known else 0}
                                    for a, b, (start, end) in zip(cuts[:-1], cuts[1:], _located(text, cuts))] if len(row) else [])
            yield pd.DataFrame({"doc_id": frame["doc_id"].array, "spans": results})

    return _with_main_language(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInPandas(predict, "doc_id long, spans array<struct<lang: string, start: int, end: int, letters: long>>"))


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from two thirds of them."""
    docs = corpus_table(spark, data_dir, "documents")
    model = learned(docs.where(fold("doc_id", 3) != 1))
    return labelled(docs, model).withColumn("held_out", fold("doc_id", 3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score", "langs")
