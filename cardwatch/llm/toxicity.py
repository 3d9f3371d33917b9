"""Toxicity scores learned from toxic examples and unlabelled text.

Confirmed toxic documents are the positive class. Everything else counts as
unlabelled, toxic documents among it included, so treating it as clean would
teach the classifier to miss them. The risk of calling clean text toxic is
therefore estimated from the unlabelled documents minus the part that the
toxic ones contribute at their known share (the class prior). That
difference cannot be negative for real; when overfitting makes it so, the
training step goes back instead of forward (non-negative
positive-unlabelled learning, Kiryo et al. 2017).

The classifier is linear in how often words and word beginnings occur, so a
document's score is a mean over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.chunks import ChunkCache, forget_models, in_parts
from cardwatch.llm.language_id import fold, letters_of
from cardwatch.llm.tables import corpus_table, free_name, staged

SLOT_BITS = 18
# documents to learn from: at most about so many of each kind
TOXIC_DOCS = 4_000
UNLABELLED_DOCS = 12_000
FEATURES = 2_000
PREFIXES = (4, 5, 6, 7, 8)
_BASE = np.uint64(0x100000001B3)
_BACK = np.uint64(pow(0x100000001B3, -1, 1 << 64))


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(slot, word number) of every word's features: the word itself and its first few letters."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    borders = np.flatnonzero(codes == 32)
    start, size = borders[:-1] + 1, np.diff(borders) - 1
    with np.errstate(over="ignore"):
        # a rolling sum gives the hash of any stretch of text as a difference
        powers = np.multiply.accumulate(np.full(len(codes), _BASE))
        back = np.multiply.accumulate(np.full(len(codes), _BACK))
        sums = np.cumsum(codes * powers)
        slots, owners = [], []
        for k in (*PREFIXES, 0):
            of = np.flatnonzero(size > k)
            first = start[of]
            hashed = (sums[first + (k or size[of]) - 1] - sums[first - 1]) * back[first] + np.uint64(k)
            slots.append(((hashed ^ (hashed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS))
            owners.append(of)
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(slots, times each occurs for every hundred words) of a text."""
    seen = Counter(text.split())
    words: Counter[str] = Counter()
    for chunk, n in seen.items():
        words[letters_of(chunk)] += n
    del words[""]
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    slots, owner = word_slots(list(words))
    times = np.fromiter(words.values(), dtype=np.float64, count=len(words))
    found, at = np.unique(slots, return_inverse=True)
    return found, np.bincount(at, weights=times[owner]) * (100 / times.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the feature slots and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def word_weights(self, chunks: list[str]) -> list[complex]:
        """Each chunk's weight, and 1 as imaginary part if it has letters, so that one sum gives both totals."""
        letters = [letters_of(c) for c in chunks]
        at = [i for i, w in enumerate(letters) if w]
        out = np.zeros(len(chunks), dtype=complex)
        if at:
            slots, owner = word_slots([letters[i] for i in at])
            out[at] = np.bincount(owner, weights=self.weights[slots], minlength=len(at)) + 1j
        return out.tolist()


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_nonnegative(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, prior: float, width: int,
                    steps: int = 400, rate: float = 0.05, decay: float = 6e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with logistic loss.

    ``rows`` are (columns, values) of each document, ``toxic`` marks the
    positives; the rest are unlabelled. Full-batch Adam steps.
    """
    column = np.concatenate([np.asarray(c, dtype=np.int64) for c, _ in rows])
    value = np.concatenate([np.asarray(v, dtype=np.float64) for _, v in rows])
    row = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
    p, u = toxic, ~toxic
    share = np.where(p, prior / max(p.sum(), 1), 1 / max(u.sum(), 1))
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights=value * w[column], minlength=len(rows)) + w[-1]
        chance = _logistic(margin)
        loss_clean = np.logaddexp(0, margin)
        clean_risk = (share * loss_clean)[u].sum() - (share * loss_clean)[p].sum()
        as_toxic = np.where(p, share * (chance - 1), 0)
        as_clean = np.where(p, -share * chance, share * chance)
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        grad = np.append(np.bincount(column, weights=value * slope[row], minlength=width), slope.sum())
        grad[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _slot_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either kind that have each slot."""
    forget_models()
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counts[int(toxic), text_features(text)[0]] += 1
    slots = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"slot": slots, "clean": counts[0, slots], "toxic": counts[1, slots]})


def _selected(chosen: np.ndarray):
    """The chosen features of each document, as positions in ``chosen``."""
    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"]):
                slots, values = text_features(text)
                keep = np.isin(slots, chosen)
                rows.append((bool(toxic), np.searchsorted(chosen, slots[keep]), values[keep]))
            yield pd.DataFrame(rows, columns=["toxic", "columns", "values"])

    return select


def learned(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "toxic") -> ToxicityModel:
    """A model from the documents that ``labels`` marks toxic and all others as unlabelled.

    The class prior is the toxic share of the labelled documents. About
    ``TOXIC_DOCS`` and ``UNLABELLED_DOCS`` random documents are used if there
    are more. Without toxic examples every text gets the score 0.
    """
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).alias("mark"))
    ids = staged(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("of")).join(marks, "of", "left"), "labelled")
    n = ids.agg(F.count(F.lit(1)).alias("all"), F.count("mark").alias("labelled"), F.count_if(F.col("mark") == 1).alias("toxic")).first()
    if not n["toxic"]:
        return ToxicityModel(np.zeros(1 << SLOT_BITS), -60.0)
    prior = min(n["toxic"] / n["labelled"], 0.95)
    toxic = F.coalesce(F.col("mark") == 1, F.lit(False))
    share = F.when(toxic, F.lit(TOXIC_DOCS / n["toxic"])).otherwise(F.lit(UNLABELLED_DOCS / max(n["all"] - n["toxic"], 1)))
    drawn = ids.where(F.pmod(F.xxhash64(F.lit(5), "of"), F.lit(1_000_000)) < share * 1_000_000).select("of", toxic.alias("toxic"))
    # the drawn ids are bounded by the two constants, so they may be sent to every task
    sample = staged(docs.select(F.col(id_col).alias("of"), F.col(text_col).alias("text"))
                    .join(F.broadcast(drawn), "of").select("text", "toxic"), "toxicity-sample")
    counts = (sample.mapInPandas(_slot_counts, "slot int, clean long, toxic long").groupBy("slot")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3").toPandas())
    size = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    a, b = counts["toxic"] / size.get(True, 1), counts["clean"] / size.get(False, 1)
    spread = np.sqrt((a * (1 - a) + 1e-9) / size.get(True, 1) + (b * (1 - b) + 1e-9) / size.get(False, 1))
    chosen = np.sort(counts["slot"].to_numpy()[np.argsort(-((a - b) / spread).abs().to_numpy(), kind="stable")[:FEATURES]])
    rows = sample.mapInPandas(_selected(chosen), "toxic boolean, columns array<int>, values array<double>").toPandas()
    if not len(rows) or not len(chosen):
        return ToxicityModel(np.zeros(1 << SLOT_BITS), float(np.log(prior / (1 - prior))))
    weights, bias = fit_nonnegative(list(zip(rows["columns"], rows["values"])), rows["toxic"].to_numpy(dtype=bool), prior, len(chosen))
    table = np.zeros(1 << SLOT_BITS)
    table[chosen] = weights
    return ToxicityModel(table, bias)


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``.

    ``score`` is the chance that the whole text is toxic; ``predicted`` is 1
    from 0.5 on. Null texts and texts without letters get the score of a text
    without known words. Repeated rows give repeated rows, other columns are
    ignored, and an empty table gives an empty result.
    """
    score = score_column(model)(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_column(model: ToxicityModel):
    """A column function: text to its score."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_models()
        cache = ChunkCache(model.word_weights, limit=150_000)
        for texts in batches:
            margins: list[float] = []
            for part in in_parts([t or "" for t in texts], 1_000_000):
                words = [t.split() for t in part]
                cache.learn(words)
                at = cache.values.__getitem__
                totals = [sum(map(at, w), 0j) for w in words]
                margins += [100 * t.real / max(1.0, t.imag) for t in totals]
            yield pd.Series(_logistic(np.array(margins) + model.bias))

    return of


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model does not call toxic."""
    score = free_name("_score", docs)
    return docs.withColumn(score, score_column(model)(F.col(text_col))).where(F.col(score) < 0.5).drop(score)


def training_rows(id_col: str = "doc_id") -> Column:
    """Whether labels of a document may be learned from; the others are held out."""
    return fold(id_col, 5) != 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each of ``documents``, learned from four fifths of them."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    model = learned(docs.where(training_rows()), labels.where(training_rows()))
    return scored(docs, model).select("doc_id", (~training_rows()).alias("held_out"), "score", "predicted")
