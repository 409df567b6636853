"""Toxicity by non-negative positive-unlabelled learning.

A linear classifier over the words of a text and their beginnings (inflected
forms of an insult share one) is trained from confirmed toxic texts and
unlabelled ones, of which an unknown part is toxic as well. Its risk is
corrected by the share of toxic texts (the class prior), and the part of the
risk that stands for clean texts is kept from falling below zero, where it
would only measure overfitting. Scores are probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, fold
from cardflow.llm.words import mix, parts, span_hashes, text_bytes, word_spans

#: The training sample: toxic texts, unlabelled texts, and the most bytes of one.
POSITIVES = 3_000
UNLABELLED = 5_000
TEXT_BYTES = 50_000
#: Bytes of the beginnings of words.
PREFIXES = (4, 5, 6)
#: Bytes of text whose features are held at once in training.
_PART = 1 << 19
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"')("))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without closing punctuation and of their beginnings, and the row of each."""
    raw, bounds = text_bytes(texts)
    starts, ends, offsets = word_spans(raw, bounds)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ends = ends - (_PUNCTUATION[raw[ends - 1]] & (ends - starts > 1))
    found = [mix(span_hashes(raw, starts, ends) + np.uint64(1))]
    found += [span_hashes(raw, starts, np.minimum(ends, starts + n)) for n in PREFIXES]
    return np.concatenate(found), np.tile(rows, len(found))


def _distinct(columns: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.int64) * width + columns)
    return pairs % width, pairs // width


@dataclass
class ToxicityModel:
    """Weights of words by the sorted hashes of the words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for a, b in parts(texts):
            column, rows = _known(self.words, *features(texts.slice(a, b - a)))
            out.append(np.bincount(rows, self.weights[column], b - a))
        return _sigmoid(np.concatenate(out) + self.bias)


def _known(words: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``words`` and row of each distinct known feature."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = words[place] == hashes
    return _distinct(place[known], rows[known], len(words))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def telling(texts: pa.Array, positive: np.ndarray) -> np.ndarray:
    """Sorted hashes of the features that are far more or less common in confirmed texts than chance explains."""
    hashes, first, count = [], [], []
    for a, b in parts(texts, _PART):
        found, rows = features(texts.slice(a, b - a))
        words, column = np.unique(found, return_inverse=True)
        column, rows = _distinct(column, rows, max(1, len(words)))
        hashes.append(words)
        count.append(np.bincount(column, minlength=len(words)))
        first.append(np.bincount(column, positive[a:b][rows], len(words)))
    words, column = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
    n = np.bincount(column, np.concatenate([*count, []]), len(words))
    k = np.bincount(column, np.concatenate([*first, []]), len(words))
    share, expected = k / np.maximum(n, 1), positive.mean() if len(positive) else 0.5
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = n * (np.nan_to_num(share * np.log(share / expected)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - expected))))
    return words[surprise > np.log(100 * len(words) + 1)]


def fit(texts: pa.Array, positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk of ``texts``, where ``positive`` marks the confirmed toxic ones and ``unlabelled`` a sample of all, which may hold some of them."""
    words = telling(texts, positive)
    found = [(c, r + a) for a, b in parts(texts, _PART) for c, r in [_known(words, *features(texts.slice(a, b - a)))]]
    column, rows = (np.concatenate([x[i] for x in found] + [np.zeros(0, np.int64)]) for i in (0, 1))
    theta = np.zeros(len(words) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    if not positive.any() or not unlabelled.any():
        return ToxicityModel(words, theta[:-1], float(theta[-1]))
    p = positive / positive.sum()
    u = unlabelled / unlabelled.sum()
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        z = np.bincount(rows, theta[:-1][column], len(positive)) + theta[-1]
        score = _sigmoid(z)
        clean_risk = ((u - prior * p) * np.logaddexp(0, z)).sum()
        clean = (u - prior * p) * score
        # Below zero, the clean part has been overfitted: step back along it alone.
        slope = -prior * p * (1 - score) + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(column, slope[rows], len(words)) + decay * theta[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and the rows of ``labels`` (doc_id, toxic) that say 1.

    The sample is the first ``POSITIVES`` toxic documents and the first
    ``UNLABELLED`` of all, in the order of a hash of their id, of at most
    ``TEXT_BYTES`` each. ``prior``, the share of toxic texts, is that among the labelled ones
    unless given. Without toxic examples every text scores the prior.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(float(prior), 1e-3), 0.5)
    order = F.xxhash64("doc_id")
    short = docs.where((F.octet_length("text") <= TEXT_BYTES) & F.col("doc_id").isNotNull()).select("doc_id", "text")
    toxic = known.where("toxic = 1").orderBy(order, "doc_id").limit(POSITIVES).select("doc_id", F.lit(True).alias("positive"), F.lit(False).alias("unlabelled"))
    others = short.select("doc_id").orderBy(order, "doc_id").limit(UNLABELLED).select("doc_id", F.lit(False).alias("positive"), F.lit(True).alias("unlabelled"))
    either = [F.max(c).alias(c) for c in ("positive", "unlabelled")]
    # At most POSITIVES + UNLABELLED ids are broadcast.
    chosen = toxic.union(others).groupBy("doc_id").agg(*either)
    sample = short.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(*either).toArrow()
    texts = sample.column("text").combine_chunks()
    return fit(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), *(sample.column(c).to_numpy().astype(bool) for c in ("positive", "unlabelled")), prior)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is toxic. Null and empty texts score as one without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the last fifth is held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs.where(fold() != 0), labels.where(fold() != 0))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), toxicity(model, F.col("text").cast("string")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
