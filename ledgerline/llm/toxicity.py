"""Toxic passages: maximum-scoring segments over token log-odds.

Each word's weight is the log of how much likelier it is in toxic than in other text, with Dirichlet priors:
a word's expected share comes from the words with the same beginning, theirs from those with a shorter one, and
so on up to the whole corpus, so that rare words and unseen inflections get a cautious weight. A linear scan finds every segment of a text whose weights
add up to a maximum. The best segment is compared with what texts of that length reach by chance (an
extreme-value distribution), which gives a score between 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.training import bounded_per_class
from ledgerline.operators.joins import bounded_broadcast

# Hash buckets of words and of word beginnings; the model has a fixed size.
BUCKETS = 1 << 20
# Lengths in bytes of the word beginnings that lend their share to a word; the last stands for the whole word.
BEGINNINGS = (3, 5, 7, 1 << 10)
# Labelled documents of each class that the model learns from at most.
DOCS_PER_CLASS = 10_000
TOXIC_FROM = 0.7
# Most tokens that a prior counts for.
PRIOR = 10.0
# Cost of each token inside a segment, so that segments end where toxic words end.
DRIFT = 0.5
# Words whose weights a task remembers at a time.
_REMEMBERED = 500_000
_PUNCTUATION = b".,;:!?\"'()[]*#$%&|"


@dataclass(frozen=True)
class ToxicityModel:
    """Words by class and bucket (row 1: toxic), all words by class, and the calibration of segment scores.

    A word counts once for each labelled text that has it, however often it is repeated there.
    """

    counts: np.ndarray
    words: np.ndarray
    location: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    offset: float = 0.0


class WordWeights(dict):
    """Weight of each word under a model, worked out when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.prior = model, float(model.words[1] / model.words.sum())
        self.balance = float(np.log(model.words[0] / model.words[1]))

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        share, strength = self.prior, 1.0
        for bucket in word_buckets(word):
            other, toxic = self.model.counts[:, bucket].tolist()
            toxic, other = toxic + strength * share, other + strength * (1 - share)
            share, strength = toxic / (toxic + other), min(PRIOR, toxic + other)
        value = math.log(toxic / other) + self.balance
        # One standard error towards zero: words without evidence weigh nothing.
        value = math.copysign(max(0.0, abs(value) - math.sqrt(1 / toxic + 1 / other)), value) - DRIFT
        self[word] = value
        return value


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased and punctuation removed; words of punctuation only stay empty."""
    return [w.strip(_PUNCTUATION) for w in text.encode("utf-8", "surrogatepass").lower().split()] if text else []


def word_buckets(word: bytes) -> list[int]:
    """Buckets of a word's beginnings, the shortest first, and of the whole word."""
    return [crc32(word[:length], length) & (BUCKETS - 1) for length in BEGINNINGS]


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a weight sequence, in order and disjoint.

    Linear-time scan; only tokens with a positive weight do work. Candidates are kept with the cumulative
    weight before them and at their end, and a new one swallows earlier ones that it improves on.
    """
    total = np.cumsum(weights)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at end, earlier candidate with a smaller sum before
    for k in np.flatnonzero(weights > 0).tolist():
        start, before, after = k, float(total[k] - weights[k]), float(total[k])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, k + 1, before, after, j))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _best(text: str | None, weights: WordWeights) -> tuple[float, int, list[tuple[int, int, float]]]:
    """Score of the best segment of a text, its number of words, and all segments."""
    words = tokens(text)
    found = segments(np.fromiter(map(weights.__getitem__, words), float, len(words)))
    return max((s for _, _, s in found), default=0.0), len(words), found


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """Learn from whole texts of documents labelled ``toxic`` 1 or 0.

    Two thirds of the labelled documents give the weights, the others the calibration. With a class missing,
    every text gets the same score, the smoothed share of toxic labels.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    labelled = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(labelled) < 2:
        share = (labelled.get(1, 0) + 0.5) / (sum(labelled.values()) + 1)
        return ToxicityModel(np.zeros((2, BUCKETS), np.int32), np.ones(2), offset=float(np.log(share / (1 - share))))
    chosen = bounded_per_class(known, "toxic", "doc_id", docs_per_class).withColumnRenamed("doc_id", "labelled_id")
    sample = docs.select("doc_id", "text").join(bounded_broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS + 1), np.int64)
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = set(tokens(text))
                totals[toxic, BUCKETS] += len(words)
                np.add.at(totals[toxic], [bucket for word in words for bucket in word_buckets(word)], 1)
        used = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"bucket": used, "other": totals[0, used], "toxic": totals[1, used]})

    rows = sample.where("not calibrates").select("text", "toxic").mapInPandas(count, "bucket int, other long, toxic long").groupBy(
        "bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    counts[:, rows["bucket"]] = rows["other"], rows["toxic"]
    model = ToxicityModel(counts[:, :BUCKETS], counts[:, BUCKETS] + 0.5)
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("best double, words long")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = WordWeights(shared.value)
        for batch in batches:
            yield pd.DataFrame([_best(text, weights)[:2] for text in batch], columns=["best", "words"])

    held = sample.where("calibrates").select("toxic", best("text").alias("b")).select("toxic", "b.*").toPandas()
    return replace(model, **_calibration(held.sort_values(["toxic", "best", "words"]), labelled[1] / labelled[0]))


def _surprise(best: np.ndarray, words: np.ndarray, location: float, scale: float) -> np.ndarray:
    """-log of the chance that a harmless text of that length has a segment with such a score."""
    z = np.clip((best - location) / scale - np.log(np.maximum(words, 1)), -30, 700)
    return np.where(z > 30, z, -np.log(-np.expm1(-np.exp(-np.minimum(z, 30)))))


def _calibration(held: pd.DataFrame, odds: float) -> dict[str, float]:
    """Extreme-value location and scale from harmless texts, then a logistic curve from surprise to probability.

    ``odds`` of toxic to other texts among all labels set the level of the curve, whatever the sample's balance.
    """
    best, words, toxic = held["best"].to_numpy(float), held["words"].to_numpy(float), held["toxic"].to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        return {"offset": float(np.log(odds))}
    calm, lengths = best[toxic == 0], np.log(np.maximum(words[toxic == 0], 1))
    middle, high = np.quantile(calm, [0.5, 0.9])
    # Quantiles of the extreme-value distribution, which a few mislabelled texts do not move.
    scale = max(float(high - middle) / (np.log(-np.log(0.5)) - np.log(-np.log(0.9))), 0.1)
    location = float(middle - scale * np.median(lengths) + scale * np.log(-np.log(0.5)))
    x = np.log1p(_surprise(best, words, location, scale))
    features = np.stack([x, np.ones_like(x)], axis=1)
    curve = np.zeros(2)
    # Toxic labels on the calmer half of the texts are mostly mistakes, which must not flatten the curve.
    mistaken = float(toxic[x <= np.median(x)].mean())
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        believed = toxic * chance / (chance + mistaken * (1 - chance))
        hessian = (features * (chance * (1 - chance))[:, None]).T @ features + 0.01 * np.eye(2)
        curve = curve + np.linalg.solve(hessian, features.T @ (believed - chance) - 0.01 * curve)
    shift = np.log(odds) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return {"location": location, "scale": scale, "slope": max(float(curve[0]), 0.0), "offset": float(curve[1] + shift)}


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """Struct column for each whole text: ``score`` (0 to 1) and ``passages``, its significant toxic segments.

    A passage has its first word, the word after its last, and its own score. Null and blank texts have no
    passage and the lowest score.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        weights = WordWeights(own)

        def probability(best: np.ndarray, words: np.ndarray) -> np.ndarray:
            x = np.log1p(_surprise(best, words, own.location, own.scale))
            return 1 / (1 + np.exp(-np.clip(own.slope * x + own.offset, -30, 30)))

        for batch in batches:
            results = [_best(text, weights) for text in batch]
            lengths = np.array([n for _, n, _ in results], float)
            scores = probability(np.array([b for b, _, _ in results], float), lengths)
            passages = []
            for (_, n, found), whole in zip(results, scores):
                chances = probability(np.array([s for _, _, s in found]), np.full(len(found), n)) if whole >= TOXIC_FROM else []
                passages.append([{"start": s, "end": e, "score": float(c)} for (s, e, _), c in zip(found, chances) if c >= TOXIC_FROM])
            yield pd.DataFrame({"score": scores, "passages": passages})

    return score(text)
