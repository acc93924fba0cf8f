"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of each language in Spark tasks; the model is one matrix of log-probabilities,
``buckets`` rows by one column per language, whose size does not depend on the corpus. Scoring adds up the
matrix rows of a text's n-grams for a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.training import bounded_per_class, class_sizes
from ledgerline.operators.joins import bounded_broadcast

UNDETERMINED = "und"
BUCKETS = 1 << 16
LONGEST_NGRAM = 3
# Training documents per language at most; languages with fewer are learnt from all of them.
DOCS_PER_LANGUAGE = 10_000
# Characters scored in one numpy step.
_STEP = 1 << 18
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob`` has a row per n-gram bucket and a column per language; ``log_prior`` one value per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of 1 to LONGEST_NGRAM characters, one array per length."""
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_NGRAM + 1):
        if len(codes) < n:
            return
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * _MIX
        yield (hashed ^ (hashed >> np.uint32(15))) * _MIX >> np.uint32(16)


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of ``docs``, over whole texts.

    Rows with a null id, text or language teach nothing. With no row left, the model knows no language and
    every prediction is undetermined. The prior of a language is its share of all rows, not of the bounded sample.
    """
    docs = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    chosen = bounded_per_class(docs.select("doc_id", "lang"), "lang", "doc_id", docs_per_language)
    sample = docs.join(bounded_broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                codes = _codes(text)
                for start in range(0, len(codes), _STEP):
                    for found in ngram_buckets(codes[start : start + _STEP + LONGEST_NGRAM - 1]):
                        total += np.bincount(found[:_STEP], minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            # The row of bucket -1 names the language even where its texts are empty.
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], 0)})

    counts = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    column = {lang: k for k, lang in enumerate(languages)}
    table = np.zeros((BUCKETS, len(languages)))
    seen = counts[counts["bucket"] >= 0]
    table[seen["bucket"], seen["lang"].map(column).astype(int)] = seen["n"]
    sizes = class_sizes(docs, "lang")
    texts = np.array([sizes[lang] for lang in languages], float)
    smoothed = table + 0.5
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _log_likelihoods(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each text (non-empty) under each language."""
    out = np.zeros((len(texts), len(model.languages)))
    pending: list[np.ndarray] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if pending:
            starts = np.cumsum([0, *map(len, pending[:-1])])
            sums = np.add.reduceat(model.log_prob[np.concatenate(pending)], starts, axis=0, dtype=np.float64)
            np.add.at(out, owners, sums)
            pending.clear()
            owners.clear()
            size = 0

    for k, text in enumerate(texts):
        codes = _codes(text)
        for start in range(0, len(codes), _STEP):
            for found in ngram_buckets(codes[start : start + _STEP + LONGEST_NGRAM - 1]):
                if len(found[:_STEP]):
                    pending.append(found[:_STEP])
                    owners.append(k)
                    size += len(pending[-1])
            if size >= _STEP:
                flush()
    flush()
    return out


def classify(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """``lang`` and ``score`` (posterior probability) of each text; undetermined with score 0 without a letter."""
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rows = np.flatnonzero([text is not None and any(map(str.isalpha, text)) for text in texts])
    if len(rows) and model.languages:
        logs = _log_likelihoods([texts.iat[k] for k in rows], model) + model.log_prior
        shares = np.exp(logs - logs.max(axis=1, keepdims=True))
        langs[rows] = np.array(model.languages, object)[logs.argmax(axis=1)]
        scores[rows] = shares.max(axis=1) / shares.sum(axis=1)
    return pd.DataFrame({"lang": langs, "score": scores})


def language(text: Column, model: LanguageModel) -> Column:
    """Column ``struct<lang: string, score: double>`` with the language of each whole text.

    Null texts and texts without a letter are ``und`` with score 0. No other column takes part.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield classify(texts, shared.value)

    return predict(text)
