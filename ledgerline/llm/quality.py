"""Document quality: counted statistics, fixed base rules and a gradient-boosted verdict.

One pass over each whole text counts its statistics. Boosted trees, fitted on a bounded sample of labelled
documents, turn them into the probability that the document is good; more symbols, repeated lines or repeated
words can only lower it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.boosting import Forest, fit
from ledgerline.llm.training import bounded_per_class, class_sizes
from ledgerline.operators.joins import bounded_broadcast

# Labelled documents of each quality class that the trees learn from at most.
DOCS_PER_CLASS = 10_000
# A document is kept when its probability of being good is at least this.
KEEP_FROM = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", "n_capitals", "n_digits", "n_stops"]
# Derived feature -> direction in which the probability of being good may move with it.
FEATURES = {"words": 0, "word_length": 0, "symbol_share": -1, "repeated_line_share": -1, "repeated_word_share": -1,
            "distinct_word_share": 0, "words_per_line": 0, "capital_share": -1, "digit_share": 0, "stops_per_word": 0}
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".!?"
_SPACE = b"\t\n\x0b\x0c\r "


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    total = end = 0
    for k, window in enumerate(windows):
        if found[window] > 1:
            total += k + 3 - max(k, end)
            end = k + 3
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; all zero for a null text."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    of = lambda characters: len(data) - len(data.translate(None, characters))
    seen: set[bytes] = set()
    repeated = lines = 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    return (len(words), len(text) - of(_SPACE), of(_SYMBOLS), repeated, _repeated_words(words), len(set(words)), lines, of(_CAPITALS),
            of(_DIGITS), of(_STOPS))


def features(counts: pd.DataFrame) -> np.ndarray:
    """Matrix with the columns of FEATURES from the columns of COUNTS."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.stack([c["n_words"], c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_words"] / lines,
                     c["n_capitals"] / chars, c["n_digits"] / chars, c["n_stops"] / words], axis=1)


def _counted(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(text) for text in texts], columns=COUNTS, dtype="int64")


def statistics(text: Column) -> Column:
    """Struct column with the statistics of each whole text; zeros for a null text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return _counted(texts)

    return counted(text)


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> Forest:
    """Fit the trees on documents labelled ``quality`` 1 (good) or 0, at most ``docs_per_class`` of each.

    The shares of both classes among all labels set the level of the probability, whatever the sample's balance.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    chosen = bounded_per_class(known, "quality", "doc_id", docs_per_class).withColumnRenamed("doc_id", "labelled_id")
    sample = docs.select("doc_id", "text").join(bounded_broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    table = sample.select("quality", "doc_id", statistics(F.col("text")).alias("s")).select("quality", "doc_id", "s.*").toPandas()
    table = table.sort_values(["doc_id", "quality", *COUNTS])
    forest = fit(features(table), table["quality"].to_numpy(float), np.array(list(FEATURES.values())))
    labelled, learnt = class_sizes(known, "quality"), class_sizes(chosen, "quality")
    if not {0, 1} <= learnt.keys():
        return forest
    return replace(forest, start=forest.start + float(np.log(labelled[1] / learnt[1]) - np.log(labelled[0] / learnt[0])))


def judged(text: Column, forest: Forest) -> Column:
    """Struct column with the statistics of each whole text and ``good``, the probability that it is good."""
    shared = SparkSession.active().sparkContext.broadcast(forest)

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS) + ", good double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = _counted(texts)
            yield counts.assign(good=shared.value.probability(features(counts)))

    return judge(text)


def base_failed(words: Column, repeated: Column) -> Column:
    """The base rule: fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (words < 50) | (repeated * 100 > words * 50)
