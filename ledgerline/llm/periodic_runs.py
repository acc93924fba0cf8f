"""Periodic runs: stretches of a text in which the same words come round again and again.

Every run holds a Lyndon word of its period, under one of two opposite orders of the words. The first phase of
Baier's suffix sorter groups the suffixes of a text by their longest Lyndon prefix, which gives these words for all
positions; each is extended to both sides by longest common extensions, and what is long enough is a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run has at least so many words, and its period at least so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; ``letters`` are numbers from 0.

    Suffixes start in groups by their first letter. From the highest group down, every suffix of the group is final;
    the nearest earlier suffix that is still open takes over its word, and as many such words as it reaches. Suffixes
    that grow alike move to a new group right above their old one.
    """
    n = len(letters)
    # Groups form a list from low to high: members in order of position, length of their common word, neighbours.
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    length = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = list(letters)
    # Open suffixes form a list by position; slot n, which is also slot -1, closes it on both sides.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    found = [0] * n
    current = len(members) - 1
    while current >= 0:
        size = length[current]
        moved: dict[tuple[int, int], list[int]] = {}
        heir, times = -1, 0
        for i in members[current]:
            if group[i] != current:
                continue
            found[i] = size
            before, after = left[i], right[i]
            right[before] = after
            left[after] = before
            if before != heir:
                if heir >= 0:
                    moved.setdefault((times, group[heir]), []).append(heir)
                heir, times = before, 0
            times += 1
        if heir >= 0:
            moved.setdefault((times, group[heir]), []).append(heir)
        # The most repeats first: each further group goes right above the old one, and so below them.
        for times, old in sorted(moved, reverse=True):
            new, next_higher = len(members), higher[old]
            members.append(moved[times, old])
            length.append(length[old] + times * size)
            for i in members[new]:
                group[i] = new
            lower.append(old)
            higher.append(next_higher)
            lower[next_higher] = higher[old] = new
        current = lower[current]
    return found


def _names(letters: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: a number for each stretch of 2 ** k letters, equal where the stretches are."""
    names = [letters.astype(np.int64)]
    step = 1
    while 2 * step <= len(letters):
        last = names[-1]
        pairs = last[: len(last) - step] * (len(letters) + 1) + last[step:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
        step *= 2
    return names


def _common(names: list[np.ndarray], i: np.ndarray, j: np.ndarray, backwards: bool) -> np.ndarray:
    """How many letters from i and from j > i on (or before both) are equal, for all pairs at once."""
    n, total = len(names[0]), np.zeros(len(i), np.int64)
    for k in range(len(names) - 1, -1, -1):
        step = 1 << k
        a, b = (i - total - step, j - total - step) if backwards else (i + total, j + total)
        fits = (a >= 0) & (b + step <= n)
        fits[fits] = names[k][a[fits]] == names[k][b[fits]]
        total += fits * step
    return total


def _repetitive(letters: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as (start, end), in which each three words in a row occur three times or more in the text.

    No run reaches beyond one: its period fits four times, so any three words of it come at least three times.
    """
    kinds = int(letters.max(initial=0)) + 1
    pairs = np.unique(letters[:-1] * kinds + letters[1:], return_inverse=True)[1]
    _, triples, counts = np.unique(pairs[:-1] * kinds + letters[2:], return_inverse=True, return_counts=True)
    often = np.concatenate([[0], counts[triples] >= LEAST_REPEATS - 1, [0]])
    edges = np.flatnonzero(np.diff(often))
    return [(a, b + 2) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + 2 - a >= LEAST_WORDS]


def find_runs(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers, as (start, length, period) in this order.

    A run has its smallest period at least LEAST_REPEATS times and at least LEAST_WORDS words, and no neighbouring
    word continues it.
    """
    if len(letters) < LEAST_WORDS:
        return []
    runs: set[tuple[int, int, int]] = set()
    for first, end in _repetitive(letters):
        part = np.unique(letters[first:end], return_inverse=True)[1]
        names = _names(part)
        for order in (part, part.max() - part):
            period = np.array(lyndon_lengths(order.tolist()), np.int64)
            i = np.flatnonzero(np.arange(len(part)) + period < len(part))
            period = period[i]
            before, after = (_common(names, i, i + period, backwards) for backwards in (True, False))
            length = before + period + after
            long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            runs.update(zip((first + i - before)[long].tolist(), length[long].tolist(), period[long].tolist()))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _judge(text: str | None) -> tuple[list[dict[str, int]], str]:
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode("utf-8", "replace")


def periodic_runs(text: Column) -> Column:
    """Struct column with the ``runs`` of each whole text and ``collapsed``, its words without their repeats.

    Words lie between ASCII white space and are numbered from 0; runs come by start, then period. Of each run, only
    the words of its first period stay, unless another run repeats them. A null or blank text has no runs and
    collapses to an empty one.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(text) for text in texts], columns=["runs", "collapsed"])

    return judge(text)


def longest(runs: Column) -> Column:
    """The run with the most words (then the first, then that of the smallest period); null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
