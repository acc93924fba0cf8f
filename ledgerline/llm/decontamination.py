"""Benchmark decontamination: greedy string tiling between documents and test items.

Documents that share a run of LEAST_MATCH words with an item are candidates for it. For each candidate, the
longest matches that do not overlap are marked again and again, found by running Karp-Rabin hashes, until none of
LEAST_MATCH words is left. The share of the item's words that the marked tiles cover decides; since tiles may lie
in any order, a passage with its sentences rearranged is caught as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import window_hashes, word_hashes

LEAST_MATCH = 5
# Share of an item's words that a document must hold.
LEAST_COVERAGE = 0.5
# Bytes of item text that are sent to the tasks at a time; larger benchmarks are searched block by block.
BLOCK_BYTES = 16 << 20
_FLAGS = 1 << 20
# A-Z in lower case; ASCII punctuation separates words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Seeds:
    """The items of a block and where each of their runs of LEAST_MATCH words occurs."""

    ids: list[int | None]
    items: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    flags: np.ndarray


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text without case and ASCII punctuation; none for a null text."""
    return word_hashes(text.encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else [])


def tiles(document: np.ndarray, item: np.ndarray, least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in document, start in item, words)``, the longest first, none overlapping another."""
    free_document, free_item = np.ones(len(document), bool), np.ones(len(item), bool)
    found: list[tuple[int, int, int]] = []

    def whole(free: np.ndarray, size: int) -> np.ndarray:
        used = np.concatenate([[0], np.cumsum(~free)])
        return used[size:] == used[:-size]

    size = len(item)
    while size >= least:
        at: dict[int, list[int]] = {}
        hashes = window_hashes(item, size)
        for i in np.flatnonzero(whole(free_item, size)).tolist():
            at.setdefault(int(hashes[i]), []).append(i)
        hashes = window_hashes(document, size)
        matches = []
        if at and len(hashes):
            for d in np.flatnonzero(np.isin(hashes, np.fromiter(at, np.uint64, len(at))) & whole(free_document, size)).tolist():
                for i in at[int(hashes[d])]:
                    if d and i and free_document[d - 1] and free_item[i - 1] and document[d - 1] == item[i - 1]:
                        continue  # part of the match that starts a word earlier
                    end = size
                    while (d + end < len(document) and i + end < len(item) and free_document[d + end] and free_item[i + end]
                           and document[d + end] == item[i + end]):
                        end += 1
                    matches.append((-end, i, d))
        marked = cut = False
        for end, i, d in sorted(matches):
            if free_document[d : d - end].all() and free_item[i : i - end].all():
                free_document[d : d - end] = free_item[i : i - end] = False
                found.append((d, i, -end))
                marked = True
            else:
                cut = True
        if not (marked and cut):  # what a tile has cut off may still be long enough
            size = max(least, size // 2) if size > least else 0
    return found


def _seeds(rows: list) -> Seeds:
    ids, items = [row["item_id"] for row in rows], [plain_words(row["text"]) for row in rows]
    windows = [window_hashes(item, LEAST_MATCH) for item in items]
    hashes = np.concatenate([np.empty(0, np.uint64), *windows])
    owners = np.repeat(np.arange(len(items)), [len(w) for w in windows])
    order = np.lexsort((owners, hashes))
    flags = np.zeros(_FLAGS, bool)
    flags[hashes & np.uint64(_FLAGS - 1)] = True
    return Seeds(ids, items, hashes[order], owners[order], flags)


def _candidates(windows: np.ndarray, seeds: Seeds) -> list[int]:
    """Items that share a seed with a document."""
    hits = np.unique(windows[seeds.flags[windows & np.uint64(_FLAGS - 1)]])
    ranges = zip(np.searchsorted(seeds.hashes, hits, "left").tolist(), np.searchsorted(seeds.hashes, hits, "right").tolist())
    return sorted({int(owner) for start, end in ranges for owner in seeds.owners[start:end]})


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item, one row per document row and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words``, ``coverage`` and the ``tiles``. Null and
    empty texts leak nothing; items of fewer than LEAST_MATCH words are too short to tell and are not searched.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    context = docs.sparkSession.sparkContext

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = context.broadcast(_seeds(rows))

        def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seeds = shared.value
            for frame in frames:
                out = []
                for doc_id, text in zip(frame["doc_id"], frame["text"]):
                    words = plain_words(text)
                    for k in _candidates(window_hashes(words, LEAST_MATCH), seeds):
                        found = tiles(words, seeds.items[k])
                        covered, size = sum(n for _, _, n in found), len(seeds.items[k])
                        if covered >= coverage * size:
                            out.append((doc_id, seeds.ids[k], size, covered, covered / size,
                                        [{"doc_word": d, "item_word": i, "words": n} for d, i, n in found]))
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            scan, "doc_id long, item_id long, item_words int, covered_words int, coverage double, "
            "tiles array<struct<doc_word: int, item_word: int, words: int>>")

    return reduce(DataFrame.union, map(search, range(blocks)))
