"""Packing of tokenized documents into training sequences of a fixed window.

Each document is cut into full windows and a rest. Only the histogram of rest lengths reaches the driver. There,
combinations of up to three lengths that fill a window exactly are enumerated, non-negative least squares finds
how often to repeat each, and the rounded counts become slots. The rests that no combination takes are packed
greedily, end to end, and cut at the window's edge, so only the very last sequence can have padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.joins import bounded_broadcast

WINDOW = 1024


@dataclass(frozen=True)
class Slots:
    """Where the rests of each length go, in runs of equal treatment.

    Run r takes the rests of length ``length[r]`` from rank ``first[r]`` on. Rest ``first[r] + k`` starts at
    ``position[r] + k * stride[r]``, counted in tokens over all sequences of rests.
    """

    length: np.ndarray
    first: np.ndarray
    position: np.ndarray
    stride: np.ndarray


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to three lengths (0: none) with rests in the histogram that together fill the window."""
    lengths = np.flatnonzero(histogram)
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = window - a - b
    fits = (c == 0) | ((c >= b) & (histogram[np.clip(c, 0, window - 1)] > 0))
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(rows: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the uses match the histogram.

    Accelerated projected gradient; each column of the problem has at most three entries.
    """
    x = y = np.zeros(len(rows))
    used = lambda v: np.bincount(rows.ravel(), np.repeat(v, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    rate = 1 / max(1.0, float(np.linalg.norm(used(used(np.ones(len(rows)))[rows].sum(axis=1))) / max(np.linalg.norm(used(np.ones(len(rows)))), 1)))
    momentum = 1.0
    for _ in range(steps):
        miss = used(y) - histogram
        miss[0] = 0
        following = np.maximum(0, y - rate * miss[rows].sum(axis=1))
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = following + (momentum - 1) / next_momentum * (following - x)
        x, momentum = following, next_momentum
    return x


def plan(histogram: np.ndarray, window: int = WINDOW) -> Slots:
    """Slots for all rests; ``histogram[n]`` is the number of rests of n tokens, with none of 0."""
    left = histogram.astype(np.int64)
    taken = np.zeros(window, np.int64)
    runs: list[tuple[int, int, int, int]] = []
    position = 0
    rows = combinations(histogram, window)
    wished = np.rint(repeat_counts(rows, histogram.astype(float))).astype(np.int64) if len(rows) else []
    for k in np.argsort(-np.asarray(wished), kind="stable"):
        parts = [n for n in rows[k].tolist() if n]
        times = min([int(wished[k]), *(int(left[n]) // parts.count(n) for n in parts)])
        offset = 0
        for n in parts if times > 0 else []:
            runs.append((n, int(taken[n]), position + offset, window))
            taken[n] += times
            left[n] -= times
            offset += n
        position += max(times, 0) * window
    for n in np.flatnonzero(left)[::-1].tolist():
        runs.append((n, int(taken[n]), position, n))
        position += n * int(left[n])
    return Slots(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def tokenize(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]], end: int, window: int) -> DataFrame:
    """Every row's ids, and its place among the rows of its task: full windows before it, and its rest's rank."""
    close = np.array([end], "<u4").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, shard = encode(), TaskContext.get().partitionId()
        ranks = np.zeros(window, np.int64)
        full = 0
        for frame in frames:
            for start in range(0, len(frame), 256):
                out = []
                for text in frame["text"].iloc[start : start + 256]:
                    ids = np.frombuffer((to_ids(text) if text else b"") + close, "<u4")
                    rest = len(ids) % window
                    out.append((ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes(), len(ids), shard, full, rest, int(ranks[rest])))
                    full += len(ids) // window
                    ranks[rest] += 1
                yield pd.DataFrame(out, columns=["ids", "doc_tokens", "shard", "full_before", "rest", "rank"]).assign(
                    doc_id=frame["doc_id"].iloc[start : start + 256].to_numpy())

    return docs.mapInPandas(run, "doc_id long, ids binary, doc_tokens long, shard int, full_before long, rest int, rank long")


def pack(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]], end: int = 0, window: int = WINDOW) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id`` long, ``text``) into sequences of at most ``window`` tokens.

    ``encode`` runs once per task and returns a function from a text to its ids (little-endian unsigned 32-bit).
    The id ``end`` closes each document; a null or empty text is that id alone. Repeated rows are packed as often
    as they occur. Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (binary), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Pieces fill a sequence
    without gaps; all sequences but the last are full.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = staged(tokenize(docs, encode, end, window), "tokens")
    counts = staged(table.groupBy("shard", "rest").agg(F.count("*").alias("n"), F.sum((F.col("doc_tokens") / window).cast("long")).alias("full")), "lengths")
    histogram = np.zeros(window, np.int64)
    for row in counts.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect():
        histogram[row["rest"]] = row["n"]
    # Ranks and full windows become global by adding what earlier tasks have; each sum runs over tasks, not rows.
    before = "over (partition by {} order by shard rows between unbounded preceding and 1 preceding)"
    ranks = counts.select("shard", "rest", F.expr(f"coalesce(sum(n) {before.format('rest')}, 0)").alias("earlier"))
    full = counts.groupBy("shard").agg(F.sum("full").alias("full")).select(
        "shard", F.expr(f"coalesce(sum(full) {before.format('0')}, 0)").alias("full_earlier"))
    starts = ranks.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("rest", "earlier"))).alias("earlier")).join(full, "shard")
    windows = counts.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast(plan(histogram, window))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots: Slots = shared.value
        for frame in frames:
            out = []
            for doc_id, ids, total, before, rest, rank in frame[["doc_id", "ids", "doc_tokens", "first_window", "rest", "rank"]].itertuples(index=False):
                ids = np.frombuffer(ids, f"<u{len(ids) // total}").astype("<u4").tobytes()
                pieces = [(k * window, window, before + k, 0) for k in range(total // window)]
                start, at = total - rest, 0
                if rest:
                    run = np.searchsorted(slots.length, rest), np.searchsorted(slots.length, rest, "right")
                    run = run[0] + np.searchsorted(slots.first[run[0] : run[1]], rank, "right") - 1
                    at = int(slots.position[run] + (rank - slots.first[run]) * slots.stride[run])
                while start < total:
                    length = min(total - start, window - at % window)
                    pieces.append((start, length, windows + at // window, at % window))
                    start, at = start + length, at + length
                out += [(doc_id, start, length, ids[4 * start : 4 * (start + length)], total, sequence, offset)
                        for start, length, sequence, offset in pieces]
                if len(out) >= 4096:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    placed = table.join(bounded_broadcast(starts), "shard").select(
        "doc_id", "ids", "doc_tokens", (F.col("full_before") + F.col("full_earlier")).alias("first_window"), "rest",
        (F.col("rank") + F.element_at("earlier", F.col("rest"))).alias("rank"))
    return placed.mapInPandas(place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
