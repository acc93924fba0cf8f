"""Small gradient-boosted tree classifier with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class Forest:
    """Node arrays of all trees. A leaf has itself as both children, so every walk takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of a feature matrix."""
        total = np.full(len(rows), self.start)
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[np.arange(len(rows)), self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, target: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, least: int = 20, ridge: float = 1.0) -> Forest:
    """Fit on a feature matrix and 0/1 targets with the logistic loss.

    ``monotone`` has +1 for a feature that may only raise the probability, -1 for one that may only lower it,
    else 0. A split that breaks this is not taken, and the midpoint of its two values bounds all nodes below.
    Without rows, or with one class only, the forest returns the (smoothed) share of class 1.
    """
    nodes: list[list[float]] = []
    roots: list[int] = []
    share = (target.sum() + 0.5) / (len(target) + 1)
    start = float(np.log(share / (1 - share)))
    if not len(target) or target.min() == target.max():
        trees = 0
    cuts = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, _BINS)[1:-1])) if trees else np.empty(0)
            for k in range(rows.shape[1])]
    bins = np.stack([np.searchsorted(cut, rows[:, k]) for k, cut in enumerate(cuts)], axis=1)
    margin = np.full(len(target), start)

    def grow(own: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[own].sum(), weight[own].sum()
        here = len(nodes)
        value = float(np.clip(g / (h + ridge), low, high))
        nodes.append([0, 0.0, here, here, rate * value])
        best = (1e-6, -1, -1, 0.0, 0.0)
        for k, cut in enumerate(cuts if level < depth and len(own) >= 2 * least else []):
            at = bins[own, k]
            size = len(cut) + 1
            gl, hl, nl = (np.cumsum(np.bincount(at, w, size))[:-1] for w in (gradient[own], weight[own], None))
            vl = np.clip(gl / (hl + ridge), low, high)
            vr = np.clip((g - gl) / (h - hl + ridge), low, high)
            gain = sum(2 * v * a - v * v * (b + ridge) for v, a, b in ((vl, gl, hl), (vr, g - gl, h - hl)))
            gain = gain - (2 * value * g - value * value * (h + ridge))
            gain[(nl < least) | (len(own) - nl < least) | ((vr - vl) * monotone[k] < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                b = int(gain.argmax())
                best = (gain[b], k, b, vl[b], vr[b])
        _, k, b, vl, vr = best
        if k >= 0:
            middle = (vl + vr) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            (ll, lh), (rl, rh) = bounds[int(monotone[k])]
            goes_left = bins[own, k] <= b
            left = grow(own[goes_left], gradient, weight, level + 1, ll, lh)
            right = grow(own[~goes_left], gradient, weight, level + 1, rl, rh)
            nodes[here][:4] = [k, float(cuts[k][b]), left, right]
        return here

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(target)), target - chance, chance * (1 - chance), 0, -8.0, 8.0))
        feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes))
        step = Forest(np.array(roots[-1:]), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth, 0.0)
        chance = np.clip(step.probability(rows), 1e-12, 1 - 1e-12)
        margin += np.log(chance / (1 - chance))
    feature, threshold, left, right, value = (np.array(x) for x in zip(*(nodes or [[0, 0.0, 0, 0, 0.0]])))
    return Forest(np.array(roots, int), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth, start)
