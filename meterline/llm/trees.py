"""Gradient-boosted trees for 0/1 labels, fitted on a bounded sample and stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = 1e-6


@dataclass
class Forest:
    """Trees as arrays over all nodes. A leaf points to itself on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 per row: every row walks all trees one level at a time."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.base + self.value[at].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row."""
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48,
               min_rows: int = 20, ridge: float = 1.0, monotone: dict[int, int] | None = None) -> Forest:
    """Boosted trees under logistic loss, split on quantile bins.

    ``monotone`` maps a feature to 1 (the score never falls as it grows) or -1 (never rises). A
    split on such a feature must order its two sides that way, and each side's later values stay
    on their side of the midpoint, so the constraint holds for whole trees and for their sum.
    Without both labels in ``y`` the forest is one leaf that says what the labels say.
    """
    monotone = monotone or {}
    share = np.clip(y.mean() if len(y) else 0.5, _EPS, 1 - _EPS)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    codes = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)]
    margin = np.full(len(y), base)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        me = len(nodes)
        total_g, total_h = g[rows].sum(), h[rows].sum()
        value = float(np.clip(-total_g / (total_h + ridge), low, high))
        nodes.append([0, np.inf, me, me, value * rate])
        best = (1e-3, None)
        for f in range(x.shape[1]) if level < depth else ():
            code = codes[f][rows]
            size = len(cuts[f]) + 1
            gl = np.cumsum(np.bincount(code, g[rows], size))[:-1]
            hl = np.cumsum(np.bincount(code, h[rows], size))[:-1]
            nl = np.cumsum(np.bincount(code, minlength=size))[:-1]
            gr, hr = total_g - gl, total_h - hl
            vl, vr = np.clip(-gl / (hl + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
            gain = -(gl * vl + (hl + ridge) * vl ** 2 / 2) - (gr * vr + (hr + ridge) * vr ** 2 / 2)
            gain += total_g * value + (total_h + ridge) * value ** 2 / 2
            ok = (nl >= min_rows) & (len(rows) - nl >= min_rows) & (monotone.get(f, 0) * (vr - vl) >= 0)
            if ok.any() and (k := int(np.argmax(np.where(ok, gain, -np.inf)))) is not None and gain[k] > best[0]:
                best = (float(gain[k]), (f, k, (vl[k] + vr[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            side = codes[f][rows] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[monotone.get(f, 0)]
            left = grow(rows[side], g, h, level + 1, *bounds[0])
            right = grow(rows[~side], g, h, level + 1, *bounds[1])
            nodes[me][:4] = [f, float(cuts[f][k]), left, right]
        return me

    both = len(y) and 0 < y.mean() < 1
    for _ in range(trees if both else 0):
        p = 1 / (1 + np.exp(-margin))
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -4.0, 4.0))
        margin = margin + _flat(nodes, [first], 0.0, depth).margin(x)
    if not roots:
        nodes.append([0, np.inf, 0, 0, 0.0])
        roots.append(0)
    return _flat(nodes, roots, base, depth)


def _flat(nodes: list, roots: list[int], base: float, depth: int) -> Forest:
    a = np.array(nodes, np.float64)
    return Forest(a[:, 0].astype(np.int64), a[:, 1], a[:, 2].astype(np.int64), a[:, 3].astype(np.int64), a[:, 4],
                  np.array(roots), base, depth)
