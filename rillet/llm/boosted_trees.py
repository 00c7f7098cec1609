"""Gradient-boosted trees for two classes, with one-sided features.

Meant for tables of bounded size, such as statistics of labelled documents.
The trees are kept as flat arrays of nodes, so scoring many rows at once takes a
few array steps for each level.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

TREES = 60
DEPTH = 3
RATE = 0.2
#: Added to the curvature of a leaf; keeps leaves of few rows small.
SMOOTHING = 1.0
LEAST_ROWS = 5


class Trees(NamedTuple):
    """Nodes of all trees.  A row goes ``left`` of a node if its ``feature`` is at most
    the ``threshold``, else ``right``; a leaf leads to itself."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float


def log_odds(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """The log-odds of class 1 for each row of features."""
    node = np.repeat(trees.roots[None], len(rows), axis=0)
    for _ in range(DEPTH):
        goes_left = np.take_along_axis(rows, trees.feature[node], axis=1) <= trees.threshold[node]
        node = np.where(goes_left, trees.left[node], trees.right[node])
    return trees.start + trees.value[node].sum(axis=1)


def _best_split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, one_sided: Mapping[int, int],
                low: float, high: float) -> tuple | None:
    """(gain, feature, threshold, left value, right value) of the best allowed split."""
    best = None
    leaf = lambda s, c: np.clip(-s / (c + SMOOTHING), low, high)
    gain = lambda s, c, value: -(s * value + 0.5 * (c + SMOOTHING) * value ** 2)
    before = gain(slope.sum(), curve.sum(), leaf(slope.sum(), curve.sum()))
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature], kind="stable")
        at = rows[order, feature]
        s, c = np.cumsum(slope[order]), np.cumsum(curve[order])
        left, right = leaf(s[:-1], c[:-1]), leaf(s[-1] - s[:-1], c[-1] - c[:-1])
        gains = gain(s[:-1], c[:-1], left) + gain(s[-1] - s[:-1], c[-1] - c[:-1], right) - before
        place = np.arange(1, len(at))
        allowed = (at[1:] > at[:-1]) & (place >= LEAST_ROWS) & (len(at) - place >= LEAST_ROWS) \
            & (one_sided.get(feature, 0) * (right - left) >= 0)
        if allowed.any():
            i = int(np.argmax(np.where(allowed, gains, -np.inf)))
            if gains[i] > 1e-9 and (best is None or gains[i] > best[0]):
                best = (gains[i], feature, (at[i] + at[i + 1]) / 2, left[i], right[i])
    return best


def fit(rows: np.ndarray, labels: np.ndarray, one_sided: Mapping[int, int]) -> Trees:
    """Learn ``labels`` 0 and 1 from ``rows`` of finite features.

    ``one_sided`` maps a feature to 1 if the odds may only rise with it, or to -1
    if they may only fall.  A split that breaks this isn't made, and what lies
    below one of such a feature keeps to its side of the middle."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(labels), start)
    nodes, roots = [], []

    def grow(some: np.ndarray, value: float, low: float, high: float, depth: int) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, RATE * value])
        split = _best_split(rows[some], slope[some], curve[some], one_sided, low, high) if depth and len(some) else None
        if split is None:
            odds[some] += RATE * value
            return at
        _, feature, threshold, left, right = split
        side, middle = one_sided.get(feature, 0), (left + right) / 2
        goes_left = rows[some, feature] <= threshold
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[side]
        nodes[at][:4] = [feature, threshold, grow(some[goes_left], left, *bounds[0], depth - 1),
                         grow(some[~goes_left], right, *bounds[1], depth - 1)]
        return at

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = chance - labels, chance * (1 - chance)
        roots.append(grow(np.arange(len(labels)), 0.0, -np.inf, np.inf, DEPTH))
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature, threshold, left, right, value, start)
