"""Threshold joins of vectors, after L2AP: an index that leaves out what norms already rule out.

Dimensions are indexed in groups, those with the most weight first. The norm of a row's remaining
dimensions, times that of the query's, bounds what they can still add to the inner product. Once this
bound is below every query's threshold, the rest of the row stays out of the index. While partial
scores accumulate, pairs fall away whose sum and remaining norms can't reach the threshold. Only
the rows that some query still needs get whole inner products.
"""

from __future__ import annotations

import numpy as np

# Dimensions that are accumulated between two rounds of pruning.
GROUP = 8
# Relative allowance for rounding in the norms.
SLACK = 1e-9
# Scores of so many pairs are held at a time.
PAIRS_AT_ONCE = 1 << 21
# Each further round searches down to this share of the threshold before.
LOWER = 0.6
ROUNDS = 4


class NormIndex:
    """Inner products of queries with rows, as far as they reach each query's threshold."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.rest = _remaining_norms(self.rows)

    def scores(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of rows that may reach a threshold, ascending, and every query's score with them.

        A row that is left out scores below the threshold of every query.
        """
        queries = queries[:, self.order]
        query_rest = _remaining_norms(queries)
        groups = query_rest.shape[1] - 1
        needed = thresholds - SLACK * np.abs(thresholds)
        if len(self.rows) == 0 or (needed <= 0).any():
            # A pair without any indexed dimension in common may reach such a threshold.
            return np.arange(len(self.rows)), queries @ self.rows.T
        # From which group on the remaining norms keep a row below every threshold.
        with np.errstate(divide="ignore"):
            covered = (needed[:, None] / query_rest).min(axis=0)
        indexed = (self.rest >= covered).sum(axis=1)
        at = np.argsort(-indexed, kind="stable")
        at = at[: np.count_nonzero(indexed)]
        indexed = indexed[at]
        partial = np.zeros((len(queries), len(at)))
        for g in range(groups):
            dims = slice(g * GROUP, (g + 1) * GROUP)
            postings = np.searchsorted(-indexed, -g, side="left")
            partial[:, :postings] += queries[:, dims] @ self.rows[at[:postings], dims].T
            # Rows without postings here keep what they have, and all that their norms left open.
            left_open = self.rest[at, np.minimum(indexed, g + 1)]
            query_open = query_rest[:, np.minimum(indexed, g + 1)]
            alive = (partial + left_open * query_open >= needed[:, None]).any(axis=0)
            if not alive.all():
                at, indexed, partial = at[alive], indexed[alive], partial[:, alive]
        at = np.sort(at)
        return at, queries @ self.rows[at].T


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from each group of dimensions on, and 0 at the end."""
    groups = -(-vectors.shape[1] // GROUP)
    squares = np.zeros((len(vectors), groups * GROUP))
    squares[:, : vectors.shape[1]] = np.square(vectors)
    sums = squares.reshape(len(vectors), groups, GROUP).sum(axis=2)
    rest = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([rest, np.zeros((len(vectors), 1))], axis=1)) * (1 + SLACK)


def best_in_windows(
    index: NormIndex, queries: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int, excluded
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each query and window the ``wanted`` rows with the highest scores from ``low`` to ``high``.

    ``low`` and ``high`` are (queries, windows); a window with low above high is empty. Thresholds
    begin high and are lowered, for the queries whose windows aren't full yet, down to the lowest
    ``low``. Rows with equal scores come in their order in the index. ``excluded(queries)`` is a mask
    of the pairs that don't count. Returns parts of query, window, row and score.
    """
    found = []
    lowest = np.where(low <= high, low, np.inf).min(axis=1)
    reach = np.sqrt(np.square(queries).sum(axis=1)) * index.rest[:, 0].max(initial=0)
    highest = np.minimum(np.where(low <= high, high, -np.inf).max(axis=1), reach)
    step = max(1, PAIRS_AT_ONCE // max(1, len(index.rows)))
    open_queries = np.flatnonzero(np.isfinite(lowest) | (lowest == -np.inf))
    for turn in range(1, ROUNDS + 1):
        still_open = []
        for start in range(0, len(open_queries), step):
            some = open_queries[start : start + step]
            thresholds = lowest[some] if turn == ROUNDS else np.maximum(lowest[some], highest[some] * LOWER**turn)
            at, scores = index.scores(queries[some], thresholds)
            scores[excluded(some)[:, at]] = -np.inf
            # Scores under the threshold may be incomplete, so they don't fill a window yet.
            scores[scores < thresholds[:, None]] = -np.inf
            for i, q in enumerate(some):
                parts = [_highest(scores[i], low[q, w], high[q, w], wanted) for w in range(low.shape[1])]
                unfilled = (len(p) < wanted and low[q, w] <= high[q, w] and thresholds[i] > low[q, w] for w, p in enumerate(parts))
                if turn < ROUNDS and any(unfilled):
                    still_open.append(q)
                    continue
                for w, p in enumerate(parts):
                    found.append((np.full(len(p), q), np.full(len(p), w), at[p], scores[i, p]))
        open_queries = np.array(still_open, np.int64)
    return found


def _highest(scores: np.ndarray, low: float, high: float, wanted: int) -> np.ndarray:
    """Positions of the highest scores within the limits, the first of equals first."""
    inside = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -np.inf))
    if len(inside) > wanted:
        last = np.partition(scores[inside], len(inside) - wanted)[len(inside) - wanted]
        above = inside[scores[inside] > last]
        equal = inside[scores[inside] == last][: wanted - len(above)]
        inside = np.concatenate([above, equal])
    return inside[np.lexsort((inside, -scores[inside]))]
