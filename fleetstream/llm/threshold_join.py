"""All rows whose inner product with a query reaches a threshold.

An inverted index lists, for every dimension, the rows' values there. Lists leave
out a row's last dimensions as long as their norm alone can't carry any query over its
threshold. A search adds up partial scores list by list, drops the pairs that
the norms of the remaining dimensions can't lift to the threshold, and works the
rest out in full.
"""

from __future__ import annotations

import numpy as np

#: scores held at once while partial scores are added up
CELLS = 1 << 22
#: neighbouring dimensions whose lists have one length
STEP = 8
#: norms are rounded; bounds are widened by this share
SLACK = 1 + 1e-9


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every STEP-th dimension on, down to 0."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([tails, np.zeros((len(vectors), 1))]))


class ThresholdIndex:
    """Index of the rows of a matrix for thresholds of at least ``least`` for a query of length one."""

    def __init__(self, rows: np.ndarray, tails: np.ndarray, least: float):
        kept = (tails * SLACK >= least).sum(axis=1) if least > 0 else np.full(len(rows), tails.shape[1])
        kept = np.minimum(kept, tails.shape[1] - 1)
        self.order = np.argsort(-kept, kind="stable")
        self.kept = kept[self.order]
        self.rest = tails[self.order, self.kept]
        self.rows = rows
        steps = range(tails.shape[1] - 1)
        lengths = [int(np.searchsorted(-self.kept, -s)) for s in steps]  # rows that keep step s
        self.lists = [rows[self.order[:n], s * STEP:(s + 1) * STEP].T.copy() for s, n in zip(steps, lengths)]

    def search(self, queries: np.ndarray, tails: np.ndarray, thresholds: np.ndarray):
        """For parts of the queries: query, row and score of every pair that reaches the query's
        threshold. Pairs that only seemed to have a score of -inf."""
        block = max(1, CELLS // max(len(self.rows), 1))
        for at in range(0, len(queries), block):
            q, t = queries[at:at + block], thresholds[at:at + block, None]
            partial = np.zeros((len(q), len(self.rows)))
            for s, values in enumerate(self.lists):
                if values.shape[1]:
                    partial[:, :values.shape[1]] += q[:, s * STEP:(s + 1) * STEP] @ values
            partial += tails[at:at + block][:, self.kept] * self.rest * SLACK
            query, place = np.nonzero(partial >= t)
            yield query + at, self.order[place], self._scores(q, query, self.order[place], t[:, 0])

    def _scores(self, q: np.ndarray, query: np.ndarray, row: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Full scores, -inf for those below the threshold."""
        out = np.empty(len(query))
        for i in range(0, len(query), CELLS // 64):
            part = slice(i, i + CELLS // 64)
            out[part] = np.einsum("ij,ij->i", q[query[part]], self.rows[row[part]])
        return np.where(out >= t[query], out, -np.inf)
