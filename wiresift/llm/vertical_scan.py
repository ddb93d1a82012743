"""Branch and bound on vertically decomposed data (de Vries, Mamoulis, Nes and Kersten, SIGMOD 2002).

A block of integer vectors is stored in column-major order. A query scans the columns in descending order of its
component magnitudes and accumulates a partial inner product per candidate. The contribution of each unread column is
bounded by its minimum and maximum times the query's component. Every few columns, these bounds prune the rows that can
no longer reach the top k of any score window, and later columns are read only for the remaining rows.
"""

from collections.abc import Sequence

import numpy as np

_PRUNING_STEPS = 8

# An inclusive (min, max) score range.
Window = tuple[float, float]


def select_exact_dtype(rows: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every sum and difference of these vectors' products."""
    max_magnitude = (
        4.0 * np.abs(queries).max(axis=0) @ np.abs(rows).max(axis=0).astype(float)
    )
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )


class ColumnBlock:
    """A column-major matrix with per-column min and max. `cells_read` counts the values scanned by searches."""

    def __init__(self, rows: np.ndarray):
        self._columns = np.ascontiguousarray(rows.T)
        self._extremes = np.stack(
            [self._columns.min(axis=1), self._columns.max(axis=1)]
        )
        self.cells_read = 0

    def best_within(
        self, query: np.ndarray, row_mask: np.ndarray, windows: Sequence[Window], k: int
    ) -> list[list[tuple[int, int]]]:
        """Return, per window, the index and score of the top `k` rows in `row_mask`. Ties go to the lower index."""
        rows, scores = self._survivors(query, row_mask, windows, k)
        results = []
        for low, high in windows:
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            results.append(
                list(zip(rows[top_k].tolist(), scores[top_k].tolist(), strict=True))
            )
        return results

    def _survivors(
        self, query: np.ndarray, row_mask: np.ndarray, windows: Sequence[Window], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the rows that remain after pruning."""
        scan_order = np.argsort(-np.abs(query), kind="stable")[
            : np.count_nonzero(query)
        ]
        gain_bounds = np.sort(self._extremes * query, axis=0)
        min_gain, max_gain = gain_bounds.sum(axis=1)
        rows = np.flatnonzero(row_mask)
        step = max(1, -(-len(scan_order) // _PRUNING_STEPS))
        scores = np.zeros(len(rows), query.dtype)
        for columns in (
            scan_order[start : start + step]
            for start in range(0, len(scan_order), step)
        ):
            scores += self._products(query, columns, rows)
            min_gain, max_gain = (min_gain, max_gain) - gain_bounds[:, columns].sum(
                axis=1
            )
            if not (
                is_candidate := _candidate_mask(scores, min_gain, max_gain, windows, k)
            ).all():
                rows = rows[is_candidate]
                scores = scores[is_candidate]
        return rows, scores.astype(np.int64)

    def _products(
        self, query: np.ndarray, columns: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the partial inner products of `query` with `rows` over `columns`.

        While many rows remain, scanning whole columns is faster than gathering individual values.
        """
        if 4 * len(rows) > self._columns.shape[1]:
            values = self._columns[columns]
            products = (query[columns] @ values)[rows]
        else:
            values = self._columns.take(
                columns[:, None] * self._columns.shape[1] + rows
            )
            products = query[columns] @ values
        self.cells_read += values.size
        return products


def _candidate_mask(
    scores: np.ndarray,
    min_gain: float,
    max_gain: float,
    windows: Sequence[Window],
    k: int,
) -> np.ndarray:
    """Return a mask of the partial scores that can still reach some window's top `k`.

    The unread columns add between `min_gain` and `max_gain` to each score.
    """
    is_candidate = np.zeros(len(scores), bool)
    for low, high in windows:
        if high - low >= max_gain - min_gain:
            # Once k rows are guaranteed to end inside the window, the rest must be able to reach the kth best of them.
            guaranteed = scores[
                (scores >= low - min_gain) & (scores <= high - max_gain)
            ]
            low = (
                np.partition(guaranteed, -k)[-k] + min_gain
                if len(guaranteed) >= k
                else low
            )
        is_candidate |= (scores >= low - max_gain) & (scores <= high - min_gain)
        if is_candidate.all():
            break
    return is_candidate
