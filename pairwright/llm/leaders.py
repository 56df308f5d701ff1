"""Track the top-k candidates of many queries within a task, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pairwright.llm.batches import positions_in_runs

_PAIRS_PER_FETCH = 2048


class TopKCandidates:
    """The ``k`` lowest-cost candidates per query, sorted by cost with ties broken by row.

    Entry ``i`` pairs query ``askers[i]`` with candidate ``rows[i]`` at cost ``costs[i]``. ``worst`` is
    the maximum cost each query still accepts. It stays at the query's initial threshold (NaN means
    unbounded) until ``k`` candidates have met it.
    """

    def __init__(self, k: int, cost_thresholds: np.ndarray, cost_dtype: type):
        self._k = k
        self.worst = np.where(np.isnan(cost_thresholds), np.inf, cost_thresholds)
        self.askers = self.rows = np.empty(0, np.int64)
        self.costs = np.empty(0, cost_dtype)

    def offer(
        self, query_indices: np.ndarray, rows: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidates into each query's top k. They must not have been passed in before."""
        eligible = costs <= self.worst[query_indices]
        query_indices = np.append(self.askers, query_indices[eligible])
        rows = np.append(self.rows, rows[eligible])
        costs = np.append(self.costs, costs[eligible])
        order = np.lexsort((rows, costs, query_indices))
        ranks = positions_in_runs(np.bincount(query_indices))
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.askers, self.rows, self.costs = (
            query_indices[top_k],
            rows[top_k],
            costs[top_k],
        )
        self.worst[query_indices[kth]] = costs[kth]


def iter_candidate_pairs(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of true entries, in batches small enough to fetch their vectors."""
    flat_indices = np.flatnonzero(mask)
    for start in range(0, len(flat_indices), _PAIRS_PER_FETCH):
        yield np.divmod(flat_indices[start : start + _PAIRS_PER_FETCH], mask.shape[1])
