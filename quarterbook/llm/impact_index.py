"""An impact-ordered index over one shard of integer vectors, searched score-at-a-time (Anh and Moffat, 2006)."""

import numpy as np

# Fractions of a query's postings after which the search checks score bounds for early termination.
_BOUND_CHECK_FRACTIONS = np.array([0.25, 0.5, 0.625, 0.75, 0.875])
# Stop once the candidates are pruned to this fraction of the shard. Above it, scanning is cheaper than rescoring.
_RESCORE_FRACTION = 0.05


class ImpactIndex:
    """An inverted index from each dimension to its non-zero rows, segmented by quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int = 24):
        self._ids, self._vectors = ids, vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        step = np.abs(values).max(initial=0) // levels + 1
        segments = (
            dimensions * (2 * levels + 1)
            + levels
            + np.sign(values) * (np.abs(values) // step + 1)
        )
        order = np.argsort(segments, kind="stable")
        _, starts, self._sizes = np.unique(
            segments[order], return_index=True, return_counts=True
        )
        # Store segments as bytes, which are much faster to concatenate than arrays.
        self._postings = np.array(
            [segment.tobytes() for segment in np.split(rows[order], starts[1:])], object
        )
        self._dimensions = dimensions[order][starts]
        self._lowest, self._highest = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        self.postings_read = self.rows_rescored = 0

    def search(
        self, query: np.ndarray, k: int, own_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact inner products, excluding ``own_id`` and breaking ties by lowest id."""
        eligible = np.flatnonzero(self._ids != own_id)
        candidates = (
            eligible
            if len(eligible) <= k
            else self._possible_members(query, k, eligible)
        )
        self.rows_rescored += len(candidates)
        ids = self._ids[candidates]
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows that cannot be pruned from the top ``k``.

        A row's score is bounded above by the maximum impacts of its scanned segments plus the largest unread impact
        in each dimension. The pruning threshold is the lowest exact score of the ``k`` rows with the highest bounds.
        """
        weights = query[self._dimensions]
        impacts = np.maximum(weights * self._lowest, weights * self._highest)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        unread_impacts = np.maximum(impacts, 0)
        split_indices = np.cumsum(self._sizes[order]).searchsorted(
            _BOUND_CHECK_FRACTIONS * self._sizes[order].sum()
        )

        accumulators = np.zeros(len(self._ids), np.int64)
        candidates = eligible
        for segments in filter(len, np.split(order, split_indices)):
            postings = np.frombuffer(
                b"".join(self._postings[segments].tolist()), np.intp
            )
            np.add.at(
                accumulators,
                postings,
                np.repeat(impacts[segments], self._sizes[segments]),
            )
            self.postings_read += len(postings)

            unread_impacts[segments] = 0
            max_unread_impacts = np.zeros(len(query), np.int64)
            np.maximum.at(max_unread_impacts, self._dimensions, unread_impacts)
            upper_bounds = accumulators[candidates] + max_unread_impacts.sum()
            top_k = candidates[np.argpartition(upper_bounds, -k)[-k:]]
            candidates = candidates[
                upper_bounds >= (self._vectors[top_k] @ query).min()
            ]
            if len(candidates) <= k + _RESCORE_FRACTION * len(eligible):
                break
        return candidates
