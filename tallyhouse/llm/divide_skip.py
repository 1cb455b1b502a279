"""T-occurrence search: find the sets that contain at least T of a query's elements.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient merging and filtering
algorithms for approximate string searches" (2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's mu: probe cost relative to a merge step. Low because probes are vectorized.
_PROBE_COST = 0.001


class InvertedIndex:
    """Inverted index over a bounded block of sets, identified by zero-based position.

    Elements that occur in exactly the same sets share one posting list, weighted by how many of
    them the query contains. The cost for near-duplicates therefore scales with their differences
    rather than their length.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self._holders = np.arange(len(sets)).repeat([len(s) for s in sets])[order]
        self._elements, self._starts, self._lengths = np.unique(
            elements[order], return_index=True, return_counts=True
        )
        set_hashes = np.random.PCG64(0).random_raw(len(sets))
        list_hashes = np.add.reduceat(set_hashes[self._holders], self._starts)
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._list_of = first_indices[inverse]
        list_ids = np.arange(len(self._elements)).repeat(self._lengths)
        self._entries = list_ids * self._n_sets + self._holders

    def search(
        self, query: np.ndarray, min_overlap: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of ``eligible`` sets with at least ``min_overlap`` query elements.

        The longest posting lists, with a combined weight below ``min_overlap``, cannot produce a
        match alone. Only the other lists are merged; the long ones are probed for each candidate.
        """
        positions = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        hits = positions[self._elements[positions] == query]
        if len(hits) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids, weights = np.unique(self._list_of[hits], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        long_budget = min_overlap / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(long_budget, min_overlap - 1), side="right"
        )

        short_lists = [
            self._eligible_holders(list_id, eligible) for list_id in list_ids[n_long:]
        ]
        merged = merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            min_overlap - int(weights[:n_long].sum()),
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        probe_keys = list_ids[:n_long, None] * self._n_sets + candidates
        probes = np.searchsorted(self._entries, probe_keys).clip(
            max=len(self._entries) - 1
        )
        overlaps = overlaps + weights[:n_long] @ (self._entries[probes] == probe_keys)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _eligible_holders(self, list_id: int, eligible: np.ndarray) -> list[int]:
        set_ids = self._holders[
            self._starts[list_id] : self._starts[list_id] + self._lengths[list_id]
        ]
        return set_ids[eligible[set_ids]].tolist()


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted ``lists``, yielding (value, total list weight) for totals reaching ``min_weight``.

    When the smallest value misses the threshold, more lists are popped from the heap as long as the
    popped weight stays below ``min_weight``. All popped lists can then skip to the new heap top.
    """
    heap = [(values[0], list_id) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while heap:
        value, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == value:
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            yield value, weight
            target = value + 1
        else:
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            if not heap:
                return
            target = heap[0][0]
        for list_id in popped:
            position = bisect_left(lists[list_id], target)
            if position < len(lists[list_id]):
                heappush(heap, (lists[list_id][position], list_id))
