"""T-occurrence search over the sets within a single task.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). To find the sets that appear in at least T of a query's posting
lists, all but the longest lists are merged with a heap. Each candidate that occurs often enough is
then looked up in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from strongroom.llm.ragged import RaggedArray, is_run_start, run_offsets
from strongroom.llm.words import mix64

# The paper's coefficient for the cost of a binary search relative to a merge step.
_PROBE_COST_FACTOR = 0.0085


class SetIndex:
    """An inverted index for finding sets that meet a Jaccard similarity threshold.

    Set ids start at 0. Elements that occur in exactly the same sets share one posting list,
    weighted by the number of elements. Near-duplicates therefore need only a few lists,
    regardless of their size.
    """

    def __init__(self, sets: RaggedArray, threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = sets.lengths()
        order = np.argsort(sets.values, kind="stable")
        postings = RaggedArray(
            sets.owners()[order], run_offsets(is_run_start(sets.values[order]))
        )
        list_hashes = RaggedArray(mix64(postings.values), postings.offsets).sums()
        _, distinct, weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        lengths = postings.lengths()[distinct]
        longest_first = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths > 1)
        ]
        self._lists = postings.take(distinct[longest_first])
        self._weights = weights[longest_first]

        set_ids = self._lists.values
        list_ids = self._lists.owners()
        self._postings = list_ids * len(sets) + set_ids
        lists_by_set = list_ids[np.argsort(set_ids, kind="stable")]
        self._lists_of = RaggedArray.of_lengths(
            lists_by_set, np.bincount(set_ids, minlength=len(sets))
        )
        self._shared = RaggedArray(
            self._weights[lists_by_set], self._lists_of.offsets
        ).sums()

    def search(self, query: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each candidate that is similar to ``query``.

        ``candidates`` must contain set ids in ascending order.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        required = -(
            -numerator * (self._sizes + self._sizes[query]) // (numerator + denominator)
        )
        eligible = candidates[
            np.minimum(self._shared[candidates], self._shared[query])
            >= required[candidates]
        ]
        if not len(eligible):
            return
        min_overlap = int(required[eligible].min())
        list_ids = self._lists_of[query]
        max_long_weight = min_overlap / (
            _PROBE_COST_FACTOR * math.log2(len(self._lists[list_ids[0]])) + 1
        )
        n_long = np.searchsorted(np.cumsum(self._weights[list_ids]), max_long_weight)
        long_lists = list_ids[:n_long]
        short_lists = list_ids[n_long:]
        long_weights = self._weights[long_lists]
        for set_id, count in self._merge_skip(
            short_lists, min_overlap - int(long_weights.sum()), eligible
        ):
            probes = long_lists * len(self._sizes) + set_id
            hits = (
                self._postings.take(self._postings.searchsorted(probes), mode="clip")
                == probes
            )
            if (overlap := count + int(long_weights[hits].sum())) >= required[set_id]:
                yield set_id, overlap

    def components(self, initial_roots: np.ndarray) -> np.ndarray:
        """Return the minimum id in each set's connected component, starting from ``initial_roots``.

        Each search skips sets already connected to the query, so a cluster of near-duplicates
        costs one edge per member rather than one per pair.
        """
        roots = initial_roots.copy()
        for query in range(len(roots)):
            candidates = np.flatnonzero(roots[:query] != roots[query])
            while len(candidates) and (
                match := next(self.search(query, candidates), None)
            ):
                low, high = sorted(roots[[match[0], query]])
                roots[roots == high] = low
                candidates = candidates[
                    (candidates > match[0]) & (roots[candidates] != low)
                ]
        return roots

    def _merge_skip(
        self, list_ids: np.ndarray, min_weight: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, weight)`` for candidates whose total list weight reaches ``min_weight``.

        Lists are popped from the heap until their combined weight reaches ``min_weight``. No set id
        below the head of the last popped list can qualify, so all popped lists skip ahead to it.
        """
        set_ids = memoryview(self._lists.values)
        targets = memoryview(candidates)
        cursors = self._lists.starts[list_ids].tolist()
        ends = self._lists.ends[list_ids].tolist()
        weights = self._weights[list_ids].tolist()
        heap: list[tuple[int, int]] = []
        popped, head = list(range(len(list_ids))), 0
        while (target_index := bisect_left(targets, head)) < len(targets):
            target = targets[target_index]
            while heap and heap[0][0] < target:
                popped.append(heappop(heap)[1])
            for i in popped:
                cursors[i] = bisect_left(set_ids, target, cursors[i], ends[i])
                if cursors[i] < ends[i]:
                    heappush(heap, (set_ids[cursors[i]], i))
            popped, total_weight = [], 0
            while heap and (total_weight < min_weight or heap[0][0] == target):
                head, i = heappop(heap)
                popped.append(i)
                total_weight += weights[i]
            if total_weight < min_weight:
                return
            if head == target:
                yield target, total_weight
                head += 1
