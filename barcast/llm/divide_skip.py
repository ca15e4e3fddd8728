"""T-occurrence search in the inverted index of one block of shingle sets (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from barcast.llm.arrays import run_start_mask

# Coefficient from the paper: the cost of one binary search step relative to one merge step.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to a posting list: the ascending ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.size = len(sets)
        shingles = np.concatenate(sets)
        order = shingles.argsort(kind="stable")
        is_list_start = run_start_mask(shingles[order])
        self.shingles = shingles[order[is_list_start]]
        self.bounds = np.append(np.flatnonzero(is_list_start), len(order))
        self.postings = np.repeat(
            np.arange(self.size), [len(shingle_set) for shingle_set in sets]
        )[order]
        # Encode (list id, set id) as one sorted composite key, so a single call can probe many lists.
        self.entries = (is_list_start.cumsum() - 1) * self.size + self.postings

    def search(
        self, query: np.ndarray, min_overlap: int, next_candidate: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each candidate sharing at least ``min_overlap`` shingles with the query.

        DivideSkip excludes the longest posting lists from the merge. A set in too few short lists cannot reach
        the threshold, so only the merge results are probed in the long lists. ``next_candidate`` returns the
        first candidate set id at or after its argument, or ``size`` if there is none.
        """
        if next_candidate(0) >= self.size:
            return
        list_ids = self.shingles.searchsorted(query)
        list_ids = list_ids[self.shingles.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        n_long_lists = min(
            min_overlap - 1, int(min_overlap / (PROBE_COST * log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[lengths.argsort()], [len(list_ids) - n_long_lists]
        )
        for set_id, occurrences in self._merge_skip(
            short_lists, min_overlap - n_long_lists, next_candidate
        ):
            probe_keys = long_lists * self.size + set_id
            found = (
                self.entries.take(self.entries.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            if (overlap := occurrences + np.count_nonzero(found)) >= min_overlap:
                yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, next_candidate: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, occurrence count) for each candidate in at least ``min_count`` of the posting lists."""
        postings = memoryview(self.postings)
        ranges = zip(
            self.bounds[list_ids].tolist(),
            self.bounds[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(postings[pos], pos, end) for pos, end in ranges]
        heapify(heap)
        while len(heap) >= min_count:
            # No set id below the min_count-th smallest list head can appear in enough lists.
            popped = [heappop(heap) for _ in range(min_count)]
            target = next_candidate(popped[-1][0])
            if target == popped[0][0]:
                while heap and heap[0][0] == target:
                    popped.append(heappop(heap))
                yield target, len(popped)
                target = next_candidate(target + 1)
            if target >= self.size:
                return
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
