"""T-occurrence search: find the records that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008), over the posting lists of a single join block.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from shopspan.llm.batches import sizes_to_offsets, sizes_to_group_ids

# Cost of a binary search step relative to merging, taken from the paper.
_MU = 0.0085


def merge_skip(
    posting_lists: list[list[int]], min_count: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Yield (record id, count) for ids in ``id_range`` found in at least ``min_count`` lists.

    The lists must be sorted. A min-heap holds their heads. When the smallest head occurs in too few
    lists, the lists that together cannot reach ``min_count`` all skip to the next head.
    """
    heads: list[int] = []
    lists_by_head: dict[int, list[list[int]]] = {}
    to_advance, target = posting_lists, id_range.start
    while True:
        for postings in to_advance:
            if postings[-1] >= target:
                head = postings[bisect_left(postings, target)]
                if head in lists_by_head:
                    lists_by_head[head].append(postings)
                else:
                    lists_by_head[head] = [postings]
                    heappush(heads, head)
        if not heads or heads[0] >= id_range.stop:
            return
        record_id = heappop(heads)
        to_advance = lists_by_head.pop(record_id)
        if len(to_advance) >= min_count:
            yield record_id, len(to_advance)
            target = record_id + 1
        else:
            while heads and len(to_advance) + len(lists_by_head[heads[0]]) < min_count:
                to_advance += lists_by_head.pop(heappop(heads))
            target = heads[0] if heads else id_range.stop


class InvertedIndex:
    """Maps each token to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._set_count = len(sets)
        self._tokens, list_ids, self._lengths = np.unique(
            np.concatenate([np.zeros(0, np.int64), *sets]),
            return_inverse=True,
            return_counts=True,
        )
        self._starts = sizes_to_offsets(self._lengths)
        # Store all posting lists in one sorted array so that many can be probed in one call.
        self._keys = np.sort(
            list_ids * len(sets) + sizes_to_group_ids(np.fromiter(map(len, sets), int))
        )
        self._records = (self._keys % len(sets)).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of the records in ``id_range`` that share at least
        ``min_overlap`` tokens with ``query``."""
        positions = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < min_overlap:
            return np.zeros(0, int), np.zeros(0, int)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        long_count = min(
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)),
            min_overlap - 1,
        )
        long_lists = list_ids[:long_count]
        short_lists = list_ids[long_count:]

        bounds = zip(
            self._starts[short_lists].tolist(), self._starts[short_lists + 1].tolist()
        )
        merged = merge_skip(
            [self._records[a:b] for a, b in bounds], min_overlap - long_count, id_range
        )
        candidates, overlaps = np.array(list(merged), int).reshape(-1, 2).T

        probe_keys = long_lists[:, None] * self._set_count + candidates
        is_match = (
            self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
            == probe_keys
        )
        overlaps = overlaps + is_match.sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
