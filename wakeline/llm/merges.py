"""BPE merging: repeatedly merge the adjacent pair with the lowest rank, leftmost on ties, until no rule applies."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from wakeline.llm.batches import find_sorted, lengths_to_offsets

# Pieces up to this length use the vectorised path, which takes one pass per merge. Longer pieces use a heap.
MAX_LOCKSTEP_SYMBOLS = 64

_REMOVED = -1


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` over token ids, highest priority first."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._joined = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        self._ranks = pairs.argsort()
        self._pairs = pairs[self._ranks]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each non-empty piece delimited by ``offsets``. Return the tokens and their offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_long = lengths > MAX_LOCKSTEP_SYMBOLS
        self._merge_in_lockstep(
            symbols, np.flatnonzero((~is_long).repeat(lengths)), lengths[~is_long]
        )
        for start, stop in zip(
            offsets[:-1][is_long], offsets[1:][is_long], strict=True
        ):
            symbols[start:stop] = self._merged_by_heap(symbols[start:stop].tolist())
        keep_mask = symbols != _REMOVED
        return (
            symbols[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, indices: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one in-place merge per active piece in each pass. ``indices`` locates the pieces' remaining symbols."""
        no_rank = len(self._ranks)
        ranks = np.empty(len(indices), np.int64)
        stale = np.ones(len(indices), bool)
        while len(indices):
            offsets = lengths_to_offsets(lengths)
            ranks[stale], stale[offsets[1:] - 1] = no_rank, False
            left = np.flatnonzero(stale)
            found, rule_indices = find_sorted(
                self._pairs, symbols[indices[left]] << 32 | symbols[indices[left + 1]]
            )
            ranks[left[found]] = self._ranks[rule_indices]

            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            active = best >> 32 < no_rank
            left = best[active] & 0xFFFFFFFF
            symbols[indices[left]], symbols[indices[left + 1]] = (
                self._joined[ranks[left]],
                _REMOVED,
            )
            stale = np.zeros(len(indices), bool)
            keep_mask = active.repeat(lengths)
            stale[left - 1], stale[left], keep_mask[left + 1] = True, True, False
            indices = indices[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
            lengths = lengths[active] - 1

    def _merged_by_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            has_pair = left >= 0 and next_index[left] < end
            return (
                self._rank_of.get(symbols[left] << 32 | symbols[next_index[left]])
                if has_pair
                else None
            )

        def push_candidate(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, rank << 32 | left)

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(left) == rank:
                right = next_index[left]
                symbols[left], symbols[right] = int(self._joined[rank]), _REMOVED
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))
