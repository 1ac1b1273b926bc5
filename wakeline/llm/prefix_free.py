"""Suffix sorting by prefix-free parsing, based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

A *trigger* is a short sliding window whose hash is a multiple of a modulus. A *phrase* runs from the start of one
trigger to the end of the next. The distinct phrases form the *dictionary*, and their sequence is the *parse*.
For a repetitive text both are much smaller than the text.

Every text suffix starts with a phrase suffix. These phrase suffixes are prefix-free, because each ends in a trigger and
has none in its interior. Text suffixes can therefore be sorted by dictionary suffix rank, with parse suffix rank as the
tie-breaker.
"""

from typing import NamedTuple

import numpy as np

from wakeline.llm.batches import (
    to_binary_array,
    flatten_texts,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    rolling_hashes,
    run_start_indices,
)

TRIGGER_BYTES = 4
TRIGGER_MODULUS = 32


class Parse(NamedTuple):
    """A prefix-free parse. Phrase ``i`` starts at ``starts[i]`` in the text and is dictionary entry ``entries[i]``.

    ``offsets`` delimits the dictionary entries. Symbols are byte values plus 1, and the last phrase is zero-terminated.
    """

    starts: np.ndarray
    entries: np.ndarray
    dictionary: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        text: np.ndarray,
        window_size: int = TRIGGER_BYTES,
        modulus: int = TRIGGER_MODULUS,
    ) -> "Parse":
        """Parse a byte array. The start of the text and a trailing window of zero padding both count as triggers."""
        symbols = np.concatenate(
            [text.astype(np.uint16) + 1, np.zeros(window_size, np.uint16)]
        )
        starts = np.append(
            0, 1 + np.flatnonzero(rolling_hashes(text[1:], window_size) % modulus == 0)
        )
        lengths = np.diff(starts, append=len(text)) + window_size
        phrases = to_binary_array(
            symbols[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths) * symbols.itemsize,
        )
        encoded = phrases.dictionary_encode()
        dictionary, offsets = flatten_texts(encoded.dictionary)
        return cls(
            starts,
            encoded.indices.to_numpy(),
            dictionary.view(np.uint16),
            offsets // symbols.itemsize,
        )

    def suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts the text suffixes starting at ``positions``."""
        ends = self.offsets[1:].repeat(np.diff(self.offsets))
        dict_ranks = compute_suffix_ranks(self.dictionary, ends)
        entry_starts = self.offsets[self.entries]
        parse_ranks = compute_suffix_ranks(
            dict_ranks[entry_starts], np.full(len(self.entries), len(self.entries))
        )
        phrase_indices = np.searchsorted(self.starts, positions, "right") - 1
        phrase_suffix_ranks = dict_ranks[
            entry_starts[phrase_indices] + positions - self.starts[phrase_indices]
        ]
        next_parse_ranks = np.append(parse_ranks[1:], 0)[phrase_indices]
        return np.argsort(phrase_suffix_ranks * len(self.entries) + next_parse_ranks)


def compute_suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an inverse suffix array with ties: entry ``i`` counts the suffixes less than ``symbols[i : ends[i]]``.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    lengths = ends - tied
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    # Pack as many symbols as fit into one integer to form the initial sort key.
    depth = 63 // symbol_bits
    keys = np.zeros(len(symbols), np.int64)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    for shift in range(depth):
        keys = keys << symbol_bits | padded[shift : shift + len(symbols)] * (
            lengths > shift
        )
    while len(tied):
        order = keys.argsort()
        tied, keys = tied[order], keys[order]
        ranks[tied] += run_start_indices(keys) - run_start_indices(ranks[tied])
        is_group_start = is_run_start(keys)
        tied = tied[
            ~(is_group_start & np.append(is_group_start[1:], True))
            & (lengths[tied] >= depth)
        ]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            lengths[tied] > depth
        )
        keys = ranks[tied] * (len(symbols) + 1) + next_ranks
        depth = 2 * depth
    return ranks
