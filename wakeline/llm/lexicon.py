"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mappable file.

Each id is emitted on the earliest arc where all words using that arc agree on it (Mihov and Maurel, 2001). States that
map the same suffixes to the same ids are then merged, so words share suffixes as well as prefixes.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.batches import (
    find_sorted,
    flatten_texts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257
_STORAGE_DTYPE = np.dtype("<i8")


class Lexicon(NamedTuple):
    """FST arcs sorted by (state, label) ``keys``. Arc ``i`` emits ``ids[id_offsets[i]:id_offsets[i + 1]]``.

    State 0 is the final state, and the highest-numbered state is the initial state.
    """

    keys: np.ndarray
    targets: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, encodings: Mapping[bytes, Sequence[int]]) -> "Lexicon":
        """Build the FST bottom-up, deduplicating states that have identical arcs."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                child_entries = list(group)
                common_ids = commonprefix([ids for _, ids in child_entries])
                target = (
                    build_state(child_entries, depth + 1, len(common_ids))
                    if byte
                    else 0
                )
                arcs.append(
                    (byte[0] if byte else _END_LABEL, target, common_ids[num_emitted:])
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in encodings.items()), 0, 0)
        return cls(
            np.fromiter(
                (
                    state * _NUM_LABELS + label
                    for arcs, state in states.items()
                    for label, _, _ in arcs
                ),
                _STORAGE_DTYPE,
            ),
            np.fromiter(
                (target for arcs in states for _, target, _ in arcs), _STORAGE_DTYPE
            ),
            lengths_to_offsets(
                np.fromiter(
                    (len(ids) for arcs in states for _, _, ids in arcs), _STORAGE_DTYPE
                )
            ),
            np.fromiter(
                (token for arcs in states for _, _, ids in arcs for token in ids),
                _STORAGE_DTYPE,
            ),
        )

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a file serialized with :meth:`to_bytes`. All processes on a host share its pages."""
        data = np.asarray(np.memmap(path, _STORAGE_DTYPE, "r"))
        return cls(*np.split(data[1:], [data[0], 2 * data[0], 3 * data[0] + 1]))

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays as little-endian 64-bit integers."""
        return (
            np.concatenate([[len(self.keys)], *self]).astype(_STORAGE_DTYPE).tobytes()
        )

    @property
    def states(self) -> int:
        return int(self.keys[-1]) // _NUM_LABELS + 1 if len(self.keys) else 1

    def look_up(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Look up all words in one vectorized traversal. Return a mask of the accepted words and their token ids."""
        data, offsets = flatten_texts(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1, np.int32)
        cursors = offsets[:-1]
        states = np.full(len(words), self.states - 1)
        while len(cursors):
            found, arcs = find_sorted(self.keys, states * _NUM_LABELS + labels[cursors])
            cursors = cursors[found]
            states = self.targets[arcs]
            matched_arcs[cursors] = arcs
            cursors = cursors[states > 0] + 1
            states = states[states > 0]

        is_accepted = matched_arcs[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)
        arcs = matched_arcs[is_accepted.repeat(path_lengths)]
        id_counts = self.id_offsets[arcs + 1] - self.id_offsets[arcs]
        ids = self.ids[concat_ranges(self.id_offsets[arcs], id_counts)].astype(np.int32)
        return is_accepted, to_list_array(
            ids,
            lengths_to_offsets(id_counts)[
                lengths_to_offsets(path_lengths[is_accepted])
            ],
        )
