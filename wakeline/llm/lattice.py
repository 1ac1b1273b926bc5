"""A unigram subword model with vectorized forward-backward over the segmentation lattices of many words.

Each word is prefixed with a space. Its lattice has a node at every byte boundary and an edge for every piece that
matches between two nodes. A path's probability is the product of its pieces' probabilities.

A *cut node* is one that no edge spans, so every path passes through it. Cut nodes split a lattice into *segments* whose
probabilities multiply, so the segments of a long text without spaces are vectorized in the same way as short words.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.batches import find_sorted, flatten_texts

# Start-of-word marker, either a piece on its own or the first byte of a longer one.
WORD_START = b" "
# End-of-text piece.
END = b""
# The first this many bytes of all segments get one vectorized pass each. Deeper edges fall back to a scalar loop.
MAX_LOCKSTEP_BYTES = 64


@dataclass(frozen=True)
class PieceModel:
    """A trie of subword pieces. ``arcs[n]`` is the incoming arc of node ``n + 1``, encoded as ``parent * 256 + byte``.

    ``log_probs`` holds the natural log probability of each node's piece, or ``-inf`` for nodes that are only a prefix.
    The root is the empty piece, :data:`END`.
    """

    arcs: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def of(cls, log_probs: Mapping[bytes, float]) -> "PieceModel":
        """Build the trie, numbering nodes in breadth-first order so that the arcs are sorted."""
        prefixes = sorted(
            {END}
            | {piece[:end] for piece in log_probs for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))}
        arcs = [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        return cls(
            np.array(arcs, np.int64),
            np.array([log_probs.get(prefix, -np.inf) for prefix in nodes]),
        )

    @property
    def end_log_prob(self) -> float:
        return float(self.log_probs[0])

    def log_marginals(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        lattice = self._lattice(words)
        forward = lattice.forward(self.log_probs)
        return np.bincount(lattice.words, forward[lattice.cuts[1:]], len(words)).astype(
            float
        )

    def expected_uses(
        self, words: pa.LargeBinaryArray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each node's piece over all segmentations, weighted by ``word_counts``."""
        lattice = self._lattice(words)
        edge_counts = word_counts[
            lattice.words[lattice.stretches]
        ] * lattice.edge_chances(self.log_probs)
        return np.bincount(lattice.pieces, edge_counts, len(self.log_probs))

    def _lattice(self, words: pa.LargeBinaryArray) -> "_Lattice":
        """Build the lattice by walking the trie from every byte of the concatenated words. No piece spans two words."""
        word_start, empty = (
            pa.scalar(value, pa.large_binary()) for value in (WORD_START, b"")
        )
        data, offsets = flatten_texts(
            pc.binary_join_element_wise(word_start, words, empty)
        )
        # No piece contains a newline, so it acts as a sentinel that stops traversal at the end of the buffer.
        data = np.append(data, np.uint8(ord("\n")))
        is_piece = np.isfinite(self.log_probs)
        edges = []
        cursors = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        max_heads = cursors.copy()
        while len(cursors):
            found, arcs = find_sorted(self.arcs, trie_nodes << 8 | data[cursors])
            cursors, trie_nodes = cursors[found] + 1, arcs + 1
            heads = cursors[is_piece[trie_nodes]]
            pieces = trie_nodes[is_piece[trie_nodes]]
            tails = heads - len(edges) - 1
            max_heads[tails] = heads
            edges.append(np.array([tails, heads, pieces], np.int32))
        tails, heads, pieces = np.hstack(edges)
        is_cut = np.append(0, np.maximum.accumulate(max_heads)[:-1]) <= np.arange(
            len(max_heads)
        )
        cuts = np.flatnonzero(is_cut)
        segment_ids = is_cut.cumsum(dtype=np.int32)[tails] - 1
        return _Lattice(
            tails,
            heads,
            pieces,
            segment_ids,
            cuts,
            np.searchsorted(offsets, cuts[1:]) - 1,
        )


class _Lattice(NamedTuple):
    """Parallel arrays of each edge's tail node, head node, piece and segment id (``stretches``).

    Segment ``n`` belongs to word ``words[n]`` and runs from ``cuts[n]`` to ``cuts[n + 1]``.
    """

    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray
    stretches: np.ndarray
    cuts: np.ndarray
    words: np.ndarray

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward pass: return the log probability of all paths to each node from the preceding cut node."""
        return _log_path_sums(
            self.tails,
            self.heads,
            self.cuts[self.stretches],
            log_probs[self.pieces],
            self.cuts[-1],
        )

    def edge_chances(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability within its segment, using forward-backward."""
        weights = log_probs[self.pieces]
        starts = self.cuts[self.stretches]
        stops = self.cuts[self.stretches + 1]
        forward = self.forward(log_probs)
        backward = _log_path_sums(self.heads, self.tails, stops, weights, self.cuts[-1])
        log_alpha = np.where(self.tails == starts, 0, forward[self.tails])
        log_beta = np.where(self.heads == stops, 0, backward[self.heads])
        return np.exp(log_alpha + weights + log_beta - forward[stops])


def _log_path_sums(
    sources: np.ndarray,
    targets: np.ndarray,
    origins: np.ndarray,
    weights: np.ndarray,
    last_node: int,
) -> np.ndarray:
    """For each node, return the log-sum-exp of the weights of all paths that reach it from their segment's origin."""
    # An origin also ends another segment, so paths start from a sentinel node with probability 1.
    log_sums = np.append(np.full(last_node + 1, -np.inf), 0.0)
    sources, depths = np.where(sources == origins, -1, sources), np.abs(
        targets - origins
    )
    order = depths.astype(np.min_scalar_type(depths.max(initial=0))).argsort(
        kind="stable"
    )
    bounds = np.searchsorted(depths[order], np.arange(MAX_LOCKSTEP_BYTES + 1), "right")
    for start, stop in pairwise(bounds):
        level_edges = order[start:stop]
        np.logaddexp.at(
            log_sums,
            targets[level_edges],
            log_sums[sources[level_edges]] + weights[level_edges],
        )
    sums_view = memoryview(log_sums)
    deep_edges = order[bounds[-1] :]
    for source, target, weight in zip(
        *(memoryview(array[deep_edges]) for array in (sources, targets, weights)),
        strict=True
    ):
        old = sums_view[target]
        new = sums_view[source] + weight
        sums_view[target] = (
            new
            if old == -math.inf
            else max(old, new) + math.log1p(math.exp(-abs(old - new)))
        )
    return log_sums[:-1]
