"""Order MinHash fingerprints for edit similarity, based on Marçais et al., "Locality-sensitive hashing for the
edit distance" (2019).

Standard MinHash treats a text as a set of k-mers, so it ignores repetition and reordering. Here each k-mer is paired
with its occurrence index. Each signature slot ranks those pairs under its own random permutation, selects the smallest
few, restores their text order and hashes the resulting tuple. Two texts match in a slot only if they have the same
smallest pairs in the same order.

All permutations derive from one hash per pair, which defines a probe sequence over all slots. A slot ranks pairs by
probe round, then by hash. For a long text the first round fills every slot, so probing takes linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from wakeline.llm.batches import (
    to_list_array,
    map_texts,
    mix64,
    rolling_hashes,
    run_start_indices,
)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# One past the maximum Unicode code point. Pads both ends of a text so that even very short texts have k-mers.
_PADDING = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``slots`` integers, each a hash of ``tuple_size`` k-mers of ``k`` code points.

    Identical texts have identical signatures, and null is treated as empty. Case and whitespace are significant. A text
    with fewer than ``tuple_size`` k-mers uses all of them in every slot.
    """

    k: int = 8
    tuple_size: int = 2
    slots: int = 128

    def __post_init__(self) -> None:
        if (
            self.k < 2
            or self.tuple_size < 1
            or self.slots.bit_count() != 1
            or not 1 <= self.slots <= 4096
        ):
            raise ValueError(
                "k must be at least 2, tuple_size positive, and slots a power of two up to 4096"
            )

    def signature(self, text: Column | str) -> Column:
        """Return the signature of a text column as an array of integers."""

        def compute_signatures(texts: pa.LargeBinaryArray) -> pa.Array:
            rows = np.array(
                [
                    self._sign(text.decode(errors="replace"))
                    for text in texts.to_pylist()
                ],
                np.int32,
            )
            return to_list_array(rows.ravel(), np.arange(len(texts) + 1) * self.slots)

        return map_texts(text, compute_signatures, "array<int>")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, signature)`` for every row, without a shuffle."""
        return docs.select("doc_id", self.signature("text").alias("signature"))

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Return the hash of each (k-mer, occurrence index) pair, in text order."""
        padding = np.full(self.k - 1, _PADDING, np.uint32)
        symbols = np.concatenate(
            [padding, np.frombuffer(text.encode("utf-32-le"), "<u4"), padding]
        )
        kmers = rolling_hashes(symbols, self.k) & ~_LOW_32_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        sorted_keys = np.sort(kmers | positions)
        kmers[sorted_keys & _LOW_32_MASK] |= positions - run_start_indices(
            sorted_keys >> 32
        ).view(np.uint64)
        return mix64(kmers)

    def least_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of each slot's smallest (k-mer, occurrence index) pairs, in text order."""
        tuple_size = min(self.tuple_size, len(hashes))
        slot_mask = np.uint64(self.slots - 1)
        hash_order = hashes.argsort()
        first_slot = hashes[hash_order]
        stride = hashes[hash_order] >> 16 | 1
        # Probe round by round, in ascending hash order, until every slot has enough k-mers.
        num_probes = self.slots * (tuple_size + 8)
        while True:
            rounds, ranks = np.divmod(
                np.arange(min(num_probes, self.slots * len(hashes)), dtype=np.uint64),
                len(hashes),
            )
            probed_slots = (
                (first_slot[ranks] + rounds * stride[ranks]) & slot_mask
            ).astype(np.uint16)
            counts = np.bincount(probed_slots, minlength=self.slots)
            if counts.min() >= tuple_size:
                first_probes = probed_slots.argsort(kind="stable")[
                    (counts.cumsum() - counts)[:, None] + np.arange(tuple_size)
                ]
                return np.sort(hash_order[ranks[first_probes]], axis=1)
            num_probes *= 2

    def _sign(self, text: str) -> np.ndarray:
        hashes = self.numbered_kmers(text)
        tuple_hashes = np.arange(self.slots, dtype=np.uint64)
        for kmer_hashes in hashes[self.least_places(hashes)].T:
            tuple_hashes = mix64(tuple_hashes + kmer_hashes)
        return tuple_hashes.astype(np.uint32).view(np.int32)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two signatures: 1 for identical texts, about 0 for unrelated ones."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hexadecimal digits per slot."""
    digits = transform(
        signature,
        lambda slot: lpad(F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return lower(array_join(digits, ""))
