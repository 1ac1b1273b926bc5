"""Array helpers for the work that tasks do on Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are worked on in slices of about this many bytes, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20

# The multipliers and the increment of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
HASH_BASE = 0x9E3779B97F4A7C15


def flatten_texts(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between which each text lies. Nothing large is copied."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists of the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """For each value, the index at which its run of equal values starts."""
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on all of them."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A scrambled Karp-Rabin hash of every ``width`` consecutive symbols."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    hashes = singles = symbols.astype(np.uint64)
    covered = 1
    for digit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(HASH_BASE, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + singles[covered:]
            covered += 1
    return mix64(hashes)


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Consecutive rows with about ``limit`` bytes, and their whole texts in UTF-8. Null becomes empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    cuts = np.flatnonzero(is_run_start(flatten_texts(texts)[1][:-1] // limit))
    for start, stop in pairwise([0, *cuts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop]


def map_texts(
    text: Column | str,
    compute: Callable[[pa.LargeBinaryArray], pa.Array],
    returns: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column with one value per text, which ``compute`` makes a slice at a time."""

    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(part) for _, part in iter_text_slices(texts, limit)]
        )

    return arrow_udf(per_text, returns)(text)


def split_words(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All words of the texts, and the offsets between which each text's words lie. ASCII white space parts words."""
    data, offsets = flatten_texts(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_gap = np.concatenate([[True], ~in_word])
    after_gap[offsets] = True
    opens_word = in_word & after_gap[:-1]
    letters = data[in_word]
    words = to_binary_array(
        letters, np.append(np.flatnonzero(opens_word[in_word]), len(letters))
    )
    return words, np.searchsorted(np.flatnonzero(opens_word), offsets)


def iter_active_starts(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each step from 0, the starts of the stretches that are longer than it, the longest stretch first."""
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    for step, running in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield step, starts[:running]


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are among some sorted keys, and where those are."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[places] == wanted if len(keys) else np.zeros(len(wanted), bool)
    return found, places[found]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weigh: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by an integer key into blocks that weigh about ``limit`` and never part equal keys."""
    rest = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*rest, batch])
            openers = np.flatnonzero(is_run_start(rows[key].to_numpy()))
            cuts = openers[
                is_run_start(lengths_to_offsets(weigh(rows))[openers] // limit)
            ]
            for start, stop in pairwise(cuts):
                yield rows[start:stop]
            rest = [rows[cuts[-1] :]]
    yield from rest
