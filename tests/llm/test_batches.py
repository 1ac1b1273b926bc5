import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wakeline.llm.batches import (
    rolling_hashes,
    split_words,
    iter_text_slices,
    rebatch_by_key,
)

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x1c\u00a0é", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_slicing_and_word_splitting_preserve_text_boundaries(texts, limit):
    actual = []
    for _, text_slice in iter_text_slices(pa.array(texts, pa.string()), limit):
        words, offsets = split_words(text_slice)
        actual += [
            words[start:stop].to_pylist()
            for start, stop in zip(offsets, offsets[1:], strict=False)
        ]
    assert actual == [(text or "").encode().split() for text in texts]


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_match(text, width):
    hashes = rolling_hashes(np.frombuffer(text.encode(), np.uint8), width).tolist()
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_rebatch_by_key_does_not_split_groups():
    keys = sorted([1, 2, 3, 3, 3, 3, 3, 4, 5, 6, 6] * 2)
    batches = pa.table({"key": keys}).to_batches(3)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", lambda rows: np.ones(len(rows)), 4)
    ]
    assert sum(rebatched, []) == keys
    assert len(rebatched) > 2 and sum(len(set(batch)) for batch in rebatched) == len(
        set(keys)
    )
