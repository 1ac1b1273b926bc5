"""Hashed binary n-gram features for whole texts.

A token is a run of letters and digits, or a run of ASCII punctuation. Features are token unigrams and bigrams, plus
n-grams of token *shapes*. A shape encodes a token's character classes and whether it repeats either of the previous two
tokens. Shapes let a model recognise all-caps text, markup or repetition even in out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa

from wakeline.llm.batches import HASH_BASE, flatten_texts, mix64, is_run_start

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
TOKEN_ORDERS = (1, 2)
SHAPE_ORDERS = (2, 4)

_LOWER, _UPPER, _DIGIT, _MARK, _REPEATS_LAST, _REPEATS_SECOND_LAST = (
    1 << bit for bit in range(6)
)


def _build_char_classes() -> np.ndarray:
    """Build the byte-to-character-class lookup table. Whitespace is 0; non-ASCII bytes count as lower-case letters."""
    lookup = np.repeat(np.array([_MARK, _LOWER], np.uint8), 128)
    char_sets = [
        string.whitespace,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
    ]
    for characters, char_class in zip(
        char_sets, [0, _LOWER, _UPPER, _DIGIT], strict=True
    ):
        lookup[list(characters.encode())] = char_class
    return lookup


_CHAR_CLASSES = _build_char_classes()


def extract_ngram_features(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash bucket) pairs as two parallel arrays, in ascending order."""
    text_ids, tokens, shapes = _tokens(texts)
    pairs = []
    for seed, (symbols, orders) in enumerate(
        [(tokens, TOKEN_ORDERS), (shapes, SHAPE_ORDERS)], 1
    ):
        hashes = np.full(len(symbols) + 1, seed, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] + symbols[order - 1 :]) * np.uint64(HASH_BASE)
            if order in orders:
                within_text = text_ids[: len(hashes)] == text_ids[order - 1 :]
                pairs.append(
                    (
                        text_ids[: len(hashes)] << BUCKET_BITS
                        | hashes >> 64 - BUCKET_BITS
                    )[within_text]
                )
    pairs = np.sort(np.concatenate(pairs)).view(np.int64)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> BUCKET_BITS, (pairs & BUCKETS - 1).astype(np.int32)


def _tokens(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return each token's text index, hash and shape hash."""
    data, offsets = flatten_texts(texts)
    char_classes = _CHAR_CLASSES[data]
    is_start = is_run_start(char_classes == 0) | is_run_start(char_classes == _MARK)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_token = char_classes[starts] != 0
    lengths = np.diff(starts, append=len(data))
    position_weights = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    terms = position_weights[np.arange(len(data)) - starts.repeat(lengths)] * data
    tokens = np.add.reduceat(terms, starts)[is_token]
    shapes = np.bitwise_or.reduceat(char_classes, starts)[is_token]
    text_ids = np.arange(len(texts), dtype=np.uint64).repeat(
        np.diff(np.searchsorted(starts[is_token], offsets))
    )
    for lag, flag in [(1, _REPEATS_LAST), (2, _REPEATS_SECOND_LAST)]:
        shapes[lag:][
            (tokens[lag:] == tokens[:-lag]) & (text_ids[lag:] == text_ids[:-lag])
        ] |= flag
    return text_ids, mix64(tokens), mix64(shapes.astype(np.uint64))
