from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, generate_text
from tests.rows import make_df
from wakeline.llm.order_minhash import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)

TEXTS = st.text("abé", max_size=120)


def estimate_similarities(spark, hasher, pairs):
    pairs_df = make_df(spark, "a string, b string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            signature_similarity(hasher.signature("a"), hasher.signature("b"))
        ).collect()
    ]


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_hashes_uniquely_identify_kmer_and_occurrence_number(first, second):
    hashed_kmers = []
    for text in (first, second):
        padded, occurrences = f"##{text}##", Counter()
        for position, hash_value in enumerate(
            OrderMinHash(k=3).numbered_kmers(text).tolist()
        ):
            kmer = padded[position : position + 3]
            occurrences[kmer] += 1
            hashed_kmers.append((hash_value, (kmer, occurrences[kmer])))
    assert (
        len(set(hashed_kmers))
        == len(dict(hashed_kmers))
        == len({pair for _, pair in hashed_kmers})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_each_slot_selects_lowest_ranked_kmers_in_text_order(text, tuple_size):
    hasher = OrderMinHash(3, tuple_size, slots=8)
    hashes = hasher.numbered_kmers(text)

    def rank(position, slot):
        hash_value = int(hashes[position])
        return (
            next(
                probe
                for probe in range(8)
                if (hash_value + probe * (hash_value >> 16 | 1)) % 8 == slot
            ),
            hash_value,
        )

    expected = [
        sorted(sorted(range(len(hashes)), key=lambda i: rank(i, slot))[:tuple_size])
        for slot in range(8)
    ]
    assert hasher.least_places(hashes).tolist() == expected


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 600)
    other = generate_text(2, 600, "pqrstuvw")
    edited_pairs = [
        (text, other[:num_replaced] + text[num_replaced:])
        for num_replaced in (0, 200, 900, 2000)
    ]
    similarities = estimate_similarities(
        spark, OrderMinHash(), [*edited_pairs, (text, other)]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_similarity_is_sensitive_to_reordering_and_repetition(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300, "pqrstuvw")
    pairs = [(first + second, second + first), (first * 2, first * 6)]
    swapped_similarity, repeated_similarity = estimate_similarities(
        spark, OrderMinHash(tuple_size=1), pairs
    )
    assert swapped_similarity > 0.9 and repeated_similarity < 0.5
    assert estimate_similarities(spark, OrderMinHash(tuple_size=3), pairs)[0] < 0.45


def test_only_equal_texts_share_a_fingerprint(odd_docs, no_docs):
    fingerprints = (
        OrderMinHash()
        .fingerprints(odd_docs)
        .select("doc_id", signature_to_hex("signature"))
        .collect()
    )
    assert to_multiset(row[:1] for row in fingerprints) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    text_counts = Counter(text or "" for _, text, *_ in EDGE_CASE_ROWS)
    assert sorted(Counter(row[1] for row in fingerprints).values()) == sorted(
        text_counts.values()
    )
    assert {len(bytes.fromhex(row[1])) for row in fingerprints} == {
        4 * OrderMinHash.slots
    }
    assert OrderMinHash().fingerprints(no_docs).collect() == []


def test_slot_count_must_be_a_power_of_two():
    with pytest.raises(ValueError):
        OrderMinHash(slots=100)
