import random

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_into_words,
)
from tests.rows import make_df
from wakeline.llm import queries, simhash
from wakeline.llm.corpus import read_documents
from wakeline.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    group_near_duplicates,
)


def fingerprint(text, shingle_words=4):
    words = split_into_words(text)
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(values, has_edge):
    components = []
    for value in set(values):
        adjacent = [
            component
            for component in components
            if any(has_edge(value, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({value}.union(*adjacent))]
    return set(components)


def expected_duplicate_groups(rows, shingle_words=4, max_distance=4):
    fingerprints = [
        (doc_id, fingerprint(text, shingle_words)) for doc_id, text, *_ in rows
    ]
    result = []
    for component in find_components(
        [value for _, value in fingerprints],
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result.append([(doc_id, value, component_id) for doc_id, value in members])
    return result


def collect_unsigned_fingerprints(groups_df):
    return to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )


@pytest.mark.parametrize(
    ("max_distance", "block"),
    [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 300), (2, 1)],
)
def test_hamming_edges_yield_exact_components_for_any_block_size(
    spark, monkeypatch, max_distance, block
):
    monkeypatch.setattr(simhash, "VARIANTS_PER_BLOCK", block)
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(250):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_df = make_df(
        spark, "fingerprint long", [((value ^ 2**63) - 2**63,) for value in set(values)]
    )
    edges = {
        frozenset(vertex % 2**64 for vertex in row)
        for row in find_hamming_edges(signed_df, max_distance).collect()
    }
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    expected = find_components(values, lambda a, b: (a ^ b).bit_count() <= max_distance)
    assert find_components(values, lambda a, b: {a, b} in edges) == expected


def test_job_matches_brute_force(spark, sample_dir):
    groups = expected_duplicate_groups(read_documents(spark, sample_dir).collect())
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for group in groups
        for doc_id, value, component_id in group
    ]
    assert any(len({value for _, value, _ in group}) > 1 for group in groups)
    assert to_multiset(queries.near_copies(spark, sample_dir)) == to_multiset(expected)


def test_large_groups_of_exact_and_near_duplicates(spark, unfriendly_session):
    rows = [
        (
            n,
            [
                generate_text(0, 50),
                f"{generate_text(1, 200)} {n}",
                generate_text(n, 50),
            ][n % 3],
        )
        for n in range(450)
    ]
    groups = expected_duplicate_groups(rows, shingle_words=2, max_distance=3)
    assert collect_unsigned_fingerprints(
        group_near_duplicates(documents(spark, rows), 2, 3)
    ) == to_multiset(sum(groups, []))


def test_edge_case_rows(odd_docs):
    groups = expected_duplicate_groups(EDGE_CASE_ROWS)
    assert collect_unsigned_fingerprints(
        group_near_duplicates(odd_docs)
    ) == to_multiset(sum(groups, []))
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(odd_docs)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        group[0][2:] for group in groups
    )


def test_long_texts_are_hashed_in_chunks(spark):
    text = generate_text(9, 70_000)
    assert documents(spark, [(1, text)]).select(simhash.simhash("text")).first()[
        0
    ] % 2**64 == fingerprint(text)


def test_empty_input(no_docs):
    assert (
        group_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
