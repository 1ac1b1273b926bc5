import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from wakeline.llm import queries
from wakeline.llm.capacity_tree import CapacityTree
from wakeline.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)

SIZES = st.lists(st.integers(1, 40), max_size=60)


def assign_shards_sequentially(sizes, capacity):
    """Return the best-fit shard for each size, in descending size order."""
    remaining_capacities, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(remaining_capacities)
            if remaining >= size
        ]
        if not candidates:
            remaining_capacities.append(capacity)
        shards.append(
            min(candidates)[1] if candidates else len(remaining_capacities) - 1
        )
        remaining_capacities[shards[-1]] -= size
    return shards


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_shard_sizes(manifest):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


@settings(deadline=None)
@given(SIZES, st.integers(1, 70))
def test_histogram_packing_matches_sequential_best_fit(sizes, capacity):
    assignments = best_fit_decreasing(size_histogram(sizes), capacity)
    assert [
        shard for first, last, shard in assignments for _ in range(first, last + 1)
    ] == assign_shards_sequentially(sizes, capacity)


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_finds_min_capacity_for_shard_count(sizes, num_shards):
    capacity = find_min_capacity(size_histogram(sizes), num_shards)
    assert len(set(assign_shards_sequentially(sizes, capacity))) <= num_shards
    assert (
        capacity == 1
        or len(set(assign_shards_sequentially(sizes, capacity - 1))) > num_shards
    )


def test_capacity_tree_stays_balanced():
    tree = CapacityTree()
    for capacity in range(2000):
        tree.add(capacity, -capacity)
    assert [tree.take_tightest(700) for _ in range(1000)] == [
        (capacity, -capacity) for capacity in range(700, 1700)
    ]
    assert tree.take_tightest(2000) is None
    assert tree.height <= 1.45 * math.log2(1002)


def test_fixed_capacity_shards_match_sequential_best_fit(spark):
    texts = [
        generate_text(doc_id % 700, 3 + doc_id % 700 % 40) for doc_id in range(900)
    ]
    group_sizes = [
        (len(text.encode()) + 1) * count for text, count in Counter(texts).items()
    ]
    expected = Counter()
    for size, shard in zip(
        sorted(group_sizes, reverse=True),
        assign_shards_sequentially(group_sizes, 4000),
        strict=True,
    ):
        expected[shard] += size
    manifest = assign_shards(
        documents(spark, enumerate(texts)), capacity=4000
    ).collect()
    assert get_shard_sizes(manifest) == expected
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(set(texts))


def test_manifest_has_sixteen_balanced_shards(spark, sample_dir):
    shard_sizes = get_shard_sizes(queries.shard_manifest(spark, sample_dir).collect())
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())


def test_oversized_group_gets_own_shard_and_other_shards_stay_balanced(
    spark, unfriendly_session
):
    rows = [
        (doc_id, generate_text(0 if doc_id % 3 == 0 else doc_id, 20))
        for doc_id in range(900)
    ]
    shard_sizes = get_shard_sizes(
        assign_shards(documents(spark, rows), shards=8).collect()
    )
    assert shard_sizes.pop(0) == 300 * (len(generate_text(0, 20).encode()) + 1)
    assert len(shard_sizes) == 7 and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )


def test_assigns_a_slot_to_every_edge_case_row(odd_docs):
    manifest = assign_shards(odd_docs, shards=3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded
    )
    assert sorted(get_shard_sizes(manifest)) == [0, 1, 2]


def test_write_shards_preserves_rows_and_colocates_custom_groups(odd_docs, tmp_path):
    written_df = write_shards(
        odd_docs, str(tmp_path / "shards"), capacity=1, group=col("source")
    )
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == len(
        {row[3] for row in EDGE_CASE_ROWS}
    )


def test_empty_input_and_invalid_arguments(no_docs):
    assert assign_shards(no_docs, shards=16).collect() == []
    for kwargs in ({}, {"capacity": 5, "shards": 2}, {"shards": 0}):
        with pytest.raises(ValueError):
            assign_shards(no_docs, **kwargs)
