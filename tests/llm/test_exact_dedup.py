import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, connect
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, ascii_lower
from tests.rows import make_df, collect_sorted
from wakeline.llm import plain_sql, queries
from wakeline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from wakeline.sources.tables import table_path


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    max_ids = {
        digest: max((i for i in ids if i is not None), default=None)
        for digest, ids in groups.items()
    }
    return [
        (i, max_ids[digest], len(ids), i == max_ids[digest], digest)
        for digest, ids in groups.items()
        for i in ids
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"a"] * 4 + [bytes([n]) for n in range(9)]))),
    st.integers(1, 6),
)
def test_misra_gries_respects_size_and_error_bounds(chunks, counters):
    true_counts = Counter(digest for chunk in chunks for digest in chunk)
    summary = misra_gries((pa.array(chunk, pa.binary()) for chunk in chunks), counters)
    estimates = Counter(dict(zip(*summary.to_pydict().values(), strict=True)))
    assert len(estimates) <= counters
    assert all(
        0
        <= true_counts[digest] - estimates[digest]
        <= true_counts.total() / (counters + 1)
        for digest in true_counts | estimates
    )


def test_heavy_hitters_are_exactly_the_digests_above_threshold(spark):
    digests = (
        [b"third"] * 300
        + [b"just over"] * 91
        + [b"just under"] * 90
        + [bytes([n % 200]) for n in range(419)]
    )
    digests_df = make_df(
        spark, "doc_id long, digest binary", list(enumerate(digests))
    ).repartition(5)
    assert collect_sorted(find_heavy_hitters(digests_df, counters=9)) == [
        (b"just over", 390, 91),
        (b"third", 299, 300),
    ]


@pytest.mark.parametrize("counters", [1, 4, None])
def test_heavy_hitter_split_does_not_change_result(spark, counters):
    rows = [
        (
            n,
            (
                ["Hot TEXT", "hot text"][n % 2]
                if n % 3 == 0
                else f"É{n % 150}".lower()[n % 2 :]
            ),
        )
        for n in range(600)
    ]
    assert to_multiset(
        mark_exact_duplicates(documents(spark, rows), counters)
    ) == to_multiset(expected_dedup_rows(rows))
    deduped_df = drop_exact_duplicates(documents(spark, rows), counters).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(
        rows[row[0]] for row in expected_dedup_rows(rows) if row[3]
    )


@pytest.mark.parametrize("counters", [1, None])
def test_deduplicates_edge_case_rows(odd_docs, counters):
    assert to_multiset(mark_exact_duplicates(odd_docs, counters)) == to_multiset(
        expected_dedup_rows(EDGE_CASE_ROWS)
    )
    deduped_df = drop_exact_duplicates(odd_docs, counters)
    assert deduped_df.columns == odd_docs.columns and to_multiset(
        deduped_df
    ) <= to_multiset(odd_docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in set(expected_dedup_rows(EDGE_CASE_ROWS)) if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    with connect(sample_dir) as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(plain_sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)
