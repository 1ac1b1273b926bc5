import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.events import task_metrics
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from wakeline.llm import queries, suffix_dedup
from wakeline.llm.corpus import read_documents
from wakeline.llm.prefix_free import Parse
from wakeline.llm.suffix_dedup import remove_repeats


def brute_force_window_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        hash(text[i : i + width])
        for _, text in texts
        for i in range(len(text) - width + 1)
    )
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return result


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.binary(min_size=1, max_size=3)
        | st.sampled_from([b"abracadabra", b"\0" * 20, b"ab" * 15]),
        min_size=1,
    ),
    st.integers(1, 5),
    st.integers(1, 12),
)
def test_prefix_free_parse_yields_suffix_array(parts, width, modulus):
    text = b"".join(parts)
    suffix_array = Parse.of(np.frombuffer(text, np.uint8), width, modulus).suffix_order(
        np.arange(len(text))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_repetitive_text_has_a_small_dictionary_and_parse():
    text = "".join(
        f"{generate_text(1, 300)}{version}" for version in range(100)
    ).encode()
    parse = Parse.of(np.frombuffer(text, np.uint8))
    assert len(parse.dictionary) + len(parse.entries) < len(text) / 8


@pytest.mark.parametrize(
    ("width", "block_bytes"),
    [(1, 1000), (7, 40), (30, 1 << 19), (200, 1 << 19), (200, 900)],
)
def test_shared_and_periodic_passages_match_brute_force(
    spark, monkeypatch, width, block_bytes
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(width)
    shared_passages = [generate_text(-n, 70) for n in range(1, 4)]

    def generate_segment():
        passage = rng.choice(shared_passages)
        periodic = generate_text(rng.random(), rng.randint(1, 6)) * rng.randint(2, 40)
        return rng.choice(
            [
                generate_text(rng.random(), 40),
                passage,
                passage[rng.randrange(300) :],
                periodic,
            ]
        )

    rows = [
        (doc_id, "".join(generate_segment() for _ in range(rng.randrange(5))))
        for doc_id in range(120)
    ]
    assert to_multiset(remove_repeats(documents(spark, rows), width)) == to_multiset(
        brute_force_window_dedup(rows, width)
    )


def test_min_match_length_is_exact_and_matches_stop_at_document_boundaries(spark):
    a, b, c = (generate_text(seed, 200, "abcdefgh") for seed in range(3))
    texts = [
        f"<{a[:200]}>",
        f"[{a[:200]}]",
        f"<{b[:199]}>",
        f"[{b[:199]}]",
        c[:150],
        c[150:300],
        c[:300],
    ]
    result_df = remove_repeats(
        documents(spark, enumerate([*texts, "y" * 200, "z" * 201]), partitions=1)
    )
    removed_spans = {row.doc_id: row.spans for row in result_df.collect() if row.spans}
    assert removed_spans == {0: [(1, 201)], 1: [(1, 201)], 8: [(0, 201)]}


def test_job_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_window_dedup(
            read_documents(spark, sample_dir).collect(), 200
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, unfriendly_session):
    assert to_multiset(remove_repeats(odd_docs)) == to_multiset(
        brute_force_window_dedup(EDGE_CASE_ROWS, 200)
    )
    assert remove_repeats(no_docs).collect() == []


def test_one_long_text_with_thousands_of_repeats(spark):
    repeated_passage = generate_text(0, 60, "xyz")[:200]
    (row,) = remove_repeats(
        documents(
            spark,
            [
                (
                    1,
                    "".join(
                        f"{generate_text(n, 45)}{repeated_passage}" for n in range(3000)
                    ),
                )
            ],
        )
    ).collect()
    assert len(row.spans) == 3000 and repeated_passage[:40].encode() not in row.kept


def test_windows_around_frequent_line_are_not_materialized_individually(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 2000)
    line = generate_text(0, 60, "xyz")[:150]
    rows = [
        (n, f"{generate_text(n, 60)[:150]}{line}{generate_text(n + 1000, 60)[:150]}")
        for n in range(1, 301)
    ]
    with task_metrics(spark, tmp_path) as tasks:
        assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
            brute_force_window_dedup(rows, 200)
        )
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 40 * len(
        rows
    )
