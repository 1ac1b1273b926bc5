from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_into_words,
)
from tests.rows import make_df
from wakeline.llm import queries
from wakeline.llm.curriculum import plan_curriculum


def make_schedules_df(spark, weights):
    return make_df(spark, "source string, weights array<double>", list(weights.items()))


def expected_redistributed_targets(rows):
    """Return the word count and expected target for each source.

    A budget of 150% of the corpus is allocated with weights cycling through 5, 2 and 1. Each target is capped at
    twice the source's size, and the excess is redistributed.
    """
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_into_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * words_per_weight > 2 * sizes[source]
        }
        if not capped:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        targets |= capped
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, unfriendly_session
):
    sources = ["hot", "Z", "hot", None, "é", "hot", "a", "b", "b"]
    rows = [(i, generate_text(i, i % 31), None, sources[i % 9]) for i in range(900)]
    sizes, targets = expected_redistributed_targets(rows)
    usage = queries.build_curriculum(documents(spark, rows)).usage().collect()
    sampled_words = Counter()
    for row in usage:
        _, text, _, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_into_words(text)),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert len(usage) == len(rows) and all(
        abs(sampled_words[source] - targets[source]) <= 15 for source in sizes
    )
    assert (
        queries.build_curriculum(documents(spark, rows[::-1], partitions=7))
        .usage()
        .collect()
        == usage
    )


def test_source_mix_follows_weight_schedule(spark):
    weights = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 6.0, 2.0], "steady": [1.0]}
    rows = [(i, "word", None, [*weights, "unlisted"][i % 4]) for i in range(4000)]
    plan = plan_curriculum(
        documents(spark, rows), make_schedules_df(spark, weights), volume=0.4
    )
    positions = {
        row.doc_id: row.positions[0] for row in plan.usage().collect() if row.taken
    }
    assert [row.doc_id for row in plan.documents().collect()] == sorted(
        positions, key=lambda i: (positions[i], i)
    )

    def integrate(points, cutoff):
        times = np.linspace(0, cutoff, 10_001)
        return np.trapezoid(
            np.interp(times, np.linspace(0, 1, len(points)), points), times
        )

    words_per_area = 1600 / sum(integrate(points, 1) for points in weights.values())
    for cutoff in (0.1, 1 / 3, 0.5, 0.8, 1):
        source_counts = Counter(
            rows[doc_id][3]
            for doc_id, position in positions.items()
            if position <= cutoff
        )
        assert all(
            abs(source_counts[name] - words_per_area * integrate(points, cutoff)) < 0.51
            for name, points in weights.items()
        )
        assert source_counts["unlisted"] == 0


def test_mixing_leaves_edge_case_rows_unchanged(odd_docs):
    plan = queries.build_curriculum(odd_docs)
    usage = plan.usage().collect()
    mixed_df = plan.documents()
    sizes, targets = expected_redistributed_targets(EDGE_CASE_ROWS)
    expected = [
        (i, len(split_into_words(text)), sizes[source], round(targets[source], 5))
        for i, text, _, source in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (*row[:3], round(row.target, 5)) for row in usage
    ) == to_multiset(expected)
    assert mixed_df.columns == odd_docs.columns and set(to_multiset(mixed_df)) <= set(
        to_multiset(odd_docs)
    )
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in usage for _ in row.positions
    )


def test_plan_handles_empty_input_and_uses_no_python_udfs(spark, no_docs):
    assert queries.build_curriculum(no_docs).usage().collect() == []
    blank_plan = queries.build_curriculum(documents(spark, [(1, None), (2, " ")]))
    assert to_multiset(blank_plan.usage()) == to_multiset(
        [(1, 0, 0, 0.0, 0, []), (2, 0, 0, 0.0, 0, [])]
    )
    assert (
        "Python"
        not in blank_plan.documents()._jdf.queryExecution().executedPlan().toString()
    )
