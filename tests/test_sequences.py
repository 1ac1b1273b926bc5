"""Test per-key ordering and sessionization against plain Python loops over sorted lists."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, spark_partition_id

from tests.rows import make_df, nulls_first, collect_sorted
from wakeline.operators import sequences, skew
from wakeline.operators.sequences import Sequencer
from wakeline.operators.timeline import label_runs, sessionize

rng = random.Random(3)
ROWS = [
    (
        rng.choice(["hot", "hot", None, None, "a", f"k{rng.randrange(40)}"]),
        rng.randrange(-30, 60),
        rng.choice([0, 1, None]),
    )
    for _ in range(600)
] + [("hot", 5, 1)] * 50
SCHEMA = "key string, step int, note int"


def sorted_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows, key=nulls_first):
        groups[key].append(tuple(rest))
    return groups


@pytest.fixture(
    params=[None, (10_000, 0), (150, 2)], ids=["every key", "no key", "hot keys"]
)
def order(request, spark, monkeypatch):
    """Return a Sequencer with a fixed ordering that chunks all keys, no keys or only hot keys."""
    monkeypatch.setattr(sequences, "COPIES_PER_BLOCK", 7)
    untuned = Sequencer(["key"], ["step", "note"], floor(col("step") / 8))
    if request.param is None:
        return untuned
    skew_threshold, expected_hot_key_count = request.param
    monkeypatch.setattr(skew, "HARMLESS_ROWS", skew_threshold)
    tuned = untuned.tuned_to(make_df(spark, SCHEMA, ROWS))
    assert len(tuned.hot_keys.rows) == expected_hot_key_count
    return tuned


@pytest.mark.parametrize("counted_before", [False, True])
def test_pairs_each_row_with_previous_row(spark, order, counted_before):
    expected = Counter(
        (key, row, previous, row == previous)
        for key, rows in sorted_by_key(ROWS).items()
        for previous, row in zip([None, *rows], rows, strict=False)
    )
    df = make_df(spark, SCHEMA, ROWS)
    actual = Counter()
    for pair in (
        order.pairs(order.count_copies(df), "copies")
        if counted_before
        else order.pairs(df)
    ).collect():
        actual[
            pair.key, (pair.step, pair.note), pair.previous, pair.repeat
        ] += pair.weight
    assert actual == expected


def test_assigns_row_numbers_per_key(spark, order):
    expected = [
        (key, *row, index + 1, rows[index - 1] if index else None, len(rows))
        for key, rows in sorted_by_key(ROWS).items()
        for index, row in enumerate(rows)
    ]
    assert Counter(order.numbered(make_df(spark, SCHEMA, ROWS)).collect()) == Counter(
        expected
    )


def test_finds_latest_strictly_earlier_row(spark, order):
    expected = [
        (
            key,
            *row,
            next((other for other in reversed(rows) if other[0] < row[0]), None),
        )
        for key, rows in sorted_by_key(ROWS).items()
        for row in rows
    ]
    assert Counter(
        order.with_earlier(make_df(spark, SCHEMA, ROWS)).collect()
    ) == Counter(expected)


def test_forward_fill_crosses_all_null_chunks(spark, order):
    rows = [(*row, row[1] if row[1] % 29 == 0 else None) for row in set(ROWS)]
    expected = []
    for key, sorted_rows in sorted_by_key(rows).items():
        latest = None
        for step, note, value in sorted_rows:
            latest = latest if value is None else value
            expected.append((key, step, note, latest))
    assert (
        collect_sorted(
            order.fill_forward(make_df(spark, f"{SCHEMA}, value int", rows), "value")
        )
        == expected
    )


def test_numbering_spreads_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(400_000).select(
        lit("hot").alias("key"), lit(1).alias("step")
    )
    numbered = (
        Sequencer(["key"], ["step"], col("step"))
        .tuned_to(duplicates)
        .numbered(duplicates)
    )
    assert numbered.agg(count_distinct("position"), F.max("position")).first() == (
        400_000,
        400_000,
    )
    assert (
        numbered.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400_000 / 3
    )


@pytest.mark.parametrize("max_gap", [0, 900, 30_000, None])
def test_sessions_split_when_gap_exceeds_max_gap(spark, max_gap):
    gap_rng = random.Random(5)
    events = [("untimed", None), ("a", None)]
    for key in ("a", "b", None):
        event_time = datetime(1969, 12, 30)
        for _ in range(300):
            event_time += timedelta(
                seconds=gap_rng.choice(
                    [
                        0,
                        0.000001,
                        0.4,
                        0.999999,
                        1,
                        299.7,
                        900.999999,
                        901,
                        21_600,
                        50_000,
                    ]
                )
            )
            events.append((key, event_time))

    expected_sessions, expected_labels = [], []
    for key, times in sorted_by_key(row for row in events if row[1]).items():
        session_number, previous_time = 0, None
        for (event_time,) in times:
            gap = (
                (event_time - previous_time) // timedelta(seconds=1)
                if previous_time
                else None
            )
            if gap is None or (max_gap is not None and gap > max_gap):
                session_number += 1
                expected_sessions.append(
                    (key, session_number, event_time, event_time, 1, 0, gap)
                )
            else:
                _, _, started_at, _, count, active_seconds, opening_gap = (
                    expected_sessions.pop()
                )
                expected_sessions.append(
                    (
                        key,
                        session_number,
                        started_at,
                        event_time,
                        count + 1,
                        active_seconds + gap,
                        opening_gap,
                    )
                )
            expected_labels.append((key, event_time, session_number))
            previous_time = event_time

    gap_rng.shuffle(events)
    df = make_df(spark, "key string, at timestamp_ntz", events)
    assert collect_sorted(sessionize(df, ["key"], "at", max_gap)) == expected_sessions
    if max_gap is not None:
        assert collect_sorted(label_runs(df, ["key"], "at", max_gap)) == expected_labels
