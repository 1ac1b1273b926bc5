"""Compare sketches and other approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import run_sql
from tests.rows import collect_sorted
from wakeline.canvas import queries as canvas
from wakeline.canvas import sketches
from wakeline.canvas.plain_sql import ALL_SIMILAR_PAINTERS
from wakeline.canvas.steps import account_hashes
from wakeline.flights import queries as flights
from wakeline.flights.distribution import DELAY_QUANTILES


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_user_counts_close(estimates_df, exact_rows):
    actual = {(key1, key2): counts for key1, key2, *counts in estimates_df.collect()}
    assert len(actual) == len(exact_rows)
    for key1, key2, placement_count, user_count in exact_rows:
        assert actual[key1, key2] == [
            placement_count,
            pytest.approx(user_count, rel=0.03, abs=1),
        ]


def test_color_reach(spark, data_dir):
    exact_sql = """
        SELECT pixel_color, placed_at::DATE AS day, count(*), count(DISTINCT [user_id]) FROM placements
        WHERE placed_at IS NOT NULL AND pixel_color IS NOT NULL GROUP BY pixel_color, ROLLUP (day)"""
    assert_user_counts_close(
        canvas.approx_color_reach(spark, data_dir),
        query_exact_rows(data_dir, exact_sql),
    )


def test_rolling_users(spark, data_dir):
    exact_sql = """
        WITH ranges AS (SELECT DISTINCT date_trunc('hour', placed_at) AS last, unnest([1, 3, 6, 24]) AS span
        FROM placements)
        SELECT last, span, count(*), count(DISTINCT [user_id])
        FROM ranges JOIN placements ON date_trunc('hour', placed_at) BETWEEN last - to_hours(span - 1) AND last
        GROUP BY ALL"""
    assert_user_counts_close(
        canvas.approx_rolling_users(spark, data_dir),
        query_exact_rows(data_dir, exact_sql),
    )


def test_hot_cells_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    injected_counts = {"third": 333_000, "just hot": 2000, "too cold": 999}
    coordinates_df = spark.range(total - sum(injected_counts.values())).select(
        (col("id") % 300_000).cast("string")
    )
    for name, count in injected_counts.items():
        coordinates_df = coordinates_df.union(spark.range(count).select(lit(name)))
    actual = collect_sorted(
        sketches.hot_cells(coordinates_df.toDF("coordinate").repartition(20))
    )
    assert actual == [
        (name, pytest.approx(injected_counts[name], abs=0.0005 * total), total)
        for name in ("just hot", "third")
    ]


def test_hot_cells(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(
            data_dir,
            "SELECT coordinate, count(*) FROM placements WHERE coordinate IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    actual = canvas.approx_hot_cells(spark, data_dir).collect()
    assert {
        coordinate
        for coordinate, count in exact_counts.items()
        if count >= 0.002 * total
    } <= {row.coordinate for row in actual}
    for row in actual:
        assert row.total == total and exact_counts[row.coordinate] >= 0.001 * total
        assert abs(row.placements - exact_counts[row.coordinate]) <= 0.0005 * total


def test_delay_percentiles(spark, data_dir):
    exact_sql = """
        SELECT dest_airport_id, list_sort(list(arr_delay)) FROM flights_raw
        WHERE arr_delay IS NOT NULL GROUP BY ROLLUP (1)"""
    delays_by_airport = dict(query_exact_rows(data_dir, exact_sql))
    estimates = flights.approx_delay_percentiles(spark, data_dir).collect()
    actual_counts = {row.airport_id: row.flights for row in estimates}
    assert actual_counts == {
        airport: len(delays) for airport, delays in delays_by_airport.items()
    }
    for row in estimates:
        delays, rank_tolerance = (
            delays_by_airport[row.airport_id],
            0.005 * row.flights + 1,
        )
        for name, q in DELAY_QUANTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= q * row.flights
                <= max_rank + rank_tolerance
            )


def test_similar_painters(spark, data_dir):
    expected = set(query_exact_rows(data_dir, ALL_SIMILAR_PAINTERS))
    actual = collect_sorted(canvas.similar_painters(spark, data_dir))
    assert expected and set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


def test_account_hashes_are_one_to_one(spark, data_dir):
    hashes = dict(account_hashes(spark, data_dir).collect())
    assert {(account,) for account in hashes} == set(
        query_exact_rows(data_dir, "SELECT user_id FROM placements_raw")
    )
    assert len(set(hashes.values())) == len(hashes) and hashes[None] is None
