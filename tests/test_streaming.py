"""Streaming results must match the batch results regardless of row order, micro-batching and replays."""

from datetime import datetime, timedelta
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, count, element_at, sort_array, struct
from tests.events import scanned_rows, task_metrics
from tests.rows import (
    make_placement,
    placements,
    make_flight_record,
    collect_sorted,
    write_export,
)
from wakeline.canvas import engagement, sessions
from wakeline.canvas.layout import filter_valid_pixels, filter_timestamped
from wakeline.flights import rotations
from wakeline.flights.legs import completed_legs
from wakeline.sources.schemas import PLACEMENTS
from wakeline.sources.tables import read_table, table_path
from wakeline.streaming.ingest import PlacementIngest, read_export_stream


def raise_interrupted(*_):
    raise InterruptedError


def batch_canvas(placements):
    pixels = sort_array(collect_list(struct("placed_at", "pixel_color")))
    first_and_last = [
        element_at(pixels, index)[field]
        for index in (1, -1)
        for field in ("placed_at", "pixel_color")
    ]
    return (
        filter_timestamped(filter_valid_pixels(placements))
        .groupBy("x", "y")
        .agg(*first_and_last, count("*"))
    )


def batch_new_users(placements):
    return (
        engagement.hourly_engagement(placements)
        .filter("new_users > 0")
        .select("hour_start", "new_users")
    )


def batch_sessions(placements):
    return sessions.user_sessions(placements).select(
        "user_id", "started_at", "ended_at", "events"
    )


def batch_propagation(raw_flights):
    conditions = (None, rotations.is_inherited_delay(), rotations.is_source_delay())
    return (
        rotations.get_consecutive_legs(completed_legs(raw_flights))
        .groupBy("origin_airport_id")
        .agg(*map(rotations.legs_where, conditions))
    )


def make_out_of_order_batches(data_dir, table_name, sort_columns):
    """Split a table by time into three batches, ordered middle, last, first, with some rows reassigned at random."""
    rows = pq.read_table(table_path(data_dir, table_name)).sort_by(
        [(column, "ascending") for column in sort_columns]
    )
    rng = np.random.default_rng(1)
    batch_ids = np.arange(len(rows)) * 3 // len(rows)
    batch_ids = np.where(
        rng.random(len(rows)) < 0.15, rng.integers(3, size=len(rows)), batch_ids
    )
    return [rows.filter(batch_ids == batch_id) for batch_id in (1, 2, 0)]


def make_returning_user_placements(batch_index):
    return [
        make_placement(datetime(2022, 4, 1) + timedelta(batch_index), user)
        for user in range(20)
    ]


def make_new_user_placements(batch_index):
    return [
        make_placement(
            datetime(2022, 4, 1) + timedelta(batch_index), 20 * batch_index + user
        )
        for user in range(20)
    ]


def make_fleet_records(batch_index):
    return [
        make_flight_record(f"{2000 + batch_index}-01-01", tail_num=f"N{aircraft}")
        for aircraft in range(20)
    ]


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that writes an export file, runs a new ingest job to completion and returns the job."""

    def run(rows):
        write_export(tmp_path / "landing" / f"{uuid4()}.csv", rows)
        job = PlacementIngest(spark, tmp_path / "live")
        job.start(read_export_stream(spark, tmp_path / "landing")).awaitTermination()
        return job

    return run


def make_export_rows(users):
    return [
        ("2022-04-02 12:00:00 UTC", f"user {user}", "#000000", "1,2") for user in users
    ]


def test_streaming_ingest_quarantines_malformed_rows_without_rescanning_valid_rows(
    spark, tmp_path, ingest
):
    valid_rows = make_export_rows(range(40_000))
    malformed_row = (None, "a", None, None)
    with task_metrics(spark, tmp_path) as tasks:
        job = ingest([*valid_rows, malformed_row])
    assert job.read().count() == len(valid_rows) and collect_sorted(
        job.quarantine()
    ) == [malformed_row]
    assert sum(scanned_rows(tasks)) < 4.5 * len(valid_rows)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_streaming_ingest_handles_empty_and_all_malformed_batches_and_keeps_duplicates_in_quarantine(
    ingest,
):
    null_user_row = ("2022-04-02 12:00:00 UTC", None, None, "+1,-2,x")
    # Synthetic malformed rows created for this test.
    malformed_rows = [
        (None,) * 4,
        ("2022-02-30 12:00:00 UTC", ' "a" ', "red", "1,2"),
        (null_user_row[0], "a", None, None),
    ]
    for rows in (
        [],
        malformed_rows * 2,
        [null_user_row] * 2,
        [null_user_row, *malformed_rows],
    ):
        job = ingest(rows)
    assert collect_sorted(job.read()) == [
        (datetime(2022, 4, 2, 12), None, None, "+1,-2,x", 1, -2)
    ]
    assert collect_sorted(job.quarantine()) == [
        row for row in malformed_rows for _ in range(3)
    ]
