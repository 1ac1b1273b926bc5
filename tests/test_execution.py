"""Tests for query execution: predicate pushdown, column pruning, shuffles and data skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
)

from tests.events import shuffled_rows, task_metrics
from tests.rows import (
    make_df,
    make_placement,
    placements,
    make_flight_record,
    records,
    collect_sorted,
)
from tests.settings import configured
from wakeline.canvas import pictures, popularity, sessions, steps, teams, territory
from wakeline.canvas import queries as canvas
from wakeline.flights import buffers, propagation, rotations, timing
from wakeline.flights import queries as flights
from wakeline.flights.legs import completed_legs
from wakeline.functions.times import period_start
from wakeline.operators.components import connected_components
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table

MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "32",
}


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_engagement_report_pushes_down_time_filters_and_prunes_columns(
    spark, sample_dir
):
    plan = get_query_plan(canvas.engagement_report(spark, sample_dir))
    assert len(re.findall(r"PushedFilters: .*LessThan\w*\(placed_at", plan)) == 3
    assert "coordinate" not in plan


def test_departure_delay_rates_read_only_required_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(flights.departure_delay_rates(spark, sample_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "origin_airport_id",
        "dep_delay",
        "cancelled",
        "diverted",
    ]


def test_delay_propagation_shuffles_once_without_skew(spark, sample_dir):
    assert (
        get_query_plan(flights.delay_propagation(spark, sample_dir)).count(
            "hashpartitioning("
        )
        == 1
    )


def test_user_sessions_shuffle_once_without_skew(spark, sample_dir):
    assert (
        get_query_plan(canvas.user_sessions(spark, sample_dir)).count(
            "hashpartitioning("
        )
        == 1
    )


def test_thumbnail_scans_once_and_prunes_user_id(spark, sample_dir):
    plan = get_query_plan(steps.thumbnail(spark, sample_dir))
    assert plan.count("ReadSchema") == 1 and "user_id" not in plan


@pytest.mark.parametrize("picture", [pictures.first_pixels, pictures.final_canvas])
def test_pictures_aggregate_placements_before_sorting(spark, sample_dir, picture):
    plan = get_query_plan(picture(read_table(spark, sample_dir, "placements")))
    plan_from_scan = plan[
        re.search(r"^\(\d+\) Scan parquet", plan, re.MULTILINE).start() :
    ]
    assert re.search(r"HashAggregate|Sort", plan_from_scan)[0] == "HashAggregate"


def test_coordinated_user_groups_push_down_filters_when_salted(
    spark, awkward_dir, unfriendly_session, monkeypatch
):
    def raise_with_plan(members_df, _):
        raise InterruptedError(get_query_plan(members_df))

    monkeypatch.setattr(teams, "fold_identical", raise_with_plan)
    with pytest.raises(
        InterruptedError,
        match=r"(?s)PushedFilters: [^\n]*LessThanOrEqual\(x,1999\).*_salt",
    ):
        canvas.coordinated_user_groups(spark, awkward_dir)


def test_near_identical_accounts_avoid_pairwise_shuffle_per_slot(spark, tmp_path):
    """2,000 accounts each skip 3 of 60 time slots, giving about 2 million pairs and 100 million co-occurrences."""
    slots = sort_array(
        transform(
            sequence(lit(1), lit(60)), lambda slot: array(F.hash("id", slot), slot)
        )
    )
    user_slots_df = spark.range(2000).select(
        col("id").alias("user_id"), explode(F.slice(slots, 1, 57)).alias("slot")
    )
    placements_df = user_slots_df.withColumns(
        {"placed_at": period_start(col("slot")[1], 300), "x": lit(0), "y": lit(0)}
    )
    with task_metrics(spark, tmp_path) as tasks:
        groups = (
            teams.coordinated_user_groups(placements_df)
            .groupBy("group_id", "group_size", "links")
            .count()
            .collect()
        )
    assert groups == [(0, 2000, 1999, 2000)]
    assert sum(shuffled_rows(tasks)) < 1_000_000


def test_short_delay_chains_are_not_shuffled_per_buffer_plan(spark, tmp_path):
    """Each aircraft propagates one delay through ten airports, so every leg is evaluated under 27 buffer plans."""
    delays = {"dep_delay": 90, "arr_delay": 90}
    rows = [
        make_flight_record(origin=i, crs_dep_time=i, tail_num=f"N{tail}", **delays)
        for tail in range(200)
        for i in range(10)
    ]
    with task_metrics(spark, tmp_path) as tasks:
        assert ("AA", 1, 15, 200, 27_000, 24_000, 0) in collect_sorted(
            buffers.buffer_savings(records(spark, rows))
        )
    assert sum(shuffled_rows(tasks)) < 8 * len(rows)


def test_buffer_savings_materialize_distinct_legs_without_shuffling_unused_columns(
    spark, sample_dir, monkeypatch
):
    def raise_with_plan(legs_df, _):
        raise InterruptedError(get_query_plan(legs_df))

    monkeypatch.setattr(buffers, "materialize", raise_with_plan)
    with pytest.raises(InterruptedError, match=r"\) Exchange\nInput \[8\]"):
        flights.schedule_buffer_savings(spark, sample_dir)


@pytest.fixture(scope="module")
def skewed(spark, sample_dir):
    """Return skewed tables where a third of the rows share one hot key and another third duplicate a single row."""

    def add_skew(df, hot_key_values):
        first_value = lit(df.first()[0])
        single_row_df = df.filter(col(df.columns[0]) == first_value).limit(1)
        duplicates_df = single_row_df.withColumn(
            "copy", explode(sequence(lit(1), lit(df.count())))
        ).drop("copy")
        hot_key_df = df.withColumns(
            {
                name: lit(value).cast(df.schema[name].dataType)
                for name, value in hot_key_values.items()
            }
        )
        return materialize(
            df.union(hot_key_df).union(duplicates_df).repartition(32), "skewed"
        )

    return {
        "placements": add_skew(
            read_table(spark, sample_dir, "placements"),
            {"user_id": None, "x": 5, "y": 5},
        ),
        "raw": add_skew(
            read_table(spark, sample_dir, "flights_raw"),
            {"tail_num": "N1", "origin_airport_id": 1},
        ),
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (sessions.event_gaps, "placements"),
        (sessions.user_sessions, "placements"),
        (territory.contested_cells, "placements"),
        (territory.rectangle_overwrites, "placements"),
        (pictures.timelapse, "placements"),
        (rotations.leg_sequence, "legs"),
        (propagation.delay_chains, "legs"),
        (rotations.with_inbound, "legs"),
        (timing.congestion_delay, "raw"),
    ],
)
def test_hot_key_is_not_shuffled_to_single_task(spark, skewed, tmp_path, job, table):
    input_df = completed_legs(skewed["raw"]) if table == "legs" else skewed[table]
    with configured(spark, MANY_TASKS_CONF), task_metrics(spark, tmp_path) as tasks:
        job(input_df).write.format("noop").mode("append").save()
    assert 0 < max(shuffled_rows(tasks)) < input_df.count() / 10


def test_hub_edges_are_split_across_tasks_when_hub_has_lower_id_neighbor(
    spark, tmp_path
):
    num_leaves = 60_000
    edges_df = spark.range(num_leaves + 1, numPartitions=32).select(
        "id", lit(1).alias("hub")
    )
    with configured(spark, MANY_TASKS_CONF), task_metrics(spark, tmp_path) as tasks:
        assert connected_components(edges_df).groupBy(
            "component"
        ).count().collect() == [(0, num_leaves + 1)]
    # The hub's 32 edge buckets are hash-partitioned, so a few collide in the same task.
    assert 0 < max(shuffled_rows(tasks)) < num_leaves / 4


def test_overlapping_requests_increase_task_count_not_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(popularity, "COUNTS_PER_TASK", 2000, raising=False)
    placements_df = placements(
        spark, [make_placement("2022-04-02 12:30", x=x) for x in (*range(2000), 7)]
    )
    request_rows = [
        (day, "2022-04-01 00", f"2022-05-{day:02} 00", None) for day in range(1, 31)
    ]
    requests_df = make_df(
        spark,
        "request_id long, start_hour string, end_hour string, closed string",
        request_rows,
    )
    with task_metrics(spark, tmp_path) as tasks:
        actual = collect_sorted(
            popularity.most_placed_per_request(placements_df, requests_df)
        )
    assert actual == [(day, "ok", 2001, "#000000", "7,0") for day in range(1, 31)]
    assert max(shuffled_rows(tasks)) < 3000
