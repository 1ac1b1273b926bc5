"""End-to-end tests for the canvas jobs, using a sample small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.events import task_metrics
from tests.rows import collect_sorted, write_export, write_file
from wakeline.canvas import engagement, pictures, popularity
from wakeline.canvas.ingest import (
    ingest_mixed_time_formats,
    ingest_placements,
    ingest_placements_xy,
    read_quarantine,
)
from wakeline.canvas.layout import RegionOpening
from wakeline.canvas.reconciliation import compare_color_use
from wakeline.operators.ranges import TimeRange
from wakeline.plans.opening_study import run_opening_study
from wakeline.sources.filesystem import Storage

HOUR_RANGE = ("2022-04-02 12", "2022-04-02 13")
SAMPLE = [
    ("2022-04-02 12:40:01.1 UTC", "a", "#FF4500", "2,2"),
    ("2022-04-02 11:59:59.999 UTC", "a", "#000000", "0,0"),
    ("2022-04-02 12:00:00 UTC", "b", "#FFFFFF", "1,1"),
    ("2022-04-02 12:00:00.9 UTC", "a", "#000000", "1,1"),
    ("2022-04-02 12:15:01.1 UTC", "a", "#000000", "2,2"),
    ("2022-04-02 12:45:01.1 UTC", "a", "#FF4500", "1000,5"),
    ("2022-04-02 12:10:00 UTC", "c", "#FFFFFF", "1001,5"),
    ("2022-04-02 12:30:00 UTC", "c", "#D4D7D9", "3,4,9,9"),
    ("2022-04-02 12:30:00 UTC", "d", "#FF4500", "3,4"),
    ("2022-04-02 13:00:00 UTC", "e", "#FFFFFF", "1,1"),
]
# Synthetic malformed rows.
INVALID_TIME_ROW = ("noon", ' "odd", id ', " #abc ", "5,6")
INVALID_COORDINATE_ROW = ("2022-04-02 12:00:00 UTC", "a", "#000000", "3, 4")
NULL_ROW = (None, None, None, None)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("export") / "history.csv", SAMPLE)


@pytest.fixture(scope="module")
def table(spark, export, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("typed") / "placements")
    ingest_placements_xy(spark, export, path)
    return path


def test_ingest_preserves_all_rows_and_hashes_deterministically(spark, tmp_path, table):
    source = write_export(
        tmp_path / "in.csv",
        [INVALID_TIME_ROW, INVALID_COORDINATE_ROW, INVALID_COORDINATE_ROW, NULL_ROW],
    )
    for _ in range(2):
        ingested_df = ingest_placements(spark, source, tmp_path / "out")
    noon_row = (datetime(2022, 4, 2, 12), "#000000", "3, 4")
    assert collect_sorted(ingested_df.drop("user_id")) == [
        (None, None, None),
        (None, " #abc ", "5,6"),
        noon_row,
        noon_row,
    ]
    assert ingested_df.filter("user_id IS NULL").count() == 1
    assert (
        spark.read.parquet(table).join(ingested_df, "user_id", "left_semi").count() == 5
    )


def test_invalid_coordinates_are_quarantined_unchanged(spark, tmp_path):
    ingested_df = ingest_placements_xy(
        spark,
        write_export(
            tmp_path / "in.csv", [INVALID_TIME_ROW, INVALID_COORDINATE_ROW, NULL_ROW]
        ),
        tmp_path / "out",
    )
    assert collect_sorted(ingested_df.select("x", "y")) == [(None, None), (5, 6)]
    assert collect_sorted(read_quarantine(spark, tmp_path / "out")) == [
        INVALID_COORDINATE_ROW
    ]


@pytest.mark.parametrize(
    ("ingest", "row", "message"),
    [
        (ingest_placements, INVALID_TIME_ROW, "unreadable placed_at: noon"),
        (ingest_placements_xy, INVALID_COORDINATE_ROW, "coordinate: 3, 4"),
    ],
)
def test_strict_ingest_failure_preserves_existing_table(
    spark, tmp_path, export, ingest, row, message
):
    ingest(spark, export, tmp_path / "out", strict=True)
    with pytest.raises(Exception, match=message):
        ingest(
            spark,
            write_export(tmp_path / "bad.csv", [SAMPLE[0], row]),
            tmp_path / "out",
            strict=True,
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(SAMPLE)


@pytest.mark.parametrize(
    ("closed", "count", "coordinate"),
    [("both", 9, "1,1"), ("left", 8, "1,1"), ("neither", 7, "2,2")],
)
def test_most_placed_respects_boundary_inclusivity(
    spark, export, closed, count, coordinate
):
    assert popularity.most_placed_in_files(spark, export, *HOUR_RANGE, closed).first()[
        3:
    ] == (count, "#FF4500", coordinate)


def test_most_placed_parses_quoted_timestamps_at_range_boundaries(spark, tmp_path):
    times = ["12:00:00 UTC", "13:00:00.000 UTC", "13:00:00.001 UTC", "12:30"]
    lines = [f'"2022-04-02 {time}","",#000000,",7"' for time in times]
    source = write_file(
        tmp_path / "in.csv", ["timestamp,user_id,pixel_color,coordinate", *lines]
    )
    assert popularity.most_placed_in_files(spark, source, *HOUR_RANGE, "both").first()[
        3:
    ] == (2, "#000000", ",7")


def test_engagement_report(spark, table):
    assert collect_sorted(
        engagement.engagement_report_of_table(spark, table, *HOUR_RANGE)
    ) == [
        ("avg_session_seconds", None, 975),
        ("color_1", "orange", 2),
        ("color_2", "black", 1),
        ("color_3", "white", 1),
        ("first_time_users", None, 2),
        ("p50", None, 2),
        ("p75", None, 4),
        ("p90", None, 4),
        ("p99", None, 4),
    ]


def test_session_length_with_and_without_leading_gap(spark, table):
    actual = engagement.avg_session_length(
        spark.read.parquet(table), [TimeRange.parse(*HOUR_RANGE)]
    ).first()[1:]
    assert actual == (4, 975, 300)


def test_first_pixel_raster_is_dense_and_defaults_to_white(spark, table, tmp_path):
    cells_df = pictures.draw_first_pixels(
        spark.read.parquet(table), tmp_path / "raster"
    )
    raster_df = spark.read.parquet(str(tmp_path / "raster"))
    not_white = "r + g + b < 3"
    actual = set(collect_sorted(cells_df.select("x", "y", "pixel_color")))
    assert {(1, 1, "#FFFFFF"), (2, 2, "#000000"), (3, 4, "#D4D7D9")} < actual
    assert raster_df.agg(F.count("*"), F.sum(col("y") * 2000 + col("x"))).first() == (
        4_000_000,
        sum(range(4_000_000)),
    )
    assert collect_sorted(raster_df.filter(not_white)) == collect_sorted(
        cells_df.filter(not_white).select(*raster_df.columns)
    )


def test_early_activity_uses_given_region_openings(spark, table, tmp_path):
    placements_df = spark.read.parquet(table)
    assert collect_sorted(
        pictures.early_placements(placements_df).select("x", "y")
    ) == [(1001, 5)]
    cells_df = pictures.draw_early_activity(
        placements_df,
        tmp_path / "raster",
        [RegionOpening(datetime(2022, 4, 2, 12), 1, 1)],
        minutes=1,
    )
    assert collect_sorted(cells_df) == [(1, 1, 2)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "raster")).filter("g < 1")
    ) == [(1, 1, 1, 0, 0)]


def test_export_reconciles_with_ingested_table(spark, export, table):
    color_counts = [
        ("#000000", 2, 2),
        ("#D4D7D9", 1, 1),
        ("#FF4500", 3, 3),
        ("#FFFFFF", 2, 2),
    ]
    expected = [
        (source_format, *row)
        for source_format in ("csv", "parquet")
        for row in color_counts
    ]
    assert (
        collect_sorted(compare_color_use(spark, export, table, *HOUR_RANGE)) == expected
    )


def test_ingest_scans_export_once_and_commits_quarantine_with_table(
    spark, tmp_path, export, monkeypatch
):
    rows = [(timestamp, "a" * 100_000, *rest) for timestamp, _, *rest in SAMPLE]
    long_id_export = write_export(tmp_path / "in.csv", [INVALID_COORDINATE_ROW, *rows])
    with task_metrics(spark, tmp_path) as tasks:
        ingest_placements_xy(spark, long_id_export, tmp_path / "out")
    assert (
        1_000_000
        < sum(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < 1_200_000
    )

    def fail_rename(*_):
        raise InterruptedError

    monkeypatch.setattr(Storage, "rename", fail_rename)
    with pytest.raises(InterruptedError):
        ingest_placements_xy(spark, export, tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("user_id").distinct().count()
        == 1
    )
    assert collect_sorted(read_quarantine(spark, tmp_path / "out")) == [
        INVALID_COORDINATE_ROW
    ]


def test_time_range_filter_scans_only_relevant_days(spark, tmp_path):
    rows = [
        (f"2022-04-0{1 + i % 4} 12:30:00 UTC", "a", "#000000", "1,1")
        for i in range(400)
    ]
    ingest_placements(spark, write_export(tmp_path / "in.csv", rows), tmp_path / "out")
    with task_metrics(spark, tmp_path) as tasks:
        assert ("p50", None, 100) in collect_sorted(
            engagement.engagement_report_of_table(spark, tmp_path / "out", *HOUR_RANGE)
        )
    # Three scans read the requested day; the first-time user check also reads the previous day.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 600


def test_timestamps_are_parsed_with_first_matching_format(spark, tmp_path, caplog):
    timestamp = datetime(2022, 4, 2, 12, 30, 0, 500_000)
    default_cases = {
        "2022-04-02 12:30:00.5 UTC": (timestamp, "export"),
        "2022-04-02T12:30:00.500Z": (timestamp, "iso"),
        "2022-04-02 12:30:00.500000": (timestamp, "plain"),
        "2022-04-02 12": (datetime(2022, 4, 2, 12), "hour"),
        "2022-04-02 24": (None, "unreadable"),
        "2022-04-02t12:30:00z": (None, "unreadable"),
        None: (None, "missing"),
    }
    custom_cases = {
        "02.04.2022 [12]": (datetime(2022, 2, 4, 12), "us"),
        "13.04.2022 [00]": (datetime(2022, 4, 13), "european"),
    }
    formats = {"us": "MM.DD.YYYY [hh]", "european": "DD.MM.YYYY [hh]"}
    for expected, options in (
        (default_cases, {}),
        (custom_cases, {"formats": formats}),
    ):
        source = write_export(
            tmp_path / "in.csv", [(text, "a", None, text) for text in expected]
        )
        with caplog.at_level("INFO", "wakeline"):
            ingested_df = ingest_mixed_time_formats(
                spark, source, tmp_path / "out", **options
            )
        assert {row.coordinate: row[:2] for row in ingested_df.collect()} == expected
    assert "'unreadable': 2" in caplog.text
    with pytest.raises(ValueError, match="needs YYYY"):
        ingest_mixed_time_formats(spark, source, tmp_path / "out", {"clock": "hh:mm"})


def test_opening_study_overlays_both_rasters_and_reuses_ingested_table(spark, tmp_path):
    early = "2022-04-01 13:10:00 UTC"
    late = "2022-04-01 13:11:00 UTC"
    rows = [
        (early, "a", "#0000ff", "1,1"),
        (early, "a", "blue", "2,2"),
        (late, "a", "#000000", "3,3"),
        INVALID_COORDINATE_ROW,
    ]
    source = write_export(tmp_path / "in.csv", rows)
    output_dir = tmp_path / "out"
    expected_overlay = [
        (1, 1, "#0000FF", 1, "#0000FF"),
        (2, 2, None, 1, "#FFFFFF"),
        (3, 3, "#000000", 0, "#FFFFFF"),
    ]
    assert (
        collect_sorted(run_opening_study(spark, source, output_dir).drop("placed_at"))
        == expected_overlay
    )
    assert collect_sorted(spark.read.parquet(f"{output_dir}/quarantine")) == [
        INVALID_COORDINATE_ROW
    ]
    for name, expected_x in {
        "first_pixel": [(1,), (3,)],
        "early_activity": [(1,), (2,)],
        "overlay": [(1,)],
    }.items():
        raster_df = spark.read.parquet(f"{output_dir}/{name}_raster")
        assert (
            raster_df.count() == 4_000_000
            and collect_sorted(raster_df.filter("g < 1").select("x")) == expected_x
        )

    ingested_files = set((output_dir / "placements").iterdir())
    assert (
        run_opening_study(spark, source, output_dir, minutes=11)
        .filter("overlay_color = '#000000'")
        .count()
        == 1
    )
    assert set((output_dir / "placements").iterdir()) == ingested_files
