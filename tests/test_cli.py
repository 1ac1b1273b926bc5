import pytest

from tests.rows import (
    HEADER,
    format_flight_line,
    make_flight_record,
    collect_sorted,
    write_export,
    write_file,
)
from wakeline.cli import main

HOUR_RANGE = ["2022-04-02 12", "2022-04-02 13"]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_canvas_batch_and_streaming_commands_end_to_end(run, tmp_path):
    export = tmp_path / "export"
    write_export(
        export / "1.csv", [("2022-04-02 12:30:00 UTC", "a", "#FF4500", "12,34")]
    )
    assert "12,34" in run("most-placed", export, *HOUR_RANGE, "--closed", "left")
    assert "12,34" in run("ingest-placements", export, tmp_path / "table", "--strict")
    assert "orange" in run("engagement-report", tmp_path / "table", *HOUR_RANGE)
    assert "46" in run(
        "sql", "SELECT x + y FROM typed", "--parquet", "typed", tmp_path / "table"
    )
    assert "12,34" in run("follow", "ingest", export, tmp_path / "ingest")
    assert "#FF4500" in run(
        "follow", "canvas", tmp_path / "ingest" / "placements", tmp_path / "canvas"
    )


def test_accepts_custom_time_formats_and_opening_minutes(run, tmp_path):
    rows = [
        ("02.04.2022 12:30", "a", "#000000", "1,1"),
        ("2022-04-01 13:20:00 UTC", "a", "#FF4500", "2,2"),
    ]
    export = write_export(tmp_path / "export.csv", rows)
    output = run(
        "ingest-mixed-times",
        export,
        tmp_path / "table",
        "--format",
        "european",
        "DD.MM.YYYY hh:mm",
    )
    assert "2022-04-02 12:30:00" in output and "european" in output
    assert (
        run("opening-study", export, tmp_path / "study", "--minutes", 20).count(
            "#FF4500"
        )
        == 2
    )


def test_builds_legs_table_from_monthly_files(run, spark, tmp_path):
    for month in ("2024-01", "2024-02"):
        write_file(
            tmp_path / "in" / f"{month}.csv",
            [
                ",".join(HEADER),
                format_flight_line(make_flight_record(f"{month}-01", dep_time="0530")),
            ],
        )
    assert run("catalog", tmp_path / "in").count("current") == 2
    run("concat", tmp_path / "in" / "*.csv", tmp_path / "merged")
    run("ingest-flights", tmp_path / "merged", tmp_path / "legs")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "legs")).select("dep_time")
    ) == [(330,), (330,)]


def test_saves_report_as_csv(run, spark, sample_dir, tmp_path):
    run(
        "report",
        "delay_percentiles",
        sample_dir,
        "--save",
        tmp_path / "out",
        "--save-format",
        "csv",
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 3


def test_invalid_time_range_exits_with_error_message(run, capsys, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("most-placed", tmp_path, *reversed(HOUR_RANGE))
    assert "is not after the start" in capsys.readouterr().err
