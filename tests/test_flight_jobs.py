"""End-to-end tests for the flight jobs, using samples small enough to verify by hand."""

import gzip
from datetime import date, datetime

import pytest

from tests.rows import (
    HEADER,
    format_flight_line,
    make_df,
    make_flight_record,
    records,
    collect_sorted,
    write_file,
)
from tests.settings import configured
from wakeline.flights import loading, network, propagation, rates, timing
from wakeline.flights.downloads import Downloads, catalog_downloads, parse_downloads
from wakeline.flights.ingest import export_year, ingest_flights
from wakeline.flights.legs import completed_legs
from wakeline.flights.loading import CurrentLegs, MonthlyLegs
from wakeline.flights.monthly_csv import concat_files
from wakeline.plans import flight_study
from wakeline.sources.schemas import AIRPORTS, LEGS

SAMPLE = [
    make_flight_record(
        f"2024-01-0{day}",
        origin,
        dest,
        tail_num=tail,
        dep_time=dep_time,
        dep_delay=dep_delay,
        arr_delay=arr_delay,
    )
    for day, tail, origin, dest, dep_time, dep_delay, arr_delay in [
        (1, "N1", 1, 2, 530, 0, 20),
        (1, "N1", 2, 1, 945, 16, 15),
        (1, "N1", 1, 2, 1300, 30, 40),
        (2, "N1", 2, 1, 5, 15, -3),
        (2, "N1", 1, 4, 800, -2, None),
        (2, "N1", 4, 2, 1200, 45, 50),
        (1, "N2", 3, 1, 130, 20, 16),
        (1, "N2", 1, 2, 1000, 25, 5),
        (1, "N2", 2, 1, 2400, 0, 0),
        (2, "N2", 1, 3, 700, 17, 2),
        (2, "N2", 3, 2, 1100, 1, 1),
    ]
] + [
    make_flight_record(origin=2, tail_num="N1", cancelled=1),
    make_flight_record(origin=2, tail_num="N2", dep_delay=50, diverted=1),
]


def write_monthly_file(path, rows, header=HEADER, modified=None):
    """Write a monthly CSV from records or preformatted lines. Malformed lines in these tests are synthetic."""
    lines = [
        row if isinstance(row, str) else format_flight_line(row, header) for row in rows
    ]
    return write_file(path, [",".join(header), *lines], modified)


def stop(*_):
    raise InterruptedError


def test_delay_rates_and_propagation_on_sample(spark):
    legs_df = completed_legs(records(spark, SAMPLE))
    assert collect_sorted(rates.departure_delay_rates(legs_df)) == [
        (1, 5, 3, 3 / 5, 1),
        (2, 3, 1, 1 / 3, 2),
    ]
    assert collect_sorted(rates.arrival_delay_rates(legs_df)) == [
        (1, 4, 1, 1 / 4, 2),
        (2, 5, 3, 3 / 5, 1),
    ]
    assert rates.delay_rate_correlation(legs_df).first() == (2, pytest.approx(-1))
    assert collect_sorted(propagation.delay_propagation(legs_df)) == [(9, 3, 2, 2 / 3)]
    assert collect_sorted(propagation.source_delay_airports(legs_df)) == [
        (1, 4, 2, 2 / 4, 1),
        (2, 3, 0, 0, 2),
    ]


def test_dst_gaps_and_overlaps_use_earlier_offset(spark):
    local_times = [("2024-03-10", 230), ("2024-11-03", 130), ("2024-12-31", 2400)]
    legs_df = completed_legs(
        records(
            spark,
            [
                make_flight_record(day, crs_dep_time=dep_time)
                for day, dep_time in local_times
            ],
        )
    )
    airports_df = make_df(
        spark, AIRPORTS, [{"airport_id": 1, "time_zone": "America/New_York"}]
    )
    expected = [
        datetime(2024, 3, 10, 7, 30),
        datetime(2024, 11, 3, 5, 30),
        datetime(2025, 1, 1, 5),
    ]
    assert (
        sorted(
            row.sched_dep_utc
            for row in timing.compute_utc_times(legs_df, airports_df).collect()
        )
        == expected
    )


def test_reachability_extends_path_with_more_hops_but_earlier_arrival(spark):
    hops = [
        (1, 3, 600, 1200),
        (1, 2, 600, 700),
        (2, 3, 700, 800),
        (3, 4, 900, 1000),
        (4, 5, 959, 1100),
    ]
    rows = [
        make_flight_record(
            "2024-01-01",
            origin,
            dest,
            dep_time=dep_time,
            arr_time=arr_time,
            dep_delay=20,
            arr_delay=20,
        )
        for origin, dest, dep_time, arr_time in hops
    ]
    reachable_df = network.delay_reachability(
        completed_legs(records(spark, rows))
    ).drop("fl_date")
    assert collect_sorted(reachable_df) == [(2, 1, 700), (3, 1, 800), (4, 3, 1000)]


def test_ingest_reads_columns_by_name_and_overwrites_table(spark, tmp_path):
    write_monthly_file(tmp_path / "in" / "a.csv", SAMPLE[:6])
    write_monthly_file(
        tmp_path / "in" / "b [2].csv", SAMPLE[6:], ["EXTRA", *reversed(HEADER)]
    )
    for _ in range(2):
        legs_df = ingest_flights(spark, tmp_path / "in", tmp_path / "out")
    assert legs_df.schema == LEGS
    assert collect_sorted(legs_df) == collect_sorted(
        completed_legs(records(spark, SAMPLE))
    )
    assert legs_df.count() == 11


@pytest.mark.parametrize(
    ("row", "header", "message"),
    [
        (
            make_flight_record(),
            HEADER[:-1],
            "lacks the columns DIV_ACTUAL_ELAPSED_TIME",
        ),
        (make_flight_record("2023-02-29"), HEADER, "impossible flight date: 2023-2-29"),
        (
            make_flight_record("2023-13-01", cancelled=1),
            HEADER,
            "impossible flight date: 2023-13-1",
        ),
        (make_flight_record(dep_delay="late"), HEADER, "MALFORMED_RECORD"),
    ],
)
def test_ingest_fails_on_bad_input_and_writes_nothing(
    spark, tmp_path, row, header, message
):
    with pytest.raises(Exception, match=message):
        ingest_flights(
            spark,
            write_monthly_file(tmp_path / "in.csv", [row], header),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_export_escapes_embedded_quotes_by_doubling(spark, tmp_path):
    airports_df = make_df(
        spark, AIRPORTS, [{"airport_id": 1, "airport_name": 'Zürich "Nord", Ost'}]
    )
    raw_df = records(
        spark, [make_flight_record("2023-05-06"), make_flight_record("2024-01-01")]
    ).coalesce(1)
    for year in (2024, 2023):
        export_year(raw_df, airports_df, year, tmp_path / "out")
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text("utf-8").splitlines()[1:] == [
        '2023-05-06,AA,,"Zürich ""Nord"", Ost",,,,,,,'
    ]


def test_concat_preserves_lines_and_rejects_mismatched_headers(spark, tmp_path, caplog):
    data_lines = [
        "1,2",
        "1,2",
        ' "cut, ',
        "\t",
        "#3,4",
        *(f"{i},é" for i in range(300)),
    ]
    write_file(tmp_path / "in" / "a 100%.csv", ["A,B", "", "   ", "A,B", *data_lines])
    write_file(tmp_path / "in" / "b.csv", ["B,A", "9,9"])
    write_file(tmp_path / "in" / "c.csv", ["A,B"])
    (tmp_path / "in" / "d.csv.gz").write_bytes(
        gzip.compress("\N{BYTE ORDER MARK}A,B\r\n5,6\r\n".encode())
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for _ in range(2):
            merged = concat_files(spark, f"{tmp_path}/in/*.csv*", tmp_path / "out")

    output_parts = [
        file.read_text("utf-8").splitlines()
        for file in (tmp_path / "out").glob("part-*")
    ]
    assert len(output_parts) > 3 and all(lines[0] == "A,B" for lines in output_parts)
    assert sorted(line for lines in output_parts for line in lines[1:]) == sorted(
        [*data_lines, "5,6"]
    )
    assert merged.lines.count() == len(data_lines) + 1
    assert (
        collect_sorted(merged.rejected) == [("b.csv", "B,A")]
        and "rejected b.csv" in caplog.text
    )
    with pytest.raises(ValueError, match="overlaps"):
        concat_files(spark, f"{tmp_path}/in/*.csv", tmp_path / "in" / "merged")


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    reasons_by_line = {
        "": "field_count",
        ",".join(HEADER): "header",
        format_flight_line(make_flight_record()) + ",": "field_count",
        format_flight_line(make_flight_record(dep_delay="1e3")): "bad_number",
        format_flight_line(make_flight_record(dep_time=2**31)): "bad_number",
        format_flight_line(make_flight_record("2024-02-30")): "bad_date",
        format_flight_line(make_flight_record(op_unique_carrier=None)): "no_carrier",
        format_flight_line(make_flight_record(dest=None)): "no_airport",
    }
    write_monthly_file(
        tmp_path / "a.csv",
        [*reasons_by_line, make_flight_record(dep_time="2461", dep_delay="-3.00")],
    )
    write_monthly_file(tmp_path / "b.csv", ["1"], ["YEAR"])
    parsed = parse_downloads(Downloads.from_folder(spark, tmp_path))
    expected = [
        *(("a.csv", reason, line) for line, reason in reasons_by_line.items()),
        ("b.csv", "missing_column", "1"),
    ]
    assert collect_sorted(parsed.quarantine.drop("file_id")) == sorted(expected)
    assert collect_sorted(parsed.records.select("dep_time", "dep_delay")) == [
        (2461, -3)
    ]
    assert collect_sorted(parsed.files.select("total_lines", "bad_lines")) == [
        (1, 1),
        (9, 8),
    ]


def test_month_partition_is_fully_overwritten_only_by_newer_valid_file(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"

    def load():
        return MonthlyLegs(spark, tmp_path / "out").load(
            Downloads.from_folder(spark, landing_dir)
        )

    def open_table():
        return MonthlyLegs(spark, tmp_path / "out")

    write_monthly_file(landing_dir / "2024_01.csv", [*SAMPLE, "cut"], modified=2000)
    write_monthly_file(
        landing_dir / "2024_02.csv", [make_flight_record("2024-02-01")], modified=2000
    )
    write_monthly_file(
        landing_dir / "2024_03.csv", [make_flight_record("2024-03-01")], modified=2000
    )
    assert (load(), load()) == (3, 0)
    summary_before = collect_sorted(open_table().summary())
    files_before = set(open_table().legs().inputFiles())
    assert summary_before[0] == (date(2024, 1, 1), "2024_01.csv", 14, 1, 11, 6)

    write_monthly_file(
        landing_dir / "2024_01.csv",
        [make_flight_record("2023-12-31", dep_delay=99)],
        HEADER[::-1],
        modified=3000,
    )
    write_monthly_file(landing_dir / "2024_02_older.csv", SAMPLE, modified=1000)
    write_monthly_file(landing_dir / "2024_02_broken.csv", ["nonsense"], modified=3000)
    write_monthly_file(
        landing_dir / "2024_03_all_cancelled.csv",
        [make_flight_record(cancelled=1)],
        modified=3000,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "completed_legs", stop)
        load()
    assert collect_sorted(open_table().summary()) == summary_before

    assert load() == 4
    assert collect_sorted(open_table().summary().drop("data_month")) == [
        ("2024_01.csv", 1, 0, 1, 1),
        ("2024_02.csv", 1, 0, 1, 0),
        ("2024_03_all_cancelled.csv", 1, 0, 0, 0),
    ]
    (unchanged_file,) = files_before & set(open_table().legs().inputFiles())
    assert "2024-02-01" in unchanged_file
    assert collect_sorted(open_table().quarantine().select("line_text")) == [
        ("cut",),
        ("nonsense",),
    ]


@pytest.mark.parametrize(
    "patterns", [("old.csv", "new.csv"), ("new.csv", "*.csv", "*.csv")]
)
def test_upsert_keeps_latest_revision_regardless_of_load_order(
    spark, tmp_path, patterns
):
    old_rows = [
        make_flight_record(tail_num="revised"),
        make_flight_record(op_carrier_fl_num=7, tail_num="kept"),
    ]
    write_monthly_file(tmp_path / "in" / "old.csv", old_rows, modified=1000)
    write_monthly_file(
        tmp_path / "in" / "new.csv",
        [
            make_flight_record(tail_num="earlier line"),
            "cut",
            make_flight_record(cancelled=1),
        ],
        modified=2000,
    )
    for pattern in patterns:
        table = CurrentLegs(spark, tmp_path / "out")
        table.load(Downloads.from_folder(spark, f"{tmp_path}/in/{pattern}"))
    legs_df = table.legs().select(
        "op_carrier_fl_num", "tail_num", "cancelled", "file_name"
    )
    assert collect_sorted(legs_df) == [
        (None, None, True, "new.csv"),
        (7, "kept", False, "old.csv"),
    ]
    assert collect_sorted(table.quarantine().select("file_name", "line_text")) == [
        ("new.csv", "cut")
    ]


def test_study_resumes_without_reparsing(spark, tmp_path, monkeypatch):
    write_monthly_file(
        tmp_path / "in" / "legs_2024_01.csv",
        [make_flight_record(origin=9)] * 30,
        modified=1000,
    )
    write_monthly_file(
        tmp_path / "in" / "legs_2024_01_again.csv", [*SAMPLE, "cut"], modified=2000
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flight_study, "source_delay_airports", stop)
        flight_study.run_study_from_files(spark, tmp_path / "in", tmp_path / "out")

    monkeypatch.setattr(flight_study, "parse_downloads", stop)
    result_df = flight_study.run_study_from_files(
        spark, tmp_path / "in", tmp_path / "out"
    )
    assert collect_sorted(result_df) == [
        (1, 3 / 5, 1, 1 / 4, 2, 2 / 4, 1),
        (2, 1 / 3, 2, 3 / 5, 1, 0, 2),
    ]
    expected_counts = {
        "quarantine": 1,
        "legs": 11,
        "dep_vs_arr": 2,
        "propagation": 1,
        "source_ranking": 2,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_data_month_is_inferred_from_content_not_file_name(spark, tmp_path):
    write_monthly_file(
        tmp_path / "in" / "export.csv",
        [*SAMPLE, make_flight_record("2023-12-31"), "cut"],
        modified=1000,
    )
    write_monthly_file(
        tmp_path / "in" / "export (1).csv", SAMPLE, HEADER[::-1], modified=2000
    )
    write_monthly_file(
        tmp_path / "in" / "tie.csv",
        [
            make_flight_record("2024-03-01"),
            make_flight_record("2024-02-01"),
            make_flight_record("2024-13-01"),
        ],
    )
    write_monthly_file(tmp_path / "in" / "2024_05.csv", [])
    downloads = Downloads.from_folder(spark, tmp_path / "in")
    assert collect_sorted(catalog_downloads(downloads).drop("file_id")) == [
        ("2024_05.csv", None, 0, 0, 0, "undated"),
        ("export (1).csv", date(2024, 1, 1), 13, 13, 0, "current"),
        ("export.csv", date(2024, 1, 1), 15, 14, 1, "superseded"),
        ("tie.csv", date(2024, 3, 1), 3, 2, 1, "current"),
    ]
    table = MonthlyLegs(spark, tmp_path / "months")
    table.load(downloads)
    assert [row[:2] for row in collect_sorted(table.summary())] == [
        (date(2024, 1, 1), "export (1).csv"),
        (date(2024, 3, 1), "tie.csv"),
    ]
    flight_study.run_study_from_downloads(downloads, tmp_path / "study")
    assert spark.read.parquet(f"{tmp_path}/study/legs").count() == 13


def test_directory_of_part_files_with_headers_is_single_download(spark, tmp_path):
    write_monthly_file(
        tmp_path / "in" / "legs_2024_01" / "1.csv",
        [make_flight_record(tail_num="first"), ",".join(HEADER)],
    )
    write_monthly_file(
        tmp_path / "in" / "legs_2024_01" / "2.csv",
        [make_flight_record(tail_num="last")],
    )
    downloads = Downloads.from_folder(spark, tmp_path / "in")
    assert collect_sorted(
        catalog_downloads(downloads).select("file_name", "total_lines")
    ) == [("legs_2024_01", 3)]
    table = CurrentLegs(spark, tmp_path / "out")
    assert table.load(downloads) == 1
    assert collect_sorted(table.loaded_files().select("total_lines", "bad_lines")) == [
        (3, 1)
    ]
    assert collect_sorted(table.quarantine().select("fault")) == [("header",)]
    assert collect_sorted(table.legs().select("tail_num")) == [("last",)]
