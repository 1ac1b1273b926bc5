import csv
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from tests.rows import csv_line, make_df
from wakeline.functions.clocks import clock_hour, clock_minutes, minutes_clock
from wakeline.functions.csv_text import INTEGER_PATTERN, has_fields, split_fields
from wakeline.functions.numbers import hash_key
from wakeline.functions.pixels import parse_cell
from wakeline.functions.times import (
    HOUR,
    truncate_time,
    parse_utc_text,
    seconds_between,
)
from wakeline.operators.ranges import TimeRange


def apply(spark, function, data_type, values):
    return dict(
        make_df(spark, f"value {data_type}", [(v,) for v in values])
        .select("value", function("value"))
        .collect()
    )


def test_parse_utc_text_requires_exact_format_and_valid_date(spark):
    expected = {
        "2022-04-02 12:00:00 UTC": datetime(2022, 4, 2, 12),
        "2022-04-02 12:00:00.5 UTC": datetime(2022, 4, 2, 12, 0, 0, 500000),
        "2024-02-29 23:59:59.000001 UTC": datetime(2024, 2, 29, 23, 59, 59, 1),
    } | dict.fromkeys(
        [
            "2022-02-29 12:00:00 UTC",
            "2022-04-02 12:00:00.1234567 UTC",
            "2022-04-02 12:00:00 UTC\n",
            "2022-04-02",
            None,
        ]
    )
    assert apply(spark, parse_utc_text, "string", expected) == expected


def test_time_arithmetic_ignores_session_time_zone(spark, unfriendly_session):
    rows = [
        (datetime(2022, 4, 3, 2, 50, 0, 900000), datetime(2022, 4, 3, 3, 5, 1, 100000)),
        (datetime(1969, 12, 31, 23, 59, 59, 1), datetime(1970, 1, 1)),
    ]
    result = make_df(spark, "a timestamp_ntz, b timestamp_ntz", rows).select(
        seconds_between("a", "b"), truncate_time("a", HOUR)
    )
    assert result.collect() == [
        (900, datetime(2022, 4, 3, 2)),
        (0, datetime(1969, 12, 31, 23)),
    ]


def test_hhmm_conversions(spark):
    expected_minutes = {
        0: 0,
        5: 5,
        130: 90,
        530: 330,
        2359: 1439,
        2400: 1440,
    } | dict.fromkeys([60, 1260, 2401, -1, -(2**31), None])
    assert apply(spark, clock_minutes, "int", expected_minutes) == expected_minutes
    assert apply(spark, minutes_clock, "int", [5, 330, 1440]) == {
        5: 5,
        330: 530,
        1440: 2400,
    }
    assert apply(spark, clock_hour, "int", [59, 2400, 2460]) == {
        59: 0,
        2400: 23,
        2460: None,
    }


def test_parse_cell(spark):
    expected = {"3,4": (3, 4), "+3,-04,x": (3, -4)} | dict.fromkeys(
        ["3", "3, 4", "3,4\n", "3.0,4", "3,2147483648", None]
    )
    assert apply(spark, parse_cell, "string", expected) == expected


def test_hash_key_distinguishes_strings_and_preserves_null(spark):
    hashes = apply(spark, hash_key, "string", ["a", "A", "a ", "", None])
    assert len(set(hashes.values())) == 5
    assert hashes[None] is None


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_fields_round_trips_quoted_csv(spark, rows):
    rows_by_line = {
        csv_line(row, quoting): row
        for row in rows
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    expected = {
        line: [field or None for field in row] for line, row in rows_by_line.items()
    }
    assert apply(spark, split_fields, "string", rows_by_line) == expected


def test_very_long_fields_are_validated_without_truncation(spark):
    long_field = '","' * 200_000
    lines = make_df(
        spark,
        "line string",
        [(csv_line([long_field, "12"]),), (csv_line([long_field, "1x"]),)],
    )
    result = lines.select(
        has_fields("line", [None, INTEGER_PATTERN]), length(split_fields("line")[0])
    )
    assert result.collect() == [(True, len(long_field)), (False, len(long_field))]


@pytest.mark.parametrize(
    "arguments",
    [
        ("2022-04-02 13", "2022-04-02 12"),
        ("2022-04-02 12", "2022-04-02 12"),
        ("2022-04-02 12", "2022-04-02 24"),
        ("2022-04-02 12", "2022-04-31 00"),
        ("2022-4-2 1", "2022-04-02 13"),
        ("2022-04-02 12", None),
        ("2022-04-02 12", "2022-04-02 13", "right"),
    ],
)
def test_invalid_time_ranges_are_rejected(arguments):
    with pytest.raises(ValueError):
        TimeRange.parse(*arguments)
