"""Test flight reports against hand-computed results on small inputs, including ties and boundary values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import unhex

from tests.rows import make_flight_record, records, collect_sorted
from wakeline.flights import buffers, queries
from wakeline.sources.schemas import FLIGHTS_RAW, TEXT

DAY = date(2024, 1, 1)


def make_rotation(tail_num, *legs, carrier="AA"):
    """Build one aircraft's legs on consecutive days from (origin, departure delay, arrival delay) tuples."""
    return [
        make_flight_record(
            DAY + timedelta(day),
            origin,
            tail_num=tail_num,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
            op_unique_carrier=carrier,
        )
        for day, (origin, dep_delay, arr_delay) in enumerate(legs)
    ]


def started_at(*origins, carrier="AA"):
    """Build a rotation that arrives on time from airport 9, then originates a delay at each given airport."""
    return make_rotation(
        carrier, (9, 99, 15), *((origin, 16, 15) for origin in origins), carrier=carrier
    )


def test_half_hour_delay_threshold_is_inclusive(report):
    rows = [make_flight_record(origin=1, dep_delay=30)] * 4 + [
        make_flight_record(origin=2, dep_delay=delay) for delay in (29, None, 30, 31)
    ]
    actual = report(
        queries.half_hour_delay_rates,
        flights_raw=rows,
        airports=[{"airport_id": 1, "airport_code": "ONE"}],
    )
    assert actual == [(1, "ONE", 4, 4, 1, 0.5, 2), (2, None, 4, 2, 0.5, 1, None)]


def test_rolling_delay_rate_pools_previous_28_days(report):
    rows = [make_flight_record(dep_delay=16)] * 3 + [
        make_flight_record("2024-01-02", dep_delay=15),
        make_flight_record("2024-01-29"),
        make_flight_record("2024-01-30"),
    ]
    assert report(queries.rolling_airport_delay_rate, flights_raw=rows) == [
        (1, DAY, 3, 1, 0, None),
        (1, date(2024, 1, 2), 1, 0, 3, 1),
        (1, date(2024, 1, 29), 1, 0, 4, 0.75),
        (1, date(2024, 1, 30), 1, 0, 2, 0),
    ]


def test_majority_includes_next_airport_when_cumulative_share_is_exactly_half(report):
    assert report(
        queries.delay_source_concentration, flights_raw=started_at(3, 3, 2, 1)
    ) == [
        (1, 1, 2, 0.75, True),
        (2, 1, 3, 1, False),
        (3, 2, 1, 0.5, True),
    ]


def test_each_carrier_has_at_most_three_bottlenecks(report):
    rows = started_at(4, 4, 3, 2, 1) + make_rotation(
        "B", (1, 0, 0), (2, 16, 16), (2, 16, 0), (3, 0, 0), carrier="BB"
    )
    assert report(queries.carrier_bottlenecks, flights_raw=rows) == [
        ("AA", 1, 4, 2, 2, 0.4),
        ("AA", 2, 1, 1, 1, 0.2),
        ("AA", 3, 2, 1, 1, 0.2),
        ("BB", 1, 2, 2, 1, 1),
    ]


def test_hub_threshold_is_ten_percent_of_carrier_legs(report):
    legs = (
        [(1, 0, 0)] * 21
        + [(2, 0, 0)] * 3
        + [(4, 0, 16), (3, 16, 16), (3, 15, 16), (5, 16, 0), (6, 0, 0), (7, 0, 0)]
    )
    expected = [("hub", 2, 0, 0, None), ("large", 1, 2, 1, 0.5), ("small", 4, 1, 1, 1)]
    assert (
        report(queries.hub_size_propagation, flights_raw=make_rotation("N", *legs))
        == expected
    )


def test_turnarounds_require_connected_legs(report):
    legs = [
        (1, 2, 600, 700, 0, 16),
        (2, 3, 714, 800, 16, 16),
        (3, 4, 800, 900, 15, 0),
        (4, 5, 1400, 1500, 99, 99),
    ]
    rows = [
        make_flight_record(
            origin=origin,
            dest=dest,
            tail_num="N",
            crs_dep_time=scheduled_dep,
            crs_arr_time=scheduled_arr,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
        )
        for origin, dest, scheduled_dep, scheduled_arr, dep_delay, arr_delay in [
            *legs,
            (6, 7, 1530, 1600, 99, 99),
            (7, 8, 1559, 1700, 99, 99),
        ]
    ]
    assert report(queries.propagation_by_turnaround, flights_raw=rows) == [
        (0, 2, 2, 1, 0.5),
        (180, 1, 0, 0, None),
    ]


def test_delay_chain_continues_only_after_late_departure_and_arrival(report):
    rows = make_rotation(
        None,
        (1, 20, 20),
        (2, 30, 16),
        (3, 40, 15),
        (1, 50, 50),
        (4, 15, 60),
        (5, 70, 0),
    )
    assert report(queries.delay_chains, flights_raw=rows) == [
        (1, 2, 3, 2, 70),
        (5, 1, 1, 0, 0),
    ]


def test_inherited_delays_do_not_count_against_an_airport(report):
    rows = make_rotation(
        "N",
        (3, 0, 16),
        (1, 16, 16),
        (1, 16, 0),
        (1, 0, 0),
        (2, 16, 0),
        (2, 0, 0),
        (2, 0, 0),
        (4, 0, 0),
    )
    rows += make_rotation("M", (5, 0, 0), (6, 0, 0)) + [
        make_flight_record(origin=7, dest=9)
    ]
    assert report(queries.airport_rank_shift, flights_raw=rows) == [
        (1, 1, 2, 1),
        (2, 2, 1, -1),
    ]
    airports = [{"airport_id": 1, "city_name": "Town", "airport_name": "Field"}]
    assert report(
        queries.named_airport_leaderboard, flights_raw=rows, airports=airports
    ) == [
        ("arrival", 1, 2, None, None, 20),
        ("departure", 1, 1, "Town", "Field", 66.67),
        ("departure", 2, 2, None, None, 33.33),
        ("source", 1, 2, None, None, 33.33),
        ("source", 2, 1, "Town", "Field", 0),
    ]


def test_delay_bins_include_lower_bound(report):
    rows = [make_flight_record(arr_delay=delay) for delay in (-1, 0, 14, 15, None)]
    rows += [make_flight_record("2025-01-01", arr_delay=999, diverted=1)]
    expected = [
        (2024, -15, 1, 0.25),
        (2024, 0, 2, 0.5),
        (2024, 15, 1, 0.25),
        (2025, 990, 1, 1),
    ]
    assert report(queries.delay_distribution, flights_raw=rows) == expected


def test_long_flights_include_route_median(report):
    rows = [make_flight_record(air_time=minutes) for minutes in (60, 799, None)] + [
        make_flight_record(air_time=800, diverted=1)
    ] * 2
    assert (
        report(queries.long_flights, flights_raw=rows)
        == [(DAY, "AA", None, None, 1, 2, 800, True, 799.5)] * 2
    )


def test_midnight_maps_to_hour_23_and_invalid_time_to_null(report):
    rows = [
        make_flight_record(
            day_of_week=1, crs_dep_time=2400, dep_delay=16, late_aircraft_delay=9
        ),
        make_flight_record(day_of_week=1, crs_dep_time=2300, dep_delay=-4),
        make_flight_record(crs_dep_time=1260),
    ]
    expected = [(None, None, 1, 0, None, 0), (1, 23, 2, 0.5, 6, 9)]
    assert report(queries.delay_by_time_of_day, flights_raw=rows) == expected


def test_congestion_window_extends_half_an_hour_across_midnight(report):
    rows = [
        make_flight_record(crs_dep_time=2330, dep_delay=16, taxi_out=10),
        make_flight_record(crs_dep_time=2400, taxi_out=20),
    ]
    rows += [make_flight_record("2024-01-02", crs_dep_time=30, cancelled=1)] * 2 + [
        make_flight_record("2024-01-02", crs_dep_time=101)
    ]
    expected = [(1, 1, 1, 0, None), (1, 2, 1, 1, 10), (1, 4, 1, 0, 20)]
    assert report(queries.congestion_delay, flights_raw=rows) == expected


def test_weather_delay_is_attributed_using_other_same_day_legs(report):
    rows = [
        make_flight_record(origin=origin, dest=dest, weather_delay=delay)
        for origin, dest, delay in [(1, 2, 5), (3, 1, 6), (1, 4, 0), (7, 8, 1)]
    ]
    assert report(
        queries.weather_delay_side,
        flights_raw=[*rows, make_flight_record("2024-01-02")],
    ) == [
        (DAY, None, 1, 2, 5, 0.5, 0, "origin"),
        (DAY, None, 3, 1, 6, 0, 0.5, "destination"),
        (DAY, None, 7, 8, 1, 0, 0, "unclear"),
    ]


def test_delay_causes_are_summed_at_every_grouping_level(report):
    rows = [make_flight_record(arr_delay=16, carrier_delay=3, nas_delay=4)]
    rows += [make_flight_record(op_unique_carrier="BB", arr_delay=15, nas_delay=5)]
    assert report(queries.delay_cause_rollup, flights_raw=rows) == [
        (None, None, 2, 1, 3, 0, 9, 0, 0),
        (None, "AA", 1, 1, 3, 0, 4, 0, 0),
        (None, "BB", 1, 0, 0, 0, 5, 0, 0),
        (1, None, 2, 1, 3, 0, 9, 0, 0),
        (1, "AA", 1, 1, 3, 0, 4, 0, 0),
        (1, "BB", 1, 0, 0, 0, 5, 0, 0),
    ]


def test_excluded_legs_are_not_double_counted(report):
    rows = [
        make_flight_record(cancelled=1, diverted=1, cancellation_code="B"),
        make_flight_record(cancelled=1, cancellation_code="b"),
    ]
    rows += [
        make_flight_record(diverted=1, dep_delay=99),
        make_flight_record(dep_delay=16, cancellation_code="B"),
        make_flight_record(dep_delay=15),
    ]
    assert report(queries.excluded_leg_rates, flights_raw=rows) == [
        (1, 5, 2, 1, 1, 0.6, 0.8)
    ]


def test_quality_issues_are_counted_on_completed_legs(report):
    valid_record = make_flight_record(
        tail_num="N", dep_time=2400, arr_time=0, dep_delay=0, arr_delay=20
    )
    valid_record |= {"taxi_out": 1, "air_time": 2, "taxi_in": 3}
    invalid_fields = [{"tail_num": None}] * 2 + [
        {"arr_time": 1260},
        {"dep_delay": None},
        {"actual_elapsed_time": 7},
    ]
    rows = [
        valid_record | overrides
        for overrides in [
            *invalid_fields,
            {"nas_delay": 19},
            {"nas_delay": 20, "actual_elapsed_time": 6},
        ]
    ]
    expected = [(2024, 1, 7, 1, 2, 1, 1, 1, 1), (2024, 2, 1, 0, 0, 0, 0, 0, 0)]
    assert (
        report(
            queries.flight_quality_report,
            flights_raw=[*rows, make_flight_record("2024-02-01", cancelled=1)],
        )
        == expected
    )


def test_infers_narrowest_column_type(report):
    files = [
        (1, "a.csv", DAY, datetime(2025, 1, 1), "A,B,C"),
        (2, "b.csv", DAY, datetime(2025, 1, 1), "D,A"),
    ]
    lines = [
        (1, '"-7",1,2'),
        (1, f"{'9' * 18},{'9' * 19}, 2"),
        (1, "x,y"),
        (1, "A,B,C"),
        (2, ",007"),
    ]
    numbered_lines = [(number, *line) for number, line in enumerate(lines)]
    assert report(
        queries.infer_flight_csv_types, flight_files=files, flight_lines=numbered_lines
    ) == [
        ("A", 2, 3, 0, "bigint"),
        ("B", 1, 2, 0, "double"),
        ("C", 1, 2, 1, "string"),
        ("D", 1, 0, 0, "string"),
    ]


@pytest.mark.parametrize("legs_per_chunk", [2, 1000])
def test_propagated_buffer_savings_are_capped_by_inherited_delay(
    report, monkeypatch, legs_per_chunk
):
    monkeypatch.setattr(buffers, "LEGS_PER_CHUNK", legs_per_chunk)
    # The legs inherit 0, 50, 40, 40, 20, 0 and 20 minutes of delay.
    rows = make_rotation(
        "N",
        (2, 50, 60),
        (1, 55, 40),
        (2, 45, 40),
        (1, 45, 20),
        (2, 30, -5),
        (1, 20, 20),
        (2, 20, 0),
    )
    actual = report(
        queries.schedule_buffer_savings,
        flights_raw=rows * 2 + make_rotation(None, (3, 50, 50), (3, 50, 50)),
    )
    assert actual[:3] == [
        ("AA", 1, 15, 3, 80, 35, 2),
        ("AA", 1, 30, 3, 120, 50, 3),
        ("AA", 1, 60, 3, 150, 60, 4),
    ]
    assert actual[6:] == [("AA", 3, minutes, 2, 0, 0, 0) for minutes in (15, 30, 60)]


@pytest.mark.parametrize("legs_per_chunk", [2, 1000])
def test_buffer_savings_propagate_through_null_airport_and_stop_at_null_delay(
    report, monkeypatch, legs_per_chunk
):
    monkeypatch.setattr(buffers, "LEGS_PER_CHUNK", legs_per_chunk)
    # The legs inherit 0, 20, 20, 20, 0, 0, 0 and 0 minutes of delay.
    legs = (
        (2, 20, 20),
        (1, 20, 20),
        (None, 20, 20),
        (2, 20, None),
        (1, 20, 20),
        (1, None, 20),
        (1, 20, 20),
        (1, -3, 20),
    )
    actual = report(
        queries.schedule_buffer_savings, flights_raw=make_rotation("N", *legs)
    )
    assert [row[3:] for row in actual if row[2] == 15] == [
        (1, 0, 0, 0),
        (5, 45, 30, 3),
        (2, 15, 0, 1),
    ]


def test_buffer_savings_deduplicates_legs_on_all_columns(report):
    rows = [
        make_flight_record(),
        *(
            make_flight_record() | {field.name: "" if field.dataType == TEXT else 7}
            for field in FLIGHTS_RAW
        ),
    ]
    actual = report(queries.schedule_buffer_savings, flights_raw=rows * 2)
    assert sum(row[3] for row in actual if row[2] == 15) == len(rows)


def test_buffer_deduplication_compares_numbers_by_value_and_strings_by_bytes(spark):
    numbers_df = records(
        spark,
        [
            make_flight_record(taxi_out=value)
            for value in (0.0, -0.0, float("nan"), float("nan"), None)
        ],
    )
    # Synthetic strings that are not valid UTF-8.
    strings_df = records(
        spark,
        [make_flight_record(cancellation_code=code) for code in ("FE", "FF", "FF")],
    )
    strings_df = strings_df.withColumn(
        "cancellation_code", unhex("cancellation_code").cast("string")
    )
    assert collect_sorted(
        buffers.buffer_savings(numbers_df.union(strings_df), [15])
    ) == [("AA", 1, 15, 5, 0, 0, 0)]


def test_spare_aircraft_must_be_on_ground_and_not_scheduled_for_two_hours(report):
    def make_turnaround(
        tail_num, arrival_minute, scheduled_dep, arr_delay=0, dep_delay=0, carrier="AA"
    ):
        """Build the legs into and out of airport 1, arriving `arrival_minute` minutes after midnight."""
        aircraft = {
            "tail_num": tail_num,
            "op_unique_carrier": carrier,
            "actual_elapsed_time": arrival_minute,
        }
        inbound = make_flight_record(
            origin=2,
            dest=1,
            crs_dep_time=0,
            dep_delay=0,
            arr_delay=arr_delay,
            **aircraft,
        )
        return [
            inbound,
            make_flight_record(
                crs_dep_time=scheduled_dep, dep_delay=dep_delay, **aircraft
            ),
        ]

    spares = make_turnaround("just landed", 600, 1200) + make_turnaround(
        "about to leave", 500, 1300, dep_delay=-179
    )
    unavailable = (
        make_turnaround("airborne", 601, 1300)
        + make_turnaround("due soon", 500, 1159)
        + make_turnaround("gone", 500, 1300, dep_delay=-180)
    )
    late_arrivals = make_turnaround(
        "late", 590, 1000, arr_delay=16, dep_delay=16
    ) * 2 + make_turnaround(
        "foreign", 500, 1300, arr_delay=16, dep_delay=15, carrier="BB"
    )
    airports = [{"airport_id": airport, "time_zone": "UTC"} for airport in (1, 2)]
    actual = report(
        queries.spare_aircraft_effect,
        flights_raw=spares + unavailable + late_arrivals,
        airports=airports,
    )
    assert actual == [(1, 0, 1, 0, 0), (1, 2, 1, 1, 1)]
