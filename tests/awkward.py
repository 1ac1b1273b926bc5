"""Test tables sampled from small pools of edge-case values. All data is synthetic; malformed text is intentional."""

import csv
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.rows import (
    HEADER,
    make_arrow_table,
    format_flight_line,
    make_placement,
    make_flight_record,
)
from wakeline.sources.schemas import TABLES

# Boundaries of the standard ranges and the early-activity rule, plus the hour skipped by DST in Mexico.
ANCHOR_TIMESTAMPS = [
    datetime.fromisoformat(f"2022-04-{text}")
    for text in (
        *("01 13:10", "02 12:00", "02 13:00", "02 16:35", "03 02:00", "03 03:00"),
        *(
            "03 13:00",
            "03 15:00",
            "03 16:00",
            "03 18:00",
            "03 19:10",
            "03 21:00",
            "04 00:00",
        ),
    )
]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    0.999999,
    1,
    300,
    305.9,
    306,
    -900.2,
    900,
    900.999999,
    901,
    600,
    1802,
    -3600,
]
COLORS = [
    "#000000",
    "#FFFFFF",
    "#ffffff",
    "#A0b1C2",
    "#FF0000",
    "#FF0000 ",
    "#GGGGGG",
    "#12345",
    "",
    "é",
    None,
]
CELLS = [
    (0, 0),
    (0, 0),
    (1, 0),
    (999, 999),
    (1000, 5),
    (1001, 5),
    (5, 1000),
    (5, 1001),
    (1999, 1999),
    (2000, 3),
    (-1, 3),
]
RECTANGLES = [
    "0,0,1,0",
    "0,0,9999,9999",
    "999,999,1001,5",
    "0999,0005,1001,1001",
    "1,1,2",
    "0,0,10000,5",
    "0,0,5,5 ",
]

TIMESTAMP_STRINGS = [
    *(
        f"2022-04-03 {time_str} UTC"
        for time_str in (
            "13:00:00",
            "13:00:00.0",
            "15:00:00.000001",
            "15:30:00.5",
            "16:00:00",
        )
    ),
    *(
        f"2022-04-03 {time_str} UTC"
        for time_str in (
            "02:30:00",
            "21:00:00.000",
            "24:00:00",
            "15:59:60",
            "15:30:00.1234567",
        )
    ),
    *(
        "2022-04-03 15:30:00",
        "2022-04-03T15:30:00Z",
        "2022-04-03 15:30:00. UTC",
        " 2022-04-03 15:30:00 UTC",
    ),
    *(
        "2022-04-03 15:30:00 UTC ",
        "2022-04-31 15:30:00 UTC",
        "0000-01-01 00:00:00 UTC",
        "2022-4-3 15:30:00 UTC",
        "",
        None,
    ),
]
ACCOUNTS = [
    "a",
    "a",
    "a",
    "A",
    " a",
    "a ",
    'q"x',
    '"',
    '","',
    "back\\",
    '\\"',
    "#c",
    "画é",
    "z" * 5000,
    "",
    None,
]
COORDINATES = [
    *(
        "1,2",
        "1,2",
        "+1,-2",
        "01,002",
        "1,2,",
        "1,2,x",
        "1999,2000",
        "2147483647,-2147483648",
        "1,2" + ",9" * 3000,
    ),
    *(
        "2147483648,1",
        "1,99999999999999999999",
        "7",
        "7,",
        ",7",
        "x,y",
        "3, 4",
        " 3,4",
        "3.5,4",
        "٣,4",
        "",
        None,
    ),
]

# Both 2024 DST transitions, a leap day, and week, month and year boundaries.
DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-29",
    "2024-02-29",
    "2024-03-10",
    "2024-11-03",
    "2025-01-01",
    "2025-01-02",
]
HHMM_TIMES = [
    0,
    5,
    29,
    30,
    130,
    200,
    230,
    559,
    600,
    630,
    1200,
    1231,
    2330,
    2359,
    2400,
    1260,
    2401,
    -1,
    None,
]
DELAYS = [-16.0, -1.0, 0.0, 15.0, 16.0, 16.0, 30.0, 45.0, 1500.0, None]
TIME_ZONES = [
    "America/New_York",
    "America/Phoenix",
    "Pacific/Guam",
    "america/chicago",
    "PST",
    "+02:00",
    None,
]


def generate_table_rows():
    rng = random.Random(11)
    files, lines = _generate_downloads(rng)
    return {
        "placements": _generate_placements(rng),
        "placements_raw": [
            tuple(map(rng.choice, (TIMESTAMP_STRINGS, ACCOUNTS, COLORS, COORDINATES)))
            for _ in range(900)
        ]
        + [(None, None, None, None), ("", "", "", "")]
        + [(TIMESTAMP_STRINGS[3], "copied", "#000000", "1,2")] * 60,
        "board_placements": [
            (n, None, COLORS[x], x, y)
            for n in (-1, 2**62)
            for x in range(11)
            for y in range(9)
        ],
        "glyphs": [("I", 3, dy) for dy in (*range(1, 8), 1, 9)],
        "palette": [("#000000", "ink"), ("#FFFFFF", "chalk"), ("#A0B1C2", "chalk")],
        "range_requests": _generate_requests(),
        "account_reviews": [
            (i, i % 9, datetime(2022, 4, 18 + i % 4), (True, False, None)[i % 3])
            for i in range(20)
        ],
        "flights_raw": _generate_flights(rng),
        "airports": [
            (
                i,
                f"A{i}",
                (' Spaced, "Quoted" ', "Two\r\nLines", "Zürich\\", "", None)[i % 5],
                "Town",
                1,
                zone,
            )
            for i, zone in enumerate(TIME_ZONES, 1)
        ],
        "flight_files": files,
        "flight_lines": lines,
    }


def write_tables(output_dir, rows_by_table):
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_placements(rng):
    def sample_timestamp():
        return (
            rng.choice(ANCHOR_TIMESTAMPS)
            + timedelta(seconds=rng.choice(OFFSET_SECONDS))
            if rng.random() < 0.97
            else None
        )

    def sample_user_id():
        return rng.choice(
            [
                None,
                None,
                0,
                -(2**63),
                2**63 - 1,
                *range(1, 9),
                rng.randrange(1000, 1200),
            ]
        )

    rows = [
        make_placement(
            sample_timestamp(), sample_user_id(), rng.choice(COLORS), *rng.choice(CELLS)
        )
        for _ in range(1200)
    ]
    rows += [
        (
            sample_timestamp(),
            sample_user_id(),
            "#FFFFFF",
            rng.choice([*RECTANGLES, None]),
            0,
            rng.choice([0, None]),
        )
        for _ in range(60)
    ]
    # Users on both sides of every bot detection threshold.
    for user_id, (count, gap_seconds, num_cells) in enumerate(
        [(50, 300, 1), (51, 305.9, 2), (51, 306, 3), (60, 299, 3)], 100
    ):
        rows += [
            make_placement(
                ANCHOR_TIMESTAMPS[7] + timedelta(seconds=gap_seconds * i),
                user_id,
                "#FF0000",
                i % num_cells,
            )
            for i in range(count)
        ]
    rows += [make_placement(None, 104)] * 55
    # Two users with identical timestamps, then users that each share five or only four timestamps with the previous one.
    for user_id, start in enumerate([0, 0, 50, 100, 151], -205):
        rows += [
            make_placement(
                ANCHOR_TIMESTAMPS[1] + timedelta(minutes=7 * i), user_id, x=60 + i % 30
            )
            for i in range(start, start + 55)
        ]
    # A zigzag connected region, and cells along the edges that must not wrap around to the next row.
    zigzag_cells = [
        (x, y)
        for y in range(300, 309)
        for x in range(20, 29)
        if y % 2 == 0 or x == (20, 28)[y // 2 % 2]
    ]
    edge_cells = [(x, y) for y in range(400, 406) for x in (0, 1999)]
    rows += [
        make_placement(ANCHOR_TIMESTAMPS[0], 7, "#00ff00", x, y)
        for x, y in zigzag_cells + edge_cells
    ]
    return rows + rows[:100] + [rows[0]] * 40


def _generate_requests():
    hours = [
        "2022-04-03 02",
        "2022-04-03 13",
        "2022-04-03 16",
        "0001-01-01 00",
        "9999-12-31 23",
        "2022-04-03 24",
        None,
    ]
    requests = [
        (start, end, closed)
        for start in hours
        for end in hours[1:3]
        for closed in ("both", "left", None, "Both")
    ]
    requests += [
        (hours[3], hours[4], "neither"),
        ("2022-4-3 1", hours[2], None),
        ("2022-02-29 00", hours[2], ""),
    ]
    return [(i, *request) for i, request in enumerate(requests)]


def _generate_flight(rng):
    airports = [1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 99]
    value_pools = {
        "day_of_week": [1, 7, 9, None],
        "op_unique_carrier": ["AA", "AA", "aa", "B "],
        "op_carrier_fl_num": [1, 2, None],
        "tail_num": ["N1", "N1", "n1", "N1 ", "", None, None, f"N{rng.randrange(60)}"],
        "cancellation_code": ["B", "b", "A", None],
        "air_time": [60.0, 61.0, 799.0, 800.0, None],
        "actual_elapsed_time": [80.0, 81.0, None],
    }
    value_pools |= dict.fromkeys(
        ("crs_dep_time", "crs_arr_time", "dep_time", "arr_time"), HHMM_TIMES
    )
    value_pools |= dict.fromkeys(("dep_delay", "arr_delay"), DELAYS)
    value_pools |= dict.fromkeys(
        ("cancelled", "diverted"), [0.0] * 7 + [1.0, 2.0, None]
    )
    value_pools |= dict.fromkeys(
        ("taxi_out", "taxi_in", "crs_elapsed_time", "distance"), [10.0, 10.0, None]
    )
    value_pools |= dict.fromkeys(
        ("carrier_delay", "weather_delay", "late_aircraft_delay"),
        [0.0, 16.0, None, None],
    )
    overrides = {name: rng.choice(pool) for name, pool in value_pools.items()}
    return make_flight_record(
        rng.choice(DAYS), rng.choice(airports), rng.choice(airports), **overrides
    )


def _generate_flights(rng):
    rows = [_generate_flight(rng) for _ in range(1500)]
    delayed = make_flight_record(
        tail_num="N1", dep_time=600, arr_time=630, dep_delay=20.0, weather_delay=5.0
    )
    return (
        rows
        + rows[:200]
        + [delayed | {"arr_delay": 20.0}] * 30
        + [delayed] * 9
        + [delayed | {"tail_num": "N5"}] * 3
    )


def _generate_downloads(rng):
    extended_header = ["QUARTER", *HEADER, "REMARKS"]
    reversed_header = HEADER[::-1]
    earlier_ts = datetime(2026, 1, 1)
    later_ts = datetime(2026, 2, 1)
    file_specs = [
        (5, "a.csv", 1, earlier_ts, HEADER, 80),
        (4, "a.csv", 2, earlier_ts, HEADER, 80),
        (3, "b é.csv", 1, later_ts, reversed_header, 80),
        (-2, "c.csv", 1, later_ts, extended_header, 80),
        (6, "only_header.csv", 2, later_ts, HEADER, 0),
        (7, "narrow.csv", 2, later_ts, HEADER[:-1], 10),
        (8, "lower_case.csv", 3, earlier_ts, [name.lower() for name in HEADER], 10),
        (9, "d.csv", 4, earlier_ts, extended_header, 200),
    ]
    numeric_edge_cases = [
        "0530",
        "-0",
        "-3.00",
        "+5",
        " 5",
        "5 ",
        "1e3",
        "NaN",
        ".5",
        "5.",
        "1,000",
        "2147483648",
        "9" * 400,
        "",
        "x",
    ]
    columns_to_corrupt = [
        "fl_year",
        "day_of_month",
        "dep_time",
        "dep_delay",
        "op_unique_carrier",
        "dest_airport_id",
        "QUARTER",
    ]
    files, lines = [], [(404, format_flight_line(make_flight_record()))]
    for file_id, name, month, downloaded_at, header, count in file_specs:
        files.append(
            (file_id, name, date(2024, month, 1), downloaded_at, ",".join(header))
        )
        for _ in range(count):
            record = _generate_flight(rng) | {
                "REMARKS": rng.choice(
                    ['said "late", twice', '"', "\\", "no, " * 2000, None]
                )
            }
            if rng.random() < 0.4:
                record[rng.choice(columns_to_corrupt)] = rng.choice(numeric_edge_cases)
            line = format_flight_line(
                record, header, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )
            malformed_lines = [
                "",
                "  ",
                "\t",
                "#" + line,
                ",".join(header),
                line[:25],
                line + ",",
                line + "," + line,
            ]
            lines += [
                (file_id, line if rng.random() < 0.85 else rng.choice(malformed_lines))
            ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    return files, [(line_id, *line) for line_id, line in enumerate(lines, -10)]
