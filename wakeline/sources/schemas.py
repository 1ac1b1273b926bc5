"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLACEMENTS_RAW = build_schema(
    placed_at=TEXT, user_id=TEXT, pixel_color=TEXT, coordinate=TEXT
)
PLACEMENTS = build_schema(
    placed_at=TIME, user_id=LONG, pixel_color=TEXT, coordinate=TEXT, x=INT, y=INT
)
BOARD_PLACEMENTS = build_schema(
    board_id=LONG, placed_at=TIME, pixel_color=TEXT, x=INT, y=INT
)
GLYPHS = build_schema(letter=TEXT, dx=INT, dy=INT)
PALETTE = build_schema(pixel_color=TEXT, color_name=TEXT)
RANGE_REQUESTS = build_schema(
    request_id=LONG, start_hour=TEXT, end_hour=TEXT, closed=TEXT
)
ACCOUNT_REVIEWS = build_schema(
    review_id=LONG, user_id=LONG, reviewed_at=TIME, is_bot=FLAG
)

# The 41 columns selected from the monthly on-time files, in source column order.
FLIGHTS_RAW = build_schema(
    fl_year=INT,
    fl_month=INT,
    day_of_month=INT,
    day_of_week=INT,
    op_unique_carrier=TEXT,
    tail_num=TEXT,
    op_carrier_fl_num=LONG,
    origin_airport_id=LONG,
    origin_city_market_id=LONG,
    origin=TEXT,
    dest_airport_id=LONG,
    dest_city_market_id=LONG,
    dest=TEXT,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    taxi_out=DOUBLE,
    wheels_off=INT,
    wheels_on=INT,
    taxi_in=DOUBLE,
    crs_arr_time=INT,
    arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=DOUBLE,
    cancellation_code=TEXT,
    diverted=DOUBLE,
    crs_elapsed_time=DOUBLE,
    actual_elapsed_time=DOUBLE,
    air_time=DOUBLE,
    distance=DOUBLE,
    carrier_delay=DOUBLE,
    weather_delay=DOUBLE,
    nas_delay=DOUBLE,
    security_delay=DOUBLE,
    late_aircraft_delay=DOUBLE,
    first_dep_time=INT,
    total_add_gtime=DOUBLE,
    longest_add_gtime=DOUBLE,
    div_airport_landings=DOUBLE,
    div_reached_dest=DOUBLE,
    div_actual_elapsed_time=DOUBLE,
)

# Maps each FLIGHTS_RAW column to its header name in the monthly files.
FLIGHT_HEADERS = {name: name.upper() for name in FLIGHTS_RAW.names} | {
    "fl_year": "YEAR",
    "fl_month": "MONTH",
}

# Schema of the cleaned table of completed flight legs.
LEGS = build_schema(
    **{"fl_date": DATE}
    | {
        field.name: field.dataType
        for field in FLIGHTS_RAW
        if field.name not in ("fl_year", "fl_month", "day_of_month")
    }
    | dict.fromkeys(("cancelled", "diverted", "dep_del_15", "arr_del_15"), FLAG)
)

AIRPORTS = build_schema(
    airport_id=LONG,
    airport_code=TEXT,
    airport_name=TEXT,
    city_name=TEXT,
    city_market_id=LONG,
    time_zone=TEXT,
)
FLIGHT_FILES = build_schema(
    file_id=LONG, file_name=TEXT, data_month=DATE, downloaded_at=TIME, header_line=TEXT
)
FLIGHT_LINES = build_schema(line_id=LONG, file_id=LONG, line_text=TEXT)

TABLES = {
    "placements": PLACEMENTS,
    "placements_raw": PLACEMENTS_RAW,
    "board_placements": BOARD_PLACEMENTS,
    "glyphs": GLYPHS,
    "palette": PALETTE,
    "range_requests": RANGE_REQUESTS,
    "account_reviews": ACCOUNT_REVIEWS,
    "flights_raw": FLIGHTS_RAW,
    "airports": AIRPORTS,
    "flight_files": FLIGHT_FILES,
    "flight_lines": FLIGHT_LINES,
}
