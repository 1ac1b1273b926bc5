"""Parsing and validation of the pixel canvas's colour codes and coordinate strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    shiftright,
    struct,
    substring,
    substring_index,
    when,
)

from wakeline.functions.numbers import as_column

COLOR_PATTERN = r"\A#[0-9A-Fa-f]{6}\z"
COORDINATE_PATTERN = r"\A[+-]?\d+,[+-]?\d+(,|\z)"
RECTANGLE_PATTERN = r"\A\d{1,4}(,\d{1,4}){3}\z"


def is_color(hex_code: Column | str) -> Column:
    """Return whether the string is ``#`` followed by six case-insensitive hex digits."""
    return as_column(hex_code).rlike(COLOR_PATTERN)


def parse_color_channels(hex_code: Column | str) -> dict[str, Column]:
    """Parse a valid ``#RRGGBB`` code into ``r``, ``g`` and ``b`` channels, each from 0 to 1."""
    packed_rgb = conv(substring(hex_code, 2, 6), 16, 10).cast("int")
    return {
        channel: shiftright(packed_rgb, shift).bitwiseAND(255) / 255
        for channel, shift in (("r", 16), ("g", 8), ("b", 0))
    }


def parse_cell(coordinate: Column | str) -> Column:
    """Parse the first two numbers of a coordinate into an ``(x, y)`` struct, ignoring further tokens.

    The result is null unless both consist of an optional sign and digits, with no whitespace, and fit in an int.
    """
    coordinate = as_column(coordinate)
    x = substring_index(coordinate, ",", 1).try_cast("int")
    y = substring_index(substring_index(coordinate, ",", 2), ",", -1).try_cast("int")
    is_valid = coordinate.rlike(COORDINATE_PATTERN) & x.isNotNull() & y.isNotNull()
    return when(is_valid, struct(x.alias("x"), y.alias("y")))


def is_rectangle(coordinate: Column | str) -> Column:
    """Return whether the coordinate is a moderator's rectangle, ``x1,y1,x2,y2``."""
    return as_column(coordinate).rlike(RECTANGLE_PATTERN)
