"""Default colour display names, used when the caller does not supply a palette table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The 32 colour codes of the 2022 canvas in ascending order, mapped to common names. Names are not unique.
COLOR_NAMES = {
    "#000000": "black",
    "#00756F": "turquoise",
    "#009EAA": "sky blue",
    "#00A368": "green",
    "#00CC78": "green",
    "#00CCC0": "sky blue",
    "#2450A4": "blue",
    "#3690EA": "light blue",
    "#493AC1": "purple",
    "#515252": "gray",
    "#51E9F4": "sky blue",
    "#6A5CFF": "blue-purple",
    "#6D001A": "dark red",
    "#6D482F": "brown",
    "#7EED56": "light green",
    "#811E9F": "purple",
    "#898D90": "light gray",
    "#94B3FF": "light blue",
    "#9C6926": "gold brown",
    "#B44AC0": "purple",
    "#BE0039": "red",
    "#D4D7D9": "white",
    "#DE107F": "magenta",
    "#E4ABFF": "light purple",
    "#FF3881": "pink",
    "#FF4500": "orange",
    "#FF99AA": "pink",
    "#FFA800": "gold",
    "#FFB470": "tan",
    "#FFD635": "yellow",
    "#FFF8B8": "light yellow",
    "#FFFFFF": "white",
}


def default_palette(spark: SparkSession) -> DataFrame:
    """Return the built-in palette as a ``(pixel_color, color_name)`` lookup table."""
    return spark.createDataFrame(
        pa.table(
            {"pixel_color": list(COLOR_NAMES), "color_name": list(COLOR_NAMES.values())}
        )
    )
