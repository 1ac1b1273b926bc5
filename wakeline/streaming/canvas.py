"""Streaming views of the canvas: per-cell state and each hour's most frequent colour and coordinate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from wakeline.canvas.layout import CELL_COLUMNS, filter_valid_pixels, filter_timestamped
from wakeline.canvas.popularity import CONTESTANTS
from wakeline.functions.numbers import int_div
from wakeline.functions.times import HOUR, truncate_time
from wakeline.operators.modes import modes_of_counts, most_frequent, value_counts
from wakeline.sources.schemas import INT, LONG, TEXT, TIME, build_schema
from wakeline.sources.scratch import Materializer
from wakeline.sources.store import Table, TableStore
from wakeline.streaming.live import LiveResult

CELLS = Table(
    "cells",
    build_schema(
        x=INT,
        y=INT,
        first_at=TIME,
        first_color=TEXT,
        last_at=TIME,
        last_color=TEXT,
        placements=LONG,
    ),
    keys=CELL_COLUMNS,
    part=lambda: int_div("y", 250),
)
LEADERS = Table(
    "leaders",
    build_schema(hour_start=TIME, attribute=TEXT, value=TEXT, count=LONG),
    keys=("hour_start", "attribute"),
    part=lambda: col("hour_start").cast("date"),
)


class LiveCanvas(LiveResult):
    """Tracks the first and latest colour of every cell. Late-arriving rows never overwrite a newer colour."""

    def _changes(self, stream: DataFrame) -> DataFrame:
        pixel = struct("placed_at", "pixel_color")
        return (
            filter_timestamped(filter_valid_pixels(stream))
            .groupBy(*CELL_COLUMNS)
            .agg(
                F.min(pixel).alias("first"),
                F.max(pixel).alias("last"),
                count("*").alias("placements"),
            )
            .select(*CELL_COLUMNS, "first.*", "last.*", "placements")
            .toDF(*CELLS.schema.names)
        )

    def _apply(
        self, store: TableStore, batch_df: DataFrame, materializer: Materializer
    ) -> None:
        store.merge(CELLS, batch_df)

    def _result(self, store: TableStore) -> DataFrame:
        return store.read(CELLS)


class LiveMostPlaced(LiveResult):
    """Tracks the placement count and the most frequent colour and coordinate for each clock hour.

    Spark keeps the counts in its state store and emits only those that changed. Counts never decrease, so an hour's
    new mode is either the stored mode or one of the updated values, and unchanged counts are never reread.
    """

    # The constant "any" column lets the hourly total be computed like any other value count.
    _ATTRIBUTES = ("any", *CONTESTANTS)

    def _changes(self, stream: DataFrame) -> DataFrame:
        hourly_df = filter_timestamped(stream).withColumns(
            {"hour_start": truncate_time("placed_at", HOUR), "any": lit("")}
        )
        return value_counts(hourly_df, ["hour_start"], self._ATTRIBUTES).filter(
            col("value").isNotNull()
        )

    def _apply(
        self, store: TableStore, batch_df: DataFrame, materializer: Materializer
    ) -> None:
        affected_partitions = store.parts_of(LEADERS, batch_df)
        grouped_candidates = (
            store.read(LEADERS, affected_partitions)
            .unionByName(batch_df)
            .groupBy(*LEADERS.keys)
        )
        modes_df = grouped_candidates.agg(
            most_frequent("value", "count").alias("value"),
            F.max("count").alias("count"),
        )
        store.replace(LEADERS, modes_df, affected_partitions)

    def _result(self, store: TableStore) -> DataFrame:
        return modes_of_counts(
            store.read(LEADERS), self._ATTRIBUTES, ["hour_start"], "placements"
        ).drop("any")
