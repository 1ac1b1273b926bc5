"""Streaming airport delay metrics computed from raw flight records."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    month,
    struct,
    trunc,
    year,
)

from wakeline.flights.legs import completed_legs
from wakeline.flights.rates import airport_traffic
from wakeline.flights.rotations import (
    AIRCRAFT_KEY,
    LEG_ORDER_COLUMNS,
    make_leg_sequencer,
    is_inherited_delay,
    is_source_delay,
    legs_where,
)
from wakeline.operators.joins import lookup_labels
from wakeline.sources.schemas import DATE, DOUBLE, FLAG, INT, LONG, TEXT, build_schema
from wakeline.sources.scratch import Materializer
from wakeline.sources.store import Table, TableStore
from wakeline.streaming.live import LiveResult
from wakeline.streaming.periods import PeriodIndex


def _month_partition() -> Column:
    return trunc("fl_date", "month")


MONTHLY_RATES = Table(
    "monthly_rates",
    build_schema(
        airport_id=LONG,
        fl_year=INT,
        fl_month=INT,
        airport_code=TEXT,
        departures=LONG,
        dep_rate=DOUBLE,
        arrivals=LONG,
        arr_rate=DOUBLE,
    ),
    keys=("airport_id", "fl_year", "fl_month"),
    part=lambda: col("fl_year"),
)
_COUNTED_LEG_SCHEMA = build_schema(
    tail_num=TEXT,
    fl_date=DATE,
    dep_time=INT,
    origin_airport_id=LONG,
    dep_del_15=FLAG,
    arr_del_15=FLAG,
    copies=LONG,
)
KNOWN_LEGS = Table("known_legs", _COUNTED_LEG_SCHEMA, part=_month_partition)
MONTH_BOUNDARY_LEGS = Table("month_ends", _COUNTED_LEG_SCHEMA, part=_month_partition)
FLOWN_MONTHS = PeriodIndex("flown_months", "tail_num", TEXT, DATE)
DELAY_COUNTS = Table(
    "delay_counts",
    build_schema(airport_id=LONG, flights=LONG, inherited=LONG, source_delays=LONG),
)


class LiveDelayRates(LiveResult):
    """Maintain monthly departure and arrival delay rates for each airport."""

    def __init__(self, spark: SparkSession, folder: str, airports: DataFrame):
        super().__init__(spark, folder)
        self._airports = airports

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        month_cols = year("fl_date").alias("fl_year"), month("fl_date").alias(
            "fl_month"
        )
        return airport_traffic(completed_legs(stream_df), *month_cols)

    def _apply(
        self, store: TableStore, batch_df: DataFrame, materialize: Materializer
    ) -> None:
        enriched_df = lookup_labels(
            batch_df,
            "airport_id",
            self._airports,
            "airport_id",
            airport_code="airport_code",
        )
        store.merge(MONTHLY_RATES, enriched_df)

    def _result(self, store: TableStore) -> DataFrame:
        return store.read(MONTHLY_RATES)


class LivePropagation(LiveResult):
    """Count legs that have a previous leg, and their inherited and source delays, per origin airport.

    An out-of-order leg that falls between two stored legs replaces one consecutive pair with two. Each batch
    therefore counts the pairs for its aircraft with and without the new legs, and applies the delta. Only the
    affected months are read in full. For an aircraft's adjacent months, only the first and last legs are read.
    All other months are skipped because they contribute equally to both counts and cancel out.
    """

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return completed_legs(stream_df).select(*AIRCRAFT_KEY, *LEG_ORDER_COLUMNS)

    def _apply(
        self, store: TableStore, batch_df: DataFrame, materialize: Materializer
    ) -> None:
        new_legs_df = materialize(make_leg_sequencer().count_copies(batch_df))
        affected_months_df = materialize(
            new_legs_df.select(
                *AIRCRAFT_KEY, _month_partition().alias("period")
            ).distinct()
        )
        affected_legs_df = materialize(
            FLOWN_MONTHS.read(store, KNOWN_LEGS, affected_months_df)
        )
        existing_legs_df = affected_legs_df.union(
            FLOWN_MONTHS.read(
                store,
                MONTH_BOUNDARY_LEGS,
                FLOWN_MONTHS.touch(store, affected_months_df, materialize),
            )
        )
        counts_df = (
            store.read(DELAY_COUNTS)
            .union(_compute_count_deltas(materialize(existing_legs_df), new_legs_df))
            .groupBy("airport_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("flights", "inherited", "source_delays")
                )
            )
        )
        store.replace(
            DELAY_COUNTS,
            counts_df.filter(col("flights") > 0),
            store.parts(DELAY_COUNTS),
        )
        FLOWN_MONTHS.replace(
            store,
            MONTH_BOUNDARY_LEGS,
            affected_months_df,
            _select_month_boundary_legs(affected_legs_df.union(new_legs_df)),
        )
        store.append(KNOWN_LEGS, new_legs_df)

    def _result(self, store: TableStore) -> DataFrame:
        return store.read(DELAY_COUNTS)


def _compute_count_deltas(
    existing_legs_df: DataFrame, new_legs_df: DataFrame
) -> DataFrame:
    """Compute count deltas per origin in one pass, sequencing existing legs with sign -1 and all legs with +1."""
    signed_legs_df = existing_legs_df.withColumn("sign", explode(lit([-1, 1]))).union(
        new_legs_df.withColumn("sign", lit(1))
    )
    return (
        replace(make_leg_sequencer(), keys=[*AIRCRAFT_KEY, "sign"])
        .tuned_to(signed_legs_df)
        .pairs(signed_legs_df, weight="copies")
        .filter(col("previous").isNotNull())
        .withColumn("weight", col("weight") * col("sign"))
        .groupBy("origin_airport_id")
        .agg(
            legs_where(),
            legs_where(is_inherited_delay()),
            legs_where(is_source_delay()),
        )
    )


def _select_month_boundary_legs(legs_df: DataFrame) -> DataFrame:
    """Return the first and last leg of each aircraft in each month."""
    leg_struct = struct(*LEG_ORDER_COLUMNS)
    boundaries_df = legs_df.groupBy(*AIRCRAFT_KEY, _month_partition()).agg(
        array(F.min(leg_struct), F.max(leg_struct)).alias("ends")
    )
    return boundaries_df.select(
        *AIRCRAFT_KEY, inline("ends"), lit(1).cast("long").alias("copies")
    )
