"""Attribute delays to airports, using regression to control for confounders."""

import logging
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    month,
    percentile,
    sqrt,
    try_divide,
    weekday,
    when,
    year,
)

from wakeline.flights.causes import with_weather_rates
from wakeline.flights.legs import ROUTE
from wakeline.flights.rotations import with_inbound
from wakeline.functions.clocks import clock_hour
from wakeline.functions.numbers import or_zero, total
from wakeline.operators.effects import fit_effects
from wakeline.operators.joins import lookup_labels
from wakeline.operators.ranking import rank_by_metric
from wakeline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Ridge penalty: each effect is shrunk as if it had this many additional legs with zero effect.
SHRINKAGE_LEGS = 10.0
# Delay minutes vary far more between legs than between airports, so they need stronger shrinkage.
MINUTES_SHRINKAGE_LEGS = 100.0
# Prior weight, in delay minutes, for smoothing an airport's propagation rate towards the network rate.
PROPAGATION_PRIOR_MINUTES = 1000.0
# Aircraft delayed by more than this are often swapped, so those legs get separate regression terms.
STRANDED_MINUTES = 180
# Significance threshold, in standard errors above the benchmark. Strict because hundreds of airports are tested.
MIN_STANDARD_ERRORS = 3.0

_CATEGORICAL_COVARIATES = ("op_unique_carrier", "dep_hour", "weekday", "month")
_COVARIATES = (
    "inherited",
    "stranded",
    "stranded_minutes",
    "origin_weather",
    "dest_weather",
    "scheduled_minutes",
    "miles",
    "no_schedule",
)


def airport_carrier_effects(
    legs: DataFrame, penalty: float = SHRINKAGE_LEGS
) -> DataFrame:
    """Estimate each origin's late-departure rate, adjusted to an average carrier mix.

    Legs with the same airport and carrier have identical predictors, so the model is fitted to weighted group means.
    """
    factors = ["origin_airport_id", "op_unique_carrier"]
    counts = legs.groupBy(*factors).agg(
        count("*").alias("weight"), count_if("dep_del_15").alias("late")
    )
    groups = materialize(counts, "airport_carrier_cells")
    late_rate = F.sum("late") / F.sum("weight")
    mean_rate = groups.agg(or_zero(late_rate)).first()[0]
    effects = fit_effects(
        groups.withColumn("outcome", col("late") / col("weight") - mean_rate),
        factors,
        penalty,
    )
    return (
        groups.groupBy("origin_airport_id")
        .agg(F.sum("weight").alias("flights"), late_rate.alias("raw_rate"))
        .join(effects.of("origin_airport_id"), "origin_airport_id")
        .withColumn("adjusted_rate", col("effect") + mean_rate)
        .select(
            col("origin_airport_id").alias("airport_id"),
            "flights",
            "raw_rate",
            "adjusted_rate",
        )
    )


def caused_delay_minutes(
    legs: DataFrame,
    airports: DataFrame,
    benchmark_quantile: float = 0.1,
    penalty: float = MINUTES_SHRINKAGE_LEGS,
) -> DataFrame:
    """Estimate the arrival delay minutes the network would save if an airport performed like the best ones.

    1. Each leg's arrival delay, excluding weather delay, is regressed on its origin and destination,
       controlling for the delay inherited from the inbound aircraft, that day's weather at both airports,
       the carrier, the hour, weekday and month, and the scheduled duration and distance.
    2. An airport's effect is compared with a benchmark: the traffic-weighted ``benchmark_quantile`` of the
       effects, corrected for selection bias. An excess that is not statistically significant is set to zero.
       The excess multiplied by the airport's leg count gives ``direct_minutes``.
    3. A fraction of each delay propagates to the aircraft's next leg, and a fraction of that to the one after.
       These ``knock_on_minutes`` are attributed to the airport where the delay originated.

    ``margin_minutes`` is two standard errors of ``caused_minutes``, treating the benchmark as fixed.
    ``observed_minutes`` is the unadjusted total arrival delay of the airport's departures. As with any
    observational study, omitted confounders that correlate with an airport are attributed to it.
    """
    observations = materialize(_build_observations(legs), "observations")
    numeric_cols = ("outcome", *_COVARIATES)
    mean_exprs = (or_zero(avg(name)).alias(name) for name in numeric_cols)
    stats = observations.agg(
        *mean_exprs, total("minutes_late").alias("minutes_late")
    ).first()
    centred = observations.withColumns(
        {name: col(name) - stats[name] for name in numeric_cols} | {"weight": lit(1.0)}
    )
    effects = fit_effects(
        centred, [*ROUTE, *_CATEGORICAL_COVARIATES], penalty, _COVARIATES
    )
    log.info("slopes: %s", effects.slopes)
    propagated_minutes = F.sum(col("carried") * _delay_carryover_share(effects.slopes))
    propagation_rate = observations.agg(
        or_zero(try_divide(propagated_minutes, F.sum("minutes_late")))
    ).first()[0]

    def estimate_excess_delay(
        airport_col: str, next_leg_col: str, is_departure: bool
    ) -> DataFrame:
        traffic = observations.groupBy(airport_col).agg(
            count("*").alias("legs"), F.sum("minutes_late").alias("minutes_late")
        )
        propagated = observations.groupBy(col(next_leg_col).alias(airport_col)).agg(
            propagated_minutes.alias("passed_on")
        )
        prior_weight = PROPAGATION_PRIOR_MINUTES
        first_hop_rate = (or_zero("passed_on") + prior_weight * propagation_rate) / (
            col("minutes_late") + prior_weight
        )
        std_error = effects.residual_sd / sqrt(col("legs") + penalty)
        # Correct for selection bias: if all airports have the same true effect, the percentile recovers it.
        debiased_effect = (
            col("effect") - NormalDist().inv_cdf(benchmark_quantile) * std_error
        )
        excess = col("effect") - percentile(
            debiased_effect, benchmark_quantile, col("legs")
        ).over(Window.partitionBy())
        return (
            traffic.join(effects.of(airport_col), airport_col)
            .join(propagated, airport_col, "left")
            .select(
                col(airport_col).alias("airport_id"),
                lit(is_departure).alias("leaves"),
                "legs",
                "minutes_late",
                when(excess > MIN_STANDARD_ERRORS * std_error, excess)
                .otherwise(0.0)
                .alias("per_leg"),
                or_zero(try_divide(first_hop_rate, lit(1 - propagation_rate))).alias(
                    "all_steps"
                ),
            )
        )

    excess_df = estimate_excess_delay(
        "origin_airport_id", "inbound_origin", True
    ).union(estimate_excess_delay("dest_airport_id", "origin_airport_id", False))
    attribution = _combine_dep_arr_effects(excess_df, effects.residual_sd, penalty)
    attribution = attribution.withColumn(
        "share_of_network", try_divide("caused_minutes", lit(stats.minutes_late))
    )
    ranked = rank_by_metric(attribution, "caused_minutes", ["airport_id"])
    enriched = lookup_labels(
        ranked, "airport_id", airports, "airport_id", airport_code="airport_code"
    )
    return enriched.select("airport_id", "airport_code", *ranked.columns[1:])


def _build_observations(legs: DataFrame) -> DataFrame:
    """Build the regression outcome and covariates for each leg with a non-null arrival delay.

    Indicators and rates are scaled to percent, so their slopes are small and barely affected by the ridge penalty.
    """

    def clip_at_zero(minutes: Column | str) -> Column:
        return greatest(minutes, lit(0.0))

    overrun = clip_at_zero("overrun")
    is_stranded = overrun > STRANDED_MINUTES
    has_schedule = col("crs_elapsed_time").isNotNull() & col("distance").isNotNull()
    return with_weather_rates(
        with_inbound(legs).filter(col("arr_delay").isNotNull()), legs
    ).select(
        *ROUTE,
        "inbound_origin",
        "op_unique_carrier",
        coalesce(clock_hour("crs_dep_time"), lit(-1)).alias("dep_hour"),
        weekday("fl_date").alias("weekday"),
        (year("fl_date") * 100 + month("fl_date")).alias("month"),
        clip_at_zero("arr_delay").alias("minutes_late"),
        clip_at_zero(col("arr_delay") - clip_at_zero("weather_delay")).alias("outcome"),
        when(is_stranded, 0).otherwise(overrun).alias("inherited"),
        when(is_stranded, 100.0).otherwise(0).alias("stranded"),
        when(is_stranded, overrun).otherwise(0).alias("stranded_minutes"),
        least(overrun, clip_at_zero("inbound_delay")).alias("carried"),
        (col("origin_rate") * 100).alias("origin_weather"),
        (col("dest_rate") * 100).alias("dest_weather"),
        or_zero(when(has_schedule, col("crs_elapsed_time"))).alias("scheduled_minutes"),
        or_zero(when(has_schedule, col("distance"))).alias("miles"),
        when(has_schedule, 0).otherwise(100.0).alias("no_schedule"),
    )


def _delay_carryover_share(slopes: dict[str, float]) -> Column:
    """Return the fitted fraction of a leg's inherited delay that remains on arrival, including for stranded legs."""
    fitted = sum(
        slopes[name] * col(name)
        for name in ("inherited", "stranded", "stranded_minutes")
    )
    share = try_divide(fitted, col("inherited") + col("stranded_minutes"))
    return least(greatest(share, lit(0.0)), lit(1.0))


def _combine_dep_arr_effects(
    excess_df: DataFrame, residual_sd: float, penalty: float
) -> DataFrame:
    """Aggregate departure and arrival effects into one row per airport."""
    is_departure = col("leaves")
    leg_count = col("legs")
    knock_on_factor = col("all_steps")
    direct_minutes = col("per_leg") * leg_count
    variance = (residual_sd * leg_count * (1 + knock_on_factor)) ** 2 / (
        leg_count + penalty
    )
    return excess_df.groupBy("airport_id").agg(
        total(leg_count, where=is_departure).alias("departures"),
        total(leg_count, where=~is_departure).alias("arrivals"),
        total("minutes_late", where=is_departure).alias("observed_minutes"),
        F.max(when(is_departure, col("per_leg"))).alias("minutes_per_departure"),
        F.max(when(~is_departure, col("per_leg"))).alias("minutes_per_arrival"),
        F.sum(direct_minutes).alias("direct_minutes"),
        F.sum(direct_minutes * knock_on_factor).alias("knock_on_minutes"),
        F.sum(direct_minutes * (1 + knock_on_factor)).alias("caused_minutes"),
        (2 * sqrt(F.sum(variance))).alias("margin_minutes"),
    )
