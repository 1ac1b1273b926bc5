"""Entry points for the flight reports. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.flights import (
    attribution,
    buffers,
    causes,
    delay_models,
    distribution,
    ingest,
    leaderboards,
    loading,
    monthly_csv,
    network,
    propagation,
    quality,
    rates,
    rotations,
    spares,
    timing,
)
from wakeline.flights.downloads import Downloads, get_earliest_downloads
from wakeline.flights.legs import completed_legs
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.tables import read_table

EXPORT_YEAR = 2025


def _read_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights_raw")


def _read_completed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_legs(_read_raw_flights(spark, data_dir))


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _read_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    files = read_table(spark, data_dir, "flight_files")
    lines = read_table(spark, data_dir, "flight_lines")
    return Downloads.from_tables(files, lines)


def departure_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports with above-median traffic by departure delay rate."""
    return rates.departure_delay_rates(_read_completed_legs(spark, data_dir))


def arrival_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports with above-median traffic by arrival delay rate."""
    return rates.arrival_delay_rates(_read_completed_legs(spark, data_dir))


def dep_vs_arr_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departure and arrival delay rates for airports with above-median traffic."""
    return rates.dep_vs_arr_rates(_read_completed_legs(spark, data_dir))


def delay_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between airports' departure and arrival delay rates."""
    return rates.delay_rate_correlation(_read_completed_legs(spark, data_dir))


def half_hour_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's rate of 30+ minute departure delays with all other airports using a z-score."""
    return rates.long_delay_rates(
        _read_completed_legs(spark, data_dir), _airports(spark, data_dir)
    )


def rolling_airport_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily departure delay rate with its rate over the previous four weeks."""
    return rates.rolling_delay_rate(_read_completed_legs(spark, data_dir))


def aircraft_leg_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each aircraft's legs chronologically and add the previous leg's arrival status."""
    return rotations.leg_sequence(_read_completed_legs(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of late arrivals that are followed by a late departure."""
    return propagation.delay_propagation(_read_completed_legs(spark, data_dir))


def source_delay_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports with above-median traffic by source delay rate (on-time inbound leg, late departure)."""
    return propagation.source_delay_airports(_read_completed_legs(spark, data_dir))


def delay_source_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by source delay count and flag those that account for the majority."""
    return propagation.source_concentration(_read_completed_legs(spark, data_dir))


def carrier_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top three airports by source delay count."""
    return propagation.carrier_bottlenecks(_read_completed_legs(spark, data_dir))


def hub_size_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay propagation rate by airport class (hub, large or small)."""
    return propagation.propagation_by_airport_class(
        _read_completed_legs(spark, data_dir)
    )


def propagation_by_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay propagation rate by scheduled turnaround time."""
    return propagation.propagation_by_turnaround(_read_completed_legs(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chains of propagated delays by originating airport."""
    return propagation.delay_chains(_read_completed_legs(spark, data_dir))


def schedule_buffer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the propagated delay each carrier would avoid by adding a schedule buffer at one airport."""
    return buffers.buffer_savings(_read_raw_flights(spark, data_dir))


def spare_aircraft_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay propagation rate by airport and number of spare aircraft available."""
    return spares.spare_aircraft_effect(
        _read_raw_flights(spark, data_dir), _airports(spark, data_dir)
    )


def named_airport_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports, with names, in each of the departure, arrival and source delay rankings."""
    return leaderboards.named_leaderboard(
        _read_completed_legs(spark, data_dir), _airports(spark, data_dir)
    )


def airport_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's departure delay rank with its source delay rank."""
    return leaderboards.rank_shift(_read_completed_legs(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of arrival delays for each year."""
    return distribution.delay_distribution(_read_raw_flights(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of arrival delay for each year."""
    return distribution.delay_percentiles(_read_raw_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of arrival delay for each destination and for the whole network."""
    return distribution.approx_delay_percentiles(_read_raw_flights(spark, data_dir))


def long_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs with an implausibly long air time."""
    return distribution.long_flights(_read_raw_flights(spark, data_dir))


def utc_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure and arrival times in UTC."""
    return timing.compute_utc_times(
        _read_completed_legs(spark, data_dir), _airports(spark, data_dir)
    )


def delay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by day of week and scheduled departure hour."""
    return timing.aggregate_delays_by_time_of_day(_read_completed_legs(spark, data_dir))


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's delays and taxi times by the number of departures scheduled around the same time."""
    return timing.congestion_delay(_read_raw_flights(spark, data_dir))


def weather_delay_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each weather delay arose at the origin or at the destination."""
    return causes.weather_delay_side(_read_completed_legs(spark, data_dir))


def delay_cause_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by cause, airport and carrier, with subtotals and a grand total."""
    return causes.cause_rollup(_read_completed_legs(spark, data_dir))


def excluded_leg_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's rate of cancelled and diverted legs, which the rankings exclude."""
    return causes.excluded_leg_rates(_read_raw_flights(spark, data_dir))


def airport_blame_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute inherited delays to upstream airports using PageRank."""
    return network.delay_pagerank(_read_completed_legs(spark, data_dir))


def delay_spread_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports reachable from the busiest airport through delayed legs on each day."""
    return network.delay_reachability(_read_completed_legs(spark, data_dir))


def airport_carrier_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airport departure delay rates adjusted for carrier mix."""
    return attribution.airport_carrier_effects(_read_completed_legs(spark, data_dir))


def causal_delay_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide delay minutes caused by each airport, controlling for external factors."""
    return attribution.caused_delay_minutes(
        _read_completed_legs(spark, data_dir), _airports(spark, data_dir)
    )


def late_departure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-departure probability of each leg from 2025 onward, training on earlier years."""
    return delay_models.train_late_departures(
        _read_completed_legs(spark, data_dir),
        new_scratch_path(spark, "departure_model"),
    ).scored


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each leg from 2025 onward, using features available at take-off."""
    return delay_models.train_arrival_delays(
        _read_completed_legs(spark, data_dir), new_scratch_path(spark, "arrival_model")
    ).scored


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw flight records by month."""
    return quality.quality_report(_read_raw_flights(spark, data_dir))


def export_flight_year_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2025 legs with airport names to a scratch directory as CSV and read them back."""
    output_path = new_scratch_path(spark, "flight_export")
    return ingest.export_year(
        _read_raw_flights(spark, data_dir),
        _airports(spark, data_dir),
        EXPORT_YEAR,
        output_path,
    )


def infer_flight_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the monthly CSV files from a full scan."""
    return monthly_csv.infer_types(_read_downloads(spark, data_dir))


def upsert_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month's earliest download, upsert the later ones, and return the latest version of each leg."""
    downloads = _read_downloads(spark, data_dir)
    table = loading.CurrentLegs(spark, new_scratch_path(spark, "current_legs"))
    table.load(downloads.with_files(get_earliest_downloads(downloads.files)))
    table.load(downloads)
    return table.legs()
