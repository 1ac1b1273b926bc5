"""Flight delay pipeline, from monthly CSV files to airport rankings."""

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from wakeline.flights.downloads import (
    Downloads,
    ParsedDownloads,
    get_latest_valid_files,
    parse_downloads,
)
from wakeline.flights.legs import LATE_MINUTES, completed_legs
from wakeline.flights.propagation import delay_propagation, source_delay_airports
from wakeline.flights.rates import (
    arrival_delay_rates,
    dep_vs_arr_rates,
    departure_delay_rates,
)
from wakeline.plans.stages import Stages
from wakeline.sources.schemas import FLIGHTS_RAW


def run_study_from_files(
    spark: SparkSession, pattern: str, folder: str, late_minutes: float = LATE_MINUTES
) -> DataFrame:
    """Call :func:`run_study_from_downloads` on the monthly CSV files in a directory or matching a glob pattern."""
    return run_study_from_downloads(
        Downloads.from_folder(spark, pattern), folder, late_minutes
    )


def run_study_from_downloads(
    downloads: Downloads, folder: str, late_minutes: float = LATE_MINUTES
) -> DataFrame:
    """Run the study on each month's latest valid file and return the delay rates and ranks of every ranked airport.

    Writes ``quarantine``, ``legs``, ``departure_ranking``, ``arrival_ranking``, ``source_ranking``,
    ``dep_vs_arr`` and ``propagation`` under ``folder``. A restart reuses completed stages unless
    the file listing or ``late_minutes`` has changed.
    """
    downloads.refuse_output(folder)
    files_fingerprint = downloads.files.agg(
        count("*"), bit_xor(xxhash64(*downloads.files.columns))
    ).first()
    stages = Stages(
        downloads.files.sparkSession, folder, (*files_fingerprint, float(late_minutes))
    )
    get_parsed = cache(lambda: parse_downloads(downloads))

    stages.table("quarantine", lambda: get_parsed().quarantine)
    legs = stages.table(
        "legs",
        lambda: completed_legs(_select_current_records(get_parsed()), late_minutes),
    )
    rankings = {
        "dep": stages.table("departure_ranking", lambda: departure_delay_rates(legs)),
        "arr": stages.table("arrival_ranking", lambda: arrival_delay_rates(legs)),
        "source": stages.table("source_ranking", lambda: source_delay_airports(legs)),
    }
    stages.table("dep_vs_arr", lambda: dep_vs_arr_rates(legs))
    stages.table("propagation", lambda: delay_propagation(legs))

    prefixed_rankings = (
        ranking.select(
            "airport_id",
            col("rate").alias(f"{prefix}_rate"),
            col("position").alias(f"{prefix}_position"),
        )
        for prefix, ranking in rankings.items()
    )
    return reduce(
        lambda left, right: left.join(right, "airport_id", "full"), prefixed_rankings
    )


def _select_current_records(parsed: ParsedDownloads) -> DataFrame:
    return parsed.records.join(
        get_latest_valid_files(parsed.files), "file_id", "left_semi"
    ).select(*FLIGHTS_RAW.names)
