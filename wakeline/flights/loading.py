"""Incrementally load new and re-downloaded monthly files into the legs tables.

Both jobs track processed files and skip them on later runs. Each load updates the legs, quarantine and loaded-files
tables in one atomic commit, so an interrupted load leaves the previous state intact and is safe to retry.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, trunc
from pyspark.sql.types import ArrayType, StructType

from wakeline.flights.downloads import (
    Downloads,
    ParsedDownloads,
    get_latest_valid_files,
    parse_downloads,
)
from wakeline.flights.legs import ROUTE, completed_legs, with_date, with_outcome_flags
from wakeline.sources.schemas import (
    DATE,
    DOUBLE,
    FLAG,
    LEGS,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.store import Table, TableStore

log = logging.getLogger(__name__)

LOADED_FILES = Table(
    "loaded_files",
    build_schema(
        file_id=LONG,
        file_name=TEXT,
        data_month=DATE,
        downloaded_at=TIME,
        total_lines=LONG,
        bad_lines=LONG,
    ),
)
QUARANTINE = Table(
    "quarantine", build_schema(file_id=LONG, file_name=TEXT, fault=TEXT, line_text=TEXT)
)
MONTHLY_LEGS = Table(
    "monthly_legs",
    StructType([*build_schema(data_month=DATE), *LEGS]),
    part=lambda: col("data_month"),
)
CURRENT_LEGS = Table(
    "current_legs",
    build_schema(
        fl_date=DATE,
        op_unique_carrier=TEXT,
        op_carrier_fl_num=LONG,
        origin_airport_id=LONG,
        dest_airport_id=LONG,
        downloaded_at=TIME,
        line_order=ArrayType(LONG),
        tail_num=TEXT,
        dep_delay=DOUBLE,
        arr_delay=DOUBLE,
        cancelled=FLAG,
        file_name=TEXT,
    ),
    keys=("fl_date", "op_unique_carrier", "op_carrier_fl_num", *ROUTE),
    part=lambda: trunc("fl_date", "month"),
)


class _IdempotentDownloadSink(ABC):
    """Base class for sinks that load each download exactly once into a table store under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._store = TableStore(spark, folder)

    def load(self, downloads: Downloads) -> int:
        """Load the files that have not been processed yet and return their count."""
        downloads.refuse_output(self._folder)
        store = self._store
        store.reload()
        new_files = materialize(
            downloads.files.join(self.loaded_files(), "file_id", "left_anti"),
            "new_files",
        )
        file_count = new_files.count()
        if file_count:
            parsed = parse_downloads(downloads.with_files(new_files))
            with store.transaction():
                store.append(LOADED_FILES, parsed.files)
                store.append(QUARANTINE, parsed.quarantine)
                self._store_legs(parsed)
        log.info("loaded %d new files", file_count)
        return file_count

    def loaded_files(self) -> DataFrame:
        """Return all processed files with their line counts."""
        return self._store.read(LOADED_FILES)

    def quarantine(self) -> DataFrame:
        """Return the raw text of every malformed line, with its file name and rejection reason."""
        return self._store.read(QUARANTINE)

    @abstractmethod
    def _store_legs(self, parsed: ParsedDownloads) -> None:
        """Update the legs table. Called after the new files have been appended to ``LOADED_FILES``."""


class MonthlyLegs(_IdempotentDownloadSink):
    """Cleaned legs partitioned by month. Each partition is fully overwritten by its latest valid download."""

    def legs(self) -> DataFrame:
        """Return the completed legs with their ``data_month``."""
        return self._store.read(MONTHLY_LEGS)

    def summary(self) -> DataFrame:
        """Return each month's latest valid file with counts of total lines, bad lines, stored legs and late departures."""
        by_month = self.legs().groupBy("data_month")
        counts = by_month.agg(
            count("*").alias("legs"), count_if("dep_del_15").alias("late_departures")
        )
        files = get_latest_valid_files(self.loaded_files()).select(
            "data_month", "file_name", "total_lines", "bad_lines"
        )
        return files.join(counts, "data_month", "left").fillna(0)

    def _store_legs(self, parsed: ParsedDownloads) -> None:
        latest_files = get_latest_valid_files(self.loaded_files()).join(
            parsed.files, "file_id", "left_semi"
        )
        latest_files = materialize(
            latest_files.select("file_id", "data_month"), "files_in_force"
        )
        legs = completed_legs(parsed.records.join(latest_files, "file_id"))
        self._store.replace(
            MONTHLY_LEGS, legs, self._store.parts_of(MONTHLY_LEGS, latest_files)
        )


class CurrentLegs(_IdempotentDownloadSink):
    """Upsert sink that keeps the latest version of every reported leg, including cancelled ones.

    Rows are versioned by download time and line order, so a late-arriving older file cannot overwrite newer data.
    Only the month partitions containing the incoming flight dates are rewritten.
    """

    def legs(self) -> DataFrame:
        """Return the current version of every leg with its source file name."""
        return self._store.read(CURRENT_LEGS).drop("downloaded_at", "line_order")

    def _store_legs(self, parsed: ParsedDownloads) -> None:
        columns = CURRENT_LEGS.schema.names
        keys = CURRENT_LEGS.keys
        updates = with_outcome_flags(with_date(parsed.records))
        partitions = self._store.parts_of(CURRENT_LEGS, updates)
        versions = self._store.read(CURRENT_LEGS, partitions).union(
            updates.join(parsed.files, "file_id").select(*columns)
        )
        latest_version = F.max(struct(*(name for name in columns if name not in keys)))
        current_legs = (
            versions.groupBy(*keys)
            .agg(latest_version.alias("newest"))
            .select(*keys, "newest.*")
        )
        self._store.replace(CURRENT_LEGS, current_legs, partitions)
