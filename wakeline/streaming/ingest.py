"""Streaming ingestion of placement CSV files."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, struct, to_json, unhex, when
from pyspark.sql.types import BinaryType, StructType

from wakeline.canvas.ingest import parse_raw_placements, with_cell_coordinates
from wakeline.functions.pixels import parse_cell
from wakeline.functions.times import period_index
from wakeline.sources.csv_files import CSV_OPTIONS
from wakeline.sources.filesystem import Storage
from wakeline.sources.schemas import LONG, PLACEMENTS, PLACEMENTS_RAW, build_schema
from wakeline.sources.scratch import Materializer, divided_table
from wakeline.sources.sinks import write_parquet
from wakeline.sources.store import Table, TableStore
from wakeline.streaming.live import SLICE_SECONDS, LiveResult, watch

DIGESTS = Table(
    "digests", build_schema(slice=LONG, digest=BinaryType()), part=lambda: col("slice")
)


def read_export_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read CSV files arriving in a directory as a stream of raw placement rows."""
    return (
        watch(spark, PLACEMENTS_RAW, files_per_batch)
        .options(**CSV_OPTIONS)
        .csv(str(source_dir))
    )


class PlacementIngest(LiveResult):
    """Append to the plain Parquet tables ``placements`` and ``quarantine``, one complete directory per batch.

    Rows with an unparseable timestamp or coordinate are quarantined unchanged. Valid rows are deduplicated on
    all four raw string fields, no matter how late a duplicate arrives. Duplicates share a timestamp, so each
    batch is checked only against the stored digests in the affected hourly partitions. This avoids keeping
    every row ever seen in streaming state.
    """

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows that failed to parse."""
        return self._appended("quarantine", PLACEMENTS_RAW)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        digest = unhex(sha2(to_json(array(*PLACEMENTS_RAW.names)), 256))
        is_valid = col("placed_at").isNotNull() & parse_cell("coordinate").isNotNull()
        return (
            parse_raw_placements(
                stream_df.withColumns({"raw": struct("*"), "digest": digest})
            )
            .withColumns(
                {
                    "slice": period_index("placed_at", SLICE_SECONDS),
                    "readable": is_valid,
                }
            )
            .withColumn("raw", when(~col("readable"), col("raw")))
        )

    def _holding(
        self, batch_df: DataFrame, materialize: Materializer
    ) -> AbstractContextManager[DataFrame]:
        # Tasks skip sorting while their open file count is below this limit. Only the stream's cloned session is affected.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)
        return divided_table(self._spark, batch_df, "readable")

    def _apply(
        self, store: TableStore, batch_df: DataFrame, materialize: Materializer
    ) -> None:
        valid_df = batch_df.filter("readable").drop("readable", "raw")
        existing_digests_df = store.read(
            DIGESTS, store.parts_of(DIGESTS, valid_df) if store.parts(DIGESTS) else ()
        )
        new_rows_df = materialize(
            valid_df.distinct().join(existing_digests_df, "digest", "left_anti")
        )

        outputs_by_table = {
            "placements": with_cell_coordinates(new_rows_df).select(*PLACEMENTS.names),
            "quarantine": batch_df.filter(~col("readable")).select("raw.*"),
        }
        for table_name, output_df in outputs_by_table.items():
            # If the query stopped before committing the digests, the replayed batch's directory may already exist.
            batch_dir = f"{self._folder}/{table_name}/batch={store.version + 1}"
            if not Storage(self._spark).exists(batch_dir):
                write_parquet(output_df, batch_dir)
        store.append(DIGESTS, new_rows_df)

    def _result(self, store: TableStore) -> DataFrame:
        return self._appended("placements", PLACEMENTS)

    def _appended(self, table_name: str, schema: StructType) -> DataFrame:
        path = f"{self._folder}/{table_name}"
        paths = [path] if Storage(self._spark).exists(path) else []
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)
