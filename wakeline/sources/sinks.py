"""Writers that publish output atomically through a staging directory."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, monotonically_increasing_id, when

from wakeline.sources.csv_files import CSV_OPTIONS
from wakeline.sources.filesystem import Storage

log = logging.getLogger(__name__)

# monotonically_increasing_id stores the row index within the partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``path`` and rename it to ``path`` if the block succeeds.

    On failure, the previous output is unchanged. On success, it is kept next to the new output as
    ``_<name>.previous-<id>`` for rollback. If the process is killed, see :func:`recover_interrupted_write`.
    """
    storage = Storage(spark)
    target = storage.qualify(path)
    parent, _, hidden_name = _hidden_sibling_path(target).rpartition("/")
    staging_dir = storage.new_folder(parent, f"{hidden_name}.draft")
    recover_interrupted_write(spark, target)
    try:
        yield staging_dir.path
        if storage.exists(target):
            storage.rename(target, f"{parent}/{hidden_name}.outgoing")
        storage.rename(staging_dir.path, target)
    except BaseException:
        staging_dir.discard()
        raise
    finally:
        recover_interrupted_write(spark, target)


def recover_interrupted_write(spark: SparkSession, path: str) -> None:
    """Restore the previous output after an interrupted overwrite, or archive it if the new output is already in place.

    Runs before every write to the path.
    """
    storage = Storage(spark)
    target = storage.qualify(path)
    hidden_path = _hidden_sibling_path(target)
    if storage.exists(f"{hidden_path}.outgoing"):
        destination = (
            f"{hidden_path}.previous-{uuid4().hex}"
            if storage.exists(target)
            else target
        )
        storage.rename(f"{hidden_path}.outgoing", destination)
        log.info("the earlier content of %s is at %s", target, destination)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(str(path)).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with UTF-8 CSV files, each with a header."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_OPTIONS).csv(staging_path, lineSep="\n")


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Overwrite the directory at ``path`` with text files that each contain ``header`` followed by preformatted lines.

    Each task writes one file and prepends the header to it, so no shuffle is needed. An extra placeholder
    partition ensures that the header is written even if the input is empty.
    """
    spark = lines.sparkSession
    placeholder_df = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("line")
    )
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    )
    output_df = (
        placeholder_df.union(lines)
        .withColumn("header", when(is_first_in_partition, lit(header)))
        .select(explode(array("header", "line")).alias("line"))
        .dropna()
    )
    with publishing(spark, path) as staging_path:
        output_df.write.option("maxRecordsPerFile", 0).text(staging_path)


def _hidden_sibling_path(target: str) -> str:
    """Return a sibling path hidden from Spark, which ignores names that start with ``_`` unless they contain ``=``."""
    parent, _, name = target.rpartition("/")
    return f"{parent}/_{name.replace('=', '-')}"
