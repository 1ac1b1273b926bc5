"""Input tables stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table lazily, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
