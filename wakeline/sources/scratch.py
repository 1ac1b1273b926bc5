"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.filesystem import Storage

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Storage(spark).new_folder(f"file:{tempfile.gettempdir()}", "wakeline")
    temp_dir.discard_on_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a downstream join broadcasts it only if it is under the broadcast threshold and shuffles otherwise.
    """
    return _write_and_reload(
        df.sparkSession, df, new_scratch_path(df.sparkSession, prefix)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = Storage(spark).new_folder(_get_application_folder(spark), "workspace")
    try:
        yield lambda df: _write_and_reload(
            spark, df, f"{scratch_dir.path}/{uuid4().hex}"
        )
    finally:
        scratch_dir.discard()


@contextmanager
def divided_table(
    spark: SparkSession, df: DataFrame, column: str
) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits, partitioned by ``column`` to enable partition pruning."""
    scratch_dir = Storage(spark).new_folder(_get_application_folder(spark), "divided")
    try:
        df.write.parquet(scratch_dir.path, partitionBy=column)
        yield spark.read.schema(df.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.discard()


def make_loop_materializer(spark: SparkSession, prefix: str) -> Materializer:
    """Return a function like :func:`materialize` for loops. Each call writes a new table, then deletes the previous one."""
    scratch_dirs = []

    def materialize_iteration(df: DataFrame) -> DataFrame:
        scratch_dirs.append(
            Storage(spark).new_folder(_get_application_folder(spark), prefix)
        )
        materialized_df = _write_and_reload(spark, df, scratch_dirs[-1].path)
        while len(scratch_dirs) > 1:
            scratch_dirs.pop(0).discard()
        return materialized_df

    return materialize_iteration


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session already sets that option."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _application_folders:
        app_dir = Storage(spark).new_folder(get_checkpoint_dir(spark), "wakeline")
        app_dir.discard_on_exit()
        _application_folders[sc] = app_dir.path
    return _application_folders[sc]
