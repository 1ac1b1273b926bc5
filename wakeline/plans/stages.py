"""Pipeline stages whose output is reused after a restart, as long as the inputs have not changed."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.filesystem import Storage
from wakeline.sources.sinks import publishing, recover_interrupted_write

log = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_INPUT_FINGERPRINT"


class Stages:
    """A pipeline's stage outputs, stored as Parquet tables under ``output_dir``.

    ``inputs`` describes everything the results depend on, such as the input file listing and the parameters.
    Each table is published together with a fingerprint of those inputs.
    """

    def __init__(self, spark: SparkSession, output_dir: str, inputs: object):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = output_dir
        self._fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a DataFrame that reads the stage's table, calling ``build_fn`` only if it is missing or stale."""
        path = f"{self._folder}/{name}"
        fingerprint_path = f"{path}/{_FINGERPRINT_FILE}"
        recover_interrupted_write(self._spark, path)
        if (
            self._storage.exists(fingerprint_path)
            and self._storage.read_first_line(fingerprint_path) == self._fingerprint
        ):
            log.info("reusing %s", path)
            return self._spark.read.parquet(path)

        log.info("writing %s", path)
        df = build_fn()
        with publishing(self._spark, path) as staging_path:
            df.write.parquet(staging_path)
            self._storage.write_line(
                f"{staging_path}/{_FINGERPRINT_FILE}", self._fingerprint
            )
        return self._spark.read.schema(df.schema).parquet(path)
