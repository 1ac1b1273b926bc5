"""Corpus table readers and shared column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from wakeline.functions.numbers import null_as_false
from wakeline.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``documents.parquet`` in a folder of tables."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``labels.parquet``, which has verdicts on some of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the holdout fold, one of ``num_folds``. False for a null ``doc_id``."""
    return null_as_false(crc32(col("doc_id").cast("string")) % num_folds == 0)


def document_key(*extra_columns: str) -> Column:
    """Build a compact join key from ``doc_id`` and a content hash, so it works even for null or duplicate ids."""
    content_hash = xxhash64(
        *(
            expr
            for name in ("text", *extra_columns)
            for expr in (isnull(name), col(name))
        )
    )
    return struct("doc_id", content_hash.alias("content"))
