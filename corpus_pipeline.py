"""Convert raw documents to token ids in training order: filter, remove exact and near duplicates, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return rows of ``docs`` unchanged, so extra columns are preserved
regardless of their names. Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import queries
from wakeline.llm.corpus import read_documents, read_labels
from wakeline.llm.exact_dedup import drop_exact_duplicates
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.sources.scratch import make_loop_materializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    Identical texts get the same prediction. If there are no labels, all rows are kept.
    """
    return queries.build_quality_model(docs, read_labels(spark, sf_dir)).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ``doc_id`` per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times and sort into training order. Null is treated as its own source."""
    return queries.build_curriculum(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`` for every row, including duplicates."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    materialize = make_loop_materializer(spark, "corpus")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
