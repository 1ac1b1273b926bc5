"""Predefined corpus jobs with production settings. Each takes a SparkSession and the directory of the input tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from wakeline.llm.bpe import compile_codec
from wakeline.llm.corpus import is_held_out, read_documents, read_labels
from wakeline.llm.curriculum import (
    Curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
)
from wakeline.llm.exact_dedup import mark_exact_duplicates
from wakeline.llm.language_id import train_language_model
from wakeline.llm.lm_scoring import load_pieces, score_documents
from wakeline.llm.order_minhash import OrderMinHash
from wakeline.llm.quality import QualityModel, train_quality_model
from wakeline.llm.sharding import assign_shards
from wakeline.llm.simhash import group_near_duplicates
from wakeline.llm.suffix_dedup import remove_repeats

SHARDS = 16
# Source weights start equal and diverge over training, averaging 5, 2 and 1.
SCHEDULES = ((2, 8), (2, 2), (2, 0))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_REPEAT_BYTES = 200
# Hold out one in N documents when training the classifiers and the language model, respectively.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding a shard may reassign any row."""
    manifest = assign_shards(read_documents(spark, data_dir), shards=SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, and when they are scheduled."""
    return build_curriculum(read_documents(spark, data_dir)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = train_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash signature."""
    return OrderMinHash().fingerprints(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log-probability under a subword model adapted to the training split."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    pieces = load_pieces(_resolve_tokenizer_path(tokenizer_dir, PIECES_FILE))
    scores = score_documents(read_documents(spark, data_dir), pieces, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics of corpus-wide substring deduplication and a digest of the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeats(read_documents(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good with a classifier fitted on the training split."""
    docs = read_documents(spark, data_dir)
    scores = build_quality_model(docs, read_labels(spark, data_dir)).classify(docs)
    return scores.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", "predicted"
    )


JOBS = (
    shard_manifest,
    source_mix,
    document_languages,
    document_fingerprints,
    token_digests,
    document_likelihoods,
    exact_copies,
    near_copies,
    repeated_passages,
    quality_scores,
)


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    return train_quality_model(docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS)))


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Plan the training mix for the given documents."""
    return plan_curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULES), MIX_VOLUME, MAX_EPOCHS
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`` for every row, preserving row order."""
    codec = compile_codec(docs, _resolve_tokenizer_path(tokenizer_dir, BPE_FILE))
    return codec.encode(docs, decode_too=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
