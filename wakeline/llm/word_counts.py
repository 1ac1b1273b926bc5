"""Corpus word counts and per-document sums of word-level values."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, monotonically_increasing_id

from wakeline.functions.numbers import or_zero
from wakeline.llm.batches import to_list_array, split_words, iter_text_slices
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.sources.scratch import materialize

# Longer words are excluded from frequent-word lists to bound the lists' size in bytes.
MAX_LISTED_BYTES = 64

_SLICE_BYTES = 1 << 23


def count_words(
    docs: DataFrame, fold_case: bool = False, **subsets: Column
) -> DataFrame:
    """Return ``(word, occurrences)`` for each distinct UTF-8 word, optionally ASCII-lowercased.

    Each condition in ``subsets`` adds a column counting occurrences in the matching documents. Counts are partially
    aggregated before the shuffle.
    """
    conditions = {"occurrences": lit(True), **subsets}
    count_cols = list(conditions)

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                vocabulary, codes, offsets = dictionary_encode_words(texts, fold_case)
                masks = (
                    np.asarray(batch[name][rows]).repeat(np.diff(offsets))
                    for name in count_cols
                )
                counts = [
                    np.bincount(codes[mask], minlength=len(vocabulary))
                    for mask in masks
                ]
                yield pa.record_batch(
                    [vocabulary.cast(pa.binary()), *counts], ["word", *count_cols]
                )

    flagged = docs.select(
        "text", *(condition.alias(name) for name, condition in conditions.items())
    )
    partial_counts = flagged.mapInArrow(
        count_batches,
        ", ".join(["word binary", *(f"{name} long" for name in count_cols)]),
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def select_most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """Return all words above a frequency threshold chosen to keep at most ``limit`` rows.

    ``words`` is a materialized result of :func:`count_words`. The threshold is computed from a histogram, so no single
    task has to collect the top words of every partition.
    """
    short_words = words.filter(length("word") <= MAX_LISTED_BYTES)
    threshold = 0
    for occurrences, num_words in sorted(
        short_words.groupBy("occurrences").count().collect(), reverse=True
    ):
        limit -= num_words
        if limit < 0:
            threshold = occurrences
            break
    return short_words.filter(col("occurrences") > threshold)


def sum_over_words(
    docs: DataFrame,
    words: DataFrame,
    value_cols: Sequence[str],
    max_frequent_words: int,
) -> DataFrame:
    """Sum ``value_cols`` over each document's words and return ``(doc_id, n_words, *value_cols)`` for every row.

    ``words`` is a materialized table with a row for every case-folded word in ``docs``. Up to ``max_frequent_words``
    are sent to the tasks for a map-side lookup. Only the remaining words are joined, with salting for any that are
    still hot keys, such as a long URL in many copies of a page.
    """
    frequent = select_most_frequent(words, max_frequent_words).toArrow()
    lookup_words = frequent["word"].combine_chunks().cast(pa.large_binary())
    lookup_values = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]

    def sum_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                vocabulary, codes, offsets = dictionary_encode_words(
                    texts, fold_case=True
                )
                lookup_idx = (
                    pc.index_in(vocabulary, lookup_words)
                    .fill_null(-1)
                    .to_numpy()[codes]
                )
                text_idx = np.arange(len(texts)).repeat(np.diff(offsets))
                sums = [
                    np.bincount(text_idx, values[lookup_idx], len(texts)).astype(float)
                    for values in lookup_values
                ]
                unmatched_idx = np.flatnonzero(lookup_idx < 0)
                rare_words = to_list_array(
                    vocabulary.take(codes[unmatched_idx]).cast(pa.binary()),
                    np.searchsorted(unmatched_idx, offsets),
                )
                columns = [batch["doc_id"][rows], np.diff(offsets), rare_words, *sums]
                yield pa.record_batch(
                    columns, ["doc_id", "n_words", "rare", *value_cols]
                )

    schema = ", ".join(
        [
            "doc_id long, n_words long, rare array<binary>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partial_sums = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        sum_frequent_words, schema
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "partial_sums"
    )
    is_rare = (
        col("occurrences") < pc.min(frequent["occurrences"]).as_py()
        if len(lookup_words)
        else lit(True)
    )
    remaining_words = words.filter(is_rare | (length("word") > MAX_LISTED_BYTES))
    hot_keys = HotKeys.find(remaining_words, ["word"], "occurrences")
    rare_sums = (
        join_salted(
            partial_sums.select("row", explode("rare").alias("word")),
            remaining_words,
            ["word"],
            hot_keys,
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_cols))
    )
    totals = [(col(name) + or_zero(f"rare_{name}")).alias(name) for name in value_cols]
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id", "n_words", *totals
    )


def dictionary_encode_words(
    texts: pa.LargeBinaryArray, fold_case: bool = False
) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """Return the texts' vocabulary, the vocabulary index of every word, and each text's offset into those indices."""
    words, offsets = split_words(texts)
    if fold_case:
        words = pc.ascii_lower(words.view(pa.large_string())).view(pa.large_binary())
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets
