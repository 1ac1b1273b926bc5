"""Skew-resistant exact deduplication that keeps heavily duplicated texts out of the shuffle.

Fixed-size Misra-Gries summaries find candidate heavy-hitter digests. One exact pass verifies them and picks the
canonical row for each. The result is broadcast, so duplicates of a heavy hitter are resolved map-side. All other
digests are shuffled as usual, and none of them has enough rows to overload a task.

Texts are duplicates if they are identical after ASCII lowercasing. The row with the largest ``doc_id`` is kept.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lower, row_number, struct

from wakeline.llm.batches import map_texts
from wakeline.operators.skew import get_shuffle_partitions
from wakeline.sources.scratch import materialize

MIN_COUNTERS = 1024


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased UTF-8 text. Null is treated as the empty string."""

    def hash_texts(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in texts.to_pylist()],
            pa.binary(),
        )

    return map_texts(text, hash_texts, "binary")


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row, including duplicates.

    ``counters`` never affects the result; see :func:`find_heavy_hitters`. Null and empty texts form one group. A null
    ``doc_id`` ranks below any other. Repeats of the canonical row count toward ``group_size`` and are all marked
    ``kept``, since they are indistinguishable.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    infrequent_rows = joined.filter(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
    return (
        joined.filter(is_heavy_hitter)
        .unionByName(infrequent_rows)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, unchanged. A repeated canonical row appears once."""
    heavy_hitters = find_heavy_hitters(_materialize_digests(docs), counters)
    is_candidate = col("group_size").isNull() | col("row.doc_id").eqNullSafe(
        col("keep_id")
    )
    return (
        docs.select(struct("*").alias("row"), text_digest("text").alias("digest"))
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(is_candidate)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("digest").orderBy(desc("row.doc_id"))),
        )
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for exactly the digests in over ``1 / (counters + 1)`` of the rows.

    There are at most ``counters`` of them, which bounds the broadcast size. The default is at least two counters per
    shuffle partition, so any other digest fills at most half a partition. ``digests`` has the columns
    ``(doc_id, digest)`` and is scanned three times.
    """
    counters = counters or max(MIN_COUNTERS, 2 * get_shuffle_partitions(digests))

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    # Merge the per-partition summaries by summing their counts and keeping the largest.
    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(desc("count"), "digest").limit(counters).select("digest")
    )
    heavy_hitters = (
        digests.join(broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > digests.count() // (counters + 1))
    )
    return materialize(heavy_hitters, "frequent_digests")


def misra_gries(chunks: Iterable[pa.Array], counters: int) -> pa.Table:
    """Build a Misra-Gries summary with at most ``counters`` rows of ``(digest, count)``.

    Each count is underestimated by at most ``1 / (counters + 1)`` of the total row count. Whenever the summary
    exceeds its size limit, all counts are decremented until enough of them reach zero.
    """
    summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
    for chunk in chunks:
        new_rows = pa.table([chunk, pa.repeat(1, len(chunk))], schema=summary.schema)
        sums = (
            pa.concat_tables([summary, new_rows])
            .group_by("digest", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = sums["count_sum"]
        if len(counts) > counters:
            counts = pc.subtract(counts, counts.sort("descending")[counters])
        summary = pa.table([sums["digest"], counts], schema=summary.schema).filter(
            pc.greater(counts, 0)
        )
    return summary


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", text_digest("text").alias("digest")), "digests"
    )
