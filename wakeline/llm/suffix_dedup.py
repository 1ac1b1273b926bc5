"""Exact substring deduplication of a corpus, using suffix sorting and two levels of prefix-free parsing.

A *window* is a substring of the minimum length. It is a duplicate if its suffix shares that many leading bytes with a
neighbour in sorted suffix order. Suffixes are sorted in independent partitions, and only where necessary:

1. Spark parses the corpus. A window's *minimizer* (the ``core`` column) is its substring with the smallest rolling
   hash, and a new *passage* starts whenever the minimizer changes. Passages overlap so that each window belongs to
   exactly one. Equal windows have equal minimizers.
2. The distinct passages form the dictionary. If a passage occurs more than once, all its windows are duplicates. A
   passage whose minimizer appears in no other passage can only have matches within itself.
3. Passages that share a minimizer are highly repetitive. A task parses them again into short phrases, combines the
   suffix arrays of the dictionary and the parse (:mod:`wakeline.llm.prefix_free`), and compares adjacent suffixes.
4. A minimizer with too many passages for one task is sorted in several partitions, whose distinct windows are merged.
   They are shuffled as segments keyed by a much longer minimizer, and compared individually only if that repeats too.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wakeline.functions.numbers import null_as_false, int_div
from wakeline.llm.batches import (
    to_binary_array,
    flatten_texts,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    rolling_hashes,
    iter_text_slices,
    rebatch_by_key,
)
from wakeline.llm.corpus import document_key, text_or_empty
from wakeline.llm.prefix_free import Parse
from wakeline.operators.skew import (
    HotKeys,
    join_salted,
    filter_groups,
    semi_join_groups,
    spread,
)
from wakeline.sources.scratch import materialize, workspace

# Approximate maximum number of passage bytes that a task sorts at once.
BLOCK_BYTES = 1 << 19
# A passage is split after this many windows even if its minimizer is unchanged, as happens in periodic text.
MAX_PASSAGE_WINDOWS = 1024

# Texts are hashed in chunks of this many windows so that each chunk fits in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_PASSAGE = ["core", "digest"]


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    A UTF-8 byte is removed if it belongs to a substring of ``min_bytes`` bytes that also occurs elsewhere in the input,
    either in the same text (overlaps included) or in another. All occurrences are removed, and substrings never cross
    text boundaries. ``spans`` holds the maximal removed ranges as zero-based ``(start, stop)`` byte offsets, and
    ``kept`` holds the remaining bytes, which may include partial multi-byte characters.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged. A duplicate row counts as another
    occurrence, so the text is removed from both rows. Passages are considered equal if 128 bits of hashes match.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with workspace(docs.sparkSession) as materialize_temp:
        passages = materialize_temp(_parse_passages(texts, min_bytes))
        candidates = materialize(
            filter_groups(passages, ["core"], F.sum("cores") > 1), "suspect_passages"
        )
    dictionary = candidates.groupBy(*_PASSAGE).agg(
        count("*").alias("uses"), F.min(struct("key", "start", "stop")).alias("first")
    )
    dictionary = materialize(
        dictionary.select(*_PASSAGE, "uses", "first.*"), "passages"
    )

    duplicate_passages = semi_join_groups(
        candidates, dictionary.filter(col("uses") > 1), _PASSAGE, "uses"
    )
    duplicate_windows = _find_repeated_windows(
        _with_passage_bytes(_partition_passages(dictionary), texts), min_bytes
    )
    duplicate_spans = duplicate_passages.select(*duplicate_windows.columns).union(
        duplicate_windows
    )
    spans = coalesce("spans", array())
    return texts.join(_merge_overlapping_spans(duplicate_spans), "key", "left").select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("text"), spans).alias("kept"),
    )


def _parse_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(key, start, stop, core, digest, cores)`` for each passage.

    ``cores`` is 2 if the minimizer repeats within the passage, otherwise 1.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                text_idx, passages = _split_passages(*flatten_texts(text_slice), width)
                yield pa.record_batch(
                    {"key": batch["key"][rows].take(text_idx), **passages}
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        parse_batches,
        f"key {key_type}, start long, stop long, core long, digest long, cores long",
    )


def _split_passages(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split the texts delimited by ``offsets`` and return each passage's text index and the passage columns."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    window_starts = concat_ranges(offsets[:-1], window_counts)
    minimizers, minimizer_positions = (
        values[window_starts]
        for values in _compute_minimizers(data, width, -(-width // 3))
    )
    is_start = is_run_start(minimizers) | is_run_start(
        np.arange(len(window_counts), dtype=np.int32).repeat(window_counts)
    )
    run_starts = np.flatnonzero(is_start)
    passage_counts = -(
        -np.diff(run_starts, append=len(window_starts)) // MAX_PASSAGE_WINDOWS
    )
    first_idx = (
        run_starts.repeat(passage_counts)
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * MAX_PASSAGE_WINDOWS
    )
    last_idx = first_idx + np.diff(first_idx, append=len(window_starts)) - 1
    starts = window_starts[first_idx]
    stops = window_starts[last_idx] + width
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    passages = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return text_idx, {
        "start": starts - offsets[text_idx],
        "stop": stops - offsets[text_idx],
        "core": minimizers[first_idx].view(np.int64),
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, passages), np.uint64, len(starts)
        ).view(np.int64),
        "cores": 1
        + (minimizer_positions[first_idx] != minimizer_positions[last_idx]).astype(
            np.int64
        ),
    }


def _compute_minimizers(
    data: np.ndarray, width: int, minimizer_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over substrings of ``minimizer_bytes``, and where that hash first occurs."""
    num_substrings = width - minimizer_bytes + 1
    position_bits = (_WINDOWS_PER_STEP + width).bit_length()
    minimizers, positions = np.empty((2, max(0, len(data) - width + 1)), np.uint64)
    for start in range(0, len(minimizers), _WINDOWS_PER_STEP):
        hashes = rolling_hashes(
            data[start : start + _WINDOWS_PER_STEP + width - 1], minimizer_bytes
        )
        minima = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered < num_substrings:
            shift = min(covered, num_substrings - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        minima &= (1 << position_bits) - 1
        minimizers[start : start + len(minima)] = hashes[minima.view(np.int64)]
        positions[start : start + len(minima)] = minima + start
    return minimizers, positions


def _partition_passages(dictionary: DataFrame) -> DataFrame:
    """Assign a partition (``part``) to passages that need sorting. ``split`` flags minimizers that span several."""
    minimizer_stats = dictionary.groupBy("core").agg(
        (int_div(F.sum(col("stop") - col("start")), BLOCK_BYTES) + 1).alias("parts"),
        F.min("uses").alias("fewest_uses"),
    )
    unresolved = minimizer_stats.filter(col("fewest_uses") == 1)
    return join_salted(
        dictionary, unresolved, ["core"], HotKeys.find(dictionary, ["core"])
    ).select(
        "key",
        "start",
        "stop",
        xxhash64("core", pmod("digest", "parts")).alias("part"),
        (col("parts") > 1).alias("split"),
    )


def _with_passage_bytes(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``passage`` column with the bytes extracted from the source text."""

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                (data, offsets), span_lists = (
                    flatten_texts(text_slice),
                    batch["wanted"][rows],
                )
                text_idx = np.arange(len(text_slice)).repeat(span_lists.value_lengths())
                spans = pa.RecordBatch.from_struct_array(span_lists.flatten())
                starts = spans["start"].to_numpy()
                stops = spans["stop"].to_numpy()
                passage_bytes = to_binary_array(
                    data[concat_ranges(offsets[text_idx] + starts, stops - starts)],
                    lengths_to_offsets(stops - starts),
                )
                columns = [
                    batch["key"][rows].take(text_idx),
                    *spans.columns,
                    passage_bytes.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["key", *spans.schema.names, "passage"])

    # Spark's substring would copy the entire text once per passage.
    passages_by_key = passages.groupBy("key").agg(
        collect_list(struct(*passages.drop("key").columns)).alias("wanted")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*passages.dtypes, ("passage", "binary")]
    )
    return (
        texts.join(passages_by_key, "key")
        .mapInArrow(extract_passages, schema)
        .drop("stop")
    )


def _find_repeated_windows(passages: DataFrame, width: int) -> DataFrame:
    """Return ``(key, start, stop)`` spans that cover exactly the duplicate windows in the passages."""

    def sort_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(
            batches,
            "part",
            lambda batch: np.diff(_flatten_passages(batch)[1]),
            BLOCK_BYTES,
        ):
            yield from _compare_neighbours(block, width)

    key_type = passages.schema["key"].dataType.simpleString()
    partitioned = spread(passages, "part").sortWithinPartitions("part")
    schema = f"key {key_type}, start long, stop long, core long, stretch binary"
    segments = materialize(partitioned.mapInArrow(sort_blocks, schema), "repeats")
    local_duplicates = segments.filter(isnull("core")).select("key", "start", "stop")
    return local_duplicates.union(
        _find_cross_partition_repeats(segments.filter(isnotnull("core")), width)
    )


def _find_cross_partition_repeats(segments: DataFrame, width: int) -> DataFrame:
    """Return ``(key, start, stop)`` for windows found in multiple segments, which necessarily share a minimizer."""
    start = col("start") + col("offset")
    windows = (
        filter_groups(segments, ["core"], count("*") > 1)
        .withColumn("offset", explode(sequence(lit(0), length("stretch") - width)))
        .withColumn(
            "window", unhex(sha2(substring("stretch", col("offset") + 1, width), 256))
        )
        .select("key", start.alias("start"), (start + width).alias("stop"), "window")
    )
    # Each partition emits a window only once, so a digest has at most one row per partition of its minimizer.
    window_counts = windows.withColumn(
        "parts", count("*").over(Window.partitionBy("window"))
    )
    return window_counts.filter(col("parts") > 1).drop("parts", "window")


def _compare_neighbours(block: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows within a block, then the distinct windows of split minimizers.

    Distinct windows are emitted as one byte segment (``stretch``) per run that shares a long minimizer (``core``) of
    7/8 of the window width.
    """
    data, offsets = _flatten_passages(block)
    window_counts = np.diff(offsets) - width + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    passage_idx = np.arange(len(window_counts)).repeat(window_counts)
    order = Parse.of(data).suffix_order(positions)
    windows = sliding_window_view(data, width).view(f"V{width}").ravel()
    equals_previous = np.zeros(len(order) + 1, bool)
    for start in range(0, len(order), _WINDOWS_PER_STEP):
        chunk = windows[positions[order[start : start + _WINDOWS_PER_STEP + 1]]]
        equals_previous[start + 1 : start + len(chunk)] = chunk[1:] == chunk[:-1]

    def build_segments(
        window_idx: np.ndarray, minimizers: np.ndarray | None = None
    ) -> pa.RecordBatch:
        is_start = is_run_start(window_idx - np.arange(len(window_idx))) | is_run_start(
            passage_idx[window_idx]
        )
        run_starts = np.flatnonzero(
            is_start if minimizers is None else is_start | is_run_start(minimizers)
        )
        first_idx = window_idx[run_starts]
        sizes = np.diff(run_starts, append=len(window_idx)) + width - 1
        starts = (
            positions[first_idx]
            + (block["start"].to_numpy() - offsets[:-1])[passage_idx[first_idx]]
        )
        if minimizers is None:
            run_minimizers = pa.nulls(len(run_starts), pa.int64())
            segment_bytes = pa.nulls(len(run_starts))
        else:
            run_minimizers = minimizers[run_starts]
            segment_bytes = to_binary_array(
                data[concat_ranges(positions[first_idx], sizes)],
                lengths_to_offsets(sizes),
            )
        span_columns = {
            "key": block["key"].take(passage_idx[first_idx]),
            "start": starts,
            "stop": starts + sizes,
        }
        return pa.record_batch(
            {
                **span_columns,
                "core": run_minimizers,
                "stretch": segment_bytes.cast(pa.binary()),
            }
        )

    yield build_segments(np.sort(order[equals_previous[:-1] | equals_previous[1:]]))

    distinct_idx = np.sort(order[~equals_previous[:-1]])
    unresolved_idx = distinct_idx[np.asarray(block["split"])[passage_idx[distinct_idx]]]
    if len(unresolved_idx):
        long_minimizers, _ = _compute_minimizers(data, width, width - width // 8)
        yield build_segments(
            unresolved_idx, long_minimizers[positions[unresolved_idx]].view(np.int64)
        )


def _flatten_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return flatten_texts(batch["passage"].cast(pa.large_binary()))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array for each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", ~null_as_false(col("start") <= previous_max_stop))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("bounds")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted."""

    def remove_from_text(data: bytes, text_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), None]
        return b"".join(
            data[start:stop] for start, stop in zip(starts, stops, strict=True)
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    # Avoid serialising texts to Python and back when there is nothing to remove.
    has_spans = size(spans) > 0
    deduplicated = arrow_udf(remove_from_batch, "binary")(
        when(has_spans, text).otherwise(lit(b"")), spans
    )
    return when(has_spans, deduplicated).otherwise(text)
