"""Mix data sources using weights that vary over training. Uses only built-in DataFrame functions.

Training progress is a position from 0 to 1, and each source's schedule gives its weight at every position. The
schedule's integral determines the source's target word count, and its running integral is the cumulative demand. Each
source's documents are permuted per epoch using a seed. A document is scheduled where the cumulative demand reaches its
midpoint, so sorting all documents by position interleaves the sources according to their weights at every point.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wakeline.functions.numbers import or_zero
from wakeline.llm.corpus import document_key, word_count
from wakeline.operators.joins import join_null_safe
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.operators.totals import with_exclusive_prefix_sums
from wakeline.sources.scratch import materialize


@dataclass(frozen=True)
class Curriculum:
    """A mixture plan for ``docs``. ``slots`` has one row per document and epoch; ``position`` is null if unsampled."""

    docs: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, positions)`` for every input row, in training order.

        ``taken`` is the number of words sampled from the document, and ``positions`` lists where it is scheduled.
        """
        metric_columns = ["size", "source_size", "target"]
        positions = sort_array(collect_list("position")).alias("positions")
        return (
            self.slots.groupBy("key", "rows", *metric_columns)
            .agg(positions)
            .withColumn("row", explode(sequence(lit(1), "rows")))
            .orderBy(get("positions", 0).asc_nulls_last(), "key", "row")
            .select(
                "key.doc_id",
                *metric_columns,
                (col("size") * size("positions")).alias("taken"),
                "positions"
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture: each input row once per time it is sampled, globally sorted by position."""
        keyed_docs = self.docs.select(
            document_key("source").alias("key"), struct("*").alias("row")
        )
        sampled_slots = self.slots.filter(col("position").isNotNull()).select(
            "key", "position"
        )
        return (
            keyed_docs.join(sampled_slots, "key")
            .orderBy("position", "key")
            .select("row.*")
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``(source, weights)``, assigning schedules round-robin to sources in code point order, nulls last."""
    sources = with_exclusive_prefix_sums(
        docs.select("source").distinct(),
        [],
        [col("source").asc_nulls_last()],
        place=lit(1),
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source",
        get(schedule_array, (col("place") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Curriculum:
    """Plan a mixture with ``volume`` times the word count of ``docs``, which must also have a ``source`` column.

    ``schedules`` has one row per ``source``. Its ``weights`` are non-negative values at evenly spaced positions from
    0 to 1, linearly interpolated; a single value is a constant schedule. The word budget is allocated in proportion
    to each source's mean weight. A source is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others. Documents are never split, so a source misses its target by at most half a document. The result is
    deterministic.

    Null is treated as a regular source. A source with no schedule or no words has a target of 0 and is not sampled.
    Null or blank text has size 0 and is sampled if it is ordered before the target is reached. Rows with the same id,
    source and text are sampled together. Ties in position are broken by ascending ``doc_id``.
    """
    if not (0 <= volume < math.inf and max_epochs >= 1):
        raise ValueError(
            "volume must be finite and not negative, and max_epochs at least 1"
        )
    doc_sizes = docs.select(
        document_key("source").alias("key"), "source", word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")),
        "document_sizes",
    )
    num_words = col("size") * col("rows")

    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(num_words).alias("source_size"), count("*").alias("documents")
    )
    sources = join_null_safe(
        source_sizes, _with_integrals(schedules), ["source"], "left"
    ).fillna(0.0, "weight")
    sources = materialize(_with_targets(sources, volume, max_epochs), "source_targets")

    doc_epochs = doc_sizes.withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    doc_epochs = with_exclusive_prefix_sums(
        doc_epochs,
        ["source"],
        ["epoch", xxhash64(lit(seed), "epoch", "key"), "key"],
        ahead=num_words,
    )
    midpoint = col("ahead") + num_words / 2
    position = when(
        midpoint < col("target"),
        _invert_integral(midpoint / col("target") * col("weight")),
    )
    slots = join_salted(
        doc_epochs, sources, ["source"], HotKeys.find(sources, ["source"], "documents")
    )
    slots = slots.select(
        "key", "rows", "size", "source_size", "target", position.alias("position")
    )
    return Curriculum(docs, materialize(slots, "curriculum"))


def _with_integrals(schedules: DataFrame) -> DataFrame:
    """Add ``integrals``, the schedule's cumulative trapezoidal integral at each point, and its total as ``weight``."""
    weights = col("weights")
    num_segments = size(weights) - 1

    def append_integral(integrals: Column, segment: Column) -> Column:
        area = (get(weights, segment - 1) + get(weights, segment)) / 2 / num_segments
        return array_append(integrals, element_at(integrals, -1) + area)

    padded_weights = when(size(weights) == 1, concat(weights, weights)).otherwise(
        weights
    )
    return (
        schedules.filter(size(weights) > 0)
        .select("source", padded_weights.cast("array<double>").alias("weights"))
        .withColumn(
            "integrals",
            aggregate(sequence(lit(1), num_segments), array(lit(0.0)), append_integral),
        )
        .withColumn("weight", element_at("integrals", -1))
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: equal words per unit of weight, up to the source's capacity.

    Sources saturate in order of capacity per weight. For each source, assuming all earlier ones are saturated gives a
    candidate words-per-weight rate for the rest. A wrong assumption underestimates the rate, so the maximum is correct.
    """
    capacity = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    order_by = [try_divide(capacity, weight).desc_nulls_first(), "source"]
    usable_capacity = when(weight > 0, capacity).otherwise(0.0)
    ranked = materialize(
        with_exclusive_prefix_sums(
            sources, [], order_by, limits=usable_capacity, weights_left=weight
        ),
        "sources",
    )
    budget, total_capacity = ranked.agg(
        or_zero(F.sum("source_size")) * volume, or_zero(F.sum(usable_capacity))
    ).first()
    saturated_capacity = total_capacity - (col("limits") + usable_capacity)
    (words_per_weight,) = ranked.agg(
        or_zero(
            F.max(try_divide(budget - saturated_capacity, col("weights_left") + weight))
        )
    ).first()
    return ranked.select(
        *sources.columns, least(capacity, weight * words_per_weight).alias("target")
    )


def _invert_integral(demand: Column) -> Column:
    """Invert a schedule's cumulative integral: find the segment where it reaches ``demand``, then solve a quadratic."""
    num_segments = size("weights") - 1
    segment = (
        least(
            size(F.filter("integrals", lambda integral: integral <= demand)),
            num_segments,
        )
        - 1
    )
    start_weight = get("weights", segment)
    end_weight = get("weights", segment + 1)
    area = (demand - get("integrals", segment)) * num_segments
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * area,
            lit(0.0),
        )
    )
    return (
        segment + or_zero(try_divide(2 * area, start_weight + weight_at_position))
    ) / num_segments
