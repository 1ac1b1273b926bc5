"""Skew-tolerant lag, row numbering and forward fill per key.

A plain window sorts all rows of a key in one task, which adaptive query execution (AQE) cannot split. That is the
cheapest plan for ordinary keys but does not scale to hot keys, so every operation has two equivalent implementations.
The *chunked* one first collapses exact duplicates into counts on the map side, splits each key's rows into chunks
that are sorted independently, and then uses only one or two boundary rows per chunk to combine the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from wakeline.functions.numbers import or_zero
from wakeline.operators.joins import join_null_safe
from wakeline.operators.skew import HotKeys, join_salted, spread

# Maximum duplicates of one row per block when exploding counts back into rows. Each block runs in a single task.
COPIES_PER_BLOCK = 10_000

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sequencer:
    """Window operations over the ordered rows of each key.

    ``order`` lists the sort columns, ascending with nulls first; append any other columns that the result
    should keep. ``chunk`` is a coarse bucketing expression, such as the hour, that must be non-decreasing
    in that order. ``hot_keys`` selects the keys to chunk; by default, all keys are chunked.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    hot_keys: HotKeys | None = None

    def tuned_to(self, df: DataFrame) -> "Sequencer":
        """Eagerly detect the hot keys in ``df`` and return a sequencer that chunks only those keys."""
        return replace(self, hot_keys=HotKeys.find(df, self.keys))

    def count_copies(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        """Deduplicate on the key and order columns, with the row count in ``copies``.

        ``weight`` names the row count column of pre-aggregated input.
        """
        return df.groupBy(*self.keys, *self.order).agg(
            (F.sum(weight) if weight else count("*")).alias("copies")
        )

    def pairs(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        """Return each row's key and order columns with its ``previous`` row, which is null for a key's first row.

        Each output row represents ``weight`` identical pairs of consecutive rows, and the weights sum to the
        input row count. ``repeat`` flags a row that is an exact duplicate of the previous one.
        """

        def lag_plain(subset: DataFrame) -> DataFrame:
            row_count = col(weight) if weight else lit(1).cast("long")
            previous = lag(self._row()).over(self._in_key())
            return subset.select(
                *self.keys,
                *self.order,
                row_count.alias("copies"),
                previous.alias("previous"),
            )

        lagged = self._route(
            df,
            lag_plain,
            lambda subset: self._link_chunks(self.count_copies(subset, weight)),
        )
        first_pair = struct("previous", lit(1).cast("long").alias("weight"))
        duplicate_pair = struct(
            self._row().alias("previous"), (col("copies") - 1).alias("weight")
        )
        weighted_pairs = inline(
            when(col("copies") > 1, array(first_pair, duplicate_pair)).otherwise(
                array(first_pair)
            )
        )
        paired = lagged.select(*self.keys, *self.order, weighted_pairs)
        return paired.withColumn("repeat", col("previous").eqNullSafe(self._row()))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Number every row within its key, including duplicates.

        The result has the 1-based ``position``, the ``previous`` row and the key's row count, ``key_rows``.
        """

        def number_plain(subset: DataFrame) -> DataFrame:
            return subset.select(
                *self.keys,
                *self.order,
                row_number().over(self._in_key()).cast("long").alias("position"),
                lag(self._row()).over(self._in_key()).alias("previous"),
                count("*").over(self._in_key().rowsBetween(*_ALL)).alias("key_rows"),
            )

        return self._route(df, number_plain, self._number_in_chunks)

    def with_earlier(self, df: DataFrame) -> DataFrame:
        """Add ``earlier``: the order columns of the last row with a strictly smaller value in the first order column.

        That column must be a non-null integer. All columns of ``df`` are kept.
        """
        join_keys = [*self.keys, self.order[0]]

        def add_earlier_plain(subset: DataFrame) -> DataFrame:
            preceding_window = (
                Window.partitionBy(*self.keys)
                .orderBy(self.order[0])
                .rangeBetween(*_BEFORE)
            )
            return subset.withColumn(
                "earlier", F.max(self._row()).over(preceding_window)
            )

        def add_earlier_chunked(subset: DataFrame) -> DataFrame:
            last_rows = (
                subset.groupBy(*join_keys)
                .agg(F.max(self._row()).alias("_last"))
                .select(*self.keys, "_last.*")
            )
            earlier = self._link_chunks(last_rows).select(
                *join_keys, col("previous").alias("earlier")
            )
            return join_salted(
                subset, earlier, join_keys, HotKeys.find(subset, join_keys)
            )

        return self._route(df, add_earlier_plain, add_earlier_chunked)

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward fill nulls in ``column`` with the key's last non-null value.

        This does not collapse duplicates, so rows of hot keys should already be pre-aggregated, as by :meth:`pairs`.
        """
        last_non_null = last(column, ignorenulls=True)

        def fill_plain(subset: DataFrame) -> DataFrame:
            return subset.withColumn(
                column, last_non_null.over(self._in_key().rowsBetween(*_SO_FAR))
            )

        def fill_chunked(subset: DataFrame) -> DataFrame:
            filled = self._in_chunks(
                subset,
                **{column: last_non_null.over(self._in_chunk().rowsBetween(*_SO_FAR))},
            )
            with_carryover = self._carry(
                filled,
                _before=last_non_null.over(self._over_chunks().rowsBetween(*_BEFORE)),
            )
            return with_carryover.withColumn(
                column, coalesce(column, "_before")
            ).select(*subset.columns)

        return self._route(df, fill_plain, fill_chunked)

    def _route(self, df: DataFrame, plain: Step, chunked: Step) -> DataFrame:
        """Apply ``chunked`` to hot keys (all keys if ``hot_keys`` is unset) and ``plain`` to the rest.

        Repartitioning before a window keeps its input expressions, which repeat the order columns, out of the shuffle.
        """
        if self.hot_keys is None:
            return chunked(df)
        if not self.hot_keys.rows:
            return plain(df.repartition(*self.keys))
        is_hot = self.hot_keys.matches()
        return plain(df.filter(~is_hot).repartition(*self.keys)).unionByName(
            chunked(df.filter(is_hot))
        )

    def _link_chunks(self, distinct_df: DataFrame) -> DataFrame:
        """Add ``previous`` to deduplicated rows. A chunk's first row takes it from the preceding chunk's last row."""
        lagged = self._in_chunks(
            distinct_df, previous=lag(self._row()).over(self._in_chunk())
        )
        is_chunk_start = col("previous").isNull()
        chunk_starts = (
            lagged.filter(is_chunk_start | col("_ends_chunk"))
            .withColumn("_before", lag(self._row()).over(self._in_key()))
            .filter(is_chunk_start)
            .withColumn("previous", col("_before"))
        )
        columns = [*distinct_df.columns, "previous"]
        return (
            lagged.filter(~is_chunk_start)
            .select(*columns)
            .union(chunk_starts.select(*columns))
        )

    def _number_in_chunks(self, df: DataFrame) -> DataFrame:
        lagged = self._in_chunks(
            self.count_copies(df),
            _previous=lag(self._row()).over(self._in_chunk()),
            _reached=F.sum("copies").over(self._in_chunk().rowsBetween(*_SO_FAR)),
        )
        with_offsets = self._carry(
            lagged,
            _before=lag(self._row()).over(self._over_chunks()),
            _offset=or_zero(
                F.sum("_reached").over(self._over_chunks().rowsBetween(*_BEFORE))
            ),
            key_rows=F.sum("_reached").over(self._over_chunks().rowsBetween(*_ALL)),
        ).select(
            *self.keys,
            *self.order,
            "copies",
            "key_rows",
            (col("_offset") + col("_reached") - col("copies")).alias("_offset"),
            coalesce("_previous", "_before").alias("previous"),
        )
        return self._spell_out_copies(with_offsets).select(
            *self.keys,
            *self.order,
            (col("_offset") + col("_copy")).alias("position"),
            when(col("_copy") == 1, col("previous"))
            .otherwise(self._row())
            .alias("previous"),
            "key_rows",
        )

    def _spell_out_copies(self, counts_df: DataFrame) -> DataFrame:
        """Explode counts into one row per duplicate, numbered in ``_copy``. Large counts are split across tasks."""
        blocks = counts_df.withColumn(
            "_from", explode(sequence(lit(1), "copies", lit(COPIES_PER_BLOCK)))
        )
        copy_numbers = sequence(
            "_from", least("copies", col("_from") + (COPIES_PER_BLOCK - 1))
        )
        return spread(blocks, *self.keys, "_offset", "_from").withColumn(
            "_copy", explode(copy_numbers)
        )

    def _in_chunks(self, df: DataFrame, **window_exprs: Column) -> DataFrame:
        """Add ``_chunk``, the per-chunk ``window_exprs``, and an ``_ends_chunk`` flag marking each chunk's last row."""
        is_chunk_end = lead(lit(False), 1, True).over(self._in_chunk())
        chunks = df.withColumn("_chunk", self.chunk).repartition(*self.keys, "_chunk")
        return chunks.withColumns({**window_exprs, "_ends_chunk": is_chunk_end})

    def _carry(self, df: DataFrame, **window_exprs: Column) -> DataFrame:
        """Evaluate ``window_exprs`` over the last rows of a key's chunks and join the results back to each chunk."""
        chunk_values = (
            df.filter("_ends_chunk")
            .withColumns(window_exprs)
            .select(*self.keys, "_chunk", *window_exprs)
        )
        return join_null_safe(df, chunk_values, [*self.keys, "_chunk"])

    def _row(self) -> Column:
        return struct(*self.order)

    def _in_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _in_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(*self.order)

    def _over_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_chunk")
