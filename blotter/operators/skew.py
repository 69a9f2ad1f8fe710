"""Skew-aware joins and window functions that stay parallel when one group holds a large share of the rows.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. A window or join,
however, sends an entire group to one task. These classes detect skewed groups and split only those,
falling back to a plain join or window when there is no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from blotter import settings
from blotter.frames import is_broadcastable
from blotter.sources.scratch import MaterializedFrame, save

# Expected number of sampled rows for a group at the skew threshold.
_SAMPLE_HITS = 50

# Use several splits per task so that the load stays balanced under hash partitioning.
_SPLITS_PER_TASK = 16


class SkewedGroups:
    """Detect and salt groups that are too large for a single task.

    Groups are detected by sampling the key columns. At most one per shuffle partition is tracked, so no
    other group can exceed a task's fair share. The sample affects only partitioning: results are the
    same whichever groups it finds. ``rows`` may therefore be any cheap scan with the same keys as the
    DataFrames joined later. Passing ``row_count``, if known, skips sampling for small tables.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        spark = rows.sparkSession
        threshold = settings.hot_group_rows(spark)
        num_partitions = settings.shuffle_partitions(spark)
        self.keys = list(keys)
        self.digest = xxhash64(lit(0), *self.keys)
        self.sizes: dict[int, float] = {}
        self._piece_rows = 1.0
        if row_count is not None and row_count < threshold:
            return
        fraction = min(1.0, _SAMPLE_HITS / threshold)
        sample_df = rows.select(self.digest.alias("digest")).sample(fraction, seed=0)
        top_counts = (
            sample_df.rollup("digest")
            .count()
            .orderBy(desc("count"))
            .limit(1 + num_partitions)
            .collect()
        )
        sizes = {digest: count / fraction for digest, count in top_counts}
        self._piece_rows = sizes.pop(None, 0) / (num_partitions * _SPLITS_PER_TASK)
        self.sizes = {
            digest: size
            for digest, size in sizes.items()
            if size >= max(threshold, self._piece_rows)
        }

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def is_hot(self) -> Column:
        return self.digest.isin(*self.sizes)

    def pieces(self, rows: float) -> int:
        """Return the number of splits needed for the given row count."""
        return ceil(rows / self._piece_rows)

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join on the keys, where only ``skewed_df`` has hot keys.

        Rows with hot keys are salted by the ``spread_by`` column, and their matches in ``other_df`` are
        replicated for every salt value. Other rows are neither salted nor replicated.
        """
        return (
            self.salt(skewed_df, spread_by)
            .join(self.copy(other_df), self.salted_keys, how)
            .drop("_salt")
        )

    def join_ends(
        self, pairs: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join both endpoints ``a`` and ``b`` to a table of key and ``x``, adding ``x_a`` and ``x_b``."""
        key, value = table.columns
        for side, other_side in ("ab", "ba"):
            pairs = self.join(
                pairs.withColumn(key, col(side)),
                table.toDF(key, f"{value}_{side}"),
                other_side,
                how,
            )
        return pairs.drop(key)

    @property
    def salted_keys(self) -> list[str]:
        return [*self.keys, "_salt"] if self else self.keys

    def salt(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt the rows of skewed groups. The salt is a hash, so it is deterministic across task retries."""
        return (
            df.withColumn("_salt", pmod(xxhash64(spread_by), self._salts()))
            if self
            else df
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of skewed groups once per salt value."""
        return (
            df.withColumn("_salt", explode(sequence(lit(0), self._salts() - 1)))
            if self
            else df
        )

    def _salts(self) -> Column:
        return (
            when(self.is_hot(), self.pieces(max(self.sizes.values())))
            .otherwise(1)
            .cast("long")
        )


def join_saved(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table with one row per key, broadcasting it if small and salting hot keys otherwise."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return SkewedGroups(rows, keys).join(rows, lookup_df, spread_by, how)


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to an aggregate with one row per key, materializing it first so that its size is known."""
    return join_saved(rows, save(summary_df).rows, keys, spread_by, how)


@contextmanager
def standing_join(
    table: MaterializedFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``table`` to any DataFrame with one row per key, for reuse across iterations.

    Unless it is small enough to broadcast, the table is salted, partitioned and sorted once and then cached,
    so each join shuffles only the other side. Partitions lost with an executor are recomputed from the files.
    """
    if is_broadcastable(table.rows):
        yield lambda other_df: table.rows.join(other_df, key)
        return
    skew = SkewedGroups(table.rows, [key], table.count)
    keys = skew.salted_keys
    num_partitions = settings.shuffle_partitions(table.rows.sparkSession)
    cached_df = (
        skew.salt(table.rows, spread_by)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield lambda other_df: cached_df.join(
            skew.copy(other_df).hint("merge"), keys
        ).drop("_salt")
    finally:
        cached_df.unpersist()


class OrderedGroups:
    """Compute exact running sums, lag values and first values over groups of any size.

    A skewed group is range partitioned into slices at sampled boundaries. Each slice is windowed independently,
    then adjusted using a one-row summary of the preceding slices. Keys must be non-null, and the sort order
    must be unique within a group. With no keys, the whole table is one group. As with ``SkewedGroups``,
    ``rows`` may be any cheap scan that has the key and order columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._hot = SkewedGroups(rows, keys, row_count)
        self._slice = self._slice_number(rows) if self._hot else None

    def scan(
        self,
        rows: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        first: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns for running ``sums`` and for values from the ``previous`` and ``first`` row in each group."""
        sums = {
            name: coalesce(value.cast("long"), lit(0))
            for name, value in (sums or {}).items()
        }
        previous, first = previous or {}, first or {}
        if self._hot:
            return self._scan_slices(
                rows.withColumn("_slice", self._slice), sums, previous, first
            )
        return rows.withColumns(
            _build_window_columns(self._keys, self._order, sums, previous, first)
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a one-based row number within each group."""
        return self.scan(rows, sums={output_col: lit(1)})

    def _slice_number(self, rows: DataFrame) -> Column:
        """Build the slice index for rows in skewed groups: the number of sampled boundaries at or before the row."""
        skew = self._hot
        sort_key = struct(skew.digest.alias("_digest"), *self._order)
        hot_row_count = sum(skew.sizes.values())
        fraction = min(1.0, skew.pieces(hot_row_count) / hot_row_count)
        sample_df = (
            rows.filter(skew.is_hot())
            .select(sort_key.alias("place"))
            .sample(fraction, seed=0)
        )
        boundary_rows = (
            sample_df.orderBy("place")
            .limit(4 * skew.pieces(hot_row_count))
            .select(to_json("place"))
            .collect()
        )
        boundaries_json = lit(f"[{','.join(row[0] for row in boundary_rows)}]")
        boundaries = from_json(
            boundaries_json, ArrayType(sample_df.schema["place"].dataType)
        )
        strides = lit(
            [2**bit for bit in range(len(boundary_rows).bit_length(), -1, -1)]
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        return when(
            skew.is_hot(), aggregate(strides, lit(0), binary_search_step)
        ).otherwise(0)

    def _scan_slices(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column],
        previous: Mapping[str, Column],
        first: Mapping[str, Column],
    ) -> DataFrame:
        slice_keys = [*self._keys, "_slice"]
        sort_key = struct(*self._order)
        summaries = (
            sliced_df.filter(self._hot.is_hot())
            .groupBy(*slice_keys)
            .agg(
                *(F.sum(value).alias(name) for name, value in sums.items()),
                *(
                    max_by(value, sort_key).alias(name)
                    for name, value in previous.items()
                ),
                *(min_by(value, sort_key).alias(name) for name, value in first.items()),
            )
        )
        summary_columns = [
            {name: col(name) for name in columns} for columns in (sums, previous, first)
        ]
        prefix_columns = _build_window_columns(self._keys, ["_slice"], *summary_columns)
        prefix_columns.update({name: prefix_columns[name] - col(name) for name in sums})
        prefix_struct = struct(
            *(value.alias(name) for name, value in prefix_columns.items())
        )

        # Safe to broadcast: one row per slice, bounded by the number of boundaries plus skewed groups.
        prefix_df = broadcast(
            summaries.select(*slice_keys, prefix_struct.alias("_before"))
        )
        prefix = col("_before")
        is_slice_start = (
            row_number().over(Window.partitionBy(*slice_keys).orderBy(*self._order))
            == 1
        )
        slice_columns = _build_window_columns(
            slice_keys, self._order, sums, previous, first
        )
        adjusted_columns = {
            **{
                name: slice_columns[name] + coalesce(prefix[name], lit(0))
                for name in sums
            },
            **{
                name: when(is_slice_start, prefix[name]).otherwise(slice_columns[name])
                for name in previous
            },
            **{
                name: when(prefix.isNull(), slice_columns[name]).otherwise(prefix[name])
                for name in first
            },
        }
        return (
            sliced_df.join(prefix_df, slice_keys, "left")
            .withColumns(adjusted_columns)
            .drop("_slice", "_before")
        )


def _build_window_columns(
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
    first: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{name: F.sum(value).over(running_window) for name, value in sums.items()},
        **{name: lag(value).over(window) for name, value in previous.items()},
        **{name: F.first(value).over(running_window) for name, value in first.items()},
    }
