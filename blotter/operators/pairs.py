"""Generate member pairs within groups, for reports that output the pairs themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from blotter import settings


def pairs_within_groups(
    members: DataFrame, group_cols: Sequence[str], member_col: str, size_col: str
) -> DataFrame:
    """Return each unordered pair of distinct members in a group once, as columns ``a`` < ``b``.

    ``size_col`` holds the group size. The self-join of a large group is split into square tiles, each
    with roughly ``hot_group_rows`` pairs, and the tiles are distributed across all tasks.
    """
    spark = members.sparkSession
    tiles_per_side = ceil(col(size_col) / settings.hot_group_rows(spark) ** 0.5)
    tile_index = pmod(xxhash64(member_col), tiles_per_side)
    all_indices = explode(sequence(lit(0), tiles_per_side - 1))
    left_df = members.select(
        *group_cols,
        col(member_col).alias("a"),
        tile_index.alias("_row"),
        all_indices.alias("_column"),
    )
    right_df = members.select(
        *group_cols,
        col(member_col).alias("b"),
        all_indices.alias("_row"),
        tile_index.alias("_column"),
    )

    # Set the partition count explicitly; otherwise AQE would coalesce partitions because the input is small.
    join_keys = [*group_cols, "_row", "_column"]
    num_partitions = settings.shuffle_partitions(spark)
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df, join_keys)
        .filter("a < b")
        .drop("_row", "_column")
    )


def symmetrize_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit each pair of ``a`` and ``b`` in both directions, along with ``passthrough_cols``."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *passthrough_cols)
