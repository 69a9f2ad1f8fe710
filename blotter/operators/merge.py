"""Look up and upsert the rows of a stored table by key.

Merges are copy-on-write: only files containing a matching key are rewritten, and readers get a plain scan.
Files cover key ranges, so Parquet's min/max statistics let a lookup skip most of them.
Replaced rows are tracked in deletion vectors, so the remaining rows can be selected without shuffling their files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    when,
)

from blotter import settings
from blotter.frames import is_broadcastable, union_all
from blotter.functions.aggregates import total
from blotter.session import with_small_splits
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import (
    FILE,
    POSITION,
    Transaction,
    Layout,
    Tables,
    is_laid_out,
)

# The min and max of each key column, as strings.
Bounds = Sequence[Sequence[str]]

# Batches up to this size push their keys down as an IN filter; larger ones use a range filter.
_MAX_IN_FILTER_KEYS = 100

# The longest IN list that Spark pushes down to Parquet as individual values.
_IN_LIST_SIZE = 10

# The number of bits in a Spark bitmap.
_BLOCK_ROWS = 32768

# Estimated bitmap size: an eighth of its 4 KiB, because the broadcast threshold is meant for compressed tables.
_BLOCK_BYTES = 512


def key_bounds(keys: Sequence[str]) -> Column:
    """Build a measure for ``save``: the batch's ``Bounds``, or null if it is small enough for an IN filter."""
    return when(count("*") > _MAX_IN_FILTER_KEYS, _bounds(keys))


def build_pushdown_filter(
    batch_df: DataFrame, keys: Sequence[str], bounds: Bounds | None = None
) -> Column:
    """Build a pushdown predicate that matches all non-null keys of a materialized batch.

    Passing the ``key_bounds`` collected during materialization avoids reading the batch again.
    """

    # Values are passed as strings because Spark supports dates outside Python's range.
    def to_literals(key: str, values: Iterable[str]) -> list[Column]:
        return [lit(value).cast(batch_df.schema[key].dataType) for value in values]

    if bounds is None:
        key_rows = batch_df.select(*(col(key).cast("string") for key in keys)).take(
            _MAX_IN_FILTER_KEYS + 1
        )
        if len(key_rows) <= _MAX_IN_FILTER_KEYS:
            key_values = {
                key: sorted({row[key] for row in key_rows} - {None}) for key in keys
            }
            return reduce(
                and_,
                (
                    _build_in_filter(key, to_literals(key, key_values[key]))
                    for key in keys
                ),
            )
        bounds = batch_df.agg(_bounds(keys)).first()[0]
    return reduce(
        and_,
        (
            col(key).between(*to_literals(key, min_max))
            for key, min_max in zip(keys, bounds)
        ),
    )


def find_stored_matches(
    tables: Tables,
    name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    bounds: Bounds | None = None,
) -> DataFrame:
    """Return the stored rows whose keys occur in a materialized batch, with their ``FILE`` and ``POSITION``.

    The keys are broadcast only if the whole batch is small. Spark estimates a column's size from its share of the
    row width, which badly underestimates key columns because they are the least compressible.
    """
    candidates = tables.with_files(name).filter(
        build_pushdown_filter(batch_df, keys, bounds)
    )
    return candidates.join(
        batch_df.select(*keys).hint(
            "broadcast" if is_broadcastable(batch_df) else "merge"
        ),
        list(keys),
        "left_semi",
    )


def get_merge_candidates(
    tables: Tables,
    name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    bounds: Bounds | None = None,
) -> DataFrame:
    """Return the stored rows to left-join a materialized batch against in order to find its matches.

    A large batch is sort-merge joined to all rows in its key range, so neither side passes through the driver.
    """
    if is_broadcastable(batch_df):
        return find_stored_matches(tables, name, batch_df, keys, bounds)
    return (
        tables.with_files(name)
        .filter(build_pushdown_filter(batch_df, keys, bounds))
        .hint("merge")
    )


def upsert(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame,
) -> None:
    """Insert ``rows`` and delete the stored rows whose keys occur in the materialized DataFrame ``replaced``.

    If ``replaced`` already has ``FILE`` and ``POSITION`` from an earlier join, the key lookup is skipped.
    """
    if name not in draft:
        draft.append(name, rows, Layout(keys))
        return
    with build_deletion_vectors(
        replaced
        if FILE in replaced.columns
        else find_stored_matches(draft, name, replaced, keys)
    ) as deletion_vectors:
        rewrite_files(draft, name, deletion_vectors, rows, Layout(keys))


def build_deletion_vectors(rows: DataFrame, **conditions: Column) -> MaterializedFrame:
    """Materialize the ``FILE`` and ``POSITION`` of the given rows as bitmaps. Rows with a null file delete nothing.

    The result's measures contain the affected ``files`` and the number of rows matching each condition.
    """
    bitmap = bitmap_construct_agg(col(POSITION) % _BLOCK_ROWS).alias("_bits")
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    blocks = _with_block(rows).groupBy(FILE, "_block").agg(bitmap, *counts)
    return save(
        blocks, files=collect_set(FILE), **{name: total(name) for name in conditions}
    )


def rewrite_files(
    draft: Transaction,
    name: str,
    deletion_vectors: MaterializedFrame,
    new_df: DataFrame,
    layout: Layout,
    bulk: bool = False,
) -> None:
    """Rewrite the files identified by ``build_deletion_vectors``, dropping deleted rows and adding ``new_df``.

    Range partitioning reads its input twice, first to sample it. Files that are already laid out can skip it:
    the task that reads a file writes its retained rows. In ``bulk`` mode, new rows go to separate files without a
    shuffle. Those files' key ranges overlap within a partition, so retained rows are not range partitioned either.
    """
    files = deletion_vectors.measures["files"]
    can_skip_shuffle = _can_broadcast(deletion_vectors) and all(map(is_laid_out, files))
    if files and (can_skip_shuffle or bulk):
        retained_df = _apply_deletion_vectors(
            draft.in_session(with_small_splits(draft.spark)).rows_in(name, files),
            deletion_vectors,
        )
        if not can_skip_shuffle:
            retained_df = _rebalance_by_partition(retained_df, layout)
        draft.append(
            name,
            retained_df.select(*new_df.columns),
            layout,
            retiring=files,
            ranged=False,
        )
        draft.append(name, new_df, layout, ranged=not bulk)
    else:
        retained_dfs = (
            [
                _apply_deletion_vectors(
                    draft.rows_in(name, files), deletion_vectors
                ).select(*new_df.columns)
            ]
            if files
            else []
        )
        draft.append(
            name,
            union_all([new_df, *retained_dfs]),
            layout,
            retiring=files,
            ranged=not bulk,
        )


def _rebalance_by_partition(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by partition and file chunk, since Spark can split a skewed partition but not one map task's output."""
    chunk_id = expr(f"{POSITION} DIV {max(1, settings.bulk_rows(rows.sparkSession))}")
    return rows.withColumn("_stretch", chunk_id).hint(
        "rebalance", *layout.partition_by, "_stretch"
    )


def _can_broadcast(deletion_vectors: MaterializedFrame) -> bool:
    return deletion_vectors.count * _BLOCK_BYTES <= settings.broadcast_bytes(
        deletion_vectors.rows.sparkSession
    )


def _apply_deletion_vectors(
    rows: DataFrame, deletion_vectors: MaterializedFrame
) -> DataFrame:
    bitmaps = deletion_vectors.rows.select(FILE, "_block", "_bits").hint(
        "broadcast" if _can_broadcast(deletion_vectors) else "merge"
    )
    byte = f"int(conv(hex(substring(_bits, int({POSITION} % {_BLOCK_ROWS} DIV 8) + 1, 1)), 16, 10))"
    is_retained = f"_bits IS NULL OR getbit({byte}, int({POSITION} % 8)) = 0"
    return _with_block(rows).join(bitmaps, [FILE, "_block"], "left").filter(is_retained)


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_block", expr(f"{POSITION} DIV {_BLOCK_ROWS}"))


def _bounds(keys: Sequence[str]) -> Column:
    return array(*(array(F.min(key), F.max(key)).cast("array<string>") for key in keys))


def _build_in_filter(key: str, values: list[Column]) -> Column:
    chunks = (
        values[start : start + _IN_LIST_SIZE]
        for start in range(0, len(values), _IN_LIST_SIZE)
    )
    return reduce(or_, map(col(key).isin, chunks), lit(False))
