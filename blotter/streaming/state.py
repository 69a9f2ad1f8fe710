"""Look up and deduplicate micro-batch records against the state stored by earlier batches.

Only files that may contain the batch's keys are read, so the cost does not grow with the table's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, desc, struct

from blotter.operators.keys import keep_first
from blotter.operators.merge import (
    key_bounds,
    find_stored_matches,
    get_merge_candidates,
)
from blotter.schemas import KEY
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import FILE, POSITION, Transaction, Layout, Tables

PRECEDENCE = "precedence"


def record_precedence(delivery_col: str, position_col: str) -> Column:
    """Build a sort key that ranks later deliveries higher, then earlier positions within a delivery."""
    return struct(
        col(delivery_col).alias("delivery"),
        bitwise_not(position_col).alias("earliness"),
    )


def lookup_stored_rows(
    tables: Tables, table: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` that match the keys of a materialized batch.

    If the table does not exist yet, return an empty DataFrame with the batch's schema.
    """
    return (
        find_stored_matches(tables, table, batch_df, keys).drop(FILE, POSITION)
        if table in tables
        else batch_df.limit(0)
    )


def select_latest_records(
    tables: Tables, table: str, records_df: DataFrame, located: bool = False
) -> MaterializedFrame:
    """Return the highest-``precedence`` record per key, unless ``table`` has one of equal or higher precedence.

    The ``bounds`` measure holds the result's ``key_bounds``. If ``located`` is true and the table exists, each record
    includes the ``FILE`` and ``POSITION`` of the row it supersedes, or nulls if its key is new.
    """
    bounds = key_bounds([KEY])
    deduplicated = save(keep_first(records_df, [KEY], desc(PRECEDENCE)), bounds=bounds)
    if table not in tables:
        return deduplicated
    with deduplicated:
        candidates_df = get_merge_candidates(
            tables, table, deduplicated.rows, [KEY], deduplicated.measures["bounds"]
        )
        existing_df = candidates_df.select(
            KEY, col(PRECEDENCE).alias("held"), *([FILE, POSITION] if located else [])
        )
        latest_df = deduplicated.rows.join(existing_df, KEY, "left").filter(
            f"held IS NULL OR {PRECEDENCE} > held"
        )
        return save(latest_df.drop("held"), bounds=bounds)


def append_new_rows(
    draft: Transaction, table: str, batch: MaterializedFrame, keys: Sequence[str]
) -> None:
    """Append the batch rows whose keys are not already in ``table``."""
    if batch.count or table not in draft:
        new_df = batch.rows
        if table in draft:
            new_df = new_df.join(
                get_merge_candidates(draft, table, batch.rows, keys),
                list(keys),
                "left_anti",
            )
        draft.append(table, new_df.select(*batch.rows.columns), Layout(keys))


def append_arrivals(draft: Transaction, table: str, arrivals: DataFrame) -> None:
    """Append rows to a log table, deduplicating on ``arrival_seq`` within and across batches."""
    with save(keep_first(arrivals, ["arrival_seq"], "arrival_seq")) as batch:
        append_new_rows(draft, table, batch, ["arrival_seq"])
