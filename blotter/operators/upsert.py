"""Upsert records into the fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from blotter import settings
from blotter.frames import estimate_size_bytes
from blotter.operators.merge import (
    Bounds,
    build_deletion_vectors,
    rewrite_files,
    get_merge_candidates,
)
from blotter.operators.star import with_lookup_ids
from blotter.schemas import FACTS, KEY, LOOKUPS, REQUIRED_FACT_COLUMNS, TABLE_SCHEMAS
from blotter.session import with_small_splits
from blotter.sources.scratch import save
from blotter.sources.store import FILE, POSITION, Transaction, Layout

FACT_LAYOUT = Layout(
    order=("incident_year", "incident_date", KEY), partition_by=("incident_year",)
)

_VIOLATIONS = {
    "a repeated key": "copies > 1",
    **{f"a null {column}": f"{column} IS NULL" for column in REQUIRED_FACT_COLUMNS},
    **{
        f"an unknown {lookup.name}": f"{lookup.name} IS NOT NULL AND {lookup.id} IS NULL"
        for lookup in LOOKUPS
    },
}

# Columns needed after the join: the new row, the location of the row it replaces, and the constraint check inputs.
_MATCHED_COLUMNS = [
    *TABLE_SCHEMAS[FACTS].names,
    FILE,
    POSITION,
    "copies",
    *(lookup.name for lookup in LOOKUPS),
]


class ConstraintViolationError(ValueError):
    """Raised when incoming rows violate a primary key, not-null or foreign key constraint of the star schema."""


@dataclass(frozen=True)
class LoadCounts:
    """Inserted and updated key counts for a load. An existing key counts as updated even if its row is unchanged."""

    new: int = 0
    updated: int = 0

    @property
    def total(self) -> int:
        return self.new + self.updated


def with_audit_timestamps(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the load time, as for newly inserted rows."""
    return df.withColumns({"created_at": loaded_at, "updated_at": loaded_at})


def upsert_facts(
    txn: Transaction, source_df: DataFrame, bounds: Bounds | None = None
) -> LoadCounts:
    """Insert new keys and overwrite existing rows, even with nulls, preserving their ``created_at``.

    ``source_df`` must be materialized, use the stored schema, have one row per key and include the columns from
    ``with_audit_timestamps``. Only files containing a matching key are rewritten, in any year partition.
    ``ConstraintViolationError`` is raised before any rewrite. Only the key, file location and ``created_at``
    of the replaced target rows are shuffled.

    Validation and writing both need the source-to-target join, so it is materialized. If the source is at least half
    the table's size, the join runs twice instead: its output would be larger than the target keys being reread.
    """
    candidates_df = get_merge_candidates(txn, FACTS, source_df, [KEY], bounds)
    target_df = candidates_df.selectExpr(
        KEY, "created_at AS stored_since", FILE, POSITION
    )
    resolved_df = with_lookup_ids(
        source_df.selectExpr("*", f"count(*) OVER (PARTITION BY {KEY}) AS copies"), txn
    )
    joined_df = resolved_df.join(
        target_df.withColumn("is_stored", lit(True)), KEY, "left"
    )
    facts_df = joined_df.withColumn(
        "created_at", expr("if(is_stored, stored_since, created_at)")
    )
    if 2 * estimate_size_bytes(source_df) >= estimate_size_bytes(txn[FACTS]):
        return _validate_and_write(txn, facts_df)
    with save(facts_df.select(*_MATCHED_COLUMNS)) as matched:
        return _validate_and_write(txn, matched.read_by(with_small_splits(txn.spark)))


def _validate_and_write(txn: Transaction, facts_df: DataFrame) -> LoadCounts:
    violations = {rule: expr(predicate) for rule, predicate in _VIOLATIONS.items()}
    with build_deletion_vectors(
        facts_df, new=isnull(FILE), updated=isnotnull(FILE), **violations
    ) as deletions:
        metrics = deletions.measures
        if errors := [
            f"{metrics[rule]} rows with {rule}" for rule in _VIOLATIONS if metrics[rule]
        ]:
            raise ConstraintViolationError(f"The load holds {', '.join(errors)}")
        counts = LoadCounts(metrics["new"], metrics["updated"])
        if counts.total:
            is_bulk = counts.total > settings.bulk_rows(txn.spark)
            rewrite_files(
                txn,
                FACTS,
                deletions,
                facts_df[TABLE_SCHEMAS[FACTS].names],
                FACT_LAYOUT,
                is_bulk,
            )
    return counts
