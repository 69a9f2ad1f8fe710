"""Convert between stored star schema records (lookup ids) and denormalised records (lookup names)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.frames import broadcast_if_small
from blotter.functions.force import UNCLASSIFIED_LEVEL
from blotter.schemas import (
    ENTITY_IDS,
    FACTS,
    LOOKUPS,
    MISSING,
    PRECINCTS,
    STAR_VIEW,
    TYPES,
    Lookup,
)
from blotter.sources.store import Tables

_OPTIONAL_LOOKUPS = [lookup for lookup in LOOKUPS if lookup != TYPES]
_STORED_NAMES = {
    "incident_type_raw": TYPES.name,
    **{lookup.field: lookup.name for lookup in _OPTIONAL_LOOKUPS},
}


def to_stored_schema(cleaned_df: DataFrame) -> DataFrame:
    """Rename columns to match the star schema and fill its non-nullable columns with defaults."""
    defaults = {
        **dict.fromkeys(("type_name", *ENTITY_IDS), MISSING),
        "force_level": UNCLASSIFIED_LEVEL,
    }
    return cleaned_df.withColumnsRenamed(_STORED_NAMES).fillna(defaults)


def with_lookup_ids(records: DataFrame, tables: Tables) -> DataFrame:
    """Join the five lookups by name to add their ids; a null name yields a null id."""
    for lookup in LOOKUPS:
        lookup_df = broadcast_if_small(tables[lookup.table]).drop(*lookup.attributes)
        records = records.join(lookup_df, lookup.name, "left")
    return records


def with_lookup_names(
    facts: DataFrame, tables: Tables, *lookups: Lookup, how: str = "left"
) -> DataFrame:
    """Join the given lookups by id to add their columns; a null or orphaned id yields a null name."""
    for lookup in lookups:
        facts = facts.join(broadcast_if_small(tables[lookup.table]), lookup.id, how)
    return facts


def star_view(tables: Tables, *lookups: Lookup) -> DataFrame:
    """Return the facts with a known type, joined to the type lookup and the given lookups.

    Pass only the lookups you need, because Spark does not eliminate unused left joins.
    """
    return with_lookup_names(
        with_lookup_names(tables[FACTS], tables, TYPES, how="inner"), tables, *lookups
    )


def full_view(tables: Tables) -> DataFrame:
    """Return the star view with all sixteen columns."""
    return star_view(tables, *_OPTIONAL_LOOKUPS).select(*STAR_VIEW.names)


def records_with_precinct(tables: Tables) -> DataFrame:
    """Return the facts with a known precinct, including the precinct name, regardless of type."""
    return with_lookup_names(tables[FACTS], tables, PRECINCTS, how="inner")
