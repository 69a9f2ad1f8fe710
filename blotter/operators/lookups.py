"""Incrementally update the five lookup tables. Ids are stable, and new names get ids in order of first arrival.

``sightings`` holds the first occurrence of each name as ``kind`` (the lookup's name column), ``name`` and ``arrival``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from blotter.concurrency import run_concurrently
from blotter.frames import is_broadcastable, union_all
from blotter.functions.force import UNCLASSIFIED_LEVEL, stated_level
from blotter.operators.skew import OrderedGroups
from blotter.schemas import ARRIVAL, FACTS, LOOKUPS, Lookup
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import Transaction, Tables

_HIGHEST_IDS = "highest_ids"


def save_first_occurrences(records: DataFrame) -> MaterializedFrame:
    """Materialize each name's first occurrence in stored-schema records. The result is independent of the store."""
    return save(_get_first_occurrences(records))


def grow_lookups(
    draft: Transaction, records: DataFrame, sightings: MaterializedFrame | None = None
) -> None:
    """Insert new names from stored-schema records, with ids above any previously used in the lookup or fact table.

    If ``sightings`` from ``save_first_occurrences`` is provided, ``records`` is not read.
    """
    combined_names = _combine_lookup_names(
        sightings.rows if sightings else _get_first_occurrences(records), draft
    )
    with save(
        combined_names,
        **{lookup.id: _lookup_growth_stats(lookup) for lookup in LOOKUPS},
    ) as names:
        stats = names.measures
        max_used_ids = _highest_used_ids(draft)
        changed_lookups = [lookup for lookup in LOOKUPS if stats[lookup.id].new_names]
        max_ids = {
            column: max(max_used_ids[column], stats[column].highest_id)
            for column in stats
        }
        draft.state[_HIGHEST_IDS] = {
            column: max_ids[column] + stats[column].new_names for column in stats
        }

        # Lookups are usually small enough to assign ids and write in a single stage, one file each.
        names_df = (
            names.rows.coalesce(1) if is_broadcastable(names.rows) else names.rows
        ).dropna(subset="name")
        groups = OrderedGroups(names_df, ["kind"], [ARRIVAL, "name"], names.count)
        level = coalesce(
            "force_level", stated_level(col("name")), lit(UNCLASSIFIED_LEVEL)
        )
        numbered = groups.scan(names_df, sums={"new_names": isnull("id")}).withColumn(
            "force_level", level
        )
        writes = [
            partial(_write, draft, lookup, numbered, max_ids[lookup.id])
            for lookup in changed_lookups
        ]
        run_concurrently(draft.spark, writes)


def lookup_rows(tables: Tables) -> DataFrame:
    """Union the ``id``, ``name`` and ``force_level`` of all five lookups, tagged with ``lookup`` and ``kind``."""
    return union_all(
        tables[lookup.table]
        .toDF("id", "name", *lookup.attributes)
        .withColumns({"lookup": lit(lookup.table), "kind": lit(lookup.name)})
        for lookup in LOOKUPS
    )


def _highest_used_ids(tables: Tables) -> dict[str, int]:
    """Return id high-water marks. The first load scans the facts, which may reference manually deleted lookup rows."""
    if _HIGHEST_IDS in tables.state:
        return tables.state[_HIGHEST_IDS]
    max_id_exprs = [
        f"coalesce(max({lookup.id}), 0) AS {lookup.id}" for lookup in LOOKUPS
    ]
    return tables[FACTS].selectExpr(*max_id_exprs).first().asDict()


def _get_first_occurrences(records: DataFrame) -> DataFrame:
    """Return each name's earliest arrival. Pre-aggregating by name combination leaves far fewer rows to unpivot."""
    first_arrival = expr(f"min({ARRIVAL}) AS {ARRIVAL}")
    combinations = records.groupBy(*(lookup.name for lookup in LOOKUPS)).agg(
        first_arrival
    )
    return (
        combinations.unpivot(ARRIVAL, None, "kind", "name")
        .groupBy("kind", "name")
        .agg(first_arrival)
    )


def _combine_lookup_names(sightings: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per stored or incoming name; ``id`` and ``force_level`` are null for new names."""
    agg_exprs = [
        F.min(column).alias(column) for column in ("id", "force_level", ARRIVAL)
    ]
    return (
        union_all([sightings, lookup_rows(tables).drop("lookup")])
        .groupBy("kind", "name")
        .agg(*agg_exprs)
    )


def _lookup_growth_stats(lookup: Lookup) -> Column:
    in_lookup = f"kind = '{lookup.name}' AND name IS NOT NULL"
    new_name_count = f"count_if({in_lookup} AND id IS NULL)"
    highest_id = f"coalesce(max(if({in_lookup}, id, NULL)), 0)"
    return expr(f"struct({new_name_count} AS new_names, {highest_id} AS highest_id)")


def _write(
    draft: Transaction, lookup: Lookup, numbered: DataFrame, highest_id: int
) -> None:
    columns = [
        f"coalesce(id, {highest_id} + new_names) AS {lookup.id}",
        f"name AS {lookup.name}",
        *lookup.attributes,
    ]
    draft.replace(
        lookup.table, numbered.filter(f"kind = '{lookup.name}'").selectExpr(*columns)
    )
