"""Clean raw feed records. Columns other than the feed fields pass through every step."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from blotter.functions.categories import CATEGORY_RULES
from blotter.functions.dates import calendar_columns, occurrence_date
from blotter.functions.force import level_label, stated_level
from blotter.functions.text import strip
from blotter.operators.keys import keep_first, keep_first_in_buckets
from blotter.schemas import ARRIVAL, ENTITY_IDS, FEED_FIELDS, KEY, TEXT


def require_feed_fields(df: DataFrame) -> DataFrame:
    """Validate that all eleven feed fields are string columns. Return ``df``, or raise listing the invalid fields."""
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    invalid_fields = [name for name in FEED_FIELDS if name not in string_columns]
    if invalid_fields:
        raise ValueError(
            f"Feed fields are missing or not text: {', '.join(invalid_fields)}"
        )
    return df


def with_arrival_order(df: DataFrame, *columns: str) -> DataFrame:
    """Add the arrival order column, which determines which duplicate is kept and how new lookup ids are assigned."""
    return df.withColumn(
        ARRIVAL, struct(*columns) if len(columns) > 1 else col(columns[0])
    )


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast any id columns present to string. Values are not trimmed because padding is part of an id."""
    non_string_ids = [
        field.name
        for field in df.schema
        if field.name in (KEY, *ENTITY_IDS) and field.dataType != TEXT
    ]
    return df.withColumns({name: col(name).cast("string") for name in non_string_ids})


def with_calendar(df: DataFrame) -> DataFrame:
    """Replace the occurrence timestamp with six calendar columns, which are null if the timestamp is invalid."""
    date, date_parts = _calendar_columns()
    return (
        df.withColumn("incident_date", date)
        .withColumns(date_parts)
        .drop("occured_date_time")
    )


def with_clean_categories(df: DataFrame) -> DataFrame:
    """Normalise precinct, sector, beat, race and gender. Stripping is a separate step so it is evaluated only once."""
    stripped, normalised = _category_columns()
    return df.withColumns(stripped).withColumns(normalised)


def with_force_level(df: DataFrame) -> DataFrame:
    """Add the stripped incident type, the force level parsed from it and that level's label."""
    incident_type = col("incident_type")
    parsed_columns = {
        "incident_type_raw": strip(incident_type),
        "force_level": stated_level(incident_type),
    }
    return df.withColumns(parsed_columns).withColumn(
        "force_level_label", level_label(col("force_level"))
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply all row-level cleaning rules. No rows are added or removed."""
    return with_force_level(
        with_clean_categories(with_calendar(cast_ids_to_string(df)))
    )


def deduplicate_by_arrival(df: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Keep the first record to arrive for each key and drop null keys, optionally bucketing the result by key."""
    keyed_df = df.filter(isnotnull(KEY))
    return (
        keep_first_in_buckets(keyed_df, num_buckets, [KEY], ARRIVAL)
        if num_buckets
        else keep_first(keyed_df, [KEY], ARRIVAL)
    )


def deduplicate_and_clean(df: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Return the first record for each key, cleaned. Deduplication runs first to avoid cleaning discarded rows."""
    return clean_values(deduplicate_by_arrival(df, num_buckets))


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _calendar_columns() -> tuple[Column, dict[str, Column]]:
    raw_timestamp = col("occured_date_time")
    return occurrence_date(raw_timestamp), calendar_columns(
        raw_timestamp, col("incident_date")
    )


@cache
def _category_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    stripped = {name: strip(col(name)) for name in CATEGORY_RULES}
    return stripped, {name: rule(col(name)) for name, rule in CATEGORY_RULES.items()}
