"""Schema drift handling: carry fields added by the publisher from the download to the CSV checkpoint."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_keys,
)

from blotter.frames import create_literal_df, union_all
from blotter.functions.json_arrays import WHOLE, object_members
from blotter.operators.cleaning import with_arrival_order
from blotter.plans.clean import FeedRejectedError, checkpoint_format, clean_feed
from blotter.plans.download import download_snapshots, read_snapshots
from blotter.schemas import CLEANED_RECORD, FEED_FIELDS, KEY, NUMBER, TEXT, struct_of
from blotter.session import derive_session
from blotter.sources.exports import CSV, Export
from blotter.sources.scratch import create_session_folder
from blotter.sources.store import open_tables

_EXTRA_VALUE_SCHEMA = struct_of(pull_id=NUMBER, uniqueid=TEXT, field=TEXT, value=TEXT)


def checkpoint_with_extras(
    responses_df: DataFrame, work_dir: str
) -> dict[int, list[str]]:
    """Snapshot full JSON objects, checkpoint each accepted pull and return the extra field names by pull id.

    Under ``work_dir``, snapshots are written to ``raw`` and a CSV to ``cleaned/<pull>``. The CSV has the nineteen
    cleaned columns followed by one per extra field found in the retained records. Extra values are not cleaned.
    """
    # Enable case sensitivity so that an added ``Precinct`` does not collide with ``precinct``.
    spark = derive_session(
        responses_df.sparkSession, {"spark.sql.caseSensitive": "true"}
    )
    extra_fields = {}
    pulls = download_snapshots(responses_df, f"{work_dir}/raw", whole_objects=True)
    for pull_id in (pull.pull_id for pull in pulls if not pull.error):
        snapshot_df = read_snapshots(
            spark, f"{work_dir}/raw", pull_id, whole_objects=True
        )
        raw_df = with_arrival_order(snapshot_df, "source_id", "record_pos")
        folder = f"{work_dir}/cleaned/{pull_id}"
        with suppress(FeedRejectedError), clean_feed(raw_df, folder) as cleaned:
            records_df = cleaned.rows.withColumn("extras", _extract_extra_fields())
            names = sorted(
                name
                for (name,) in records_df.select(explode(map_keys("extras")))
                .distinct()
                .collect()
            )
            wide_df = records_df.select(
                *CLEANED_RECORD.names, *(col("extras")[name] for name in names)
            )
            Export(spark, folder, checkpoint_format(cleaned.rows)).write(
                wide_df.toDF(*CLEANED_RECORD.names, *names)
            )
            extra_fields[pull_id] = names
    return extra_fields


def keep_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra field values read back from each pull's checkpoint; a record with none gets one null row."""
    work_dir = create_session_folder(spark, "drift")
    extra_fields = checkpoint_with_extras(
        open_tables(spark, data_dir)["feed_pages"], work_dir
    )
    extra_dfs = (
        _read_extras(spark, work_dir, pull_id, names)
        for pull_id, names in extra_fields.items()
    )
    return union_all([create_literal_df(spark, [], _EXTRA_VALUE_SCHEMA), *extra_dfs])


def _extract_extra_fields() -> Column:
    return map_filter(
        object_members(col(WHOLE)),
        lambda key, _: ~key.isin(*FEED_FIELDS, *CLEANED_RECORD.names),
    )


def _read_extras(
    spark: SparkSession, work_dir: str, pull_id: int, names: list[str]
) -> DataFrame:
    aliases = [f"extra_{index}" for index in range(len(names))]
    schema = struct_of(**dict.fromkeys([*CLEANED_RECORD.names, *aliases], TEXT))
    pairs = (
        column for name, alias in zip(names, aliases) for column in (lit(name), alias)
    )
    non_empty = map_filter(
        create_map(*pairs).cast("map<string, string>"), lambda _, value: value != ""
    )
    return (
        Export(spark, f"{work_dir}/cleaned/{pull_id}", CSV)
        .read(schema)
        .select(
            lit(pull_id).cast("long").alias("pull_id"),
            coalesce(KEY, lit("")).alias(KEY),
            explode_outer(non_empty).alias("field", "value"),
        )
    )
