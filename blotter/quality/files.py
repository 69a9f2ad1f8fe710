"""Data quality checks for raw JSON input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    element_at,
    explode,
    map_keys,
    map_values,
    reverse,
    when,
)

from blotter.frames import repartition_small_scan
from blotter.functions.json_arrays import (
    json_kind,
    parse_records,
    tagged_objects,
    untag,
)
from blotter.schemas import FEED_FIELDS, KEY
from blotter.sources.json_files import judge_files
from blotter.sources.store import open_tables


def raw_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result, including any rejection reason, and its null and duplicate key counts."""
    record_count = array_size("records").cast("long")
    keys = array_compact(col("records")[KEY])
    return judge_files(open_tables(spark, data_dir)["raw_files"]).select(
        "file_id",
        "file_name",
        "verdict",
        record_count.alias("records"),
        (record_count - array_size(keys)).alias("null_keys"),
        (array_size(keys) - array_size(array_distinct(keys)))
        .cast("long")
        .alias("repeated_keys"),
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level fields and JSON types found in the parseable files, to detect schema drift."""
    files_df = repartition_small_scan(
        open_tables(spark, data_dir)["raw_files"], "file_id"
    )
    text = col("file_text")
    objects = when(parse_records(text).isNotNull(), tagged_objects(text))

    # Reverse the entries: the last value of a duplicate JSON key applies, but a map lookup returns the first.
    keys = reverse(map_keys("object"))
    values = reverse(map_values("object"))
    last_value = element_at("values", array_position("keys", col("key")).cast("int"))
    return (
        files_df.select("file_id", explode(objects).alias("object"))
        .select("file_id", keys.alias("keys"), values.alias("values"))
        .withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            untag(col("key")).alias("field"),
            json_kind(last_value).alias("json_type"),
            "file_id",
        )
        .count()
        .groupBy("field", "json_type")
        .agg(F.sum("count").alias("records"), count("*").alias("files"))
        .withColumn("expected", col("field").isin(*FEED_FIELDS))
    )
