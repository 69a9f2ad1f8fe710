"""Detect lookup names that are likely spelling variants of a more common name and would split its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    substring,
    when,
)

from blotter.functions.aggregates import max_by_weight
from blotter.operators.cleaning import deduplicate_and_clean
from blotter.operators.skew import join_summary
from blotter.operators.star import to_stored_schema
from blotter.plans.clean import read_latest_download
from blotter.schemas import LOOKUPS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

# Minimum name length for single-letter deletions; in shorter names a deletion yields a different word.
MIN_LETTERS = 5

# Minimum frequency of the canonical spelling relative to a variant. Similar names of similar frequency are both valid.
MIN_FREQUENCY_RATIO = 5


def lookup_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in the latest download that are likely misspellings of a far more common name in the same lookup.

    A load would permanently add each as a separate lookup row. Two names match if they are equal after
    ignoring case, whitespace and punctuation and deleting at most one letter from each.
    """
    records_df = to_stored_schema(
        deduplicate_and_clean(read_latest_download(open_tables(spark, data_dir)))
    )
    combinations_df = records_df.groupBy(
        *(col(lookup.name).alias(lookup.table) for lookup in LOOKUPS)
    ).count()
    grouped_names = combinations_df.unpivot("count", None, "lookup", "name").groupBy(
        "lookup", "name"
    )
    return likely_misspellings(
        save(grouped_names.agg(F.sum("count").alias("records"))).rows
    )


def likely_misspellings(names_df: DataFrame) -> DataFrame:
    """For each ``name`` in a ``lookup``, return the fuzzy match with the most ``records``, if it has far more.

    Blocking avoids pairwise comparison. A name's blocking keys are its normalised form and each single-letter
    deletion of it, and the name is joined to the most frequent name in each of those blocks.
    """
    normalised, position = col("form"), col("at")
    can_delete = (length(normalised) >= MIN_LETTERS) & substring(
        normalised, position, 1
    ).rlike(r"\p{L}")
    blocking_key = when(
        can_delete, overlay(normalised, lit(""), position, 1)
    ).otherwise(normalised)
    blocks_df = (
        names_df.withColumn("form", regexp_replace(lower("name"), r"[^\p{L}\p{N}]", ""))
        .filter("form <> ''")
        .withColumn("at", explode(sequence(lit(1), length(normalised) + 1)))
        .select(*names_df.columns, md5(blocking_key).alias("file"))
    )
    top_names_df = blocks_df.groupBy("lookup", "file").agg(
        max_by_weight(col("name"), col("records")).alias("usual_name"),
        F.max("records").alias("usual_records"),
    )
    return (
        join_summary(blocks_df, top_names_df, ["lookup", "file"], "name")
        .filter(col("usual_records") >= MIN_FREQUENCY_RATIO * col("records"))
        .groupBy(*names_df.columns)
        .agg(
            max_by_weight(col("usual_name"), col("usual_records")).alias("usual_name"),
            F.max("usual_records").alias("usual_records"),
        )
    )
