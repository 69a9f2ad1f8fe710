"""Approximate aggregates from fixed-size sketches: one scan, and no shuffle that grows with the data.

Each scan task builds a partial sketch. These are merged in two stages so that no single task merges them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from blotter.functions.aggregates import total
from blotter.functions.dates import epoch_second
from blotter.functions.records import known
from blotter.operators.star import records_with_precinct
from blotter.schemas import ENTITY_IDS, FACTS, KEY
from blotter.sources.store import open_tables, publish_table

# HyperLogLog sketches of 2^n buckets. Their standard errors are about 0.8% and 0.2%.
CELL_SKETCH_BITS = 14
KEY_SKETCH_BITS = 18

LAG_PERCENTILES = (50, 90, 95, 99)

# KLL sketch size, giving a rank error of about 0.06%.
LAG_SKETCH_SIZE = 5000

# Minimum share of rows for a value to be reported. The sketch error is at most 3.5 / 16,384 of the rows, or 0.02%.
FREQUENT_SHARE = 0.0045
TRACKED_VALUES = 10_000

# Maximum number of sketches of each kind in the final merge, regardless of the number of scan tasks.
MERGE_GROUPS = 512

_SKETCHED_IDS = {
    "incidents": "incident_num",
    "officers": "officer_id",
    "subjects": "subject_id",
}

# Indexed by the grouping id of a cube over year and precinct.
_SCOPES = ["cell", "year", "precinct", "all"]


def cell_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and mergeable incident, officer and subject sketches per year and precinct."""
    sketches = [
        _sketch(column, known(column), CELL_SKETCH_BITS).alias(name)
        for name, column in _SKETCHED_IDS.items()
    ]
    dated_df = records.filter(isnotnull("incident_year"))
    return dated_df.groupBy("incident_year", "precinct_name").agg(
        count("*").alias("records"), *sketches
    )


def merge_sketches(cells_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per cell, year, precinct and overall, using only the output of ``cell_sketches``."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _SKETCHED_IDS
    ]
    scope = get(lit(_SCOPES), grouping_id().cast("int")).alias("scope")
    cube_df = cells_df.cube("incident_year", "precinct_name").agg(
        F.sum("records").alias("records"), *estimates, scope
    )
    return cube_df.select("scope", *cube_df.columns[:-1])


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per year and precinct, then estimate distinct ids at every scope from the stored sketches."""
    cells_df = cell_sketches(records_with_precinct(open_tables(spark, data_dir)))
    return merge_sketches(publish_table(cells_df, "cell_sketches", output_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-precinct percentiles of the minutes from the start of a record's incident date to its first load."""
    records_df = records_with_precinct(open_tables(spark, data_dir))
    midnight = unix_date("incident_date").cast("long") * 24 * 60
    lag = floor(epoch_second(col("created_at")) / 60) - midnight
    ranks = lit([percent / 100 for percent in LAG_PERCENTILES])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", LAG_SKETCH_SIZE), ranks
    )
    percentile = get(lit(list(LAG_PERCENTILES)), "place").cast("long")
    return (
        _group_for_partial_aggregation(
            records_df.filter(isnotnull("incident_date") & isnotnull("created_at")),
            "precinct_name",
        )
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint(lag, LAG_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("precinct_name")
        .agg(F.sum("records").alias("records"), quantiles.alias("lags"))
        .select("*", posexplode("lags").alias("place", "lag_minutes"))
        .select(
            "precinct_name", percentile.alias("percentile"), "records", "lag_minutes"
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids and beats (heavy hitters) in the latest download, such as catch-all ids."""
    # The maximum number of values that can reach FREQUENT_SHARE, plus one for null.
    top_k = int(1 / FREQUENT_SHARE) + 2
    sketches = [
        struct(
            lit(field).alias("field"),
            count(field).alias("field_records"),
            expr(f"approx_top_k_accumulate({field}, {TRACKED_VALUES})").alias("sketch"),
        )
        for field in (*ENTITY_IDS, "beat")
    ]
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), {top_k})"
    )
    return (
        _group_for_partial_aggregation(open_tables(spark, data_dir)["feed_records"])
        .agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .groupBy("field")
        .agg(F.sum("field_records").alias("field_records"), top_values.alias("leaders"))
        .select(
            "field",
            inline("leaders").alias("value", "records_estimate"),
            "field_records",
        )
        .filter(
            isnotnull("value")
            & (col("records_estimate") >= FREQUENT_SHARE * col("field_records"))
        )
    )


def approx_refresh_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many records a refresh would insert and update, without joining the feed to the store.

    The number of new keys is the distinct key count of their union minus the stored key count.
    """
    tables = open_tables(spark, data_dir)
    feed_keys_df = (
        tables["feed_records"]
        .selectExpr(KEY, "true AS is_fetched")
        .filter(isnotnull(KEY))
    )
    is_fetched = col("is_fetched")
    sketches_df = _group_for_partial_aggregation(
        feed_keys_df.union(tables[FACTS].selectExpr(KEY, "false"))
    ).agg(
        count_if(~is_fetched).alias("stored_keys"),
        _sketch(KEY, is_fetched, KEY_SKETCH_BITS).alias("feed_keys_estimate"),
        _sketch(KEY, lit(True), KEY_SKETCH_BITS).alias("either"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("feed_keys_estimate", "either")
    ]
    counts_df = sketches_df.agg(total("stored_keys").alias("stored_keys"), *estimates)
    new_count = expr("greatest(0, least(either - stored_keys, feed_keys_estimate))")
    updated_count = col("feed_keys_estimate") - new_count
    return counts_df.withColumns(
        {"new_estimate": new_count, "updated_estimate": updated_count}
    ).drop("either")


def _group_for_partial_aggregation(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows by ``keys`` and by partition id modulo ``MERGE_GROUPS``."""
    return rows.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "merge_group"
    )


def _sketch(column: str, counts: Column, bits: int) -> Column:
    """Build an HLL sketch of ``column`` where ``counts`` is true, hashing first because Spark skips empty strings."""
    return hll_sketch_agg(when(counts, xxhash64(column)), bits)
