"""Tests that skew-handling operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lit, spark_partition_id

from blotter.operators.keys import keep_first
from blotter.operators.pairs import pairs_within_groups
from blotter.operators.skew import SkewedGroups, OrderedGroups, join_summary
from tests.helpers import get_physical_plan, collect_sorted_rows

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def session(strained_spark):
    """Session with AQE partition coalescing disabled, so that rows per partition can be counted."""
    session = strained_spark.newSession()
    for key, value in strained_spark.conf.getAll.items():
        if "blotter" in key or "Broadcast" in key:
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def lopsided(session):
    """Skewed DataFrame in which two thirds of the rows share one key."""
    return session.range(NUM_ROWS).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 600)) AS key",
        "date_add(DATE '1582-10-01', int(id % 7)) AS day",
        "concat('\"é', id) AS tag",
        "nullif(id % 5, 0) AS value",
    )


def max_partition_rows(df):
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_and_distributes_hot_key(lopsided, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("day", "tag")
    actual_df = OrderedGroups(lopsided, keys, ["day", "tag"]).scan(
        lopsided,
        sums={"total": value},
        previous={"before": value},
        first={"start": value},
    )
    expected_df = lopsided.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        lag(value).over(window),
        first(value).over(window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert max_partition_rows(actual_df) < NUM_ROWS / 3


def test_salted_join_matches_regular_join_and_distributes_hot_key(lopsided):
    sizes_df = lopsided.groupBy("key").count().where("key <> '3'")
    joined_df = join_summary(lopsided, sizes_df, ["key"], "tag", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(sizes_df, "key", "left")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_rows(joined_df) < NUM_ROWS / 3


def test_skew_is_detected_only_with_hot_keys(spark):
    assert not SkewedGroups(spark.range(200_000), ["id"])
    assert SkewedGroups(
        spark.range(200_000).selectExpr("greatest(id, 100000) AS id"), ["id"]
    )


def test_large_group_pairs_are_complete_and_distributed(session):
    members_df = session.range(60).selectExpr("'crowd' AS crew", "id", "60 AS size")
    pairs_df = pairs_within_groups(members_df, ["crew"], "id", "size")
    assert collect_sorted_rows(pairs_df, "a", "b") == list(combinations(range(60), 2))
    assert max_partition_rows(pairs_df) < pairs_df.count() / 4


def test_keep_first_drops_duplicates_before_shuffle(lopsided):
    assert "row_number(), 1, Partial" in get_physical_plan(
        keep_first(lopsided, ["key"], "tag")
    )
