"""Tests that bulk loads produce the same star schema tables as small loads, with minimal data movement."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import desc, lit

from blotter import settings
from blotter.catalog import get_queries
from blotter.operators.merge import upsert
from blotter.plans.clean import clean_feed
from blotter.session import derive_session
from blotter.sources.scratch import save
from blotter.sources.store import Store
from blotter.specifications import load_specifications
from tests.helpers import (
    LOOKUP_ROWS,
    assert_same_table,
    make_fact_rows,
    get_physical_plan,
    make_raw_feed,
    record,
    row_counts,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

RECORDS, TEXT_LENGTH = 1000, 2000
FEED_BYTES = RECORDS * TEXT_LENGTH


@pytest.fixture(scope="module")
def bulk_spark(spark):
    return derive_session(
        spark, {settings.BULK_ROWS: "200", settings.BROADCAST_BYTES: "200000"}
    )


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    """Write a feed that updates most stored records. Synthetic random subject IDs dominate the row size."""
    rng = Random(0)
    subject_ids = [rng.randbytes(TEXT_LENGTH // 2).hex() for _ in range(RECORDS)]
    existing_rows = make_fact_rows(
        {"subject_id": subject_id, "created_at": datetime(2024, 1, 1)}
        for subject_id in subject_ids
    )
    feed = [
        {"feed_seq": n, **record(f"k{n + 20:06d}", subject_id=subject_id)}
        for n, subject_id in enumerate(subject_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        incidents=existing_rows,
        feed_records=feed,
        **LOOKUP_ROWS,
    )


def run_and_verify_query(spark, data_dir, name):
    """Assert that a query matches its SQL specification and return its data movement metrics."""
    with row_counts(spark) as counts:
        result = get_queries()[name](spark, data_dir).toArrow()
    assert_same_table(result, run_sql(data_dir, load_specifications()[name]))
    return counts


def test_bulk_deduplication_keeps_first_records_and_leaves_no_catalog_entry(
    strained_spark,
):
    spark = derive_session(strained_spark, {settings.BULK_ROWS: "20"})
    records = [
        record("hot" if n % 2 else str(n % 20), subject_id=str(n)) for n in range(60)
    ]
    with clean_feed(make_raw_feed(spark, records).orderBy(desc("feed_seq"))) as cleaned:
        expected = sorted([("hot", "1"), *((str(n), str(n)) for n in range(0, 20, 2))])
        assert (
            cleaned.count,
            collect_sorted_rows(cleaned.rows, "uniqueid", "subject_id"),
        ) == (11, expected)
        assert "Exchange" not in get_physical_plan(
            cleaned.rows.groupBy("uniqueid").count()
        )
        assert spark.sql("SHOW TABLES LIKE 'blotter_*'").isEmpty()


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_upsert_replaces_only_matched_rows_in_large_file(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    spark = derive_session(
        spark,
        {"parquet.block.size": "65536", "spark.sql.files.maxPartitionBytes": "20000"},
    )
    store = Store(spark, str(tmp_path))
    numbers_df = spark.range(70_000, numPartitions=1)
    update_predicate = "hash(id) % 3 = 0"
    with store.update() as transaction, save(
        numbers_df.filter(update_predicate).withColumn("is_new", lit(True))
    ) as batch:
        transaction.replace("numbers", numbers_df.withColumn("is_new", lit(False)))
        upsert(transaction, "numbers", batch.rows, ["id"], batch.rows)
    assert collect_sorted_rows(store.tables()["numbers"]) == collect_sorted_rows(
        numbers_df.selectExpr("id", update_predicate)
    )
