"""Tests that loads minimize scans of the batch and fact table, and handle edge cases the same on every code path."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from blotter import settings
from blotter.operators.cleaning import clean_values
from blotter.operators.merge import build_pushdown_filter
from blotter.operators.upsert import LoadCounts, ConstraintViolationError
from blotter.plans.clean import clean_feed
from blotter.plans.load import compact, load_cleaned, load_feed
from blotter.plans.refresh import refresh_from
from blotter.schemas import FACTS, KEY, STAR_TABLES
from blotter.session import derive_session
from blotter.sources.filesystem import Folder
from blotter.sources.store import open_tables, create_temp_store
from tests.helpers import (
    LOOKUP_ROWS,
    make_fact_rows,
    make_raw_feed,
    record,
    row_counts,
    collect_sorted_rows,
    write_tables,
)

NUM_STORED_ROWS = 6000
LONG_AGO = datetime(2024, 1, 1)
TODAY = datetime(2025, 1, 13)


def make_stored_facts():
    dates = (date(2020 + n % 3, 1 + n % 11, 1 + n % 28) for n in range(NUM_STORED_ROWS))
    return make_fact_rows(
        {"incident_date": day, "incident_year": day.year, "created_at": LONG_AGO}
        for day in dates
    )


def ballast():
    """Build a padding row whose long random subject ID makes the table larger than any batch in these tests."""
    return make_fact_rows(
        [{KEY: "ballast", "subject_id": Random(0).randbytes(400_000).hex()}]
    )


def make_store(spark, folder, fact_rows):
    return create_temp_store(
        spark,
        open_tables(spark, write_tables(folder, incidents=fact_rows, **LOOKUP_ROWS)),
        STAR_TABLES,
    )


@pytest.mark.parametrize("bulk_rows", ["50", "1000"])
def test_key_bounds_of_cleaned_batch_require_no_extra_scan(spark, bulk_rows):
    spark = derive_session(spark, {settings.BULK_ROWS: bulk_rows})
    keys = ["", "é", "é", *map(str, range(150))]
    with clean_feed(make_raw_feed(spark, map(record, keys))) as cleaned:
        assert (cleaned.count, cleaned.measures["bounds"]) == (152, [["", "é"]])
        with row_counts(spark) as metrics:
            pushdown_filter = build_pushdown_filter(
                cleaned.rows, [KEY], cleaned.measures["bounds"]
            )
        assert (metrics["read"], cleaned.rows.filter(pushdown_filter).count()) == (
            0,
            152,
        )


def test_compacted_files_are_rewritten_without_shuffle_and_stay_sorted(spark, tmp_path):
    store = make_store(spark, tmp_path, make_stored_facts())
    compact(store)
    with row_counts(spark) as metrics:
        load_feed(
            store,
            make_raw_feed(
                spark, [record(f"k{n:06d}") for n in range(0, NUM_STORED_ROWS, 50)]
            ),
        )
    assert metrics["shuffled"] < NUM_STORED_ROWS / 2
    assert store.tables()[FACTS].count() == NUM_STORED_ROWS
    for file in store.tables()[FACTS].inputFiles():
        dates = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["incident_date"]
            .to_pylist()
        )
        assert dates == sorted(dates)


@pytest.mark.parametrize("laid_out", [False, True])
@pytest.mark.parametrize("bulk_rows", ["2", "1000"])
@pytest.mark.parametrize("others", [list, ballast])
def test_load_keeps_stored_rows_with_null_keys_null_dates_or_duplicates(
    spark, tmp_path, others, bulk_rows, laid_out
):
    spark = derive_session(spark, {settings.BULK_ROWS: bulk_rows})
    null_dates = {"incident_date": None, "incident_year": None}
    edge_cases = [
        {KEY: key, "created_at": LONG_AGO}
        for key in (None, "hit", "hit", "missed", "missed")
    ]
    store = make_store(
        spark,
        tmp_path,
        make_fact_rows(
            [*edge_cases, {KEY: "", **null_dates}, {KEY: "undated", **null_dates}]
        )
        + others(),
    )
    if laid_out:
        compact(store)
    feed_df = make_raw_feed(
        spark, [record(key, beat=None) for key in ("hit", "", "new", "new")]
    )
    assert load_feed(store, feed_df, TODAY) == LoadCounts(new=1, updated=3)
    assert load_feed(store, make_raw_feed(spark, []), TODAY) == LoadCounts()
    assert collect_sorted_rows(
        store.tables()[FACTS], KEY, "incident_year", "beat", "created_at"
    ) == [
        ("", 2021, None, None),
        *[(row[KEY], 2021, "A11", None) for row in others()],
        *[("hit", 2021, None, LONG_AGO)] * 2,
        *[("missed", 2021, "A11", LONG_AGO)] * 2,
        ("new", 2021, None, TODAY),
        ("undated", None, "A11", None),
        (None, 2021, "A11", LONG_AGO),
    ]


def test_small_refresh_scans_facts_once_to_match_and_once_to_rewrite(spark, tmp_path):
    store = make_store(spark, tmp_path, make_stored_facts() + ballast())
    feed_df = make_raw_feed(
        spark, [record(f"k{n:06d}") for n in range(0, NUM_STORED_ROWS, 50)]
    )
    load_feed(store, feed_df, LONG_AGO)
    with row_counts(spark) as metrics:
        run = refresh_from(store, feed_df, str(tmp_path / "cleaned"), TODAY)
    assert (run.errors, run.records_new, run.records_updated) == (
        None,
        0,
        NUM_STORED_ROWS / 50,
    )
    assert metrics["read"] < 2.5 * NUM_STORED_ROWS
    updated_df = store.tables()[FACTS].filter("updated_at > created_at")
    assert (
        collect_sorted_rows(updated_df, "created_at", "updated_at")
        == [(LONG_AGO, TODAY)] * run.records_updated
    )


def test_small_load_writes_no_facts_on_constraint_violation(spark, tmp_path):
    store = make_store(spark, tmp_path, ballast())
    invalid_df = clean_values(
        make_raw_feed(spark, [record("a"), record("a"), record(None)])
    )
    with pytest.raises(
        ConstraintViolationError,
        match="2 rows with a repeated key, 1 rows with a null uniqueid",
    ):
        load_cleaned(store, invalid_df)
    assert not [
        name for name in Folder(spark, store.location).names("data") if FACTS in name
    ]
