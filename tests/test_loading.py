"""Tests for sequences of loads and refreshes into a single store."""

from __future__ import annotations

from datetime import datetime

import pytest

from blotter.catalog import get_queries
from blotter.dashboard.explorer import filter_year_range
from blotter.dashboard.sql_console import adhoc_sql_result
from blotter.dashboard.widgets import count_by_year
from blotter.operators.cleaning import clean_values, with_arrival_order
from blotter.operators.upsert import LoadCounts, ConstraintViolationError
from blotter.plans import backlog, load
from blotter.plans.backlog import load_since_watermark, replay
from blotter.plans.load import compact, create_star_tables, load_cleaned, load_feed
from blotter.plans.refresh import refresh, refresh_from
from blotter.plans.repair import restore_lookups
from blotter.schemas import FACTS, STAR_TABLES, STORED_TABLES, TABLE_SCHEMAS, UPDATE_LOG
from blotter.session import derive_session
from blotter.sources.store import Store, open_tables, create_temp_store
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    LOOKUP_ROWS,
    delivery,
    make_fact_rows,
    get_physical_plan,
    make_raw_feed,
    record,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day, 6) for day in (6, 7, 8))


def collect_star_tables(store):
    return {name: collect_sorted_rows(store.tables()[name]) for name in STAR_TABLES}


def break_down(*_):
    raise OSError("the disk is full")


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_upsert_overwrites_with_nulls_and_preserves_ids_and_created_at(
    request, session
):
    spark = request.getfixturevalue(session)
    store = create_temp_store(spark)
    first = [
        record("a", precinct="west"),
        record("b", precinct="east", officer_id=None),
        record("a", precinct="lost"),
    ]
    assert load_feed(store, make_raw_feed(spark, first), MONDAY) == LoadCounts(
        new=2, updated=0
    )
    second = [
        record("c", precinct="EAST"),
        record("a", precinct="north", beat="-", occured_date_time="2017-01-01"),
    ]
    assert load_feed(store, make_raw_feed(spark, second), TUESDAY) == LoadCounts(
        new=1, updated=1
    )

    assert collect_sorted_rows(store.tables()["precincts"]) == [
        (1, "West"),
        (2, "East"),
        (3, "North"),
    ]
    columns = (
        "uniqueid",
        "incident_year",
        "precinct_id",
        "beat",
        "officer_id",
        "created_at",
        "updated_at",
    )
    assert collect_sorted_rows(store.tables()[FACTS], *columns) == [
        ("a", 2017, 3, None, "007", MONDAY, TUESDAY),
        ("b", 2021, 2, "A11", "None", MONDAY, MONDAY),
        ("c", 2021, 2, "A11", "007", TUESDAY, TUESDAY),
    ]
    year_2021_df = filter_year_range(spark, store.location, (2021, 2021))
    assert collect_sorted_rows(year_2021_df, "uniqueid") == [("b",), ("c",)]
    assert "PartitionFilters: [isnotnull(incident_year" in get_physical_plan(
        year_2021_df
    )

    before = collect_sorted_rows(store.tables()[FACTS])
    assert (
        collect_sorted_rows(
            adhoc_sql_result(spark, store.location, "SELECT * FROM incidents")
        )
        == before
    )
    compact(store)
    assert collect_sorted_rows(store.tables()[FACTS]) == before
    assert "Join" not in get_physical_plan(store.tables()[FACTS])


def test_small_load_rewrites_only_affected_partition_and_adds_no_read_overhead(
    strained_spark, tmp_path
):
    spark = derive_session(
        strained_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    store = Store(spark, str(tmp_path / "a 100% store"))
    years = range(2014, 2024)
    num_tasks = 3
    load_feed(
        store,
        make_raw_feed(
            spark,
            [
                record(str(n), occured_date_time=f"{years[n % 10]}-05-01")
                for n in range(400)
            ],
        ),
    )
    files_before = set(store.tables()[FACTS].inputFiles())
    assert (
        sum("incident_year=" in file for file in files_before) < len(years) + num_tasks
    )

    assert load_feed(
        store, make_raw_feed(spark, [record("0", occured_date_time="2023-01-01")])
    ) == LoadCounts(0, 1)
    (rewritten_file,) = files_before - set(store.tables()[FACTS].inputFiles())
    assert "incident_year=2014" in rewritten_file
    yearly_counts_df = count_by_year(spark, store.location)
    assert "uniqueid" not in get_physical_plan(yearly_counts_df)
    assert dict(collect_sorted_rows(yearly_counts_df)) == {
        **dict.fromkeys(years, 40),
        2014: 39,
        2023: 41,
    }


def test_deleted_lookup_id_is_never_reused(spark, tmp_path):
    tables = open_tables(
        spark,
        write_tables(
            tmp_path, incidents=make_fact_rows([{"precinct_id": 9}]), **LOOKUP_ROWS
        ),
    )
    store = create_temp_store(spark, tables, STAR_TABLES)
    load_feed(store, make_raw_feed(spark, [record("k000000")]))
    load_feed(store, make_raw_feed(spark, [record("a", precinct="new")]))
    assert collect_sorted_rows(store.tables()["precincts"])[-1] == (10, "New")


def test_orphaned_id_gets_most_frequent_name_unless_another_id_takes_precedence(
    spark, tmp_path
):
    candidates = [
        (7, "Moor"),
        (7, "Moor"),
        (7, "Fen"),
        (8, "Moor"),
        (9, "Harborside"),
        (10, "Weir"),
        (10, "Dale"),
    ]
    fact_rows = make_fact_rows(
        {"precinct_id": precinct_id} for precinct_id, _ in candidates
    )
    store = create_temp_store(
        spark,
        open_tables(spark, write_tables(tmp_path, incidents=fact_rows, **LOOKUP_ROWS)),
        STAR_TABLES,
    )
    before = collect_star_tables(store)
    feed_df = make_raw_feed(
        spark,
        [
            record(row["uniqueid"], precinct=name)
            for row, (_, name) in zip(fact_rows, candidates)
        ],
    )
    report = collect_sorted_rows(
        restore_lookups(store, feed_df), "id", "records", "name", "witnesses"
    )
    assert report == [
        (7, 3, "Moor", 2),
        (8, 1, None, None),
        (9, 1, None, None),
        (10, 2, "Dale", 1),
    ]
    assert collect_star_tables(store) == {
        **before,
        "precincts": [*before["precincts"], (7, "Moor"), (10, "Dale")],
    }


def test_rows_violating_constraints_are_not_committed(spark):
    store = create_temp_store(spark)
    invalid_df = clean_values(
        make_raw_feed(spark, [record("a"), record("a"), record(None)])
    )
    with pytest.raises(
        ConstraintViolationError,
        match="2 rows with a repeated key, 1 rows with a null uniqueid",
    ):
        load_cleaned(store, invalid_df)
    assert not any(collect_star_tables(store).values())


def test_failed_refreshes_are_logged_and_leave_star_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    store = create_temp_store(spark)
    refresh(store, break_down, str(tmp_path))
    refresh_from(store, make_raw_feed(spark, [record("a")]), str(tmp_path), MONDAY)
    loaded = collect_star_tables(store)
    refresh_from(
        store, make_raw_feed(spark, [record("b"), record(None)]), str(tmp_path), TUESDAY
    )
    monkeypatch.setattr(load, "upsert_facts", break_down)
    refresh_from(
        store,
        make_raw_feed(spark, [record("c", precinct="New")]),
        str(tmp_path),
        WEDNESDAY,
    )

    assert collect_star_tables(store) == loaded
    assert collect_sorted_rows(store.tables()[UPDATE_LOG].drop("run_timestamp")) == [
        (1, 0, 0, 0, "OSError: the disk is full", "failed"),
        (2, 1, 1, 0, None, "success"),
        (3, 0, 0, 0, "Feed rejected: 1 records have a null uniqueid", "failed"),
        (4, 0, 0, 0, "OSError: the disk is full", "failed"),
    ]


def test_replay_matches_sequential_loads_and_is_idempotent(spark, caplog):
    batches_df = make_table_df(
        spark,
        "feed_batches",
        [
            delivery(8, 6, "a", precinct="superseded"),
            delivery(9, 6, "b"),
            delivery(5, 7, "skipped"),
            delivery(6, 7, None),
            delivery(1, 8, "a", precinct="final"),
            delivery(1, 8, "a", precinct="final"),
            delivery(2, 8, "a", precinct="repeat"),
        ],
    )
    sequential_store = create_temp_store(spark)
    replay_store = create_temp_store(spark)
    for day in (MONDAY, WEDNESDAY):
        load_feed(
            sequential_store,
            with_arrival_order(
                batches_df.filter(f"batch_id = {day.day}"), "arrival_seq"
            ),
            day,
        )
    for _ in range(2):
        replay(replay_store, batches_df)
        assert collect_star_tables(replay_store) == collect_star_tables(
            sequential_store
        )
    assert "Skipped batch 7" in caplog.text


def test_watermark_load_resumes_after_failure(spark, awkward_dir, monkeypatch):
    tables = open_tables(spark, awkward_dir)
    batches_df = tables["feed_batches"]
    baseline_store, interrupted_store = (
        create_temp_store(spark, tables, STAR_TABLES) for _ in range(2)
    )
    report = collect_sorted_rows(load_since_watermark(baseline_store, batches_df))

    load_since_watermark(interrupted_store, batches_df.filter("batch_id <= 2"))
    state = interrupted_store.tables().state
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(backlog, "upsert_facts", break_down)
        load_since_watermark(interrupted_store, batches_df)
    assert interrupted_store.tables().state == state

    monkeypatch.setattr(backlog, "BATCHES_PER_COMMIT", 2)
    assert (
        collect_sorted_rows(load_since_watermark(interrupted_store, batches_df))
        == report
    )
    assert collect_star_tables(interrupted_store) == collect_star_tables(baseline_store)


def test_watermark_load_stores_only_selected_rows(spark):
    rows = [
        {**delivery(1, 1, "a", beat="kept"), "modified_at": TUESDAY},
        {**delivery(2, 2, "a", beat="stale"), "modified_at": TUESDAY},
        {**delivery(3, 2, None), "modified_at": MONDAY},
        delivery(4, 2, "undated"),
    ]
    store = create_temp_store(spark)
    load_since_watermark(store, make_table_df(spark, "feed_batches", rows))
    assert collect_sorted_rows(store.tables()[FACTS], "uniqueid", "beat") == [
        ("a", "kept"),
        ("undated", "A11"),
    ]


def test_store_setup_creates_only_missing_tables(spark, awkward_dir):
    sizes = {
        ("existing", name): len(generate_edge_case_tables()[name])
        for name in STAR_TABLES
    }
    assert collect_sorted_rows(create_star_tables(spark, awkward_dir)) == sorted(
        (store, name, ",".join(TABLE_SCHEMAS[name].names), sizes.get((store, name), 0))
        for store in ("new", "existing")
        for name in STORED_TABLES
    )
