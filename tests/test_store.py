"""Tests for atomic table commits, file exports and scratch storage."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from blotter.frames import create_literal_df
from blotter.operators.merge import upsert
from blotter.plans.load import compact
from blotter.schemas import NUMBER, STORED_TABLES, TABLE_SCHEMAS, TEXT, struct_of
from blotter.sources.commits import CommitLog, ConcurrentUpdateError
from blotter.sources.exports import CSV, JSON_LINES, Export
from blotter.sources.scratch import save, get_checkpoint_dir
from blotter.sources.store import Store
from tests.helpers import collect_sorted_rows

EDGE_CASE_TEXTS = [
    *(None, "", " a ", "007", "NULL", '"', '""', '\\"', "a,b"),
    *("a\nb", "a\r\nb", "\r", "#x", "\x1f", "é\u2028", "\0"),
]
NOTES_SCHEMA = struct_of(text=TEXT, id=NUMBER)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def numbers(spark, start, end, note="old"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{note}' AS note", "md5(string(id)) AS padding"
    )


def test_create_missing_applies_schemas_and_preserves_existing_tables(spark, store):
    with store.update() as txn:
        txn.replace(
            "races", create_literal_df(spark, [(4, "Asian")], TABLE_SCHEMAS["races"])
        )
    store.create_missing()
    store.create_missing()
    tables = store.tables()
    assert all(tables[name].schema == TABLE_SCHEMAS[name] for name in STORED_TABLES)
    assert [
        row for name in STORED_TABLES for row in collect_sorted_rows(tables[name])
    ] == [(4, "Asian")]
    assert CommitLog(spark, store.location).latest().version == 2


def test_failed_update_is_not_committed(spark, store):
    with pytest.raises(KeyboardInterrupt), store.update() as txn:
        txn.replace("numbers", numbers(spark, 0, 3))
        txn.state["mark"] = 1
        raise KeyboardInterrupt
    assert "numbers" not in store.tables()
    assert store.tables().state == {}
    log = CommitLog(spark, store.location)
    assert (len(log.superseded()), len(log.unpublished())) == (0, 1)


def test_open_transaction_dir_is_not_listed_as_superseded(spark, store):
    log = CommitLog(spark, store.location)
    txn_dirs = []
    for _ in range(3):
        with store.update() as txn:
            txn.replace("numbers", numbers(spark, 0, 3))
            assert log.superseded() == sorted(txn_dirs[:-1])
            txn_dirs += log.unpublished()
    assert (log.superseded(), log.unpublished()) == (sorted(txn_dirs[:2]), [])


def test_snapshots_are_isolated_from_later_commits(spark, store):
    snapshots = []
    for row_count in range(1, 7):
        with store.update() as txn:
            txn.replace("numbers", numbers(spark, 0, row_count))
        snapshots.append(store.tables())
    assert [snapshot["numbers"].count() for snapshot in snapshots] == [1, 2, 3, 4, 5, 6]


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(ConcurrentUpdateError), store.update() as slow_txn:
        slow_txn.state["writer"] = "slow"
        with store.update() as fast_txn:
            fast_txn.state["writer"] = "fast"
    assert store.tables().state == {"writer": "fast"}


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    expected, files_per_version = {}, []
    for note, (start, end) in zip(
        "abcde", [(0, 1000), (1000, 2000), (2000, 3000), (1500, 1503), (900, 2500)]
    ):
        with save(numbers(spark, start, end, note)) as batch, store.update() as txn:
            upsert(txn, "numbers", batch.rows, ["id"], batch.rows)
        expected.update(dict.fromkeys(range(start, end), note))
        assert collect_sorted_rows(store.tables()["numbers"], "id", "note") == sorted(
            expected.items()
        )
        files_per_version.append(set(store.tables()["numbers"].inputFiles()))
    assert [
        len(before - after)
        for before, after in zip(files_per_version, files_per_version[1:])
    ] == [0, 0, 1, 3]


def test_compaction_merges_small_files(spark, store):
    for row_id in range(7):
        with store.update() as txn:
            txn.append("numbers", numbers(spark, row_id, row_id + 1))
    compact(store)
    assert collect_sorted_rows(store.tables()["numbers"], "id") == [
        (row_id,) for row_id in range(7)
    ]
    assert len(store.tables()["numbers"].inputFiles()) == 1


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    with store.update() as txn:
        txn.replace("numbers", numbers(spark, 0, 2))
    copied_df = Store(
        spark, str(shutil.copytree(store.location, tmp_path / "duplicate"))
    ).tables()["numbers"]
    assert copied_df.count() == 2
    assert all("/duplicate/" in path for path in copied_df.inputFiles())


@pytest.mark.parametrize(("file_format", "empty_text"), [(JSON_LINES, ""), (CSV, None)])
def test_export_overwrites_previous_output_and_round_trips_strings(
    spark, tmp_path, file_format, empty_text
):
    export = Export(spark, str(tmp_path / "new" / "folder"), file_format)
    export.write(create_literal_df(spark, [("stale", -1)], NOTES_SCHEMA))
    export.write(
        create_literal_df(
            spark,
            [(text, index) for index, text in enumerate(EDGE_CASE_TEXTS)],
            NOTES_SCHEMA,
        )
    )
    expected = [
        (index, empty_text if text == "" else text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(export.read(NOTES_SCHEMA), "id", "text") == expected


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    notes_df = create_literal_df(
        spark, [(text, 1) for text in EDGE_CASE_TEXTS], NOTES_SCHEMA
    ).coalesce(1)
    (csv_path,) = Path(Export(spark, str(tmp_path), CSV).write(notes_df)).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            NOTES_SCHEMA.names,
            *([text or "", "1"] for text in EDGE_CASE_TEXTS),
        ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with save(spark.range(5)) as scratch_table:
        scratch_dir = Path(scratch_table.folder.location)
        assert (scratch_table.count, scratch_dir.parent) == (
            5,
            Path(spark.conf.get("spark.checkpoint.dir")),
        )
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
