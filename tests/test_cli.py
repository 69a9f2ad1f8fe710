"""End-to-end CLI tests, from file ingestion to export."""

from __future__ import annotations

import csv
import json
from functools import partial
from pathlib import Path

import pytest

from blotter import cli
from blotter.sources.endpoints import request_live
from blotter.sources.store import open_tables
from tests.helpers import record, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv):
        status = cli.main([str(arg) for arg in argv], spark)
        return status, capsys.readouterr().out.strip()

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    """Create synthetic input files: two valid with a shared key, one deliberately truncated, one empty and one hidden."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.json").write_text(
        json.dumps([record("a", beat="early"), record("b", precinct="-")], indent=2)
    )
    (input_dir / "2.json").write_text(json.dumps([record("a", beat="late")]))
    (input_dir / "3.json").write_text('[{"uniqueid": "c"')
    (input_dir / "4.json").touch()
    (input_dir / "_5.json").write_text(json.dumps([record("d")]))
    return input_dir


def test_load_then_query_and_export(run, inbox, tmp_path, caplog):
    store_args = ("--store", tmp_path / "store")
    assert run("load", "--raw", inbox, "--work", tmp_path / "work", *store_args) == (
        0,
        "LoadCounts(new=2, updated=0)",
    )
    assert (
        "3.json (malformed), 4.json (malformed), _5.json (hidden_name)" in caplog.text
    )
    assert "Harborside" in run("query", "count_by_precinct", *store_args)[1]
    assert (
        "runs: 0"
        in run("sql", "SELECT 'runs: ' || count(*) FROM update_log;", *store_args)[1]
    )
    assert run("sql", "DROP TABLE races", *store_args) == (
        1,
        "A query must begin with SELECT or WITH",
    )

    _, first_export = run("export", "--output", tmp_path / "export", *store_args)
    _, second_export = run(
        "export",
        "--output",
        tmp_path / "export",
        "--years",
        2021,
        2021,
        "--precincts",
        *store_args,
    )
    exported_rows = [
        row
        for file in Path(second_export).glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted((row["uniqueid"], row["beat"]) for row in exported_rows) == [
        ("a", "early"),
        ("b", "A11"),
    ]
    assert run("superseded", "--folder", tmp_path / "export") == (0, first_export)


def test_watch_keeps_record_from_latest_file(spark, run, inbox, tmp_path):
    assert run("watch", "--raw", inbox, "--store", tmp_path / "store") == (0, "")
    tables = open_tables(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(tables["current_records"], "uniqueid", "beat") == [
        ("a", "late"),
        ("b", "A11"),
    ]
    assert collect_sorted_rows(tables["rejected_files"], "file_name") == [
        ("3.json",),
        ("4.json",),
        ("_5.json",),
    ]


@pytest.mark.parametrize(
    ("http_status", "exit_status", "says"),
    [(200, 0, "records_new=1"), (503, 1, "offset 0")],
)
def test_refresh_reports_exit_status_and_message(
    run, tmp_path, monkeypatch, http_status, exit_status, says
):
    response = (http_status, json.dumps([record("a")]))
    monkeypatch.setattr(
        cli, "request_live", partial(request_live, transport=lambda *_: response)
    )
    dir_args = ("--store", tmp_path / "store", "--work", tmp_path / "work")
    status, output = run("refresh", "--url", "https://feed.invalid", *dir_args)
    assert status == exit_status
    assert says in output


def test_list_shows_queries_with_descriptions(run):
    status, output = run("list")
    assert status == 0
    assert "count_by_year: Records per year." in output.splitlines()
