"""Tests that the SQL console runs only read-only queries. The malicious statements are synthetic test inputs."""

from __future__ import annotations

import pytest

from blotter.dashboard.sql_console import SqlConsole, readonly_sql
from blotter.sources.store import open_tables
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def console(spark, awkward_dir):
    return SqlConsole(open_tables(spark, awkward_dir))


@pytest.mark.parametrize(
    ("text", "rows", "columns"),
    [
        ("\n SeLeCt * FROM races ORDER BY 2 ;\n", 5, 2),
        ("select*from genders; -- done; really", 3, 2),
        ("SELECT 'drop table races; insert', 1 AS a, 2 AS a /* ; */", 1, 3),
        (
            "WITH feed_records AS (SELECT * FROM races LIMIT 2) SELECT map(1, race_id) FROM feed_records",
            2,
            1,
        ),
        ("SELECT * FROM incidents WHERE hour_of_day > 99", 0, 17),
        ("SELECT * FROM VALUES (1), (2) UNION ALL SELECT 3", 3, 1),
        (
            "SELECT letter FROM genders, LATERAL explode(split(gender_name, '')) AS letters(letter)",
            17,
            1,
        ),
        (
            "WITH RECURSIVE t(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM t WHERE n < 3) SELECT * FROM t",
            3,
            1,
        ),
        ("SELECT 1 WHERE length('${env:PATH}') = 11", 1, 1),
    ],
)
def test_valid_queries_return_row_and_column_counts(console, text, rows, columns):
    assert console.measure(text) == ("ok", rows, columns, None)


@pytest.mark.parametrize(
    "text",
    [
        None,
        " ",
        "DROP TABLE races",
        "-- note\nSELECT 1",
        "(SELECT 1)",
        "EXPLAIN SELECT 1",
    ],
)
def test_refuses_statements_without_select_or_with_prefix(console, text):
    assert console.measure(text)[:3] == ("refused", None, None)


@pytest.mark.parametrize(
    "text",
    [
        "selection, please",
        "SELECT 1; SELECT 2",
        "SELECT 1;;",
        "SELECT * FROM races; DROP VIEW races",
        "WITH x AS (SELECT 9, 'X') INSERT INTO races SELECT * FROM x",
        "WITH x AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM x;",
        "SELECT * FROM feed_records",
        "SELECT * FROM parquet.`{data_dir}/feed_records.parquet`",
        "SELECT TRANSFORM(race_id) USING 'touch {folder}' FROM races",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
        "SELECT race_id / (race_id - 1) FROM races",
        "SELECT * FROM races ORDER BY 1 / (race_id - race_id)",
        "SELECT * FROM sql_keywords()",
        "SELECT * FROM collations()",
        "SELECT race_id FROM races WHERE race_id IN (SELECT * FROM range(5))",
    ],
)
def test_invalid_or_unsafe_sql_returns_error_without_side_effects(
    console, awkward_dir, tmp_path, text
):
    status, rows, columns, message = console.measure(
        text.format(folder=tmp_path / "loot", data_dir=awkward_dir)
    )
    assert (status, rows, columns) == ("error", None, None)
    assert message
    assert not list(tmp_path.iterdir())
    assert console.measure("SELECT * FROM races")[1] == 5


def test_parent_session_tables_and_views_are_inaccessible(spark, console):
    spark.range(1).write.saveAsTable("payroll")
    spark.range(1).createOrReplaceTempView("drafts")
    spark.range(1).createOrReplaceGlobalTempView("races")
    for table in ("payroll", "drafts", "global_temp.races"):
        assert (
            console.measure(f"SELECT (SELECT count(*) FROM {table}) FROM genders")[0]
            == "error"
        )


def test_every_request_has_expected_status_and_shape_matches_reference_engine(
    spark, sample_dir, empty_dir
):
    queries = dict(collect_sorted_rows(open_tables(spark, sample_dir)["sql_requests"]))
    results = collect_sorted_rows(readonly_sql(spark, sample_dir))
    assert [result[0] for result in results] == sorted(queries)
    expected = dict.fromkeys(range(1, 37), "ok")
    expected |= dict.fromkeys((4, 5, 8, 10, 19, 21, 28, 30, 32, 33), "refused")
    expected |= dict.fromkeys((7, 9, 13, 15, 20, 22, 24, 29, 36), "error")
    assert {result[0]: result[1] for result in results} == expected
    for request_id, status, rows, columns, message in results:
        assert bool(message) == (status != "ok")
        assert (rows, columns) == (
            run_sql(sample_dir, queries[request_id]).shape
            if status == "ok"
            else (None, None)
        )
    assert readonly_sql(spark, empty_dir).isEmpty()
