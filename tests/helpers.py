"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.operators.cleaning import with_arrival_order
from blotter.schemas import TABLE_SCHEMAS

LOOKUP_ROWS = {
    "incident_types": [
        (1, "Level 1 - Hold", 1),
        (2, "Level 2 - Spray", 2),
        (3, "Level 3 - Injury", 3),
        (5, "Open", 0),
    ],
    "precincts": [(1, "Harborside"), (2, "Old Kiln"), (4, "Étang")],
    "sectors": [(1, "Alder"), (2, "Bracken")],
    "races": [(1, "White"), (2, "Black"), (3, "Not Specified"), (4, "-"), (5, "white")],
    "genders": [(1, "Male"), (2, "Female"), (3, "Unknown")],
}


def record(uniqueid: str | None, **fields) -> dict:
    """Build a raw feed record from valid defaults and the given overrides. All test records are synthetic."""
    defaults = {
        "incident_num": "100",
        "incident_type": "Level 1 - Hold",
        "occured_date_time": "2021-05-17T22:40:00.000",
        "precinct": "Harborside",
        "sector": "ALDER",
        "beat": "A11",
        "officer_id": "007",
        "subject_id": "42",
        "subject_race": "White",
        "subject_gender": "Male",
    }
    return {"uniqueid": uniqueid, **defaults, **fields}


def delivery(arrival_seq: int, batch_id: int, uniqueid: str | None, **fields) -> dict:
    """Build a ``feed_batches`` row with ``fetched_at`` on day ``batch_id`` of January 2025."""
    fetched_at = datetime(2025, 1, batch_id, 6)
    return {
        "arrival_seq": arrival_seq,
        "batch_id": batch_id,
        "fetched_at": fetched_at,
        **record(uniqueid, **fields),
    }


def make_fact_rows(rows: Iterable[dict]) -> list[dict]:
    """Build fact rows, filling unspecified columns with unique keys and default values."""
    defaults = {
        **dict.fromkeys(
            ("type_id", "precinct_id", "sector_id", "race_id", "gender_id"), 1
        ),
        **dict.fromkeys(("incident_num", "officer_id", "subject_id"), "1"),
        "incident_date": date(2021, 5, 17),
        "incident_time": "22:40",
        "incident_year": 2021,
        "day_of_week": "Monday",
        "hour_of_day": 22,
        "beat": "A11",
    }
    return [
        {"uniqueid": f"k{index:06d}", **defaults, **row}
        for index, row in enumerate(rows)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_raw_feed(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a raw feed DataFrame whose arrival order matches the input order."""
    rows = [{"feed_seq": index, **fields} for index, fields in enumerate(records)]
    return with_arrival_order(make_table_df(spark, "feed_records", rows), "feed_seq")


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. The sort ignores float values so rounding errors cannot change the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            column.to_pylist()
            for column in (table.select(columns) if columns else table).columns
        )
    )
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual) == expected_rows


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def row_counts(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with task metrics for the jobs run inside the block.

    Row counts are ``read``, ``written`` and ``shuffled``. Byte counts are ``written_bytes``, ``shuffled_bytes``
    and ``result_bytes`` (task results sent to the driver).
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    with TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        for task_metrics in filter(
            None, (event.get("Task Metrics") for event in events)
        ):
            metrics.update(
                read=task_metrics["Input Metrics"]["Records Read"],
                written=task_metrics["Output Metrics"]["Records Written"],
                shuffled=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                written_bytes=task_metrics["Output Metrics"]["Bytes Written"],
                shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ],
                result_bytes=task_metrics["Result Size"],
            )
