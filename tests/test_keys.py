"""Tests that bucketed deduplication reduces shuffle size and preserves all values."""

from __future__ import annotations

from itertools import product

from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from blotter.frames import create_literal_df
from blotter.operators.keys import keep_first, keep_first_in_buckets
from blotter.schemas import NUMBER, struct_of
from tests.helpers import row_counts, collect_sorted_rows


def test_bucketed_dedup_of_short_strings_shuffles_fewer_bytes_than_repartition(spark):
    string_exprs = [
        f"repeat('{letter}', pmod(hash(id, '{letter}'), 12)) AS {letter}"
        for letter in "abcdefghij"
    ]
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "string(id % 19000) AS key", *string_exprs
    )
    with row_counts(spark) as baseline_metrics:
        expected = collect_sorted_rows(
            keep_first(df.repartition(4, "key"), ["key"], "id")
        )
    with row_counts(spark) as bucketed_metrics:
        assert (
            collect_sorted_rows(keep_first_in_buckets(df, 4, ["key"], "id")) == expected
        )
    assert (
        bucketed_metrics["shuffled_bytes"] < 0.75 * baseline_metrics["shuffled_bytes"]
    )


def test_bucketed_dedup_preserves_arbitrary_strings(spark):
    # Synthetic values: control characters and invalid UTF-8, including a multibyte character split across two columns.
    values = [
        None,
        b"",
        b" ",
        b"\x00",
        b"\x01",
        b"a\x00b",
        b"\x01\x00",
        "é𝄞".encode(),
        b"\xff",
        b"\xc3",
        b"\xa9",
    ]
    rows = [(key, *pair) for key, pair in enumerate(product(values, repeat=2))]
    binary_df = create_literal_df(
        spark, rows, struct_of(key=NUMBER, a=BinaryType(), b=BinaryType())
    )
    df = binary_df.selectExpr("key", "string(a) AS `a.b`", "string(b) AS _parts")
    deduped_df = keep_first_in_buckets(df, 3, ["key"], "key")
    assert deduped_df.dtypes == df.dtypes
    assert (
        collect_sorted_rows(
            deduped_df.select(
                "key", col("`a.b`").cast("binary"), col("_parts").cast("binary")
            )
        )
        == rows
    )
