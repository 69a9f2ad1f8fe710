"""Tests for the cleaning job against hand-computed expected values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, lit

from blotter.operators.cleaning import clean_values
from blotter.plans.clean import FeedRejectedError, clean_feed, clean_records
from blotter.quality.spellings import lookup_spelling_variants
from blotter.quality.values import feed_quality_report
from blotter.schemas import CLEANED_RECORD
from tests.helpers import (
    delivery,
    make_raw_feed,
    record,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)

CATEGORIES = ("precinct", "sector", "beat", "subject_race", "subject_gender")


def test_placeholders_are_normalized_per_column(spark):
    expected = {
        None: (None, None, None, "Not Specified", None),
        " ": (None, None, None, "Not Specified", "Unknown"),
        "-\t": (None, None, None, "-", "Unknown"),
        "99": ("99", "99", None, "99", "99"),
        "OOJ": ("Out of Jurisdiction", "Out of Jurisdiction", "OOJ", "OOJ", "OOJ"),
        "ooj": ("Ooj", "Ooj", "ooj", "ooj", "ooj"),
    }
    cleaned_df = clean_values(
        make_raw_feed(
            spark, [record(raw, **dict.fromkeys(CATEGORIES, raw)) for raw in expected]
        )
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(cleaned_df, "uniqueid", *CATEGORIES)
    } == expected


def test_deduplication_keeps_first_record_and_validates_dropped_duplicates(
    spark, caplog
):
    raw_df = make_raw_feed(
        spark,
        [
            record("a", beat="first"),
            record("a "),
            record("a", beat="second", subject_gender="X"),
        ],
    )
    with clean_feed(raw_df.orderBy(desc("feed_seq"))) as cleaned:
        assert collect_sorted_rows(cleaned.rows, "uniqueid", "beat") == [
            ("a", "first"),
            ("a ", "A11"),
        ]
    assert "Dropped 1 records" in caplog.text
    assert "['X']" in caplog.text


def test_reports_all_unexpected_genders_without_truncation(spark, tmp_path, caplog):
    genders = [f"odd {n:02d}" for n in range(80)]
    clean_feed(
        make_raw_feed(
            spark, [record(gender, subject_gender=gender) for gender in genders]
        ),
        str(tmp_path),
    )
    assert "80 unexpected genders" in caplog.text
    assert collect_sorted_rows(spark.read.json(caplog.text.split()[-1])) == [
        (gender, 1) for gender in genders
    ]


def test_casts_numeric_ids_to_string_and_preserves_extra_columns(spark):
    raw_df = make_raw_feed(spark, [record("a")]).withColumns(
        {"officer_id": lit(1732), "source": lit("desk")}
    )
    with clean_feed(raw_df) as cleaned:
        assert collect_sorted_rows(cleaned.rows, "officer_id", "source") == [
            ("1732", "desk")
        ]


def test_rejects_feed_with_null_keys_before_writing_checkpoint(spark, tmp_path):
    records = [record(None), record(""), record(None)]
    with pytest.raises(FeedRejectedError, match="2 records"):
        clean_feed(make_raw_feed(spark, records))
    data_dir = write_tables(
        tmp_path, feed_records=[{"feed_seq": n, **row} for n, row in enumerate(records)]
    )
    cleaned_df = clean_records(spark, data_dir, str(tmp_path / "checkpoint"))
    assert (cleaned_df.schema, cleaned_df.count()) == (CLEANED_RECORD, 0)
    assert not (tmp_path / "checkpoint").exists()


def test_rejects_batch_with_missing_or_wrongly_typed_columns(spark, tmp_path):
    batches_df = (
        make_table_df(spark, "feed_batches", [delivery(1, 1, "a")])
        .drop("sector")
        .withColumn("beat", lit(1))
    )
    batches_df.write.parquet(str(tmp_path / "feed_batches.parquet"))
    with pytest.raises(ValueError, match="sector, beat"):
        feed_quality_report(spark, str(tmp_path))


def test_reports_rare_spelling_variants_of_common_names(spark, tmp_path):
    sector_counts = {
        "Alder": 10,
        "Aldr": 2,
        "Al-der": 1,
        "Elder": 3,
        "Pier 10": 10,
        "Pier 11": 1,
        "East": 10,
        "Last": 1,
    }
    names = [name for name, count in sector_counts.items() for _ in range(count)]
    feed = [
        {"feed_seq": seq, **record(str(seq), sector=name)}
        for seq, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        lookup_spelling_variants(spark, write_tables(tmp_path, feed_records=feed))
    ) == [
        ("sectors", "Al-Der", 1, "Alder", 10),
        ("sectors", "Aldr", 2, "Alder", 10),
    ]
