"""Cleaning job: validate a batch's keys, clean and deduplicate its records, and write a CSV checkpoint."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, grouping_id

from blotter import settings
from blotter.frames import create_literal_df
from blotter.functions.categories import unexpected_gender
from blotter.functions.text import strip
from blotter.operators.cleaning import (
    deduplicate_and_clean,
    cast_ids_to_string,
    with_arrival_order,
    require_feed_fields,
)
from blotter.operators.merge import key_bounds
from blotter.schemas import CLEANED_RECORD, KEY
from blotter.sources.exports import CSV, GZIP_CSV, JSON_LINES, Export, FileFormat
from blotter.sources.scratch import (
    MaterializedFrame,
    save,
    save_in_buckets,
    create_session_folder,
)
from blotter.sources.store import Tables, open_tables

logger = logging.getLogger(__name__)

# Above this limit, unexpected gender values are written to a report and the warning logs its path.
_MAX_LOGGED_GENDERS = 50


class FeedRejectedError(ValueError):
    """Raised to reject an entire batch when any of its records has a null key."""

    def __init__(self, null_keys: int):
        super().__init__(f"Feed rejected: {null_keys} records have a null {KEY}")
        self.null_keys = null_keys


@dataclass(frozen=True)
class FeedCheck:
    """Data quality metrics from a single scan of a batch's key and gender columns, before deduplication."""

    records: int
    null_keys: int
    unexpected_genders: list[str]

    def warn_of_repeats(self, deduped_count: int) -> None:
        if deduped_count < self.records:
            logger.warning(
                "Dropped %d records that repeat an earlier key",
                self.records - deduped_count,
            )


def check_feed(raw_df: DataFrame) -> FeedCheck:
    """Count records and null keys and collect unexpected gender values, reading only two columns.

    The gender list is truncated just above the logging limit, so callers can detect that it was exceeded.
    """
    aggregates = F.sum("records"), F.sum("null_keys"), grouping_id().alias("is_total")
    rollup_df = _count_by_unexpected_gender(raw_df).rollup("gender").agg(*aggregates)
    rows = rollup_df.orderBy(desc("is_total"), asc_nulls_last("gender")).take(
        2 + _MAX_LOGGED_GENDERS
    )
    row_count, null_keys = rows[0][1:3] if rows else (0, 0)
    return FeedCheck(
        row_count, null_keys, [row.gender for row in rows if row.gender is not None]
    )


def validate_feed(raw_df: DataFrame, report_dir: str | None = None) -> FeedCheck:
    """Validate a batch before any write: raise ``FeedRejectedError`` on null keys and warn of unexpected genders.

    If there are too many values to log, the full list is written to ``unexpected_genders`` under ``report_dir``.
    """
    check = check_feed(require_feed_fields(cast_ids_to_string(raw_df)))
    if check.null_keys:
        error = FeedRejectedError(check.null_keys)
        logger.error("%s", error)
        raise error
    if len(check.unexpected_genders) > _MAX_LOGGED_GENDERS:
        _report_unexpected_genders(
            raw_df, report_dir or create_session_folder(raw_df.sparkSession, "reports")
        )
    elif check.unexpected_genders:
        logger.warning(
            "Unexpected genders are kept as they are: %s", check.unexpected_genders
        )
    return check


def clean_feed(raw_df: DataFrame, report_dir: str | None = None) -> MaterializedFrame:
    """Validate and clean a batch prepared by ``with_arrival_order``, and materialize the result for reuse.

    A bulk batch keeps the bucketing used for deduplication, which avoids another shuffle during the load.
    The ``bounds`` metric gives the load the key range without an extra scan.
    """
    check = validate_feed(raw_df, report_dir)
    bulk_threshold = settings.bulk_rows(raw_df.sparkSession)
    if check.records > bulk_threshold:
        num_buckets = max(
            ceil(check.records / bulk_threshold),
            raw_df.sparkSession.sparkContext.defaultParallelism,
        )
        cleaned = save_in_buckets(
            deduplicate_and_clean(raw_df, num_buckets),
            num_buckets,
            KEY,
            bounds=key_bounds([KEY]),
        )
    else:
        cleaned = save(deduplicate_and_clean(raw_df), bounds=key_bounds([KEY]))
    check.warn_of_repeats(cleaned.count)
    return cleaned


def checkpoint_format(cleaned: DataFrame, row_count: int | None = None) -> FileFormat:
    """Choose plain CSV, or gzip for a materialized bulk batch, which would otherwise be several times the feed size."""
    num_rows = cleaned.count() if row_count is None else row_count
    return GZIP_CSV if num_rows > settings.bulk_rows(cleaned.sparkSession) else CSV


def write_checkpoint(
    cleaned: DataFrame, checkpoint_dir: str, row_count: int | None = None
) -> str:
    """Overwrite the CSV checkpoint with the nineteen cleaned columns and return the output directory."""
    checkpoint = Export(
        cleaned.sparkSession, checkpoint_dir, checkpoint_format(cleaned, row_count)
    )
    return checkpoint.write(cleaned.select(*CLEANED_RECORD.names))


def read_latest_download(tables: Tables) -> DataFrame:
    """Read the ``feed_records`` table with its arrival order column."""
    return with_arrival_order(tables["feed_records"], "feed_seq").drop("feed_seq")


def clean_records(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Clean and checkpoint the latest download. Return one row per key, or no rows if the feed is rejected."""
    try:
        cleaned = clean_feed(
            read_latest_download(open_tables(spark, data_dir)), checkpoint_dir
        )
    except FeedRejectedError:
        return create_literal_df(spark, [], CLEANED_RECORD)
    write_checkpoint(
        cleaned.rows, checkpoint_dir or create_session_folder(spark, "cleaned")
    )
    return cleaned.rows.select(*CLEANED_RECORD.names)


def cleaned_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV checkpoint and read it back as a downstream job would. Empty strings become null."""
    checkpoint_dir = create_session_folder(spark, "cleaned")
    clean_records(spark, data_dir, checkpoint_dir)
    return Export(spark, checkpoint_dir, CSV).read(CLEANED_RECORD)


def _count_by_unexpected_gender(raw_df: DataFrame) -> DataFrame:
    """Count records and null keys per raw gender value; ``gender`` holds the cleaned value if it is unexpected."""
    counts_df = raw_df.groupBy("subject_gender").agg(
        expr("count(*) AS records"), expr(f"count_if({KEY} IS NULL) AS null_keys")
    )
    return counts_df.withColumn(
        "gender", unexpected_gender(strip(col("subject_gender")))
    )


def _report_unexpected_genders(raw_df: DataFrame, report_dir: str) -> None:
    genders_df = (
        _count_by_unexpected_gender(raw_df)
        .dropna(subset="gender")
        .groupBy("gender")
        .agg(F.sum("records").alias("records"))
    )
    with save(genders_df) as report:
        report_path = Export(
            raw_df.sparkSession, f"{report_dir}/unexpected_genders", JSON_LINES
        ).write(report.rows)
    logger.warning(
        "%d unexpected genders are kept as they are. All are listed in %s",
        report.count,
        report_path,
    )
