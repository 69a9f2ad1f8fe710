"""Download job: convert responses from paginated endpoints into raw JSON snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, transform, when
from pyspark.sql.types import StructField, StructType

from blotter.functions.json_arrays import WHOLE, parse_records, parse_whole_records
from blotter.operators.paging import (
    NO_ANSWER,
    choose_pages,
    summarise_downloads,
    failed_attempts,
    extract_page_records,
    parse_responses,
)
from blotter.operators.skew import SkewedGroups
from blotter.schemas import DOWNLOAD_KEYS, FEED_RECORD, NUMBER, TEXT, struct_of
from blotter.sources.endpoints import replay_requests
from blotter.sources.exports import GZIP_JSON_LINES, Export
from blotter.sources.scratch import save, create_session_folder
from blotter.sources.store import open_tables

logger = logging.getLogger(__name__)

SNAPSHOT_RECORD = StructType(
    [*struct_of(pull_id=NUMBER, source_id=NUMBER, record_pos=NUMBER), *FEED_RECORD]
)


@dataclass(frozen=True)
class Pull:
    """Result of one pull: the time of its last request, its retry count and its error message, if any."""

    pull_id: int
    finished_at: datetime
    retries: int
    error: str | None


def download_snapshots(
    responses_df: DataFrame,
    snapshot_dir: str,
    limit: int | None = None,
    whole_objects: bool = False,
) -> list[Pull]:
    """Write a JSON snapshot of every pull whose sources all completed, and return all pull results in order.

    ``responses_df`` comes from ``request_live`` or a stored log. A snapshot overwrites any earlier one for
    the same pull; a failed pull writes nothing. ``limit`` keeps only the first records of each source. With
    ``whole_objects``, each record also retains its full object as a JSON string, including unknown fields.
    """
    parser = parse_whole_records if whole_objects else parse_records
    with parse_responses(responses_df, limit, parser) as parsed, save(
        choose_pages(parsed, limit)
    ) as pages:
        failure = when(
            col("status") == "failed",
            struct("source_id", "failed_offset", "failed_tries"),
        )
        summary_df = (
            summarise_downloads(pages.rows)
            .groupBy("pull_id")
            .agg(
                F.max("finished_at").alias("finished_at"),
                F.sum("retries").alias("retries"),
                count(failure).alias("failures"),
                F.min(failure).alias("first_failure"),
            )
        )
        pulls = [
            Pull(row.pull_id, row.finished_at, row.retries, _format_pull_error(row))
            for row in sorted(summary_df.collect())
        ]
        if completed_ids := [pull.pull_id for pull in pulls if not pull.error]:
            records_df = extract_page_records(parsed, pages.rows, limit).filter(
                col("pull_id").isin(completed_ids)
            )
            Export(
                responses_df.sparkSession, snapshot_dir, GZIP_JSON_LINES
            ).write_sections(records_df, "pull_id", completed_ids)
    for pull in pulls:
        if pull.retries:
            logger.warning(
                "Pull %d had to repeat %d page requests", pull.pull_id, pull.retries
            )
        if pull.error:
            logger.warning("Pull %d has no snapshot. %s", pull.pull_id, pull.error)
    return pulls


def read_snapshots(
    spark: SparkSession,
    snapshot_dir: str,
    pull_id: int | None = None,
    whole_objects: bool = False,
) -> DataFrame:
    """Read the snapshot of one pull, or all snapshots. ``source_id`` and ``record_pos`` define the arrival order."""
    schema = (
        StructType([*SNAPSHOT_RECORD, StructField(WHOLE, TEXT)])
        if whole_objects
        else SNAPSHOT_RECORD
    )
    return Export(spark, snapshot_dir, GZIP_JSON_LINES).read(schema, pull_id)


def fetch_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every completed pull in the logged responses and read the records back."""
    return _download_and_read(open_tables(spark, data_dir)["feed_pages"])


def live_feed_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live downloader against the logged responses and return the resulting snapshots.

    Executors paginate and retry exactly as they do over HTTP; only the transport differs.
    """
    return _download_and_read(
        replay_requests(open_tables(spark, data_dir)["feed_pages"])
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page, record and retry counts, backoff seconds and the failed offset for each source in each pull."""
    responses = parse_responses(
        open_tables(spark, data_dir)["feed_pages"], parse=_placeholder_records
    )
    return summarise_downloads(choose_pages(responses)).drop(
        "failed_tries", "finished_at"
    )


def fetch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed page request with its cause, its backoff delay and whether a retry succeeded."""
    with parse_responses(
        open_tables(spark, data_dir)["feed_pages"], parse=_placeholder_records
    ) as responses:
        return failed_attempts(save(choose_pages(responses)).rows)


def paged_rest_scan(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the records of every completed source, even if other sources in the same pull failed."""
    responses = parse_responses(open_tables(spark, data_dir)["feed_pages"], limit)
    pages = save(choose_pages(responses, limit))
    completed_df = pages.rows.filter("is_last").select(*DOWNLOAD_KEYS)
    selected_df = SkewedGroups(pages.rows, DOWNLOAD_KEYS, pages.count).join(
        pages.rows, completed_df, "page_offset"
    )
    return extract_page_records(responses, selected_df, limit)


def fetch_record_cap(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` records of each source. Later pages are not parsed and cannot fail the download."""
    return paged_rest_scan(spark, data_dir, limit)


def raw_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest download twice to one path and read it back, to show snapshots are lossless and idempotent."""
    records_df = open_tables(spark, data_dir)["feed_records"]
    snapshot = Export(
        spark,
        f"{create_session_folder(spark, 'download')}/raw/snapshot",
        GZIP_JSON_LINES,
    )
    snapshot.write(records_df)
    snapshot.write(records_df)
    return snapshot.read(records_df.schema)


def _download_and_read(responses_df: DataFrame) -> DataFrame:
    snapshot_dir = create_session_folder(responses_df.sparkSession, "download")
    download_snapshots(responses_df, snapshot_dir)
    return read_snapshots(responses_df.sparkSession, snapshot_dir)


def _placeholder_records(body: Column) -> Column:
    """Replace each parsed record with a placeholder, so count-only reports do not materialize the records."""
    return transform(parse_records(body), lambda _: lit(True))


def _format_pull_error(pull: Row) -> str | None:
    """Describe a pull's first failed page and the error from its last attempt, or return None if nothing failed."""
    if not pull.failures:
        return None
    source_id, offset, attempts = pull.first_failure
    reason = NO_ANSWER
    if last_attempt := next(filter(None, reversed(attempts or [])), None):
        status = last_attempt.http_status and f"status {last_attempt.http_status}"
        reason = ", ".join(
            filter(None, [last_attempt.cause, status, last_attempt.error_text])
        )
    return f"No list of records at offset {offset} of source {source_id} ({reason}); failed sources: {pull.failures}"
