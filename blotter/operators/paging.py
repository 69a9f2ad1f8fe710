"""Reconstruct downloads from a log of paginated API responses.

A *pull* is one refresh, which paginates each *source* separately, starting at offset 0 and advancing by the
page size until a partial page is returned. The log may contain failed attempts, duplicate responses and pages
past the end, in any order. All pulls and sources are processed together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from blotter.frames import broadcast_if_small, repartition_small_scan
from blotter.functions.aggregates import total
from blotter.functions.json_arrays import parse_records, why_unreadable
from blotter.operators.skew import OrderedGroups
from blotter.schemas import DOWNLOAD_KEYS, PAGE_KEYS
from blotter.sources.http import FIRST_ERROR_STATUS, MAX_ATTEMPTS, RETRY_BACKOFF_SECONDS
from blotter.sources.scratch import MaterializedFrame, save

NO_ANSWER, HTTP_ERROR = "no_answer", "http_error"


def parse_responses(
    responses: DataFrame,
    max_records: int | None = None,
    parse: Callable[[Column], Column] = parse_records,
) -> MaterializedFrame:
    """Parse each body once, replacing it with its ``content`` and ``records`` count, or the ``cause`` of failure.

    Attempts beyond ``MAX_ATTEMPTS`` and pages beyond ``max_records`` are not parsed.
    """
    if max_records is not None and max_records < 1:
        raise ValueError("A record cap must be at least 1")
    status, body = col("http_status"), col("body")
    within_limits = (col("attempt") <= MAX_ATTEMPTS) & (
        col("page_offset") < max_records if max_records else lit(True)
    )
    cause = (
        when(status.isNull(), NO_ANSWER)
        .when(status >= FIRST_ERROR_STATUS, HTTP_ERROR)
        .when(within_limits & isnull("content"), why_unreadable(body))
    )
    content = when(within_limits & (status < FIRST_ERROR_STATUS), parse(body))
    result_columns = {
        "records": array_size("content"),
        "cause": cause,
        "error_text": when(status.isNull(), body),
    }
    return save(
        repartition_small_scan(responses, *PAGE_KEYS)
        .withColumn("content", content)
        .withColumns(result_columns)
        .drop("body")
    )


def choose_pages(
    responses: MaterializedFrame, max_records: int | None = None
) -> DataFrame:
    """Return one metadata row per requested page, with its earliest successful response and an ``is_read`` flag.

    A page ``is_needed`` if all earlier pages are successful and full, and fewer than ``max_records`` records precede it.
    It ``is_read`` if it also has a successful response. ``first_pos`` counts the preceding records, ``is_last`` flags
    the page that completes its download, and ``tries`` holds the first logged response for each attempt.
    """
    record_count = col("records")
    is_full = coalesce(col("records") >= col("page_limit"), lit(False))
    first_success = F.min(
        when(record_count.isNotNull(), struct("attempt", "response_id", "records"))
    )
    response = struct("response_id", "http_status", "cause", "error_text")
    attempts = array(
        *(F.min(when(col("attempt") == n + 1, response)) for n in range(MAX_ATTEMPTS))
    )
    pages = (
        responses.rows.groupBy(*PAGE_KEYS, "page_limit")
        .agg(
            first_success.alias("answer"),
            attempts.alias("tries"),
            F.max("requested_at").alias("requested_at"),
        )
        .select(*PAGE_KEYS, "page_limit", "requested_at", "tries", "answer.*")
    )
    pages_with_totals = OrderedGroups(
        responses.rows, DOWNLOAD_KEYS, ["page_offset"], responses.count
    ).scan(pages, sums={"full_pages": is_full, "end_pos": record_count})
    first_pos = col("end_pos") - coalesce(record_count, lit(0))
    is_needed = (col("full_pages") - is_full.cast("long")) * col("page_limit") == col(
        "page_offset"
    )
    ends_download = ~is_full
    if max_records:
        is_needed = is_needed & (first_pos < max_records)
        ends_download = ends_download | (col("end_pos") >= max_records)
    is_read = is_needed & record_count.isNotNull()
    page_columns = {
        "first_pos": first_pos,
        "is_needed": is_needed,
        "is_read": is_read,
        "is_last": is_read & ends_download,
    }
    return pages_with_totals.withColumns(page_columns).drop("full_pages", "end_pos")


def summarise_downloads(pages: DataFrame) -> DataFrame:
    """Aggregate the output of ``choose_pages`` by pull and source. A download fails at its first unreadable page."""
    is_read = col("is_read")
    retries = when(is_read, col("attempt") - 1)
    is_failed = ~bool_or("is_last")
    exhausted_retries = when(is_failed, len(RETRY_BACKOFF_SECONDS)).otherwise(0)
    return pages.groupBy(*DOWNLOAD_KEYS).agg(
        when(is_failed, "failed").otherwise("complete").alias("status"),
        count_if(is_read).alias("pages_read"),
        total(when(is_read, col("records"))).alias("records_read"),
        (total(retries) + exhausted_retries).alias("retries"),
        (
            total(_total_backoff_seconds(retries))
            + _total_backoff_seconds(exhausted_retries)
        ).alias("wait_seconds"),
        when(is_failed, count_if(is_read) * F.max("page_limit")).alias("failed_offset"),
        F.max(when(col("is_needed") & ~is_read, col("tries"))).alias("failed_tries"),
        F.max("requested_at").alias("finished_at"),
    )


def failed_attempts(pages: DataFrame) -> DataFrame:
    """Return one row per failed attempt to fetch a needed page, whether or not its response was logged."""
    recovered_pages = pages.filter("is_read AND attempt > 1").selectExpr(
        *PAGE_KEYS, "slice(tries, 1, int(attempt) - 1)", "true"
    )
    null_attempts = array_repeat(lit(None), MAX_ATTEMPTS)
    failed_downloads = summarise_downloads(pages).filter("status = 'failed'")
    failed_pages = failed_downloads.select(
        *DOWNLOAD_KEYS,
        "failed_offset",
        coalesce("failed_tries", null_attempts),
        lit(False),
    )
    attempts = (
        recovered_pages.union(failed_pages)
        .toDF(*PAGE_KEYS, "tries", "recovered")
        .select("*", posexplode("tries"))
    )
    return attempts.select(
        *PAGE_KEYS,
        expr("pos + 1L AS attempt"),
        "col.http_status",
        coalesce("col.cause", lit(NO_ANSWER)).alias("cause"),
        get(lit([*RETRY_BACKOFF_SECONDS, 0]), "pos").cast("long").alias("wait_seconds"),
        "recovered",
    )


def extract_page_records(
    responses: MaterializedFrame, pages: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Explode pages flagged ``is_read`` into records, each with its zero-based ``record_pos`` in the download."""
    join_keys = [*PAGE_KEYS, "response_id"]
    selected_responses = responses.rows.join(
        broadcast_if_small(pages).filter("is_read").select(*join_keys, "first_pos"),
        join_keys,
    )
    records = selected_responses.select(
        *DOWNLOAD_KEYS, "first_pos", posexplode("content")
    ).select(
        *DOWNLOAD_KEYS, (col("first_pos") + col("pos")).alias("record_pos"), "col.*"
    )
    return records.filter(col("record_pos") < max_records) if max_records else records


def _total_backoff_seconds(retries: Column) -> Column:
    cumulative_backoff = [
        sum(RETRY_BACKOFF_SECONDS[:count]) for count in range(MAX_ATTEMPTS)
    ]
    return get(lit(cumulative_backoff), retries.cast("int"))
