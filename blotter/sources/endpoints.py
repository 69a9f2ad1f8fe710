"""Executor-side pagination of HTTP feeds of unknown length.

Pages are requested in batches (waves) that grow while a feed keeps returning full pages. Each wave is
written to shared storage immediately, so downstream work or executor loss never repeats completed requests.
The result is a response log with the ``feed_pages`` schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from blotter.frames import create_literal_df
from blotter.schemas import (
    DOWNLOAD_KEYS,
    NUMBER,
    PAGE_KEYS,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
)
from blotter.sources import http
from blotter.sources.scratch import read_union, save

# Serialize this small module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(http)

CONNECTIONS = 8
FIRST_WAVE_PAGES = 2
WAVE_GROWTH = 4
WIDEST_WAVE_PAGES = 32_768

_RESPONSE_SCHEMA = StructType(
    [*TABLE_SCHEMAS["feed_pages"], StructField("records", NUMBER)]
)


def request_live(
    spark: SparkSession,
    urls: Sequence[str],
    *,
    pull_id: int = 1,
    page_size: int = http.PAGE_SIZE,
    cap: int | None = None,
    order: str | None = None,
    connections: int = CONNECTIONS,
    transport: http.Transport = http.HttpTransport(),
) -> DataFrame:
    """Paginate live endpoints as one pull, with at most ``connections`` concurrent requests.

    A feed that changes during the pull can duplicate or skip records unless ``order`` names a sort field.
    """
    if page_size < 1 or (cap is not None and cap < 1):
        raise ValueError("The page size and any record cap must be at least 1")
    if order:
        urls = [
            http.with_parameters(url, {http.ORDER_PARAMETER: order}) for url in urls
        ]
    endpoints = create_literal_df(
        spark,
        [
            (pull_id, source_id, page_size, url)
            for source_id, url in enumerate(urls, start=1)
        ],
        struct_of(pull_id=NUMBER, source_id=NUMBER, page_limit=NUMBER, url=TEXT),
    )
    return _paginate(
        endpoints,
        partial(_send_requests, transport=transport, connections=connections),
        cap,
    )


def replay_requests(responses: DataFrame, cap: int | None = None) -> DataFrame:
    """Replay downloads from logged responses, with the same pagination and retries but no network or backoff."""
    join_keys = [*PAGE_KEYS, "page_limit"]
    recording = sort_array(
        collect_list(struct("response_id", "attempt", "http_status", "body"))
    )
    connections = responses.sparkSession.sparkContext.defaultParallelism
    deduped = responses.groupBy(*join_keys, "attempt", "http_status", "body").agg(
        F.min("response_id").alias("response_id")
    )
    pages = deduped.groupBy(*join_keys).agg(recording.alias("recording"))
    with save(pages) as recordings:

        def send(requests: DataFrame) -> DataFrame:
            return _send_requests(
                requests.join(recordings.rows, join_keys, "left"),
                http.from_recording,
                connections,
            )

        return _paginate(
            recordings.rows.select(*DOWNLOAD_KEYS, "page_limit").distinct(), send, cap
        )


def _send_requests(
    requests: DataFrame, transport: http.Transport, connections: int
) -> DataFrame:
    fetch = partial(http.answer_requests, transport, to_arrow_schema(_RESPONSE_SCHEMA))
    return (
        requests.repartition(connections, *PAGE_KEYS)
        .sortWithinPartitions(*PAGE_KEYS)
        .mapInArrow(fetch, _RESPONSE_SCHEMA)
    )


def _paginate(
    endpoints: DataFrame, send: Callable[[DataFrame], DataFrame], cap: int | None
) -> DataFrame:
    waves = []
    next_page = 0
    wave_size = FIRST_WAVE_PAGES
    while True:
        page_numbers = explode(sequence(lit(next_page), lit(next_page + wave_size - 1)))
        requests = endpoints.withColumn("page", page_numbers).withColumn(
            "page_offset", expr("page * page_limit")
        )
        waves.append(
            save(send(requests.where(col("page_offset") < cap) if cap else requests))
        )
        full_pages = (
            waves[-1]
            .rows.where("records >= page_limit")
            .groupBy(*DOWNLOAD_KEYS)
            .count()
        )
        unfinished = save(
            endpoints.join(
                full_pages.where(col("count") == wave_size), DOWNLOAD_KEYS, "left_semi"
            )
        )
        if not unfinished.count:
            return read_union(waves).drop("records")
        endpoints = unfinished.rows
        next_page = next_page + wave_size
        wave_size = min(wave_size * WAVE_GROWTH, WIDEST_WAVE_PAGES)
