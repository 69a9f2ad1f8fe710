"""Tests for pagination, retries and snapshots. Endpoints, URLs and responses are fake; nothing uses the network."""

from __future__ import annotations

import gzip
import io
import json
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.parse import urlparse

import pytest

from blotter.plans.download import (
    download_snapshots,
    fetch_failure_causes,
    raw_snapshot_roundtrip,
    read_snapshots,
)
from blotter.plans.unknown_fields import keep_unknown_fields
from blotter.quality.drift import paging_drift
from blotter.sources import http
from blotter.sources.endpoints import request_live
from blotter.sources.exports import GZIP_JSON_LINES, JSON_LINES, Export
from tests.helpers import (
    record,
    row_counts,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)

REQUEST = {
    "url": "https://feed.invalid/r.json?$order=id",
    "page_limit": http.PAGE_SIZE,
    "page_offset": 2000,
}


def make_fake_transport(num_records, failures=()):
    """Return a transport that serves ``num_records`` numbered records, failing at the given (offset, attempt) pairs."""

    def transport(request, attempt):
        offset = request["page_offset"]
        if (offset, attempt) in failures:
            return 200, '{"error": true}'
        return 200, json.dumps(
            [
                {"uniqueid": n}
                for n in range(num_records)[offset : offset + request["page_limit"]]
            ]
        )

    return transport


def download(spark, folder, transport, cap=None):
    responses_df = request_live(
        spark,
        ["https://feed.invalid"],
        page_size=10,
        cap=cap,
        connections=2,
        transport=transport,
    )
    (pull,) = download_snapshots(responses_df, str(folder), cap)
    return (
        pull,
        responses_df,
        collect_sorted_rows(
            read_snapshots(spark, str(folder)), "record_pos", "uniqueid"
        ),
    )


@pytest.mark.parametrize("size", [0, 20, 115])
def test_downloads_all_records_in_order_when_feed_size_is_unknown(
    spark, tmp_path, size
):
    pull, responses_df, records = download(
        spark, tmp_path, make_fake_transport(size, failures={(10, 1), (10, 2)})
    )
    assert pull.error is None
    assert records == [(n, str(n)) for n in range(size)]
    assert responses_df.filter(f"page_offset > {size}").count() <= 1


def test_pagination_stops_at_record_cap(spark, tmp_path):
    _, responses_df, records = download(
        spark, tmp_path, make_fake_transport(10**6), cap=32
    )
    assert records == [(n, str(n)) for n in range(32)]
    assert collect_sorted_rows(responses_df, "page_offset") == [
        (0,),
        (10,),
        (20,),
        (30,),
    ]


@pytest.mark.parametrize("option", ["cap", "page_size"])
def test_rejects_zero_cap_or_page_size_before_any_request(spark, option):
    with pytest.raises(ValueError, match="at least 1"):
        request_live(
            spark,
            ["https://feed.invalid"],
            transport=make_fake_transport(1),
            **{option: 0},
        )


def test_pull_fails_after_three_attempts_and_reports_offset_and_cause(
    spark, tmp_path, caplog
):
    pull, _, records = download(
        spark, tmp_path, make_fake_transport(50, failures={(20, 1), (20, 2), (20, 3)})
    )
    assert "offset 20 of source 1 (not_a_record_list, status 200)" in pull.error
    assert "had to repeat 2 page requests" in caplog.text
    assert not records
    assert not list(tmp_path.iterdir())


def test_snapshot_is_replaced_only_when_its_pull_completes(spark, tmp_path):
    def download_pulls(bodies):
        responses = [
            (pull, pull, 1, 0, 10, 1, datetime(2025, 1, 1), 200, body)
            for pull, body in bodies.items()
        ]
        download_snapshots(make_table_df(spark, "feed_pages", responses), str(tmp_path))

    download_pulls(dict.fromkeys((1, 2, 3, 4), '[{"beat": "old"}]'))
    download_pulls({1: '[{"beat": "new"}]', 2: "[{", 3: "[]"})
    assert collect_sorted_rows(
        read_snapshots(spark, str(tmp_path)), "pull_id", "beat"
    ) == [(1, "new"), (2, "old"), (4, "old")]


@pytest.fixture
def wire(monkeypatch):
    """Mock the network: serve the queued ``outcomes`` and record connections, requests and backoff delays."""
    network = SimpleNamespace(outcomes=[], connections=[], requests=[], waits=[])

    def get_response(*_, **__):
        if isinstance(outcome := network.outcomes.pop(0), Exception):
            raise outcome
        response = io.BytesIO('[{"precinct": "Étang"}]'.encode())
        response.status = outcome
        return response

    def connect(host, timeout):
        network.connections.append((host, timeout))
        request = Mock(
            side_effect=lambda _, target, headers: network.requests.append(target)
        )
        return SimpleNamespace(request=request, getresponse=get_response, close=Mock())

    for name, stub in {
        "HTTPSConnection": connect,
        "urlopen": get_response,
        "getproxies": dict,
    }.items():
        monkeypatch.setattr(http, name, stub)
    monkeypatch.setattr(http, "sleep", network.waits.append)
    return network


def test_http_requests_use_timeout_and_retry_with_backoff(wire):
    wire.outcomes += TimeoutError(), 503, 200
    responses = list(http.fetch_with_retries(REQUEST, http.HttpTransport()))
    assert [(resp["http_status"], resp["records"]) for resp in responses] == [
        (None, None),
        (503, None),
        (200, 1),
    ]
    assert wire.requests == ["/r.json?$order=id&%24limit=1000&%24offset=2000"] * 3
    assert (set(wire.connections), wire.waits) == ({("feed.invalid", 30)}, [2, 4])


def test_transport_reuses_connection_and_follows_redirects(wire):
    wire.outcomes += 200, 200, 301, 200, 302, HTTPError("", 404, "gone", {}, None)
    transport = http.HttpTransport()
    assert [transport(REQUEST, 1)[0] for _ in range(4)] == [200, 200, 200, 404]
    assert len(wire.connections) == 1


def test_order_option_is_added_to_request_url(spark):
    responses_df = request_live(
        spark,
        ["https://feed.invalid"],
        order=":id",
        transport=lambda req, _: (400, req["url"]),
    )
    assert set(collect_sorted_rows(responses_df, "body")) == {
        ("https://feed.invalid?%24order=%3Aid",)
    }


def write_response_log(tmp_path, responses):
    """Write (pull, offset, attempt, status, body) responses with a page size of two and return the data directory."""
    rows = [
        (n, pull, 1, offset, 2, attempt, datetime(2025, 1, 1), status, body)
        for n, (pull, offset, attempt, status, body) in enumerate(responses)
    ]
    return write_tables(tmp_path, feed_pages=rows)


def test_classifies_failure_cause_of_each_request(spark, tmp_path):
    responses = [
        (1, 0, 1, 200, "[{"),
        (1, 0, 2, 200, "{}"),
        (1, 0, 3, 200, "[{}, {}]"),
        (1, 2, 2, 503, "[]"),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            fetch_failure_causes(spark, write_response_log(tmp_path, responses))
        )
    ] == [
        (0, 1, 200, "malformed", 2, True),
        (0, 2, 200, "not_a_record_list", 4, True),
        (2, 1, None, "no_answer", 2, False),
        (2, 2, 503, "http_error", 4, False),
        (2, 3, None, "no_answer", 0, False),
    ]


def test_checkpoint_preserves_unknown_fields_with_original_names(spark, tmp_path):
    extra = r'"Precinct": " x ", "a.b`": 1, "a.b`": 1.50, "geo": {"z": [1e400, "é"], "a": null}, "none": "", "": true'
    responses = [
        (1, 0, 1, 200, f'[{{"uniqueid": "", {extra}}}]'),
        (2, 0, 1, 200, '[{"uniqueid": "b"}]'),
    ]
    assert collect_sorted_rows(
        keep_unknown_fields(
            spark,
            write_response_log(tmp_path, [*responses, (3, 0, 1, 200, '[{"x": 1}]')]),
        )
    ) == [
        (1, "", "", "true"),
        (1, "", "Precinct", " x "),
        (1, "", "a.b`", "1.50"),
        (1, "", "geo", '{"z":[1e400,"é"],"a":null}'),
        (2, "b", None, None),
    ]


def test_paging_drift_distinguishes_repeated_skipped_and_withdrawn_keys(
    spark, tmp_path
):
    pages = {
        (1, 0): "ab",
        (1, 2): "a",
        (2, 0): "",
        (3, 0): "bb",
        (4, 0): "",
        (5, 0): "a",
    }
    responses = [
        (*page, 1, 200, json.dumps([{"uniqueid": key} for key in keys]))
        for page, keys in pages.items()
    ]
    assert collect_sorted_rows(
        paging_drift(spark, write_response_log(tmp_path, responses)).drop("source_id")
    ) == [
        (1, "a", "repeated", 2, None),
        (2, "a", "skipped", 0, 1),
        (2, "b", "withdrawn", 0, 1),
        (4, "a", "skipped", 0, 1),
    ]


def test_snapshot_is_compressed_as_standard_gzip_json_lines(spark, tmp_path):
    feed = [
        {"feed_seq": n, **record(f"{n:05d}", precinct="Étang")} for n in range(2000)
    ]
    with row_counts(spark) as metrics:
        (file,) = raw_snapshot_roundtrip(
            spark, write_tables(tmp_path, feed_records=feed)
        ).inputFiles()
    assert 0 < metrics["written_bytes"] < len(json.dumps(feed)) / 4
    with gzip.open(urlparse(file).path, "rt", encoding="utf-8") as lines:
        assert list(map(json.loads, lines)) == feed


def test_gzip_export_reads_uncompressed_snapshot(spark, tmp_path):
    feed_df = make_table_df(spark, "feed_records", [{"feed_seq": 0, **record("a")}])
    Export(spark, str(tmp_path), JSON_LINES).write(feed_df)
    assert collect_sorted_rows(
        Export(spark, str(tmp_path), GZIP_JSON_LINES).read(feed_df.schema)
    ) == collect_sorted_rows(feed_df)
