"""HTTP page fetching with retries. This module runs on executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from time import sleep
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import getproxies, urlopen

import pyarrow as pa

# The feed's pagination settings: query parameter names, page size, timeout and backoff before each retry.
LIMIT_PARAMETER = "$limit"
OFFSET_PARAMETER = "$offset"
ORDER_PARAMETER = "$order"
PAGE_SIZE = 1000
TIMEOUT_SECONDS = 30
RETRY_BACKOFF_SECONDS = (2, 4)

MAX_ATTEMPTS = len(RETRY_BACKOFF_SECONDS) + 1
FIRST_ERROR_STATUS = 400

_REDIRECTS = range(300, FIRST_ERROR_STATUS)
_HEADERS = {"Accept": "application/json", "User-Agent": "blotter"}

Request = dict[str, Any]
Response = tuple[int | None, str | None]

# Makes one request attempt and returns the status and body. If there is no response, the status is None
# and the body may describe the error.
Transport = Callable[[Request, int], Response]


class HttpTransport:
    """Transport for live endpoints. Each task gets its own copy with a persistent connection."""

    def __init__(self):
        self._origin: tuple[str, str] | None = None
        self._connection: HTTPConnection | None = None

    def __call__(self, request: Request, attempt: int) -> Response:
        """GET a page from the request's ``url``, first backing off if this is a retry."""
        if attempt > 1:
            self.close()
            sleep(RETRY_BACKOFF_SECONDS[attempt - 2])
        page_params = {
            LIMIT_PARAMETER: request["page_limit"],
            OFFSET_PARAMETER: request["page_offset"],
        }
        try:
            status, body = self._get(with_parameters(request["url"], page_params))
        except HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException) as exc:
            self.close()
            return None, repr(exc)
        return status, body.decode("utf-8-sig", errors="replace")

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._origin = self._connection = None

    def _get(self, url: str) -> tuple[int, bytes]:
        """Send a GET over the persistent connection, falling back to ``urlopen`` for proxies and redirects."""
        parsed = urlsplit(url)
        if parsed.scheme in ("http", "https") and parsed.scheme not in getproxies():
            if self._origin != parsed[:2]:
                self.close()
                connection_cls = (
                    HTTPSConnection if parsed.scheme == "https" else HTTPConnection
                )
                self._origin, self._connection = parsed[:2], connection_cls(
                    parsed.netloc, timeout=TIMEOUT_SECONDS
                )
            self._connection.request(
                "GET", f"{parsed.path or '/'}?{parsed.query}", headers=_HEADERS
            )
            response = self._connection.getresponse()
            body = response.read()
            if response.status not in _REDIRECTS:
                return response.status, body
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()


def with_parameters(url: str, parameters: dict[str, Any]) -> str:
    return url + ("&" if "?" in url else "?") + urlencode(parameters)


def from_recording(request: Request, attempt: int) -> Response:
    """Return this attempt's response from the request's ``recording``, preferring the first valid one."""
    responses = [
        (row["http_status"], row["body"])
        for row in request["recording"] or ()
        if row["attempt"] == attempt
    ]
    valid = (
        response
        for response in responses
        if len(responses) > 1 and count_records(*response) is not None
    )
    return next(valid, responses[0] if responses else (None, None))


def count_records(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a valid response, or None if the request should be retried."""
    if status is None or status >= FIRST_ERROR_STATUS or body is None:
        return None
    try:
        page = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    is_record_list = isinstance(page, list) and all(
        isinstance(record, dict) for record in page
    )
    return len(page) if is_record_list else None


def fetch_with_retries(
    request: Request, transport: Transport
) -> Iterator[dict[str, Any]]:
    """Request a page until the response is valid or retries are exhausted, yielding one log row per attempt."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        requested_at = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        status, body = transport(request, attempt)
        record_count = count_records(status, body)
        response = {
            "requested_at": requested_at,
            "http_status": status,
            "body": body,
            "records": record_count,
        }
        yield {**request, "response_id": attempt, "attempt": attempt, **response}
        if record_count is not None:
            return


def answer_requests(
    transport: Transport, schema: pa.Schema, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch one partition's pages sequentially. Requests must be sorted by download and offset.

    A partial or failed page ends its download, so that download's remaining pages in the partition are skipped.
    """
    finished_key = None
    for batch in requests:
        for index in range(batch.num_rows):
            (request,) = batch.slice(index, 1).to_pylist()
            download_key = request["pull_id"], request["source_id"]
            if download_key != finished_key:
                responses = list(fetch_with_retries(request, transport))
                if (responses[-1]["records"] or 0) < request["page_limit"]:
                    finished_key = download_key
                yield pa.RecordBatch.from_pylist(responses, schema)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
