"""Small edge-case tables with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from blotter.functions.dates import WEEKDAYS
from tests.helpers import LOOKUP_ROWS

RAW_VALUES = {
    "incident_num": ["1", "2", "3", "10", "02", "None", "", None],
    "incident_type": [
        *(
            "Level 1 - Hold",
            " Level 2 - Spray\n",
            "level3",
            "Sublevel\xa0010",
            "Level II",
            "Level x, LEVEL 2",
        ),
        *("Level 99999999999999999999", "None", "", "\u3000", None),
    ],
    "occured_date_time": [
        *(f"2021-03-{day:02d}T02:30:00.000" for day in (1, 4, 8, 11, 14, 15, 19)),
        *(
            "2020-02-29 23:59:59.999999999",
            "2019-02-29T10:00",
            "2024-12-31",
            "2025-01-04T00:00",
            "0001-01-01",
        ),
        *(
            "0000-01-01",
            "2021-03-14T24:00",
            "2021-03-14T02:30:00Z",
            "2021-03-14\n",
            "1582-10-10",
            "",
            None,
        ),
    ],
    "precinct": [
        *("Harborside", "HARBORSIDE\x1f", "old kiln", "o'dell 9a"),
        *("OOJ", "ooj", "OUT OF jurisdiction", "-", None),
    ],
    "sector": ["ALDER", "\tüber-weir", "WILLOW_2B", " OOJ ", "", None],
    "beat": ["A11", "a11", " 99", "099", "-", "NULL", 'a,"b"\r\nc\\', None],
    "officer_id": ["1", "1", "1", "01", "2", " 2", None],
    "subject_id": ["7", "7", "8", "", None],
    "subject_race": [
        "White",
        "white ",
        "Nat Hawaiian/Oth Pac Islander\xa0",
        "Métis",
        "-",
        "",
        None,
    ],
    "subject_gender": [
        "Male",
        "Female",
        " male",
        "\U0001f600",
        "\uff38",
        "-",
        "",
        None,
    ],
}
INVALID_JSON_PAYLOADS = [
    None,
    "",
    " ",
    "<html>",
    '{"error": true}',
    '[{"uniqueid": "a"',
    "[null]",
    "[[]]",
    "[] []",
    "null",
    "7",
]

_KEYS = [f"{2020 + n % 2}FR-{n % 4}-{n % 3}-{n}" for n in range(300)]
_EDGE_CASE_KEYS = ["", " ", "2021fr-1-1-7", "2021FR-1-1-7\n"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    return {
        **LOOKUP_ROWS,
        "feed_records": [
            {"feed_seq": seq, **_random_raw_record(rng)}
            for seq in rng.sample(range(-50, 5000), 300)
        ],
        "feed_batches": _random_batches(rng),
        "feed_pages": [
            {"response_id": n, **response}
            for n, response in enumerate(_random_responses(rng))
        ],
        "raw_files": [
            (n * 3, f"{n}.json", text)
            for n, text in enumerate(_random_file_contents(rng))
        ],
        "incidents": [_random_fact(rng, key) for key in ["", *_KEYS[40:]]],
        "update_log": [
            _random_run_log_entry(rng, log_id) for log_id in rng.sample(range(100), 40)
        ],
    }


def _random_raw_record(rng: Random, keyless: float = 0.0) -> dict:
    key = rng.choice(
        rng.choice([_KEYS[:120], _KEYS[:120], _KEYS[:120], _EDGE_CASE_KEYS, _KEYS[7:8]])
    )
    values = {field: rng.choice(choices) for field, choices in RAW_VALUES.items()}
    return {"uniqueid": None if rng.random() < keyless else key, **values}


def _random_timestamp(rng: Random) -> datetime | None:
    """Return None or a timestamp with fractional seconds, often near a DST transition."""
    offset = timedelta(
        days=rng.choice([0, 0, 7, 30, 91]), seconds=rng.uniform(-9e3, 9e3)
    )
    timestamp = datetime(2021, 3, 14, 2) + offset
    return rng.choice([timestamp, timestamp, timestamp, None])


def _random_batches(rng: Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(10**6), 260):
        batch_id = rng.choice([1, 2, 4, 5, 9, 10])
        modified_at = rng.choice(
            [None, *(datetime(2024, 12, batch_id + day) for day in range(6))]
        )
        null_key_rate = (
            0.15
            if batch_id == 2 or (batch_id == 5 and modified_at == datetime(2024, 12, 5))
            else 0.0
        )
        timestamps = {
            "fetched_at": datetime(2025, 1, batch_id + rng.randrange(2), 6),
            "modified_at": modified_at,
        }
        rows.append(
            {
                "arrival_seq": seq,
                "batch_id": batch_id,
                **timestamps,
                **_random_raw_record(rng, null_key_rate),
            }
        )
    return rows + rng.sample(rows, 40)


def _random_json_records(rng: Random, count: int, keyless: float = 0.0) -> str:
    overrides = [
        {},
        {},
        {"officer_id": 12},
        {"Beat": "x", "grid": {"beat": [1, None]}},
        {"flag": False},
        {"flag": "1"},
    ]
    records = [
        {**_random_raw_record(rng, keyless), **rng.choice(overrides)}
        for _ in range(count)
    ]
    sparse_records = [
        {
            name: value
            for name, value in record.items()
            if value is not None or rng.random() < 0.5
        }
        for record in records
    ]
    return json.dumps(
        sparse_records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _random_file_contents(rng: Random) -> list[str | None]:
    payloads = [
        _random_json_records(rng, rng.choice([0, 1, 3, 20]), keyless=0.03)
        for _ in range(25)
    ]
    return rng.sample(
        payloads + payloads[:2] + INVALID_JSON_PAYLOADS,
        len(payloads) + 2 + len(INVALID_JSON_PAYLOADS),
    )


def _random_responses(rng: Random) -> list[dict]:
    """Generate paginated API responses with retries.

    Pull 2 has pages that succeed only after the retry limit, pull 3 has null keys, and pull 5 has no records.
    """
    responses = []
    for pull_id, source_id in (
        (pull_id, source_id) for pull_id in range(1, 6) for source_id in range(4)
    ):
        limit, full_pages = rng.choice([2, 5]), (
            0 if pull_id == 5 else rng.choice([0, 1, 3, 12])
        )
        sizes = [limit + rng.choice([0, 0, 2]) for _ in range(full_pages)] + [
            0 if pull_id == 5 else limit - 1,
            limit,
        ]
        for page, size in enumerate(sizes):
            successful_attempt = rng.choice([1, 1, 1, 2, 3, 4 if pull_id == 2 else 1])
            for attempt in [
                *range(1, successful_attempt + 1),
                successful_attempt,
                successful_attempt + 1,
            ]:
                status = 200
                body = _random_json_records(
                    rng, size, keyless=0.2 if pull_id == 3 else 0.0
                )
                if attempt < successful_attempt:
                    status, body = rng.choice(
                        [
                            (None, None),
                            (400, "[]"),
                            (200, rng.choice(INVALID_JSON_PAYLOADS)),
                        ]
                    )
                request = {
                    "pull_id": pull_id,
                    "source_id": source_id,
                    "page_offset": page * limit,
                    "page_limit": limit,
                }
                requested_at = datetime(2025, 3, 4 + pull_id, 2, rng.randrange(60))
                responses.append(
                    {
                        **request,
                        "attempt": attempt,
                        "requested_at": requested_at,
                        "http_status": status,
                        "body": body,
                    }
                )
    return rng.sample(responses, len(responses))


def _random_fact(rng: Random, key: str) -> dict:
    """Generate a fact row with dates on reporting period boundaries.

    Some foreign keys are orphaned, including ids above the lookup table's maximum.
    """
    day_offsets = [0] * 12 + [
        1,
        1,
        27,
        28,
        30,
        31,
        56,
        57,
        62,
        179,
        180,
        365,
        1100,
        -44000,
    ]
    times = [
        "00:00",
        "00:29",
        "00:30",
        "00:31",
        "01:01",
        "23:59",
        "24:00",
        "1:00",
        "",
        None,
    ]
    return {
        "uniqueid": key,
        "incident_num": rng.choice(
            ["None", "1", str(rng.randrange(60)), str(rng.randrange(200)), ""]
        ),
        "type_id": rng.choice([1, 1, 1, 2, 2, 3, 5, 6]),
        "incident_date": rng.choice(
            [None, *(date(2021, 3, 14) + timedelta(offset) for offset in day_offsets)]
        ),
        "incident_time": rng.choice(times),
        "incident_year": rng.choice([2021, 2021, 2021, 2018, 2024, 1990, 999, None]),
        "day_of_week": rng.choice([*WEEKDAYS, "monday", None]),
        "hour_of_day": rng.choice([0, 5, 6, 10, 21, 22, 23, 24, -1, None]),
        "precinct_id": rng.choice([1, 1, 1, 2, 2, 3, 4, 5, None]),
        "sector_id": rng.choice([1, 2, 3, None]),
        "beat": rng.choice(["A11", "a11", "", " ", "NULL", 'a,"b"\r\nc\\', None]),
        "officer_id": rng.choice(
            ["1", "1", "1", "01", "None", "", str(rng.randrange(40))]
        ),
        "subject_id": rng.choice(["7", "7", "7", "None", "", str(rng.randrange(80))]),
        "race_id": rng.choice([1, 1, 2, 3, 4, 5, 6, None]),
        "gender_id": rng.choice([1, 1, 2, 2, 3, 4, None]),
        "created_at": _random_timestamp(rng),
        "updated_at": _random_timestamp(rng),
    }


def _random_run_log_entry(rng: Random, log_id: int) -> tuple:
    status = rng.choice(["success", "success", "failed", "Success", None])
    return (
        log_id,
        _random_timestamp(rng),
        None,
        1,
        2,
        rng.choice([None, "timed out\nagain"]),
        status,
    )
