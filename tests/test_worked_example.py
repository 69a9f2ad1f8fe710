"""End-to-end tests from raw feed to dashboard, using eight synthetic records and hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest

from blotter.dashboard.explorer import star_join
from blotter.dashboard.figures import kpis_by_selection
from blotter.dashboard.filters import CLEARED, Selection
from blotter.plans.clean import FeedCheck, check_feed
from blotter.plans.load import load_feed
from blotter.quality.integrity import check_star_integrity
from blotter.sources.store import create_temp_store
from tests.helpers import make_raw_feed, collect_sorted_rows

HOLD = "Level 1 - Hold"
SPRAY = "Level 2 - Spray"
OUTSIDE = "Out of Jurisdiction"
PACIFIC = "Native Hawaiian/Other Pacific Islander"

# One list per column. The last record duplicates the first record's key.
FEED = {
    "uniqueid": ["u1", "u2", "u3", "u4", "u5", "u6", "u7", "u1"],
    "incident_num": ["100", "100", "101", "102", "103", "104", "105", "999"],
    "incident_type": [
        HOLD,
        SPRAY,
        "level3 - Shot",
        "Unclassified",
        f" {HOLD} ",
        HOLD,
        None,
        "Level 3 - Injury",
    ],
    "occured_date_time": [
        "2016-01-08T00:13:00.000",
        "2016-01-08T00:13:59.000",
        "2020-02-29T23:59:00.000",
        "2021-03-14T02:30:00.000",
        "not-a-date",
        "2019-12-31T12:00:00.000",
        "2019-07-04T18:05:00.000",
        "2022-01-01T00:00:00.000",
    ],
    "precinct": [
        "Southwest",
        " west ",
        "OOJ",
        "ooj",
        "North",
        "-",
        "south-west",
        "East",
    ],
    "sector": [
        "ALDER",
        " heron ",
        "OOJ",
        "OUT OF JURISDICTION",
        "-",
        None,
        "\tO'NEIL\n",
        "FLINT",
    ],
    "beat": ["F3", " D2 ", "99", "f3", "-", "", None, "B1"],
    "officer_id": ["17", "22", "007", "17", "17", None, "22", "1"],
    "subject_id": ["48", "49", "42", "43", "44", "45", "46", "1"],
    "subject_race": [
        "White",
        "Nat Hawaiian/Oth Pac Islander",
        "",
        "-",
        None,
        "White",
        "Not Specified",
        "Asian",
    ],
    "subject_gender": ["Male", "-", "", "male", "Female", "Male", None, "X"],
}
EXPECTED_VIEW = {
    "uniqueid": ["u1", "u2", "u3", "u4", "u5", "u6", "u7"],
    "incident_num": ["100", "100", "101", "102", "103", "104", "105"],
    "type_name": [HOLD, SPRAY, "level3 - Shot", "Unclassified", HOLD, HOLD, "None"],
    "force_level": [1, 2, 3, 0, 1, 1, 0],
    "incident_date": [
        date(2016, 1, 8),
        date(2016, 1, 8),
        date(2020, 2, 29),
        date(2021, 3, 14),
        None,
        date(2019, 12, 31),
        date(2019, 7, 4),
    ],
    "incident_time": ["00:13", "00:13", "23:59", "02:30", None, "12:00", "18:05"],
    "incident_year": [2016, 2016, 2020, 2021, None, 2019, 2019],
    "day_of_week": [
        "Friday",
        "Friday",
        "Saturday",
        "Sunday",
        None,
        "Tuesday",
        "Thursday",
    ],
    "hour_of_day": [0, 0, 23, 2, None, 12, 18],
    "precinct_name": ["Southwest", "West", OUTSIDE, "Ooj", "North", None, "South-West"],
    "sector_name": ["Alder", "Heron", OUTSIDE, OUTSIDE, None, None, "O'Neil"],
    "beat": ["F3", "D2", None, "f3", None, None, None],
    "officer_id": ["17", "22", "007", "17", "17", "None", "22"],
    "subject_id": ["48", "49", "42", "43", "44", "45", "46"],
    "race_name": [
        "White",
        PACIFIC,
        "Not Specified",
        "-",
        "Not Specified",
        "White",
        "Not Specified",
    ],
    "gender_name": ["Male", "Unknown", "Unknown", "male", "Female", "Male", None],
}
LOOKUP_NAMES = {
    "incident_types": [HOLD, SPRAY, "level3 - Shot", "Unclassified", "None"],
    "precincts": ["Southwest", "West", OUTSIDE, "Ooj", "North", "South-West"],
    "sectors": ["Alder", "Heron", OUTSIDE, "O'Neil"],
    "races": ["White", PACIFIC, "Not Specified", "-"],
    "genders": ["Male", "Unknown", "male", "Female"],
}


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_feed(
        spark, [dict(zip(FEED, values)) for values in zip(*FEED.values())]
    )


@pytest.fixture(scope="module")
def store(spark, raw):
    store = create_temp_store(spark)
    load_feed(store, raw)
    return store


def test_feed_validation_includes_duplicate_records(raw):
    assert check_feed(raw) == FeedCheck(
        records=8, null_keys=0, unexpected_genders=["X", "male"]
    )


def test_surrogate_keys_start_at_one_in_first_seen_order_after_deduplication(store):
    for table, names in LOOKUP_NAMES.items():
        assert [row[:2] for row in collect_sorted_rows(store.tables()[table])] == list(
            enumerate(names, start=1)
        )


def test_star_join_matches_expected_view(spark, store):
    assert (
        star_join(spark, store.location).orderBy("uniqueid").toArrow().to_pydict()
        == EXPECTED_VIEW
    )


def test_kpis_match_expected_values_for_each_selection(spark, store):
    selections = {
        "2016": Selection(years=(2016, 2016)),
        "2017": Selection(years=(2017, 2018)),
        "cleared": Selection(None, CLEARED, CLEARED, CLEARED, CLEARED),
        "default": Selection(),
    }
    assert collect_sorted_rows(
        kpis_by_selection(spark, store.location, selections)
    ) == [
        ("2016", 2, 1, 1, 1, 0),
        ("2017", 0, 0, 0, 0, 0),
        ("cleared", 6, 5, 2, 1, 1),
        ("default", 4, 3, 1, 1, 1),
    ]


def test_loaded_star_schema_passes_integrity_checks(spark, store):
    assert (
        collect_sorted_rows(check_star_integrity(spark, store.location), "passed")
        == [(True,)] * 32
    )
