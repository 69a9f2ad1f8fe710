"""Boundary tests for reports, using synthetic records and hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from blotter.dashboard.figures import dashboard_demographics, dashboard_overview
from blotter.dashboard.summaries import location_rollup
from blotter.dashboard.update_log import refresh_outages
from blotter.quality.changes import record_version_history
from blotter.quality.conflicts import refiled_incidents
from blotter.reports.officers import officer_early_warning, top_officers
from blotter.reports.subjects import repeat_encounters, subject_contact_gaps
from blotter.reports.trends import reporting_lag
from tests.helpers import (
    LOOKUP_ROWS,
    delivery,
    make_fact_rows,
    collect_sorted_rows,
    write_tables,
)

BASE_RECORDS = [
    {"incident_num": "1"},
    {"incident_num": "1", "type_id": 2, "race_id": 2, "gender_id": 2, "beat": None},
    {
        "incident_num": "2",
        "race_id": 2,
        "precinct_id": 2,
        "hour_of_day": 3,
        "day_of_week": "Friday",
    },
    {
        "incident_num": "3",
        "type_id": 5,
        "precinct_id": 2,
        "hour_of_day": None,
        "incident_year": 2020,
    },
    {"incident_num": "hidden by the default filter", "type_id": 3, "gender_id": None},
    {"incident_num": "of an unknown type", "type_id": 4},
]


def day(offset):
    return date(2021, 1, 1) + timedelta(offset)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, records, *columns):
        return collect_sorted_rows(
            query(
                spark,
                write_tables(
                    tmp_path, incidents=make_fact_rows(records), **LOOKUP_ROWS
                ),
            ),
            *columns,
        )

    return run_report


def test_early_warning_lookback_includes_day_179_and_excludes_day_180(report):
    days_by_officer = {"warned": [0, 1, 2, 3, 179], "spared": [0, 1, 2, 3, 180]}
    rows = [
        {"officer_id": officer, "incident_num": str(n), "incident_date": day(n)}
        for officer in days_by_officer
        for n in days_by_officer[officer]
    ]
    rows.append(
        {
            "officer_id": "warned",
            "incident_num": "0",
            "incident_date": day(500),
            "type_id": 2,
        }
    )
    assert report(officer_early_warning, rows) == [("warned", day(179), 5, 1)]


def test_refiled_incidents_match_only_within_30_minutes_including_across_midnight(
    report,
):
    timestamps = [(day(0), "23:45"), (day(1), "00:15"), (day(1), "00:46")]
    rows = [
        {"incident_num": time, "incident_date": incident_date, "incident_time": time}
        for incident_date, time in timestamps
    ]
    assert report(
        refiled_incidents, rows, "incident_a", "incident_b", "minutes_apart"
    ) == [("23:45", "00:15", 30)]


def test_top_officers_includes_ties_at_rank_10_and_excludes_lower_ranks(report):
    incident_counts = dict(zip("abcdefghijkl", [5] + [3] * 8 + [2, 2, 1]))
    rows = [
        {"officer_id": officer, "incident_num": str(n)}
        for officer in incident_counts
        for n in [0, *range(incident_counts[officer])]
    ]
    assert report(top_officers, rows, "officer_id", "place") == list(
        zip("abcdefghijk", [1] + [2] * 8 + [10, 10])
    )


def test_median_lag_is_interpolated_for_even_row_count(report):
    rows = [
        {"incident_date": day(0), "created_at": datetime(2021, 1, 1, 23) + timedelta(n)}
        for n in (7, 8, 31, 90)
    ]
    assert report(reporting_lag, rows) == [(day(0), 4, 1, 2, 4, 34.0, 19.5, 90)]


def test_new_episode_starts_only_when_gap_exceeds_30_days(report):
    rows = [
        {"incident_num": incident_num, "incident_date": day(n)}
        for incident_num, n in (("9", 0), ("10", 0), ("a", 30), ("b", 61))
    ]
    assert report(
        subject_contact_gaps,
        rows,
        "contact_number",
        "previous_incident",
        "gap_days",
        "episode",
    ) == [
        (1, None, None, 1),
        (2, "10", 0, 1),
        (3, "9", 30, 1),
        (4, "a", 31, 2),
    ]


def test_escalation_requires_higher_level_than_previous_encounter(report):
    type_ids = [5, 2, 2, 1, 3]
    rows = [
        {"incident_num": str(n), "incident_date": day(n), "type_id": type_id}
        for n, type_id in enumerate(type_ids)
    ]
    assert report(repeat_encounters, rows) == [("1", "1", 5, day(0), 0, day(4), 3, 2)]


def test_dashboard_overview_figures(report):
    assert report(
        dashboard_overview, BASE_RECORDS, "figure", "position", "label", "n", "share"
    ) == [
        ("hour", 1, "3", 1, None),
        ("hour", 2, "22", 2, None),
        ("kpi", 1, "distinct_incidents", 3, None),
        ("kpi", 2, "level_1", 2, None),
        ("kpi", 3, "level_2", 1, None),
        ("kpi", 4, "level_3", 0, None),
        ("level", 1, "0", 1, 0.25),
        ("level", 2, "1", 2, 0.5),
        ("level", 3, "2", 1, 0.25),
        ("precinct", 1, "Harborside", 2, None),
        ("precinct", 2, "Old Kiln", 2, None),
        ("weekday", 1, "Monday", 3, None),
        ("weekday", 2, "Friday", 1, None),
        ("year", 1, "2020", 1, None),
        ("year", 2, "2021", 3, None),
    ]


def test_dashboard_demographics_figures(report):
    assert report(dashboard_demographics, BASE_RECORDS) == [
        ("gender", 1, "Female", None, 1),
        ("gender", 2, "Male", None, 3),
        ("gender_level", 1, "Female", 2, 1),
        ("gender_level", 2, "Male", 0, 1),
        ("gender_level", 3, "Male", 1, 2),
        ("race", 1, "Black", None, 2),
        ("race", 2, "White", None, 2),
        ("race_level", 1, "Black", 1, 1),
        ("race_level", 2, "Black", 2, 1),
        ("race_level", 3, "White", 0, 1),
        ("race_level", 4, "White", 1, 1),
    ]


def test_rollup_distinguishes_null_beat_from_subtotal(report):
    assert report(
        location_rollup,
        BASE_RECORDS[:2],
        "depth",
        "beat",
        "records",
        "serious_records",
        "share_of_parent",
    ) == [
        *((depth, None, 2, 1, 1.0) for depth in range(3)),
        (3, "A11", 1, 0, 0.5),
        (3, None, 1, 1, 0.5),
    ]


def test_version_history_tracks_reverted_values_and_ignores_formatting_changes(
    spark, tmp_path
):
    raw_precincts = enumerate(["west", " WEST", "east", "west"], start=1)
    batches = [
        delivery(batch_id, batch_id, "a", precinct=precinct)
        for batch_id, precinct in raw_precincts
    ]
    history_df = record_version_history(
        spark, write_tables(tmp_path, feed_batches=batches)
    )
    assert collect_sorted_rows(
        history_df, "version", "batch_id", "precinct", "valid_to"
    ) == [
        (1, 1, "West", datetime(2025, 1, 3, 6)),
        (2, 3, "East", datetime(2025, 1, 4, 6)),
        (3, 4, "West", None),
    ]


def test_outage_duration_is_measured_between_successful_refreshes(spark, tmp_path):
    statuses = {1: "success", 4: "failed", 5: None, 9: "success", 10: "failed"}
    log_rows = [
        (n, datetime(2025, 1, 1, n), 0, 0, 0, f"error {n}", status)
        for n, status in statuses.items()
    ]
    outages_df = refresh_outages(
        spark, write_tables(tmp_path, update_log=log_rows)
    ).drop("last_good_at", "recovered_at")
    assert collect_sorted_rows(outages_df) == [
        (4, 5, 2, "error 4", 8 * 3600),
        (10, 10, 1, "error 10", None),
    ]
