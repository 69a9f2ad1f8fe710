"""Tests for facet filters (default, cleared, explicit), chart ordering, predicate pushdown and column pruning."""

from __future__ import annotations

import pytest

from blotter.dashboard.explorer import filter_facets
from blotter.dashboard.filters import CLEARED, Selection
from blotter.dashboard.widgets import count_by_hour, count_by_precinct, count_by_year
from tests.helpers import (
    LOOKUP_ROWS,
    make_fact_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

RECORDS = {
    "complete": {},
    "undated": {"incident_year": None},
    "unplaced": {"precinct_id": None},
    "dangling": {"precinct_id": 3},
    "female": {"gender_id": 2, "incident_year": 2016},
    "untyped": {"type_id": 4},
}


def get_filtered_keys(spark, folder, records, selection):
    rows = make_fact_rows(
        {"uniqueid": key, **columns} for key, columns in records.items()
    )
    filtered_df = filter_facets(
        spark, write_tables(folder, incidents=rows, **LOOKUP_ROWS), selection
    )
    return {key for (key,) in collect_sorted_rows(filtered_df, "uniqueid")}


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), {"complete", "female"}),
        (Selection(precincts=CLEARED), {"complete", "female", "unplaced", "dangling"}),
        (Selection(genders=["Female", "male"]), {"female"}),
        (Selection(years=(-1, 2016)), {"undated", "female"}),
        (Selection(years=(2017, 2020)), set()),
    ],
)
def test_filters_by_default_cleared_and_explicit_facets(
    spark, tmp_path, selection, expected
):
    assert get_filtered_keys(spark, tmp_path, RECORDS, selection) == expected


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        (
            {
                "a": {"gender_id": None},
                "b": {"gender_id": 9},
                "untyped": {"type_id": 4},
            },
            {"a", "b"},
        ),
        ({"a": {"gender_id": None}, "b": {"race_id": None}}, set()),
        ({"undated": {"incident_year": None}}, set()),
        (
            {
                "a": {},
                "ancient": {"incident_year": -5},
                "undated": {"incident_year": None},
            },
            {"a", "ancient", "undated"},
        ),
    ],
)
def test_default_filters_are_derived_from_data(spark, tmp_path, records, expected):
    assert get_filtered_keys(spark, tmp_path, records, Selection()) == expected


def test_chart_rows_are_sorted(spark, sample_dir):
    hours = [row.hour_of_day for row in count_by_hour(spark, sample_dir).collect()]
    precincts = [
        (-row["count"], row.precinct_name)
        for row in count_by_precinct(spark, sample_dir).collect()
    ]
    assert (hours, precincts) == (sorted(hours), sorted(precincts))


def test_chart_uses_column_pruning_predicate_pushdown_and_broadcast_joins(
    spark, sample_dir
):
    plan = get_physical_plan(
        count_by_year(spark, sample_dir, Selection(years=(2018, 2020)))
    )
    assert "GreaterThanOrEqual(incident_year,2018)" in plan
    assert "uniqueid" not in plan
    assert "sector" not in plan
    assert "SortMergeJoin" not in plan
