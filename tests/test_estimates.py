"""Tests for sketch accuracy against exact results, sketch merging and deterministic sampling."""

from __future__ import annotations

import re

import pytest

from blotter.reports import estimates
from blotter.reports.estimates import (
    approx_distinct_rollup,
    approx_frequent_values,
    approx_lag_quantiles,
    approx_refresh_size,
)
from blotter.reports.incidents import review_sample
from blotter.session import derive_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    get_physical_plan,
    row_counts,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT ['cell', 'year', 'precinct', 'all'][1 + grouping(incident_year, precinct_name)],
            incident_year, precinct_name, count(*), count(DISTINCT nullif(incident_num, 'None')),
            count(DISTINCT nullif(officer_id, 'None')), count(DISTINCT nullif(subject_id, 'None'))
        FROM incidents JOIN precincts USING (precinct_id) WHERE incident_year IS NOT NULL
        GROUP BY CUBE (incident_year, precinct_name) HAVING count(*) > 0
        """,
    )
    expected = [
        (*row[:4], *(pytest.approx(count, rel=0.05) for count in row[4:]))
        for row in collect_sorted_rows(exact)
    ]
    assert collect_sorted_rows(approx_distinct_rollup(spark, data_dir)) == expected


def test_reports_all_frequent_values_with_counts_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT field, value, count(*), (sum(count(*)) OVER (PARTITION BY field))::BIGINT
        FROM feed_records UNPIVOT (value FOR field IN (incident_num, officer_id, subject_id, beat))
        GROUP BY field, value
        """,
    )
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_frequent_values(spark, data_dir))
    }
    for field, value, count, total in collect_sorted_rows(exact):
        if (field, value) in reported:
            assert count >= 0.004 * total
            assert reported.pop((field, value)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not reported


def test_lag_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    ranks = run_sql(
        data_dir,
        """
        SELECT precinct_name, percentile, records, count(*),
            count(*) FILTER (lag < lag_minutes), count(*) FILTER (lag <= lag_minutes)
        FROM (SELECT precinct_id, floor(epoch(created_at - incident_date::TIMESTAMP) / 60) AS lag FROM incidents)
        JOIN precincts USING (precinct_id) LEFT JOIN quantiles USING (precinct_name)
        WHERE lag IS NOT NULL GROUP BY ALL
        """,
        quantiles=approx_lag_quantiles(spark, data_dir).toArrow(),
    )
    assert [row[1] for row in collect_sorted_rows(ranks)] == [50, 90, 95, 99] * len(
        ranks["precinct_name"].unique()
    )
    for (
        _,
        percentile,
        record_count,
        lag_count,
        below,
        at_or_below,
    ) in collect_sorted_rows(ranks):
        assert record_count == lag_count
        assert below < at_or_below
        assert (
            100 * below / lag_count - 0.5
            <= percentile
            <= 100 * at_or_below / lag_count + 0.5
        )


@pytest.mark.parametrize(
    "query", [approx_frequent_values, approx_lag_quantiles, approx_refresh_size]
)
def test_sketches_are_merged_in_groups_before_final_merge(spark, sample_dir, query):
    exchanges = re.findall(
        r"Arguments: (\w+artition.*), ENSURE_REQUIREMENTS",
        get_physical_plan(query(spark, sample_dir)),
    )
    assert ["merge_group" in exchange for exchange in exchanges] == [True, False]


def test_final_merge_reads_one_sketch_per_group_regardless_of_task_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimates, "MERGE_GROUPS", 3)
    for table in ("feed_records", "incidents"):
        spark.range(0, 200, 1, 20).selectExpr("string(id) AS uniqueid").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    task_per_file_spark = derive_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    )
    with row_counts(spark) as metrics:
        assert collect_sorted_rows(
            approx_refresh_size(task_per_file_spark, str(tmp_path))
        ) == [(200, 200, 0, 200)]
    assert 40 < metrics["shuffled"] <= 40 + 3


def test_review_sample_depends_on_seed_and_not_on_row_order(
    spark, strained_spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["incidents"].reverse()
    sample = collect_sorted_rows(review_sample(spark, awkward_dir))
    assert (
        collect_sorted_rows(
            review_sample(strained_spark, write_tables(tmp_path, **tables))
        )
        == sample
    )
    assert collect_sorted_rows(review_sample(spark, awkward_dir, seed=1)) != sample
