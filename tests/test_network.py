"""Tests comparing the network reports with brute-force results computed on explicit edges."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from blotter.network.centrality import officer_centrality
from blotter.network.communities import officer_communities
from blotter.network.crews import get_officer_incident_records, build_crew_memberships
from blotter.network.exposure import officer_exposure_hops
from blotter.network.groups import linked_incidents, officer_groups
from blotter.network.partners import count_partners
from blotter.operators.components import connected_components
from blotter.sources.store import open_tables
from tests.helpers import (
    LOOKUP_ROWS,
    make_fact_rows,
    row_counts,
    collect_sorted_rows,
    write_tables,
)


def make_incident_records(crews):
    return [
        {"incident_num": str(n), "officer_id": str(officer)}
        for n, crew in enumerate(crews)
        for officer in crew
    ]


@pytest.fixture(scope="module")
def records():
    """Fact rows with sparse small crews, overlapping large crews, a repeated crew, a chain, isolated nodes and missing IDs."""
    rng = Random(1)
    crews = [rng.choices(range(120), k=rng.choice([1, 2, 2, 3])) for _ in range(45)]
    crews += [
        range(60, 100),
        range(90, 130),
        *[[1, 2, "01"]] * 3,
        *([n, n + 1] for n in range(200, 205)),
    ]
    crews += [["", "None", 300], [301, "None"]]
    rows = make_incident_records(crews) + [
        {"incident_num": "None", "officer_id": officer}
        for officer in ("300", "301", "302")
    ]
    for row in rows:
        row["subject_id"] = rng.choice(
            ["None", "None", str(rng.randrange(150)), str(rng.randrange(4))]
        )
        if row["officer_id"] in ("61", "129", "200", "204"):
            row.update(type_id=3, incident_year=2024)
        else:
            row.update(
                rng.choice([{"type_id": 3}, {"type_id": 4}, {"incident_year": 2024}])
            )
    return make_fact_rows(rows)


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("network"), incidents=records, **LOOKUP_ROWS
    )


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def build_weighted_adjacency(records, node_col="officer_id", group_col="incident_num"):
    """Map each node to its neighbours, weighted by the number of ``group_col`` values they share."""
    graph = {
        row[node_col]: Counter()
        for row in records
        if "None" not in (row[node_col], row["incident_num"])
    }
    groups = defaultdict(set)
    for row in records:
        if "None" not in (row[node_col], row[group_col]):
            groups[row[group_col]].add(row[node_col])
    for group in groups.values():
        for src, dst in permutations(group, 2):
            graph[src][dst] += 1
    return graph


def shortest_path_lengths(graph, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_officer_groups(session, records, data_dir):
    graph = build_weighted_adjacency(records)
    components = {officer: shortest_path_lengths(graph, officer) for officer in graph}
    expected = [
        (officer, min(component), len(component))
        for officer, component in components.items()
    ]
    assert collect_sorted_rows(officer_groups(session, data_dir)) == sorted(expected)


def test_linked_incidents(session, records, data_dir):
    graph = build_weighted_adjacency(records, "incident_num", "subject_id")
    expected = []
    for incident in graph:
        component = shortest_path_lengths(graph, incident)
        subjects = {
            row["subject_id"] for row in records if row["incident_num"] in component
        } - {"None"}
        expected.append((incident, min(component), len(component), len(subjects)))
    assert collect_sorted_rows(linked_incidents(session, data_dir)) == sorted(expected)


def test_two_long_chains_are_two_components(spark):
    components_df = connected_components(
        spark.range(4000).selectExpr("string(id) AS a", "string(id + 2) AS b")
    )
    sizes_df = components_df.groupBy(
        "component", (components_df.node.cast("int") % 2).alias("chain")
    ).count()
    assert collect_sorted_rows(sizes_df, "chain", "count") == [(0, 2001), (1, 2001)]
    assert sizes_df.select("component").distinct().count() == 2


def test_exposure_hops(session, records, data_dir):
    graph = build_weighted_adjacency(records)
    hops_by_source = {
        source: shortest_path_lengths(graph, source)
        for source in ("61", "129", "200", "204")
    }
    expected = []
    for officer in sorted(graph):
        candidates = [
            (hops[officer], source)
            for source, hops in hops_by_source.items()
            if officer in hops
        ]
        expected.append((officer, *min(candidates, default=(None, None))))
    assert collect_sorted_rows(officer_exposure_hops(session, data_dir)) == expected


@pytest.mark.parametrize(
    ("session", "iterations"),
    [("spark", 20), ("strained_spark", 3)],
    indirect=["session"],
)
def test_centrality(session, records, data_dir, iterations):
    graph = {
        officer: partners
        for officer, partners in build_weighted_adjacency(records).items()
        if partners
    }
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        contribs = {
            officer: scores[officer] / graph[officer].total() for officer in graph
        }
        incoming = {
            officer: sum(
                contribs[src] * weight for src, weight in graph[officer].items()
            )
            for officer in graph
        }
        scores = {
            officer: 0.15 / len(graph) + 0.85 * incoming[officer] for officer in graph
        }
    expected = [
        (
            node,
            len(graph[node]),
            graph[node].total(),
            pytest.approx(scores[node], rel=1e-10),
        )
        for node in sorted(graph)
    ]
    assert (
        collect_sorted_rows(officer_centrality(session, data_dir, iterations))
        == expected
    )


def test_partner_counts_for_overlapping_large_crews_are_exact_without_materializing_pairs(
    session, tmp_path
):
    rng = Random(5)
    records = make_fact_rows(
        make_incident_records(rng.sample(range(900), 300) for _ in range(16))
    )
    memberships_df = build_crew_memberships(
        get_officer_incident_records(
            open_tables(session, write_tables(tmp_path, incidents=records))
        )
    )
    with row_counts(session) as metrics:
        partner_counts = collect_sorted_rows(count_partners(memberships_df))
    assert partner_counts == sorted(
        (officer, len(partners))
        for officer, partners in build_weighted_adjacency(records).items()
    )
    assert metrics["written"] < len(records)
    assert metrics["shuffled"] < sum(count for _, count in partner_counts) / 6


@pytest.mark.parametrize("outings", [2, 60])
def test_adding_one_officer_to_large_crew_does_not_change_communities(
    spark, tmp_path, outings
):
    squads = [range(start, start + 8) for start in range(100, 132, 8)]
    assignments = []
    for size in (32, 33):
        rows = make_fact_rows(
            make_incident_records(squads * 10 + [range(100, 100 + size)] * outings)
        )
        communities_df = officer_communities(
            spark, write_tables(tmp_path / str(size), incidents=rows)
        )
        assignments.append(
            collect_sorted_rows(
                communities_df.filter("officer_id < '132'"),
                "officer_id",
                "community_id",
            )
        )
    assert assignments[0] == assignments[1]


def test_community_detection_recovers_squads_despite_large_crews_and_noise_edges(
    session, tmp_path
):
    rng = Random(2)
    squads = [range(start, start + 8) for start in range(100, 180, 8)]
    crews = [
        rng.sample(squad, rng.choice([2, 2, 3, 4]))
        for squad in squads
        for _ in range(25)
    ]
    crews += [rng.sample(range(100, 180), size) for size in [60] * 3 + [2] * 12] + [
        [999]
    ]
    communities_df = officer_communities(
        session,
        write_tables(tmp_path, incidents=make_fact_rows(make_incident_records(crews))),
    )
    expected = [
        (str(officer), str(squad[0]), 8) for squad in squads for officer in squad
    ] + [("999", "999", 1)]
    assert collect_sorted_rows(communities_df) == expected


@pytest.mark.parametrize(
    "query",
    [
        officer_groups,
        linked_incidents,
        officer_exposure_hops,
        officer_centrality,
        officer_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
