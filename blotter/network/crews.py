"""The officer network, represented as a bipartite graph of officers and crews.

A *crew* is the set of officers involved in an incident. Values propagate from officers to crews and back,
so a crew of n officers needs n membership rows instead of O(n^2) pairwise edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from blotter.functions.aggregates import set_fingerprint
from blotter.functions.records import known
from blotter.operators.pairs import pairs_within_groups
from blotter.operators.skew import SkewedGroups
from blotter.schemas import FACTS
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import Tables, open_tables

OFFICER, CREW = "officer_id", "crew"


def get_officer_incident_records(tables: Tables) -> DataFrame:
    """Return the fact records that have both a known officer and a known incident."""
    return tables[FACTS].filter(known(OFFICER, "incident_num"))


def build_crew_memberships(records: DataFrame) -> MaterializedFrame:
    """Build one row per officer and crew of two or more, with the crew's ``size`` and incident count (``times``).

    Incidents with identical sets of officers are deduplicated into one crew.
    """
    incident_officers = records.select(col("incident_num").alias(CREW), OFFICER)
    memberships = incident_officers.distinct()
    crews = (
        memberships.groupBy(CREW)
        .agg(count("*").alias("size"), set_fingerprint(OFFICER).alias("members"))
        .filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min(CREW).alias(CREW), count("*").alias("times"))
        .drop("members")
    )
    return save(
        SkewedGroups(incident_officers, [CREW]).join(memberships, crews, OFFICER)
    )


def co_officer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of officers who share an incident, with their shared incident count and Jaccard similarity.

    The output is quadratic in the size of the largest crew; the other network reports avoid building it.
    """
    records = get_officer_incident_records(open_tables(spark, data_dir))
    memberships = build_crew_memberships(records)
    pairs = pairs_within_groups(memberships.rows, [CREW, "times"], OFFICER, "size")
    pairs = pairs.groupBy("a", "b").agg(F.sum("times").alias("shared_incidents"))
    incident_counts = records.groupBy(OFFICER).agg(
        count_distinct("incident_num").alias("load")
    )
    pairs = SkewedGroups(memberships.rows, [OFFICER], memberships.count).join_ends(
        pairs, incident_counts
    )
    jaccard = "shared_incidents / (load_a + load_b - shared_incidents) AS overlap"
    return pairs.selectExpr(
        "a AS officer_a", "b AS officer_b", "shared_incidents", jaccard
    )
