"""Connected components of the officer and incident graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from blotter.functions.records import known
from blotter.network.crews import OFFICER, get_officer_incident_records
from blotter.operators.components import assign_member_components
from blotter.operators.skew import SkewedGroups, join_summary
from blotter.schemas import FACTS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables


def officer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group officers transitively connected by shared incidents. The minimum officer id identifies each group."""
    officers = save(
        assign_member_components(
            get_officer_incident_records(open_tables(spark, data_dir)),
            "incident_num",
            OFFICER,
        )
    ).rows
    groups = officers.groupBy("component").agg(
        F.min(OFFICER).alias("group_id"), count("*").alias("group_size")
    )
    return join_summary(officers, groups, ["component"], OFFICER).drop("component")


def linked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents connected by shared subjects into bundles, identified by their minimum incident number.

    Components are computed over subjects, so only the few multi-subject incidents create edges. A catch-all
    subject is then a single node, regardless of how many incidents reference it.
    """
    records = open_tables(spark, data_dir)[FACTS].filter(known("incident_num"))
    subject_records = records.filter(known("subject_id"))
    subjects = save(
        assign_member_components(subject_records, "incident_num", "subject_id")
    ).rows
    min_subject = F.min(when(known("subject_id"), col("subject_id"))).alias(
        "subject_id"
    )
    incidents = save(records.groupBy("incident_num").agg(min_subject))
    with_subject = incidents.rows.filter(isnotnull("subject_id"))
    with_component = SkewedGroups(with_subject, ["subject_id"], incidents.count).join(
        with_subject, subjects, "incident_num"
    )
    bundles = (
        with_component.unionByName(subjects, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("incident_num").alias("bundle_id"),
            count("incident_num").alias("bundle_incidents"),
            count_if(isnull("incident_num")).alias("bundle_subjects"),
        )
    )
    bundled = join_summary(with_component, bundles, ["component"], "incident_num").drop(
        "component", "subject_id"
    )
    singletons = incidents.rows.filter(isnull("subject_id")).selectExpr(
        "incident_num",
        "incident_num AS bundle_id",
        "1L AS bundle_incidents",
        "0L AS bundle_subjects",
    )
    return bundled.unionByName(singletons)
