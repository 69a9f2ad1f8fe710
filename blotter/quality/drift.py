"""Detect records duplicated or skipped by unordered pagination, or no longer published by an endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lag, lead

from blotter.operators.paging import choose_pages, extract_page_records, parse_responses
from blotter.operators.skew import join_saved
from blotter.schemas import DOWNLOAD_KEYS, KEY
from blotter.sources.scratch import save
from blotter.sources.store import open_tables


def paging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that were ``repeated``, ``skipped`` or newly ``withdrawn`` in each complete download.

    Downloads are numbered per source, so missing keys show up as gaps in a key's download numbers.
    The windows process one row per pull, regardless of how often a download repeats a key.
    """
    responses_df = parse_responses(open_tables(spark, data_dir)["feed_pages"])
    pages_df = save(choose_pages(responses_df)).rows
    by_source = Window.partitionBy("source_id")
    numbering = count("*").over(by_source.orderBy("pull_id")).alias("number"), count(
        "*"
    ).over(by_source).alias("last")
    downloads_df = save(
        pages_df.filter("is_last").select(*DOWNLOAD_KEYS, *numbering)
    ).rows

    counts_df = (
        extract_page_records(responses_df, pages_df)
        .dropna(subset=KEY)
        .groupBy(*DOWNLOAD_KEYS, KEY)
        .agg(count("*").alias("copies"))
    )
    by_key = Window.partitionBy("source_id", KEY).orderBy("number")
    occurrences_df = join_saved(
        counts_df, downloads_df, DOWNLOAD_KEYS, KEY
    ).withColumns(
        {
            "earlier_pull": lag("pull_id").over(by_key),
            "next": lead("number").over(by_key),
        }
    )
    start = "if(copies > 1, number, number + 1)"
    end = "coalesce(next - 1, least(number + 1, last))"
    affected_df = occurrences_df.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({start}, {end})) AS at"
    )
    problems_df = affected_df.selectExpr(
        "source_id",
        "at AS number",
        KEY,
        "CASE WHEN at = number THEN 'repeated' WHEN next IS NULL THEN 'withdrawn' ELSE 'skipped' END AS problem",
        "if(at = number, copies, 0) AS copies",
        "if(at = number, earlier_pull, pull_id) AS last_seen_pull",
    )
    report_df = join_saved(problems_df, downloads_df, ["source_id", "number"], KEY)
    return report_df.select(*DOWNLOAD_KEYS, KEY, "problem", "copies", "last_seen_pull")
