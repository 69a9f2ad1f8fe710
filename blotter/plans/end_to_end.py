"""End-to-end pipelines from a raw batch to dashboard metrics."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.dashboard.figures import headline_aggregates, headline_totals
from blotter.dashboard.filters import FacetFilter, Selection, facet_view
from blotter.plans.clean import FeedRejectedError, read_latest_download
from blotter.plans.load import load_feed
from blotter.schemas import STAR_TABLES
from blotter.sources.scratch import save
from blotter.sources.store import Store, open_tables, create_temp_store


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the latest download and return yearly metrics under the default filters."""
    store = create_temp_store(spark)
    try:
        load_feed(store, read_latest_download(open_tables(spark, data_dir)))
    except FeedRejectedError:
        store.create_missing()
    filtered_df = FacetFilter(facet_view(store.tables())).apply(Selection())
    return filtered_df.groupBy("incident_year").agg(*headline_aggregates())


def refresh_then_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics before and after loading the latest download into a copy of the star schema."""
    input_tables = open_tables(spark, data_dir)
    store = create_temp_store(spark, input_tables, STAR_TABLES)
    before_df = save(_get_headline_totals(store, "before")).rows
    with suppress(FeedRejectedError):
        load_feed(store, read_latest_download(input_tables))
    return before_df.unionByName(_get_headline_totals(store, "after"))


def _get_headline_totals(store: Store, label: str) -> DataFrame:
    view = facet_view(store.tables())
    return headline_totals(view, FacetFilter(view).matches(Selection())).select(
        lit(label).alias("moment"), "*"
    )
