"""Download, load, refresh and query police force reports on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter import catalog
from blotter.dashboard.explorer import export_selection
from blotter.dashboard.filters import Selection
from blotter.dashboard.sql_console import (
    QUERY_ERRORS,
    adhoc_sql_result,
    format_error_message,
)
from blotter.plans.download import download_snapshots
from blotter.plans.file_load import load_files
from blotter.plans.load import compact
from blotter.plans.refresh import refresh
from blotter.session import build_session
from blotter.sources.commits import CommitLog
from blotter.sources.endpoints import CONNECTIONS, request_live
from blotter.sources.exports import CSV, Export
from blotter.sources.http import PAGE_SIZE
from blotter.sources.store import Store
from blotter.streaming.ingest import keep_current_records

Arguments = argparse.Namespace

_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    if args.run is _list:
        return _list()
    try:
        return int(bool(args.run(spark or build_session(), args)))
    except AnalysisException as mistake:
        print(format_error_message(mistake))
        return 1


def _fetch(spark: SparkSession, args: Arguments) -> bool:
    """Download endpoints into a raw JSON snapshot."""
    pulls = download_snapshots(
        _request_feed(spark, args, args.cap), args.output, args.cap, args.whole_objects
    )
    print(*pulls, sep="\n")
    return any(pull.error for pull in pulls)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Clean JSON array files and load them into a store."""
    print(load_files(args.raw, args.work, Store(spark, args.store)))


def _refresh(spark: SparkSession, args: Arguments) -> bool:
    """Download, clean and load a feed, and log the run."""
    runs = refresh(
        Store(spark, args.store), lambda: _request_feed(spark, args), args.work
    ).values()
    print(*runs, sep="\n")
    return any(run.errors for run in runs)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of current records from the JSON files that arrive in a folder."""
    keep_current_records(
        args.raw, Store(spark, args.store), args.every
    ).awaitTermination()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export selected records as CSV. A facet given without values is cleared."""
    selection = Selection(
        args.years, args.levels, args.precincts, args.races, args.genders
    )
    print(export_selection(spark, args.store, selection, args.output))


def _sql(spark: SparkSession, args: Arguments) -> bool:
    """Run one read-only query on the stored tables."""
    try:
        _output_result(adhoc_sql_result(spark, args.store, args.text), args.output)
    except QUERY_ERRORS as failure:
        print(format_error_message(failure))
        return True
    return False


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries."""
    _output_result(catalog.get_queries()[args.name](spark, args.store), args.output)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the tables of a store in even, sorted files."""
    compact(Store(spark, args.store))


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the subfolders of a store, snapshot or export that only its older versions use."""
    print(*CommitLog(spark, args.folder).superseded(), sep="\n")


def _unpublished(spark: SparkSession, args: Arguments) -> None:
    """Print the subfolders that no version uses. A job that is still running may be about to publish them."""
    print(*CommitLog(spark, args.folder).unpublished(), sep="\n")


def _list() -> int:
    """Print the named queries."""
    for name, query in catalog.get_queries().items():
        print(f"{name}: {catalog.get_query_summary(query)}")
    return 0


def _request_feed(
    spark: SparkSession, args: Arguments, cap: int | None = None
) -> DataFrame:
    paging = {
        "page_size": args.page_size,
        "order": args.order,
        "connections": args.connections,
    }
    return request_live(spark, args.url, cap=cap, **paging)


def _output_result(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        print(Export(result.sparkSession, output_dir, CSV).write(result))
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name, meaning in folders.items():
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=meaning
            )
        return options

    store = "a store, or a folder of <table>.parquet"
    work = "where snapshots, checkpoints and reports go"
    fetch = command(_fetch, output="folder of the snapshot")
    fetch.add_argument(
        "--cap", type=int, help="take only so many records from each endpoint"
    )
    fetch.add_argument(
        "--whole-objects",
        action="store_true",
        help="also keep the fields that are not known",
    )
    for paging in (fetch, command(_refresh, store=store, work=work)):
        paging.add_argument(
            "--url", required=True, action="append", help="an endpoint; may be repeated"
        )
        paging.add_argument(
            "--page-size", type=int, default=PAGE_SIZE, help="records per request"
        )
        paging.add_argument(
            "--order",
            metavar="FIELD",
            help="have the endpoint sort by this, so that pages are stable",
        )
        paging.add_argument(
            "--connections",
            type=int,
            default=CONNECTIONS,
            help="requests under way at once",
        )

    command(_load, raw="a JSON file, folder or glob", store=store, work=work)
    watch = command(_watch, raw="the folder to watch", store=store)
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )

    export = command(_export, store=store, output="folder of the export")
    export.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    for facet, kind in (
        ("levels", int),
        ("precincts", str),
        ("races", str),
        ("genders", str),
    ):
        export.add_argument(f"--{facet}", nargs="*", type=kind)

    sql = command(_sql, store=store)
    query = command(_query, store=store)
    sql.add_argument("text", help="the query, in Spark SQL")
    query.add_argument(
        "name",
        choices=catalog.get_queries(),
        metavar="NAME",
        help="see the list command",
    )
    for reading in (sql, query):
        reading.add_argument(
            "--output",
            metavar="PATH",
            help="write all rows as CSV instead of showing the first",
        )

    command(_compact, store=store)
    for listing in (_superseded, _unpublished):
        command(listing, folder="a store, snapshot or export")
    command(_list)
    return parser
