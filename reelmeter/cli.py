"""Load crawled video-subscription catalogs and compare their providers."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmeter import schemas
from reelmeter.operators.profile import Rules
from reelmeter.plans.compaction import TARGET_FILE_BYTES, compact_listings
from reelmeter.plans.dashboard import PAGE_VIEWS, Dashboard
from reelmeter.plans.database_jobs import publish_reports, sync_store
from reelmeter.plans.price_list import upsert_provider_fees
from reelmeter.queries import (
    crawls,
    estimates,
    history,
    loads,
    quality,
    reports,
    streams,
    titles,
)
from reelmeter.session import get_session
from reelmeter.sources.database import Database
from reelmeter.sources.landing import LandingFolder
from reelmeter.sources.store import CatalogStore
from reelmeter.sources.tables import load_providers, read_listings
from reelmeter.streaming.ingest import (
    stream_api_ingest,
    stream_html_ingest,
    stream_items_to_database,
)

_MAX_DISPLAY_ROWS = 100
# Credentials come from the environment, because other users can see a command line.
_CREDENTIAL_ENV_VARS = {
    "user": "REELMETER_DB_USER",
    "password": "REELMETER_DB_PASSWORD",
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of `reelmeter.queries`, by name."""
    return {
        name: function
        for module in (
            loads,
            reports,
            titles,
            history,
            crawls,
            quality,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in available_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    query = available_queries()[args.name]
    given = {"names": args.names, "output": args.output}
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{unknown.pop()}")
    result = query(get_session(), args.data_dir, **options)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _init(args: argparse.Namespace) -> None:
    """Create a store, or whatever it lacks."""
    spark = get_session()
    old_listings = read_listings(spark, args.history) if args.history else None
    CatalogStore(spark, args.store, args.database).bootstrap(
        load_providers(spark, args.providers), old_listings
    )


def _load(args: argparse.Namespace) -> None:
    """Append the files of a landing folder that the store doesn't have yet."""
    store = CatalogStore(get_session(), args.store, args.database)
    if args.feed == "api":
        landing = LandingFolder(args.landing, schemas.DETAIL_RESPONSES, args.format)
        stream = stream_api_ingest(landing, store, args.at, args.every, args.origin)
    else:
        landing = LandingFolder(args.landing, schemas.PAGES, args.format)
        stream = stream_html_ingest(landing, store, args.at, args.every)
    stream.awaitTermination()


def _fees(args: argparse.Namespace) -> None:
    """Merge price sheets into the store's price list."""
    spark = get_session()
    sheets = spark.read.schema(schemas.PRICE_SHEETS).parquet(args.sheets)
    merged = upsert_provider_fees(
        CatalogStore(spark, args.store, args.database), sheets
    )
    merged.orderBy("provider").show(_MAX_DISPLAY_ROWS, truncate=False)


def _publish(args: argparse.Namespace) -> None:
    """Publish the store's reports and chart data, and show the comparison."""
    store = CatalogStore(get_session(), args.store, args.database)
    dashboard = Dashboard(store.spark, store.dashboard_path)
    dashboard.refresh(store.listings(), store.providers(), Rules(args.year), PAGE_VIEWS)
    dashboard.read("comparison_table").orderBy("provider").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _compare(args: argparse.Namespace) -> None:
    """Publish the store's comparison page for some providers, and show its main figures."""
    store = CatalogStore(get_session(), args.store, args.database)
    page = Dashboard(store.spark, f"{store.root}/comparison")
    names = args.names or None
    figures = page.compare(store.listings(), store.providers(), names, Rules(args.year))
    figures.orderBy("provider").show(_MAX_DISPLAY_ROWS, truncate=False)


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of the store's listing table."""
    store = CatalogStore(get_session(), args.store, args.database)
    days = compact_listings(store, args.file_mb << 20)
    days.orderBy("extract_date", ascending=False).show(_MAX_DISPLAY_ROWS)


def _create_database_client(args: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ.get(variable)
        for name, variable in _CREDENTIAL_ENV_VARS.items()
    }
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(
        get_session(),
        args.url,
        properties,
        args.schema,
        args.listings_table,
        args.providers_table,
    )


def _sync(args: argparse.Namespace) -> None:
    """Copy a relational database's new listings into the store."""
    sync_store(
        _create_database_client(args),
        CatalogStore(get_session(), args.store, args.database),
    )


def _report(args: argparse.Namespace) -> None:
    """Publish the seven reports from a relational database, which is only read."""
    dashboard = Dashboard(get_session(), args.folder)
    publish_reports(_create_database_client(args), dashboard, Rules(args.year))
    dashboard.read("catalog_size").show(_MAX_DISPLAY_ROWS, truncate=False)


def _insert(args: argparse.Namespace) -> None:
    """Clean the API items of a landing folder into a relational database."""
    landing = LandingFolder(args.landing, schemas.API_ITEMS, args.format)
    stream = stream_items_to_database(
        landing, _create_database_client(args), args.folder, args.at, args.every
    )
    stream.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmeter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, on_store: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if on_store:
            added.add_argument("store", help="the store's folder")
            added.add_argument(
                "--database", help="an SQL schema in which to keep its tables"
            )
        return added

    def on_landing(added: argparse.ArgumentParser) -> None:
        added.add_argument("landing", help="the landing folder")
        added.add_argument("--format", choices=["parquet", "json"], default="parquet")
        added.add_argument(
            "--at", type=datetime.fromisoformat, help="the load time, if not now"
        )
        added.add_argument(
            "--every", help="keep looking for new files, say every '5 minutes'"
        )

    def on_relational(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.epilog = (
            f"Credentials are taken from {' and '.join(_CREDENTIAL_ENV_VARS.values())}."
        )
        added.add_argument("url", help="the relational database's JDBC url")
        added.add_argument("--schema", help="the schema of its tables")
        added.add_argument("--listings-table", default="listings")
        added.add_argument("--providers-table", default="providers")
        return added

    def with_year(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("--year", type=int, help="the year to measure recency from")
        return added

    command(_list, on_store=False)

    query = command(_query, on_store=False)
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("data_dir", help="a folder with one <table>.parquet per table")
    query.add_argument(
        "--to", help="a new folder for the whole result, instead of showing its top"
    )
    query.add_argument(
        "--output", help="the folder of the job's stored tables and its progress"
    )
    query.add_argument(
        "--names", nargs="*", help="the providers to compare, as they are shown"
    )

    init = command(_init)
    init.add_argument("--providers", help="Parquet files with the price list")
    init.add_argument("--history", help="Parquet files with listings to take over")

    load = command(_load)
    load.add_argument(
        "feed", choices=["api", "html"], help="detail responses or title pages"
    )
    on_landing(load)
    load.add_argument(
        "--origin", default=schemas.SITE_ORIGIN, help="the site of the API's paths"
    )

    command(_fees).add_argument("sheets", help="Parquet files with price sheets")
    with_year(command(_publish))
    with_year(command(_compare)).add_argument(
        "names", nargs="*", help="as shown; by default all"
    )
    command(_compact).add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )

    on_relational(command(_sync))
    report = with_year(on_relational(command(_report, on_store=False)))
    report.add_argument("folder", help="where to publish the reports")
    insert = on_relational(command(_insert, on_store=False))
    on_landing(insert)
    insert.add_argument(
        "folder", help="where to keep the progress and the rejected items"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelmeter").setLevel(logging.INFO)
    args.run(args)
