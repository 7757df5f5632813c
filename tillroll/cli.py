"""Load, audit and analyse a store chain's sales."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.dashboard import refresh_dashboard
from tillroll.plans.export import database_contents, export_reports, export_tables
from tillroll.plans.load import ParseOptions, load_warehouse
from tillroll.plans.views import publish, register_views
from tillroll.schemas import SALES, SALES_FEED_SCHEMA
from tillroll.session import build_session
from tillroll.sources.csv import read_csv_exports
from tillroll.sources.jdbc import Database
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import feed, sales
from tillroll.streaming.runner import read_parquet_stream

QUERY_MODULES = tuple(
    f"tillroll.{package}.queries"
    for package in ("plans", "quality", "reports", "models")
)

# Maps each streaming job name to its function and input schema.
_STREAMING_JOBS = {
    "ingest_sales": (sales.ingest_sales, SALES.export_schema),
    "channel_revenue": (sales.track_channel_revenue, SALES.export_schema),
    "customer_status": (sales.track_customer_status, SALES.export_schema),
    "latest_lines": (feed.track_latest_lines, SALES_FEED_SCHEMA),
    "feed_quality": (feed.track_feed_quality, SALES_FEED_SCHEMA),
    "delivery_confirmations": (feed.track_delivery_confirmations, SALES_FEED_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result or write it to Parquet."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = arguments.run(build_session(), arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=60)


def find_queries(
    modules: Iterable[str] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries that `run` knows.")

    def add_command(
        name: str, handler: Callable, has_result: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _run,
            help="folder of the stored tables",
        )
        if has_result:
            subparser.add_argument(
                "--output", help="store the result as Parquet in this new folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                help="rows to print if there is no output folder",
            )
        return subparser

    load = add_command("load", _load)
    dashboard = add_command("dashboard", _dashboard)
    for subparser in (load, dashboard):
        subparser.add_argument(
            "--csv", required=True, help="folder of the five CSV exports"
        )
        subparser.add_argument(
            "--load-id",
            help="names the load, so that a restart skips the tables it has replaced",
        )
    load.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="where the future begins; by default now",
    )
    load.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="another date spelling, such as d.M.yyyy",
    )
    load.add_argument(
        "--null-word",
        action="append",
        default=[],
        help="a field that means null, such as N/A",
    )

    add_command("publish", _publish, has_result=False).add_argument(
        "--database", help="by default the current one"
    )

    run = add_command("run", _run)
    run.add_argument("query", choices=sorted(find_queries()), metavar="query")
    run.add_argument(
        "--source", required=True, help="folder of exports, or a warehouse to report on"
    )
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="for audits: where the future begins",
    )
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day to predict, or to leave out",
    )
    run.add_argument(
        "--years",
        type=int,
        nargs="+",
        help="for the drill-down: read only these order years",
    )

    add_command("sql", _sql).add_argument("statement")

    export = add_command("export", _export)
    export.add_argument("--url", required=True, help="JDBC address of the database")
    export.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    export.add_argument(
        "--connections", type=int, default=8, help="open connections for each table"
    )
    export.add_argument(
        "--reports",
        action="store_true",
        help="also store the rows of the twelve business views",
    )

    stream = add_command("stream", _stream, has_result=False)
    stream.add_argument("job", choices=list(_STREAMING_JOBS))
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running with this pause, such as '5 minutes'"
    )

    compact = add_command("compact", _compact, has_result=False)
    compact.add_argument("table")
    compact.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="latest versions whose folders count as used",
    )
    return parser


def _load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load the five CSV exports into the warehouse and audit them."""
    warehouse = Warehouse(spark, arguments.warehouse)
    parse_options = ParseOptions(arguments.date_format, arguments.null_word)
    return load_warehouse(
        arguments.csv, warehouse, arguments.as_of, arguments.load_id, parse_options
    )


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Register the tables and views in the catalog. They reflect all subsequent warehouse changes."""
    publish(Warehouse(spark, arguments.warehouse), arguments.database)


def _dashboard(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load the five CSV exports and refresh the dashboard's tables."""
    exports = read_csv_exports(spark, arguments.csv)
    return refresh_dashboard(
        exports, Warehouse(spark, arguments.warehouse), arguments.load_id
    )


def _run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run one of the listed queries."""
    query = find_queries()[arguments.query]
    options = {"target": arguments.warehouse} | {
        name: vars(arguments)[name] for name in ("as_of", "cutoff", "years")
    }
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{arguments.query} takes no {' or '.join(sorted(unsupported))}."
        )
    return query(spark, arguments.source, **query_kwargs)


def _sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the five warehouse tables and the published views."""
    star = Warehouse(spark, arguments.warehouse).star()
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    register_views(star)
    return spark.sql(arguments.statement)


def _export(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export the five warehouse tables to a SQL database, overwriting the target tables."""
    properties = (
        json.loads(arguments.properties.read_text()) if arguments.properties else {}
    )
    database = Database(arguments.url, properties, arguments.connections)
    star = Warehouse(spark, arguments.warehouse).star()
    export_tables(star, database)
    if arguments.reports:
        export_reports(star, database)
    return database_contents(spark, database)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Start or resume a streaming job."""
    job, schema = _STREAMING_JOBS[arguments.job]
    stream_df = read_parquet_stream(spark, arguments.arrivals, schema)
    job(
        stream_df, Warehouse(spark, arguments.warehouse), arguments.every
    ).awaitTermination()


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact a table's appended files and print the unused folders that a retention job can delete."""
    table = Warehouse(spark, arguments.warehouse).table(arguments.table)
    if not table.exists():
        raise SystemExit(f"No table has been stored at {table.path}.")
    table.compact()
    for folder in table.unused_folders(arguments.keep_versions):
        print(folder)
