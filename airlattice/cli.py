"""Airline origin-and-destination data on Spark: fetch and load archives, publish route graphs, run reports."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airlattice.catalog import all_jobs, summary
from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS, QUARTERS, YEARS
from airlattice.functions.measures import MEASURES, MILES
from airlattice.operators.graph_formats import FARES_SECTIONS, MILES_SECTIONS
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.periods import quarterly_archives
from airlattice.operators.routes import select_markets
from airlattice.plans.exchange.database_tables import DatabaseTables
from airlattice.plans.graphs import publishing
from airlattice.plans.ingest.dimension_tables import DimensionTables
from airlattice.plans.ingest.loading import (
    add_inferred_columns,
    ingest_archives,
    load_tree,
)
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.plans.ingest.mirror import FAILED, mirror_archives
from airlattice.plans.ingest.repair import repair_tree
from airlattice.schemas import GRAPH_KEY
from airlattice.session import start_session
from airlattice.sinks.files import write_integer_list
from airlattice.sources.database import Database
from airlattice.sources.download import Site
from airlattice.sources.integers import random_integers
from airlattice.sources.tables import Tables
from airlattice.streaming.landing import watch_tree

# How the names of the public quarterly market archives begin.
PUBLIC_ARCHIVE_PREFIX = "Origin_and_Destination_Survey_DB1BMarket"

_PREVIEW_ROWS = 50

Options = argparse.Namespace


def fetch(spark: SparkSession, options: Options) -> bool:
    """Fetch and unzip the archives that a folder tree lacks. Exits with 1 if any failed."""
    report = mirror_archives(
        _published_archives(spark, options),
        Site(options.site),
        options.folder,
        options.years,
    )
    return _show_report(
        report,
        options,
        (col("fetch_status") == FAILED) | (col("extract_status") == FAILED),
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Replace the files of a folder tree that differ from what the site offers, keeping copies of the old ones."""
    published = _published_archives(spark, options)
    dated = (
        published
        if "published_at" in published.columns
        else published.withColumn("published_at", lit(0))
    )
    _show_report(
        repair_tree(dated, Site(options.site), options.folder, options.quarantine),
        options,
        lit(False),
    )


def ingest(spark: SparkSession, options: Options) -> bool:
    """Fetch, unzip and load the archives into the market table. Exits with 1 if any was bad."""
    table = MarketTable(spark, options.table)
    report = ingest_archives(
        _published_archives(spark, options),
        Site(options.site),
        options.folder,
        table,
        options.years,
    )
    return _show_report(
        report.orderBy("year", "quarter"), options, col("bad_archives") > 0
    )


def load(spark: SparkSession, options: Options) -> None:
    """Append every CSV file of a folder tree to the market table, in Parquet or in a database."""
    if options.database:
        if not options.rejects or options.infer_columns:
            raise SystemExit(
                "--database needs --rejects, and takes only the market columns."
            )
        tables = _database_tables(spark, options)
        tables.load_tree(
            options.folder,
            options.rejects,
            options.retire_to,
            all_or_nothing=not options.direct,
        )
        return
    table = MarketTable(spark, options.table)
    if options.infer_columns:
        add_inferred_columns(options.folder, table)
    load_tree(options.folder, table, options.retire_to)


def lookups(spark: SparkSession, options: Options) -> None:
    """Fill the airport and carrier tables from the publisher's lookup files."""
    stored = DimensionTables.below(spark, options.dimensions)
    stored.load(Tables(spark, options.data).lookup_files)
    if options.database:
        _database_tables(spark, options).add_dimensions(
            stored.airports.read(), stored.airlines.read()
        )


def watch(spark: SparkSession, options: Options) -> None:
    """Append each new CSV file of a folder tree to the market table exactly once."""
    table = MarketTable(spark, options.table)
    watch_tree(
        options.folder, table, options.state, options.retire_to, options.every
    ).awaitTermination()


def graphs(spark: SparkSession, options: Options) -> None:
    """Publish route graphs as files."""
    (markets, airports, airlines), measures = _load_star_schema(spark, options), [
        MEASURES[name] for name in options.weights
    ]
    chosen = select_markets(markets, options.years, options.carriers, options.quarters)
    keys = publishing.QUARTERLY_GRAPH_KEY if options.by_quarter else GRAPH_KEY
    built = RouteGraphs.build(chosen, airports, airlines, measures, keys)
    if options.format == "edges":
        publishing.publish_edge_lists(built, options.output, measures)
    elif options.format == "json":
        publishing.publish_node_link_json(built, options.output, measures)
    else:
        for layout in (MILES_SECTIONS, FARES_SECTIONS):
            if layout.measure in measures:
                publishing.publish_sectioned_text(built, options.output, layout)


def integers(spark: SparkSession, options: Options) -> None:
    """Write a repeatable, comma-separated list of random integers."""
    write_integer_list(
        random_integers(spark, options.count, options.maximum, options.seed),
        options.output,
    )


def run(spark: SparkSession, options: Options) -> None:
    """Run a ready-made job; show the start of its result, or store all of it as Parquet."""
    result = all_jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def _published_archives(spark: SparkSession, options: Options) -> DataFrame:
    if options.listing:
        return spark.read.parquet(options.listing)
    return quarterly_archives(spark, options.prefix, options.years)


def _show_report(report: DataFrame, options: Options, is_failure: Column) -> bool:
    """Show the start of a report and every failure in it, and store all of it if that is asked for."""
    if options.report:
        report.write.parquet(options.report)
    report.show(_PREVIEW_ROWS, truncate=False)
    failed = False
    for failure in report.where(is_failure).toLocalIterator():
        print("Failed:", failure.asDict(), file=sys.stderr)
        failed = True
    return failed


def _database_tables(spark: SparkSession, options: Options) -> DatabaseTables:
    properties = (
        json.loads(Path(options.properties).read_text(encoding="utf-8"))
        if options.properties
        else {}
    )
    names = (
        options.table or DatabaseTables.market_table,
        options.airport_table,
        options.airline_table,
        options.schema,
    )
    column_names = dict(pair.split("=", 1) for pair in options.columns)
    return DatabaseTables(
        spark, Database(options.database, properties), *names, column_names
    )


def _load_star_schema(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Markets, airports and airlines: from the database, else as loaded, else from the folder of input tables."""
    if options.database:
        return _database_tables(spark, options).star
    if not options.data and not (options.table and options.dimensions):
        raise SystemExit("Give --database, --data, or both --table and --dimensions.")
    tables = Tables(spark, options.data)
    markets = (
        MarketTable(spark, options.table).markets() if options.table else tables.markets
    )
    if not options.dimensions:
        return markets, tables.airports, tables.airlines
    loaded = DimensionTables.below(spark, options.dimensions)
    return markets, loaded.airports.read(), loaded.airlines.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("airlattice", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, **required: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name, meaning in required.items():
            subparser.add_argument(f"--{name}", required=True, help=meaning)
        return subparser

    site = "web address or folder that has the archives"
    folder = "top of the folder tree"
    table = "folder of the market table"
    data = "folder of the input tables"

    for action, own in (
        (fetch, {}),
        (ingest, {"table": table}),
        (repair, {"quarantine": "folder for damaged files"}),
    ):
        fetching = command(action, site=site, folder=folder, **own)
        fetching.add_argument(
            "--report", help="a new folder for the whole report, as Parquet"
        )
        fetching.add_argument("--years", type=int, nargs="+", default=list(YEARS))
        fetching.add_argument(
            "--prefix",
            default=PUBLIC_ARCHIVE_PREFIX,
            help="of <prefix>_<year>_<quarter>.zip",
        )
        fetching.add_argument(
            "--listing",
            help="Parquet table of archive_name, year and quarter, for other names",
        )

    watching = command(
        watch, folder=folder, table=table, state="folder for the stream's checkpoint"
    )
    watching.add_argument(
        "--every", help='keep running, and look at this interval, such as "5 minutes"'
    )
    loading = command(load, folder=folder, table=table)
    loading.add_argument(
        "--infer-columns",
        action="store_true",
        help="type new columns instead of keeping text",
    )
    for retiring in (loading, watching):
        retiring.add_argument(
            "--retire-to", help="move files here once their rows are stored"
        )

    graphing = command(graphs, output="target folder or bucket")
    graphing.add_argument("--data", help=data)
    graphing.add_argument(
        "--table", help="take the markets from this loaded table instead of market_data"
    )
    graphing.add_argument(
        "--dimensions",
        help="take airports and airlines from this folder, which lookups has filled",
    )
    graphing.add_argument("--years", type=int, nargs="+", default=[LATEST_YEAR])
    graphing.add_argument(
        "--quarters", type=int, nargs="+", choices=QUARTERS, help="default: all"
    )
    graphing.add_argument(
        "--by-quarter",
        action="store_true",
        help="a graph per quarter instead of per year",
    )
    graphing.add_argument("--carriers", nargs="+", default=list(MAJOR_CARRIERS))
    graphing.add_argument(
        "--weights", nargs="+", choices=list(MEASURES), default=[MILES.name]
    )
    graphing.add_argument(
        "--format", choices=("edges", "json", "sections"), default="edges"
    )

    looking_up = command(lookups, data=data, dimensions="folder for the two tables")
    looking_up.set_defaults(table=None)
    for connecting in (loading, graphing, looking_up):
        database = connecting.add_argument_group(
            "database", "With --database, --table is the name of a table in it."
        )
        database.add_argument("--database", help="JDBC address")
        database.add_argument(
            "--properties",
            help="JSON file of connection properties, such as user and password",
        )
        database.add_argument("--schema")
        database.add_argument("--airport-table", default=DatabaseTables.airport_table)
        database.add_argument("--airline-table", default=DatabaseTables.airline_table)
        database.add_argument(
            "--columns",
            nargs="+",
            default=[],
            metavar="NAME=THEIRS",
            help="such as year=Year",
        )
    loading.add_argument(
        "--rejects", help="with --database: folder for the refused records"
    )
    loading.add_argument(
        "--direct",
        action="store_true",
        help="with --database: faster, but not all or nothing",
    )

    drawing = command(integers, output="target folder")
    drawing.add_argument("count", type=int)
    drawing.add_argument("maximum", type=int)
    drawing.add_argument("--seed", type=int, default=0)

    jobs = all_jobs()
    running = command(run, data=data)
    running.formatter_class = argparse.RawDescriptionHelpFormatter
    running.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {summary(jobs[name])}" for name in sorted(jobs)
    )
    running.add_argument("job", choices=sorted(jobs), metavar="job")
    running.add_argument("--output", help="a folder that does not exist yet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    return 1 if options.action(start_session(), options) else 0
