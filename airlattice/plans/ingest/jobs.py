"""Ingest jobs whose input tables represent the publisher's site and the landing directory, one file per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, octet_length
from pyspark.sql.types import StructType

from airlattice.defaults import LATEST_YEAR
from airlattice.operators import periods, records
from airlattice.plans.ingest.dimension_tables import DimensionTables
from airlattice.plans.ingest.evolving_table import (
    EvolvingMarketTable,
    unpivot_extra_columns,
)
from airlattice.plans.ingest.loading import (
    add_inferred_columns,
    archives_to_links,
    ingest_archives,
    load_tree,
)
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.plans.ingest.mirror import mirror_archives
from airlattice.plans.ingest.repair import repair_tree
from airlattice.schemas import MARKET, MARKET_COLUMNS, PERIOD_KEY
from airlattice.sinks.files import write_files
from airlattice.sinks.tables import write_table
from airlattice.sources.archives import list_members
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import (
    read_contents,
    read_headers,
    read_zipped_contents,
)
from airlattice.sources.download import Site
from airlattice.sources.files import csv_files, list_files
from airlattice.sources.tables import Tables
from airlattice.workspace import collect_bounded, scratch_folder

ARCHIVE_PREFIX = "Survey_Market"


def _restore_file_tree(files: DataFrame, path_column: str) -> str:
    """Write a table of files to a scratch directory, byte for byte, and return the directory's path."""
    folder = scratch_folder(files.sparkSession, "tree")
    write_files(
        files.where(isnotnull("content")), folder, col(path_column), col("content")
    )
    return folder


def fetch_and_extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted download, fetching and extracting only the files missing from the landing directory.

    One row per archive, with the fetch status of its zip, the extract status of its CSV file and their current sizes.
    """
    tables = Tables(spark, data_dir)
    site = Site(_restore_file_tree(tables.archives, "archive_name"))
    return mirror_archives(
        tables.archives, site, _restore_file_tree(tables.landed_files, "file_path")
    )


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that still need to be fetched or extracted, with their paths."""
    tables = Tables(spark, data_dir)
    return (
        periods.pending_work(
            periods.archive_paths(tables.archives), tables.landed_files
        )
        .where(col("to_fetch") | col("to_extract"))
        .select(
            "archive_name",
            *PERIOD_KEY,
            "zip_path",
            "csv_path",
            "to_fetch",
            "to_extract",
        )
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the files in the landing directory that a load would read, with their sizes."""
    landing_dir = _restore_file_tree(Tables(spark, data_dir).landed_files, "file_path")
    return csv_files(list_files(spark, landing_dir)).select("file_path", "size")


def load_csv_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files in the landing directory into a new market table, regardless of column order.

    One row per accepted record, as stored. Files without a ticket id and records with the wrong field count
    or an invalid number go to the table's audit trail.
    """
    table = MarketTable(
        spark,
        scratch_folder(spark, "markets"),
        StructType(list(MARKET)).add("remarks", "string"),
    )
    load_tree(
        _restore_file_tree(Tables(spark, data_dir).landed_files, "file_path"), table
    )
    return table.markets().select(*table.declared.names)


def load_csv_tree_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing directory into a table with the merged schema of all files, inferring extra column types."""
    landing_dir = _restore_file_tree(Tables(spark, data_dir).landed_files, "file_path")
    table = MarketTable(spark, scratch_folder(spark, "markets"))
    add_inferred_columns(landing_dir, table)
    load_tree(landing_dir, table)
    return table.markets().select(*table.columns().names)


def evolve_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to one table in load order, adding and widening extra columns as needed.

    One row per value in an extra column of the final table, with that column's type and the load that set it.
    """
    files = Tables(spark, data_dir).deliveries
    table = EvolvingMarketTable(spark, scratch_folder(spark, "markets"))
    for (load_no,) in sorted(
        collect_bounded(files.select("load_no").distinct(), "loads")
    ):
        table.append(files.where(col("load_no") == load_no), load_no)
    return unpivot_extra_columns(table)


def load_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport and carrier tables from the lookup files, with later versions superseding earlier ones.

    Returns the union of both tables. `dimension` names each row's table, and the other table's columns are null.
    """
    dimensions = DimensionTables.below(spark, scratch_folder(spark, "dimensions"))
    dimensions.load(Tables(spark, data_dir).lookup_files)
    airports = dimensions.airports.read().select(
        lit("airport_codes").alias("dimension"), "*"
    )
    airlines = dimensions.airlines.read().select(
        lit("airlines").alias("dimension"), "*"
    )
    return airports.unionByName(airlines, allowMissingColumns=True)


def repair_landing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the landing directory against the site and replace truncated or modified files.

    One row per landed file: its status, its reference archive, and its size and SHA-256 after repair.
    """
    tables = Tables(spark, data_dir)
    site = Site(_restore_file_tree(tables.archives, "archive_name"))
    landing_dir = _restore_file_tree(tables.landed_files, "file_path")
    return repair_tree(
        tables.archives, site, landing_dir, scratch_folder(spark, "quarantine")
    )


def ingest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market table from scratch using the publisher's site.

    One row for each of the forty periods, with counts of archives, bad archives, loaded rows and rejected rows.
    """
    published = Tables(spark, data_dir).archives
    table = MarketTable(spark, scratch_folder(spark, "markets"))
    return ingest_archives(
        published,
        Site(_restore_file_tree(published, "archive_name")),
        scratch_folder(spark, "tree"),
        table,
    )


def archives_to_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest year and write the major carriers' graph links in a single job.

    One row per link in the stored link table, with its truncated mean miles.
    """
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "archives-to-links")
    published = tables.archives.where(col("year") == LATEST_YEAR)
    links = archives_to_links(
        published,
        Site(_restore_file_tree(published, "archive_name")),
        f"{folder}/tree",
        MarketTable(spark, f"{folder}/markets"),
        tables.airports,
        tables.airlines,
        f"{folder}/links",
    )
    return links.select("carrier", "source", "target", "weight")


def period_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest progress by period.

    One row for each of the forty periods, with its expected file locations, the number of archives published,
    pending fetch and pending extraction, and the number of markets loaded.
    """
    tables = Tables(spark, data_dir)
    return periods.period_manifest(
        tables.archives, tables.landed_files, tables.markets, ARCHIVE_PREFIX
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of the site's archives as a pre-load check.

    One row per file in a valid archive, with its size, SHA-256 and number of copies across all archives.
    A missing, unreadable, corrupt or empty archive yields a single row with no file.
    """
    return list_members(Tables(spark, data_dir).archives)


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV records directly from the archives without extracting them to storage.

    One typed row per accepted record, with its source archive, member and record number.
    """
    source_columns = ["archive_name", "member_name"]
    untyped = read_zipped_contents(
        Tables(spark, data_dir).archives, ["archive_name"], Binding(MARKET_COLUMNS)
    )
    return records.accepted(
        records.type_records(untyped, source_columns), [*source_columns, "record_no"]
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the landed CSV headers and the market table.

    One row per distinct header: its file and byte counts, an example, its missing and extra columns, and whether
    the remaining columns are out of order.
    """
    files = csv_files(Tables(spark, data_dir).landed_files).withColumn(
        "size", octet_length("content")
    )
    return records.header_drift(
        read_headers(files.drop("modified_at"), ["file_path", "size"])
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column and count the files with a conflicting type.

    One row per column name. A single `NA` makes a file's column a string, which is why loads use an explicit schema.
    """
    files = csv_files(Tables(spark, data_dir).landed_files)
    return records.infer_types(
        read_contents(files, ["file_path"], Binding(fold_case=False))
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, writing only the rejects and their raw text to a quarantine table.

    One row per rejected record, and one with record number 0 per rejected file. Invalid numbers are reported
    with their column.
    """
    untyped = read_contents(
        csv_files(Tables(spark, data_dir).landed_files),
        ["file_path"],
        Binding(MARKET_COLUMNS),
    )
    rejects = records.refused(
        records.type_records(untyped, ["file_path"]), ["file_path"]
    )
    return write_table(rejects, scratch_folder(spark, "quarantine")).drop("raw")
