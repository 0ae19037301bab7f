"""Load CSV files and archives into the market table."""

import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from airlattice import storage
from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS, YEARS
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.periods import periods
from airlattice.operators.records import inferred_fields
from airlattice.operators.routes import select_markets
from airlattice.plans.ingest.market_table import PART_COLUMN, MarketTable
from airlattice.plans.ingest.mirror import fetch_missing, select_archives
from airlattice.schemas import META_PREFIX, PERIOD_KEY
from airlattice.sinks.files import require_outside_source, move_files
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources import archives
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import read_stored_files
from airlattice.sources.download import Site
from airlattice.sources.files import csv_files, list_files
from airlattice.tasks import RowDict, flat_map_rows
from airlattice.workspace import locate, checkpoint_frame

_ARCHIVE_PERIOD_COLUMNS = ("archive_year", "archive_quarter")
_ARCHIVE_COLUMNS = ("archive_name", *_ARCHIVE_PERIOD_COLUMNS)
_STORED_PERIOD_RENAMES = {META_PREFIX + name: name for name in _ARCHIVE_PERIOD_COLUMNS}


def load_tree(
    source_dir: str,
    table: MarketTable,
    retire_to: str | None = None,
    partition_by: Sequence[str] = PERIOD_KEY,
) -> None:
    """Append the records of every `.csv` file under `source_dir`, without deduplicating.

    If `retire_to` is set, move the files there after their rows are written so that the next load skips them.
    """
    if retire_to:
        require_outside_source(table.spark, source_dir, retire_to)
    files = checkpoint_frame(csv_files(list_files(table.spark, source_dir)))
    table.append(table.parse(files), [PART_COLUMN, *partition_by])
    if retire_to:
        move_files(files, source_dir, retire_to)


def add_inferred_columns(source_dir: str, table: MarketTable) -> None:
    """Add the source files' extra columns to the table with inferred types instead of the default string type.

    Call this before loading; it scans all files once. Each column gets the narrowest type that fits its values
    across all files, and later loads reject records that do not fit that type.
    """
    files = csv_files(list_files(table.spark, source_dir))
    table.add_columns(
        inferred_fields(
            read_stored_files(files, ["file_path"], Binding(table.columns().names))
        )
    )


def ingest_archives(
    published: DataFrame,
    site: Site,
    root: str,
    table: MarketTable,
    years: Iterable[int] = YEARS,
) -> DataFrame:
    """Validate and load the published archives, fetching any missing from `root`, and return a per-period report.

    Members are decompressed during parsing, so only the zips are stored. The table is partitioned by archive
    period, and every period with a published archive is overwritten, which makes the ingest idempotent across
    reruns and restarts. Markets and audit rows share a partition, so a period whose archives have all become
    invalid also loses its markets.
    """
    years, root = list(years), locate(table.spark, root)

    def validate_archive(archive: RowDict) -> Iterator[RowDict]:
        """Yield the archive's validation result, followed by one row per CSV member to load."""
        location = storage.inside(root, archive["zip_path"])
        status, members = archives.check_stored(location)
        yield {"reason": None if status == archives.OK else status}
        for member in filter(archives.is_csv, members):
            yield member | {
                "location": location,
                "file_path": member["member_name"],
                "size": member["member_bytes"],
            }

    fetched = fetch_missing(select_archives(published, years), site, root)
    added_schema = (
        "reason string, file_path string, location string, member_no int, size bigint"
    )
    validated = checkpoint_frame(
        flat_map_rows(
            fetched.withColumnsRenamed(dict(zip(PERIOD_KEY, _ARCHIVE_PERIOD_COLUMNS))),
            validate_archive,
            added_schema,
            _ARCHIVE_COLUMNS,
        )
    )
    checks = validated.where(isnull("location")).select(*_ARCHIVE_COLUMNS, "reason")
    records = table.parse(
        validated.where(isnotnull("location")), keep=[*_ARCHIVE_COLUMNS, "file_path"]
    )
    table.replace_partitions(
        records.unionByName(checks, allowMissingColumns=True),
        list(_STORED_PERIOD_RENAMES),
    )
    return build_period_report(table, years)


def build_period_report(table: MarketTable, years: Iterable[int] = YEARS) -> DataFrame:
    """Return the stored table's archive counts, row counts and total miles for each archive period."""
    is_archive_check = isnull("record_no")
    audit_stats = (
        table.audit()
        .groupBy(*_ARCHIVE_PERIOD_COLUMNS)
        .agg(
            count_if(is_archive_check).alias("archives"),
            count_if(is_archive_check & isnotnull("reason")).alias("bad_archives"),
            count_if(col("record_no") > 0).alias("rejected_rows"),
        )
    )
    load_stats = (
        table.markets()
        .withColumnsRenamed(_STORED_PERIOD_RENAMES)
        .groupBy(*_ARCHIVE_PERIOD_COLUMNS)
        .agg(
            count("*").alias("loaded_rows"), F.sum("mktmilesflown").alias("total_miles")
        )
    )
    count_columns = ["archives", "bad_archives", "loaded_rows", "rejected_rows"]
    return (
        periods(table.spark, years)
        .withColumns(dict(zip(_ARCHIVE_PERIOD_COLUMNS, map(col, PERIOD_KEY))))
        .join(audit_stats, list(_ARCHIVE_PERIOD_COLUMNS), "left")
        .join(load_stats, list(_ARCHIVE_PERIOD_COLUMNS), "left")
        .select(*PERIOD_KEY, *count_columns, "total_miles")
        .fillna(0, count_columns)
    )


def archives_to_links(
    published: DataFrame,
    site: Site,
    root: str,
    table: MarketTable,
    airports: DataFrame,
    airlines: DataFrame,
    link_table_path: str,
    years: Iterable[int] = (LATEST_YEAR,),
    carriers: Iterable[str] | None = MAJOR_CARRIERS,
) -> DataFrame:
    """Ingest the archives for `years`, then rebuild those years of the link table from the stored markets.

    The link table is a `VersionedTable` partitioned by year, so a year with no links left is also cleared.
    """
    years = list(years)
    ingest_archives(published, site, root, table, years)
    links = RouteGraphs.build(
        select_markets(table.markets(), years, carriers), airports, airlines
    ).links()
    link_table = VersionedTable(table.spark, link_table_path, links.schema, ["year"])
    link_table.rewrite(
        periods(table.spark, years), lambda _existing: links, f"run-{uuid.uuid4().hex}"
    )
    return link_table.read()
