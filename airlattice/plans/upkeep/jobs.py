"""Jobs that handle duplicate loads and staged updates."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import changes
from airlattice.plans.upkeep.stored_tables import (
    MergedMarkets,
    StoredRouteTotals,
    deduplicate,
)
from airlattice.sources.tables import Tables
from airlattice.workspace import scratch_folder


def dedupe_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the market table with exact duplicate rows removed.

    `copies` is the number of times the row occurred. `versions` above 1 means that different rows share the
    same market id; all of them are kept.
    """
    return deduplicate(
        Tables(spark, data_dir).markets, scratch_folder(spark, "distinct")
    )


def merge_staged_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged version of each market into a stored copy of the market table.

    Returns every row of the merged table, marked as kept, replaced or inserted.
    """
    tables = Tables(spark, data_dir)
    target = MergedMarkets(spark, scratch_folder(spark, "merged"))
    target.initialize(tables.markets)
    return target.merge(tables.staged, "staged")


def staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the staged rows as a dry run.

    Returns one row per staged market id: its latest version, the number of existing rows it would replace,
    and the columns in which it differs from any of them.
    """
    tables = Tables(spark, data_dir)
    return changes.staged_changes(tables.markets, tables.staged)


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate loads in the staging table.

    Returns one row per load: the number of rows already seen in earlier loads, the number that update
    previously loaded markets, and the first load with identical rows.
    """
    return changes.detect_duplicate_loads(Tables(spark, data_dir).staged)


def refresh_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored route totals: add the latest staged rows and subtract the rows they replace.

    Returns one row per year, carrier and directed route that still has markets, matching a full rebuild.
    """
    tables = Tables(spark, data_dir)
    totals = StoredRouteTotals(spark, scratch_folder(spark, "totals"))
    totals.initialize(tables.markets)
    totals.refresh(tables.markets, tables.staged, "staged")
    return totals.read()
