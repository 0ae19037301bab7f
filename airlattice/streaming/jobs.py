"""Jobs that replay staged rows or landed files through the streaming queries and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    timestamp_diff,
)

from airlattice.plans.ingest.market_table import MarketTable
from airlattice.sinks.files import write_files
from airlattice.sources.tables import Tables
from airlattice.streaming.landing import watch_tree
from airlattice.streaming.runner import replay
from airlattice.streaming.staged import (
    DistinctMarkets,
    GraphLinks,
    LatestMarkets,
    LoadMonitor,
    NewRoutes,
)
from airlattice.workspace import scratch_folder


def _replay_staged_markets(tables: Tables) -> DataFrame:
    return replay(tables.staged, "row_id")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest a folder tree, delivering the landed files in three batches with a restart for each.

    Return one row per file with markets in the table: its row count, distinct itineraries and total miles.
    """
    files_df = Tables(spark, data_dir).landed_files
    folder = scratch_folder(spark, "landing")
    table = MarketTable(spark, f"{folder}/markets")
    age = timestamp_diff(
        "second", col("modified_at"), lit("2000-01-01").cast("timestamp_ntz")
    )
    lower_cutoff, upper_cutoff = files_df.select(
        percentile_approx(age, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    for batch_filter in (
        age > upper_cutoff,
        (age <= upper_cutoff) & (age > lower_cutoff),
        age <= lower_cutoff,
    ):
        write_files(
            files_df.where(batch_filter),
            f"{folder}/tree",
            col("file_path"),
            col("content"),
        )
        watch_tree(f"{folder}/tree", table, f"{folder}/state").awaitTermination()
    return (
        table.markets()
        .groupBy(col("meta_file_path").alias("file_path"))
        .agg(
            count("*").alias("loaded_rows"),
            count_distinct("itinid").alias("itineraries"),
            F.sum("mktmilesflown").alias("total_miles"),
        )
    )


def stream_dedupe_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loader's output so that consumers receive each distinct market row once.

    Return the full deduplicated table. Rows that share a market id but differ in other columns are all kept.
    """
    return DistinctMarkets(
        _replay_staged_markets(Tables(spark, data_dir)),
        scratch_folder(spark, "distinct"),
    ).catch_up()


def stream_upsert_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert markets, keeping the version with the latest timestamp regardless of arrival order.

    Return one row per market id, with the latest version's row id and timestamp and the delivery count.
    """
    return LatestMarkets(
        _replay_staged_markets(Tables(spark, data_dir)), scratch_folder(spark, "latest")
    ).catch_up()


def stream_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the major carriers' links and mean miles while the load is in progress.

    Return one row per year, carrier and link from the persisted table.
    """
    tables = Tables(spark, data_dir)
    return GraphLinks(
        _replay_staged_markets(tables),
        tables.airports,
        tables.airlines,
        scratch_folder(spark, "links"),
    ).catch_up()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the loader.

    Return one row per load date and period, with counts of rows, null miles and unknown airports.
    """
    tables = Tables(spark, data_dir)
    return LoadMonitor(
        _replay_staged_markets(tables),
        tables.airports,
        scratch_folder(spark, "monitor"),
    ).catch_up()


def stream_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect routes that a carrier has never served before.

    Return one row per carrier and airport pair absent from the history, with its first occurrence and row count.
    """
    tables = Tables(spark, data_dir)
    return NewRoutes(
        _replay_staged_markets(tables),
        tables.markets,
        scratch_folder(spark, "new-routes"),
    ).catch_up()
