"""Data quality jobs for the market table and its dimensions."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import quality, routes
from airlattice.plans.quality.quarantine import split_markets
from airlattice.schemas import PERIOD_KEY
from airlattice.sinks.tables import write_table
from airlattice.sources.tables import Tables
from airlattice.workspace import scratch_folder


def validate_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split markets into clean and quarantine tables to keep invalid rows out of the route weights.

    Returns one row per quarantined market, listing every rule in `quality.market_rules` that it fails.
    """
    _, quarantined_df = split_markets(
        Tables(spark, data_dir).markets, scratch_folder(spark, "validated")
    )
    return quarantined_df.select("mktid", *PERIOD_KEY, "reasons")


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic excluded from the graphs by failed dimension lookups.

    Returns one row per year and origin, destination or carrier key that is null, is missing from its
    dimension or has no code, with its share of the year's traffic.
    """
    return quality.unmatched_keys(*Tables(spark, data_dir).star)


def fanout_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in link weights caused by join fan-out on airport versions.

    Returns one row per route whose markets are duplicated unevenly, with the mean miles used by the graphs
    and the unweighted mean.
    """
    return routes.fanout_bias(*Tables(spark, data_dir).star)


def direction_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from using one direction of a route to represent both.

    Returns one row per year, carrier and airport pair flown in both directions, with the mean miles of the
    kept direction, the dropped direction and both combined.
    """
    return routes.direction_asymmetry(*Tables(spark, data_dir).star)


def market_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each quarter's load so that shifted or empty columns show up against adjacent quarters.

    Returns one row per period and column: null count, exact distinct count, and min/max value or string length.
    """
    return quality.column_profile(Tables(spark, data_dir).markets)


def airport_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the airport dimension's validity ranges that affect actual traffic.

    Returns one row per known airport and quarter that has markets but no version valid on the quarter's
    first day, with the departures and arrivals left without an airport name.
    """
    tables = Tables(spark, data_dir)
    return quality.airport_version_gaps(tables.markets, tables.airports)


def markets_with_airport_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the markets enriched with carrier names and point-in-time airport codes and names.

    Returns exactly one row per market. Uses the airport version valid on the quarter's first day, or the
    latest one if several are valid.
    """
    enriched_df = quality.with_airport_versions(*Tables(spark, data_dir).star).select(
        *("mktid", *PERIOD_KEY, "opcarrier", "airline"),
        *("origin_seq_id", "origin", "origin_name"),
        *("dest_seq_id", "destination", "dest_name"),
        "mktmilesflown",
    )
    return write_table(enriched_df, scratch_folder(spark, "readable"))
