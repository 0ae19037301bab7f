"""Lookup tables derived from the airport and airline dimensions.

No broadcast hints are applied: Spark broadcasts these tables when they are below its auto-broadcast threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    struct,
    when,
)

_UNBOUNDED_PERIOD = 1 << 40


def carrier_names(airlines: DataFrame) -> DataFrame:
    """Return one row per `carrier` with its max `description`. `airline` is that description, or the code if null."""
    return (
        airlines.groupBy(col("code").alias("carrier"))
        .agg(F.max("description").alias("description"))
        .withColumn("airline", coalesce("description", "carrier"))
    )


def with_airline(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the carrier name as `airline`, dropping rows whose `carrier` is not in `airlines`."""
    return df.join(carrier_names(airlines), "carrier").select(*df.columns, "airline")


def with_carrier_description(markets: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the operating carrier's `description` to each market, or null if there is no match."""
    carrier_lookup = carrier_names(airlines).withColumnRenamed("carrier", "opcarrier")
    return markets.join(carrier_lookup, "opcarrier", "left").select(
        *markets.columns, "description"
    )


def filter_listed_carriers(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Keep rows whose `carrier` is in `airlines`. Duplicate airline codes do not produce duplicate rows."""
    return df.join(airlines, df["carrier"] == airlines["code"], "left_semi")


def airport_codes(airports: DataFrame) -> DataFrame:
    """Return every code each `airport_id` has used, with the number of `versions` that used it."""
    return (
        airports.where(col("airport").isNotNull())
        .groupBy("airport_id", "airport")
        .agg(count("*").alias("versions"))
    )


def _latest_version_aggregates(*names: str) -> list[Column]:
    return [max_by(name, "airport_seq_id").alias(name) for name in names]


def current_airports(airports: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per `airport_id` with the given attributes from its latest version."""
    return airports.groupBy("airport_id").agg(*_latest_version_aggregates(*attributes))


def airport_details_by_code(airports: DataFrame) -> DataFrame:
    """Return one row per airport code with its minimum id as `node_id` and its latest `name` and `city`."""
    renamed = airports.withColumnsRenamed(
        {"display_airport_name": "name", "display_city_market_name_full": "city"}
    )
    return renamed.groupBy("airport").agg(
        F.min("airport_id").alias("node_id"),
        *_latest_version_aggregates("name", "city"),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, how: str = "inner", **join_keys: str
) -> DataFrame:
    """Join a role-playing dimension, keyed by its first column, once per role.

    For example, `origin="originairportid"` joins on that column of `df` and adds the lookup's non-key columns
    as `origin_<name>`.
    """
    key, *attributes = lookup.columns
    for role, join_key in join_keys.items():
        prefixed_columns = [f"{role}_{name}" for name in attributes]
        df = df.join(lookup.toDF(join_key, *prefixed_columns), join_key, how).select(
            *df.columns, *prefixed_columns
        )
    return df


def period_number(year: Column, quarter: Column) -> Column:
    """Convert a year and quarter to a sequential quarter index."""
    return year.cast("long") * 4 + quarter


def airport_validity(airports: DataFrame) -> DataFrame:
    """Build non-overlapping validity intervals [`valid_from`, `valid_until`) per airport id, in quarters.

    Each interval holds the latest version valid on the first day of each of its quarters. Intervals with no
    valid version are omitted.
    """

    def next_quarter(date: Column) -> Column:
        return period_number(F.year(date), F.quarter(date)) + 1

    versions = airports.select(
        "airport_id",
        coalesce(
            next_quarter(date_sub("airport_start_date", 1)), lit(-_UNBOUNDED_PERIOD)
        ).alias("begins"),
        coalesce(next_quarter(col("airport_thru_date")), lit(_UNBOUNDED_PERIOD)).alias(
            "ends"
        ),
        struct("airport_seq_id", "airport", "display_airport_name").alias("version"),
    )
    boundaries = versions.select(
        "airport_id", explode(array("begins", "ends")).alias("valid_from")
    )
    is_active = col("valid_from").between(col("begins"), col("ends") - 1)
    return (
        boundaries.join(versions, "airport_id")
        .groupBy("airport_id", "valid_from")
        .agg(F.max(when(is_active, col("version"))).alias("version"))
        .withColumn(
            "valid_until",
            lead("valid_from").over(
                Window.partitionBy("airport_id").orderBy("valid_from")
            ),
        )
        .where(col("version").isNotNull())
        .select("airport_id", "valid_from", "valid_until", "version.*")
    )
