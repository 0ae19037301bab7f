"""Aggregate market rows into route totals.

Markets are pre-aggregated to sums and counts per airport id pair before any join. This takes a single scan,
most of the aggregation happens before the shuffle, and the output does not grow with the number of tickets.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from airlattice.functions.aggregates import sum_if, sums
from airlattice.functions.measures import FARES, MILES, Measure
from airlattice.operators.dimensions import (
    airport_codes,
    join_lookup,
    filter_listed_carriers,
    with_airline,
)
from airlattice.schemas import DESTINATION, GRAPH_KEY, ORIGIN, PAIR_KEY, ROUTE


def select_markets(
    markets: DataFrame,
    years: Iterable[int] | None = None,
    carriers: Iterable[str] | None = None,
    quarters: Iterable[int] | None = None,
) -> DataFrame:
    """Filter markets by year, operating carrier and quarter. Pass None to skip a filter."""
    for column, allowed_values in (
        ("year", years),
        ("opcarrier", carriers),
        ("quarter", quarters),
    ):
        if allowed_values is not None:
            markets = markets.where(col(column).isin(list(allowed_values)))
    return markets


def with_airport_pair(markets: DataFrame) -> DataFrame:
    """Keep markets between distinct airports and add `airport_a` (smaller id) and `airport_b` (larger id)."""
    return markets.where(col(ORIGIN) != col(DESTINATION)).withColumns(
        {"airport_a": least(*ROUTE), "airport_b": greatest(*ROUTE)}
    )


def total_column_names(measures: Sequence[Measure]) -> list[str]:
    """Return the names of the additive columns produced by `route_totals`."""
    return ["markets", *(part for measure in measures for part in measure.parts)]


def route_totals(
    markets: DataFrame,
    measures: Sequence[Measure] = (),
    keys: Sequence[str] = GRAPH_KEY,
) -> DataFrame:
    """Count rows and total the measures per graph and directed airport id pair. `carrier` is the operating carrier."""
    return (
        markets.withColumn("carrier", col("opcarrier"))
        .groupBy(*keys, *ROUTE)
        .agg(
            count("*").alias("markets"),
            *(total for measure in measures for total in measure.totals()),
        )
    )


def with_airport_codes(
    df: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every `source` and `target` code of its origin and destination airport ids.

    `factor` is the number of airport version pairs with those codes, i.e. the fan-out that a direct join to
    the airport table would produce. Route weights count each row `factor` times.
    """
    joined = join_lookup(
        df, airport_codes(airports), how, source=ORIGIN, target=DESTINATION
    )
    return joined.select(
        *df.columns,
        col("source_airport").alias("source"),
        col("target_airport").alias("target"),
        (col("source_versions") * col("target_versions")).alias("factor"),
    )


def totals_by_airport_code(
    totals: DataFrame,
    airports: DataFrame,
    measures: Sequence[Measure],
    how: str = "inner",
) -> DataFrame:
    """Add airport codes to the output of `route_totals` and scale each total by the fan-out factor."""
    scaled_totals = {
        name: col(name) * col("factor") for name in total_column_names(measures)
    }
    return with_airport_codes(totals, airports, how).withColumns(scaled_totals)


def route_means(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Compute mean miles and fare per year, listed carrier and directed airport code pair."""
    measures = (MILES, FARES)
    routes = totals_by_airport_code(route_totals(markets, measures), airports, measures)
    totals = routes.groupBy(*GRAPH_KEY, "source", "target").agg(
        *sums(total_column_names(measures))
    )
    return with_airline(totals, airlines).select(
        *GRAPH_KEY,
        col("source").alias("origin"),
        col("target").alias("destination"),
        "airline",
        col("markets").alias("joined_rows"),
        MILES.mean().alias("mean_miles"),
        FARES.mean().alias("mean_fare"),
    )


def direction_asymmetry(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """For pairs flown both ways, compute mean miles for the graph's kept direction, the dropped one and both pooled."""
    routes = totals_by_airport_code(
        filter_listed_carriers(route_totals(markets, [MILES]), airlines),
        airports,
        [MILES],
    )
    is_forward = col("source") < col("target")
    is_reverse = col("source") > col("target")

    def sum_totals_if(condition: Column, prefix: str) -> list[Column]:
        return [
            sum_if(condition, name).alias(prefix + name)
            for name in total_column_names([MILES])
        ]

    return (
        routes.groupBy(
            *GRAPH_KEY,
            least("source", "target").alias("airport_a"),
            greatest("source", "target").alias("airport_b"),
        )
        .agg(
            *sums(MILES.parts),
            *sum_totals_if(is_forward, "kept_"),
            *sum_totals_if(is_reverse, "dropped_"),
        )
        .where((col("kept_markets") > 0) & (col("dropped_markets") > 0))
        .select(
            *GRAPH_KEY,
            *PAIR_KEY,
            col("kept_markets").alias("kept_rows"),
            col("dropped_markets").alias("dropped_rows"),
            MILES.mean("kept_").alias("kept_miles"),
            MILES.mean("dropped_").alias("dropped_miles"),
            MILES.mean().alias("pooled_miles"),
        )
    )


def fanout_bias(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return routes with uneven join fan-out, along with their weighted and unweighted mean miles."""
    totals = filter_listed_carriers(
        route_totals(markets.where(col(MILES.column).isNotNull()), [MILES]), airlines
    )
    miles_sum = col("miles_sum")
    row_count = col("markets")
    factor = col("factor")
    return (
        with_airport_codes(totals, airports)
        .groupBy(
            *GRAPH_KEY,
            col("source").alias("origin"),
            col("target").alias("destination"),
        )
        .agg(
            F.sum(row_count).alias("markets"),
            F.min(factor).alias("min_factor"),
            F.max(factor).alias("max_factor"),
            (F.sum(miles_sum * factor) / F.sum(row_count * factor)).alias(
                "joined_mean"
            ),
            (F.sum(miles_sum) / F.sum(row_count)).alias("plain_mean"),
        )
        .where(col("min_factor") < col("max_factor"))
    )
