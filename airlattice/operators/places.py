"""Geographic aggregations based on airport cities, names and coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from airlattice.functions.aggregates import sums
from airlattice.functions.geo import great_circle_miles
from airlattice.functions.measures import FARES, MILES
from airlattice.functions.names import airport_label
from airlattice.operators.dimensions import (
    current_airports,
    join_lookup,
    filter_listed_carriers,
)
from airlattice.operators.routes import (
    with_airport_pair,
    route_totals,
    total_column_names,
)
from airlattice.schemas import DESTINATION, GRAPH_KEY, ORIGIN, PAIR_KEY, ROUTE


def route_circuity(markets: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the ratio of mean miles flown to great-circle distance for each year, carrier and route."""
    routes = (
        markets.where((col("mktmilesflown") > 0) & isnotnull("opcarrier"))
        .groupBy("year", "opcarrier", *ROUTE)
        .agg(
            count("*").alias("markets"),
            avg("mktmilesflown").alias("mean_miles"),
            (count_if(col("mktcoupons") == 1) / count("*")).alias("nonstop_share"),
        )
    )
    coordinates = [
        col(f"{endpoint}_{axis}")
        for endpoint in ("origin", "destination")
        for axis in ("latitude", "longitude")
    ]
    circuity = (col("mean_miles") / col("direct_miles")).alias("circuity")
    return (
        join_lookup(
            routes,
            current_airports(airports, "latitude", "longitude"),
            origin=ORIGIN,
            destination=DESTINATION,
        )
        .withColumn("direct_miles", great_circle_miles(*coordinates))
        .where(col("direct_miles") >= 1)
        .select(
            "year",
            "opcarrier",
            *ROUTE,
            "markets",
            "direct_miles",
            "mean_miles",
            circuity,
            "nonstop_share",
        )
    )


def city_pairs(markets: DataFrame, airports: DataFrame) -> DataFrame:
    """Build the yearly undirected city graph across all carriers, mapping each airport to its current city."""
    measures = (MILES, FARES)
    city_columns = ("a_city_market_id", "b_city_market_id")
    pair_totals = (
        with_airport_pair(markets)
        .groupBy("year", "opcarrier", *PAIR_KEY)
        .agg(
            count("*").alias("markets"),
            zeroifnull(F.sum("passengers")).alias("passengers"),
            *(total for measure in measures for total in measure.totals()),
        )
    )
    return (
        join_lookup(
            pair_totals,
            current_airports(airports, "city_market_id"),
            a="airport_a",
            b="airport_b",
        )
        .where(col(city_columns[0]) != col(city_columns[1]))
        .groupBy(
            "year",
            least(*city_columns).alias("city_a"),
            greatest(*city_columns).alias("city_b"),
        )
        .agg(
            *sums([*total_column_names(measures), "passengers"]),
            count_distinct(*PAIR_KEY).alias("airport_pairs"),
            count_distinct("opcarrier").alias("carriers"),
        )
        .withColumns({"mean_miles": MILES.mean(), "mean_fare": FARES.mean()})
        .drop(*MILES.parts, *FARES.parts)
    )


def labelled_airports(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Count distinct airport ids and markets for each year, listed carrier and name-and-city label."""
    label = airport_label(
        col("display_airport_name"), col("display_city_market_name_full")
    )
    labels = airports.groupBy("airport_id").agg(collect_set(label).alias("labels"))
    totals = filter_listed_carriers(route_totals(markets), airlines)
    at_origin = col("at_origin")
    endpoint_labels = when(at_origin, col("origin_labels")).otherwise(
        col("destination_labels")
    )
    counted_at_origin = ~at_origin & array_contains("origin_labels", col("label"))
    return (
        join_lookup(totals, labels, "left", origin=ORIGIN, destination=DESTINATION)
        .withColumn("at_origin", explode(lit([True, False])))
        .withColumn("label", explode(endpoint_labels))
        .groupBy(*GRAPH_KEY, "label")
        .agg(
            count_distinct(
                when(at_origin, col(ORIGIN)).otherwise(col(DESTINATION))
            ).alias("airport_ids"),
            F.sum(when(counted_at_origin, 0).otherwise(col("markets"))).alias(
                "markets"
            ),
        )
    )
