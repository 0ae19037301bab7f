"""Fare analysis: yields, trends and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, try_divide, when

from airlattice.functions.measures import CENTS_PER_DOLLAR, FARES, cents
from airlattice.operators.dimensions import filter_listed_carriers, period_number
from airlattice.operators.quantiles import weighted_quantiles
from airlattice.operators.routes import route_totals
from airlattice.schemas import GRAPH_KEY, PERIOD_KEY, ROUTE
from airlattice.workspace import broadcast_if_small, checkpoint_frame


def fare_per_mile(
    markets: DataFrame, airlines: DataFrame, band_miles: int = 500
) -> DataFrame:
    """Compute revenue per passenger mile and the passenger-weighted median fare by year, listed carrier and distance band."""
    keys = [*GRAPH_KEY, "band_from"]
    passengers = col("passengers")
    fare = col("mktfare")
    miles = col("mktmilesflown")
    totals_by_fare = (
        markets.where((passengers > 0) & (fare > 0) & (miles > 0))
        .withColumns(
            {
                "carrier": col("opcarrier"),
                "band_from": floor(miles / band_miles) * band_miles,
            }
        )
        .groupBy(*keys, "mktfare")
        .agg(
            F.sum(passengers).alias("passengers"),
            F.sum(passengers * miles).alias("passenger_miles"),
        )
    )
    histogram = checkpoint_frame(filter_listed_carriers(totals_by_fare, airlines))
    medians = weighted_quantiles(
        histogram, keys, "mktfare", "passengers", {"median_fare": Fraction(1, 2)}
    )

    band_window = Window.partitionBy("year", "band_from")
    carrier_yield = col("revenue") / col("passenger_miles")
    band_yield = F.sum("revenue").over(band_window) / F.sum("passenger_miles").over(
        band_window
    )
    return (
        histogram.groupBy(*keys)
        .agg(
            (F.sum(passengers * cents(fare)) / CENTS_PER_DOLLAR).alias("revenue"),
            F.sum("passenger_miles").alias("passenger_miles"),
        )
        .withColumns(
            {
                "fare_per_mile": carrier_yield,
                "relative_yield": try_divide(carrier_yield, band_yield),
            }
        )
        .join(medians, keys)
        .select(
            *keys,
            col("total").alias("passengers"),
            "fare_per_mile",
            "median_fare",
            "relative_yield",
        )
    )


def route_fare_trend(markets: DataFrame) -> DataFrame:
    """Compute each directed route's quarterly mean fare, year-over-year ratio and trailing four-quarter mean."""
    paid_markets = markets.where(col("mktfare") > 0).dropna(subset=list(ROUTE))
    trailing_window = (
        Window.partitionBy(*ROUTE)
        .orderBy(period_number(*map(col, PERIOD_KEY)))
        .rangeBetween(-3, 0)
    )
    year_ago_window = (
        Window.partitionBy(*ROUTE, "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        route_totals(paid_markets, [FARES], PERIOD_KEY)
        .withColumns(
            {
                f"trailing_{part}": F.sum(part).over(trailing_window)
                for part in FARES.parts
            }
        )
        .withColumn("year_ago_fare", F.max(FARES.mean()).over(year_ago_window))
        .select(
            *ROUTE,
            *PERIOD_KEY,
            "markets",
            FARES.mean().alias("mean_fare"),
            "year_ago_fare",
            try_divide(FARES.mean(), "year_ago_fare").alias("fare_ratio"),
            FARES.mean("trailing_").alias("trailing_fare"),
        )
    )


def fare_outliers(
    markets: DataFrame, iqr_multiplier: int = 3, min_markets: int = 8
) -> DataFrame:
    """Return markets whose fare is more than `iqr_multiplier` interquartile ranges below Q1 or above Q3 for the route."""
    priced_markets = markets.dropna(subset=["mktfare", *ROUTE])
    histogram = checkpoint_frame(priced_markets.groupBy(*ROUTE, "mktfare").count())
    quartiles = weighted_quantiles(
        histogram,
        ROUTE,
        "mktfare",
        "count",
        {"q1_fare": Fraction(1, 4), "q3_fare": Fraction(3, 4)},
    )
    fare, q1, q3 = (cents(col(name)) for name in ("mktfare", "q1_fare", "q3_fare"))
    margin = iqr_multiplier * (q3 - q1)
    return (
        priced_markets.join(
            broadcast_if_small(quartiles.where(col("total") >= min_markets)),
            list(ROUTE),
        )
        .withColumn(
            "side", when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
        )
        .where(isnotnull("side"))
        .select(
            "mktid",
            "year",
            *ROUTE,
            "mktfare",
            "q1_fare",
            "q3_fare",
            col("total").alias("route_markets"),
            "side",
        )
    )
