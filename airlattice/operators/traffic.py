"""Traffic analysis: route rankings, competition, carrier partnerships, segments and service history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    try_divide,
    when,
    zeroifnull,
)

from airlattice.functions.aggregates import sum_if, sums
from airlattice.functions.measures import CENTS_PER_DOLLAR, cents
from airlattice.functions.pairs import airports_touched, flights
from airlattice.operators.dimensions import (
    current_airports,
    join_lookup,
    filter_listed_carriers,
)
from airlattice.operators.routes import with_airport_pair
from airlattice.schemas import PAIR_KEY, PERIOD_KEY
from airlattice.workspace import broadcast_if_small, checkpoint_frame


def top_routes(markets: DataFrame, airports: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` airport pairs by passengers for each year, with their current airport codes."""
    pair_totals = checkpoint_frame(
        with_airport_pair(markets.where(col("passengers") > 0))
        .groupBy("year", *PAIR_KEY)
        .agg(F.sum("passengers").alias("passengers"), count("*").alias("markets"))
    )
    year_totals = pair_totals.groupBy("year").agg(
        F.sum("passengers").alias("year_passengers")
    )
    rank = row_number().over(
        Window.partitionBy("year").orderBy(desc("passengers"), *PAIR_KEY)
    )
    top_pairs = (
        pair_totals.withColumn("route_rank", rank)
        .where(col("route_rank") <= top_n)
        .join(year_totals, "year")
    )
    return join_lookup(
        top_pairs,
        current_airports(airports, "airport"),
        "left",
        a="airport_a",
        b="airport_b",
    ).select(
        "year",
        "route_rank",
        *PAIR_KEY,
        col("a_airport").alias("code_a"),
        col("b_airport").alias("code_b"),
        "passengers",
        "markets",
        (col("passengers") / col("year_passengers")).alias("passenger_share"),
    )


def route_competition(markets: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute listed-carrier concentration (HHI) and leader versus rival mean fares per year and airport pair."""
    passengers = col("passengers")
    is_paid = col("mktfare") > 0
    carrier_totals = (
        with_airport_pair(markets.where(passengers > 0))
        .groupBy("year", *PAIR_KEY, col("opcarrier").alias("carrier"))
        .agg(
            F.sum(passengers).alias("passengers"),
            sum_if(is_paid, passengers).alias("payers"),
            sum_if(is_paid, passengers * cents(col("mktfare"))).alias("cents"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("year", *PAIR_KEY).orderBy(passengers.desc(), "carrier")
    )
    is_leader = col("leads")

    def mean_fare(condition: Column) -> Column:
        return try_divide(
            sum_if(condition, "cents"), sum_if(condition, "payers") * CENTS_PER_DOLLAR
        )

    return (
        filter_listed_carriers(carrier_totals, airlines)
        .withColumn("leads", rank == 1)
        .groupBy("year", *PAIR_KEY)
        .agg(
            F.sum(passengers).alias("passengers"),
            count("*").alias("carriers"),
            (F.sum(F.pow(passengers, 2)) / F.pow(F.sum(passengers), 2)).alias("hhi"),
            F.max(when(is_leader, col("carrier"))).alias("leader"),
            (F.max(passengers) / F.sum(passengers)).alias("leader_share"),
            mean_fare(is_leader).alias("leader_fare"),
            mean_fare(~is_leader).alias("rival_fare"),
        )
    )


def carrier_partnerships(markets: DataFrame) -> DataFrame:
    """Compute sales share and count pairs the seller does not operate, per year, ticketing and operating carrier."""
    group_keys = ["year", "tkcarrier", "opcarrier"]
    sales = checkpoint_frame(
        with_airport_pair(markets.dropna(subset=["tkcarrier", "opcarrier"]))
        .groupBy(*group_keys, *PAIR_KEY)
        .agg(count("*").alias("markets"))
    )
    operated = sales.select(
        "year", col("opcarrier").alias("tkcarrier"), *PAIR_KEY, lit(True).alias("own")
    ).distinct()
    total_sold = F.sum("markets").over(Window.partitionBy("year", "tkcarrier"))
    return (
        sales.join(operated, ["year", "tkcarrier", *PAIR_KEY], "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("markets").alias("markets"),
            count("*").alias("airport_pairs"),
            count_if(isnull("own")).alias("added_pairs"),
        )
        .select(
            *group_keys,
            "markets",
            (col("markets") / total_sold).alias("sold_share"),
            "airport_pairs",
            "added_pairs",
        )
    )


def flown_segments(markets: DataFrame) -> DataFrame:
    """Count coupons and local and connecting passengers per year and directed flight segment."""
    path = col("path")
    return (
        markets.groupBy("year", "airportgroup")
        .agg(
            count("*").alias("coupons"),
            zeroifnull(F.sum("passengers")).alias("passengers"),
        )
        .withColumn("path", airports_touched())
        .where(~array_contains(path, ""))
        .select(
            "*",
            (size(path) - 2).alias("last_flight"),
            posexplode(flights(path)).alias("flight_no", "flight"),
        )
        .groupBy("year", "flight.from_airport", "flight.to_airport")
        .agg(
            *sums(["coupons", "passengers"]),
            sum_if(col("last_flight") == 0, "passengers").alias("local_passengers"),
            sum_if(col("flight_no") < col("last_flight"), "passengers").alias(
                "onward_passengers"
            ),
        )
    )


def connecting_hubs(markets: DataFrame) -> DataFrame:
    """Count local and connecting passengers per year, carrier and airport with connecting traffic."""
    path = col("path")
    is_connection = col("stop").between(1, size("path") - 2)
    connecting_passengers = col("connecting_passengers")
    local_passengers = col("local_passengers")
    return (
        markets.where((col("passengers") > 0) & isnotnull("opcarrier"))
        .withColumn("path", airports_touched())
        .where((size(path) > 1) & ~array_contains(path, ""))
        .select("*", posexplode(path).alias("stop", "airport"))
        .groupBy("year", "opcarrier", "airport")
        .agg(
            sum_if(~is_connection, "passengers").alias("local_passengers"),
            sum_if(is_connection, "passengers").alias("connecting_passengers"),
        )
        .where(connecting_passengers > 0)
        .withColumn(
            "connecting_share",
            connecting_passengers / (connecting_passengers + local_passengers),
        )
    )


def service_spells(markets: DataFrame) -> DataFrame:
    """Find runs of consecutive quarters in which a carrier served an airport pair (gaps and islands).

    A quarter that is missing from the entire table does not count as a gap.
    """
    markets = markets.dropna(subset=list(PERIOD_KEY))
    period_window = Window.orderBy(*PERIOD_KEY)
    periods = (
        markets.select(*PERIOD_KEY)
        .distinct()
        .withColumns(
            {
                "period_no": row_number().over(period_window),
                "is_last": isnull(lead("year").over(period_window)),
            }
        )
    )
    service_keys = ["opcarrier", *PAIR_KEY]
    period_no = col("period_no")
    return (
        with_airport_pair(markets.dropna(subset=["opcarrier"]))
        .groupBy(*service_keys, *PERIOD_KEY)
        .agg(count("*").alias("markets"))
        .join(broadcast_if_small(periods), list(PERIOD_KEY))
        .withColumn(
            "spell",
            period_no
            - row_number().over(Window.partitionBy(*service_keys).orderBy(period_no)),
        )
        .groupBy(*service_keys, "spell")
        .agg(
            *(min_by(key, period_no).alias(f"first_{key}") for key in PERIOD_KEY),
            *(max_by(key, period_no).alias(f"last_{key}") for key in PERIOD_KEY),
            count("*").cast("int").alias("quarters"),
            F.sum("markets").alias("markets"),
            F.max("is_last").alias("ongoing"),
        )
        .drop("spell")
    )
