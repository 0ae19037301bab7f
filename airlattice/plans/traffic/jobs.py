"""Jobs that report on traffic, competition and fares."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import (
    connections,
    fares,
    itineraries,
    places,
    price_changes,
    rollups,
    traffic,
)
from airlattice.sources.tables import Tables


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic metrics by carrier and quarter, by carrier and year, by year and overall.

    `grain` is the aggregation level. Distinct tickets are counted exactly per level, as a ticket can span carriers.
    """
    return rollups.traffic_rollup(Tables(spark, data_dir).markets)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top 100 airport pairs by passengers, combining both directions.

    Returns one row per year and rank, with current airport codes and the pair's share of the year's total.
    """
    tables = Tables(spark, data_dir)
    return traffic.top_routes(tables.markets, tables.airports)


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure route concentration and compare the leading carrier's fares with its competitors'.

    Returns one row per year and airport pair: the Herfindahl index, the leading carrier, and the
    passenger-weighted fares of the leader and of the other carriers.
    """
    tables = Tables(spark, data_dir)
    return traffic.route_competition(tables.markets, tables.airlines)


def carrier_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify codeshares and regional partnerships from ticket data.

    Returns one row per year, ticketing carrier and operating carrier, with the operator's share of the ticketing
    carrier's markets and the airport pairs that the ticketing carrier does not operate itself.
    """
    return traffic.carrier_partnerships(Tables(spark, data_dir).markets)


def flown_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by nonstop segment, including connecting passengers.

    Returns one row per year and directed pair of consecutive airport codes in the markets' paths.
    """
    return traffic.flown_segments(Tables(spark, data_dir).markets)


def connecting_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each carrier's hubs from its connecting traffic.

    Returns one row per year, carrier and connecting airport, with connecting passengers, originating or
    terminating passengers, and the connecting share.
    """
    return traffic.connecting_hubs(Tables(spark, data_dir).markets)


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous service on each airport pair to reveal seasonal and discontinued routes.

    Returns one row per carrier, pair and run of consecutive quarters, flagged if still active.
    """
    return traffic.service_spells(Tables(spark, data_dir).markets)


def route_circuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route circuity: miles flown divided by great-circle distance.

    Returns one row per year, carrier and directed route, with its share of nonstop markets.
    """
    tables = Tables(spark, data_dir)
    return places.route_circuity(tables.markets, tables.airports)


def itinerary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticket as one-way, round trip, circle trip, open jaw or multi-city.

    Returns one row per ticket, with its stops and total fare. The shape is unknown if the legs cannot be
    ordered.
    """
    return itineraries.itinerary_shapes(Tables(spark, data_dir).markets)


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yield (fare per mile) within distance bands, since short trips cost more per mile.

    Returns one row per year, known carrier and 500-mile band, with the exact median fare and the yield
    relative to the band's overall yield.
    """
    tables = Tables(spark, data_dir)
    return fares.fare_per_mile(tables.markets, tables.airlines)


def route_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare trends per route, controlling for seasonality.

    Returns one row per directed route and quarter, with the mean fare for that quarter, for the same quarter
    a year earlier, and for the trailing four quarters.
    """
    return fares.route_fare_trend(Tables(spark, data_dir).markets)


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained fare index (base 100) that separates price changes from changes in route mix.

    Returns one row per carrier and quarter. Rows with a null carrier hold the index across all carriers.
    """
    return price_changes.fare_price_index(Tables(spark, data_dir).markets)


def carrier_entry_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a new entrant on incumbent carriers' fares.

    Returns one row per year, airport pair and entrant, using neighbouring pairs with unchanged carriers as controls.
    """
    tables = Tables(spark, data_dir)
    return price_changes.carrier_entry_effects(tables.markets, tables.airlines)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier fares that are likely data errors.

    Returns one row per market whose fare is more than three interquartile ranges outside its route's exact
    quartiles. Only routes with at least eight fares are checked.
    """
    return fares.fare_outliers(Tables(spark, data_dir).markets)


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare through fares with the cheapest combinations of separate tickets.

    Returns one row per year, carrier and directed route, with its mean fare and the cheapest paths of up to
    two and up to three legs.
    """
    return connections.cheapest_connections(Tables(spark, data_dir).markets)
