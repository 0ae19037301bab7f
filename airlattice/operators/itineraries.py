"""Reconstruct and classify itineraries from market rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    element_at,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airlattice.functions.measures import CENTS_PER_DOLLAR, cents
from airlattice.schemas import DESTINATION, ORIGIN, ROUTE
from airlattice.workspace import pin_for_join

_LEG_COLUMNS = ("mktid", *ROUTE, "mktfare")


def itinerary_shapes(markets: DataFrame, ordinary_rows: int = 1000) -> DataFrame:
    """Return each itinerary's distinct leg count, total fare, ordered stops and shape.

    Itineraries with up to `ordinary_rows` rows are collected into arrays in one shuffle. Larger ones are
    skewed keys, typically placeholder ids shared by unrelated markets. These are aggregated without
    collecting their legs, unless their stops must be listed.
    """
    legs = markets.select("itinid", *_LEG_COLUMNS)
    row_counts = legs.groupBy("itinid").count()
    skewed_ids, skewed_ids_for_join = pin_for_join(
        row_counts.where(col("count") > ordinary_rows).select("itinid")
    )
    if skewed_ids.isEmpty():
        return _classify_itineraries(legs)

    skewed_legs = legs.join(skewed_ids_for_join, "itinid", "left_semi").distinct()
    unordered, unordered_for_join = pin_for_join(_summarize_unordered_legs(skewed_legs))
    legs_to_classify = legs.join(
        skewed_ids_for_join, "itinid", "left_anti"
    ).unionByName(skewed_legs.join(unordered_for_join, "itinid", "left_anti"))
    return _classify_itineraries(legs_to_classify).unionByName(
        unordered, allowMissingColumns=True
    )


def _summarize_unordered_legs(legs: DataFrame) -> DataFrame:
    return (
        legs.groupBy("itinid")
        .agg(
            count("*").cast("int").alias("legs"),
            (F.sum(cents(col("mktfare"))) / CENTS_PER_DOLLAR).alias("total_fare"),
            (least(count_distinct("mktid"), *map(count, ROUTE)) < count("*")).alias(
                "unordered"
            ),
        )
        .where("unordered")
        .select("itinid", "legs", lit("unknown").alias("shape"), "total_fare")
    )


def _classify_itineraries(markets: DataFrame) -> DataFrame:
    legs = col("in_order")
    leg_count = size("in_order")
    origins = legs[ORIGIN]
    destinations = legs[DESTINATION]
    fares = array_compact(legs["mktfare"])
    valid_values = (
        array_distinct(legs["mktid"]),
        array_compact(origins),
        array_compact(destinations),
    )
    returns_to_origin = element_at(destinations, -1) == origins[0]
    shape = (
        when(least(*map(size, valid_values)) < leg_count, "unknown")
        .when(leg_count == 1, "one_way")
        .when(
            F.slice(origins, 2, leg_count - 1)
            != F.slice(destinations, 1, leg_count - 1),
            "open_jaw",
        )
        .when(returns_to_origin & (leg_count == 2), "round_trip")
        .when(returns_to_origin, "circle")
        .otherwise("chain")
    )
    stops = array_join(
        transform(legs, lambda leg: concat_ws("-", leg[ORIGIN], leg[DESTINATION])), ","
    )
    total_fare = (
        aggregate(fares, lit(0.0), lambda acc, fare: acc + cents(fare))
        / CENTS_PER_DOLLAR
    )
    return (
        markets.groupBy("itinid")
        .agg(sort_array(collect_set(struct(*_LEG_COLUMNS))).alias("in_order"))
        .withColumn("shape", shape)
        .select(
            "itinid",
            leg_count.alias("legs"),
            "shape",
            when(col("shape") != "unknown", stops).alias("stops"),
            when(size(fares) > 0, total_fare).alias("total_fare"),
        )
    )
