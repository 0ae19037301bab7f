"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle the whole table."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from airlattice.operators.rollups import aggregate_by_grains
from airlattice.schemas import DESTINATION, ORIGIN, PERIOD_KEY, ROUTE

FARE_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# 2**14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_REGISTER_BITS = 14
_MERGE_TASKS = 256


def build_distinct_sketches(markets: DataFrame) -> DataFrame:
    """Count markets and build HyperLogLog sketches of tickets and routes per period and carrier."""
    route_hash = when(isnotnull(ORIGIN) & isnotnull(DESTINATION), xxhash64(*ROUTE))
    return markets.groupBy(*PERIOD_KEY, "opcarrier").agg(
        count("*").alias("markets"),
        hll_sketch_agg("itinid", _REGISTER_BITS).alias("itineraries"),
        hll_sketch_agg(route_hash, _REGISTER_BITS).alias("routes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickets and routes by year, by carrier, by both and overall from `build_distinct_sketches`."""
    return aggregate_by_grains(
        sketches,
        {
            "year_carrier": ["year", "opcarrier"],
            "year": ["year"],
            "carrier": ["opcarrier"],
            "all": [],
        },
        F.sum("markets").alias("markets"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("itineraries", "routes")
        ),
    )


def fare_quantiles(
    markets: DataFrame,
    quantiles: Mapping[str, float] = FARE_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate fare quantiles per year and carrier, with a relative rank error of at most `rank_error`."""
    estimates = percentile_approx(
        "mktfare", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        markets.where(isnotnull("mktfare"))
        .groupBy("year", "opcarrier")
        .agg(count("*").alias("fares"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def frequent_paths(markets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all airport sequences whose share of markets is at least `min_support`, and none below half of that.

    The frequent-items sketch has an error below a quarter of `min_support`, so the threshold is set midway
    between the two bounds. Per-partition sketches are merged in two stages so no single task reads them all.
    """
    max_items_tracked = lit(math.ceil(16 / min_support))
    threshold = 0.75 * min_support
    return (
        markets.where(isnotnull("airportgroup"))
        .withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("airportgroup"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("markets"),
        )
        # Group by a constant key, because Spark cannot combine zero sketches into an empty sketch.
        .groupBy(lit(True))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("markets").alias("total_markets"),
        )
        .select(
            inline(
                call_function(
                    "approx_top_k_estimate",
                    col("sketch"),
                    lit(math.ceil(2 / min_support)),
                )
            ),
            "total_markets",
        )
        .toDF("airportgroup", "markets", "total_markets")
        .where(col("markets") >= threshold * col("total_markets"))
    )
