"""Fare changes adjusted for traffic mix: a chained price index and carrier entry effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    every,
    exp,
    explode,
    isnotnull,
    lag,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from airlattice.defaults import QUARTERS
from airlattice.functions.measures import CENTS_PER_DOLLAR, cents
from airlattice.operators.dimensions import join_lookup, filter_listed_carriers
from airlattice.operators.routes import with_airport_pair
from airlattice.schemas import PAIR_KEY, PERIOD_KEY
from airlattice.workspace import broadcast_if_small, checkpoint_frame

# Fares outside this range (in dollars) are treated as award tickets or data errors.
VALID_FARE_RANGE = (25, 2500)
INDEX_BASE = 100


def _aggregate_sales(markets: DataFrame, period_keys: Sequence[str]) -> DataFrame:
    """Sum `passengers` and revenue in `cents` over valid fares for each period, carrier and airport pair."""
    passengers = col("passengers")
    fare = col("mktfare")
    return (
        with_airport_pair(
            markets.where(
                (passengers > 0)
                & fare.between(*VALID_FARE_RANGE)
                & isnotnull("opcarrier")
            )
        )
        .groupBy(*period_keys, col("opcarrier").alias("carrier"), *PAIR_KEY)
        .agg(
            F.sum(passengers).alias("passengers"),
            F.sum(passengers * cents(fare)).alias("cents"),
        )
    )


def fare_price_index(markets: DataFrame) -> DataFrame:
    """Compute a quarterly chained Fisher index for each carrier and for all carriers (null `opcarrier`).

    An item is a carrier's airport pair. Each quarter is compared with the previous available quarter in its
    series, using only items present in both. If no items match, the index is carried forward unchanged.
    """
    item_keys = ["carrier", *PAIR_KEY]
    period = struct(*PERIOD_KEY)
    # If an item was sold in the series' previous quarter, lag returns that sale, so no self-join is needed.
    sale = struct(period.alias("period"), "passengers", "cents")
    previous_sale = lag(sale).over(Window.partitionBy(*item_keys).orderBy(*PERIOD_KEY))
    passengers = col("passengers")
    previous_passengers = col("before.passengers")
    period_comparisons = (
        _aggregate_sales(markets.where(col("quarter").isin(*QUARTERS)), PERIOD_KEY)
        .withColumn("before", previous_sale)
        .withColumn("opcarrier", explode(array("carrier", lit(None))))
        .groupBy("opcarrier", *PERIOD_KEY, "before.period")
        .agg(
            count("*").alias("items"),
            (
                F.sum(col("cents") / passengers * previous_passengers)
                / F.sum("before.cents")
            ).alias("laspeyres"),
            (
                F.sum("cents")
                / F.sum(col("before.cents") / previous_passengers * passengers)
            ).alias("paasche"),
        )
    )
    series_window = Window.partitionBy("opcarrier").orderBy(*PERIOD_KEY)
    log_fisher = zeroifnull(log(col("matched.laspeyres") * col("matched.paasche")) / 2)
    return (
        period_comparisons.groupBy("opcarrier", *PERIOD_KEY)
        .agg(F.max(struct("period", "items", "laspeyres", "paasche")).alias("latest"))
        .withColumn(
            "matched",
            when(
                col("latest.period") == lag(period).over(series_window), col("latest")
            ),
        )
        .select(
            *("opcarrier", *PERIOD_KEY),
            zeroifnull("matched.items").alias("matched_items"),
            *("matched.laspeyres", "matched.paasche"),
            (INDEX_BASE * exp(F.sum(log_fisher).over(series_window))).alias(
                "fare_index"
            ),
        )
    )


def carrier_entry_effects(markets: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compare incumbent fares a year before and after a listed carrier enters an already served airport pair.

    The after/before fare ratio is divided by the geometric mean ratio of the control pairs: other pairs at
    either airport with the same carriers in all three years. Controls are pre-aggregated per airport to
    avoid a self-join of airport pairs.
    """
    is_before, is_entry_year, is_after = (
        col("lead") == offset for offset in (-1, 0, 1)
    )
    sales_columns = ("cents", "passengers")

    def incumbent_fare(suffix: str) -> Column:
        revenue, passengers = (
            F.sum(when(col("incumbent"), col(f"{name}_{suffix}")))
            for name in sales_columns
        )
        return (revenue / passengers / CENTS_PER_DOLLAR).alias(f"fare_{suffix}")

    carrier_stats = (
        filter_listed_carriers(_aggregate_sales(markets, ["year"]), airlines)
        .withColumn("lead", explode(lit([-1, 0, 1]).cast("array<bigint>")))
        .groupBy((col("year") - col("lead")).alias("year"), *PAIR_KEY, "carrier")
        .agg(
            bool_or(is_before).alias("incumbent"),
            (bool_or(is_entry_year) & ~bool_or(is_before)).alias("enters"),
            (count("*") == 3).alias("stays"),
            *(
                F.sum(when(is_before, col(name))).alias(f"{name}_before")
                for name in sales_columns
            ),
            *(
                F.sum(when(is_after, col(name))).alias(f"{name}_after")
                for name in sales_columns
            ),
        )
    )
    pair_stats = checkpoint_frame(
        carrier_stats.groupBy("year", *PAIR_KEY)
        .agg(
            collect_list(when(col("enters"), col("carrier"))).alias("entrants"),
            count_if("incumbent").alias("incumbents"),
            *map(incumbent_fare, ("before", "after")),
            every("stays").alias("is_control"),
        )
        .where(col("incumbents") > 0)
    )
    fare_ratio = col("fare_after") / col("fare_before")
    controls = broadcast_if_small(
        pair_stats.where("is_control")
        .withColumn("airport", explode(array(*PAIR_KEY)))
        .groupBy(array("year", "airport").alias("place"))
        .agg(count("*").alias("pairs"), F.sum(log(fare_ratio)).alias("logs"))
    )
    join_keys = {f"{endpoint}_place": array("year", endpoint) for endpoint in PAIR_KEY}
    entries = pair_stats.withColumn("entrant", explode("entrants")).withColumns(
        join_keys
    )
    control_count, log_sum = (
        zeroifnull(f"a_{name}") + zeroifnull(f"b_{name}") for name in ("pairs", "logs")
    )
    control_ratio = exp(try_divide(log_sum, control_count))
    return join_lookup(
        entries, controls, "left", a="airport_a_place", b="airport_b_place"
    ).select(
        col("year").cast("int"),
        *(*PAIR_KEY, "entrant", "incumbents", "fare_before", "fare_after"),
        control_count.alias("control_pairs"),
        control_ratio.alias("control_ratio"),
        (fare_ratio / control_ratio).alias("relative_change"),
    )
