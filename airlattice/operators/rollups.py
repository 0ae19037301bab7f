"""Aggregations at multiple grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lag, struct, when

from airlattice.functions.aggregates import sums
from airlattice.functions.measures import CENTS_PER_DOLLAR, cents
from airlattice.schemas import PERIOD_KEY

_TRAFFIC_GRAINS = {
    "quarter_carrier": [*PERIOD_KEY, "opcarrier"],
    "year_carrier": ["year", "opcarrier"],
    "year": ["year"],
    "all": [],
}


def aggregate_by_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at each named grain. The `grain` column distinguishes subtotals from groups with a null key."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    grain_name = coalesce(
        *(
            when(F.grouping_id() == grouping_id(grain), name)
            for name, grain in grains.items()
        )
    )
    totals = df.groupingSets([list(grain) for grain in grains.values()], *keys).agg(
        *aggregates, grain_name.alias("grain")
    )
    return totals.select("grain", *totals.columns[:-1])


def traffic_rollup(markets: DataFrame) -> DataFrame:
    """Aggregate markets, tickets, passengers, revenue and passenger miles by quarter and carrier, with subtotals.

    Markets are pre-aggregated to one row per ticket, quarter and carrier. At each grain, only a ticket's first
    row in each group is counted, which turns the distinct counts into sums that can be rolled up.
    """
    base_grain = ["year", "opcarrier", "quarter"]
    passengers = col("passengers")
    metrics = {
        "markets": count("*"),
        "passengers": F.sum(passengers),
        "cents": F.sum(passengers * cents(col("mktfare"))),
        "passenger_miles": F.sum(passengers * col("mktmilesflown")),
    }

    def is_first_in_group(keys: Sequence[str]) -> Column:
        group_key = struct("itinid", *keys)
        previous_key = lag(group_key).over(
            Window.partitionBy("itinid").orderBy(*base_grain)
        )
        return isnotnull("itinid") & ~previous_key.eqNullSafe(group_key)

    totals = (
        markets.groupBy("itinid", *base_grain)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumns(
            {
                f"in_{grain}": is_first_in_group(keys).cast("long")
                for grain, keys in _TRAFFIC_GRAINS.items()
            }
        )
        .groupBy(*base_grain)
        .agg(*sums([*metrics, *(f"in_{grain}" for grain in _TRAFFIC_GRAINS)]))
    )
    itineraries = coalesce(
        *(when(col("grain") == grain, col(f"in_{grain}")) for grain in _TRAFFIC_GRAINS)
    )
    return aggregate_by_grains(
        totals, _TRAFFIC_GRAINS, *sums(totals.columns[len(base_grain) :])
    ).select(
        *("grain", *PERIOD_KEY, "opcarrier", "markets"),
        itineraries.alias("itineraries"),
        passengers,
        (col("cents") / CENTS_PER_DOLLAR).alias("revenue"),
        "passenger_miles",
    )
