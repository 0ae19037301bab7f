"""Estimating miles flown from the airports in a market's itinerary."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    element_at,
    greatest,
    inline,
    isnull,
    least,
    lit,
    size,
    try_divide,
    when,
)

from airlattice.functions.pairs import airports_touched, flights
from airlattice.workspace import broadcast_if_small, collect_bounded, checkpoint_frame

_FLIGHT_COUNT_CAP = 4


def _flight_count() -> Column:
    count = coalesce("mktcoupons", size(airports_touched()) - 1, lit(0))
    return greatest(least(count, lit(_FLIGHT_COUNT_CAP)), lit(0))


def _segment_key(airport_a: Column, airport_b: Column) -> Column:
    return concat_ws(
        ":", least(airport_a, airport_b), greatest(airport_a, airport_b)
    ).alias("segment")


@dataclass(frozen=True)
class MilesModel:
    """Estimates a connecting market's miles as the sum of its segment distances.

    `segments` holds the mean nonstop distance of the markets between each airport pair. When no segment-based
    estimate is available, `fallback` adds the mean detour for that flight count to the nonstop distance.
    """

    segments: DataFrame
    fallback: Column

    @classmethod
    def fit(cls, markets: DataFrame, year: int) -> Self:
        """Fit the model on positive miles flown before `year`, in a single pass over `markets`."""
        flown_miles = col("mktmilesflown")
        nonstop_miles = col("nonstopmiles")
        measures = {
            "flown": flown_miles,
            "direct": nonstop_miles,
            "detour": flown_miles - nonstop_miles,
        }
        segment_key = _segment_key(
            airports_touched()[0], element_at(airports_touched(), -1)
        )
        totals = checkpoint_frame(
            markets.where((col("year") < year) & (flown_miles > 0))
            .groupBy(segment_key, _flight_count().alias("flights"))
            .agg(
                *(
                    F.sum(value).alias(f"{name}_sum")
                    for name, value in measures.items()
                ),
                *(
                    F.count(value).alias(f"{name}_count")
                    for name, value in measures.items()
                ),
            )
        )

        def mean(name: str) -> Column:
            return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)

        means_by_flight_count = totals.rollup("flights").agg(
            mean("detour"), mean("flown")
        )
        mean_rows = collect_bounded(
            means_by_flight_count, "flight counts", _FLIGHT_COUNT_CAP + 2
        )
        fallbacks = [lit(None).cast("double")]
        for num_flights, mean_detour, mean_miles in sorted(
            mean_rows, key=lambda row: row["flights"] is None
        ):
            estimate = greatest(
                coalesce(nonstop_miles + mean_detour, lit(mean_miles)), lit(0.0)
            )
            fallbacks.append(
                estimate
                if num_flights is None
                else when(_flight_count() == num_flights, estimate)
            )
        return cls(
            totals.groupBy("segment").agg(mean("direct")).where(col("direct") > 0),
            coalesce(*fallbacks),
        )

    def predict(self, markets: DataFrame) -> DataFrame:
        """Add `estimated_miles`, which is finite and non-negative, or null if there was no training data."""
        needs_path = (size(airports_touched()) > 2) | isnull("nonstopmiles")
        path_lengths = broadcast_if_small(
            markets.where(needs_path & ~array_contains(airports_touched(), ""))
            .select("airportgroup")
            .distinct()
            .select("airportgroup", inline(flights(airports_touched())))
            .select(
                "airportgroup", _segment_key(col("from_airport"), col("to_airport"))
            )
            .join(self.segments, "segment", "left")
            .groupBy("airportgroup")
            .agg(
                when(F.count("direct") == F.count("*"), F.sum("direct")).alias(
                    "path_miles"
                )
            )
            .dropna()
        )
        estimate = coalesce(when(needs_path, col("path_miles")), self.fallback)
        return markets.join(path_lengths, "airportgroup", "left").select(
            *markets.columns, estimate.alias("estimated_miles")
        )
