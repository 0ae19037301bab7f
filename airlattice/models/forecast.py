"""Forecasting departures per airport.

Overall traffic is modeled with a trend and seasonality. Each airport's share of that traffic has its own
drift and seasonality, both regularized so that low-traffic airports stay close to the overall pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    element_at,
    exp,
    explode,
    least,
    lit,
)

from airlattice.defaults import QUARTERS
from airlattice.functions.aggregates import sum_if
from airlattice.schemas import ORIGIN, PERIOD_KEY
from airlattice.workspace import collect_bounded, checkpoint_frame

_YEARLY_DISCOUNT = 0.8
# Prior precisions, assuming an airport's share drifts by about 3% a year and varies seasonally by about 10%.
_DRIFT_PRIOR = 1000
_SEASON_PRIOR = 100
_MID_YEAR = 2.5


@dataclass(frozen=True)
class _OverallTrafficStats:
    """Quarterly forecast of overall traffic, with summary statistics of its time-decayed history.

    `centre` and `spread` are the weighted mean and variance of time.
    """

    forecast: list[float]
    volume: float
    quarter_shares: list[float]
    centre: float
    spread: float

    @classmethod
    def fit(cls, history: list[Row], year: int) -> Self:
        """Fit on one total per historical period. Time is measured in years from the middle of `year`."""
        if not history:
            return cls([0.0] * len(QUARTERS), 1.0, [0.0] * len(QUARTERS), 0.0, 0.0)
        years, quarters, counts = np.array(sorted(history), float).T
        time = years - year + (quarters - _MID_YEAR) / 4
        weights = counts * _YEARLY_DISCOUNT**-time

        # Center the terms so that a trend or seasonal coefficient with no supporting data is estimated as zero.
        level = np.log(counts).mean()
        mean_year = years.mean()
        quarter_dummies = np.equal.outer(quarters, QUARTERS)
        design_matrix = np.column_stack([years - mean_year, quarter_dummies])
        sqrt_weights = np.sqrt(weights)
        growth, *seasonality = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            (np.log(counts) - level) * sqrt_weights,
        )[0]
        mean_time = float(np.average(time, weights=weights))
        return cls(
            forecast=np.exp(
                level + growth * (year - mean_year) + np.array(seasonality)
            ).tolist(),
            volume=float(weights.sum()),
            quarter_shares=np.average(
                quarter_dummies, axis=0, weights=weights
            ).tolist(),
            centre=mean_time,
            spread=float(np.average((time - mean_time) ** 2, weights=weights)),
        )


def forecast_traffic(markets: DataFrame, year: int) -> DataFrame:
    """Return forecast, actual and prior-year market counts per airport and quarter of `year`.

    Only airports with departures before `year` are included. Quarters absent from the entire table are
    treated as missing rather than zero.
    """
    counts = checkpoint_frame(
        markets.where(col("year") <= year)
        .groupBy(col(ORIGIN).alias("airport_id"), *PERIOD_KEY)
        .count()
    )
    quarter = col("quarter")
    volume = col("volume")
    is_history = (col("year") < year) & quarter.isin(*QUARTERS)
    overall = _OverallTrafficStats.fit(
        collect_bounded(
            counts.where(is_history).dropna().groupBy(*PERIOD_KEY).sum("count"),
            "periods",
        ),
        year,
    )

    def sum_by_quarter(condition: Column, value: Column | str) -> Column:
        return array(
            *(
                sum_if(condition & (quarter == quarter_number), value)
                for quarter_number in QUARTERS
            )
        )

    time = col("year") - year + (quarter - _MID_YEAR) / 4
    decayed_count = col("count") * F.pow(_YEARLY_DISCOUNT, -time)
    airport_stats = (
        counts.dropna()
        .groupBy("airport_id")
        .agg(
            bool_or(col("year") < year).alias("known"),
            sum_if(is_history, decayed_count).alias("volume"),
            sum_if(is_history, decayed_count * (time - overall.centre)).alias("moment"),
            sum_by_quarter(is_history, decayed_count).alias("volumes"),
            sum_by_quarter(col("year") == year, "count").alias("actual"),
            sum_by_quarter(col("year") == year - 1, "count").alias("year_ago"),
        )
    )

    # Estimate drift with one Newton step of a Poisson regression of the airport's share on time.
    drift = col("moment") / (volume * overall.spread + _DRIFT_PRIOR)
    drift_factor = exp(
        drift * ((quarter - _MID_YEAR) / 4 - overall.centre)
        - drift * drift * overall.spread / 2
    )
    expected_volume = volume * element_at(lit(overall.quarter_shares), quarter)
    seasonal_factor = (element_at("volumes", quarter) + _SEASON_PRIOR) / (
        expected_volume + _SEASON_PRIOR
    )
    share = least(volume / overall.volume * drift_factor * seasonal_factor, lit(1.0))
    return (
        airport_stats.where("known")
        .withColumn("quarter", explode(lit(list(QUARTERS))))
        .select(
            "airport_id",
            quarter,
            element_at("actual", quarter).alias("actual_markets"),
            element_at("year_ago", quarter).alias("year_ago_markets"),
            (share * element_at(lit(overall.forecast), quarter)).alias(
                "forecast_markets"
            ),
        )
    )
