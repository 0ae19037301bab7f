"""What a market should cost: a regression of the log fare, corrected for carrier and airports."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    when,
    zeroifnull,
)

from airlattice.schemas import ROUTE
from airlattice.workspace import broadcast_if_small, checkpoint_with_metrics

_EFFECT_COLUMNS = ("opcarrier", *ROUTE)
# An effect is learned as if this many markets with no effect had been seen too, so rare keys stay near zero.
_PRIOR_MARKETS = 20
_DISTANCE_STEPS_PER_E_FOLD = 25
_LOG_FARE_LIMIT = math.log(1e12)


def _features(year: int) -> dict[str, Column]:
    """Each takes few values, so that the markets collapse into cells."""
    miles = coalesce(
        *(when(col(name) > 0, col(name)) for name in ("nonstopmiles", "mktmilesflown"))
    )
    distance = (
        rint(log(miles / 1000) * _DISTANCE_STEPS_PER_E_FOLD)
        / _DISTANCE_STEPS_PER_E_FOLD
    )
    features = {
        "distance": distance,
        "distance_squared": distance * distance,
        "distance_unknown": miles.isNull(),
        "connecting": col("mktcoupons") > 1,
        "years_ahead": col("year") - year,
        **{f"quarter_{quarter}": col("quarter") == quarter for quarter in (2, 3, 4)},
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _fit_effects(cells: DataFrame) -> dict[str, DataFrame]:
    """For each key column in turn, the shrunken mean of the `residual` that those before it leave."""
    shrunken_mean = F.sum(col("residual") * col("markets")) / (
        F.sum("markets") + _PRIOR_MARKETS
    )
    unexplained = col("residual") - zeroifnull("effect")
    effects = {}
    for key in _EFFECT_COLUMNS:
        effects[key] = broadcast_if_small(
            cells.groupBy(key).agg(shrunken_mean.alias("effect"))
        )
        cells = (
            cells.join(effects[key], key, "left")
            .withColumn("residual", unexplained)
            .drop("effect")
        )
    return effects


@dataclass(frozen=True)
class FareModel:
    """`log_fare` is the regression's estimate; `effects` has an amount to add for each known key of a column."""

    log_fare: Column
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, markets: DataFrame, year: int) -> Self:
        """Learn from the positive fares before `year`, in one pass over the markets."""
        features = _features(year)
        cells, seen = checkpoint_with_metrics(
            markets.where((col("year") < year) & (col("mktfare") > 0))
            .groupBy(
                *_EFFECT_COLUMNS,
                *(feature.alias(name) for name, feature in features.items()),
            )
            .agg(count("*").alias("markets"), avg(log("mktfare")).alias("label")),
            **{
                f"{name}_{of.__name__}": of(name)
                for name in ("label", *features)
                for of in (F.min, F.mean, F.max)
            },
        )
        varying = [
            name for name in features if seen[f"{name}_min"] != seen[f"{name}_max"]
        ]
        if not varying or seen["label_min"] == seen["label_max"]:
            return cls(lit(seen["label_mean"]).cast("double"), {})

        def tamed(name: str, feature: Column) -> Column:
            """An unknown value counts as the mean, and only the trend is carried beyond the range that was seen."""
            lowest, mean, highest = (
                lit(seen[f"{name}_{statistic}"]) for statistic in ("min", "mean", "max")
            )
            filled = coalesce(feature, mean)
            return (
                filled
                if name == "years_ahead"
                else greatest(lowest, least(filled, highest))
            )

        cells = cells.withColumns({name: tamed(name, col(name)) for name in varying})
        regression = GeneralizedLinearRegression(
            weightCol="markets", regParam=1e-6
        ).fit(VectorAssembler(inputCols=varying, outputCol="features").transform(cells))

        def estimate(columns: list[Column]) -> Column:
            terms = (
                column * float(weight)
                for column, weight in zip(columns, regression.coefficients)
            )
            return sum(terms, lit(regression.intercept))

        residuals = cells.withColumn(
            "residual", col("label") - estimate([col(name) for name in varying])
        )
        return cls(
            estimate([tamed(name, features[name]) for name in varying]),
            _fit_effects(residuals),
        )

    def predict(self, markets: DataFrame) -> DataFrame:
        """Add `predicted_fare`: finite and positive, or null if there was nothing to learn from."""
        priced = markets.withColumn("log_fare", self.log_fare)
        log_fare = col("log_fare")
        for key, effect in self.effects.items():
            priced = priced.join(effect, key, "left").withColumn(
                "log_fare", log_fare + zeroifnull("effect")
            )
            priced = priced.drop("effect")
        bounded = signum(log_fare) * least(F.abs(log_fare), lit(_LOG_FARE_LIMIT))
        return priced.select(*markets.columns, exp(bounded).alias("predicted_fare"))
