"""Estimation and prediction jobs. Models are trained on earlier years and applied to the latest year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS
from airlattice.models.airport_kinds import airport_profiles, cluster_airports
from airlattice.models.fares import FareModel
from airlattice.models.forecast import forecast_traffic
from airlattice.models.miles import MilesModel
from airlattice.models.new_links import predict_new_links
from airlattice.operators import sketches
from airlattice.operators.routes import select_markets
from airlattice.sinks.tables import write_table
from airlattice.sources.tables import Tables
from airlattice.workspace import scratch_folder


def approx_distinct_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickets and routes at multiple grains from sketches stored per quarter and carrier.

    Returns one row per year and carrier, per year, per carrier and overall. Estimates are typically within 2%.
    """
    distinct_sketches = sketches.build_distinct_sketches(
        Tables(spark, data_dir).markets
    )
    return sketches.estimate_distinct_counts(
        write_table(distinct_sketches, scratch_folder(spark, "summaries"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare percentiles.

    Returns one row per year and carrier with the 10th, 50th, 90th and 99th percentiles, each an observed fare.
    """
    return sketches.fare_quantiles(Tables(spark, data_dir).markets)


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routings (heavy hitters) without counting every rare one.

    Returns one row per airport sequence covering roughly 0.1% or more of all markets, with its estimated count.
    """
    return sketches.frequent_paths(Tables(spark, data_dir).markets)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a benchmark fare for each market in the latest year, using a model trained on earlier years.

    Returns one row per market, with the actual fare and the fare predicted from its distance, carrier,
    airports and quarter.
    """
    markets = Tables(spark, data_dir).markets
    predictions = FareModel.fit(markets, LATEST_YEAR).predict(
        select_markets(markets, [LATEST_YEAR])
    )
    return predictions.select("mktid", "mktfare", "predicted_fare")


def fill_missing_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing market miles, which would otherwise leave links with a null weight.

    Returns one row per market with missing miles, plus the latest year's markets for evaluating the estimates.
    """
    markets = Tables(spark, data_dir).markets
    markets_to_score = markets.where(
        isnull("mktmilesflown") | (col("year") == LATEST_YEAR)
    )
    predictions = MilesModel.fit(markets, LATEST_YEAR).predict(markets_to_score)
    return predictions.select(
        "mktid", "year", "nonstopmiles", "mktmilesflown", "estimated_miles"
    )


def new_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 100 airport pairs each major carrier was most likely to add in the latest year.

    Returns one row per carrier and rank, scored on earlier years, with whether the pair was actually added.
    """
    return predict_new_links(
        select_markets(Tables(spark, data_dir).markets, carriers=MAJOR_CARRIERS),
        LATEST_YEAR,
    )


def airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into peer groups, such as large hubs or summer resorts.

    Returns one row per origin airport, with its four features and its assignment to one of five clusters.
    """
    return cluster_airports(airport_profiles(Tables(spark, data_dir).markets))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of quarterly departures per airport on the latest year.

    Returns one row per airport and quarter, with the forecast from earlier years, the actual value and the
    prior-year value.
    """
    return forecast_traffic(Tables(spark, data_dir).markets, LATEST_YEAR)
