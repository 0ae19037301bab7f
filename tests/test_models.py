"""Tests that models avoid leakage from the holdout year and handle little or no training data."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from airlattice import schemas
from airlattice.models.airport_kinds import airport_profiles, cluster_airports
from airlattice.models.fares import FareModel
from airlattice.models.forecast import forecast_traffic
from airlattice.models.miles import MilesModel
from airlattice.plans.estimates import jobs
from airlattice.sources.tables import Tables
from tests import accuracy, brute_force
from tests.comparing import assert_rows, to_tuples
from tests.samples import make_frame, make_market, read_table, write_tables


@pytest.mark.parametrize(
    ("model", "target"), [(FareModel, "mktfare"), (MilesModel, "mktmilesflown")]
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, awkward_dir, model, target
):
    def fit_and_predict(markets):
        predictions = model.fit(markets, 2019).predict(markets.where("year = 2019"))
        return predictions.select("mktid", "itinid", predictions.columns[-1])

    markets = Tables(spark, awkward_dir).markets
    altered_markets = markets.withColumn(
        target, when(col("year") < 2019, col(target)).otherwise(77.0)
    )
    assert_rows(fit_and_predict(altered_markets), to_tuples(fit_and_predict(markets)))


@pytest.mark.parametrize("model", [FareModel, MilesModel])
@pytest.mark.parametrize(
    ("known", "expected"), [([], None), ([50.0], 50.0), ([49.0, 51.0], 50.0)]
)
def test_models_handle_empty_or_minimal_training_data(spark, model, known, expected):
    train_rows = [
        make_market(
            0, year=2018, destairportid=int(value), mktfare=value, mktmilesflown=value
        )
        for value in known
    ]
    markets = make_frame(
        spark,
        schemas.MARKET,
        [*train_rows, {"itinid": 1, "mktid": 1, "year": 2019, "quarter": 3}],
    )
    ((*_, prediction),) = to_tuples(
        model.fit(markets, 2019).predict(markets.where("year = 2019"))
    )
    assert prediction == (
        None if expected is None else pytest.approx(expected, rel=0.01)
    )


def test_models_beat_baselines_with_1000_training_rows(spark, data_dir, tmp_path):
    markets = read_table(data_dir, "market_data")
    train_rows = random.Random(0).sample(
        [row for row in markets if row["year"] < 2019], 1000
    )
    rows = train_rows + [row for row in markets if row["year"] == 2019]
    folder = write_tables(tmp_path, {"market_data": rows})
    accuracy.check_fare_error(
        jobs.fare_model(spark, folder).toArrow().to_pandas(), pd.DataFrame(rows)
    )
    accuracy.check_miles_error(
        jobs.fill_missing_miles(spark, folder).toArrow().to_pandas()
    )


def test_link_prediction_beats_random_baseline(spark, data_dir):
    predicted_links = jobs.new_link_prediction(spark, data_dir).toArrow().to_pandas()
    accuracy.check_lift(predicted_links, brute_force.link_candidates(data_dir))


def test_predicted_connection_miles_equal_sum_of_known_segments(spark):
    segment_miles = {"A:B": 100.0, "C:B": 250.0}
    train_rows = [
        make_market(
            0, year=2018, airportgroup=path, mktmilesflown=miles, nonstopmiles=miles
        )
        for path, miles in segment_miles.items()
    ]
    markets = make_frame(
        spark,
        schemas.MARKET,
        [*train_rows, make_market(1, airportgroup="A:B:C", nonstopmiles=300.0)],
    )
    assert (
        to_tuples(MilesModel.fit(markets, 2019).predict(markets.where("mktid = 1")))[0][
            -1
        ]
        == 350.0
    )


def test_forecast_skips_missing_quarter_and_ignores_future_rows(spark):
    periods = {
        (year, quarter) for year in (2016, 2017, 2018) for quarter in (1, 2, 3, 4)
    } - {(2018, 3)}
    rows = [
        make_market(0, year=year, quarter=quarter)
        for year, quarter in periods
        for _ in range(quarter << (year - 2016))
    ]
    rows += [make_market(0, year=year) for year in (2019, 2020)] * 50
    assert_rows(
        forecast_traffic(make_frame(spark, schemas.MARKET, rows), 2019),
        [
            (1, 1, 50, 4, 8.0),
            (1, 2, 0, 8, 16.0),
            (1, 3, 0, 0, 24.0),
            (1, 4, 0, 16, 32.0),
        ],
    )


@pytest.mark.parametrize(
    "fares",
    [
        [5.0],
        [5.0] * 3,
        [5.0, 5.0, 6.0, 9.0, 9.0],
        [1000.0, 1000.01, 1000.2, 1010.0, 9.0],
    ],
)
def test_small_input_yields_one_cluster_per_distinct_airport_profile(spark, fares):
    rows = [
        make_market(0, originairportid=airport, mktfare=fare, mktmilesflown=1.0)
        for airport, fare in enumerate(fares)
    ]
    profiles = airport_profiles(make_frame(spark, schemas.MARKET, rows))
    assignments = to_tuples(
        cluster_airports(profiles).select("mean_log_fare", "cluster_id")
    )
    assert (
        len(set(assignments))
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(fares))
    )
