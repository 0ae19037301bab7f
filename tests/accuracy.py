"""Accuracy checks for jobs with no single expected output. Each check takes the job result and all markets."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import brute_force

ROUTE_KEY = ["originairportid", "destairportid"]
# Tables with fewer markets are mostly edge cases, with no signal for a model to learn.
MIN_TRAINING_ROWS = 4000
MIN_LIFT = 8


def _filter_valid_routes(markets: pd.DataFrame) -> pd.DataFrame:
    non_null_df = markets.dropna(subset=ROUTE_KEY)
    return non_null_df[non_null_df.originairportid != non_null_df.destairportid]


def _null_safe_equals(column: pd.Series, value: object) -> pd.Series:
    return column.isna() if pd.isna(value) else column == value


def random_integer_list(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    assert sorted(result.pos) == list(range(len(markets)))
    values = result.sort_values("pos").value.to_numpy()
    expected_count = len(markets) / 101
    counts = [*np.bincount(values, minlength=101), (values[1:] == values[:-1]).sum()]
    assert len(counts) == 102
    assert all(
        abs(count - expected_count) <= 6 * math.sqrt(expected_count) + 3
        for count in counts
    )


def approx_distinct_itineraries(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    keys_by_grain = {
        "year_carrier": ["year", "opcarrier"],
        "year": ["year"],
        "carrier": ["opcarrier"],
        "all": [],
    }
    assert len(result) == sum(
        len(markets[keys].drop_duplicates()) if keys else 1
        for keys in keys_by_grain.values()
    )
    for row in result.itertuples():
        group_df = markets
        for key in keys_by_grain[row.grain]:
            group_df = group_df[_null_safe_equals(group_df[key], getattr(row, key))]
        assert row.markets == len(group_df)
        assert row.itineraries == pytest.approx(
            group_df.itinid.nunique(), rel=0.05, abs=2
        )
        assert row.routes == pytest.approx(
            len(group_df[ROUTE_KEY].dropna().drop_duplicates()), rel=0.05, abs=2
        )


def approx_fare_quantiles(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    assert result.fares.sum() == markets.mktfare.count()
    for row in result.itertuples():
        fares = markets.mktfare[
            (markets.year == row.year)
            & _null_safe_equals(markets.opcarrier, row.opcarrier)
        ].dropna()
        assert row.fares == len(fares) and row.p10 <= row.p50 <= row.p90 <= row.p99
        for quantile, estimate in (
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ):
            assert (fares == estimate).any()
            assert (fares < estimate).sum() <= (quantile + 0.002) * len(fares) + 1
            assert (fares <= estimate).sum() >= (quantile - 0.002) * len(fares) - 1


def approx_heavy_paths(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    counts = markets.airportgroup.value_counts()
    total = markets.airportgroup.count()
    assert set(counts.index[counts >= 0.001 * total]) <= set(result.airportgroup)
    for path, estimate, total_markets in result.itertuples(index=False):
        assert total_markets == total
        assert abs(estimate - counts[path]) <= 0.0005 * total <= counts[path]


def airport_pagerank(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    for year, year_df in _filter_valid_routes(markets[markets.passengers > 0]).groupby(
        "year"
    ):
        actual_df = result[result.year == year].set_index("airport_id")
        expected_scores = brute_force.exact_pagerank(
            year_df.groupby(ROUTE_KEY).passengers.sum().to_dict()
        )
        assert actual_df.score.to_dict() == pytest.approx(expected_scores, rel=1e-4)
        for passengers, endpoint in zip(
            (actual_df.passengers_out, actual_df.passengers_in), ROUTE_KEY
        ):
            assert (
                passengers[passengers != 0].to_dict()
                == year_df.groupby(endpoint).passengers.sum().to_dict()
            )


def check_modularity(
    actual_df: pd.DataFrame, edge_weights: dict[tuple[int, int], int]
) -> None:
    community_by_node = dict(zip(actual_df.airport_id, actual_df.community))
    internal_adjacency = defaultdict(set)
    strengths = defaultdict(int)
    for edge, weight in edge_weights.items():
        for node, neighbour in (edge, edge[::-1]):
            strengths[node] += weight
            if community_by_node[node] == community_by_node[neighbour]:
                internal_adjacency[node].add(neighbour)
    assert dict(zip(actual_df.airport_id, actual_df.strength)) == strengths
    for community_id, members in actual_df.groupby("community").airport_id:
        assert community_id == members.min() and set(members) == set(
            brute_force.search(internal_adjacency, community_id)[0]
        )
    assert actual_df.modularity.unique() == pytest.approx(
        [brute_force.modularity(edge_weights, community_by_node)], abs=1e-9
    )
    assert (
        actual_df.modularity.iloc[0]
        >= brute_force.greedy_modularity(edge_weights) - 0.02
    )


def airport_communities(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    for year, year_df in _filter_valid_routes(markets).groupby("year"):
        edge_weights = (
            year_df.groupby(
                [year_df[ROUTE_KEY].min(axis=1), year_df[ROUTE_KEY].max(axis=1)]
            )
            .size()
            .to_dict()
        )
        check_modularity(result[result.year == year], edge_weights)


def fare_model(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    assert sorted(result.mktid) == sorted(markets.mktid[markets.year == 2019])
    assert result.predicted_fare.between(0, math.inf, inclusive="neither").all()
    if len(markets) >= MIN_TRAINING_ROWS:
        check_fare_error(result, markets)


def check_fare_error(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    holdout_df = result[result.mktfare > 0]
    train_df = markets.query("year < 2019 and mktfare > 0")
    baseline_error = np.log(train_df.mktfare.median() / holdout_df.mktfare).abs().mean()
    assert (
        np.log(holdout_df.predicted_fare / holdout_df.mktfare).abs().mean()
        <= 0.8 * baseline_error
    )


def fill_missing_miles(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    assert sorted(result.mktid) == sorted(
        markets.mktid[(markets.year == 2019) | markets.mktmilesflown.isna()]
    )
    assert result.estimated_miles.between(0, math.inf, inclusive="left").all()
    if len(markets) >= MIN_TRAINING_ROWS:
        check_miles_error(result)


def check_miles_error(result: pd.DataFrame) -> None:
    holdout_df = result[result.mktmilesflown > 0].dropna(subset="nonstopmiles")
    baseline_error = math.dist(holdout_df.nonstopmiles, holdout_df.mktmilesflown)
    assert (
        math.dist(holdout_df.estimated_miles, holdout_df.mktmilesflown)
        <= 0.85 * baseline_error
    )


def check_lift(result: pd.DataFrame, candidates: dict[str, list[tuple]]) -> None:
    """Assert that predicted links achieve at least `MIN_LIFT` over random sampling of each carrier's candidates."""
    flown_links = {
        (carrier, a, b)
        for carrier, pairs in candidates.items()
        for a, b, _, was_flown in pairs
        if was_flown
    }
    base_rates = {
        carrier: np.mean([was_flown for *_, was_flown in pairs])
        for carrier, pairs in candidates.items()
    }
    hits = flown_links & set(zip(result.opcarrier, result.airport_a, result.airport_b))
    assert len(hits) >= MIN_LIFT * result.opcarrier.map(base_rates).sum() > 0


def traffic_forecast(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    train_airports = markets.originairportid[markets.year < 2019].dropna().unique()
    counts = markets.groupby(["originairportid", "quarter", "year"]).size().to_dict()
    assert sorted(result.iloc[:, :4].itertuples(index=False)) == sorted(
        (
            airport,
            quarter,
            counts.get((airport, quarter, 2019), 0),
            counts.get((airport, quarter, 2018), 0),
        )
        for airport in train_airports
        for quarter in (1, 2, 3, 4)
    )
    assert result.forecast_markets.between(0, math.inf, inclusive="left").all()
    if len(markets) >= MIN_TRAINING_ROWS:
        errors = (
            result[["forecast_markets", "year_ago_markets"]]
            .sub(result.actual_markets, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_markets < errors.year_ago_markets


def _squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _k_means_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).permutation(points)[:5]
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(100):
        distances = _squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def airport_clusters(result: pd.DataFrame, markets: pd.DataFrame) -> None:
    valid_df = markets[(markets.mktfare > 0) & (markets.mktmilesflown > 0)]
    by_airport = valid_df.assign(
        log_fare=np.log(valid_df.mktfare), summer=valid_df.quarter == 3
    ).groupby("originairportid")
    features = np.column_stack(
        [by_airport.size(), by_airport[["mktmilesflown", "log_fare", "summer"]].mean()]
    )
    result = result.sort_values("airport_id")
    assert result.iloc[:, 1:5].to_numpy() == pytest.approx(features)

    features[:, 0] = np.log(features[:, 0])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.cluster_id.to_numpy()
    distances = _squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[range(len(points)), labels].sum() <= 1.3 * min(
        _k_means_cost(points, seed) for seed in range(10)
    )


CHECKS = {
    check.__name__: check
    for check in (
        random_integer_list,
        approx_distinct_itineraries,
        approx_fare_quantiles,
        approx_heavy_paths,
        airport_pagerank,
        airport_communities,
        fare_model,
        fill_missing_miles,
        traffic_forecast,
        airport_clusters,
    )
}
