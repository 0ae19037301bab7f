"""Tests for the large-graph and skewed-key code paths, triggered on small inputs by lowering size thresholds."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from airlattice.algorithms import (
    centrality,
    communities,
    connectivity,
    pagerank,
    weighted_paths,
)
from airlattice.operators.connections import cheapest_connections
from airlattice.operators.itineraries import itinerary_shapes
from airlattice.operators.quantiles import weighted_quantiles
from airlattice.operators.sketches import frequent_paths
from airlattice.session import unless_set
from airlattice.sources.tables import Tables
from tests import accuracy, brute_force
from tests.brute_force import flat_map_graphs
from tests.comparing import assert_rows, to_tuples
from tests.samples import make_frame

RNG = random.Random(5)
NODE_NAMES = [f"N{number:02d}" for number in RNG.sample(range(60), 60)]
MIXED_GRAPH_EDGES = [
    *RNG.sample(list(combinations(NODE_NAMES[:14], 2)), 40),
    *((NODE_NAMES[0], spoke) for spoke in NODE_NAMES[14:50]),
    *pairwise(NODE_NAMES[49:53]),
    *combinations(NODE_NAMES[53:57], 2),
]
# With a block size of 50 arcs, the first graph spans multiple blocks and the chain fits in one.
LINKS = {
    (2019, "tangle"): {
        tuple(sorted(pair)): RNG.choice([None, -1, 0, 1, 1, 2, 2, 3, 9])
        for pair in MIXED_GRAPH_EDGES
    },
    (2019, "chain"): {tuple(sorted(pair)): 1 for pair in pairwise(NODE_NAMES[:17])},
}
GRAPHS = {
    (2019, "tangle"): defaultdict(set, alone=set()),
    (2019, "chain"): defaultdict(set),
}
for graph_key, graph_links in LINKS.items():
    for one_end, other_end in graph_links:
        GRAPHS[graph_key][one_end].add(other_end)
        GRAPHS[graph_key][other_end].add(one_end)


@pytest.fixture(scope="module")
def arcs(spark):
    rows = flat_map_graphs(
        GRAPHS,
        lambda graph: [
            (node, neighbour) for node in graph for neighbour in [None, *graph[node]]
        ],
    )
    return make_frame(
        spark, "year int, carrier string, node string, neighbour string", rows
    )


@pytest.fixture(scope="module")
def links(spark):
    rows = flat_map_graphs(
        LINKS, lambda weights: [(*pair, weight) for pair, weight in weights.items()]
    )
    return make_frame(
        spark,
        "year int, carrier string, source string, target string, weight bigint",
        rows,
    )


def test_connected_components_across_blocks(arcs):
    expected = flat_map_graphs(
        GRAPHS,
        lambda graph: [
            (node, min(brute_force.search(graph, node)[0])) for node in graph
        ],
    )
    assert_rows(connectivity.component_labels(arcs, block_arcs=50), expected)


def test_connected_components_converge_on_long_chain_across_blocks(spark):
    rows = [
        (2019, "chain", *pair)
        for link in pairwise(range(36))
        for pair in (link, link[::-1])
    ]
    arcs = make_frame(spark, "year int, carrier string, node int, neighbour int", rows)
    assert to_tuples(
        connectivity.component_labels(arcs, block_arcs=2).groupBy("component").count()
    ) == [(0, 36)]


def test_core_numbers_across_blocks(arcs):
    assert_rows(
        connectivity.core_numbers(arcs, block_arcs=50),
        flat_map_graphs(GRAPHS, brute_force.cores_of),
    )


def test_shortest_paths_across_blocks(links):
    assert_rows(
        weighted_paths.shortest_paths_from_hub(links, block_arcs=50),
        flat_map_graphs(LINKS, brute_force.shortest_of),
    )


def test_minimum_spanning_forest_with_multilevel_merge(links):
    assert_rows(
        weighted_paths.minimum_spanning_forest(links, block_links=3),
        flat_map_graphs(LINKS, brute_force.forest_of),
    )


@pytest.mark.parametrize("limits", [{"sources_per_task": 5}, {"copied_nodes": 20}])
def test_centrality_with_task_parallel_or_join_based_bfs(arcs, limits):
    bfs_results = centrality.all_sources_bfs(arcs, **limits)
    assert_rows(
        centrality.closeness(bfs_results),
        flat_map_graphs(GRAPHS, brute_force.closeness_of),
    )
    assert_rows(
        centrality.betweenness(bfs_results),
        flat_map_graphs(GRAPHS, brute_force.betweenness_of),
    )


def to_single_year_rows(weights):
    return [(2019, *pair, weight) for pair, weight in weights.items()]


def test_pagerank_across_blocks(spark):
    rng = random.Random(2)
    flows = {
        (origin, dest): rng.randint(1, 9)
        for origin in range(12)
        for dest in rng.sample(range(1, 30), 6)
    }
    flows_df = make_frame(
        spark,
        "year int, neighbour long, node long, passengers long",
        to_single_year_rows(flows),
    )
    scores = dict(
        to_tuples(
            pagerank.pagerank(flows_df, tolerance=5e-4, block_arcs=25).select(
                "airport_id", "score"
            )
        )
    )
    assert scores == pytest.approx(brute_force.exact_pagerank(flows), rel=1e-3)


def test_communities_are_independent_of_partitioning_and_other_years(spark):
    rng = random.Random(3)
    pairs = [
        (a, b)
        for a, b in combinations(range(48), 2)
        if rng.random() < (0.6 if a % 4 == b % 4 else 0.04)
    ]
    weights = {pair: rng.randint(1, 3) for pair in pairs}
    schema = "year int, airport_a long, airport_b long, weight long"
    baseline = communities.detect_communities(
        make_frame(spark, schema, to_single_year_rows(weights))
    ).toArrow()
    accuracy.check_modularity(baseline.to_pandas(), weights)

    links_df = make_frame(
        spark,
        schema,
        [
            *((2018, 0, spoke, 1) for spoke in range(1, 5000)),
            *to_single_year_rows(weights)[::-1],
        ],
    )
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            communities.detect_communities(links_df.repartition(7)).where(
                "year = 2019"
            ),
            to_tuples(baseline),
        )


def test_cheapest_connections_avoid_join_explosion_at_hubs(spark):
    """Joining all spoke pairs would produce billions of rows. Spoke 2 is the only cheap path between hubs 0 and 1."""
    spoke = floor(col("id") / 4) + 2
    hub = col("id") % 2
    is_outbound = col("id") % 4 < 2
    markets = spark.range(4 * 50_000).select(
        lit(2019).alias("year"),
        lit("UA").alias("opcarrier"),
        when(is_outbound, hub).otherwise(spoke).alias("originairportid"),
        when(is_outbound, spoke).otherwise(hub).alias("destairportid"),
        when((hub == 0) | (spoke == 2), 10.0).otherwise(100.0).alias("mktfare"),
    )
    assert_rows(
        cheapest_connections(markets)
        .groupBy("direct_fare", "best_of_two", "best_of_three")
        .count(),
        [(10.0, 10.0, 10.0, 100_002), (100.0, 100.0, 30.0, 99_998)],
    )


def test_oversized_itinerary_code_path_matches_default(spark, awkward_dir):
    markets = Tables(spark, awkward_dir).markets
    assert_rows(
        itinerary_shapes(markets, ordinary_rows=2), to_tuples(itinerary_shapes(markets))
    )


def test_quantiles_are_exact_within_and_between_bins(spark):
    rng = random.Random(4)
    histogram = [
        (size, rng.randint(-50, 300) * scale, rng.randint(1, 4))
        for size in (1, 2, 7, 400)
        for scale in rng.choices([0.01, 1.0, 1e6], k=size)
    ]
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    values_by_key = defaultdict(list)
    for key, value, weight in sorted(histogram):
        values_by_key[key] += [value] * weight
    expected = [
        (
            key,
            len(values),
            *(values[math.ceil(len(values) * q) - 1] for q in quantiles.values()),
        )
        for key, values in values_by_key.items()
    ]
    histogram_df = make_frame(spark, "key int, value double, weight long", histogram)
    assert_rows(
        weighted_quantiles(histogram_df, ["key"], "value", "weight", quantiles),
        expected,
    )


def test_finds_heavy_hitters_when_rare_paths_exceed_sketch_capacity(spark):
    row_id = col("id")
    path = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, floor(sqrt(row_id % 30_000)))
        .otherwise(row_id + 1000)
    )
    markets = spark.range(0, 300_000, numPartitions=3).select(
        path.cast("string").alias("airportgroup")
    )
    accuracy.approx_heavy_paths(
        frequent_paths(markets).toPandas(), markets.toArrow().to_pandas()
    )
