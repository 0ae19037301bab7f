"""Jobs that analyse the route networks of all years and carriers."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.algorithms import (
    centrality,
    communities,
    connectivity,
    pagerank,
    weighted_paths,
)
from airlattice.operators import networks
from airlattice.operators.graphs import RouteGraphs
from airlattice.sources.tables import Tables


def _build_graphs(spark: SparkSession, data_dir: str) -> RouteGraphs:
    return RouteGraphs.build(*Tables(spark, data_dir).star)


def _build_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.neighbours(_build_graphs(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each carrier's network: traffic, airports, links, largest hub and density.

    One row per year and listed carrier with markets.
    """
    return networks.network_summary(*Tables(spark, data_dir).star)


def hub_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each network's top ten hubs by degree, with a year-over-year comparison.

    One row per year, carrier and rank, with the hub's share of all links and its degree in the previous year.
    """
    return networks.hub_ranking(_build_arcs(spark, data_dir))


def network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that each carrier added or dropped year over year.

    One row per link that a carrier has in only one of two consecutive years: opened, resumed after a gap, or
    closed.
    """
    return networks.network_changes(*Tables(spark, data_dir).star)


def carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the network overlap between each pair of carriers.

    One row per year and pair of carriers with links: their shared links and airports, and the shared links that
    no other carrier flies.
    """
    return networks.carrier_overlap(_build_arcs(spark, data_dir))


def airport_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles at each airport. Interconnected destinations indicate a point-to-point network.

    One row per graph and airport, with its degree, triangle count and local clustering coefficient.
    """
    return networks.triangles(_build_arcs(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's network.

    One row per graph and airport. Each component is labelled with its lowest airport code.
    """
    return connectivity.connected_components(_build_arcs(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of each network.

    One row per graph and airport, with its core number: the largest k for which it belongs to a subgraph where
    every airport has degree at least k.
    """
    return connectivity.core_numbers(_build_arcs(spark, data_dir))


def hub_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage at each of a network's three largest hubs, one at a time.

    One row per graph and hub: the links lost, the remaining components, and the airport pairs that are
    disconnected.
    """
    return connectivity.hub_outage(_build_arcs(spark, data_dir))


def shortest_miles_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mileage-weighted shortest paths from each carrier's main hub over its own links.

    One row per graph and linked airport: the minimum miles and the fewest hops at that distance, or null if
    unreachable.
    """
    return weighted_paths.shortest_paths_from_hub(
        _build_graphs(spark, data_dir).links()
    )


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that keep each carrier's airports connected with the minimum total mileage.

    One row per link of each graph's minimum spanning forest.
    """
    return weighted_paths.minimum_spanning_forest(
        _build_graphs(spark, data_dir).links()
    )


def airport_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's closeness centrality by hop count.

    One row per graph and airport. The maximum eccentricity in a graph is its diameter.
    """
    return centrality.closeness(
        centrality.all_sources_bfs(_build_arcs(spark, data_dir), back=False)
    )


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's betweenness centrality over the paths with the fewest hops.

    One row per graph and airport, with its exact betweenness, both raw and normalised by the number of pairs of
    other airports.
    """
    return centrality.betweenness(
        centrality.all_sources_bfs(_build_arcs(spark, data_dir))
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, weighted by passenger flow.

    One row per year and airport id across all carriers, with its passengers and score. Scores sum to 1 within
    each year.
    """
    return pagerank.pagerank(pagerank.passenger_flows(Tables(spark, data_dir).markets))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regional markets: communities of airports with more internal traffic than expected.

    One row per year and airport id, with its community and the modularity of that year's clustering.
    """
    return communities.detect_communities(
        communities.traffic_links(Tables(spark, data_dir).markets)
    )
