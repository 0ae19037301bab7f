"""Jobs that build and publish route graphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS
from airlattice.functions.measures import FARES, MILES, Measure
from airlattice.operators import graph_formats, places, routes
from airlattice.operators.graph_formats import (
    COUNT_COLUMNS,
    FARES_SECTIONS,
    MILES_SECTIONS,
    SectionedLayout,
)
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.routes import select_markets
from airlattice.plans.graphs import publishing
from airlattice.plans.graphs.refresh import refresh_graphs
from airlattice.schemas import GRAPH_KEY
from airlattice.sources.tables import Tables
from airlattice.workspace import scratch_folder


def _major_graphs(tables: Tables, measures: Sequence[Measure]) -> RouteGraphs:
    markets = select_markets(tables.markets, [LATEST_YEAR], MAJOR_CARRIERS)
    return RouteGraphs.build(markets, tables.airports, tables.airlines, measures)


def _sectioned_graph_lines(tables: Tables, layout: SectionedLayout) -> DataFrame:
    graphs = _major_graphs(tables, [layout.measure])
    lines = publishing.publish_sectioned_text(
        graphs, scratch_folder(tables.spark, "graphs"), layout
    )
    return lines.select("carrier", "object_name", "line_no", "line", "weight")


def route_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five major carriers' latest-year networks as edge lists for a C++ graph program.

    Returns one row per graph, with its node, directed route and link counts and its file name and contents.
    Each link is weighted by the mean miles of the retained direction. Links with no miles are counted in
    `null_weight_count` and omitted from the file.
    """
    published = publishing.publish_route_graphs(
        *Tables(spark, data_dir).star, scratch_folder(spark, "graphs")
    )
    return published.select(
        *GRAPH_KEY,
        "airline",
        *COUNT_COLUMNS,
        "null_weight_count",
        "object_name",
        "body",
    )


def route_graphs_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the major carriers' edge lists for every year and quarter, weighted by miles and by fares.

    Returns one row per file. Fares are summed in integer cents, so floating-point error never causes a
    whole-number mean to be truncated to the next lower integer.
    """
    published = publishing.publish_route_graphs(
        *Tables(spark, data_dir).star,
        scratch_folder(spark, "graphs"),
        years=None,
        measures=(MILES, FARES),
        by_quarter=True,
    )
    return published.select(
        *publishing.QUARTERLY_GRAPH_KEY,
        "measure",
        *COUNT_COLUMNS,
        "object_name",
        "body",
    )


def route_graphs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the major carriers' latest networks as node-link JSON for visualization, by miles and by fares.

    Reads the files back and returns one row per node and per link. Node names are in the `source` column.
    """
    measures = (MILES, FARES)
    graphs = _major_graphs(Tables(spark, data_dir), measures)
    documents = publishing.publish_node_link_json(
        graphs, scratch_folder(spark, "graphs"), measures
    )
    return graph_formats.document_elements(documents, ["carrier", "object_name"])


def route_graphs_sectioned_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the major carriers' latest networks as sectioned text with node codes, exact mean miles and carrier.

    Returns one row per line of each file, with link weights in a separate column rather than in `line`.
    """
    return _sectioned_graph_lines(Tables(spark, data_dir), MILES_SECTIONS)


def route_graphs_sectioned_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the major carriers' latest mean fares as human-readable text with airport ids, names and cities.

    Returns one row per line of each file, with link weights in a separate column rather than in `line`.
    """
    return _sectioned_graph_lines(Tables(spark, data_dir), FARES_SECTIONS)


def route_graphs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable backfill of the edge lists for all years and listed carriers.

    Returns one catalog row per graph, with the line count, size and SHA-256 of the stored file.
    """
    graphs = RouteGraphs.build(*Tables(spark, data_dir).star)
    return publishing.backfill(graphs, scratch_folder(spark, "backfill")).drop(
        "file_path"
    )


def refresh_changed_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the major carriers' edge lists, rewriting only those that the staged rows make stale.

    Returns one row per graph, with its old and new file names, the number of added or reweighted links, and
    its status (new, changed or unchanged).
    """
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "graphs")

    def apply_batch(markets: DataFrame, batch_id: str) -> DataFrame:
        major_carrier_markets = select_markets(markets, carriers=MAJOR_CARRIERS)
        return refresh_graphs(
            major_carrier_markets, tables.airports, tables.airlines, folder, batch_id
        )

    apply_batch(tables.markets, "history")
    return apply_batch(tables.staged, "staged").drop("file_path")


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the node indexes in the edge lists to airports, for all years and carriers.

    Returns one row per graph and airport code, with the code's smallest id and whether it is a source, target or both.
    """
    return RouteGraphs.build(*Tables(spark, data_dir).star).nodes()


def graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge lists for all years and carriers as a table.

    Each row is a link, with its airport codes, node indexes, exact and truncated mean miles, and whether a
    reverse route was dropped in its favor.
    """
    return RouteGraphs.build(*Tables(spark, data_dir).star).links()


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all graphs, with the label and the node, route and link counts used in their file names."""
    return RouteGraphs.build(*Tables(spark, data_dir).star).summaries()


def enrich_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all graph links, weighted by mean fare and enriched with the id, name and city of both airports."""
    return graph_formats.links_with_airport_details(
        RouteGraphs.build(*Tables(spark, data_dir).star, [FARES]), FARES
    )


def route_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean miles and fares used as link weights, before reverse routes are dropped.

    Returns one row per year, listed carrier, origin and destination code. Each market is counted once per
    matching pair of airport versions, and `joined_rows` reflects this fan-out.
    """
    return routes.route_means(*Tables(spark, data_dir).star)


def airport_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports each carrier served per year, with human-readable name and city labels.

    Returns one row per label. A market is counted once per label, even if several versions or endpoints share it.
    """
    return places.labelled_airports(*Tables(spark, data_dir).star)


def city_market_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand between cities across all airports and carriers.

    Returns one row per year and pair of distinct cities, with both directions combined.
    """
    tables = Tables(spark, data_dir)
    return places.city_pairs(tables.markets, tables.airports)
