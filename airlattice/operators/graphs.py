"""Build undirected, weighted route graphs in a single query plan."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    dense_rank,
    lit,
    row_number,
    when,
    zeroifnull,
)

from airlattice.functions.aggregates import sum_if
from airlattice.functions.measures import MILES, Measure, truncate_weight
from airlattice.functions.pairs import explode_both_directions
from airlattice.operators.dimensions import (
    airport_details_by_code,
    filter_listed_carriers,
    with_airline,
)
from airlattice.operators.routes import totals_by_airport_code, route_totals
from airlattice.schemas import GRAPH_KEY
from airlattice.workspace import checkpoint_frame

# Visualization tools colour nodes by group; all airports share one group.
NODE_GROUP = 1


@dataclass(frozen=True)
class RouteGraphs:
    """One graph for each combination of `keys`, by default a year and a listed operating carrier.

    Nodes are airport codes, indexed from 0 in ascending order. A route is a directed pair of codes. Links
    are routes deduplicated across directions: if both directions exist, only the route from the lower code
    is kept, with its own weight.

    `arcs` holds every pair of codes in both directions, with null for an endpoint that has no code. Each node
    therefore appears as both `source` and `target`, and each row records whether its reverse route exists, so
    nodes, links and indexes need no further join. A graph's arc count is bounded by the number of airports,
    not the number of markets.
    """

    arcs: DataFrame
    airports: DataFrame
    airlines: DataFrame
    keys: Sequence[str] = GRAPH_KEY

    @classmethod
    def build(
        cls,
        markets: DataFrame,
        airports: DataFrame,
        airlines: DataFrame,
        measures: Sequence[Measure] = (MILES,),
        keys: Sequence[str] = GRAPH_KEY,
    ) -> Self:
        return cls.from_totals(
            route_totals(markets, measures, keys), airports, airlines, measures, keys
        )

    @classmethod
    def from_totals(
        cls,
        totals: DataFrame,
        airports: DataFrame,
        airlines: DataFrame,
        measures: Sequence[Measure] = (MILES,),
        keys: Sequence[str] = GRAPH_KEY,
    ) -> Self:
        """Build graphs from `route_totals` output, summing multiple rows for the same route."""
        endpoints = ("source", "target")
        measure_columns = [name for measure in measures for name in measure.parts]
        is_reversed = col("turned")
        source = col("source")
        target = col("target")
        arcs = (
            totals_by_airport_code(
                filter_listed_carriers(totals, airlines), airports, measures, how="left"
            )
            .select(
                *keys,
                *measure_columns,
                explode_both_directions(*endpoints, names=endpoints),
            )
            .groupBy(*keys, *endpoints)
            .agg(
                bool_or(~is_reversed).alias("flown"),
                bool_or(is_reversed).alias("flown_back"),
                *(sum_if(~is_reversed, name).alias(name) for name in measure_columns),
            )
            .withColumn(
                "is_route", col("flown") & source.isNotNull() & target.isNotNull()
            )
            .withColumn(
                "is_link", col("is_route") & ((source <= target) | ~col("flown_back"))
            )
        )
        return cls(arcs, airports, airlines, tuple(keys))

    def pinned(self) -> Self:
        """Return a copy with `arcs` eagerly checkpointed for reuse across query plans."""
        return replace(self, arcs=checkpoint_frame(self.arcs))

    def indexed_arcs(self) -> DataFrame:
        """Return `arcs` with `source_index` and `target_index` added."""

        def node_index(endpoint: str) -> Column:
            rank = dense_rank().over(
                Window.partitionBy(*self.keys).orderBy(asc_nulls_last(endpoint))
            )
            return when(col(endpoint).isNotNull(), rank - 1)

        # Index sources last so that the rows end up nearly sorted in export order.
        return self.arcs.withColumn("target_index", node_index("target")).withColumn(
            "source_index", node_index("source")
        )

    def nodes(self) -> DataFrame:
        """Return one row per graph and airport, including airports connected only to unknown endpoints."""
        node_window = Window.partitionBy(*self.keys).orderBy("airport")
        return (
            self.arcs.groupBy(*self.keys, col("source").alias("airport"))
            .agg(
                bool_or("flown").alias("is_origin"),
                bool_or("flown_back").alias("is_destination"),
            )
            .join(airport_details_by_code(self.airports), "airport")
            .select(
                *self.keys,
                "airport",
                (row_number().over(node_window) - 1).alias("node_index"),
                lit(NODE_GROUP).alias("node_group"),
                "node_id",
                "is_origin",
                "is_destination",
            )
        )

    def links(self, measure: Measure = MILES) -> DataFrame:
        """Return one row per link with its codes, node indexes, mean (`value`) and truncated mean (`weight`)."""
        return (
            self.indexed_arcs()
            .where("is_link")
            .select(
                *self.keys,
                "source",
                "target",
                "source_index",
                "target_index",
                measure.mean().alias("value"),
                truncate_weight(measure.mean()).alias("weight"),
                (col("flown_back") & (col("source") != col("target"))).alias(
                    "reverse_dropped"
                ),
            )
        )

    def summaries(self, *aggregates: Column) -> DataFrame:
        """Return one row per graph, even if empty, with its counts, `airline` and `aggregates` over `indexed_arcs`."""
        graph_stats = (
            self.indexed_arcs()
            .groupBy(*self.keys)
            .agg(
                zeroifnull(F.max("source_index").cast("long") + 1).alias("node_count"),
                count_if("is_route").alias("directed_edge_count"),
                count_if("is_link").alias("link_count"),
                *aggregates,
            )
        )
        return with_airline(graph_stats, self.airlines)
