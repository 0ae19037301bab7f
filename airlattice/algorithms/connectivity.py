"""Graph connectivity: connected components, k-core decomposition and hub outage analysis."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, shiftright

from airlattice.algorithms.blocks import BLOCK_ARCS, Arcs, iterate_until_converged
from airlattice.functions.aggregates import sum_if
from airlattice.operators.networks import degrees, ranked_hubs
from airlattice.schemas import GRAPH_KEY
from airlattice.workspace import checkpoint_frame


def _propagate_min_label(labels: np.ndarray, arcs: Arcs) -> np.ndarray:
    min_labels = labels.copy()
    np.minimum.at(min_labels, arcs.node, labels[arcs.neighbour])
    return min_labels


def component_labels(
    arcs: DataFrame, keys: Sequence[str] = GRAPH_KEY, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Return each node with its `component` label: the smallest node in its connected component."""
    labels = iterate_until_converged(
        arcs, keys, lambda node: node, _propagate_min_label, block_arcs=block_arcs
    )
    return labels.select(*keys, "node", col("value").alias("component"))


def connected_components(arcs: DataFrame, block_arcs: int = BLOCK_ARCS) -> DataFrame:
    """Return each airport's component, the component's size, and whether it is the largest in its graph."""
    size_window = Window.partitionBy(*GRAPH_KEY).orderBy(
        desc("component_size"), "component"
    )
    return (
        component_labels(arcs, GRAPH_KEY, block_arcs)
        .withColumnRenamed("node", "airport")
        .withColumn(
            "component_size",
            count("*").over(Window.partitionBy(*GRAPH_KEY, "component")),
        )
        .withColumn("in_largest", F.rank().over(size_window) == 1)
    )


def _h_index(bounds: np.ndarray, arcs: Arcs) -> np.ndarray:
    """Return, for each node, the largest k such that k of its neighbours have a bound of at least k."""
    order = np.lexsort((-bounds[arcs.neighbour], arcs.node))
    sorted_nodes = arcs.node[order]
    rank = (
        np.arange(len(sorted_nodes)) - np.searchsorted(sorted_nodes, sorted_nodes) + 1
    )
    return np.bincount(
        sorted_nodes[bounds[arcs.neighbour[order]] >= rank], minlength=len(bounds)
    )


def core_numbers(arcs: DataFrame, block_arcs: int = BLOCK_ARCS) -> DataFrame:
    """Compute each airport's exact core number by iterating the h-index from node degrees (Lü et al., 2016)."""
    cores = iterate_until_converged(
        arcs,
        GRAPH_KEY,
        lambda _: lit(np.iinfo(np.int32).max),
        _h_index,
        block_arcs=block_arcs,
    )
    in_top_core = col("core_number") == F.max("core_number").over(
        Window.partitionBy(*GRAPH_KEY)
    )
    return cores.toDF(*GRAPH_KEY, "airport", "degree", "core_number").withColumn(
        "in_top_core", in_top_core
    )


def hub_outage(
    arcs: DataFrame, num_hubs: int = 3, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Remove each graph's top hubs one at a time and count the resulting components and disconnected pairs."""
    outage_key = [*GRAPH_KEY, "hub"]
    arcs = checkpoint_frame(arcs)
    removed_hubs = checkpoint_frame(
        ranked_hubs(degrees(arcs), num_hubs).select(
            *GRAPH_KEY, col("node").alias("hub")
        )
    )
    remaining_arcs = arcs.join(removed_hubs, list(GRAPH_KEY)).where(
        col("node") != col("hub")
    )
    labels = component_labels(
        remaining_arcs.withColumn("neighbour", nullif("neighbour", "hub")),
        outage_key,
        block_arcs,
    )
    spokes = remaining_arcs.where(col("neighbour") == col("hub"))

    def count_pairs(num_nodes: Column) -> Column:
        return shiftright(num_nodes * (num_nodes - 1), 1)

    # Components that were linked to the hub formed a single component before the outage; the rest are unaffected.
    is_affected = col("lost_links") > 0
    size = col("size")
    return (
        labels.join(spokes, [*outage_key, "node"], "left")
        .groupBy(*outage_key, "component")
        .agg(count("*").alias("size"), count("neighbour").alias("lost_links"))
        .groupBy(*outage_key)
        .agg(
            F.sum("lost_links").alias("lost_links"),
            count("*").alias("components"),
            F.max(size).alias("largest_component"),
            (
                count_pairs(sum_if(is_affected, size))
                - sum_if(is_affected, count_pairs(size))
            ).alias("pairs_cut"),
        )
    )
