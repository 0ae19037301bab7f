"""Shortest paths and spanning forests over the weighted links of `RouteGraphs.links`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    shiftright,
    when,
)

from airlattice.algorithms.blocks import (
    BLOCK_ARCS,
    Arcs,
    assign_blocks,
    apply_per_group,
    iterate_until_converged,
)
from airlattice.functions.pairs import explode_both_directions
from airlattice.operators.networks import degrees, ranked_hubs
from airlattice.schemas import GRAPH_KEY, PAIR_KEY
from airlattice.workspace import checkpoint_frame, checkpoint_with_metrics

# Path length is packed into one integer: miles in the high bits, and hops in the low bits as a tiebreaker.
_HOP_BITS = 22
_UNREACHED = 1 << 62
_FORESTS_PER_MERGE = 16


def _weighted_pairs(links: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return links.where((col("source") != col("target")) & isnotnull("weight")).select(
        *GRAPH_KEY,
        least(*endpoints).alias("airport_a"),
        greatest(*endpoints).alias("airport_b"),
        "weight",
    )


def _relax(lengths: np.ndarray, arcs: Arcs) -> np.ndarray:
    min_lengths = lengths.copy()
    np.minimum.at(min_lengths, arcs.node, lengths[arcs.neighbour] + arcs.weight)
    return min_lengths


def shortest_paths_from_hub(
    links: DataFrame, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Compute shortest paths in `miles` from each graph's highest-degree airport, breaking ties by fewest `hops`.

    Links with a null or negative weight are excluded.
    """
    arcs = checkpoint_frame(
        _weighted_pairs(links)
        .where(col("weight") >= 0)
        .select(
            *GRAPH_KEY,
            (col("weight") * (1 << _HOP_BITS) + 1).alias("weight"),
            explode_both_directions(*PAIR_KEY),
        )
    )
    hubs = checkpoint_frame(
        ranked_hubs(degrees(arcs), 1).select(*GRAPH_KEY, col("node").alias("hub"))
    )
    lengths = iterate_until_converged(
        arcs.join(hubs, list(GRAPH_KEY)),
        GRAPH_KEY,
        lambda node: when(node == col("hub"), 0).otherwise(_UNREACHED),
        _relax,
        block_arcs=block_arcs,
    )
    packed_length = nullif("value", lit(_UNREACHED))
    return lengths.join(hubs, list(GRAPH_KEY)).select(
        *GRAPH_KEY,
        col("node").alias("airport"),
        "hub",
        shiftright(packed_length, _HOP_BITS).alias("miles"),
        (packed_length % (1 << _HOP_BITS)).cast("int").alias("hops"),
    )


def _kruskal(links: pa.Table) -> dict:
    sorted_links = links.select([*PAIR_KEY, "weight"]).sort_by(
        [(name, "ascending") for name in ("weight", *PAIR_KEY)]
    )
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    in_forest = []
    for endpoints in zip(*(sorted_links[column].to_pylist() for column in PAIR_KEY)):
        root_a, root_b = map(find_root, endpoints)
        parents[root_a] = root_b
        in_forest.append(root_a != root_b)
    return sorted_links.filter(in_forest).to_pydict()


def minimum_spanning_forest(
    links: DataFrame, block_links: int = BLOCK_ARCS
) -> DataFrame:
    """Compute each graph's minimum spanning forest, breaking ties by ascending airport code.

    A link excluded from a subgraph's forest is also excluded from the full graph's (Lattanzi et al., 2011).
    Each block is therefore reduced to its own forest, and forests are merged until one remains per graph.
    """
    forests, num_partitions = assign_blocks(
        _weighted_pairs(links), GRAPH_KEY, PAIR_KEY, block_links
    )
    result_schema = "airport_a string, airport_b string, weight bigint"
    while True:
        forests, metrics = checkpoint_with_metrics(
            apply_per_group(
                forests, [*GRAPH_KEY, "block"], num_partitions, _kruskal, result_schema
            ),
            to_merge=F.max("block"),
        )
        if not metrics["to_merge"]:
            return forests.drop("block")
        forests = forests.withColumn("block", floor(col("block") / _FORESTS_PER_MERGE))
