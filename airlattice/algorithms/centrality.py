"""Exact closeness and betweenness centrality using breadth-first search (BFS) from every node (Brandes, 2001).

The searches are independent, so each graph's source nodes are batched across tasks, its arcs are replicated
to each task, and Spark aggregates the results. Graphs too large to replicate fall back to a join-based BFS.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from airlattice.algorithms.blocks import apply_per_group
from airlattice.functions.aggregates import sums
from airlattice.schemas import GRAPH_KEY
from airlattice.workspace import (
    get_parallelism,
    checkpoint_frame,
    checkpoint_with_metrics,
)

# A graph of this many nodes has at most four million arcs, and its adjacency matrix takes 32 MiB.
MAX_REPLICATED_NODES = 2048
SOURCES_PER_TASK = 256

_ADDITIVE_METRICS = ("reachable", "within_two", "total_hops", "dependency")
_BFS_RESULT_SCHEMA = "reachable bigint, within_two bigint, total_hops bigint, dependency double, eccentricity int"


def closeness(bfs_results: DataFrame) -> DataFrame:
    """Compute each airport's closeness centrality and reachability metrics from `all_sources_bfs` output."""
    return bfs_results.select(
        *GRAPH_KEY,
        col("node").alias("airport"),
        *("reachable", "within_two", "total_hops", "eccentricity"),
        zeroifnull(try_divide("reachable", "total_hops")).alias("closeness"),
    )


def betweenness(bfs_results: DataFrame) -> DataFrame:
    """Compute each airport's raw and normalized betweenness centrality from `all_sources_bfs` output."""
    ordered_pairs = (col("nodes") - 1) * (col("nodes") - 2)
    return bfs_results.select(
        *GRAPH_KEY,
        col("node").alias("airport"),
        (col("dependency") / 2).alias("betweenness"),
        zeroifnull(try_divide("dependency", ordered_pairs)).alias("normalized"),
    )


def all_sources_bfs(
    arcs: DataFrame,
    copied_nodes: int = MAX_REPLICATED_NODES,
    sources_per_task: int = SOURCES_PER_TASK,
    back: bool = True,
) -> DataFrame:
    """Return each node's distance metrics and `dependency` over all sources, with its graph's size as `nodes`.

    `back` enables the backward pass, which only betweenness needs. Without it, all dependencies are 0.
    """
    arcs = checkpoint_frame(arcs)
    graph_cols = [*GRAPH_KEY, "nodes"]
    can_replicate = col("nodes") <= copied_nodes
    graph_sizes, metrics = checkpoint_with_metrics(
        arcs.groupBy(*GRAPH_KEY)
        .agg(count_distinct("node").alias("nodes"))
        .withColumn("shares", ceil(col("nodes") / sources_per_task)),
        too_large=count_if(~can_replicate),
    )
    batches = graph_sizes.where(can_replicate).withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    results = apply_per_group(
        arcs.join(batches, list(GRAPH_KEY)),
        [*graph_cols, "shares", "share"],
        get_parallelism(arcs.sparkSession),
        lambda batch: _bfs_source_batch(batch, back),
        f"node {dict(arcs.dtypes)['node']}, {_BFS_RESULT_SCHEMA}",
    ).drop("shares", "share")
    if metrics["too_large"]:
        large_graph_arcs = checkpoint_frame(
            arcs.join(graph_sizes.where(~can_replicate), list(GRAPH_KEY))
        )
        results = results.unionByName(
            _bfs_with_joins(large_graph_arcs, graph_cols, back)
        )
    return results.groupBy(*graph_cols, "node").agg(
        *sums(_ADDITIVE_METRICS), F.max("eccentricity").alias("eccentricity")
    )


def _bfs_source_batch(arcs: pa.Table, back: bool) -> dict:
    """Run a vectorized BFS from one batch of source nodes. Matrices have a row per node and a column per source."""
    nodes = pc.unique(arcs["node"]).sort()
    non_null_arcs = arcs.filter(pc.is_valid(arcs["neighbour"]))
    adjacency = np.zeros((len(nodes), len(nodes)))
    adjacency[
        tuple(
            pc.index_in(non_null_arcs[column], nodes).to_numpy()
            for column in ("node", "neighbour")
        )
    ] = 1

    def propagate(values: np.ndarray) -> np.ndarray:
        active = values.any(axis=1)
        return adjacency[active].T @ values[active]

    sources = np.arange(arcs["share"][0].as_py(), len(nodes), arcs["shares"][0].as_py())
    path_counts = np.equal.outer(np.arange(len(nodes)), sources).astype(float)
    hops = np.zeros(path_counts.shape, np.int32)
    frontier = path_counts
    depth = 0
    while (frontier := propagate(frontier) * (path_counts == 0)).any():
        depth += 1
        hops[frontier > 0] = depth
        path_counts = path_counts + frontier

    dependency = np.zeros(path_counts.shape)
    for level in range(depth, 1, -1) if back else ():
        per_path = (hops == level) * (1 + dependency) / np.maximum(path_counts, 1)
        dependency += (hops == level - 1) * path_counts * propagate(per_path)
    return {
        "node": nodes,
        "reachable": (hops > 0).sum(axis=1),
        "within_two": ((hops > 0) & (hops <= 2)).sum(axis=1),
        "total_hops": hops.sum(axis=1),
        "dependency": dependency.sum(axis=1),
        "eccentricity": hops.max(axis=1),
    }


def _bfs_with_joins(arcs: DataFrame, graph_cols: list[str], back: bool) -> DataFrame:
    """Run BFS from all sources, one level per job: count paths forward, then accumulate dependencies backward."""
    join_keys = [*graph_cols, "source", "node"]

    def propagate(level: DataFrame, value_col: str) -> DataFrame:
        messages = level.join(arcs.dropna(subset=["neighbour"]), [*graph_cols, "node"])
        return messages.groupBy(
            *graph_cols, "source", col("neighbour").alias("node")
        ).agg(F.sum(value_col).alias(value_col))

    levels = [
        checkpoint_frame(
            arcs.select(
                *graph_cols,
                col("node").alias("source"),
                "node",
                lit(1.0).alias("paths"),
            ).distinct()
        )
    ]
    while True:
        # In an undirected graph, a neighbour is either unvisited or in one of the last two levels.
        unvisited = propagate(levels[-1], "paths").join(
            reduce(DataFrame.unionByName, levels[-2:]), join_keys, "left_anti"
        )
        level, metrics = checkpoint_with_metrics(unvisited, count=count("*"))
        if not metrics["count"]:
            break
        levels.append(level)

    results, successors = [], None
    for hops, level in reversed(list(enumerate(levels))):
        if successors is None or hops == 0 or not back:
            successors = level.withColumn("dependency", lit(0.0))
        else:
            contributions = propagate(
                successors.withColumn(
                    "per_path", (1 + col("dependency")) / col("paths")
                ),
                "per_path",
            )
            dependency = (col("paths") * zeroifnull("per_path")).alias("dependency")
            successors = checkpoint_frame(
                level.join(contributions, join_keys, "left").select(
                    *join_keys, "paths", dependency
                )
            )
        distance_metrics = {
            "reachable": hops > 0,
            "within_two": 0 < hops <= 2,
            "total_hops": hops,
            "eccentricity": hops,
        }
        metric_cols = (
            lit(int(value)).alias(name) for name, value in distance_metrics.items()
        )
        results.append(
            successors.select(*graph_cols, "node", "dependency", *metric_cols)
        )
    return reduce(DataFrame.unionByName, results)
