"""Block-partitioned fixed-point iteration for rules that update each node from its neighbours.

Running one Spark job per iteration would take as many jobs as the longest path has edges. Instead, each
graph's nodes are hash-partitioned into blocks with a bounded number of arcs. Each task iterates its block
to convergence with the values from other blocks held fixed. Joins then propagate the new values between
blocks until none changes, so the number of jobs depends only on the graphs that span multiple blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from airlattice.tasks import extend_schema
from airlattice.workspace import (
    get_parallelism,
    checkpoint_with_metrics,
    checkpoint_as_table,
)

# About 100 MB per task.
BLOCK_ARCS = 2_000_000


@dataclass(frozen=True)
class Arcs:
    """The arcs of one block, with endpoints stored as indices into the node value array."""

    node: np.ndarray
    neighbour: np.ndarray
    weight: np.ndarray | None


UpdateRule = Callable[[np.ndarray, Arcs], np.ndarray]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    func: Callable[[pa.Table], dict],
    result_schema: str,
) -> DataFrame:
    """Apply `func` to each group to produce the `result_schema` columns. The caller must bound the group size."""
    schema = extend_schema(df, keys, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        result = pa.table(func(group))
        key_arrays = [pa.repeat(value, len(result)) for value in key]
        return pa.Table.from_arrays([*key_arrays, *result.columns], schema=arrow_schema)

    # Repartition explicitly, or Spark would coalesce these small but compute-heavy partitions.
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def assign_blocks(
    df: DataFrame, keys: Sequence[str], hash_cols: Sequence[str], block_rows: int
) -> tuple[DataFrame, int]:
    """Hash each graph's rows into blocks of about `block_rows`; return them with a suggested partition count."""
    df, metrics = checkpoint_with_metrics(df, count=count("*"))
    block_counts = df.groupBy(*keys).agg(ceil(count("*") / block_rows).alias("blocks"))
    partitioned = df.join(block_counts, list(keys)).withColumn(
        "block", pmod(xxhash64(*hash_cols), "blocks")
    )
    return partitioned, max(
        get_parallelism(df.sparkSession), metrics["count"] // block_rows
    )


def iterate_until_converged(
    arcs: DataFrame,
    keys: Sequence[str],
    initial_value: Callable[[Column], Column],
    rule: UpdateRule,
    tolerance: float = 0,
    block_arcs: int = BLOCK_ARCS,
) -> DataFrame:
    """Iterate `rule`, starting from `initial_value(node)`, until no value changes by more than `tolerance`.

    Returns the key columns, `node`, `degree` (the node's arc count) and `value`. Every neighbour must also
    appear as a node.
    """
    partitioned, num_partitions = assign_blocks(arcs, keys, ["node"], block_arcs)
    inputs = partitioned.withColumns(
        {
            "value": initial_value(col("node")),
            "neighbour_value": initial_value(col("neighbour")),
        }
    )
    dtypes = dict(inputs.dtypes)
    result_schema = f"node {dtypes['node']}, degree bigint, value {dtypes['value']}, changed boolean"
    is_split = col("blocks") > 1

    def solve_blocks(df: DataFrame) -> DataFrame:
        block_key = [*keys, "blocks", "block"]
        return apply_per_group(
            df,
            block_key,
            num_partitions,
            lambda block: _iterate_block(block, rule, tolerance),
            result_schema,
        )

    state, metrics = checkpoint_with_metrics(
        solve_blocks(inputs), split=count_if(is_split)
    )
    if metrics["split"]:
        converged = state.where(~is_split)
        state = checkpoint_as_table(state.where(is_split))
        partitioned = checkpoint_as_table(partitioned.where(is_split))
        while not state.where("changed").isEmpty():
            values = state.select(*keys, "node", "value")
            inputs = partitioned.join(values, [*keys, "node"]).join(
                values.toDF(*keys, "neighbour", "neighbour_value"),
                [*keys, "neighbour"],
                "left",
            )
            state = checkpoint_as_table(solve_blocks(inputs))
        state = converged.unionByName(state)
    return state.select(*keys, "node", "degree", "value")


def _iterate_block(block: pa.Table, rule: UpdateRule, tolerance: float) -> dict:
    non_null_arcs = block.filter(pc.is_valid(block["neighbour"]))

    def concat_endpoints(node_col: str, neighbour_col: str) -> pa.Array:
        return pa.concat_arrays(
            block[node_col].chunks + non_null_arcs[neighbour_col].chunks
        )

    # Dictionary encoding orders values by first occurrence, so the block's local nodes come first.
    endpoints = concat_endpoints("node", "neighbour").dictionary_encode()
    indices = endpoints.indices.to_numpy()
    num_local = indices[: len(block)].max() + 1
    arcs = Arcs(
        node=indices[: len(block)][pc.is_valid(block["neighbour"]).to_numpy()],
        neighbour=indices[len(block) :],
        weight=(
            non_null_arcs["weight"].to_numpy()
            if "weight" in non_null_arcs.column_names
            else None
        ),
    )
    first_indices = np.unique(indices, return_index=True)[1]
    values = (
        concat_endpoints("value", "neighbour_value")
        .take(first_indices)
        .to_numpy(zero_copy_only=False)
        .copy()
    )

    changed = False
    while True:
        updated = rule(values, arcs)[:num_local]
        changed_mask = (
            np.abs(updated - values[:num_local]) > tolerance
            if tolerance
            else updated != values[:num_local]
        )
        if not changed_mask.any():
            break
        values[:num_local], changed = updated, True
    return {
        "node": endpoints.dictionary[:num_local],
        "degree": np.bincount(arcs.node, minlength=num_local),
        "value": values[:num_local],
        "changed": np.full(num_local, changed),
    }
