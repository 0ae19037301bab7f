"""PageRank of airports in each year's passenger flows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from airlattice.algorithms.blocks import BLOCK_ARCS, Arcs, iterate_until_converged
from airlattice.functions.aggregates import sum_if
from airlattice.operators.routes import with_airport_pair
from airlattice.schemas import DESTINATION, ORIGIN
from airlattice.workspace import checkpoint_frame


def passenger_flows(markets: DataFrame) -> DataFrame:
    """Sum passengers by year, destination (`node`) and origin (`neighbour`)."""
    return (
        with_airport_pair(markets.where(col("passengers") > 0))
        .groupBy("year", col(DESTINATION).alias("node"), col(ORIGIN).alias("neighbour"))
        .agg(F.sum("passengers").alias("passengers"))
    )


def pagerank(
    flows: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    block_arcs: int = BLOCK_ARCS,
) -> DataFrame:
    """Compute each airport's PageRank with a relative error of at most twice `tolerance`. Scores sum to 1 per year.

    Redistributing rank evenly from dangling nodes (airports without departures) scales all scores equally. Solving
    `value = 1 + damping * incoming` and then normalizing is thus enough, and avoids a per-year sum in each iteration.
    """
    flows = checkpoint_frame(flows)
    airports = checkpoint_frame(
        flows.select(
            "year",
            "passengers",
            posexplode(array("neighbour", "node")).alias("arrives", "node"),
        )
        .groupBy("year", "node")
        .agg(
            sum_if(col("arrives") == 0, "passengers").alias("passengers_out"),
            sum_if(col("arrives") == 1, "passengers").alias("passengers_in"),
        )
    )
    arcs = (
        flows.join(
            airports.withColumnRenamed("node", "neighbour"), ["year", "neighbour"]
        )
        .select(
            "year",
            "node",
            "neighbour",
            (col("passengers") / col("passengers_out")).alias("weight"),
        )
        .unionByName(
            airports.where(col("passengers_in") == 0).select("year", "node"),
            allowMissingColumns=True,
        )
    )

    def update_ranks(values: np.ndarray, arcs: Arcs) -> np.ndarray:
        return 1 + damping * np.bincount(
            arcs.node, arcs.weight * values[arcs.neighbour], len(values)
        )

    # Initialize to the solution's mean to skip the slowest part of convergence: the growth of the total rank.
    ranks = iterate_until_converged(
        arcs,
        ["year"],
        lambda _: lit(1 / (1 - damping)),
        update_ranks,
        tolerance,
        block_arcs,
    )
    totals = ranks.groupBy("year").agg(F.sum("value").alias("total"))
    return (
        airports.join(ranks, ["year", "node"])
        .join(totals, "year")
        .select(
            "year",
            col("node").alias("airport_id"),
            "passengers_out",
            "passengers_in",
            (col("value") / col("total")).alias("score"),
        )
    )
