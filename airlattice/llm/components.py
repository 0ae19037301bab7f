"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest path. Adjacency lists are never collected:
each node's minimum neighbour is aggregated and joined back, so Spark can split the work for nodes of any degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, count, greatest, least, when
from pyspark.sql.types import IntegralType

from airlattice.workspace import checkpoint_as_table


def aggregate_by_skewed_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a skewed key so that joining the result back can use Spark's skew join optimization.

    Spark only splits a skewed join key if both sides are shuffled for the join. Grouping by a transformed key
    prevents it from reusing the aggregation's partitioning and skipping that shuffle.
    """
    if isinstance(df.schema[key].dataType, IntegralType):
        return (
            df.groupBy(bitwise_not(key).alias(key))
            .agg(*aggregates)
            .withColumn(key, bitwise_not(key))
        )
    return (
        df.groupBy(array(key).alias(key)).agg(*aggregates).withColumn(key, col(key)[0])
    )


def components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node.

    Expects a materialized two-column edge list. The minimum node of each component gets no row of its own.
    """
    nodes = col(edge_list.columns[0]), col(edge_list.columns[1])
    edges = edge_list.where(nodes[0] != nodes[1]).select(
        greatest(*nodes).alias("node"), least(*nodes).alias("other")
    )
    while True:
        edges = checkpoint_as_table(_small_stars(_large_stars(edges)))
        if _neighbour_stats(edges).where("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    bidirectional = edges.unionByName(edges.toDF("other", "node"))
    return aggregate_by_skewed_key(
        bidirectional, "node", F.min("other").alias("least"), count("*").alias("degree")
    )


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    joined = edges.toDF("larger", "node").join(_neighbour_stats(edges), "node")
    return joined.select("larger", least("least", "node")).toDF("node", "other")


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        aggregate_by_skewed_key(edges, "node", F.min("other").alias("least")), "node"
    )
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return joined.select(source_node, "least").toDF("node", "other").distinct()
