"""Incrementally refresh published edge lists as markets are appended, without rescanning earlier markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from airlattice.functions.aggregates import sums
from airlattice.functions.measures import MILES
from airlattice.operators.graph_formats import edge_lists, object_name
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.routes import route_totals, total_column_names
from airlattice.plans.graphs.publishing import partitioned_object_path
from airlattice.schemas import GRAPH_KEY, ROUTE
from airlattice.sinks.files import write_files
from airlattice.sinks.versioned import VersionedTable
from airlattice.workspace import checkpoint_frame

_CATALOG_SCHEMA = (
    "year int, carrier string, old_name string, new_name string, changed_links bigint, status string, "
    "file_path string, delivery string"
)


def refresh_graphs(
    new_markets: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    folder: str,
    batch_id: str,
) -> DataFrame:
    """Apply a batch of markets to the graphs under `folder`, and publish the new or changed graphs.

    `folder/totals` stores the cumulative route totals. `folder/catalog` stores each graph's current name,
    which changes with its counts. Replaying a committed `batch_id` writes nothing. Returns every graph with
    its old and new names, changed link count and status.
    """
    spark, batch_totals = new_markets.sparkSession, route_totals(new_markets, [MILES])
    totals = VersionedTable(spark, f"{folder}/totals", batch_totals.schema, ["year"])
    catalog = VersionedTable(
        spark, f"{folder}/catalog", StructType.fromDDL(_CATALOG_SCHEMA), []
    )

    # Commit the totals last, so a restart before that point recomputes the same changes.
    if not totals.has(batch_id):
        batch_totals = checkpoint_frame(batch_totals)
        changes = checkpoint_frame(
            _compare_graph_versions(
                totals.read().join(batch_totals, list(GRAPH_KEY), "left_semi"),
                batch_totals,
                airports,
                airlines,
            )
        )
        changed_graphs = changes.where(col("status") != "unchanged")
        write_files(changed_graphs, f"{folder}/graphs", col("file_path"), col("body"))
        catalog.upsert(
            changes.drop("body").withColumn("delivery", lit(batch_id)),
            GRAPH_KEY,
            batch_id,
        )
        totals.rewrite(
            batch_totals,
            lambda existing: existing.unionByName(batch_totals)
            .groupBy(*GRAPH_KEY, *ROUTE)
            .agg(*sums(total_column_names([MILES]))),
            batch_id,
        )

    def batch_value_or_default(name: str, default: Column) -> Column:
        return (
            when(col("delivery") == batch_id, col(name)).otherwise(default).alias(name)
        )

    return catalog.read().select(
        *GRAPH_KEY,
        batch_value_or_default("old_name", col("new_name")),
        "new_name",
        batch_value_or_default("changed_links", lit(0)),
        batch_value_or_default("status", lit("unchanged")),
        "file_path",
    )


def _compare_graph_versions(
    old_totals: DataFrame,
    batch_totals: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
) -> DataFrame:
    """Build the old and new versions of each graph together, and return their differences."""
    is_new = col("is_new")
    versioned_totals = old_totals.withColumn(
        "is_new", explode(lit([False, True]))
    ).unionByName(batch_totals.withColumn("is_new", lit(True)))
    graphs = RouteGraphs.from_totals(
        versioned_totals, airports, airlines, keys=(*GRAPH_KEY, "is_new")
    ).pinned()
    changed_links = (
        graphs.links()
        .groupBy(*GRAPH_KEY, "source", "target", "weight")
        .agg(bool_and(is_new).alias("only_new"))
        .groupBy(*GRAPH_KEY)
        .agg(count_if("only_new").alias("changed_links"))
    )
    has_changed = (col("old_name") != col("object_name")) | (col("changed_links") > 0)
    return (
        edge_lists(graphs)
        .withColumn("object_name", object_name(GRAPH_KEY, col("measure"), "text"))
        .withColumn(
            "old_name",
            lag("object_name").over(Window.partitionBy(*GRAPH_KEY).orderBy(is_new)),
        )
        .where(is_new)
        .join(changed_links, list(GRAPH_KEY), "left")
        .select(
            *GRAPH_KEY,
            "old_name",
            col("object_name").alias("new_name"),
            zeroifnull("changed_links").alias("changed_links"),
            when(isnull("old_name"), "new")
            .when(has_changed, "changed")
            .otherwise("unchanged")
            .alias("status"),
            partitioned_object_path().alias("file_path"),
            "body",
        )
    )
