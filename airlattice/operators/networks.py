"""Carrier network metrics: size, hubs, year-over-year changes, overlap and triangle counts.

In this module, a link is an undirected, unweighted edge between two distinct airport codes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nvl2,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from airlattice.functions.aggregates import sum_if
from airlattice.operators.dimensions import with_airline
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.routes import route_totals
from airlattice.schemas import GRAPH_KEY, PAIR_KEY
from airlattice.workspace import checkpoint_frame


def neighbours(graphs: RouteGraphs) -> DataFrame:
    """Return each link in both directions as `node` and `neighbour`. Null neighbours preserve isolated nodes."""
    source, target = col("source"), col("target")
    return graphs.arcs.where(source.isNotNull()).select(
        *graphs.keys,
        source.alias("node"),
        when(source != target, target).alias("neighbour"),
    )


def degrees(arcs: DataFrame) -> DataFrame:
    """Compute each node's degree from the output of `neighbours`."""
    return arcs.groupBy(*GRAPH_KEY, "node").agg(count("neighbour").alias("degree"))


def ranked_hubs(node_degrees: DataFrame, top_n: int) -> DataFrame:
    """Return each graph's `top_n` non-isolated nodes by degree with a `hub_rank`, breaking ties by lower code."""
    rank = row_number().over(
        Window.partitionBy(*GRAPH_KEY).orderBy(desc("degree"), "node")
    )
    return (
        node_degrees.where(col("degree") > 0)
        .withColumn("hub_rank", rank)
        .where(col("hub_rank") <= top_n)
    )


def network_summary(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Compute graph size and density for each year and listed carrier with traffic."""
    totals = checkpoint_frame(route_totals(markets))
    graph_stats = (
        degrees(neighbours(RouteGraphs.from_totals(totals, airports, airlines, ())))
        .groupBy(*GRAPH_KEY)
        .agg(
            count("*").alias("nodes"),
            shiftright(F.sum("degree"), 1).alias("links"),
            count_if(col("degree") == 0).alias("isolated_nodes"),
            F.max("degree").alias("max_degree"),
            try_divide(F.sum("degree"), count("*") * (count("*") - 1)).alias("density"),
        )
    )
    count_columns = ["nodes", "links", "isolated_nodes", "max_degree"]
    active_carriers = with_airline(
        totals.groupBy(*GRAPH_KEY).agg(F.sum("markets").alias("markets")), airlines
    )
    return (
        active_carriers.join(graph_stats, list(GRAPH_KEY), "left")
        .select(*GRAPH_KEY, "airline", "markets", *count_columns, "density")
        .fillna(0, count_columns)
    )


def hub_ranking(arcs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each graph's highest-degree airports with their link share and previous-year degree."""
    previous_year_window = (
        Window.partitionBy("carrier", "node").orderBy("year").rangeBetween(-1, -1)
    )
    node_stats = (
        degrees(arcs)
        .withColumn(
            "previous_degree", zeroifnull(F.max("degree").over(previous_year_window))
        )
        .withColumn(
            "link_share",
            try_divide(
                2 * col("degree"), F.sum("degree").over(Window.partitionBy(*GRAPH_KEY))
            ),
        )
    )
    return ranked_hubs(node_stats, top_n).select(
        *GRAPH_KEY,
        "hub_rank",
        col("node").alias("airport"),
        "degree",
        "link_share",
        "previous_degree",
    )


def network_changes(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Find the links each carrier opened, resumed or closed between consecutive years that both have data."""
    totals = checkpoint_frame(route_totals(markets))
    year = col("year")
    comparable_years = totals.select("year").intersect(totals.select(year + 1))
    link_window = Window.partitionBy("carrier", "node", "neighbour").orderBy(year)
    last_active_year = col("before")
    open_event = when(
        ~last_active_year.eqNullSafe(year - 1),
        struct(
            year,
            nvl2(last_active_year, lit("resumed"), lit("opened")).alias("status"),
            last_active_year.alias("last_year"),
        ),
    )
    close_event = when(
        ~col("after").eqNullSafe(year + 1),
        struct(
            (year + 1).alias("year"),
            lit("closed").alias("status"),
            year.alias("last_year"),
        ),
    )
    return (
        neighbours(RouteGraphs.from_totals(totals, airports, airlines, ()))
        .where(col("node") < col("neighbour"))
        .withColumns(
            {
                "before": lag(year).over(link_window),
                "after": lead(year).over(link_window),
            }
        )
        .select("carrier", "node", "neighbour", inline(array(open_event, close_event)))
        .join(comparable_years, "year", "left_semi")
        .toDF(*GRAPH_KEY, *PAIR_KEY, "status", "last_year")
    )


def carrier_overlap(arcs: DataFrame) -> DataFrame:
    """Count shared links and airports for each pair of carriers with links in the same year.

    Each link, airport and year is aggregated to its set of carriers, and identical sets are grouped and
    counted. Only these distinct sets, each bounded by the number of airlines, are exploded into carrier pairs.
    """
    node = col("node")
    neighbour = col("neighbour")
    null_string = lit(None).cast("string")
    entities = array(
        *(
            struct(
                lit(kind).alias("kind"), first.alias("first"), second.alias("second")
            )
            for kind, first, second in (
                ("link", least(node, neighbour), greatest(node, neighbour)),
                ("airport", node, null_string),
                ("year", null_string, null_string),
            )
        )
    )
    carriers = col("carriers")
    is_link = col("kind") == "link"
    overlap_counts = (
        arcs.where(neighbour.isNotNull())
        .select(*GRAPH_KEY, inline(entities))
        .groupBy("year", "kind", "first", "second")
        .agg(sort_array(collect_set("carrier")).alias("carriers"))
        .groupBy("year", "kind", carriers)
        .count()
        .select("*", posexplode(carriers).alias("place", "carrier_a"))
        .withColumn(
            "carrier_b", explode(F.slice(carriers, col("place") + 1, size(carriers)))
        )
        .groupBy("year", "carrier_a", "carrier_b")
        .agg(
            sum_if(is_link, "count").alias("shared_links"),
            sum_if(is_link & (size(carriers) == 2), "count").alias("exclusive_links"),
            sum_if(col("kind") == "airport", "count").alias("shared_airports"),
        )
    )
    # For a carrier paired with itself, `shared_links` is its total link count.
    carrier_link_count = F.max(
        when(col("carrier_a") == col("carrier_b"), col("shared_links"))
    )
    union_size = col("links_a") + col("links_b") - col("shared_links")
    return (
        overlap_counts.withColumns(
            {
                f"links_{side}": carrier_link_count.over(
                    Window.partitionBy("year", f"carrier_{side}")
                )
                for side in "ab"
            }
        )
        .where(col("carrier_a") < col("carrier_b"))
        .select(
            *("year", "carrier_a", "carrier_b", "links_a", "links_b"),
            *("shared_links", "exclusive_links", "shared_airports"),
            (col("shared_links") / union_size).alias("jaccard"),
        )
    )


def triangles(arcs: DataFrame) -> DataFrame:
    """Compute each node's degree, triangle count and local clustering coefficient.

    Neighbours are packed into 64-bit bitmaps, and a link's triangle count is the number of bits set for both
    endpoints. This avoids materializing a row for each triangle or each pair of a hub's neighbours.
    """
    arcs = checkpoint_frame(
        arcs.withColumn(
            "place",
            dense_rank().over(Window.partitionBy(*GRAPH_KEY).orderBy("neighbour")),
        )
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("place") % 64)
    bitmaps = (
        arcs.where(isnotnull("neighbour"))
        .groupBy(*GRAPH_KEY, "node", shiftright("place", 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    common_neighbour_count = bit_count(col("bits").bitwiseAND(col("other_bits"))).alias(
        "in_common"
    )
    link_triangle_counts = (
        arcs.where(col("node") < col("neighbour"))
        .join(bitmaps, [*GRAPH_KEY, "node"])
        .join(
            bitmaps.toDF(*GRAPH_KEY, "neighbour", "word", "other_bits"),
            [*GRAPH_KEY, "neighbour", "word"],
        )
        .select(
            *GRAPH_KEY,
            explode(array("node", "neighbour")).alias("node"),
            common_neighbour_count,
        )
    )
    # Each triangle includes two of a node's links, so the sum counts it twice.
    degree = count("neighbour")
    doubled_triangle_count = zeroifnull(F.sum("in_common"))
    return (
        arcs.unionByName(link_triangle_counts, allowMissingColumns=True)
        .groupBy(*GRAPH_KEY, col("node").alias("airport"))
        .agg(
            degree.alias("degree"),
            shiftright(doubled_triangle_count, 1).alias("triangles"),
            zeroifnull(try_divide(doubled_triangle_count, degree * (degree - 1))).alias(
                "clustering"
            ),
        )
    )
