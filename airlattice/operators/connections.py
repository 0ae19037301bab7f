"""Find the cheapest path of up to three hops for each route.

A self-join of routes on their shared airport would be quadratic in each hub's degree. However, a path and the
route it replaces form a 3-cycle or 4-cycle, which can be enumerated from its highest-degree airport
(Chiba and Nishizeki, 1985): from `top` through `mid` to `far`, both of which rank below `top` by degree.
Each edge is then joined only to the edges of its lower-degree endpoint, which avoids the fan-out at hubs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    least,
    struct,
    when,
)

from airlattice.functions.measures import FARES
from airlattice.functions.pairs import explode_both_directions
from airlattice.operators.routes import with_airport_pair, route_totals
from airlattice.schemas import DESTINATION, ORIGIN, ROUTE
from airlattice.workspace import get_parallelism, checkpoint_with_metrics

_NETWORK_KEY = ("year", "opcarrier")
# An arc can join to hundreds of others, so keep input partitions small to allow for the fan-out.
_ARCS_PER_TASK = 50_000


def cheapest_connections(markets: DataFrame) -> DataFrame:
    """Return the mean direct fare and the lowest fares within two and three hops, per year, carrier and route."""
    paid_markets = with_airport_pair(
        markets.where(col("mktfare") > 0).dropna(subset=list(_NETWORK_KEY))
    )
    arcs, metrics = checkpoint_with_metrics(
        _ranked_arcs(route_totals(paid_markets, [FARES], _NETWORK_KEY)),
        count=count("*"),
    )
    num_partitions = max(
        get_parallelism(markets.sparkSession), metrics["count"] // _ARCS_PER_TASK
    )
    routes = (
        arcs.select(*_NETWORK_KEY, "node", "neighbour", "outward")
        .dropna()
        .toDF(*_NETWORK_KEY, *ROUTE, "direct")
    )
    direct_fare, two_hop_fare, three_hop_fare = map(F.min, ("direct", "two", "three"))
    return (
        routes.unionByName(
            _cheaper_paths(arcs, num_partitions), allowMissingColumns=True
        )
        .groupBy(*_NETWORK_KEY, *ROUTE)
        .agg(
            direct_fare.alias("direct_fare"),
            least(direct_fare, two_hop_fare).alias("best_of_two"),
            least(direct_fare, two_hop_fare, three_hop_fare).alias("best_of_three"),
        )
    )


def _ranked_arcs(totals: DataFrame) -> DataFrame:
    """Return each edge in both directions, with its mean `outward` and `inward` fares and both endpoint degrees."""
    is_reversed = col("turned")
    return (
        totals.select("*", explode_both_directions(*ROUTE))
        .groupBy(*_NETWORK_KEY, "node", "neighbour")
        .agg(
            F.min(when(~is_reversed, FARES.mean())).alias("outward"),
            F.min(when(is_reversed, FARES.mean())).alias("inward"),
        )
        .withColumn(
            "node_degree", count("*").over(Window.partitionBy(*_NETWORK_KEY, "node"))
        )
        .withColumn(
            "neighbour_degree",
            count("*").over(Window.partitionBy(*_NETWORK_KEY, "neighbour")),
        )
    )


def _cheaper_paths(arcs: DataFrame, num_partitions: int) -> DataFrame:
    """Return fares for paths of `two` or `three` hops that beat a route's direct fare, always including the cheapest."""

    def alias_arcs(src: str, dst: str) -> DataFrame:
        fare_columns = (f"{src}_to_{dst}", f"{dst}_to_{src}")
        degree_columns = (f"{src}_degree", f"{dst}_degree")
        return arcs.toDF(*_NETWORK_KEY, src, dst, *fare_columns, *degree_columns)

    def ranks_below_top(airport: str) -> Column:
        return struct(f"{airport}_degree", airport) < struct("top_degree", "top")

    def fare(src: str, dst: str) -> Column:
        return col(f"{src}_to_{dst}")

    def build_candidate(
        src: str, dst: str, two_hop: Column, three_hop: Column
    ) -> Column:
        route = col(src).alias(ORIGIN), col(dst).alias(DESTINATION)
        return when(
            least(two_hop, three_hop) < fare(src, dst),
            struct(*route, two_hop.alias("two"), three_hop.alias("three")),
        )

    # Each window partition holds the direct edge between `top` and `far`, if any, and one row per connecting `mid`.
    endpoint_window = Window.partitionBy(*_NETWORK_KEY, "top", "far")
    candidates = []
    for src, dst in (("top", "far"), ("far", "top")):
        direct_fare = F.min(fare(src, dst)).over(endpoint_window)
        two_hop_fare = F.min(fare(src, "mid") + fare("mid", dst)).over(endpoint_window)
        candidates += [
            build_candidate(src, dst, two_hop_fare, two_hop_fare),
            build_candidate(
                src,
                "mid",
                direct_fare + fare(dst, "mid"),
                two_hop_fare + fare(dst, "mid"),
            ),
            build_candidate(
                "mid",
                dst,
                fare("mid", src) + direct_fare,
                fare("mid", src) + two_hop_fare,
            ),
        ]
    return (
        alias_arcs("mid", "top")
        .where(ranks_below_top("mid"))
        .repartition(num_partitions, *_NETWORK_KEY, "mid")
        .join(alias_arcs("mid", "far"), [*_NETWORK_KEY, "mid"])
        .drop("mid_degree")
        .unionByName(alias_arcs("top", "far"), allowMissingColumns=True)
        .where(ranks_below_top("far"))
        .select(*_NETWORK_KEY, array(*candidates).alias("offers"))
        .select(*_NETWORK_KEY, inline("offers"))
        .where(isnotnull(ORIGIN))
    )
