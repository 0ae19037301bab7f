"""Modularity-based airport community detection, using only joins and aggregations regardless of graph size.

First, communities are merged greedily as in Clauset, Newman and Moore (2004), but with many merges per step,
each increasing modularity, until no merge improves it. A refinement phase then moves individual airports to
their best community to correct early merges. A year's refinement is kept only if it improves modularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from airlattice.algorithms.connectivity import component_labels
from airlattice.functions.aggregates import sum_if
from airlattice.functions.pairs import explode_both_directions
from airlattice.operators.routes import with_airport_pair
from airlattice.schemas import PAIR_KEY
from airlattice.workspace import checkpoint_as_table

_REFINEMENT_ROUNDS = 2
_ARC_COLUMNS = ("node", "neighbour")


def traffic_links(markets: DataFrame) -> DataFrame:
    """Count the markets in both directions as `weight`, per year and pair of distinct airports."""
    return (
        with_airport_pair(markets)
        .groupBy("year", *PAIR_KEY)
        .agg(count("*").alias("weight"))
    )


def detect_communities(links: DataFrame) -> DataFrame:
    """Return each airport's `strength`, connected `community` (lowest member id) and the year's `modularity`."""
    arcs = checkpoint_as_table(
        links.select("year", explode_both_directions(*PAIR_KEY), "weight").drop(
            "turned"
        )
    )
    totals = checkpoint_as_table(
        arcs.groupBy("year").agg(F.sum("weight").alias("total"))
    )
    merged = refined = _merge(arcs, totals)
    for _ in range(_REFINEMENT_ROUNDS):
        refined = checkpoint_as_table(
            _apply_moves(
                refined, _airport_moves(arcs, totals, refined), node="community"
            )
        )

    clusterings = merged.withColumn("refined", lit(False)).unionByName(
        refined.withColumn("refined", lit(True))
    )
    clustering_key = ["year", "refined"]
    node_labels = clusterings.select("year", "refined", "node", "community")
    neighbour_labels = node_labels.toDF(*clustering_key, "neighbour", "theirs")
    same_community = col("community") == col("theirs")
    labelled_arcs = arcs.join(node_labels, ["year", "node"]).join(
        neighbour_labels, [*clustering_key, "neighbour"]
    )
    internal_arcs = checkpoint_as_table(
        labelled_arcs.withColumn("neighbour", when(same_community, col("neighbour")))
    )
    # A move may disconnect a community; splitting it into connected components improves modularity.
    members = checkpoint_as_table(
        internal_arcs.groupBy(*clustering_key, "node")
        .agg(
            F.sum("weight").alias("strength"),
            sum_if(isnotnull("neighbour"), "weight").alias("inner"),
        )
        .join(
            component_labels(
                internal_arcs.select(*clustering_key, *_ARC_COLUMNS), clustering_key
            ),
            [*clustering_key, "node"],
        )
    )
    volume = col("volume").cast("decimal(18, 0)")
    modularity = F.sum("inner") / F.sum("volume") - F.sum(volume * volume) / F.pow(
        F.sum("volume"), 2
    )
    best_clustering = (
        members.groupBy(*clustering_key, "component")
        .agg(F.sum("strength").alias("volume"), F.sum("inner").alias("inner"))
        .groupBy(*clustering_key)
        .agg(modularity.alias("modularity"))
        .groupBy("year")
        .agg(F.max(struct("modularity", "refined")).alias("best"))
    )
    return members.join(
        best_clustering.select("year", "best.*"), clustering_key
    ).select(
        "year",
        col("node").alias("airport_id"),
        "strength",
        col("component").alias("community"),
        "modularity",
    )


def _node_strengths(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("year", "node").agg(F.sum("weight").alias("strength"))


def _apply_moves(df: DataFrame, moves: DataFrame, **columns: str) -> DataFrame:
    """For each `join_key=column`, set the column to the target community where the key matches a moved `node`."""
    for join_key, column in columns.items():
        joined = df.join(
            moves.toDF("year", join_key, "joins"), ["year", join_key], "left"
        )
        df = joined.withColumn(column, coalesce("joins", column)).select(*df.columns)
    return df


def _merge(arcs: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge and contract communities until no merge helps; return each `node` with its `strength` and `community`."""
    members = _node_strengths(arcs).withColumn("community", col("node"))
    while not (moves := checkpoint_as_table(_select_merges(arcs, totals))).isEmpty():
        members = checkpoint_as_table(
            _apply_moves(members, moves, community="community")
        )
        grouped_arcs = _apply_moves(
            arcs, moves, node="node", neighbour="neighbour"
        ).groupBy("year", *_ARC_COLUMNS)
        arcs = checkpoint_as_table(grouped_arcs.agg(F.sum("weight").alias("weight")))
    return members


def _select_merges(arcs: DataFrame, totals: DataFrame) -> DataFrame:
    """Select each community's best merge target if it has higher strength, is not moving and still yields a gain."""
    strengths = _node_strengths(arcs)
    gain = col("weight") - col("strength") / col("total") * col("volume")
    candidates = (
        arcs.where(col("node") != col("neighbour"))
        .join(strengths, ["year", "node"])
        .join(strengths.toDF("year", "neighbour", "volume"), ["year", "neighbour"])
        .join(totals, "year")
        .groupBy("year", "node", "strength", "total")
        .agg(
            F.max(
                struct(gain.alias("gain"), "volume", col("neighbour").alias("joins"))
            ).alias("best")
        )
        .select("*", "best.*")
        .where(
            (col("gain") > 0) & (struct("strength", "node") < struct("volume", "joins"))
        )
    )
    return _filter_improving_moves(
        candidates.join(
            candidates.select("year", col("node").alias("joins")),
            ["year", "joins"],
            "left_anti",
        )
    )


def _airport_moves(arcs: DataFrame, totals: DataFrame, members: DataFrame) -> DataFrame:
    """Select each airport's best neighbouring community, if moving there improves modularity."""
    volumes = members.groupBy("year", "community").agg(F.sum("strength"))
    strength = col("strength")
    same_community = col("joins") == col("community")
    move_score = col("weight") - strength / col("total") * (
        col("volume") - col("home_volume") + strength
    )
    candidates = (
        arcs.join(
            members.select("year", "node", "community").toDF(
                "year", "neighbour", "joins"
            ),
            ["year", "neighbour"],
        )
        .groupBy("year", "node", "joins")
        .agg(F.sum("weight").alias("weight"))
        .join(
            members.join(
                volumes.toDF("year", "community", "home_volume"), ["year", "community"]
            ),
            ["year", "node"],
        )
        .join(volumes.toDF("year", "joins", "volume"), ["year", "joins"])
        .join(totals, "year")
        .groupBy("year", "node", "strength", "total")
        .agg(
            F.max(
                when(~same_community, struct(move_score.alias("offer"), "joins"))
            ).alias("best"),
            sum_if(same_community, "weight").alias("left_behind"),
        )
    )
    return _filter_improving_moves(
        candidates.select(
            "*", "best.joins", (col("best.offer") - col("left_behind")).alias("gain")
        )
    )


def _filter_improving_moves(candidates: DataFrame) -> DataFrame:
    """Keep moves whose gain stays positive after higher-ranked moves increase the target community's volume."""
    strength = col("strength")
    window = Window.partitionBy("year", "joins").orderBy(
        (col("gain") / strength).desc(), "node"
    )
    adjusted_gain = col("gain") - strength / col("total") * (
        F.sum(strength).over(window) - strength
    )
    return (
        candidates.where("gain > 0")
        .withColumn("gain", adjusted_gain)
        .where("gain > 0")
        .select("year", "node", "joins")
    )
