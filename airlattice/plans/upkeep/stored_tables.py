"""Deduplication, upserts and incremental aggregation for the stored market and route totals tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from airlattice.functions.aggregates import sums
from airlattice.functions.measures import MILES
from airlattice.operators.changes import (
    find_key_conflicts,
    distinct_markets,
    latest_versions,
)
from airlattice.operators.routes import route_totals, total_column_names
from airlattice.schemas import MARKET, MARKET_COLUMNS, PERIOD_KEY, ROUTE
from airlattice.session import unless_set
from airlattice.sinks.tables import write_table
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.tables import empty_frame
from airlattice.workspace import broadcast_if_small, checkpoint_frame

_INITIAL = "initial"

# Nearly every row is its own group, so a task holds its entire input in memory, at many times the compressed size.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def deduplicate(markets: DataFrame, folder: str) -> DataFrame:
    """Write the distinct rows to `folder/markets` and the ids that still conflict to `folder/conflicts`.

    Returns the stored rows with `copies` (occurrences of the row) and `versions` (distinct rows with its id).
    """
    with unless_set(markets.sparkSession, _SMALL_PARTITION_SETTINGS):
        distinct_df = write_table(distinct_markets(markets), f"{folder}/markets")
        conflicts_df = write_table(
            find_key_conflicts(distinct_df), f"{folder}/conflicts"
        )
    return (
        distinct_df.join(conflicts_df, "mktid", "left")
        .select(*distinct_df.columns, "versions")
        .fillna(1, ["versions"])
    )


class MergedMarkets:
    """A stored market table with idempotent merges: each named delivery of staged rows is applied at most once."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            StructType(list(MARKET)).add("delivery", "string").add("outcome", "string")
        )
        self.table = VersionedTable(spark, folder, schema, PERIOD_KEY)

    def initialize(self, markets: DataFrame) -> None:
        self.table.replace(
            markets.withColumns(
                {"delivery": lit(_INITIAL), "outcome": lit("inserted")}
            ),
            _INITIAL,
        )

    def merge(self, staged_df: DataFrame, delivery_id: str) -> DataFrame:
        """Upsert each market's latest staged version, replacing all rows with its id and rewriting only affected periods.

        Returns the whole table, with the `outcome` of this delivery for each row: kept, replaced or inserted.
        """
        if not self.table.has(delivery_id):
            latest_df = checkpoint_frame(
                latest_versions(staged_df).select(
                    *MARKET_COLUMNS, lit(delivery_id).alias("delivery")
                )
            )

            def with_outcomes(matched_df: DataFrame) -> DataFrame:
                replaced_df = matched_df.select(
                    "mktid", lit("replaced").alias("outcome")
                ).distinct()
                return latest_df.join(replaced_df, "mktid", "left").fillna(
                    "inserted", ["outcome"]
                )

            self.table.merge(latest_df, ["mktid"], with_outcomes, delivery_id)
        outcome = when(col("delivery") == delivery_id, col("outcome")).otherwise("kept")
        return self.table.read().select(*MARKET_COLUMNS, outcome.alias("outcome"))


class StoredRouteTotals:
    """Stored counts and miles per year, carrier and directed route, updated incrementally for each market merge."""

    KEY = ("year", "opcarrier", *ROUTE)

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, self._totals(empty_frame(spark, MARKET)).schema, ["year"]
        )

    def initialize(self, markets: DataFrame) -> None:
        self.table.replace(self._totals(markets), _INITIAL)

    def refresh(
        self, markets: DataFrame, staged_df: DataFrame, delivery_id: str
    ) -> None:
        """Add the latest staged versions and subtract the rows they replace in `markets` (the pre-merge table)."""
        if self.table.has(delivery_id):
            return
        total_cols = total_column_names([MILES])
        replaced_df = markets.join(
            broadcast_if_small(staged_df.select("mktid").distinct()),
            "mktid",
            "left_semi",
        )
        retractions_df = self._totals(replaced_df).withColumns(
            {name: -col(name) for name in total_cols}
        )
        delta_df = checkpoint_frame(
            self._totals(latest_versions(staged_df)).unionByName(retractions_df)
        )

        def apply_delta(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(delta_df)
                .groupBy(*self.KEY)
                .agg(*sums(total_cols))
                .where(col("markets") > 0)
            )

        self.table.rewrite(delta_df, apply_delta, delivery_id)

    def read(self) -> DataFrame:
        totals_df = self.table.read().select(
            *self.KEY, "markets", "miles_count", "miles_sum"
        )
        return totals_df.withColumn("mean_miles", MILES.mean())

    def _totals(self, markets: DataFrame) -> DataFrame:
        valid_df = markets.dropna(subset=list(self.KEY))
        return route_totals(valid_df, [MILES], ["year", "opcarrier"]).fillna(
            0, ["miles_sum"]
        )
