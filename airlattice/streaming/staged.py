"""Tables maintained incrementally from a stream of staged market rows."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airlattice.defaults import MAJOR_CARRIERS
from airlattice.functions.aggregates import sum_if
from airlattice.functions.measures import MILES
from airlattice.operators.changes import latest_versions
from airlattice.operators.dimensions import join_lookup, filter_listed_carriers
from airlattice.operators.routes import (
    with_airport_pair,
    select_markets,
    with_airport_codes,
)
from airlattice.schemas import (
    DESTINATION,
    GRAPH_KEY,
    MARKET,
    MARKET_COLUMNS,
    ORIGIN,
    PAIR_KEY,
    PERIOD_KEY,
)
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.tables import empty_frame, read_if_present
from airlattice.streaming.runner import start_stream, write_batch
from airlattice.workspace import broadcast_if_small, checkpoint_frame


class LiveTable(ABC):
    """A table at `folder/table`, maintained by a streaming query that checkpoints to `folder/checkpoint`."""

    def __init__(self, updates_df: DataFrame, folder: str):
        self.spark = updates_df.sparkSession
        self.updates = updates_df
        self.folder = folder

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start a query that processes the available data and stops, or keeps running at the interval `every`."""
        return start_stream(
            self.updates, f"{self.folder}/checkpoint", self.store, every
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the persisted table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the persisted table."""

    def _adopt(self, batch_df: DataFrame) -> DataFrame:
        """Checkpoint a micro-batch and rebind it to the main session, as the stream's session lacks AQE skew handling."""
        return empty_frame(self.spark, batch_df.schema).union(
            checkpoint_frame(batch_df)
        )


class DistinctMarkets(LiveTable):
    """Deduplicated market rows. Each is appended only in its first batch, however late a duplicate arrives."""

    def __init__(self, staged_df: DataFrame, folder: str):
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        deduplicated_df = (
            staged_df.withColumn("batch_time", current_timestamp())
            .groupBy(*MARKET_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("in_one_batch"))
        )
        super().__init__(
            deduplicated_df.where("in_one_batch").select(*MARKET_COLUMNS), folder
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{self.folder}/table", batch_id)

    def read(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.folder}/table", MARKET)


class LatestMarkets(LiveTable):
    """The latest version and delivery count of each market. The table itself is the only state.

    Uses LSM-style tiered compaction: each batch writes its latest versions as a new run, and whenever `fan_in`
    runs span the same number of batches they are merged into one. This keeps write and read amplification
    logarithmic in the number of batches.
    """

    def __init__(self, staged_df: DataFrame, folder: str, fan_in: int = 4):
        super().__init__(staged_df, folder)
        runs_df = latest_versions(staged_df).withColumn("run", lit(0).cast("long"))
        self.table = VersionedTable(
            self.spark, f"{folder}/table", runs_df.schema, ["run"]
        )
        self.fan_in = fan_in

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_runs(existing_df: DataFrame) -> DataFrame:
            versions_df = existing_df.drop("run").unionByName(
                self._adopt(latest_versions(batch_df))
            )
            return (
                latest_versions(versions_df) if span > 1 else versions_df
            ).withColumn("run", lit(batch_id).cast("long"))

        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        self.table.rewrite(
            self.spark.range(batch_id + 1 - span, batch_id + 1, 1, 1).toDF("run"),
            merge_runs,
            f"batch{batch_id}",
        )

    def read(self) -> DataFrame:
        return latest_versions(self.table.read())


class LiveTotals(LiveTable):
    """A streaming aggregation whose updated groups are upserted into the table after each micro-batch."""

    def __init__(
        self,
        updates_df: DataFrame,
        folder: str,
        key: Sequence[str],
        partition_by: Sequence[str],
    ):
        super().__init__(updates_df, folder)
        self.key, self.table = list(key), VersionedTable(
            self.spark, f"{folder}/table", updates_df.schema, partition_by
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._adopt(batch_df), self.key, f"batch{batch_id}")

    def read(self) -> DataFrame:
        return self.table.read()


class GraphLinks(LiveTotals):
    """Each carrier's undirected links with their mean miles.

    The state and table are keyed by the unordered airport pair, so the route from the lower airport code
    replaces the reverse route regardless of arrival order.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        airports: DataFrame,
        airlines: DataFrame,
        folder: str,
        carriers: Iterable[str] | None = MAJOR_CARRIERS,
    ):
        markets_df = select_markets(staged_df, carriers=carriers).withColumnRenamed(
            "opcarrier", "carrier"
        )
        is_ascending = col("source") <= col("target")
        miles = col(MILES.column)

        def build_link(condition: Column, source: str, target: str) -> Column:
            mean_miles = try_divide(
                sum_if(condition, col("factor") * miles),
                sum_if(condition & miles.isNotNull(), "factor"),
            )
            endpoints = col(source).alias("source"), col(target).alias("target")
            return struct(
                *endpoints,
                sum_if(condition, "factor").alias("joined_rows"),
                mean_miles.alias("value"),
            )

        preferred_link = when(
            bool_or(is_ascending), build_link(is_ascending, *PAIR_KEY)
        ).otherwise(build_link(~is_ascending, *reversed(PAIR_KEY)))
        links_df = (
            with_airport_codes(filter_listed_carriers(markets_df, airlines), airports)
            .withColumns(
                {
                    "airport_a": least("source", "target"),
                    "airport_b": greatest("source", "target"),
                }
            )
            .groupBy(*GRAPH_KEY, *PAIR_KEY)
            .agg(preferred_link.alias("link"))
        )
        super().__init__(
            links_df.select(*GRAPH_KEY, *PAIR_KEY, "link.*"),
            folder,
            [*GRAPH_KEY, *PAIR_KEY],
            ["year"],
        )

    def read(self) -> DataFrame:
        return super().read().drop(*PAIR_KEY)


class LoadMonitor(LiveTotals):
    """Counts of rows, null miles and unknown airports per load date and period.

    Late-arriving rows count toward their own load date.
    """

    def __init__(self, staged_df: DataFrame, airports: DataFrame, folder: str):
        airport_lookup_df = broadcast_if_small(
            airports.select("airport_id", lit(True).alias("listed")).distinct()
        )
        daily_metrics_df = (
            join_lookup(
                staged_df,
                airport_lookup_df,
                "left",
                origin=ORIGIN,
                destination=DESTINATION,
            )
            .groupBy(col("loaded_at").cast("date").alias("load_day"), *PERIOD_KEY)
            .agg(
                count("*").alias("row_count"),
                count_if(isnull(MILES.column)).alias("null_miles"),
                count_if(isnull("origin_listed") | isnull("destination_listed")).alias(
                    "unknown_airports"
                ),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        super().__init__(daily_metrics_df, folder, ["load_day", *PERIOD_KEY], [])


class NewRoutes(LiveTotals):
    """Airport pairs that a carrier serves in the stream but not in `history_df`.

    Each new route is emitted once, to `folder/announced/batch=<n>`. The table tracks its first occurrence
    and row count.
    """

    def __init__(self, staged_df: DataFrame, history_df: DataFrame, folder: str):
        key = ["opcarrier", *PAIR_KEY]
        first_seen = F.min(struct("loaded_at", "row_id", "mktid"))
        routes_df = (
            with_airport_pair(staged_df.dropna(subset=["opcarrier"]))
            .groupBy(*key)
            .agg(
                first_seen["loaded_at"].alias("first_loaded_at"),
                first_seen["mktid"].alias("first_mktid"),
                count("*").alias("sightings"),
            )
        )
        super().__init__(routes_df, folder, key, [])
        self.known = checkpoint_frame(
            with_airport_pair(history_df).select(*key).distinct()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Anti-join the history after aggregation, when each route is one row, so busy routes cause no skew.
        new_routes_df = checkpoint_frame(
            self._adopt(batch_df).join(self.known, self.key, "left_anti")
        )
        change_id = f"batch{batch_id}"
        if not self.table.has(change_id):
            write_batch(
                new_routes_df.join(self.table.read(), self.key, "left_anti"),
                f"{self.folder}/announced",
                batch_id,
            )
            self.table.upsert(new_routes_df, self.key, change_id)
