"""Database-backed pipeline: load CSV files into a relational database and build graphs from its tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS
from airlattice.functions.names import column
from airlattice.operators.records import accepted, refused, type_records
from airlattice.plans.graphs.publishing import publish_route_graphs
from airlattice.schemas import AIRLINE, AIRPORT, MARKET, MARKET_COLUMNS, MARKET_KEY
from airlattice.sinks.database import append_rows
from airlattice.sinks.files import require_outside_source, move_files
from airlattice.sinks.tables import append_table
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import read_stored_files
from airlattice.sources.database import Database, read_table, stored_names
from airlattice.sources.files import csv_files, list_files
from airlattice.sources.tables import empty_frame
from airlattice.workspace import checkpoint_frame, checkpoint_as_table


@dataclass(frozen=True)
class DatabaseTables:
    """The market fact table and its two dimension tables in a relational database.

    Columns are matched case-insensitively. `column_names` maps this library's column names to the database's.
    Use it when names differ by more than case, or to set the column names of a table that does not exist yet.
    """

    spark: SparkSession
    database: Database
    market_table: str = "market_data"
    airport_table: str = "airport_codes"
    airline_table: str = "airlines"
    schema: str | None = None
    column_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Markets, airports and airlines conformed to this library's schemas. Missing columns are null."""
        return (
            self._read(self.market_table, MARKET, split_by=MARKET_KEY),
            self._read(self.airport_table, AIRPORT),
            self._read(self.airline_table, AIRLINE),
        )

    def load_tree(
        self,
        source: str,
        rejects_path: str,
        retire_to: str | None = None,
        all_or_nothing: bool = True,
    ) -> None:
        """Append the market columns of all `.csv` files under `source`. Rejected rows go to `rejects_path` as Parquet."""
        if retire_to:
            require_outside_source(self.spark, source, retire_to)
        files = checkpoint_frame(csv_files(list_files(self.spark, source)))
        lineage_cols = ["file_path"]
        records = checkpoint_as_table(
            type_records(
                read_stored_files(files, lineage_cols, Binding(MARKET_COLUMNS)),
                lineage_cols,
            )
        )
        append_table(refused(records, lineage_cols), rejects_path)
        self._append(accepted(records), self.market_table, all_or_nothing)
        if retire_to:
            move_files(files, source, retire_to)

    def add_dimensions(self, airports: DataFrame, airlines: DataFrame) -> None:
        """Insert only the rows missing from the two dimension tables, so reruns are idempotent."""
        for df, table, schema in (
            (airports, self.airport_table, AIRPORT),
            (airlines, self.airline_table, AIRLINE),
        ):
            df = df.select(*schema.names)
            self._append(df.limit(0), table, all_or_nothing=False)
            self._append(
                df.exceptAll(self._read(table, schema)), table, all_or_nothing=True
            )

    def _append(self, df: DataFrame, table: str, all_or_nothing: bool) -> None:
        renamed = df.toDF(*(self.column_names.get(name, name) for name in df.columns))
        append_rows(
            renamed,
            self.database,
            table,
            self.schema,
            renamed.columns[0],
            all_or_nothing,
        )

    def _read(
        self, table: str, schema: StructType, split_by: str | None = None
    ) -> DataFrame:
        db_columns = stored_names(self.spark, self.database, table, self.schema)
        column_map = {
            name: db_columns.get(self.column_names.get(name, name).lower())
            for name in schema.names
        }
        df = read_table(
            self.spark, self.database, table, column_map.get(split_by), self.schema
        )
        typed_cols = (
            column(db_name).cast(schema[name].dataType).alias(name)
            for name, db_name in column_map.items()
            if db_name
        )
        return empty_frame(self.spark, schema).unionByName(
            df.select(*typed_cols), allowMissingColumns=True
        )


def csv_to_graphs(
    source: str,
    tables: DatabaseTables,
    airports: DataFrame,
    airlines: DataFrame,
    target: str,
    rejects_path: str,
    years: Iterable[int] | None = (LATEST_YEAR,),
    carriers: Iterable[str] | None = MAJOR_CARRIERS,
) -> DataFrame:
    """Load the CSV files under `source` and the dimensions, then publish edge lists using only the database tables."""
    tables.load_tree(source, rejects_path)
    tables.add_dimensions(airports, airlines)
    return publish_route_graphs(*tables.star, target, years, carriers)
