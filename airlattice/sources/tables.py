"""Readers for the input tables, each stored as `<name>.parquet` in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airlattice import schemas, storage
from airlattice.functions.names import column
from airlattice.workspace import locate


@dataclass(frozen=True)
class Tables:
    """Reads each table with an explicit schema to avoid scanning Parquet footers for schema inference."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def markets(self) -> DataFrame:
        return self._read("market_data", schemas.MARKET)

    @property
    def staged(self) -> DataFrame:
        return self._read("market_staging", schemas.STAGED_MARKET)

    @property
    def airports(self) -> DataFrame:
        return self._read("airport_codes", schemas.AIRPORT)

    @property
    def airlines(self) -> DataFrame:
        return self._read("airlines", schemas.AIRLINE)

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The market fact table and its airport and airline dimensions, in the order most graph operators expect."""
        return self.markets, self.airports, self.airlines

    @property
    def archives(self) -> DataFrame:
        return self._read("survey_archives", schemas.ARCHIVE)

    @property
    def landed_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDED_FILE)

    @property
    def lookup_files(self) -> DataFrame:
        return self._read("lookup_files", schemas.LOOKUP_FILE)

    @property
    def deliveries(self) -> DataFrame:
        return self._read("csv_deliveries", schemas.DELIVERED_FILE)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_if_present(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with `schema` if the table does not exist yet."""
    if not storage.exists(locate(spark, folder)):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*map(column, schema.names))
