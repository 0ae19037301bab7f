"""Load the airport and carrier dimension tables from the publisher's versioned lookup files."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from airlattice.operators.records import REFUSAL, accepted, refused, type_records
from airlattice.schemas import AIRLINE, AIRPORT
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import read_contents
from airlattice.workspace import checkpoint_frame

_VERSION_COLUMNS = ("published_at", "file_id")
_REJECT_SCHEMA = f"file_id bigint, {REFUSAL}"


class DimensionTables:
    """The `airports` and `airlines` tables and the `rejects` from their last load, stored in separate folders."""

    def __init__(self, spark: SparkSession, airports: str, airlines: str, rejects: str):
        self.airports = VersionedTable(spark, airports, AIRPORT, [])
        self.airlines = VersionedTable(spark, airlines, AIRLINE, [])
        self.rejects = VersionedTable(
            spark, rejects, StructType.fromDDL(_REJECT_SCHEMA), []
        )

    @classmethod
    def below(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            spark,
            f"{folder}/airport_codes",
            f"{folder}/airlines",
            f"{folder}/lookup_rejects",
        )

    def load(self, files: DataFrame) -> None:
        """Rebuild the tables from `files`, which must match `schemas.LOOKUP_FILE`.

        Each airport version and carrier code is taken from the latest file that has a valid record for it. Within
        that file, keep the last record per airport version and every distinct description per carrier code.
        All tables are fully overwritten, so the load is idempotent across reruns and restarts.
        """
        airports, airport_rejects = _read(
            files, "airports", AIRPORT, ["airport_seq_id", "airport_id"]
        )
        carriers, carrier_rejects = _read(files, "carriers", AIRLINE, ["code"])
        latest_airports = airports.groupBy("airport_seq_id").agg(
            F.max(struct(*airports.columns)).alias("last")
        )
        latest_files = carriers.groupBy("code").agg(
            F.max(struct(*_VERSION_COLUMNS))["file_id"].alias("file_id")
        )
        latest_carriers = (
            carriers.select("file_id", *AIRLINE.names)
            .distinct()
            .join(latest_files, ["code", "file_id"], "left_semi")
        )

        run_id = f"load-{uuid.uuid4().hex}"
        self.rejects.replace(airport_rejects.unionByName(carrier_rejects), run_id)
        self.airports.replace(latest_airports.select("last.*"), run_id)
        self.airlines.replace(latest_carriers, run_id)


def _read(
    files: DataFrame, lookup: str, schema: StructType, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records and the rejects for one lookup.

    Valid records start with the version columns and record number. Rejects include files that have no records.
    """
    files = files.where(col("lookup") == lookup)
    untyped = read_contents(files, _VERSION_COLUMNS, Binding(schema.names))
    typed = checkpoint_frame(
        type_records(untyped, _VERSION_COLUMNS, schema, keys[0], required=keys)
    )
    empty_files = files.select(
        "file_id", lit(0).alias("record_no"), lit("no_records").alias("reason")
    )
    empty_files = empty_files.join(typed, "file_id", "left_anti")
    rejects = refused(typed, ["file_id"]).unionByName(
        empty_files, allowMissingColumns=True
    )
    return accepted(typed, [*_VERSION_COLUMNS, "record_no"]), rejects
