"""The market table, which stores loaded records together with an audit trail of rejects."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nvl2
from pyspark.sql.types import StringType, StructField, StructType

from airlattice import storage
from airlattice.operators.records import type_records
from airlattice.schemas import MARKET, MARKET_KEY, META_PREFIX
from airlattice.session import CODEGEN_SETTINGS, unless_set
from airlattice.sinks.tables import append_table, rebalance, replace_partitions
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import column_names, read_stored_files
from airlattice.sources.tables import read_if_present
from airlattice.workspace import collect_bounded, locate

PART_COLUMN = f"{META_PREFIX}part"

_PROVENANCE_SCHEMA = "file_path string, record_no bigint, archive_name string, archive_year int, archive_quarter int, batch bigint"
_AUDIT_SCHEMA = f"{_PROVENANCE_SCHEMA}, reason string, bad_column string, bad_value string, raw string"
_COLUMN_LIST_FILE = "_columns.json"


@dataclass
class MarketTable:
    """A Parquet table of `markets` rows and `audit` rows, distinguished by the `meta_part` column.

    Both are stored in a single write, so the input is parsed once and every reject is recorded. Each loader
    uses its own partitioning scheme, so a table supports only one kind of loader.

    Extra columns in the input files are added as string columns, with no restriction on name or number, and
    are tracked in `_columns.json`. All metadata columns are prefixed with `meta_`. Values in `null_texts` are
    read as null.
    """

    spark: SparkSession
    folder: str
    declared: StructType = field(default_factory=lambda: MARKET)
    key: str = MARKET_KEY
    null_texts: Sequence[str] = ("",)

    def __post_init__(self) -> None:
        self.folder = locate(self.spark, self.folder)

    def columns(self) -> StructType:
        """Return the declared columns followed by those added by loads."""
        stored_fields = []
        if storage.exists(f"{self.folder}/{_COLUMN_LIST_FILE}"):
            with storage.open_file(f"{self.folder}/{_COLUMN_LIST_FILE}") as schema_file:
                stored_fields = StructType.fromJson(json.load(schema_file))
        return _extend_schema(self.declared, stored_fields)

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add `columns` to the table schema, skipping any that already exist."""
        merged_schema = _extend_schema(self.columns(), columns)
        with storage.AtomicFileWriter(self.folder) as writer, writer.create(
            _COLUMN_LIST_FILE
        ) as schema_file:
            schema_file.write(merged_schema.json().encode())

    def markets(self) -> DataFrame:
        """Return the accepted records, with provenance columns such as `meta_file_path` and `meta_record_no`."""
        return self._read(
            "markets", [*self.columns(), *_build_metadata_fields(_PROVENANCE_SCHEMA)]
        )

    def audit(self) -> DataFrame:
        """Return all rejects, plus one row with a null `record_no` for each archive that was checked."""
        return self._read("audit", _build_metadata_fields(_AUDIT_SCHEMA)).toDF(
            *StructType.fromDDL(_AUDIT_SCHEMA).names
        )

    def rejects(self) -> DataFrame:
        """Return the rejected archives, files and records, with their rejection reasons."""
        return self.audit().where(isnotnull("reason"))

    def parse(
        self, files: DataFrame, keep: Sequence[str] = ("file_path",)
    ) -> DataFrame:
        """Add any new columns from a fixed list of stored CSV files, then cast and validate their records."""
        names = sorted(collect_bounded(column_names(files, having=self.key), "columns"))
        self.add_columns(StructField(name, StringType()) for (name,) in names)
        schema = self.columns()
        records = read_stored_files(files, keep, Binding(schema.names))
        return type_records(records, keep, schema, self.key, self.null_texts).drop(
            "other_columns"
        )

    def append(self, records: DataFrame, partition_by: Sequence[str]) -> None:
        self._write(append_table, records, list(partition_by))

    def replace_partitions(
        self, records: DataFrame, partition_by: Sequence[str]
    ) -> None:
        self._write(replace_partitions, records, list(partition_by))

    def _write(
        self,
        write_fn: Callable[[DataFrame, str, list[str]], None],
        records: DataFrame,
        partition_by: list[str],
    ) -> None:
        if (stored_layout := self._stored_layout()) != partition_by and stored_layout:
            raise ValueError(
                f"{self.folder} is partitioned by {stored_layout}, but this loader needs {partition_by}."
            )
        tagged = records.withColumn(
            "part", nvl2("fields", lit("markets"), lit("audit"))
        )
        metadata_columns = (
            col(name).alias(META_PREFIX + name)
            for name in tagged.columns
            if name != "fields"
        )
        with unless_set(self.spark, CODEGEN_SETTINGS):
            write_fn(
                rebalance(tagged.select("fields.*", *metadata_columns), partition_by),
                self.folder,
                partition_by,
            )

    def _stored_layout(self) -> list[str]:
        """Infer the partition columns from the directory path of one stored file."""
        folder, partition_columns = self.folder, []
        while subdirs := [
            entry.base_name
            for entry in storage.entries(folder)
            if "=" in entry.base_name
        ]:
            folder, partition_columns = f"{folder}/{subdirs[0]}", [
                *partition_columns,
                subdirs[0].partition("=")[0],
            ]
        return partition_columns if storage.entries(folder) else []

    def _read(self, part: str, fields: list[StructField]) -> DataFrame:
        stored = read_if_present(
            self.spark, self.folder, StructType(fields).add(PART_COLUMN, "string")
        )
        return stored.where(col(PART_COLUMN) == part).drop(PART_COLUMN)


def _extend_schema(schema: StructType, columns: Iterable[StructField]) -> StructType:
    existing_names = set(schema.names)
    return StructType(
        [*schema, *(column for column in columns if column.name not in existing_names)]
    )


def _build_metadata_fields(ddl: str) -> list[StructField]:
    return [
        StructField(META_PREFIX + column.name, column.dataType)
        for column in StructType.fromDDL(ddl)
    ]
