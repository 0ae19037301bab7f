"""A market table with schema evolution: extra columns have inferred types that widen as later loads require.

Type widening never rewrites data. Each load keeps the types it was written with and is cast on read. Rows store
the raw text of any number that would not round-trip, so `007` is restored if its column widens to string.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from airlattice.functions.names import column
from airlattice.operators.records import (
    REFUSAL,
    TYPES,
    refused,
    type_needed,
    type_records,
)
from airlattice.schemas import MARKET, MARKET_COLUMNS, MARKET_KEY, META_PREFIX
from airlattice.session import CODEGEN_SETTINGS, unless_set
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.csv_batches import Binding
from airlattice.sources.csv_records import read_contents
from airlattice.sources.tables import empty_frame
from airlattice.workspace import collect_bounded, locate, checkpoint_as_table

FILE_ID_COLUMN = f"{META_PREFIX}file_id"

_RAW_VALUES_COLUMN = f"{META_PREFIX}spellings"
# A column with no values yet is stored as the narrowest type.
_STORAGE_TYPES = {
    "empty": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_LOAD_SCHEMA = "load_no int, folder string, retyped array<struct<name: string, kind: string, typed_in: int>>"
_REJECT_SCHEMA = f"file_id bigint, {REFUSAL}"


@dataclass(frozen=True)
class ExtraColumn:
    """A column outside the market schema. `kind` is its type in `TYPES`; `typed_in` is the load that set it."""

    name: str
    kind: str
    typed_in: int


class EvolvingMarketTable:
    """A table where each load is written to a new folder and committed by an entry in the versioned `loads` log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = locate(spark, folder)
        self.loads = VersionedTable(
            spark, f"{self.folder}/loads", StructType.fromDDL(_LOAD_SCHEMA), []
        )

    def append(self, files: DataFrame, load_no: int) -> None:
        """Atomically append `files` (`file_id`, `content`). Do nothing if `load_no` is already committed."""
        history = self._history()
        if self.loads.has(str(load_no)):
            return
        if history and load_no < history[-1].load_no:
            raise ValueError(
                f"Load {load_no} cannot follow load {history[-1].load_no}."
            )
        records = checkpoint_as_table(
            read_contents(files, ["file_id"], Binding(MARKET_COLUMNS))
        )
        columns = _resolve_extra_columns(history)
        schema_changes = [
            ExtraColumn(name, TYPES[type_rank], load_no)
            for name, type_rank in sorted(
                collect_bounded(_infer_type_ranks(records), "columns")
            )
            if name not in columns or type_rank > TYPES.index(columns[name].kind)
        ]
        columns |= {change.name: change for change in schema_changes}

        folder = f"data/{uuid.uuid4().hex}"
        typed = type_records(records, ["file_id"])
        with unless_set(self.spark, CODEGEN_SETTINGS):
            _expand_extra_columns(typed.where(isnull("reason")), columns).write.parquet(
                f"{self.folder}/{folder}/markets"
            )
            refused(typed, ["file_id"]).write.parquet(f"{self.folder}/{folder}/rejects")
        log_entry = self.spark.createDataFrame(
            [(load_no, folder, list(map(astuple, schema_changes)))], self.loads.schema
        )
        self.loads.replace(
            self.loads.read().unionByName(log_entry.coalesce(1)), str(load_no)
        )

    def columns(self) -> list[ExtraColumn]:
        return list(_resolve_extra_columns(self._history()).values())

    def read(self) -> DataFrame:
        """Read all loads with the current schema: the market columns, the extra columns and `meta_file_id`."""
        history = self._history()
        folders_by_types = defaultdict(list)
        schema = StructType(
            [*MARKET, *_to_struct_fields(_resolve_extra_columns(history))]
        ).add(FILE_ID_COLUMN, "long")
        for load_count, load in enumerate(history, 1):
            old_fields = (
                field
                for field in _to_struct_fields(
                    _resolve_extra_columns(history[:load_count])
                )
                if field not in schema
            )
            folders_by_types[
                tuple((field.name, field.dataType) for field in old_fields)
            ].append(load.folder)
        frames = [
            self._widened(folders, dict(old_types), schema)
            for old_types, folders in folders_by_types.items()
        ]
        return (
            reduce(DataFrame.union, frames)
            if frames
            else empty_frame(self.spark, schema)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected files and records from all loads, with their rejection reasons."""
        folders = [f"{self.folder}/{load.folder}/rejects" for load in self._history()]
        return self.spark.read.schema(_REJECT_SCHEMA).parquet(*folders)

    def _history(self) -> list[Row]:
        return sorted(collect_bounded(self.loads.read(), "loads"))

    def _widened(
        self,
        folders: Iterable[str],
        old_types: Mapping[str, DataType],
        schema: StructType,
    ) -> DataFrame:
        """Read loads that were written with the same `old_types` and widen those columns to match `schema`."""
        stored_schema = StructType(
            [
                StructField(field.name, old_types.get(field.name, field.dataType))
                for field in schema
            ]
        )
        reader = self.spark.read.schema(
            stored_schema.add(_RAW_VALUES_COLUMN, MapType(StringType(), StringType()))
        )
        stored = reader.parquet(
            *(f"{self.folder}/{folder}/markets" for folder in folders)
        )
        raw_values = {
            name: coalesce(col(_RAW_VALUES_COLUMN)[name], column(name).cast("string"))
            for name in old_types
        }
        widened = {
            name: raw_value.cast(schema[name].dataType)
            for name, raw_value in raw_values.items()
        }
        return stored.withColumns(widened).drop(_RAW_VALUES_COLUMN)


def unpivot_extra_columns(table: EvolvingMarketTable) -> DataFrame:
    """Unpivot the extra columns to one row per non-null value.

    Each row has the column's name, its type and the load that set that type. Exactly one value column is populated.
    """
    columns, value_types = table.columns(), TYPES[1:]

    def build_entries(type_name: str) -> Column:
        """Build the entries for one type. A JSON round trip drops nulls, so wide, sparse rows yield few entries."""
        names = [
            extra_column.name
            for extra_column in columns
            if extra_column.kind == type_name
        ]
        as_json = to_json(struct(*map(column, names)), {"ignoreNullFields": "true"})
        values = from_json(as_json, f"map<string, {type_name}>")

        def to_value_struct(entry: Column) -> Column:
            values_by_type = dict.fromkeys(value_types, lit(None)) | {
                type_name: entry["value"]
            }
            value_columns = (
                value.cast(dtype).alias(f"{dtype}_value")
                for dtype, value in values_by_type.items()
            )
            return struct(entry["key"].alias("column_name"), *value_columns)

        return transform(map_entries(values), to_value_struct)

    catalog = table.spark.createDataFrame(
        map(astuple, columns), "column_name string, column_type string, typed_in int"
    )
    all_entries = concat(*map(build_entries, value_types)).alias("entries")
    with_entries = table.read().select(
        col(FILE_ID_COLUMN).alias("file_id"), "mktid", all_entries
    )
    unpivoted = with_entries.select("file_id", "mktid", inline("entries")).join(
        broadcast(catalog), "column_name"
    )
    return unpivoted.select(
        "file_id",
        "mktid",
        *catalog.columns,
        *(f"{dtype}_value" for dtype in value_types),
    )


def _resolve_extra_columns(loads: Iterable[Row]) -> dict[str, ExtraColumn]:
    return {
        change.name: ExtraColumn(*change) for load in loads for change in load.retyped
    }


def _to_struct_fields(columns: Mapping[str, ExtraColumn]) -> list[StructField]:
    return [
        StructField(name, _STORAGE_TYPES[extra_column.kind])
        for name, extra_column in columns.items()
    ]


def _infer_type_ranks(records: DataFrame) -> DataFrame:
    """Return each extra column `name` in the accepted files' headers, with its inferred type's index in `TYPES`."""
    headers = records.where(
        (col("record_no") == 0) & isnotnull(col("texts")[MARKET_KEY])
    )
    names = headers.select(explode(map_keys("other_columns")).alias("name"))
    valid_records = type_records(records, []).where(isnull("reason"))
    values = valid_records.select(explode("other_columns").alias("name", "value"))
    return (
        values.unionByName(names, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.max(type_needed(col("value"))))
    )


def _expand_extra_columns(
    records: DataFrame, columns: Mapping[str, ExtraColumn]
) -> DataFrame:
    """Flatten the `other_columns` map of valid records into typed columns.

    Converting through JSON takes a single pass regardless of the number of columns.
    """
    double_names, numeric_names = (
        [name for name in columns if columns[name].kind in dtypes]
        for dtypes in (TYPES[2:3], TYPES[1:3])
    )

    def fails_round_trip(name: Column, raw_value: Column) -> Column:
        as_double, as_bigint = (
            raw_value.try_cast(dtype).cast("string") for dtype in ("double", "bigint")
        )
        return name.isin(numeric_names) & (
            raw_value != when(name.isin(double_names), as_double).otherwise(as_bigint)
        )

    raw_struct = from_json(
        to_json("other_columns"),
        StructType([StructField(name, StringType()) for name in columns]),
    )
    return records.withColumn(
        "further", raw_struct.cast(StructType(_to_struct_fields(columns)))
    ).select(
        "fields.*",
        "further.*",
        col("file_id").alias(FILE_ID_COLUMN),
        map_filter("other_columns", fails_round_trip).alias(_RAW_VALUES_COLUMN),
    )
