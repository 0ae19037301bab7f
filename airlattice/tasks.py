"""Helpers for running per-row file operations on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowDict = dict[str, Any]


def extend_schema(
    df: DataFrame, keep: Sequence[str], new_columns_ddl: str
) -> StructType:
    """Return a schema with the `keep` columns of `df` followed by the columns in `new_columns_ddl`."""
    return StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(new_columns_ddl).fields
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[RowDict]:
    for batch in batches:
        yield from batch.to_pylist()


def flat_map_rows(
    df: DataFrame,
    func: Callable[[RowDict], Iterable[RowDict]],
    new_columns_ddl: str,
    keep: Sequence[str] = (),
    batch_rows: int = 1024,
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, returning the `keep` columns and those in `new_columns_ddl`.

    Intended for DataFrames with one row per file, where I/O far outweighs the overhead of a Python call.
    """
    schema = extend_schema(df, keep, new_columns_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            {name: row[name] for name in keep} | new_values
            for row in iter_rows(batches)
            for new_values in func(row)
        )
        for chunk in batched(output_rows, batch_rows):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def run_for_side_effects(df: DataFrame) -> None:
    """Fully evaluate `df` for its side effects, such as file writes, and discard the rows."""
    df.write.format("noop").mode("append").save()
