"""Writers for plain Parquet tables. They never clear a folder and overwrite at most the partitions they write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `rows` for evenly sized output files, coalescing small partitions and splitting skewed ones."""
    return rows.hint("rebalance", *partition_by)


def write_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new table and read it back. The table must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(table)
    return read_with_schema_of(rows, table)


def append_table(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append `rows` to the table, creating it if needed. Does not deduplicate."""
    rows.write.partitionBy(*partition_by).mode("append").parquet(table)


def replace_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite), so reruns are idempotent."""
    if not partition_by:
        raise ValueError("Only a partitioned table can have partitions replaced.")
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(table)


def read_with_schema_of(rows: DataFrame, table: str) -> DataFrame:
    """Read a Parquet table using the schema and column order of `rows`."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)
    )
