"""Helpers for starting `foreachBatch` streaming queries and replaying a table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from airlattice.session import is_local, unless_set
from airlattice.sinks.tables import replace_partitions
from airlattice.workspace import get_parallelism, scratch_folder

# State grows with the data, so keep it on executor disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ROWS_PER_REPLAYED_FILE = 4_000_000


def start_stream(
    df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent.

    By default, the query processes the available data and stops. Set `every` to a trigger interval such as
    "5 minutes" to keep it running. Restarting with the same checkpoint resumes where it stopped.
    """
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # State partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
    spark = df.sparkSession
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        if is_local(spark)
        else {}
    )
    with unless_set(spark, ROCKSDB_STATE_SETTINGS | shuffle_settings):
        return writer.start()


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Overwrite the table's `batch=<batch_id>` partition with `df`, so that retries are idempotent."""
    replace_partitions(df.withColumn("batch", lit(batch_id)), table_path, ["batch"])


def replay(df: DataFrame, range_column: str, num_batches: int = 3) -> DataFrame:
    """Replay the rows of `df` unchanged as a file stream, range-partitioned into micro-batches by `range_column`."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "arrivals")
    files_per_batch = max(
        1, math.ceil(df.count() / num_batches / _ROWS_PER_REPLAYED_FILE)
    )
    df.repartitionByRange(num_batches * files_per_batch, range_column).write.parquet(
        folder
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
