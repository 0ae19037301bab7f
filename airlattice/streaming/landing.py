"""Exactly-once ingestion of CSV files as they arrive in a folder tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from airlattice.plans.ingest.market_table import PART_COLUMN, MarketTable
from airlattice.schemas import META_PREFIX, PERIOD_KEY
from airlattice.sinks.files import require_outside_source, move_files
from airlattice.sources.files import csv_files, list_files_at
from airlattice.sources.tables import read_if_present
from airlattice.streaming.runner import start_stream, write_batch


def watch_tree(
    source_dir: str,
    table: MarketTable,
    state_dir: str,
    archive_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new `.csv` file under `source_dir` to the table. Files must be placed there atomically.

    Each trigger lists the tree on the executors and deduplicates paths in streaming state, so a file is loaded
    once regardless of its name or age. Rows are partitioned by period and batch, so a retried batch overwrites
    its own partitions.

    If `archive_dir` is set, a batch's files are moved there once the batch can no longer be retried: at the
    next trigger or, for a one-off run, when the query terminates. In that case this call blocks until then.
    """
    spark = table.spark
    if archive_dir:
        require_outside_source(spark, source_dir, archive_dir)
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    new_files_df = csv_files(list_files_at(trigger_df, source_dir)).dropDuplicates(
        ["file_path"]
    )

    def read_manifest(batch_id: int) -> DataFrame:
        return read_if_present(
            spark, f"{state_dir}/files/batch={batch_id}", new_files_df.schema
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{state_dir}/files", batch_id)
        if (manifest_df := read_manifest(batch_id)).inputFiles():
            records_df = table.parse(manifest_df).withColumn("batch", lit(batch_id))
            table.replace_partitions(
                records_df, [PART_COLUMN, *PERIOD_KEY, f"{META_PREFIX}batch"]
            )
        if archive_dir:
            move_files(read_manifest(batch_id - 1), source_dir, archive_dir)

    query = start_stream(new_files_df, f"{state_dir}/checkpoint", load_batch, every)
    if archive_dir and not every:
        query.awaitTermination()
        move_files(read_manifest(query.lastProgress.batchId), source_dir, archive_dir)
    return query
