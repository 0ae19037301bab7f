"""Write files from executors with exact names and contents, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, spark_partition_id, when

from airlattice import storage
from airlattice.tasks import RowDict, flat_map_rows, run_for_side_effects
from airlattice.workspace import locate

LIST_SEPARATOR = ", "


def write_files(df: DataFrame, folder: str, path: Column, content: Column) -> None:
    """Write each row's `content` to its `path` under `folder`, overwriting any existing file.

    Consecutive rows in a partition with the same path are concatenated, so a file can span multiple rows.
    Each file is written atomically.
    """
    folder = locate(df.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, runs in groupby(
            _concat_runs_by_path(batches), key=itemgetter(0)
        ):
            with storage.AtomicFileWriter(folder) as writer, writer.create(
                file_path
            ) as file:
                for _, data in runs:
                    file.write(data)
        yield from ()

    storage.make_folder(folder)
    chunks_df = df.select(path.alias("path"), content.cast("binary").alias("content"))
    run_for_side_effects(chunks_df.mapInArrow(write_partition, "path string"))


def _concat_runs_by_path(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        separator = pa.scalar(b"", batch["content"].type)
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["content"]), separator
        )
        yield from (
            (path.as_py(), data.as_buffer())
            for path, data in zip(runs.values, contents)
        )


def write_lines(
    df: DataFrame, folder: str, path_col: str, order_col: str, line: Column
) -> None:
    """Write one file per value of `path_col`, with its lines sorted by `order_col`."""
    sorted_df = df.repartition(path_col).sortWithinPartitions(path_col, order_col)
    write_files(sorted_df, folder, col(path_col), concat(line, lit("\n")))


def write_integer_list(integers: DataFrame, folder: str) -> None:
    """Write the `value` column as one comma-separated list. The input must be partitioned and sorted by `pos`.

    Writes one file per partition; concatenating the files in name order gives the full list.
    """
    if any(
        entry.base_name.startswith("part-")
        for entry in storage.entries(locate(integers.sparkSession, folder))
    ):
        raise FileExistsError(f"{folder} holds the parts of another list.")
    separator = when(col("pos") > 0, LIST_SEPARATOR).otherwise("")
    path = concat(lit("part-"), lpad(spark_partition_id(), 8, "0"), lit(".txt"))
    write_files(integers, folder, path, concat(separator, col("value").cast("string")))


def move_files(files: DataFrame, source_dir: str, target_dir: str) -> None:
    """Move each `file_path` from `source_dir` to `target_dir` without deleting or overwriting any file."""
    source_dir, target_dir = (
        locate(files.sparkSession, folder) for folder in (source_dir, target_dir)
    )

    def move_file(file: RowDict) -> Iterator[RowDict]:
        src = storage.inside(source_dir, file["file_path"])
        dst = storage.inside(target_dir, file["file_path"])
        if storage.exists(src):
            storage.move(
                src, f"{dst}.{uuid.uuid4().hex}" if storage.exists(dst) else dst
            )
        yield from ()

    run_for_side_effects(
        flat_map_rows(files.select("file_path"), move_file, "file_path string")
    )


def require_outside_source(
    spark: SparkSession, source_dir: str, target_dir: str
) -> None:
    """Raise ValueError if `target_dir` is within `source_dir`, where the next load would re-ingest its files."""
    if f"{locate(spark, target_dir)}/".startswith(
        f"{locate(spark, source_dir).rstrip('/')}/"
    ):
        raise ValueError(f"{target_dir} must lie outside the source tree.")
