"""Helpers for materializing intermediate results in the shared folder set by `spark.checkpoint.dir`."""

import posixpath
import tempfile
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, StringType

from airlattice.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 64 << 20


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. `spark.checkpoint.dir` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.rpartition("/")[0].endswith(
            urlsplit(configured_dir).path.rstrip("/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="airlattice-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch folder in shared storage."""
    return f"{locate(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def locate(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` so that Spark and task-side file access resolve it to the same location.

    Paths without a scheme use the session's default file system. ViewFs paths resolve to their mount target.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    hadoop_path = filesystem.makeQualified(hadoop_path)
    missing_parts = []
    if hadoop_path.toUri().getScheme() == "viewfs":
        while not filesystem.exists(hadoop_path):
            missing_parts.insert(0, hadoop_path.getName())
            hadoop_path = hadoop_path.getParent()
        hadoop_path = filesystem.resolvePath(hadoop_path)
    return posixpath.join(hadoop_path.toString(), *missing_parts)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, so that it can be reused and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_frame(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so that Spark has accurate size statistics.

    Use this instead of `checkpoint_frame` for iterative state. A checkpoint inherits its plan's size estimate,
    which multiplies across joins. When fed back into those joins, the estimate doubles its number of digits
    on every iteration, until planning takes longer than execution.
    """
    folder = scratch_folder(df.sparkSession, "state")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pin_for_join(
    df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint a DataFrame with a flat schema and return it twice: as is, and with a broadcast hint if it fits.

    Spark cannot estimate the size of a join side derived from a large table, and would start shuffling the
    other side before runtime statistics are available. If the measured size exceeds `max_bytes`, the hint is
    omitted and the join falls back to a shuffle.
    """
    variable_width_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in variable_width_columns),
        lit(8 * len(df.columns) + 8),
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, total=zeroifnull(F.sum(row_bytes))
    )
    return checkpointed_df, (
        broadcast(checkpointed_df) if metrics["total"] <= max_bytes else checkpointed_df
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it fits in `max_bytes`. See `pin_for_join`."""
    return pin_for_join(df, max_bytes)[1]


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = 100_000
) -> list[Row]:
    """Collect a small metadata DataFrame, such as partition names. Raise rather than truncate above `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism
