"""Generate reproducible random integers as benchmark input."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from airlattice.workspace import get_parallelism

_FEWEST_PER_TASK = 100_000
_MOST_PER_TASK = 20_000_000


def random_integers(
    spark: SparkSession, count: int, max_value: int, seed: int, tasks: int | None = None
) -> DataFrame:
    """Generate `count` rows of `pos` and a uniform `value` in [0, `max_value`], partitioned and sorted by `pos`.

    Each value is a hash of the seed and its position, so unlike `rand` it does not depend on the partitioning.
    """
    if count < 0 or max_value < 0:
        raise ValueError("The count and the maximum must not be negative.")
    tasks = tasks or max(
        1,
        min(get_parallelism(spark), count // _FEWEST_PER_TASK),
        math.ceil(count / _MOST_PER_TASK),
    )
    positions = spark.range(0, count, numPartitions=tasks)
    row_hash = xxhash64(lit(seed).cast("long"), "id")
    return positions.select(
        col("id").alias("pos"), pmod(row_hash, lit(max_value + 1)).alias("value")
    )
