"""Quarantine invalid markets that would distort route weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nvl2

from airlattice.operators.quality import market_rules, with_rejection_reasons
from airlattice.session import unless_set
from airlattice.sinks.tables import write_table

# Spark sorts each task's rows by `verdict` unless the concurrent writer limit exceeds the number of partition values.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def split_markets(
    markets: DataFrame, folder: str, rules: dict[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the tables `folder/verdict=clean` and `folder/verdict=quarantine` in one pass, and return both.

    Every input row goes to exactly one of them. Quarantined rows include a `reasons` column.
    """
    validated_df = with_rejection_reasons(markets, rules or market_rules())
    verdict = nvl2("reasons", lit("quarantine"), lit("clean"))
    with unless_set(markets.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        stored_df = write_table(
            validated_df.withColumn("verdict", verdict), folder, ["verdict"]
        )
    is_clean = col("verdict") == "clean"
    return stored_df.where(is_clean).select(*markets.columns), stored_df.where(
        ~is_clean
    ).select(*validated_df.columns)
