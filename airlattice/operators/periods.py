"""List quarterly archives and track their download, extraction and load status."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from airlattice.defaults import QUARTERS, YEARS
from airlattice.functions.names import period_stem, extracted_csv_name, year_folder
from airlattice.operators.dimensions import join_lookup
from airlattice.schemas import PERIOD_KEY


def periods(spark: SparkSession, years: Iterable[int] = YEARS) -> DataFrame:
    """Return one row per `year` and `quarter`."""
    year = explode(lit(sorted(set(years))).cast("array<int>")).alias("year")
    quarter = explode(lit(list(QUARTERS))).alias("quarter")
    return spark.range(1, numPartitions=1).select(year).select("year", quarter)


def quarterly_archives(
    spark: SparkSession, prefix: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """Build the archive listing for a site that publishes one `<prefix>_<year>_<quarter>.zip` per period."""
    stem = period_stem(prefix, col("year"), col("quarter"))
    return periods(spark, years).withColumn("archive_name", concat(stem, lit(".zip")))


def with_paths(archives: DataFrame) -> DataFrame:
    """Add the destination `folder`, `zip_path` and `csv_path` to each published archive."""
    folder = year_folder(col("year"))
    zip_path = concat_ws("/", folder, "archive_name")
    return archives.withColumns(
        {
            "folder": folder,
            "zip_path": zip_path,
            "csv_path": extracted_csv_name(zip_path),
        }
    )


def archive_paths(archives: DataFrame, years: Iterable[int] = YEARS) -> DataFrame:
    """Filter archives to the four quarters of the given years and add their destination paths."""
    return with_paths(
        archives.where(col("year").isin(list(years)) & col("quarter").isin(*QUARTERS))
    )


def pending_work(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Add `to_fetch` and `to_extract` flags to the output of `archive_paths`.

    The flags are independent: they mark whether the ZIP and CSV paths, respectively, are missing from `files`.
    """
    existing_files = files.select("file_path", lit(True).alias("present"))
    return join_lookup(
        archives, existing_files, "left", zip="zip_path", csv="csv_path"
    ).select(
        *archives.columns,
        isnull("zip_present").alias("to_fetch"),
        isnull("csv_present").alias("to_extract")
    )


def period_manifest(
    archives: DataFrame,
    files: DataFrame,
    markets: DataFrame,
    prefix: str,
    years: Iterable[int] = YEARS,
) -> DataFrame:
    """Count published archives, pending downloads, pending extractions and loaded rows for each period."""
    years = list(years)
    archive_counts = (
        pending_work(archive_paths(archives, years), files)
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").alias("published"),
            count_if("to_fetch").alias("to_fetch"),
            count_if("to_extract").alias("to_extract"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    row_counts = (
        markets.where(col("year").isin(years))
        .groupBy(*PERIOD_KEY)
        .agg(count("*").alias("loaded_rows"))
    )
    year, quarter = map(col, PERIOD_KEY)
    return (
        periods(archives.sparkSession, years)
        .withColumns(
            {
                "folder": year_folder(year),
                "name_prefix": period_stem(prefix, year, quarter),
            }
        )
        .join(archive_counts, list(PERIOD_KEY), "left")
        .join(row_counts, list(PERIOD_KEY), "left")
        .fillna(0, ["published", "to_fetch", "to_extract", "loaded_rows"])
    )
