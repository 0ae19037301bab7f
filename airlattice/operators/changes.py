"""Deduplication and change detection for duplicate, late-arriving and revised markets."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    conv,
    count,
    getbit,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from airlattice.functions.aggregates import sums
from airlattice.schemas import MARKET_COLUMNS
from airlattice.workspace import pin_for_join

VERSION_COLUMNS = (*MARKET_COLUMNS, "row_id", "loaded_at")

_NON_KEY_COLUMNS = [name for name in MARKET_COLUMNS if name != "mktid"]
_DIGEST_PIECES, _PIECE_DIGITS = 4, 15


def distinct_markets(markets: DataFrame) -> DataFrame:
    """Deduplicate market rows, recording each row's occurrence count in `copies`."""
    return markets.groupBy(*MARKET_COLUMNS).agg(count("*").alias("copies"))


def find_key_conflicts(deduplicated: DataFrame) -> DataFrame:
    """Return the market ids shared by multiple distinct rows, with the row count in `versions`."""
    return (
        deduplicated.groupBy("mktid")
        .agg(count("*").alias("versions"))
        .where(col("versions") > 1)
    )


def latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest row per market id, ordered by `loaded_at` then `row_id`, with its `deliveries` count.

    An existing `deliveries` column is summed, so earlier results can be merged with another call.
    """
    deliveries = F.sum("deliveries") if "deliveries" in staged.columns else count("*")
    return (
        staged.groupBy("mktid")
        .agg(
            F.max(struct("loaded_at", "row_id", *_NON_KEY_COLUMNS)).alias("latest"),
            deliveries.alias("deliveries"),
        )
        .select("mktid", "latest.*", "deliveries")
        .select(*VERSION_COLUMNS, "deliveries")
    )


def staged_changes(markets: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify the latest version of each staged market as new, unchanged or revised, and list the changed columns."""
    latest, lookup = pin_for_join(latest_versions(staged))
    equality_checks = (
        latest[name].eqNullSafe(markets[name]) for name in _NON_KEY_COLUMNS
    )
    diff_bits = (
        when(is_equal, 0).otherwise(1 << bit)
        for bit, is_equal in enumerate(equality_checks)
    )
    diffs = (
        markets.join(lookup, "mktid")
        # Avoid grouping by mktid: Spark only splits a skewed join if the next step does not reuse its partitioning.
        .groupBy("row_id").agg(
            count("*").alias("stored_rows"),
            bit_or(reduce(add, diff_bits)).alias("differences"),
        )
    )
    changed_columns = (
        when(getbit("differences", lit(bit)) == 1, name)
        for bit, name in enumerate(_NON_KEY_COLUMNS)
    )
    status = (
        when(isnull("stored_rows"), "new")
        .when(col("differences") > 0, "revised")
        .otherwise("unchanged")
    )
    return latest.join(diffs, "row_id", "left").select(
        "mktid",
        "row_id",
        "deliveries",
        zeroifnull("stored_rows").alias("stored_rows"),
        status.alias("status"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
    )


def _fingerprint(digest: Column) -> Column:
    """Build an order-independent checksum of a multiset of rows by summing each of four 60-bit digest chunks."""
    chunks = (
        substring(digest, 1 + i * _PIECE_DIGITS, _PIECE_DIGITS)
        for i in range(_DIGEST_PIECES)
    )
    return concat_ws(
        ":", *(F.sum(conv(chunk, 16, 10).cast("decimal(28, 0)")) for chunk in chunks)
    )


def detect_duplicate_loads(staged: DataFrame) -> DataFrame:
    """Count each load's previously seen and revised rows, and identify the earliest load it duplicates.

    To avoid pairwise comparisons, each distinct row and each market id is attributed to the first load that
    contains it, and identical loads are matched by fingerprint.
    """
    loads, lookup = pin_for_join(
        staged.withColumn("digest", sha2(to_json(struct(*MARKET_COLUMNS)), 256))
        .groupBy("load_id")
        .agg(
            F.min("loaded_at").alias("started_at"),
            count("*").alias("row_count"),
            _fingerprint(col("digest")).alias("fingerprint"),
        )
    )

    def count_first_load_rows(
        key_columns: tuple[str, ...], count_column: str
    ) -> DataFrame:
        return (
            staged.groupBy("load_id", *key_columns)
            .agg(count("*").alias(count_column))
            .join(lookup.select("load_id", "started_at"), "load_id")
            .groupBy(*key_columns)
            .agg(F.min(struct("started_at", "load_id", count_column)).alias("first"))
            .select("first.load_id", f"first.{count_column}")
        )

    first_seen_counts = (
        count_first_load_rows(MARKET_COLUMNS, "new_contents")
        .unionByName(
            count_first_load_rows(("mktid",), "new_markets"), allowMissingColumns=True
        )
        .groupBy("load_id")
        .agg(*sums(["new_contents", "new_markets"]))
    )
    original_loads = loads.groupBy("fingerprint").agg(
        F.min(struct("started_at", "load_id"))["load_id"].alias("original")
    )
    new_contents = zeroifnull("new_contents")
    new_markets = zeroifnull("new_markets")
    return (
        loads.join(original_loads, "fingerprint")
        .join(first_seen_counts, "load_id", "left")
        .select(
            "load_id",
            "started_at",
            "row_count",
            (col("row_count") - new_contents).alias("seen_rows"),
            (new_contents - new_markets).alias("revised_rows"),
            nullif("original", "load_id").alias("same_as_load_id"),
        )
    )
