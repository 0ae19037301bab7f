"""Data quality checks, profiling and dimension enrichment for market rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    rtrim,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from airlattice.defaults import QUARTERS
from airlattice.functions.pairs import explode_both_directions
from airlattice.operators.dimensions import (
    airport_validity,
    period_number,
    with_carrier_description,
)
from airlattice.operators.routes import select_markets
from airlattice.schemas import DESTINATION, ORIGIN, PERIOD_KEY
from airlattice.workspace import broadcast_if_small, checkpoint_frame


def market_rules() -> dict[str, Column]:
    """Return named conditions that make a row invalid for route weights. A null result is not a violation."""
    origin = col(ORIGIN)
    destination = col(DESTINATION)
    carrier = col("opcarrier")
    miles = col("mktmilesflown")
    fare = col("mktfare")
    passengers = col("passengers")
    return {
        "no_airport": origin.isNull() | destination.isNull(),
        "same_airport": origin == destination,
        "bad_carrier": carrier.isNull() | ~carrier.rlike(r"\A[A-Z0-9]{2,3}\z"),
        "bad_miles": miles.isNull() | (miles <= 0),
        "short_miles": (miles > 0) & (miles < col("nonstopmiles")),
        "bad_fare": fare.isNull() | (fare < 0),
        "bad_passengers": passengers.isNull() | (passengers < 1),
    }


def with_rejection_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add `reasons`: the comma-separated names of violated rules, or null for a valid row."""
    violations = concat_ws(",", *(when(rule, name) for name, rule in rules.items()))
    return df.withColumn("reasons", nullif(violations, lit("")))


def unmatched_keys(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return the airport ids and carrier codes dropped by the graph joins, with their traffic per year."""
    key_columns = {"origin": ORIGIN, "destination": DESTINATION, "carrier": "opcarrier"}
    traffic = checkpoint_frame(
        markets.groupingSets(
            [["year"], *(["year", key] for key in key_columns.values())],
            "year",
            *key_columns.values(),
        )
        .agg(
            coalesce(
                *(when(grouping(key) == 0, role) for role, key in key_columns.items())
            ).alias("key_role"),
            count("*").alias("markets"),
            zeroifnull(F.sum("passengers")).alias("passengers"),
        )
        .withColumn(
            "key_value",
            coalesce(*(col(key).cast("string") for key in key_columns.values())),
        )
    )
    yearly_totals = traffic.where(isnull("key_role")).select(
        "year", col("markets").alias("year_markets")
    )
    airport_lookup = airports.groupBy("airport_id").agg(
        (count("airport") > 0).alias("has_code")
    )
    reason = (
        when(isnull("key_value"), "null_key")
        .when(isnull("has_code"), "not_listed")
        .otherwise("null_code")
    )
    return (
        traffic.where(isnotnull("key_role"))
        .join(airlines, col("opcarrier") == airlines["code"], "left_anti")
        .join(
            airport_lookup,
            coalesce(ORIGIN, DESTINATION) == airport_lookup["airport_id"],
            "left",
        )
        .where(~col("has_code").eqNullSafe(True))
        .join(yearly_totals, "year")
        .select(
            "year",
            "key_role",
            "key_value",
            reason.alias("reason"),
            "markets",
            "passengers",
            (col("markets") / col("year_markets")).alias("year_share"),
        )
    )


def column_profile(markets: DataFrame) -> DataFrame:
    """Profile each column per period: row, null and exact distinct counts, and min/max (length for strings).

    Each task holds one aggregation entry per group, and ids are nearly unique. To limit the number of groups,
    integers are bucketed into ranges of 64, each with a bitmap of the values present. Other types use one
    group per distinct value.
    """
    fields = [field for field in markets.schema if field.name not in PERIOD_KEY]

    def build_value_struct(column_index: int, field: StructField) -> Column:
        # Use a separate field per type, since a double cannot represent large ids exactly.
        value_type = {StringType(): "string", DoubleType(): "double"}.get(
            field.dataType, "bigint"
        )
        typed_values = (
            (col(field.name) if dtype == value_type else lit(None))
            .cast(dtype)
            .alias(f"{dtype}_value")
            for dtype in ("bigint", "double", "string")
        )
        return struct(lit(column_index).alias("column_no"), *typed_values)

    unpivoted = markets.select(
        *PERIOD_KEY,
        inline(array(*(build_value_struct(*item) for item in enumerate(fields)))),
    )
    bit_position = pmod("bigint_value", lit(64)).cast("int")
    range_start = (col("bigint_value") - bit_position).alias("range_start")
    buckets = unpivoted.groupBy(
        *PERIOD_KEY, "column_no", range_start, "double_value", "string_value"
    ).agg(
        count("*").alias("count"),
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_position)).alias(
            "bits"
        ),
    )
    # In a bitmap's binary string, the trailing zeros give the lowest set bit and the length gives the highest.
    first_bitmap = F.bin(min_by("bits", "range_start"))
    last_bitmap = F.bin(max_by("bits", "range_start"))
    min_integer = F.min("range_start") + (
        length(first_bitmap) - length(rtrim(first_bitmap, lit("0")))
    )
    max_integer = F.max("range_start") + (length(last_bitmap) - 1)
    value_or_length = coalesce("double_value", char_length("string_value"))
    return (
        buckets.groupBy(*PERIOD_KEY, "column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(
                when(isnull("bits") & value_or_length.isNull(), col("count")).otherwise(
                    0
                )
            ).alias("null_count"),
            (zeroifnull(F.sum(bit_count("bits"))) + count(value_or_length)).alias(
                "distinct_count"
            ),
            coalesce(F.min(value_or_length), min_integer).alias("min_value"),
            coalesce(F.max(value_or_length), max_integer).alias("max_value"),
        )
        .withColumn(
            "column_no", lit([field.name for field in fields])[col("column_no")]
        )
        .withColumnRenamed("column_no", "column_name")
    )


def _in_validity_interval(airport_column: str) -> Column:
    """Build the join condition matching a row's airport and period to an `airport_validity` interval."""
    period = when(col("quarter").isin(*QUARTERS), period_number(*map(col, PERIOD_KEY)))
    return (
        (col(airport_column) == col("airport_id"))
        & (period >= col("valid_from"))
        & (period < col("valid_until"))
    )


def airport_version_gaps(markets: DataFrame, airports: DataFrame) -> DataFrame:
    """Count departures and arrivals for quarters in which a listed airport has traffic but no valid version."""
    return (
        select_markets(markets, quarters=QUARTERS)
        .select(*PERIOD_KEY, explode_both_directions(ORIGIN, DESTINATION))
        .groupBy("node", *PERIOD_KEY)
        .agg(
            count_if(~col("turned")).alias("departures"),
            count_if("turned").alias("arrivals"),
        )
        .join(airports, col("node") == airports["airport_id"], "left_semi")
        .join(airport_validity(airports), _in_validity_interval("node"), "left_anti")
        .withColumnRenamed("node", "airport_id")
    )


def with_airport_versions(
    markets: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Enrich each market with its carrier name and the airport versions valid in its quarter.

    Each market appears exactly once. Versions are first split into non-overlapping intervals, so the joins
    cannot fan out and the markets need no shuffle to deduplicate matches.
    """
    intervals = broadcast_if_small(airport_validity(airports))
    join_columns = ("airport_id", "valid_from", "valid_until")
    enriched = with_carrier_description(markets, airlines).withColumnRenamed(
        "description", "airline"
    )
    for endpoint, output_columns in (
        (ORIGIN, ("origin_seq_id", "origin", "origin_name")),
        (DESTINATION, ("dest_seq_id", "destination", "dest_name")),
    ):
        enriched = enriched.join(
            intervals.toDF(*join_columns, *output_columns),
            _in_validity_interval(endpoint),
            "left",
        ).drop(*join_columns)
    return enriched
