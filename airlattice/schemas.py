"""Explicit schemas for the input tables and key columns for the derived tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A market is a one-way trip within a ticket (itinerary).
MARKET = _build_schema(
    itinid=LongType(),
    mktid=LongType(),
    mktcoupons=IntegerType(),
    year=IntegerType(),
    quarter=IntegerType(),
    originairportid=LongType(),
    destairportid=LongType(),
    airportgroup=StringType(),
    tkcarrier=StringType(),
    opcarrier=StringType(),
    passengers=IntegerType(),
    mktfare=DoubleType(),
    mktmilesflown=DoubleType(),
    nonstopmiles=DoubleType(),
)
MARKET_COLUMNS = tuple(MARKET.names)
MARKET_KEY = "itinid"
# Prefix for the metadata columns that a loader adds to the source columns.
META_PREFIX = "meta_"

PERIOD_KEY = ("year", "quarter")
GRAPH_KEY = ("year", "carrier")
ORIGIN, DESTINATION = ROUTE = ("originairportid", "destairportid")
# An undirected airport pair, in ascending order.
PAIR_KEY = ("airport_a", "airport_b")

STAGED_MARKET = StructType(
    _build_schema(
        row_id=LongType(), load_id=LongType(), loaded_at=TimestampNTZType()
    ).fields
    + MARKET.fields
)

# One row per airport version (SCD Type 2), so airport_id is not unique.
AIRPORT = _build_schema(
    airport_seq_id=LongType(),
    airport_id=LongType(),
    airport=StringType(),
    display_airport_name=StringType(),
    display_city_market_name_full=StringType(),
    city_market_id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    airport_start_date=DateType(),
    airport_thru_date=DateType(),
)

AIRLINE = _build_schema(code=StringType(), description=StringType())

ARCHIVE = _build_schema(
    archive_name=StringType(),
    year=IntegerType(),
    quarter=IntegerType(),
    published_at=TimestampNTZType(),
    content=BinaryType(),
)

LANDED_FILE = _build_schema(
    file_path=StringType(), modified_at=TimestampNTZType(), content=BinaryType()
)

LOOKUP_FILE = _build_schema(
    file_id=LongType(),
    lookup=StringType(),
    published_at=TimestampNTZType(),
    content=BinaryType(),
)

DELIVERED_FILE = _build_schema(
    file_id=LongType(), load_no=IntegerType(), content=BinaryType()
)
