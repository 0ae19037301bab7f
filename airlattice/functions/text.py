"""Column expressions for formatting and parsing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, StringType

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def format_edge_line(
    source_index: Column, target_index: Column, weight: Column
) -> Column:
    """Format an edge as the C++ statement used in edge lists, or return null if the weight is null."""
    edge = concat(source_index, lit(","), target_index, lit(","), weight)
    return concat(lit("edges.push_back(edge{"), edge, lit("});\n"))


def format_plain_number(value: Column) -> Column:
    """Format a double at full precision, avoiding scientific notation if it fits in `decimal(38, 22)`."""
    text = value.cast("string")
    decimal_text = regexp_replace(
        value.try_cast("decimal(38, 22)").cast("string"), r"(?<=\d)0+\z", ""
    )
    use_decimal = text.contains("E") & (decimal_text.cast("double") == value)
    return when(use_decimal, decimal_text).otherwise(text)


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimal places with no exponent, dropping one trailing zero: 12.0, 5.5, 484.02."""
    # Below ten million, a cast gives this format much faster than format_string. Adding zero normalizes -0.0.
    cast_text = (rint(value * 100) / 100 + 0.0).cast("string")
    formatted_text = regexp_replace(format_string("%.2f", value), r"0\z", "")
    return when(F.abs(value) < 9_999_999, cast_text).when(
        value.isNotNull(), formatted_text
    )


def format_csv_field(value: Column, data_type: DataType) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    if isinstance(data_type, StringType):
        quote = lit('"')
        needs_quoting = (
            value.contains(",")
            | value.contains('"')
            | value.contains("\n")
            | value.contains("\r")
        )
        text = when(
            needs_quoting, concat(quote, replace(value, quote, lit('""')), quote)
        ).otherwise(value)
    elif isinstance(data_type, DoubleType):
        text = format_two_decimals(value)
    else:
        text = value.cast("string")
    return coalesce(text, lit(""))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, or return null. Unlike a cast, this rejects `NaN`, `1e999`, `12d` and `2019-7`."""
    value = text.try_cast(data_type)
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return value
