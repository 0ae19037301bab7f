"""Aggregate expressions shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    zeroifnull,
)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return zeroifnull(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def sums(column_names: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def ordered_list(value: Column, *order_by: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted by `order_by`. Use only on groups of bounded size."""
    entry = when(value.isNotNull(), struct(*order_by, value.alias("entry")))
    return sort_array(collect_list(entry)).getField("entry")


def ordered_concat(
    text: Column, *order_by: Column | str, separator: str = ""
) -> Column:
    """Concatenate a group's non-null strings, sorted by `order_by`. Use only on groups of bounded size."""
    return array_join(ordered_list(text, *order_by), separator)
