"""Exact weighted quantiles of groups that may be too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, floor, log1p, signum, when

_BINS_PER_E_FOLD = 32


def weighted_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each group's `total` weight and exact weighted quantiles.

    Each quantile is the smallest value whose cumulative weight reaches the given fraction of the total.
    Values are grouped into a bounded number of logarithmic bins, each about 3% wide. Cumulative bin weights
    identify the bin containing each quantile, and only the values in those bins are sorted. The histogram is
    read twice; its keys and values must be non-null and its weights must be positive integers.
    """
    group_window = Window.partitionBy(*keys)
    bin_window = Window.partitionBy(*keys, "bin")
    binned = histogram.withColumn(
        "bin",
        floor(signum(value_column) * log1p(F.abs(value_column)) * _BINS_PER_E_FOLD),
    )

    def reaches_quantile(cumulative_column: str, q: Fraction) -> Column:
        return col(cumulative_column) * q.denominator >= col("total") * q.numerator

    contains_quantile = [
        reaches_quantile("through", q) & ~reaches_quantile("before", q)
        for q in quantiles.values()
    ]
    quantile_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum(weight_column).alias("held"))
        .withColumns(
            {
                "through": F.sum("held").over(group_window.orderBy("bin")),
                "total": F.sum("held").over(group_window),
            }
        )
        .withColumn("before", col("through") - col("held"))
        .where(array_contains(array(*contains_quantile), True))
        .select(*keys, "bin", "before", "total")
    )
    return (
        binned.join(quantile_bins, [*keys, "bin"])
        .withColumn(
            "through",
            col("before") + F.sum(weight_column).over(bin_window.orderBy(value_column)),
        )
        .groupBy(*keys, "total")
        .agg(
            *(
                F.min(when(reaches_quantile("through", q), col(value_column))).alias(
                    name
                )
                for name, q in quantiles.items()
            )
        )
    )
