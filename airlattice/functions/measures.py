"""Measures used as route weights, stored as sums and counts so that partial aggregates can be merged."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

CENTS_PER_DOLLAR = 100


def cents(dollars: Column) -> Column:
    """Convert dollars to whole cents. Integer-valued doubles sum exactly, so totals do not depend on row order."""
    return rint(dollars * CENTS_PER_DOLLAR)


def truncate_weight(weight: Column) -> Column:
    """Truncate a weight toward zero to an integer."""
    return weight.cast("long")


@dataclass(frozen=True)
class Measure:
    """A numeric market column whose mean is used as a route weight. Monetary values are summed in cents."""

    name: str
    column: str
    is_money: bool = False

    @property
    def parts(self) -> tuple[str, str]:
        """Column names for the sum and the non-null count."""
        return f"{self.name}_sum", f"{self.name}_count"

    def totals(self) -> list[Column]:
        """Return the aggregate expressions that compute the `parts` columns from market rows."""
        value = col(self.column)
        sum_col, count_col = self.parts
        return [
            F.sum(cents(value) if self.is_money else value).alias(sum_col),
            F.count(value).alias(count_col),
        ]

    def mean(self, prefix: str = "") -> Column:
        """Compute the mean from the optionally prefixed `parts` columns; null if there are no values."""
        total, count = (col(prefix + part) for part in self.parts)
        return try_divide(total, count * CENTS_PER_DOLLAR if self.is_money else count)


MILES = Measure("miles", "mktmilesflown")
FARES = Measure("fares", "mktfare", is_money=True)
MEASURES = {measure.name: measure for measure in (MILES, FARES)}
