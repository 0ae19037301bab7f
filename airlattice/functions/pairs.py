"""Column expressions for airport pairs: bidirectional edges and the flight legs of a path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    size,
    split,
    struct,
)


def explode_both_directions(
    src_col: str, dst_col: str, names: tuple[str, str] = ("node", "neighbour")
) -> Column:
    """Explode an edge into forward and reverse rows with columns `names`; `turned` flags the reverse row."""

    def build_edge(start: str, end: str, is_reversed: bool) -> Column:
        return struct(
            col(start).alias(names[0]),
            col(end).alias(names[1]),
            lit(is_reversed).alias("turned"),
        )

    return inline(
        array(build_edge(src_col, dst_col, False), build_edge(dst_col, src_col, True))
    )


def airports_touched() -> Column:
    """Split a market's `airportgroup` into airport codes, in travel order."""
    return split("airportgroup", ":")


def flights(path: Column) -> Column:
    """Return consecutive airport codes in `path` as an array of (`from_airport`, `to_airport`) structs."""
    num_legs = size(path) - 1
    pairs = arrays_zip(F.slice(path, 1, num_legs), F.slice(path, 2, num_legs))
    return pairs.cast("array<struct<from_airport: string, to_airport: string>>")
