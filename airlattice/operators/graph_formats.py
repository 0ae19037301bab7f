"""Export route graphs as edge lists, node-link documents and sectioned text.

Edge lists and documents are stored as one row per graph. Row size is bounded by the number of airports:
tens of megabytes for a complete graph of a country's airports.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    first,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from airlattice.functions.aggregates import ordered_concat, ordered_list
from airlattice.functions.measures import FARES, MILES, Measure, truncate_weight
from airlattice.functions.names import graph_name
from airlattice.functions.text import format_edge_line, format_plain_number
from airlattice.operators.dimensions import airport_details_by_code, join_lookup
from airlattice.operators.graphs import NODE_GROUP, RouteGraphs
from airlattice.schemas import GRAPH_KEY

COUNT_COLUMNS = ("node_count", "directed_edge_count", "link_count")


def object_name(
    keys: Sequence[str], measure: Column, extension: str, label: str = "airline"
) -> Column:
    """Build the object name `<year>_<label>_<nodes>_<routes>_<measure>.<extension>`.

    Routes are counted before reverse routes are dropped. If `keys` is not the yearly `GRAPH_KEY`, the name
    is prefixed with all of the keys.
    """
    prefix_keys = (
        ["year"] if tuple(keys) == GRAPH_KEY else [key for key in keys if key != label]
    )
    return graph_name(
        *prefix_keys,
        label,
        "node_count",
        "directed_edge_count",
        measure,
        extension=extension,
    )


def _row_per_measure(
    graphs: RouteGraphs, aggregates: dict[Measure, list[Column]], extension: str
) -> DataFrame:
    variants = [
        struct(lit(measure.name).alias("measure"), *columns)
        for measure, columns in aggregates.items()
    ]
    return (
        graphs.summaries(array(*variants).alias("variants"))
        .select(*graphs.keys, "airline", *COUNT_COLUMNS, inline("variants"))
        .withColumn("object_name", object_name(graphs.keys, col("measure"), extension))
    )


def edge_lists(
    graphs: RouteGraphs, measures: Sequence[Measure] = (MILES,)
) -> DataFrame:
    """Return an `object_name` and an edge list `body` for each graph and `measure`.

    The body starts with a newline, followed by one line per link with a non-null weight.
    """

    def build_aggregates(measure: Measure) -> list[Column]:
        is_link = col("is_link")
        endpoints = (col("source_index"), col("target_index"))
        line = when(
            is_link, format_edge_line(*endpoints, truncate_weight(measure.mean()))
        )
        return [
            count_if(is_link & measure.mean().isNull()).alias("null_weight_count"),
            concat(lit("\n"), ordered_concat(line, *endpoints)).alias("body"),
        ]

    return _row_per_measure(
        graphs, {measure: build_aggregates(measure) for measure in measures}, "text"
    )


def node_link_documents(
    graphs: RouteGraphs, measures: Sequence[Measure] = (MILES,)
) -> DataFrame:
    """Return an `object_name` and a `document` struct (nodes, links, airline) for each graph and `measure`."""
    node = struct(
        col("source").alias("name"),
        col("source_index").alias("index"),
        lit(NODE_GROUP).alias("group"),
    )
    nodes = sort_array(collect_set(when(col("source").isNotNull(), node)))

    def build_aggregates(measure: Measure) -> list[Column]:
        link = when(
            col("is_link"), struct("source", "target", measure.mean().alias("value"))
        )
        return [
            struct(nodes.alias("nodes"), ordered_list(link).alias("links")).alias(
                "document"
            )
        ]

    documents = _row_per_measure(
        graphs, {measure: build_aggregates(measure) for measure in measures}, "json"
    )
    return documents.withColumn(
        "document", col("document").withField("airline", col("airline"))
    )


def document_elements(documents: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each `document` into one row per node and link, including its array position."""
    nodes = transform(
        "document.nodes",
        lambda node: _element_struct(
            "node", node["index"], node["name"], lit(None), lit(None)
        ),
    )
    links = transform(
        "document.links",
        lambda link, position: _element_struct(
            "link", position, link["source"], link["target"], link["value"]
        ),
    )
    return documents.select(
        *keep_columns, "document.airline", concat(nodes, links).alias("elements")
    ).select(*keep_columns, "airline", inline("elements"))


def _element_struct(
    element_type: str, position: Column, source: Column, target: Column, value: Column
) -> Column:
    return struct(
        lit(element_type).alias("element"),
        position.alias("pos"),
        source.alias("source"),
        target.cast("string").alias("target"),
        value.cast("double").alias("value"),
    )


@dataclass(frozen=True)
class SectionedLayout:
    """Layout of a sectioned file: its weight measure, naming, and trailing fields for node and link lines."""

    measure: Measure
    label: str
    extension: str
    node_fields: tuple[str, ...]
    link_fields: tuple[str, ...]


MILES_SECTIONS = SectionedLayout(
    MILES, "airline", "text", ("airport",), ("source", "target")
)
FARES_SECTIONS = SectionedLayout(
    FARES,
    "carrier",
    "csv",
    ("airport", "node_id"),
    ("source_name", "source_city", "target_name", "target_city"),
)


def links_with_airport_details(graphs: RouteGraphs, measure: Measure) -> DataFrame:
    """Return links enriched with the id, name and city of their source and target airports."""
    links = graphs.links(measure).drop("weight", "reverse_dropped")
    return join_lookup(
        links,
        airport_details_by_code(graphs.airports),
        source="source",
        target="target",
    )


def sectioned_lines(graphs: RouteGraphs, layout: SectionedLayout) -> DataFrame:
    """Return one row per line of each graph's pipe-delimited `Nodes`, `Edges` and `Operator` sections.

    `text` is the full output line. `line` leaves the weight field empty, and `weight` holds its numeric value.
    """
    graphs, keys = graphs.pinned(), list(graphs.keys)

    def concat_fields(*fields: Column | str) -> Column:
        columns = (col(field) if isinstance(field, str) else field for field in fields)
        return concat_ws(
            "|", *(coalesce(column.cast("string"), lit("")) for column in columns)
        )

    def format_link_line(weight: Column) -> Column:
        return concat_fields(
            "source_index", "target_index", weight, *layout.link_fields
        )

    name = object_name(keys, lit(layout.measure.name), layout.extension, layout.label)
    summaries = graphs.summaries().withColumn("object_name", name)
    # The four fixed lines are numbered as sections 0 to 3. Nodes sort into section 0 and links into section 1.
    fixed_lines = array(lit("Nodes"), lit("Edges"), lit("Operator"), "airline")
    line_dfs = [
        summaries.select(
            *keys, "object_name", posexplode(fixed_lines).alias("section", "line")
        ),
        graphs.nodes().select(
            *keys,
            lit(0).alias("section"),
            col("node_index").alias("source_index"),
            concat_fields("node_index", *layout.node_fields).alias("line"),
        ),
        links_with_airport_details(graphs, layout.measure).select(
            *keys,
            lit(1).alias("section"),
            "source_index",
            "target_index",
            format_link_line(lit("")).alias("line"),
            format_link_line(format_plain_number(col("value"))).alias("text"),
            col("value").alias("weight"),
        ),
    ]
    file_window = Window.partitionBy(*keys).orderBy(
        "section", asc_nulls_first("source_index"), "target_index"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), line_dfs
    ).select(
        *keys,
        first("object_name").over(file_window).alias("object_name"),
        row_number().over(file_window).alias("line_no"),
        "line",
        "weight",
        coalesce("text", "line").alias("text"),
    )
