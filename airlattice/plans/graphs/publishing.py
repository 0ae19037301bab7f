"""Publish route graphs as files in a folder or bucket."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    octet_length,
    regexp_count,
    sha2,
    to_json,
    when,
)

from airlattice import storage
from airlattice.defaults import LATEST_YEAR, MAJOR_CARRIERS
from airlattice.functions.measures import MILES, Measure
from airlattice.functions.names import file_name, partition_path
from airlattice.operators.graph_formats import (
    SectionedLayout,
    edge_lists,
    node_link_documents,
    sectioned_lines,
)
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.routes import select_markets
from airlattice.schemas import GRAPH_KEY
from airlattice.sinks.files import write_files, write_lines
from airlattice.sinks.tables import read_with_schema_of, replace_partitions
from airlattice.sources.files import with_content
from airlattice.tasks import RowDict, flat_map_rows
from airlattice.workspace import locate, checkpoint_frame

QUARTERLY_GRAPH_KEY = ("year", "quarter", "carrier")


def partitioned_object_path(keys: Sequence[str] = GRAPH_KEY) -> Column:
    """Build a graph's file path from its partition directory and `object_name`."""
    return concat_ws("/", partition_path(*keys), file_name(col("object_name")))


def _with_paths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `file_path`: the bare file name, or a partitioned path if the name collides across carriers."""
    base_name = file_name(col("object_name"))
    name_window = Window.partitionBy(base_name)
    is_unique = F.min("carrier").over(name_window) == F.max("carrier").over(name_window)
    return df.withColumn(
        "file_path", when(is_unique, base_name).otherwise(partitioned_object_path(keys))
    )


def publish_route_graphs(
    markets: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    folder: str,
    years: Iterable[int] | None = (LATEST_YEAR,),
    carriers: Iterable[str] | None = MAJOR_CARRIERS,
    measures: Sequence[Measure] = (MILES,),
    quarters: Iterable[int] | None = None,
    by_quarter: bool = False,
) -> DataFrame:
    """Write one edge list per carrier, measure and year, split by quarter if `by_quarter` is set.

    Pass None to include all years, carriers or quarters. Reruns overwrite files with the same name.
    """
    keys = QUARTERLY_GRAPH_KEY if by_quarter else GRAPH_KEY
    graphs = RouteGraphs.build(
        select_markets(markets, years, carriers, quarters),
        airports,
        airlines,
        measures,
        keys,
    )
    return publish_edge_lists(graphs, folder, measures)


def publish_edge_lists(
    graphs: RouteGraphs, folder: str, measures: Sequence[Measure] = (MILES,)
) -> DataFrame:
    """Write the graphs' `edge_lists`, and return them with their `file_path`."""
    published = checkpoint_frame(_with_paths(edge_lists(graphs, measures), graphs.keys))
    write_files(published, folder, col("file_path"), col("body"))
    return published


def publish_node_link_json(
    graphs: RouteGraphs, folder: str, measures: Sequence[Measure] = (MILES,)
) -> DataFrame:
    """Write the graphs as node-link JSON, and return each `document` as read back from its file."""
    documents = checkpoint_frame(
        _with_paths(node_link_documents(graphs, measures), graphs.keys)
    )
    write_files(
        documents,
        folder,
        col("file_path"),
        to_json("document", {"ignoreNullFields": "false"}),
    )
    written_files = with_content(
        documents.select(*graphs.keys, "measure", "object_name", "file_path"), folder
    )
    document = from_json(
        col("content").cast("string"), documents.schema["document"].dataType
    )
    return written_files.withColumn("document", document).drop("content")


def publish_sectioned_text(
    graphs: RouteGraphs, folder: str, layout: SectionedLayout
) -> DataFrame:
    """Write the graphs as sectioned text, and return the lines.

    Files are written to `folder/sectioned` because the miles files have the same names as the edge lists.
    """
    lines = checkpoint_frame(_with_paths(sectioned_lines(graphs, layout), graphs.keys))
    write_lines(lines, f"{folder}/sectioned", "file_path", "line_no", col("text"))
    return lines


def backfill(graphs: RouteGraphs, folder: str) -> DataFrame:
    """Write missing or stale edge lists to `folder/graphs`, then rebuild their `folder/catalog` year partitions.

    The catalog is built from the stored files. Up-to-date files are skipped, so an interrupted run can be resumed.
    """
    graph_files = checkpoint_frame(
        edge_lists(graphs).withColumn("file_path", partitioned_object_path(graphs.keys))
    )
    root = locate(graph_files.sparkSession, f"{folder}/graphs")

    def yield_if_pending(graph: RowDict) -> Iterator[RowDict]:
        location = storage.inside(root, graph["file_path"])
        body = graph["body"].encode()
        if storage.file_size(location) == len(body):
            with storage.open_file(location) as existing_file:
                if existing_file.read() == body:
                    return
        yield graph

    pending_files = flat_map_rows(
        graph_files, yield_if_pending, "file_path string, body string", batch_rows=8
    )
    write_files(pending_files, root, col("file_path"), col("body"))

    catalog = (
        with_content(graph_files.select(*graphs.keys, "object_name", "file_path"), root)
        .withColumns(
            {
                "edge_lines": regexp_count(
                    col("content").cast("string"), lit(";\n")
                ).cast("long"),
                "file_bytes": octet_length("content").cast("long"),
                "sha256": sha2("content", 256),
            }
        )
        .drop("content")
    )
    replace_partitions(catalog, f"{folder}/catalog", ["year"])
    return read_with_schema_of(catalog, f"{folder}/catalog")
