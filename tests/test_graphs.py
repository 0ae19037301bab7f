"""Tests for route graph construction and publishing, using hand-computed expected results."""

import hashlib
import json
from pathlib import Path

import pytest

from airlattice import schemas
from airlattice.functions.measures import FARES, MILES
from airlattice.operators.graph_formats import (
    FARES_SECTIONS,
    MILES_SECTIONS,
    edge_lists,
)
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.routes import select_markets
from airlattice.plans.graphs import publishing
from airlattice.plans.graphs.refresh import refresh_graphs
from airlattice.sinks.versioned import VersionedTable
from tests.comparing import assert_rows, to_tuples
from tests.samples import make_frame, make_market, read_tree

TRIPS = [
    (2019, 3, 4, "UA", 1846.0, 300.0),
    (2019, 4, 3, "UA", 2000.0, 320.0),  # Reverse route with a different weight.
    (2019, 3, 4, "UA", 1849.0, 200.0),  # Brings the route's mean miles to 1847.5.
    (2019, 3, 4, "UA", None, 100.0),
    (
        2019,
        4,
        2,
        "UA",
        967.0,
        150.0,
    ),  # One-way route from the airport whose code sorts later.
    (
        2019,
        4,
        6,
        "UA",
        973.0,
        180.0,
    ),  # DEN's second airport ID has two versions, so this row counts twice.
    (2019, 2, 2, "UA", 10.0, 50.0),
    (
        2019,
        5,
        99,
        "UA",
        500.0,
        90.0,
    ),  # An unknown destination leaves SEA without links.
    (2018, 1, 3, "UA", 606.0, 120.0),
    (2019, 1, 4, "DL", 2139.0, 400.0),
    (2019, 1, 3, "DL", None, 75.0),  # A route with only null miles.
    (2019, 1, 3, "B6", 606.0, 80.0),  # Not a major carrier.
    (2019, 1, 3, "AA", 606.0, 80.0),  # Missing from the airline dimension.
    (2019, 5, 99, "AS", 700.0, 60.0),  # A graph without links.
]
AIRPORTS = [
    (1, 1, "ATL", "Peach Field", "Atlanta"),
    (2, 2, "DEN", "Old Field", "Denver"),
    (3, 3, "ORD", "Lake Field", "Chicago"),
    (4, 4, "SFO", "Bay Field", None),
    (5, 5, "SEA", "Sound Field", "Seattle"),
    (6, 6, "DEN", "Plains Field", "Denver"),
    (7, 6, "DEN", "New Field", "Denver"),
]
AIRLINES = [("UA", "Union Air")] * 2 + [
    ("DL", "Dart d/b/a Dash"),
    ("AS", None),
    ("B6", "Blue"),
    ("WN", "Idle"),
]
UNION_AIR_EDGE_LIST = b"\nedges.push_back(edge{0,0,10});\nedges.push_back(edge{1,3,1847});\nedges.push_back(edge{3,0,971});\n"


def make_markets_from_trips(spark, trips):
    columns = (
        "year",
        "originairportid",
        "destairportid",
        "opcarrier",
        "mktmilesflown",
        "mktfare",
    )
    return make_frame(
        spark,
        schemas.MARKET,
        [make_market(i, **dict(zip(columns, trip))) for i, trip in enumerate(trips)],
    )


@pytest.fixture(scope="module")
def dimensions(spark):
    return make_frame(spark, schemas.AIRPORT, AIRPORTS), make_frame(
        spark, schemas.AIRLINE, AIRLINES
    )


@pytest.fixture
def graphs_of(spark, dimensions):
    def build_graphs(*carriers):
        markets = select_markets(
            make_markets_from_trips(spark, TRIPS), [2019], carriers
        )
        return RouteGraphs.build(markets, *dimensions, [MILES, FARES])

    return build_graphs


def test_publish_writes_expected_edge_lists_and_overwrites_existing_files(
    spark, dimensions, tmp_path
):
    (tmp_path / "2019_Union Air_4_4_miles.text").write_text("from an earlier run" * 20)
    publishing.publish_route_graphs(
        make_markets_from_trips(spark, TRIPS), *dimensions, tmp_path.as_uri()
    )
    assert read_tree(tmp_path) == {
        "2019_AS_1_0_miles.text": b"\n",
        "2019_Dart d%2Fb%2Fa Dash_3_2_miles.text": b"\nedges.push_back(edge{0,2,2139});\n",
        "2019_Union Air_4_4_miles.text": UNION_AIR_EDGE_LIST,
    }


def test_edge_lists_are_independent_of_row_order_and_partitioning(spark, dimensions):
    shuffled = make_markets_from_trips(spark, TRIPS[::-1]).repartition(7)
    expected = to_tuples(
        edge_lists(
            RouteGraphs.build(make_markets_from_trips(spark, TRIPS), *dimensions)
        )
    )
    assert_rows(edge_lists(RouteGraphs.build(shuffled, *dimensions)), expected)


def test_integer_mean_fare_is_not_truncated_by_floating_point_error(spark, dimensions):
    trips = [
        (2019, 1, 3, "UA", 1.0, fare) for fare in (0.7, 0.1, 0.1, 0.1) * 9 + (7.75,) * 4
    ]
    graphs = RouteGraphs.build(
        make_markets_from_trips(spark, trips), *dimensions, [FARES]
    )
    assert to_tuples(graphs.links(FARES).select("value", "weight")) == [(1.0, 1)]


def test_carriers_with_duplicate_or_long_names_get_separate_files(
    spark, dimensions, tmp_path
):
    airlines = make_frame(
        spark, schemas.AIRLINE, [("UA", "Twin"), ("DL", "Twin"), ("AS", "😀" * 300)]
    )
    trips = [
        (2019, 1, 3, carrier, miles, None)
        for carrier, miles in (("UA", 1.0), ("DL", 2.0), ("AS", 3.0))
    ]
    published = publishing.publish_route_graphs(
        make_markets_from_trips(spark, trips), dimensions[0], airlines, str(tmp_path)
    )
    assert read_tree(tmp_path) == {
        path: body.encode()
        for path, body in to_tuples(published.select("file_path", "body"))
    }
    assert len(read_tree(tmp_path)) == 3


def test_node_link_json_preserves_nulls_and_empty_lists(graphs_of, tmp_path):
    publishing.publish_node_link_json(
        graphs_of("DL", "AS"), str(tmp_path), [MILES, FARES]
    )
    documents = {
        name: json.loads(content) for name, content in read_tree(tmp_path).items()
    }
    assert len(documents) == 4
    assert documents["2019_AS_1_0_fares.json"] == {
        "nodes": [{"name": "SEA", "index": 0, "group": 1}],
        "links": [],
        "airline": "AS",
    }
    assert documents["2019_Dart d%2Fb%2Fa Dash_3_2_miles.json"]["links"] == [
        {"source": "ATL", "target": "ORD", "value": None},
        {"source": "ATL", "target": "SFO", "value": 2139.0},
    ]


def test_sectioned_files_do_not_overwrite_edge_lists_with_same_name(
    graphs_of, tmp_path
):
    graphs = graphs_of("UA")
    publishing.publish_edge_lists(graphs, str(tmp_path))
    for layout in (MILES_SECTIONS, FARES_SECTIONS):
        publishing.publish_sectioned_text(graphs, str(tmp_path), layout)
    assert read_tree(tmp_path) == {
        "2019_Union Air_4_4_miles.text": UNION_AIR_EDGE_LIST,
        "sectioned/2019_Union Air_4_4_miles.text": (
            b"Nodes\n0|DEN\n1|ORD\n2|SEA\n3|SFO\n"
            b"Edges\n0|0|10.0|DEN|DEN\n1|3|1847.5|ORD|SFO\n3|0|971.0|SFO|DEN\n"
            b"Operator\nUnion Air\n"
        ),
        "sectioned/2019_UA_4_4_fares.csv": (
            b"Nodes\n0|DEN|2\n1|ORD|3\n2|SEA|5\n3|SFO|4\n"
            b"Edges\n0|0|50.0|New Field|Denver|New Field|Denver\n1|3|200.0|Lake Field|Chicago|Bay Field|\n"
            b"3|0|170.0|Bay Field||New Field|Denver\n"
            b"Operator\nUnion Air\n"
        ),
    }


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {path: (folder / path).stat().st_mtime_ns for path in read_tree(folder)}


def test_resumed_backfill_writes_only_missing_or_incomplete_graphs(graphs_of, tmp_path):
    publishing.backfill(graphs_of("UA", "DL"), str(tmp_path))
    truncated_file = (
        tmp_path / "graphs/year=2019/carrier=UA/2019_Union Air_4_4_miles.text"
    )
    truncated_file.write_bytes(UNION_AIR_EDGE_LIST[:20])
    mtimes_before = get_file_mtimes(tmp_path / "graphs")

    catalog = publishing.backfill(graphs_of("UA", "DL", "AS"), str(tmp_path))
    stored_files = read_tree(tmp_path / "graphs")
    unchanged_files = dict(
        mtimes_before.items() & get_file_mtimes(tmp_path / "graphs").items()
    )
    assert [path.split("/")[1] for path in unchanged_files] == ["carrier=DL"]
    assert len(stored_files) == 3 and truncated_file.read_bytes() == UNION_AIR_EDGE_LIST
    assert_rows(
        catalog.select("file_path", "file_bytes", "sha256"),
        [
            (path, len(content), hashlib.sha256(content).hexdigest())
            for path, content in stored_files.items()
        ],
    )


def test_refresh_publishes_only_changes_and_recovers_from_interruption(
    spark, dimensions, tmp_path, monkeypatch
):
    def refresh(trips, batch_id):
        report = refresh_graphs(
            make_markets_from_trips(spark, trips), *dimensions, str(tmp_path), batch_id
        )
        return report.where("year = 2019").select("carrier", "status", "changed_links")

    def fail_on_totals_commit(table, *args):
        if table.folder.endswith("totals"):
            raise InterruptedError
        original_commit(table, *args)

    refresh(TRIPS, "first")
    mtimes_before = get_file_mtimes(tmp_path / "graphs")
    new_trips = [
        (2019, 2, 2, "UA", 40.0, 1.0),
        (2019, 1, 4, "DL", 2140.0, 1.0),
        (2019, 1, 2, "WN", 5.0, 1.0),
    ]
    original_commit = VersionedTable._commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_commit", fail_on_totals_commit)
        refresh(new_trips, "second")

    unchanged_rows = [(carrier, "unchanged", 0) for carrier in ("DL", "AS", "B6")]
    for _ in range(2):
        assert_rows(
            refresh(new_trips, "second"),
            [("UA", "changed", 1), ("WN", "new", 1), *unchanged_rows],
        )
    written_paths = sorted(
        dict(get_file_mtimes(tmp_path / "graphs").items() - mtimes_before.items())
    )
    assert [path.split("/")[1] for path in written_paths] == [
        "carrier=UA",
        "carrier=WN",
    ]
    assert (
        tmp_path / "graphs" / written_paths[0]
    ).read_bytes() == UNION_AIR_EDGE_LIST.replace(b"0,0,10", b"0,0,25")
