"""Tests for unqualified paths on a non-local default file system, using a ViewFs mount over a temporary directory."""

import uuid

import pytest

from airlattice import schemas, storage
from airlattice.plans.graphs.publishing import publish_route_graphs
from airlattice.plans.ingest.loading import ingest_archives, load_tree
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.sinks import versioned
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.download import Site
from tests.comparing import to_tuples
from tests.samples import make_frame, make_market, read_tree, write_tree, make_zip


@pytest.fixture
def mount(spark, tmp_path):
    """Yield an unqualified path that exists only on Spark's default file system and maps to `tmp_path`."""
    name = f"m{uuid.uuid4().hex}"
    spark_conf = {
        f"fs.viewfs.mounttable.{name}.link./{name}": tmp_path.as_uri(),
        "fs.defaultFS": f"viewfs://{name}/",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield f"/{name}"
    for key in spark_conf:
        spark.conf.unset(key)


def test_market_table_round_trips_on_default_file_system(spark, tmp_path, mount):
    write_tree(
        tmp_path,
        {
            "source/a.csv": b"ItinID,Gate\n1,7\n",
            "site/b.zip": make_zip({"b.csv": b"ItinID\n2\n"}),
        },
    )
    load_tree(
        f"{mount}/source",
        MarketTable(spark, f"{mount}/new/table"),
        retire_to=f"{mount}/retired",
    )
    assert to_tuples(
        MarketTable(spark, f"{mount}/new/table").markets().select("itinid", "gate")
    ) == [(1, "7")]
    assert spark.read.parquet(f"{mount}/new/table").count() == 1 and list(
        read_tree(tmp_path / "retired")
    ) == ["a.csv"]

    manifest = make_frame(spark, schemas.ARCHIVE, [("b.zip", 2019, 1)])
    table = MarketTable(spark, f"{mount}/ingested")
    ingest_archives(manifest, Site(f"{mount}/site"), f"{mount}/tree", table)
    assert (
        to_tuples(table.markets().select("itinid")) == [(2,)]
        and (tmp_path / "tree/data/2019/b.zip").is_file()
    )


def test_versioned_table_round_trips_and_rejects_commit_on_unresolved_path(
    spark, mount, monkeypatch
):
    markets = make_frame(spark, schemas.MARKET, [make_market(1)])
    VersionedTable(spark, f"{mount}/table", schemas.MARKET, ["year"]).replace(
        markets, "first"
    )
    assert to_tuples(
        VersionedTable(spark, f"{mount}/table", schemas.MARKET, ["year"]).read()
    ) == to_tuples(markets)

    monkeypatch.setattr(versioned, "locate", lambda _spark, path: path)
    unresolved_table = VersionedTable(
        spark, f"{mount}/astray", schemas.MARKET, ["year"]
    )
    with pytest.raises(storage.StorageError):
        unresolved_table.replace(markets, "first")
    assert not unresolved_table.has("first")


def test_graphs_are_published_to_default_file_system(spark, tmp_path, mount):
    markets = make_frame(spark, schemas.MARKET, [make_market(1, mktmilesflown=5.0)])
    airports = make_frame(spark, schemas.AIRPORT, [(1, 1, "A"), (2, 2, "B")])
    publish_route_graphs(
        markets,
        airports,
        make_frame(spark, schemas.AIRLINE, [("UA",)]),
        f"{mount}/graphs",
    )
    assert read_tree(tmp_path) == {
        "graphs/2019_UA_2_1_miles.text": b"\nedges.push_back(edge{0,1,5});\n"
    }
