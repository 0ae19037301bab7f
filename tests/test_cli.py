"""End-to-end CLI tests, from a fake download site to graph output files."""

import json

import pytest

from airlattice import cli
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.schemas import LOOKUP_FILE
from tests.comparing import to_tuples
from tests.samples import read_tree, write_tables, write_tree, make_zip


@pytest.fixture
def airlattice(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_ingests_archives_and_writes_edge_lists(airlattice, tmp_path):
    csv_template = "ItinID,Year,Quarter,OriginAirportID,DestAirportID,OpCarrier,MktMilesFlown,\n1,2019,{0},2,1,UA,{0}0,\n"
    archives = {
        f"{cli.PUBLIC_ARCHIVE_PREFIX}_2019_{quarter}.zip": make_zip(
            {"m.csv": csv_template.format(quarter).encode()}
        )
        for quarter in (1, 2, 3, 4)
    }
    airports = [{"airport_id": 1, "airport": "A"}, {"airport_id": 2, "airport": "B"}]
    data_dir = write_tables(
        tmp_path,
        {
            "airport_codes": airports,
            "airlines": [{"code": "UA", "description": "Union"}],
        },
    )
    common_args = (
        "--site",
        tmp_path / "site",
        "--folder",
        tmp_path / "tree",
        "--years",
        2019,
    )

    assert airlattice("fetch", *common_args) == 1
    write_tree(tmp_path / "site", archives)
    assert airlattice("ingest", *common_args, "--table", tmp_path / "table") == 0
    assert (
        airlattice(
            "graphs",
            "--data",
            data_dir,
            "--table",
            tmp_path / "table",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert read_tree(tmp_path / "out") == {
        "2019_Union_2_1_miles.text": b"\nedges.push_back(edge{1,0,25});\n"
    }


@pytest.mark.parametrize("command", ["load", "watch"])
def test_load_and_watch_ingest_landing_directory(spark, airlattice, tmp_path, command):
    landing_dir = write_tree(tmp_path / "tree", {"a.csv": b"ItinID,Stops\n1,2\n"})
    extra_args = (
        ["--infer-columns"] if command == "load" else ["--state", tmp_path / "state"]
    )
    assert (
        airlattice(
            command, "--folder", landing_dir, "--table", tmp_path / "table", *extra_args
        )
        == 0
    )
    markets = MarketTable(spark, f"{tmp_path}/table").markets()
    assert to_tuples(markets.select("itinid", "stops")) == [
        (1, 2 if command == "load" else "2")
    ]


@pytest.mark.parametrize(
    ("form", "ending"), [("json", "_fares.json"), ("sections", "_fares.csv")]
)
def test_writes_quarterly_graphs_in_requested_format(
    airlattice, awkward_dir, tmp_path, form, ending
):
    graph_args = (
        "--carriers",
        "WN",
        "--quarters",
        1,
        2,
        "--by-quarter",
        "--weights",
        "fares",
        "--format",
        form,
    )
    assert (
        airlattice("graphs", "--data", awkward_dir, "--output", tmp_path, *graph_args)
        == 0
    )
    assert sorted(path.name[:9] for path in tmp_path.rglob(f"*{ending}")) == [
        "2019_1_WN",
        "2019_2_WN",
    ]


def test_runs_job_by_name(spark, airlattice, awkward_dir, tmp_path):
    assert (
        airlattice(
            "run",
            "period_manifest",
            "--data",
            awkward_dir,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 40


def test_integers(airlattice, tmp_path):
    assert airlattice("integers", 3, 0, "--output", tmp_path) == 0
    assert list(read_tree(tmp_path).values()) == [b"0, 0, 0"]


def test_repair_replaces_corrupt_archive_and_fetch_reports_every_failure(
    spark, airlattice, tmp_path, capsys
):
    valid_archive = make_zip({"m.csv": b"ItinID\n1\n"})
    site = write_tree(tmp_path / "site", {"m_2019_1.zip": valid_archive})
    landing_dir = write_tree(tmp_path / "tree", {"data/2019/m_2019_1.zip": b""})
    common_args = ("--site", site, "--folder", landing_dir, "--prefix", "m")
    assert airlattice("repair", *common_args, "--quarantine", tmp_path / "damaged") == 0
    assert (
        airlattice(
            "fetch",
            *common_args,
            "--years",
            *range(2000, 2020),
            "--report",
            tmp_path / "report",
        )
        == 1
    )
    assert (
        capsys.readouterr().err.count("Failed:")
        == spark.read.parquet(f"{tmp_path}/report").count() - 1
        == 79
    )
