"""Tests for download, extraction and load failures, reruns and restarts, using fake sites and corrupt archives."""

import io
import urllib.error
import urllib.request
from unittest.mock import Mock

import pytest

from airlattice import schemas, storage
from airlattice.plans.ingest.dimension_tables import DimensionTables
from airlattice.plans.ingest.evolving_table import EvolvingMarketTable
from airlattice.plans.ingest.loading import (
    add_inferred_columns,
    archives_to_links,
    ingest_archives,
    load_tree,
)
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.plans.ingest.mirror import mirror_archives
from airlattice.plans.ingest.repair import repair_tree
from airlattice.sources.download import Site
from tests.comparing import assert_rows, to_tuples
from tests.samples import (
    NOON,
    make_zip_with_bad_checksum,
    make_frame,
    read_tree,
    write_tree,
    make_zip,
)


def make_markets_csv(*itinids, year=2019):
    return (
        b"ItinID,Year,Quarter,MktMilesFlown\n"
        + "".join(f"{itinid},{year},1,10\n" for itinid in itinids).encode()
    )


def listing(spark, **years):
    rows = [(f"{stem}.zip", year, 1) for stem, year in years.items()]
    return make_frame(spark, "archive_name string, year int, quarter int", rows)


class FakeResponse(io.BytesIO):
    def __init__(self, content, content_length):
        super().__init__(content)
        self.headers = {"Content-Length": str(content_length)}


def make_http_error(status_code):
    return urllib.error.HTTPError("", status_code, "refused", {}, None)


@pytest.mark.parametrize(
    ("answers", "fetched"),
    [
        ([FakeResponse(b"whole", 5)], True),
        (
            [make_http_error(503), FakeResponse(b"who", 5), FakeResponse(b"whole", 5)],
            True,
        ),
        ([make_http_error(404)], False),
        ([TimeoutError(), ConnectionRefusedError(), FakeResponse(b"who", 5)], False),
    ],
)
def test_download_retries_transient_errors_and_is_atomic(
    tmp_path, monkeypatch, answers, fetched
):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == ("https://example.org/files/a%20b.zip", 5)
        if isinstance(answers[0], Exception):
            raise answers.pop(0)
        return answers.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    site = Site("https://example.org/files/", timeout_seconds=5, pause_seconds=0)
    assert site.download("a b.zip", str(tmp_path)) == fetched
    assert read_tree(tmp_path) == ({"a b.zip": b"whole"} if fetched else {})
    assert answers == []


def test_mirror_extracts_valid_archives_idempotently_without_path_traversal(
    spark, tmp_path
):
    archives = {
        "good.zip": make_zip(
            {
                "good.csv": b"1",
                "more/notes.txt": b"2",
                "../../out.txt": b"3",
                "/root.txt": b"4",
            }
        ),
        "corrupt.zip": make_zip_with_bad_checksum({"corrupt.csv": b"1"}),
    }
    site = Site(write_tree(tmp_path / "site", archives))
    root = tmp_path / "tree"
    manifest = listing(spark, good=2019, corrupt=2019, absent=2019, early=2009)

    def run_mirror():
        return mirror_archives(manifest, site, str(root)).select(
            "archive_name", "fetch_status", "extract_status"
        )

    absent_status = ("absent.zip", "failed", "failed")
    assert_rows(
        run_mirror(),
        [
            ("good.zip", "fetched", "extracted"),
            ("corrupt.zip", "fetched", "failed"),
            absent_status,
        ],
    )
    members = {
        "good.csv": b"1",
        "more/notes.txt": b"2",
        "out.txt": b"3",
        "root.txt": b"4",
    }
    assert read_tree(root) == {
        f"data/2019/{name}": content for name, content in (archives | members).items()
    }

    mtimes_before = {path: path.stat().st_mtime_ns for path in root.rglob("*.*")}
    assert_rows(
        run_mirror(),
        [
            ("good.zip", "kept", "kept"),
            ("corrupt.zip", "kept", "failed"),
            absent_status,
        ],
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in root.rglob("*.*")
    }


def test_invalid_member_paths_fail_only_their_archive(spark, tmp_path):
    invalid_paths = {
        "long": ["x" * 300],
        "both": ["a", "a/b"],
        "nameless": [".."],
        "blocked": ["long.zip/a"],
        "fine": [],
    }
    archives = {
        f"{stem}.zip": make_zip(dict.fromkeys([f"{stem}.txt", *names], b""))
        for stem, names in invalid_paths.items()
    }
    site = Site(write_tree(tmp_path / "site", archives), connections=1)
    report = mirror_archives(
        listing(spark, **dict.fromkeys(invalid_paths, 2019)), site, f"{tmp_path}/tree"
    )
    assert to_tuples(
        report.where("extract_status != 'failed'").select("archive_name")
    ) == [("fine.zip",)]
    assert read_tree(tmp_path / "tree/data/2019") == archives | {"fine.txt": b""}


@pytest.mark.parametrize("inferred", [False, True])
def test_load_preserves_columns_with_special_names_and_wide_schemas(
    spark, tmp_path, inferred
):
    special_names = [
        "Bulk Fare",
        "a.b",
        "x`y",
        "Fare-Class (é)",
        "*",
        "Reason",
        "Batch",
        "Fields",
        "value_0",
        "Note",
        "NOTE",
    ]
    headers = {
        "odd.csv": [*special_names, "meta_part"],
        "wide.csv": [f"C{i}" for i in range(600)],
    }
    csv_texts = {
        path: f"ItinID,{','.join(names)}\n1,{','.join(map(str, range(len(names))))}"
        for path, names in headers.items()
    }
    source = write_tree(
        tmp_path / "source", {path: text.encode() for path, text in csv_texts.items()}
    )
    table = MarketTable(spark, f"{tmp_path}/table")
    if inferred:
        add_inferred_columns(source, table)
    load_tree(source, table)

    expected_type = int if inferred else str
    extra_columns = table.columns().names[len(schemas.MARKET) :]
    rows_by_path = {
        row["meta_file_path"]: row for row in table.markets().toArrow().to_pylist()
    }
    for path, names in (
        headers | {"odd.csv": [*special_names[:-1], "note.1", "meta_part.1"]}
    ).items():
        values = {
            name: rows_by_path[path][name]
            for name in extra_columns
            if rows_by_path[path][name] is not None
        }
        assert values == {
            name.lower(): expected_type(i) for i, name in enumerate(names)
        }


def test_load_appends_preserves_unknown_columns_and_moves_only_loaded_files(
    spark, tmp_path
):
    files = {
        "a.csv": b"Year,BulkFare,ItinID,Part,\n2019,01,7,x,\nNA,0,8,,\n",
        "in/_b.csv": b"Year\n2019\n",
    }
    source = write_tree(tmp_path / "source", files | {"c.CSV": b"other"})
    processed_dir = str(tmp_path / "retired")
    table = MarketTable(spark, str(tmp_path / "table"))

    with pytest.raises(Exception, match="c.CSV"):
        load_tree(
            source, MarketTable(spark, f"{source}/c.CSV/unwritable"), processed_dir
        )
    assert len(read_tree(source)) == 3
    with pytest.raises(ValueError, match="outside"):
        load_tree(source, table, f"{source}/done")

    load_tree(source, table)
    load_tree(source, table, processed_dir)
    markets = table.markets().select("itinid", "year", "bulkfare", "part")
    assert_rows(markets, [(7, 2019, "01", "x")] * 2)
    assert_rows(
        table.rejects().select("file_path", "record_no", "reason", "raw"),
        [
            ("a.csv", 2, "bad_number", "NA,0,8,,"),
            ("in/_b.csv", 0, "no_key_column", "Year"),
        ]
        * 2,
    )
    assert spark.read.parquet(table.folder).columns[0] == "itinid"
    assert (read_tree(source), read_tree(processed_dir)) == ({"c.CSV": b"other"}, files)


def test_inferred_schema_persists_across_loads(spark, tmp_path):
    first_source = write_tree(tmp_path / "first", {"a.csv": b"ItinID,Stops\n1,02\n"})
    add_inferred_columns(first_source, MarketTable(spark, f"{tmp_path}/table"))
    for source in (
        first_source,
        write_tree(
            tmp_path / "second", {"b.csv": b"Gate,Stops,ItinID\n07,3,2\n8,many,3\n"}
        ),
    ):
        load_tree(source, MarketTable(spark, f"{tmp_path}/table"))
    table = MarketTable(spark, f"{tmp_path}/table")
    assert_rows(
        table.markets().select("itinid", "stops", "gate"), [(1, 2, None), (2, 3, "07")]
    )
    assert to_tuples(table.rejects().select("bad_column", "bad_value")) == [
        ("Stops", "many")
    ]


def test_lookup_file_loads_with_custom_schema_and_key(spark, tmp_path):
    source = write_tree(
        tmp_path / "source",
        {"carriers.csv": b'Code,Description\nNA,"North, Inc."\n07,\n'},
    )
    table = MarketTable(spark, f"{tmp_path}/airlines", schemas.AIRLINE, key="code")
    load_tree(source, table, partition_by=[])
    assert_rows(
        table.markets().select("code", "description"),
        [("NA", "North, Inc."), ("07", None)],
    )


def test_ingest_overwrites_only_loaded_partitions(spark, tmp_path):
    old_zip = make_zip({"m.csv": make_markets_csv(1, "NA", year=2017)})
    new_zip = make_zip([("m.csv", make_markets_csv(2))] * 2)
    site = Site(write_tree(tmp_path / "site", {"old.zip": old_zip, "new.zip": new_zip}))
    manifest = listing(spark, old=2018, new=2019, late=2019)
    root = str(tmp_path / "tree")
    table = MarketTable(spark, str(tmp_path / "table"))

    report = ingest_archives(manifest, site, root, table)
    assert_rows(
        report.where("archives > 0"),
        [(2018, 1, 1, 0, 1, 1, 10.0), (2019, 1, 2, 1, 2, 0, 20.0)],
    )

    # This site serves only the late-arriving archive, so the other must come from the existing mirror.
    site = Site(
        write_tree(
            tmp_path / "later",
            {"late.zip": make_zip({"m.csv": make_markets_csv(3, 4)})},
        )
    )
    for _ in range(2):
        report = ingest_archives(manifest, site, root, table, [2019])
        assert to_tuples(report.where("archives > 0")) == [(2019, 1, 2, 0, 4, 0, 40.0)]
        assert_rows(
            table.markets().select("itinid", "year"),
            [(1, 2017), (2, 2019), (2, 2019), (3, 2019), (4, 2019)],
        )
        assert to_tuples(table.rejects().select("archive_name", "reason")) == [
            ("old.zip", "bad_number")
        ]

    with pytest.raises(ValueError, match="partitioned"):
        load_tree(root, table)


def test_reingest_clears_rows_and_links_for_period_with_corrupt_archives(
    spark, tmp_path
):
    csv_template = "ItinID,Year,OriginAirportID,DestAirportID,OpCarrier,MktMilesFlown\n1,{},1,2,UA,10\n"
    archives = {
        f"y{year}.zip": make_zip({"m.csv": csv_template.format(year).encode()})
        for year in (2018, 2019)
    }
    table = MarketTable(spark, f"{tmp_path}/table")
    root = str(tmp_path / "tree")
    ingest_args = (
        listing(spark, y2018=2018, y2019=2019),
        Site(write_tree(tmp_path / "site", archives)),
        root,
        table,
    )
    dimensions = make_frame(
        spark, schemas.AIRPORT, [(1, 1, "A"), (2, 2, "B")]
    ), make_frame(spark, schemas.AIRLINE, [("UA",)])

    def ingest_and_get_link_years(*years):
        return archives_to_links(
            *ingest_args, *dimensions, f"{tmp_path}/links", years
        ).select("year")

    assert_rows(ingest_and_get_link_years(2018, 2019), [(2018,), (2019,)])
    write_tree(tmp_path / "tree", {"data/2019/y2019.zip": archives["y2019.zip"][:-9]})
    assert to_tuples(ingest_archives(*ingest_args, [2019]).where("archives > 0")) == [
        (2019, 1, 1, 1, 0, 0, None)
    ]
    assert (
        to_tuples(table.markets().select("year"))
        == to_tuples(ingest_and_get_link_years(2019))
        == [(2018,)]
    )


def test_repair_quarantines_corrupt_files_and_is_idempotent(spark, tmp_path):
    archives = {
        "old.zip": make_zip({"m.csv": b"stale"}),
        "new.zip": make_zip([("m.csv", b"first"), ("m.csv", b"right")]),
    }
    corrupt_files = {
        "data/2019/m.csv": b"stale",
        "data/2019/new.zip": archives["new.zip"][:20],
    }
    manifest = make_frame(
        spark,
        schemas.ARCHIVE,
        [("old.zip", 2019, 1, NOON), ("new.zip", 2019, 1, NOON.replace(hour=13))],
    )
    root = write_tree(tmp_path / "tree", corrupt_files | {"own.csv": b"mine"})
    repair_args = (
        manifest,
        Site(write_tree(tmp_path / "site", archives)),
        root,
        f"{tmp_path}/quarantine",
    )

    assert_rows(
        repair_tree(*repair_args).select("status"),
        [("altered",), ("cut_off",), ("unverified",)],
    )
    repaired_files = {
        "data/2019/m.csv": b"right",
        "data/2019/new.zip": archives["new.zip"],
    }
    assert read_tree(root) == repaired_files | {"own.csv": b"mine"}
    assert_rows(
        repair_tree(*repair_args).select("status"),
        [("intact",), ("intact",), ("unverified",)],
    )
    assert {
        path.partition("/")[2]: content
        for path, content in read_tree(tmp_path / "quarantine").items()
    } == corrupt_files


def test_evolving_table_widens_types_without_rewrite_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def append_and_read(load_no, content):
        table.append(
            make_frame(spark, "file_id long, content binary", [(load_no, content)]),
            load_no,
        )
        return table.read().select("itinid", "gate", "empty")

    table = EvolvingMarketTable(spark, str(tmp_path))
    assert to_tuples(append_and_read(1, b"Gate,ItinID,Empty\n007,1,\nx,NA,\n")) == [
        (1, 7, None)
    ]
    first_load_files = read_tree(tmp_path / "data")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", Mock(side_effect=InterruptedError))
        append_and_read(2, b"ItinID,Gate\n9,lost\n")
    assert table.read().columns[0] == "itinid" and to_tuples(
        table.read().select("itinid", "gate")
    ) == [(1, 7)]

    for _ in range(2):
        assert_rows(
            append_and_read(2, b"ItinID,Gate\n2,1.50\n"),
            [(1, 7.0, None), (2, 1.5, None)],
        )
    assert_rows(
        append_and_read(4, b"ItinID,Gate\n3,B\n"),
        [(1, "007", None), (2, "1.50", None), (3, "B", None)],
    )
    assert first_load_files.items() <= read_tree(tmp_path / "data").items()
    assert to_tuples(table.rejects().select("file_id", "reason")) == [(1, "bad_number")]
    with pytest.raises(ValueError, match="cannot follow"):
        append_and_read(3, b"ItinID\n4\n")


def test_dimension_tables_load_latest_valid_version_and_record_reject_reasons(
    spark, tmp_path
):
    lookup_csvs = [
        ("carriers", b"Code,Description\nNA,Old\n07,Kept\n"),
        ("carriers", b"Description,Code\nNew,NA\n,NA\nNew,NA\nNobody,\n"),
        ("carriers", b"Code\n"),
        (
            "airports",
            b"AIRPORT_SEQ_ID,AIRPORT_ID,AIRPORT_THRU_DATE\n1,5,\n1,6,\n1,7,2019-02-30\n",
        ),
    ]
    files = make_frame(
        spark,
        schemas.LOOKUP_FILE,
        [(i, name, NOON, content) for i, (name, content) in enumerate(lookup_csvs)],
    )
    dimensions = DimensionTables.below(spark, str(tmp_path))
    dimensions.load(files)
    dimensions.load(files)
    assert_rows(
        dimensions.airlines.read(), [("NA", "New"), ("NA", None), ("07", "Kept")]
    )
    assert to_tuples(dimensions.airports.read().select("airport_id")) == [(6,)]
    reasons = dimensions.rejects.read().select("file_id", "reason")
    assert_rows(reasons, [(1, "missing_key"), (2, "no_records"), (3, "bad_date")])
