"""Tests for streaming restarts, micro-batch replay and late-arriving data."""

import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airlattice import schemas
from airlattice.plans.ingest.market_table import MarketTable
from airlattice.streaming.landing import watch_tree
from airlattice.streaming.runner import ROCKSDB_STATE_SETTINGS
from airlattice.streaming.staged import (
    DistinctMarkets,
    GraphLinks,
    LatestMarkets,
    LoadMonitor,
    NewRoutes,
)
from tests.comparing import assert_rows, to_tuples
from tests.samples import NOON, make_frame, make_market, read_tree, staged, write_tree

REVERSE_ROUTE = {"originairportid": 2, "destairportid": 1}


def fail_after(action):
    """Wrap `action` to raise after it runs, simulating a crash before the stream commits the micro-batch."""

    def wrapper(*args):
        action(*args)
        raise InterruptedError

    return wrapper


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that streams rows into a table, fails right after the batch is written, then restarts."""

    def run(make_table, *rows):
        make_frame(spark, schemas.STAGED_MARKET, rows).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/arrivals")
        stream_df = spark.readStream.schema(schemas.STAGED_MARKET).parquet(
            f"{tmp_path}/arrivals"
        )
        failing_table = make_table(stream_df, f"{tmp_path}/live")
        failing_table.store = fail_after(failing_table.store)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            failing_table.catch_up()
        return make_table(stream_df, f"{tmp_path}/live").catch_up()

    return run


@pytest.fixture
def airports(spark):
    return make_frame(
        spark, schemas.AIRPORT, [(1, 1, "AAA"), (2, 2, "BBB"), (3, 2, "BBB")]
    )


def test_drops_duplicates_regardless_of_lateness(spark, deliver):
    deliver(
        DistinctMarkets, staged(1, 1, hour=9000, mktfare=0.0), staged(2, 1, mktfare=0.0)
    )
    result_df = deliver(
        DistinctMarkets,
        staged(3, 1, hour=-9000, mktfare=-0.0),
        staged(4, 1, hour=-9000),
    )
    assert_rows(result_df.select("mktid", "mktfare"), [(1, 0.0), (1, None)])
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_SETTINGS
    )


def test_late_older_version_does_not_overwrite_latest_record(deliver):
    deliver(
        LatestMarkets,
        staged(1, 1, hour=5, year=2017),
        staged(2, 2, hour=5, year=2018, mktfare=1.0),
    )
    result_df = deliver(LatestMarkets, staged(3, 1, hour=4), staged(4, 2, hour=5))
    assert_rows(
        result_df.select("row_id", "year", "mktfare", "deliveries"),
        [(1, 2017, None, 2), (4, 2019, None, 2)],
    )


def test_upsert_write_amplification_is_bounded(spark, tmp_path):
    num_batches, batch_size = 20, 50
    latest = LatestMarkets(make_frame(spark, schemas.STAGED_MARKET, []), str(tmp_path))
    for batch_id in range(num_batches):
        rows = [
            staged(row_id, row_id if row_id % batch_size else 0)
            for row_id in range(batch_id * batch_size, (batch_id + 1) * batch_size)
        ]
        latest.store(make_frame(spark, schemas.STAGED_MARKET, rows), batch_id)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (
        rows_written <= 2.5 * num_batches * batch_size
        and latest.table.read().select("run").distinct().count() == 2
    )
    insert_only_rows = [
        (row_id, row_id, 1)
        for row_id in range(num_batches * batch_size)
        if row_id % batch_size
    ]
    assert_rows(
        latest.read().select("mktid", "row_id", "deliveries"),
        [*insert_only_rows, (0, (num_batches - 1) * batch_size, num_batches)],
    )


def test_link_is_retracted_when_reverse_link_with_lower_origin_code_arrives(
    spark, deliver, airports
):
    def make_graph_links(stream_df, output_dir):
        return GraphLinks(
            stream_df,
            airports,
            make_frame(spark, schemas.AIRLINE, [("UA",), ("UA",)]),
            output_dir,
        )

    assert to_tuples(
        deliver(make_graph_links, staged(1, 1, mktmilesflown=7.0, **REVERSE_ROUTE))
    ) == [(2019, "UA", "BBB", "AAA", 2, 7.0)]
    assert to_tuples(
        deliver(make_graph_links, staged(2, 2), staged(3, 3, **REVERSE_ROUTE))
    ) == [(2019, "UA", "AAA", "BBB", 2, None)]


def test_late_row_is_counted_by_event_date(deliver, airports):
    def make_load_monitor(stream_df, output_dir):
        return LoadMonitor(stream_df, airports, output_dir)

    deliver(
        make_load_monitor,
        staged(1, 1, hour=11),
        staged(2, 2, hour=2400, mktmilesflown=1.0),
    )
    max_event_time = NOON + timedelta(days=100)
    assert_rows(
        deliver(make_load_monitor, staged(3, 3, destairportid=9)),
        [
            (NOON.date(), 2019, 1, 2, 2, 1, NOON.replace(hour=23)),
            (max_event_time.date(), 2019, 1, 1, 0, 0, max_event_time),
        ],
    )


def test_new_route_is_emitted_once_and_late_data_corrects_first_seen(
    spark, deliver, tmp_path
):
    def make_new_routes(stream_df, output_dir):
        return NewRoutes(
            stream_df,
            make_frame(spark, schemas.MARKET, [make_market(0, **REVERSE_ROUTE)]),
            output_dir,
        )

    deliver(make_new_routes, staged(1, 1), staged(2, 2, hour=5, destairportid=3))
    result_df = deliver(
        make_new_routes, staged(3, 3, destairportid=3), staged(4, 4, opcarrier="ua")
    )
    assert_rows(result_df, [("UA", 1, 3, NOON, 3, 2), ("ua", 1, 2, NOON, 4, 1)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/live/announced").select("opcarrier", "batch"),
        [("UA", 0), ("ua", 1)],
    )


def test_files_are_loaded_exactly_once_and_archived_only_after_commit(
    spark, tmp_path, monkeypatch
):
    initial_files = {"_a.csv": b"ItinID,Year,Quarter\n1,2019,4\nNA,1,1\n"}
    new_files = {"in/b.csv": b"ItinID\n2\n"}
    source_dir = write_tree(tmp_path / "source", initial_files)
    archive_dir = str(tmp_path / "retired")
    table = MarketTable(spark, f"{tmp_path}/table")

    def run_stream():
        watch_tree(
            source_dir, table, f"{tmp_path}/state", archive_dir
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(
            MarketTable,
            "replace_partitions",
            fail_after(MarketTable.replace_partitions),
        )
        run_stream()
    assert read_tree(source_dir) == initial_files

    for incoming_files in (new_files, {"copy.csv": new_files["in/b.csv"]}, {}):
        write_tree(Path(source_dir), incoming_files)
        run_stream()
        assert not read_tree(source_dir)
    assert_rows(
        table.markets().select("meta_file_path", "itinid"),
        [("_a.csv", 1), ("in/b.csv", 2), ("copy.csv", 2)],
    )
    assert to_tuples(table.rejects().select("file_path", "record_no")) == [
        ("_a.csv", 2)
    ]
    assert (tmp_path / "table/meta_part=markets/year=2019/quarter=4").is_dir()
    assert not read_tree(source_dir) and len(read_tree(archive_dir)) == 3


def test_running_stream_ingests_new_file(spark, tmp_path):
    source_dir = write_tree(tmp_path / "source", {})
    table = MarketTable(spark, f"{tmp_path}/table")
    query = watch_tree(source_dir, table, f"{tmp_path}/state", every="200 milliseconds")

    def wait_for_two_more_triggers():
        target_count = len(query.recentProgress) + 2
        deadline = time.monotonic() + 180
        while len(query.recentProgress) < target_count:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        wait_for_two_more_triggers()
        (tmp_path / "late.csv").write_bytes(b"ItinID\n1\n")
        (tmp_path / "late.csv").rename(f"{source_dir}/late.csv")
        wait_for_two_more_triggers()
    finally:
        query.stop()
    assert to_tuples(table.markets().select("meta_file_path", "itinid")) == [
        ("late.csv", 1)
    ]
