"""Tests that writes to files, versioned tables and databases are atomic and idempotent."""

import pytest
from pyspark.sql.functions import lit, raise_error

from airlattice import schemas, storage
from airlattice.plans.graphs.publishing import publish_route_graphs
from airlattice.plans.ingest.loading import load_tree
from airlattice.plans.quality.quarantine import split_markets
from airlattice.plans.upkeep.stored_tables import (
    MergedMarkets,
    StoredRouteTotals,
    deduplicate,
)
from airlattice.sinks.files import write_integer_list
from airlattice.sinks.versioned import VersionedTable
from airlattice.sources.integers import random_integers
from airlattice.sources.tables import Tables
from tests.comparing import assert_rows, to_tuples
from tests.samples import make_frame, make_market, read_tree, staged

ROW_SCHEMA = "id int, year int, value string"


def test_atomic_file_writer_rolls_back_on_failure(tmp_path):
    (tmp_path / "first").write_bytes(b"earlier")
    with pytest.raises(InterruptedError), storage.AtomicFileWriter(
        str(tmp_path)
    ) as writer:
        for name in ("first", "in/second"):
            with writer.create(name) as file:
                file.write(b"new")
        raise InterruptedError
    assert read_tree(tmp_path) == {"first": b"earlier"}


@pytest.mark.parametrize(("count", "maximum"), [(0, 5), (1, 0), (25_000, 100)])
def test_integer_list_is_independent_of_partitioning(spark, tmp_path, count, maximum):
    values = [
        value
        for _, value in sorted(
            to_tuples(random_integers(spark, count, maximum, seed=3))
        )
    ]
    write_integer_list(
        random_integers(spark, count, maximum, seed=3, tasks=2), str(tmp_path)
    )
    assert b"".join(
        part for _, part in sorted(read_tree(tmp_path).items())
    ).decode() == ", ".join(map(str, values))
    assert len(values) == count and (
        count == 0 or (min(values), max(values)) == (0, maximum)
    )


def test_write_integer_list_fails_if_output_exists(spark, tmp_path):
    write_integer_list(random_integers(spark, 4, 9, seed=1, tasks=2), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_integer_list(random_integers(spark, 1, 9, seed=1), str(tmp_path))


def test_versioned_table_rewrites_affected_partitions_exactly_once(spark, tmp_path):
    initial_df = make_frame(
        spark,
        ROW_SCHEMA,
        [
            (1, 2017, "stays"),
            (2, 2018, "moves"),
            (2, 2018, "moves"),
            (3, None, "undated"),
        ],
    )
    table = VersionedTable(spark, str(tmp_path), initial_df.schema, ["year"])
    table.replace(initial_df, "first")
    updates_df = make_frame(spark, ROW_SCHEMA, [(2, 2019, "moved")])

    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            updates_df.repartition(2).withColumn(
                "value", raise_error("stopped").cast("string")
            ),
            ["id"],
            "a/2",
        )
    with pytest.raises(ValueError, match="2017"):
        table.rewrite(updates_df, lambda _: initial_df, "a/2")
    assert_rows(table.read(), to_tuples(initial_df))

    table.upsert(updates_df, ["id"], "a/2")
    table.upsert(
        make_frame(spark, ROW_SCHEMA, [(9, 2017, "same name, so ignored")]),
        ["id"],
        "a/2",
    )
    assert_rows(
        table.read(), [(1, 2017, "stays"), (2, 2019, "moved"), (3, None, "undated")]
    )
    assert table.superseded()
    assert not any(
        old_path in input_file
        for old_path in table.superseded()
        for input_file in table.read().inputFiles()
    )


def test_merge_and_refresh_are_idempotent(spark, tmp_path):
    markets_df = make_frame(
        spark,
        schemas.MARKET,
        [make_market(1, year=2017, mktmilesflown=5.0)] * 2
        + [make_market(2), make_market(2)],
    )
    staged_rows = [staged(1, 1, hour=5, mktmilesflown=9.0), staged(2, 1), staged(3, 3)]
    staged_df = make_frame(spark, schemas.STAGED_MARKET, staged_rows)
    merged = MergedMarkets(spark, f"{tmp_path}/markets")
    totals = StoredRouteTotals(spark, f"{tmp_path}/totals")
    for _ in range(2):
        merged.initialize(markets_df)
        totals.initialize(markets_df)
        totals.refresh(markets_df, staged_df, "july")
        assert_rows(
            merged.merge(staged_df, "july").select("mktid", "mktmilesflown", "outcome"),
            [
                (1, 9.0, "replaced"),
                (2, None, "kept"),
                (2, None, "kept"),
                (3, None, "inserted"),
            ],
        )
        assert to_tuples(totals.read()) == [(2019, "UA", 1, 2, 4, 1, 9.0, 9.0)]
    expected_rows = to_tuples(merged.merge(staged_df, "july").drop("outcome"))
    assert_rows(merged.merge(staged_df, "sent again").drop("outcome"), expected_rows)


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    markets_df = Tables(spark, awkward_dir).markets
    valid_df, quarantined_df = split_markets(markets_df, f"{tmp_path}/validated")
    with pytest.raises(Exception, match="already exists"):
        split_markets(markets_df, str(tmp_path))
    assert_rows(
        valid_df.unionByName(quarantined_df.drop("reasons")), to_tuples(markets_df)
    )


def test_deduplicating_again_removes_no_rows(spark, awkward_dir, tmp_path):
    deduplicated_df = deduplicate(
        Tables(spark, awkward_dir).markets, f"{tmp_path}/once"
    )
    assert_rows(
        deduplicate(deduplicated_df, f"{tmp_path}/twice"),
        to_tuples(deduplicated_df.withColumn("copies", lit(1))),
    )
