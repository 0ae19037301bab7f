"""Tests for physical query plans and use of the shared checkpoint directory."""

import math
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from airlattice import schemas, workspace
from airlattice.catalog import all_jobs
from airlattice.defaults import MAJOR_CARRIERS
from airlattice.operators import changes, fares
from airlattice.operators.graph_formats import edge_lists
from airlattice.operators.graphs import RouteGraphs
from airlattice.operators.quality import column_profile, with_airport_versions
from airlattice.operators.routes import select_markets
from airlattice.plans.ingest import jobs as ingest_jobs
from airlattice.plans.quality.quarantine import split_markets
from airlattice.plans.upkeep.stored_tables import deduplicate
from airlattice.session import unless_set
from airlattice.sinks.tables import write_table
from airlattice.sources.tables import Tables
from tests import samples
from tests.comparing import to_tuples


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_market_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "market_data" in line
    ]


def test_edge_lists_use_single_pruned_scan_and_no_python_udfs(
    spark, data_dir, plan_of, tmp_path
):
    markets, airports, airlines = Tables(spark, data_dir).star
    filtered_markets = select_markets(
        write_table(markets, f"{tmp_path}/market_data", ["year"]),
        [2019],
        MAJOR_CARRIERS,
    )
    plan = plan_of(edge_lists(RouteGraphs.build(filtered_markets, airports, airlines)))
    (scan,) = find_market_scans(plan)
    assert (
        "= 2019" in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "In(opcarrier" in scan
    assert scan.endswith(
        "struct<originairportid:bigint,destairportid:bigint,opcarrier:string,mktmilesflown:double>"
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "SortMergeJoin", "SinglePartition")
    )


@pytest.mark.parametrize(
    "name",
    [
        "graph_nodes",
        "graph_links",
        "route_means",
        "airport_labels",
        "city_market_graph",
        "hub_ranking",
        "carrier_overlap",
        "direction_asymmetry",
        "market_column_profile",
        "route_competition",
        "route_fare_trend",
        "traffic_rollup",
    ],
)
def test_reports_scan_markets_once_and_avoid_single_partition(
    spark, data_dir, plan_of, name
):
    plan = plan_of(all_jobs()[name](spark, data_dir))
    assert len(find_market_scans(plan)) == 1
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
    )


@pytest.mark.parametrize(
    "name", ["scan_zipped_csv", "csv_type_inference", "csv_rejects"]
)
def test_file_bytes_are_scanned_once(spark, data_dir, plan_of, monkeypatch, name):
    monkeypatch.setattr(ingest_jobs, "write_table", lambda df, _folder: df)
    assert plan_of(all_jobs()[name](spark, data_dir)).count("FileScan") == 1


def test_traffic_rollup_aggregates_before_expand(spark, data_dir, plan_of):
    plan = plan_of(all_jobs()["traffic_rollup"](spark, data_dir))
    expand_subplan = plan.partition("Expand")[2].partition("Exchange")[0]
    assert (
        plan.count("Expand") == 1
        and "HashAggregate" in expand_subplan
        and "itinid" not in expand_subplan
    )


def test_airport_version_join_does_not_shuffle_markets(spark, data_dir, plan_of):
    plan = plan_of(with_airport_versions(*Tables(spark, data_dir).star))
    assert "Exchange" not in plan.partition("market_data")[0]


def test_join_side_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, plan_of
):
    large_df = spark.range(10**9)
    small_df = (
        spark.range(3_000_000)
        .groupBy((col("id") % 10).alias("id"))
        .agg(lit("x" * 100).alias("text"))
    )
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(workspace.broadcast_if_small(small_df, max_bytes=2000), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        large_df.join(workspace.broadcast_if_small(small_df, max_bytes=1000), "id")
    )


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    original_checkpoint_dir = workspace.shared_folder(spark).rpartition("/")[0]
    spark_attrs = {
        name: getattr(spark, name)
        for name in ("sparkContext", "_jvm", "_jsparkSession")
    }
    session = SimpleNamespace(
        conf={workspace.CHECKPOINT_SETTING: str(tmp_path)}, **spark_attrs
    )
    try:
        assert workspace.scratch_folder(session, "label").startswith(
            f"file:{tmp_path}/"
        )
        assert workspace.shared_folder(session) == workspace.shared_folder(session)
    finally:
        spark.sparkContext.setCheckpointDir(original_checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(session)


def make_numbered_markets(spark, num_rows, **overrides):
    default_columns = {
        field.name: col("id").cast(field.dataType) for field in schemas.MARKET
    }
    return spark.range(num_rows, numPartitions=4).withColumns(
        default_columns | overrides
    )


def skewed_key():
    """Return a key column that is zero for a third of the rows and the row ID otherwise."""
    return when(col("id") % 3 == 0, 0).otherwise(col("id"))


@pytest.fixture
def without_broadcasts(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with unless_set(spark, skew_join_conf):
        yield


@pytest.mark.usefixtures("without_broadcasts")
def test_staged_changes_use_skew_join_when_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    staged = make_numbered_markets(spark, 10, loaded_at=lit(0)).withColumnRenamed(
        "id", "row_id"
    )
    monkeypatch.setattr(
        changes, "pin_for_join", lambda df: workspace.pin_for_join(df, max_bytes=0)
    )
    preview = changes.staged_changes(
        make_numbered_markets(spark, 30_000, mktid=skewed_key()), staged
    )
    assert {row.mktid: row.stored_rows for row in preview.collect()}[0] == 10_000
    assert "skew=true" in plan_of(preview)


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicate_uses_skew_join_for_market_id_with_many_versions(
    spark, plan_of, tmp_path
):
    deduplicated = deduplicate(
        make_numbered_markets(spark, 30_000, mktid=skewed_key()), str(tmp_path)
    )
    assert sum(row.versions == 10_000 for row in deduplicated.collect()) == 10_000
    assert "skew=true" in plan_of(deduplicated)


@pytest.mark.usefixtures("without_broadcasts")
def test_fare_outliers_use_skew_join_when_quartiles_are_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(
        fares,
        "broadcast_if_small",
        lambda df: workspace.broadcast_if_small(df, max_bytes=0),
    )
    fare = when(col("id") == 3, 1e6).otherwise(col("id"))
    markets = make_numbered_markets(
        spark, 30_000, originairportid=skewed_key(), destairportid=lit(1), mktfare=fare
    )
    outliers = fares.fare_outliers(markets)
    assert [(row.mktid, row.route_markets) for row in outliers.collect()] == [
        (3, 10_000)
    ]
    assert "skew=true" in plan_of(outliers)


def test_deduplicate_rows_per_task_do_not_grow_with_table_size(spark, tmp_path):
    def measure_max_rows_per_task(num_rows):
        path = f"{tmp_path}/{num_rows}"
        observation = Observation()
        make_numbered_markets(spark, num_rows).write.option(
            "maxRecordsPerFile", 10
        ).parquet(path)
        markets = spark.read.parquet(path).withColumn(
            "place", monotonically_increasing_id() % 2**33 + 1
        )
        assert (
            deduplicate(
                markets.observe(observation, F.max("place").alias("rows")),
                f"{path}-distinct",
            ).count()
            == num_rows
        )
        return observation.get["rows"]

    assert measure_max_rows_per_task(480) == measure_max_rows_per_task(160)


def test_split_markets_writes_rows_without_sorting_by_verdict(spark, tmp_path):
    markets = make_numbered_markets(spark, 200).coalesce(1)
    rules = {"early": col("id") < 100}
    with unless_set(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        clean, quarantined = split_markets(markets, f"{tmp_path}/judged", rules)

    def get_partition_mtimes(verdict):
        return [
            file.stat().st_mtime_ns
            for file in tmp_path.glob(f"judged/verdict={verdict}/*.parquet")
        ]

    assert clean.count() == quarantined.count() == 100
    assert min(get_partition_mtimes("quarantine")) < max(get_partition_mtimes("clean"))


def test_column_profile_shuffles_far_fewer_rows_than_distinct_ids(spark, capsys):
    markets = make_numbered_markets(spark, 20_000, year=lit(2019), quarter=lit(1))
    profile = column_profile(markets.select(*schemas.PERIOD_KEY, "itinid", "mktid"))
    assert [row.distinct_count for row in profile.collect()] == [20_000, 20_000]
    profile.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 1000


def test_column_profile_is_exact_for_sparse_extreme_duplicate_and_null_values(spark):
    ids = [
        -(2**63),
        -(2**63) + 1,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**53,
        2**53 + 1,
        2**63 - 2,
        2**63 - 1,
    ]
    id_groups = [
        *([mktid] for mktid in ids),
        ids * 2,
        [None],
        [None, 5, 5, 62, None],
        [-3, -60],
        list(range(64)),
    ]
    rows = [
        (year, None, mktid) for year, group in enumerate(id_groups) for mktid in group
    ]
    profile = column_profile(
        samples.make_frame(spark, "year int, quarter int, mktid long", rows)
    )
    assert sorted(to_tuples(profile.drop("quarter", "column_name"))) == [
        (
            year,
            len(group),
            group.count(None),
            len(distinct_ids),
            min(float_ids, default=None),
            max(float_ids, default=None),
        )
        for year, group in enumerate(id_groups)
        for distinct_ids in [set(group) - {None}]
        for float_ids in [list(map(float, distinct_ids))]
    ]

    edge_cases = [
        (0.0, ""),
        (-0.0, "é😀"),
        (math.inf, "a"),
        (-1.5, "A"),
        (-1.5, "a"),
        (None, None),
    ]
    rows = [(None, None, *values) for values in edge_cases]
    profile = column_profile(
        samples.make_frame(
            spark, "year int, quarter int, mktfare double, opcarrier string", rows
        )
    )
    assert set(to_tuples(profile)) == {
        (None, None, "mktfare", 6, 1, 3, -1.5, math.inf),
        (None, None, "opcarrier", 6, 1, 4, 0.0, 2.0),
    }
