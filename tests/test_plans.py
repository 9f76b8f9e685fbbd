"""Regression tests for the physical plan properties that scalability depends on."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flowfence.operators.detectors import detect_anomalies, detect_signed
from flowfence.operators.selection import select_series
from flowfence.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    create_scratch_path,
)
from flowfence.queries import features, points
from flowfence.queries.inputs import load
from flowfence.series import IdRange
from flowfence.sources.points import from_points


def _get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, omitting the initial AQE plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def readings(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return load(spark, small_dir, "traffic")


def test_detect_anomalies_scans_and_shuffles_readings_once(readings):
    plan = _get_final_plan(detect_anomalies(readings))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"ReusedExchange .*, Exchange hashpartitioning", plan)) == 1
    assert "SortMergeJoin" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_windows_over_readings_are_partitioned_by_slice(readings):
    partition_columns = re.findall(
        r"windowspecdefinition\(detector_id#\w+, (\w+)#",
        _get_final_plan(detect_anomalies(readings)),
    )
    assert set(partition_columns) == {"_slice"}


def test_detect_signed_scans_points_table_once(spark, small_dir):
    plan = _get_final_plan(
        detect_signed(from_points(load(spark, small_dir, "sensor_points")))
    )
    assert plan.count("FileScan") == 1


def test_overwrites_and_changes_share_one_shuffle_and_sort(spark, small_dir):
    plan = _get_final_plan(points.scan_points(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count(" Sort [") == 1


def test_id_range_filter_is_pushed_down(readings):
    plan = _get_final_plan(detect_anomalies(select_series(readings, IdRange(1, 100))))
    assert "LessThanOrEqual(detector_id,100)" in plan


def test_unused_columns_are_pruned(spark, small_dir):
    assert "vehicle_count" not in _get_final_plan(features.elapsed(spark, small_dir))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_rejects_cluster_without_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_scratch_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()
