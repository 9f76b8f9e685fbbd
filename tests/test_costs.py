"""Job-level read, write and task-size metrics, aggregated across all underlying Spark jobs."""

from random import Random

import pytest

from flowfence.jobs.detection import run_detection, run_next_batch
from flowfence.jobs.upkeep import redetect_changed, start_table
from flowfence.operators import selection
from flowfence.operators.detectors import detect_anomalies, detect_jumps
from flowfence.operators.history import sliced_series
from flowfence.plans import scratch
from flowfence.plans.components import connected_components
from flowfence.plans.cuts import MIN_SLICE_ROWS_SETTING
from flowfence.queries import features, findings, sql_calls, variants
from flowfence.queries.inputs import load, get_table_path
from flowfence.schemas import MESSAGES_SCHEMA, SETTINGS_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    bag,
    configured,
    make_dataframe,
    measured,
    run_sql,
    make_series_rows,
    write_rows,
)

NUM_ROWS = 60_000
HOT_DETECTOR_ID = 500


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write skewed data: one detector has a third of the readings, and files are split by ID range."""
    base_dir = tmp_path_factory.mktemp("busy")
    rng = Random(0)
    for first_id in range(0, 200, 20):
        rows = [
            make_series_rows(first_id + n, rng.choices(range(9), k=200))
            for n in range(20)
        ]
        write_rows(base_dir / "traffic.parquet" / f"{first_id}.parquet", sum(rows, []))
    hot_key_rows = make_series_rows(
        HOT_DETECTOR_ID, rng.choices(range(9), k=NUM_ROWS // 3)
    )
    write_rows(base_dir / "traffic.parquet" / "busy.parquet", hot_key_rows)
    write_rows(
        base_dir / "detector_settings.parquet",
        [(1,), (HOT_DETECTOR_ID,)],
        SETTINGS_SCHEMA,
    )
    return str(base_dir)


def test_detection_job_scans_readings_at_most_twice(spark, data_dir, tmp_path):
    with measured(spark) as metrics:
        run_detection(spark, get_table_path(data_dir, "traffic"), str(tmp_path))
    assert NUM_ROWS <= metrics.read < 2.1 * NUM_ROWS


def test_single_detector_run_skips_unrelated_files(spark, data_dir, tmp_path):
    with measured(spark) as metrics:
        run_detection(spark, get_table_path(data_dir, "traffic"), str(tmp_path), ids=8)
    assert metrics.read < NUM_ROWS / 4


def test_compare_paths_scans_readings_at_most_twice_per_path(spark, data_dir):
    with measured(spark) as metrics:
        variants.compare_paths(spark, data_dir).collect()
    assert NUM_ROWS <= metrics.read < 4.1 * NUM_ROWS


def test_second_batch_scans_source_once(spark, small_dir, tmp_path):
    source = get_table_path(small_dir, "traffic")
    batches = [run_next_batch(spark, source, str(tmp_path), batch_size=1)]
    with measured(spark) as metrics:
        batches.append(run_next_batch(spark, source, str(tmp_path), batch_size=1))
    readings_df = load(spark, small_dir, "traffic")
    batch_row_count = selection.select_series(readings_df, batches[1]).count()
    assert metrics.read < 1.1 * readings_df.count() + 2 * batch_row_count


def test_redetection_scans_materialized_readings_once(spark, data_dir, tmp_path):
    messages = [(n, n, at(100), 90, at(300)) for n in (*range(200), HOT_DETECTOR_ID)]
    delivery_path = write_rows(tmp_path / "delivery", messages, MESSAGES_SCHEMA)
    table_path = str(tmp_path / "table")
    start_table(spark, get_table_path(data_dir, "traffic"), table_path)
    with (
        configured(spark, MIN_SLICE_ROWS_SETTING, "2048"),
        configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        measured(spark) as metrics,
    ):
        assert (
            redetect_changed(
                spark, delivery_path, table_path, str(tmp_path / "output")
            ).count()
            > 0
        )
    # Reading the merged table takes three scans.
    assert metrics.read < 4.2 * NUM_ROWS
    assert metrics.largest_task < NUM_ROWS / 3


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_redetection_matches_reference_sql_with_small_slices(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    with configured(spark, MIN_SLICE_ROWS_SETTING, "2048"):
        changes = findings.redetect_changed(spark, input_dir).toArrow()
    assert_same_rows(changes, run_sql(input_dir, findings.REDETECT_CHANGED_SQL))


def test_materializes_only_rows_of_hot_timestamp(spark, data_dir):
    duplicates_df = make_dataframe(spark, [(HOT_DETECTOR_ID, at(7), 0)] * 20_000)
    with measured(spark) as metrics:
        detect_jumps(load(spark, data_dir, "traffic").union(duplicates_df))
    assert 20_000 <= metrics.written <= 20_001


def test_operators_reuse_slice_boundaries(spark, small_dir):
    readings_df = load(spark, small_dir, "traffic")
    shared_slices = sliced_series(readings_df, lead_in=3)
    with measured(spark) as metrics:
        results = [detect_jumps(shared_slices), detect_anomalies(shared_slices)]
    assert metrics.read == 0
    assert list(map(bag, results)) == [
        bag(detect_jumps(readings_df)),
        bag(detect_anomalies(readings_df)),
    ]
    with pytest.raises(ValueError, match="lead-in"):
        detect_anomalies(sliced_series(readings_df, lead_in=1))


@pytest.mark.parametrize(
    "query",
    [
        sql_calls.sql_table_functions,
        variants.detect_trailing_fences,
        features.select_series,
    ],
)
def test_hot_key_is_split_across_tasks(spark, data_dir, monkeypatch, query):
    monkeypatch.setattr(selection, "BROADCAST_IDS", 0)
    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured(spark, "spark.sql.adaptive.enabled", "false"),
        measured(spark) as metrics,
    ):
        query(spark, data_dir).write.format("noop").mode("append").save()
    assert 0 < metrics.largest_task < 0.8 * NUM_ROWS / 3


def test_iteration_retains_only_final_scratch_table(spark, tmp_path, monkeypatch):
    # Other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: tmp_path.as_uri())
    connected_components(spark.range(20).selectExpr("id", "id + 1"))
    assert len(list(tmp_path.iterdir())) == 1
