"""Tests that plan, shuffle and task sizes stay bounded for tables too large to broadcast."""

import pytest

from flowfence.jobs.exchange import export_in_time_order
from flowfence.jobs.reports import time_both_paths
from flowfence.jobs.upkeep import merge_delivery, start_table
from flowfence.learning.incidents import build_incident_features
from flowfence.operators.quality import stuck_runs
from flowfence.plans import joins, tasks
from flowfence.queries.sql_calls import sql_table_functions
from flowfence.schemas import MESSAGES_SCHEMA, SETTINGS_SCHEMA
from flowfence.sources.points import PointStore, from_points
from flowfence.sources.tables import Table
from tests.support import (
    at,
    bag,
    configured,
    make_dataframe,
    measured,
    make_series_rows,
    write_rows,
)

NUM_DETECTORS = 100
NUM_ROWS = 200 * NUM_DETECTORS


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def source(tmp_path) -> str:
    """Write readings to Parquet in arrival order and return the path."""
    rows = [(n % NUM_DETECTORS, at(n // NUM_DETECTORS), n % 7) for n in range(NUM_ROWS)]
    return write_rows(tmp_path / "traffic.parquet", rows)


def test_export_plan_scales_to_hundreds_of_slices(spark, source, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    exported_df = export_in_time_order(session, source, str(tmp_path / "export"))
    assert len(exported_df.inputFiles()) > 256
    expected = [
        (n + 1, n % NUM_DETECTORS, at(n // NUM_DETECTORS)) for n in range(NUM_ROWS)
    ]
    assert bag(exported_df, "row_no", "detector_id", "starttime") == bag(expected)


def test_table_function_calls_are_distributed_across_tasks(spark, source, tmp_path):
    write_rows(
        tmp_path / "detector_settings.parquet",
        [(n,) for n in range(NUM_DETECTORS)],
        SETTINGS_SCHEMA,
    )
    result_df = sql_table_functions(spark, str(tmp_path))
    with measured(spark) as metrics:
        assert sum(row.window_rows for row in result_df.collect()) == NUM_ROWS
    assert metrics.largest_task < NUM_ROWS / 3


def test_point_store_read_shuffles_each_value_once(spark, source, tmp_path):
    store = PointStore(spark, str(tmp_path / "store"))
    store.backfill(spark.read.parquet(source))
    with measured(spark) as metrics:
        assert len(store.read().collect()) == NUM_ROWS
    assert metrics.shuffled == NUM_ROWS


def test_backfill_sorts_each_file_by_detector_and_time(spark, source, tmp_path):
    store = PointStore(spark, str(tmp_path / "store"))
    store.backfill(spark.read.parquet(source))
    log_df = from_points(store.log.read())
    rows = log_df.selectExpr(
        "input_file_name()", "int(detector_id)", "point_time"
    ).collect()
    assert len(rows) == NUM_ROWS
    assert sorted(rows, key=lambda row: row[0]) == sorted(rows)


def test_point_store_series_counts_use_partial_aggregation(spark, source, tmp_path):
    store = PointStore(spark, str(tmp_path / "store"))
    store.backfill(spark.read.parquet(source))
    with configured(spark, "spark.sql.adaptive.enabled", "false"), measured(
        spark
    ) as metrics:
        counts = bag(from_points(store.read()).groupBy("detector_id").count())
    assert counts == bag(
        (str(n), NUM_ROWS // NUM_DETECTORS) for n in range(NUM_DETECTORS)
    )
    assert metrics.shuffled == NUM_ROWS + NUM_DETECTORS


def test_point_store_avoids_skew_from_bursts_and_duplicates(spark, tmp_path):
    burst_rows = [(1, at(n / NUM_ROWS / 90), n % 7) for n in range(NUM_ROWS)]
    source = write_rows(
        tmp_path / "traffic.parquet", [*burst_rows, *[(1, at(0), 9)] * NUM_ROWS]
    )
    store = PointStore(spark, str(tmp_path / "store"))
    with configured(spark, "spark.sql.adaptive.enabled", "false"), measured(
        spark
    ) as metrics:
        store.backfill(spark.read.parquet(source))
        assert len(store.read().collect()) == NUM_ROWS
    assert metrics.largest_task < NUM_ROWS / 2


def test_incident_features_do_not_shuffle_unlabeled_histories(spark, source):
    labeled_keys = [(n, at(n)) for n in range(NUM_DETECTORS)]
    keys_df = make_dataframe(
        spark, [*labeled_keys, (1, at(0.5))], "detector_id INT, starttime TIMESTAMP_NTZ"
    )
    with measured(spark) as metrics:
        examples = build_incident_features(
            spark.read.parquet(source), keys_df
        ).collect()
    assert bag(row[:2] for row in examples) == bag(labeled_keys)
    assert metrics.shuffled < 1.3 * NUM_ROWS


def _merge(spark, source, tmp_path):
    """Update each detector's first and last readings, and insert a late and a new reading."""
    keys = [(n, at(step)) for n in range(NUM_DETECTORS) for step in (0, 199, 0.5, 200)]
    messages = [(message_id, *key, 9, at(300)) for message_id, key in enumerate(keys)]
    batch_path = write_rows(tmp_path / "delivery", messages, MESSAGES_SCHEMA)
    table_path = str(tmp_path / "table")
    start_table(spark, source, table_path)
    merged_df = merge_delivery(
        spark, batch_path, table_path, str(tmp_path / "quarantine")
    )
    assert bag(merged_df, "action", "vehicle_count = 9") == {
        ("kept", False): NUM_ROWS - 2 * NUM_DETECTORS,
        ("updated", True): 2 * NUM_DETECTORS,
        ("inserted", True): 2 * NUM_DETECTORS,
    }


def test_merge_does_not_shuffle_unchanged_readings(spark, source, tmp_path):
    with measured(spark) as metrics:
        _merge(spark, source, tmp_path)
    assert metrics.shuffled < NUM_ROWS / 4


def test_merge_is_correct_with_saturated_bloom_filter(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_WORD_NUMBER_BITS", 3)
    _merge(spark, source, tmp_path)


def test_read_after_upserts_does_not_shuffle_initial_load(spark, source, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.start_from(source)
    for rows in ([(1, at(1), 8), (2, at(2), 8)], [(2, at(2), 9), (2, at(200), 9)]):
        table.upsert(make_dataframe(spark, rows), ["detector_id", "starttime"])
    with measured(spark) as metrics:
        rows = table.read().collect()
    assert len(rows) == NUM_ROWS + 1
    assert bag(row for row in rows if row.vehicle_count > 6) == bag(
        [(1, at(1), 8), (2, at(2), 9), (2, at(200), 9)]
    )
    assert metrics.shuffled < NUM_ROWS / 100


def test_table_and_points_paths_do_not_shuffle_individual_readings(spark, tmp_path):
    counts = [90 if step == 500 else (1, 3, 2)[step % 3] for step in range(1000)]
    rows = [row for detector in range(20) for row in make_series_rows(detector, counts)]
    source = write_rows(
        tmp_path / "traffic.parquet", sorted(rows, key=lambda row: row[1])
    )
    with measured(spark) as metrics:
        findings_by_path = bag(
            time_both_paths(spark, source, str(tmp_path / "output")), "path", "findings"
        )
    assert findings_by_path == bag([("table", 40), ("points", 40)])
    assert metrics.shuffled < len(rows) / 2


def test_stuck_runs_filters_short_runs_before_aggregation(spark):
    counts = [*[4] * 300, None, *[4] * 19, *range(5, 205), *[0] * 20]
    runs_df = stuck_runs(make_dataframe(spark, make_series_rows(1, counts)))
    assert bag(runs_df) == bag(
        [(1, at(0), at(299), 4, 300), (1, at(520), at(539), 0, 20)]
    )
    plan = runs_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex(">= 20")
