"""Tests that streams match batch results after each run, despite out-of-order data and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from flowfence.queries import streams
from flowfence.queries.points import MIGRATE_TO_POINTS_SQL
from flowfence.schemas import MESSAGES_SCHEMA
from flowfence.sources.commits import CommitLog
from flowfence.sources.points import from_points
from flowfence.sources.tables import Table
from flowfence.streaming import aggregates, detection, landing, runner, sessions
from flowfence.streaming.history import FeedHistory
from flowfence.streaming.runner import TriggerConfig
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    bag,
    make_dataframe,
    measured,
    run_sql,
    make_series_rows,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def _write_feed_batch(folder, number: int, messages: list[tuple]) -> None:
    write_rows(
        folder / "traffic_feed.parquet" / f"{number}.parquet", messages, MESSAGES_SCHEMA
    )


def _write_readings_batch(folder, number: int, messages: list[tuple]) -> None:
    write_rows(
        folder / "traffic.parquet" / f"{number}.parquet", [row[1:4] for row in messages]
    )


def _make_feed_runner(job, *excluded_cols: str):
    def run(spark, folder):
        output_df = job(
            spark,
            f"{folder}/traffic_feed.parquet",
            f"{folder}/output",
            pace=ONE_FILE_PER_BATCH,
        )
        return output_df.drop(*excluded_cols)

    return run


def _run_scoring(spark, folder):
    if not (folder / "profiles").exists():
        source_path = write_rows(
            folder / "traffic.parquet", awkward.readings(Random(3))
        )
        detection.freeze_profiles(spark, source_path, f"{folder}/profiles")
    feed_path = f"{folder}/traffic_feed.parquet"
    profiles_path = f"{folder}/profiles"
    return detection.score_feed(
        spark, feed_path, profiles_path, f"{folder}/output", pace=ONE_FILE_PER_BATCH
    ).drop("r2")


def _run_window_volumes(spark, folder):
    source_path = f"{folder}/traffic.parquet"
    return aggregates.track_window_volumes(
        spark, source_path, f"{folder}/output", pace=ONE_FILE_PER_BATCH
    )


def _run_ingestion(spark, folder):
    source_path = f"{folder}/traffic.parquet"
    store_path = f"{folder}/points"
    points_df = landing.ingest_readings(
        spark, source_path, store_path, f"{folder}/checkpoint", ONE_FILE_PER_BATCH
    )
    return from_points(points_df).selectExpr(
        "'traffic' AS measurement", "detector_id", "point_time", "vehicle_count"
    )


def _crash_after_writing(monkeypatch, table_name: str) -> None:
    """Fail the stream after a micro-batch is written to the table but before it is checkpointed."""
    original_add = Table._add

    def write_and_crash(table, before, rows, label=None, *args):
        result = original_add(table, before, rows, label, *args)
        if label and table.path.endswith(table_name):
            raise ConnectionError("stopped for the test")
        return result

    monkeypatch.setattr(Table, "_add", write_and_crash)


CASES = {
    "landed": (
        _write_feed_batch,
        _make_feed_runner(landing.land_feed, "received_at"),
        streams.STREAM_CLEAN_FEED_SQL,
    ),
    "jumps/findings": (
        _write_feed_batch,
        _make_feed_runner(detection.track_jumps),
        streams.STREAM_JUMPS_SQL,
    ),
    "scores/findings": (_write_feed_batch, _run_scoring, streams.STREAM_SCORE_FEED_SQL),
    "fences": (
        _write_feed_batch,
        _make_feed_runner(detection.track_fences),
        streams.STREAM_FENCES_SQL,
    ),
    "sessions": (
        _write_feed_batch,
        _make_feed_runner(sessions.track_sessions),
        streams.STREAM_REPORTING_SESSIONS_SQL,
    ),
    "status": (
        _write_feed_batch,
        _make_feed_runner(aggregates.track_latest_readings),
        streams.STREAM_LATEST_READING_SQL,
    ),
    "windows": (
        _write_readings_batch,
        _run_window_volumes,
        streams.STREAM_WINDOW_VOLUME_SQL,
    ),
    "points": (_write_readings_batch, _run_ingestion, MIGRATE_TO_POINTS_SQL),
}


@pytest.mark.parametrize("table", CASES)
def test_stream_matches_batch_with_out_of_order_data_and_crash(
    spark, tmp_path, monkeypatch, table
):
    write_batch, run, sql = CASES[table]
    messages = awkward.messages(Random(2), stored=[])
    monkeypatch.setattr(runner, "MERGE_FACTOR", 2)

    write_batch(tmp_path, 1, messages[:500])
    assert_same_rows(run(spark, tmp_path).toArrow(), run_sql(tmp_path, sql))

    write_batch(tmp_path, 2, messages[500:-12])
    with pytest.MonkeyPatch.context() as patch:
        _crash_after_writing(patch, "/" + table.split("/")[-1])
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run(spark, tmp_path)

    write_batch(tmp_path, 3, messages[-12:])
    expected = run_sql(tmp_path, sql)
    assert expected.num_rows > 0
    assert_same_rows(run(spark, tmp_path).toArrow(), expected)


def test_ingesting_second_source_preserves_existing_points(spark, tmp_path):
    for detector in (1, 2):
        source_path = write_rows(
            tmp_path / f"{detector}.parquet", [(detector, at(0), 5)]
        )
        checkpoint_path = f"{tmp_path}/checkpoint_{detector}"
        points_df = landing.ingest_readings(
            spark, source_path, f"{tmp_path}/points", checkpoint_path
        )
    assert bag(from_points(points_df), "detector_id") == bag([("1",), ("2",)])


def test_table_is_ingested_in_bounded_batches(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/readings")
    store_path = f"{tmp_path}/points"
    table.replace(make_dataframe(spark, make_series_rows(1, range(25))).coalesce(1))
    with pytest.raises(ValueError, match="split_into_files"):
        landing.ingest_readings(spark, table.path, store_path, f"{tmp_path}/checkpoint")

    files_path = landing.split_into_files(
        spark, table.path, f"{tmp_path}/files", rows_per_file=10
    )
    assert (
        landing.split_into_files(spark, table.path, f"{tmp_path}/files", 10)
        == files_path
    )
    points_df = landing.ingest_readings(
        spark, files_path, store_path, f"{tmp_path}/checkpoint", ONE_FILE_PER_BATCH
    )
    assert points_df.count() == 25
    assert len(CommitLog(spark, store_path).latest().parts) == 3


def test_message_arriving_days_late_retracts_jump(spark, tmp_path):
    run = _make_feed_runner(detection.track_jumps)
    _write_feed_batch(
        tmp_path, 1, [(1, 8, at(0), 1, at(0)), (2, 8, at(9000), 20, at(9000))]
    )
    assert bag(run(spark, tmp_path)) == bag([(8, at(9000), 19)])
    _write_feed_batch(tmp_path, 2, [(3, 8, at(3000), 18, at(9001))])
    assert bag(run(spark, tmp_path)) == bag([(8, at(3000), 17)])


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    feed_path = f"{tmp_path}/traffic_feed.parquet"
    output_path = f"{tmp_path}/output"
    _write_feed_batch(tmp_path, 1, [(1, 8, at(0), 1, at(0))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            landing.land_feed,
            spark,
            feed_path,
            output_path,
            TriggerConfig(every=timedelta(seconds=1)),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Stage the file and rename it atomically so the stream never reads a partial file.
            staging_path = write_rows(
                tmp_path / "later.parquet", [(2, 8, at(1), 1, at(1))], MESSAGES_SCHEMA
            )
            Path(staging_path).rename(f"{feed_path}/2.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert bag(future.result(), "message_id") == bag([(1,), (2,)])


def test_correcting_count_to_null_removes_detector_fences(spark, tmp_path):
    run = _make_feed_runner(detection.track_fences)
    _write_feed_batch(
        tmp_path, 1, [(1, 8, at(0), 1, at(0)), (2, 8, at(100), 4, at(100))]
    )
    assert bag(run(spark, tmp_path)) == bag([(8, 1, 3, 3)])
    _write_feed_batch(tmp_path, 2, [(3, 8, at(0), None, at(101))])
    assert bag(run(spark, tmp_path)) == bag([])


def test_late_reading_merges_two_sessions(spark, tmp_path):
    run = _make_feed_runner(sessions.track_sessions)
    _write_feed_batch(tmp_path, 1, [(1, 8, at(9), 1, at(9)), (2, 8, at(11), 1, at(11))])
    assert bag(run(spark, tmp_path)) == bag(
        [(8, at(9), at(9), 1), (8, at(11), at(11), 1)]
    )
    _write_feed_batch(tmp_path, 2, [(3, 8, at(10), None, at(50))])
    assert bag(run(spark, tmp_path)) == bag([(8, at(9), at(11), 3)])


def test_batch_recomputes_only_affected_blocks(spark, tmp_path):
    history = FeedHistory(spark, str(tmp_path), depth=1)
    hourly_messages = [
        (100 * d + hour, d, at(10 + 40 * hour), 1, at(0))
        for d in (1, 2)
        for hour in range(100)
    ]
    with history.absorb(
        make_dataframe(spark, hourly_messages, MESSAGES_SCHEMA), "first"
    ):
        pass
    with history.absorb(
        make_dataframe(spark, [(1, 1, at(2011), 1, at(1))], MESSAGES_SCHEMA), "late"
    ) as revision:
        assert bag(revision.blocks.drop("cell")) == bag([(1, at(2010)), (1, at(2050))])
        assert bag(revision.messages, "message_id") == bag(
            [(149,), (150,), (1,), (151,)]
        )


def test_multi_file_source_is_ingested_without_copying(spark, tmp_path):
    for batch_id, count in enumerate([5, 9, 7]):
        _write_readings_batch(tmp_path, batch_id, [(0, 8, at(0), count, None)])
    with measured(spark) as metrics:
        output_df = streams.ingest_batches(spark, str(tmp_path))
    assert metrics.written == 3
    assert bag(output_df, "detector_id", "points", "count_sum") == bag([("8", 1, 9)])


@pytest.mark.parametrize("table", ["jumps/findings", "fences", "sessions", "windows"])
def test_batch_io_does_not_grow_with_history(spark, tmp_path, table):
    write_batch, run, sql = CASES[table]
    rng, batch_metrics = Random(4), []
    for batch_id in range(6):
        steps = [
            step for step in range(240 * batch_id, 240 * (batch_id + 1)) if step % 9
        ]
        keys = [(detector, step) for detector in range(60) for step in steps]
        keys += [(rng.randrange(60), rng.uniform(0, steps[0])) for _ in range(3)]
        messages = [
            (10**6 * batch_id + n, detector, at(step), rng.randrange(9), at(steps[-1]))
            for n, (detector, step) in enumerate(keys)
        ]
        write_batch(tmp_path, batch_id, messages)
        with measured(spark) as metrics:
            output_df = run(spark, tmp_path)
        batch_metrics.append(metrics)
    assert batch_metrics[-1].read < 1.15 * batch_metrics[2].read
    assert batch_metrics[-1].written < 1.05 * batch_metrics[2].written
    assert_same_rows(output_df.toArrow(), run_sql(tmp_path, sql))
