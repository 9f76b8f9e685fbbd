"""Tests for point store backfills, overwrites and compaction."""

import pytest
from pyspark.sql import types as T
from flowfence.jobs.upkeep import compact_table
from flowfence.schemas import MESSAGES_SCHEMA, POINTS_SCHEMA
from flowfence.sources.points import PointStore, from_points, to_points
from flowfence.sources.tables import read_table
from tests.support import at, bag, make_dataframe, make_series_rows, write_rows


def _make_point(seq, detector_id, step, measurement="traffic", **fields):
    return (seq, measurement, {"detector_id": detector_id}, at(step), fields)


@pytest.fixture
def store(spark, tmp_path):
    counts = [10, 11, 10, 12] * 4 + [30]
    writes = [
        _make_point(step, "7", step, count=count) for step, count in enumerate(counts)
    ]
    writes += [
        _make_point(50, "07", 0, count=1),
        _make_point(51, "7", 0, "supply", volts=12),
    ]
    writes += [
        _make_point(52, "7", 3, "anomalies", diff=-8),
        _make_point(53, "7", 16, "anomalies", diff=1),
    ]
    point_store = PointStore(spark, str(tmp_path / "store"))
    point_store.log.start_from(
        write_rows(tmp_path / "points.parquet", writes, POINTS_SCHEMA)
    )
    return point_store


def test_backfill_keeps_max_count_and_preserves_corrections(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.backfill(make_dataframe(spark, make_series_rows(1, [5, 5, 5])))
    store.write(to_points(make_dataframe(spark, make_series_rows(1, [2]))))
    store.backfill(make_dataframe(spark, make_series_rows(1, [32767, 6, 4])))
    current_df = from_points(store.read())
    assert bag(current_df, "point_time", "vehicle_count") == bag(
        [(at(0), 2), (at(1), 6), (at(2), 5)]
    )


def test_backfill_skips_nulls_and_deduplicates(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    assert store.read().count() == 0
    store.backfill(make_dataframe(spark, []))
    assert store.read().count() == 0
    rows = [
        (1, at(0), -5),
        (1, at(0), -1),
        (1, at(0), None),
        (1, None, 9),
        (None, at(0), 9),
    ]
    for _ in range(2):
        store.backfill(make_dataframe(spark, rows * 2))
        assert bag(from_points(store.read()).drop("write_seq")) == bag(
            [("1", at(0), -1)]
        )


def test_point_key_includes_full_tag_set(spark, tmp_path):
    tag_sets = [None, {}, {"a": None}, {"a": "b"}, {"b": "a"}, {"a": "b", "c": None}]
    keys = [(tags, time) for tags in tag_sets for time in (at(0), at(-(10**8)), None)]
    old_points = [(n, "supply", *key, {"volts": 1}) for n, key in enumerate(keys)]
    new_points = [
        (100 + n, "supply", tags and dict(reversed(tags.items())), time, {"volts": 2})
        for n, (tags, time) in enumerate(keys)
    ]
    store = PointStore(spark, str(tmp_path / "store"))
    store.log.start_from(
        write_rows(
            tmp_path / "points.parquet",
            old_points + new_points + new_points,
            POINTS_SCHEMA,
        )
    )
    assert sorted(map(tuple, store.read().collect())) == new_points


def test_compaction_keeps_only_latest_non_null_field_values(spark, tmp_path):
    writes = [
        _make_point(1, "7", 0, count=1, volts=9),
        _make_point(2, "7", 0, count=2, volts=None),
    ]
    writes += [
        _make_point(3, "7", 0, count=3),
        (4, "supply", None, at(0), {"volts": 5}),
    ]
    store = PointStore(spark, str(tmp_path / "store"))
    store.log.start_from(write_rows(tmp_path / "points.parquet", writes, POINTS_SCHEMA))
    for _ in range(2):
        assert sorted(map(tuple, store.read().collect())) == [
            _make_point(3, "7", 0, count=3, volts=9),
            writes[3],
        ]
        compact_table(spark, store.path)
    assert bag(store.log.read(), "write_seq", "size(field_set)") == bag(
        [(1, 1), (3, 1), (4, 1)]
    )
