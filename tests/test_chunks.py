"""Tests that chunked operators match window functions and aggregations for any chunk boundaries."""

from random import Random

import pytest

from flowfence.operators.changes import count_changes, filter_history_outside_fences
from flowfence.operators.detectors import detect_signed
from flowfence.operators.frequencies import value_counts
from flowfence.operators.history import chunked_series, sliced_history, sliced_series
from flowfence.operators.quantiles import nearest_rank_fences
from flowfence.plans import chunks
from flowfence.series import MAX_COUNT_SERIES, READING_SERIES, UNKEYED_SERIES, Series
from flowfence.sources.points import (
    PointMapping,
    deduplicate_and_sort_points,
    greatest_per_point,
)
from tests.support import (
    at,
    bag,
    configured,
    make_dataframe,
    measured,
    make_series_rows,
)

READING_SCHEMA = "detector_id INT, lane STRING, starttime TIMESTAMP_NTZ, vehicle_count SMALLINT, seq BIGINT"
BY_LANE = Series(keys=("detector_id", "lane"), winner=("seq",))


@pytest.fixture(autouse=True)
def tiny_pieces(spark, monkeypatch):
    for name, size in {"PACK_BYTES": 2000, "BLOCK_ROWS": 150, "CHUNK_ROWS": 5}.items():
        monkeypatch.setattr(chunks, name, size)
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        yield


@pytest.fixture(scope="module")
def readings(spark):
    """Build readings skewed to one series, with nulls, fault codes, tied times and duplicates."""
    rng = Random(0)
    ids = [*[1] * 30, *range(2, 12), None]
    counts = [*range(9), -1, 255, 32767, None]
    times = [*map(at, range(400)), *[None] * 10]
    columns = (ids, ["left", "łewy", None], times, counts)
    rows = [(*map(rng.choice, columns), seq) for seq in range(1500)]
    duplicates = [(1, "left", at(7), 40, 2000)] * 400
    return make_dataframe(
        spark, [*rows, *duplicates, (99, "left", at(0), 1, 2001)], READING_SCHEMA
    )


@pytest.mark.parametrize("series", [READING_SERIES, UNKEYED_SERIES, BY_LANE])
def test_chunked_counts_and_histories_match_window_functions(readings, series):
    changes = sliced_history(readings, series, 3)
    chunked = chunked_series(readings, series, 3)
    counts = value_counts(changes.result(), series.keys, "diff")
    assert bag(count_changes(chunked, series, "diff")) == bag(counts)

    fences = nearest_rank_fences(counts, series.keys, "diff")
    expected = (
        changes.attach(fences)
        .where("diff < lower_fence OR diff > upper_fence")
        .result()
    )
    outliers = filter_history_outside_fences(
        chunked.attach(fences), series, "diff", "lower_fence", "upper_fence", 3
    )
    assert outliers.result().dtypes == expected.dtypes
    assert bag(outliers.result()) == bag(expected) != bag([])


def test_already_sliced_rows_can_be_chunked(readings):
    df = readings.drop("lane", "seq")
    actual = detect_signed(
        sliced_series(df, MAX_COUNT_SERIES, lead_in=1), series=MAX_COUNT_SERIES
    )
    assert bag(actual) == bag(detect_signed(df, series=MAX_COUNT_SERIES)) != bag([])


def test_point_deduplication_takes_max_of_each_field(readings):
    mapping = PointMapping(
        tags=("detector_id", "lane"), fields=(("count", "vehicle_count"), ("no", "seq"))
    )
    actual = deduplicate_and_sort_points(readings, mapping)
    expected = greatest_per_point(readings, mapping)
    assert actual.dtypes == expected.dtypes
    assert bag(actual) == bag(expected)


def test_long_series_is_split_into_small_chunks_across_tasks(spark):
    chunked = chunked_series(
        make_dataframe(spark, make_series_rows(1, [1, 2] * 2000)), lead_in=1
    )
    with configured(spark, "spark.sql.adaptive.enabled", "false"), measured(
        spark
    ) as metrics:
        counts = count_changes(chunked, READING_SERIES, "abs_diff").collect()
    assert bag(counts) == bag([(1, None, 0), (1, 1, 3999)])
    assert metrics.shuffled >= 4000 / chunks.CHUNK_ROWS
    assert metrics.largest_task < metrics.shuffled / 3


def test_batch_size_limit_is_restored_after_failure(spark):
    with configured(spark, chunks.BATCH_BYTES_SETTING, "1000"):
        with pytest.raises(KeyError), chunks.limit_batches_by_rows(spark):
            raise KeyError
        assert spark.conf.get(chunks.BATCH_BYTES_SETTING) == "1000"
