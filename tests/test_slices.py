"""Tests that slicing series distributes skewed data evenly without changing results."""

from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowfence.operators.history import with_history
from flowfence.plans.slices import SLICE_COL, split_into_slices
from flowfence.series import MAX_COUNT_SERIES, Series
from tests.support import at, bag, make_dataframe

NUM_ROWS = 60_000


def _generate_readings(spark, detector_expr: str, seconds_expr: str, count_expr: str):
    return spark.range(NUM_ROWS).selectExpr(
        f"{detector_expr} AS detector_id",
        f"TIMESTAMP_NTZ '2025-03-09' + ({seconds_expr}) * INTERVAL 1 SECOND AS starttime",
        f"smallint({count_expr}) AS vehicle_count",
    )


def _random_rows(rng, distinct_times: int) -> list[tuple]:
    return [
        (
            rng.choice([1, 1, 1, 2, 2, rng.randint(3, 40), None]),
            at(rng.randrange(distinct_times)) if rng.random() < 0.98 else None,
            rng.choice([None, 0, 0, 1, rng.randint(-5, 50)]),
        )
        for _ in range(2500)
    ]


def _brute_force_history(rows: list[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if None not in row[:2]]
    valid_rows.sort(key=lambda row: (*row[:2], row[2] is None, row[2] or 0))
    expected = []
    for _, series in groupby(valid_rows, key=lambda row: row[0]):
        lag_values = [None] * 3
        for row_no, row in enumerate(series, start=1):
            expected.append((*row, row_no, *lag_values))
            lag_values = [row[2], *lag_values[:2]]
    return expected


def _compute_history(spark, rows: list[tuple], series: Series):
    history_df = with_history(
        make_dataframe(spark, rows), series, depth=3, numbered=True
    )
    lag_cols = ("previous_1", "previous_2", "previous_3")
    return bag(
        history_df, "detector_id", "starttime", "vehicle_count", "row_no", *lag_cols
    )


@pytest.mark.parametrize("distinct_times", [1, 150, 10_000])
@settings(max_examples=2, deadline=None, database=None)
@given(random=st.randoms(use_true_random=True))
def test_history_matches_brute_force(spark, distinct_times, random):
    rows = _random_rows(random, distinct_times)
    assert _compute_history(spark, rows, Series()) == bag(_brute_force_history(rows))


@pytest.mark.parametrize("distinct_times", [1, 150, 700])
@settings(max_examples=2, deadline=None, database=None)
@given(random=st.randoms(use_true_random=True))
def test_history_deduplicated_by_max_count_matches_brute_force(
    spark, distinct_times, random
):
    rows = _random_rows(random, distinct_times)
    max_row_by_key = {
        row[:2]: row for row in sorted(row for row in rows if None not in row)
    }
    assert _compute_history(spark, rows, MAX_COUNT_SERIES) == bag(
        _brute_force_history(list(max_row_by_key.values()))
    )


@pytest.mark.parametrize(
    ("detector", "second", "count"),
    [
        pytest.param(
            "IF(id % 3 = 0, 7, id % 500)", "id", "id % 11", id="busy detector"
        ),
        pytest.param(
            "IF(id % 3 = 0, NULL, id % 500)", "id", "id % 11", id="busy null id"
        ),
        pytest.param(
            "7L", "IF(id % 3 = 0, id / 1e6, id * 100)", "id % 11", id="burst in time"
        ),
        pytest.param("7L", "IF(id % 3 = 0, 5, id)", "0", id="identical rows"),
    ],
)
def test_slice_size_is_bounded_for_skewed_data(spark, detector, second, count):
    readings_df = _generate_readings(spark, detector, second, count)
    sliced = split_into_slices(
        readings_df, ["detector_id"], ["starttime", "vehicle_count"], lead_in=3
    )
    sizes_df = sliced.rows.groupBy("detector_id", SLICE_COL).count()
    max_slice_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_slice_rows < NUM_ROWS / 20
    assert NUM_ROWS <= total_rows < 1.1 * NUM_ROWS
    assert sliced.result().count() == NUM_ROWS


def test_duplicates_are_numbered_deterministically_after_shuffle_output_loss(spark):
    skewed_df = _generate_readings(
        spark, "7L", "IF(id % 3 = 0, 5, id)", "0"
    ).repartition(5)
    numbered_df = with_history(skewed_df, numbered=True).select(
        "row_no", "starttime", "previous_time"
    )
    initial_rows = numbered_df.collect()
    assert sorted(row.row_no for row in initial_rows) == list(range(1, NUM_ROWS + 1))

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert bag(numbered_df) == bag(initial_rows)


def test_running_totals_carry_across_slices(spark):
    amounts = [None] * 200 + [(i * 37) % 101 - 50 for i in range(800)] + [None] * 200
    df = make_dataframe(spark, list(enumerate(amounts)), "place BIGINT, amount BIGINT")
    sliced = split_into_slices(df, [], ["place"])
    assert sliced.cuts.most_marks > 10

    def accumulate_amounts(agg_func):
        return accumulate(
            amounts,
            lambda acc, x: (
                x if acc is None else acc if x is None else agg_func((acc, x))
            ),
        )

    totals = sliced.running_sums(total=col("amount")).running_maxima(peak=col("amount"))
    expected = zip(
        range(len(amounts)), accumulate_amounts(sum), accumulate_amounts(max)
    )
    assert bag(totals.result(), "place", "total", "peak") == bag(expected)


def test_series_supports_custom_key_time_and_value_columns(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 'north', 'süd') AS road",
        "int(id % 3) AS lane",
        "timestamp_seconds(id) AS seen",
        "id * id AS total",
    )
    history_df = with_history(
        df, Series(keys=("road", "lane"), time="seen", value="total")
    )
    expected = [(n * n, n * n - (n - 6) ** 2 if n >= 6 else None) for n in range(3000)]
    assert bag(history_df, "total", "diff") == bag(expected)
