"""Tests for the registered scalar and table functions, called through Spark SQL."""

import pytest

from flowfence.operators import detectors
from flowfence.sql import (
    create_previous_values_view,
    register_scalar_functions,
    register_table_functions,
)
from tests.support import at, bag, configured, make_dataframe, make_series_rows

BASELINE_COUNTS = [10, 11, 10, 12] * 4


@pytest.fixture(scope="module")
def readings(spark):
    df = make_dataframe(
        spark,
        [
            *make_series_rows(1, [*BASELINE_COUNTS, 30, *BASELINE_COUNTS]),
            (1, at(40), 2),
            *make_series_rows(2, [None]),
        ],
    )
    register_scalar_functions(df)
    register_table_functions(df)
    return df


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ("count_percentile(1, 1)", 30),
        ("count_percentile(1, 75)", None),
        ("count_percentile(2, 0.5)", None),
        ("diff_percentile(1, 0.75)", 2),
        ("count_fences(1)", (7.0, 15.0)),
        ("diff_fences(1)", (-0.5, 3.5)),
        ("diff_fences(1, multiplier => 3).upper_fence", 5.0),
        ("diff_fences(99)", None),
    ],
)
def test_scalar_functions(spark, readings, call, expected):
    assert spark.sql(f"SELECT {call}").first()[0] == expected


@pytest.mark.parametrize(
    "name", ["detect_jumps", "detect_outliers", "detect_anomalies"]
)
def test_table_functions_match_operators_with_default_arguments(spark, readings, name):
    result_df = spark.sql(f"SELECT * FROM {name}(1)")
    assert (
        bag(result_df)
        == bag(getattr(detectors, name)(readings), *result_df.columns)
        != bag([])
    )


def test_trend_fit_accepts_analytic_window_features(spark, readings):
    fits_df = spark.sql("""
        SELECT fit.*
        FROM analytic_window(1) w, LATERAL trend_fit(previous_1, previous_2, previous_3) fit
        WHERE w.vehicle_count = 30
        """)
    assert bag(fits_df) == bag([(-0.5, 7.5, 0.25)])


@pytest.mark.parametrize(
    "query",
    [
        "SELECT count_percentile(id, id / 9), diff_fences(id, id / 9) FROM range(9)",
        "SELECT * FROM range(9) r, LATERAL detect_jumps(r.id, int(r.id))",
        "SELECT * FROM range(9) r, LATERAL detect_outliers(r.id, r.id / 9)",
        "SELECT * FROM range(9) r, LATERAL detect_anomalies(r.id, r.id / 9)",
        "SELECT * FROM range(9) r, LATERAL trend_fit(r.id, 2, 7)",
    ],
)
def test_correlated_calls_avoid_cartesian_and_nested_loop_joins(spark, readings, query):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = spark.sql(f"EXPLAIN {query}").first().plan
    assert "Physical Plan" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_previous_values_view_can_be_replaced(spark):
    for counts in ([1, 2], [7, 8]):
        create_previous_values_view(
            make_dataframe(spark, make_series_rows(1, counts)), "lagged"
        )
        second_row = spark.sql(
            "SELECT previous_count FROM lagged WHERE row_no = 2"
        ).first()
        assert second_row.previous_count == counts[0]
