"""Tests that each query with reference SQL returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import regr_r2

from flowfence.queries import features
from flowfence.queries.by_name import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_REFERENCE_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.fixture(scope="module")
def sessions(spark, small_dir, awkward_dir, empty_dir):
    """Create one session per data directory so concurrent queries have isolated temp views."""
    return {
        data_dir: spark.newSession() for data_dir in (small_dir, awkward_dir, empty_dir)
    }


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_sample_edge_case_and_empty_data(
    sessions, awkward_dir, query, sql
):
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda data_dir: query(sessions[data_dir], data_dir).toArrow(), sessions
        )
        expected = {data_dir: run_sql(data_dir, sql) for data_dir in sessions}
    assert expected[awkward_dir].num_rows > 0
    for data_dir, result in zip(sessions, results):
        assert_same_rows(result, expected[data_dir])


def test_regression_over_history_points_matches_trend_fit(spark, awkward_dir):
    key_cols = "detector_id", "row_no"
    grouped_points = features.history_points(spark, awkward_dir).groupBy(*key_cols)
    regression_df = grouped_points.agg(
        regr_r2("rows_back", "earlier_value").alias("r2")
    )
    trend_fit_df = features.trend_fit(spark, awkward_dir).select(*key_cols, "r2")
    assert_same_rows(regression_df.toArrow(), trend_fit_df.toArrow())
