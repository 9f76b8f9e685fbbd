"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from flowfence.operators.sketches import (
    approx_common_values,
    approx_coverage,
    approx_fences,
)
from flowfence.queries import points, quality, statistics
from flowfence.queries.definitions import HISTORY_CTE
from tests.support import bag, make_dataframe, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quartiles(estimates_df, series: dict) -> None:
    rows = estimates_df.collect()
    assert Counter(row[0] for row in rows) == Counter(series.keys())
    for key, total, q1, q3, upper_fence in rows:
        values = sorted(series[key])
        assert total == len(values)
        assert q1 <= q3 and upper_fence == q3 + 1.5 * (q3 - q1)
        for quartile, fraction in ((q1, 0.25), (q3, 0.75)):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            tolerance = 0.01 * total + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * total <= max_rank + tolerance
            )


def _assert_frequent_items(estimates_df, exact_counts: Counter) -> None:
    totals = Counter()
    for (key, _), occurrences in exact_counts.items():
        totals[key] += occurrences
    rows = estimates_df.collect()
    estimated_counts = {(key, value): occurrences for key, value, occurrences in rows}
    assert len(estimated_counts) == len(rows)
    assert {
        item for item, n in exact_counts.items() if n >= 0.01 * totals[item[0]]
    } <= estimated_counts.keys()
    for item, occurrences in estimated_counts.items():
        assert (
            abs(occurrences - exact_counts[item])
            <= 0.005 * totals[item[0]]
            <= exact_counts[item]
        )


def test_approx_diff_fences_within_error_bounds(spark, data_dir):
    sql = f"""
    WITH {HISTORY_CTE}
    SELECT detector_id, list(abs_diff) FROM history WHERE abs_diff IS NOT NULL GROUP BY ALL"""
    series = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
    _assert_quartiles(statistics.approx_diff_fences(spark, data_dir), series)


def test_approx_common_diffs_within_error_bounds(spark, data_dir):
    exact_rows = run_sql(data_dir, points.SIGNED_DIFF_FREQUENCY_SQL).to_pylist()
    exact_counts = Counter(
        {(row["detector_id"], row["diff"]): row["occurrences"] for row in exact_rows}
    )
    _assert_frequent_items(points.approx_common_diffs(spark, data_dir), exact_counts)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(4)
    values = [rng.randrange(10**9) for _ in range(90_000)]
    values += [-1] * 7000 + [-2] * 1000 + [-3] * 999 + [-4] * 502 + [-5] * 499
    rng.shuffle(values)
    df = make_dataframe(
        spark, [(1, value) for value in values], "key BIGINT, value BIGINT"
    )
    _assert_frequent_items(
        approx_common_values(df, ["key"], "value"), bag((1, v) for v in values)
    )
    _assert_quartiles(approx_fences(df, ["key"], "value"), {1: values})


def test_approx_coverage_within_error_bounds(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        """
        SELECT grain, date_trunc(grain, starttime)::TIMESTAMP, count(*),
            count(DISTINCT detector_id), count(DISTINCT (detector_id, starttime))
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM traffic)
        WHERE detector_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL
        """,
    )
    exact_rows = sorted(zip(*exact_table.to_pydict().values()))
    estimates = sorted(map(tuple, quality.approx_coverage(spark, data_dir).collect()))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.1, abs=2)


def test_approx_coverage_for_high_cardinality_hour(spark):
    readings_df = spark.range(600_000).selectExpr(
        "id % 100000 AS detector_id",
        "TIMESTAMP_NTZ '2025-03-09' + id % 3 * INTERVAL 1 SECOND AS starttime",
    )
    for row in approx_coverage(readings_df).collect():
        assert (row.detectors, row.readings) == pytest.approx(
            (100_000, 300_000), rel=0.05
        )
