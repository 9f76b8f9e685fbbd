"""Tests for the iterative operators against brute-force reference implementations."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from flowfence.operators.frequencies import value_counts
from flowfence.operators.levels import detect_level_shifts
from flowfence.operators.links import group_linked_detectors
from flowfence.operators.quantiles import rounded_fences, trim_fences
from flowfence.plans.components import connected_components
from tests.support import at, bag, make_dataframe, make_series_rows

OBSERVATION_SCHEMA = "checked_detector_id BIGINT, measurement_start_time TIMESTAMP_NTZ, is_potential BOOLEAN"


def _sum_squared_errors(values: list[int]) -> Fraction:
    return sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))


def _reference_segments(
    values: list[int], depth: int, shortest: int
) -> list[list[int]]:
    split_points = range(shortest, len(values) - shortest + 1)
    if depth and split_points:
        cost, best_split = min(
            (_sum_squared_errors(values[:i]) + _sum_squared_errors(values[i:]), i)
            for i in split_points
        )
        if cost < _sum_squared_errors(values) * Fraction(9, 10):
            return [
                segment
                for part in (values[:best_split], values[best_split:])
                for segment in _reference_segments(part, depth - 1, shortest)
            ]
    return [values]


def test_level_shifts(spark, monkeypatch):
    monkeypatch.setattr("flowfence.operators.levels.BAND_ROWS", 16)
    rng = Random(5)
    series = [[5] * 30, [1] * 4 + [9] * 4 + [1] * 4, [0] * 3 + [254] * 4]
    for max_length in [6] * 60 + [90] * 3:
        levels = [
            (rng.randint(0, 5), rng.randint(1, max_length))
            for _ in range(rng.randint(1, 20))
        ]
        series.append(
            [level + rng.randint(0, 1) for level, size in levels for _ in range(size)]
        )
    rows = [
        row
        for key, values in enumerate(series)
        for row in make_series_rows(key, values)
    ]
    rows += [
        (0, at(2), 255),
        (0, at(3), -1),
        (0, at(4), None),
        (0, None, 9),
        (None, at(0), 9),
    ]

    expected = []
    for key, values in enumerate(series):
        start = 0
        for segment_no, segment in enumerate(
            _reference_segments(values, depth=4, shortest=4), start=1
        ):
            expected.append(
                (key, segment_no, at(start), len(segment), sum(segment) / len(segment))
            )
            start += len(segment)
    assert bag(detect_level_shifts(make_dataframe(spark, rows), shortest=4)) == bag(
        expected
    )


def test_trimmed_fences(spark):
    rng = Random(6)
    series = [
        [int(rng.paretovariate(0.6)) % 30000 for _ in range(size)]
        for size in range(1, 120)
    ]
    rows = [
        row
        for key, values in enumerate(series)
        for row in make_series_rows(key, values)
    ]

    expected = []
    for key, values in enumerate(series):
        inliers, iterations = np.array(values), 0
        while True:
            q1, q3 = np.rint(np.quantile(inliers, [0.25, 0.75]))
            upper_fence = q3 + 1.5 * (q3 - q1)
            if inliers.max() <= upper_fence:
                break
            inliers = inliers[inliers <= upper_fence]
            iterations = iterations + 1
        expected.append(
            (key, iterations, upper_fence, len(inliers), len(values) - len(inliers))
        )
    assert max(row[1] for row in expected) > 4

    key_columns = ["detector_id"]
    fences_df = rounded_fences(
        value_counts(make_dataframe(spark, rows), key_columns, "vehicle_count"),
        key_columns,
        "vehicle_count",
    )
    assert bag(trim_fences(fences_df, key_columns)) == bag(expected)


def test_connected_components_on_long_chain(spark):
    nodes = Random(7).sample(range(-150, 150), 300)
    edges = [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (950, 950)]
    roots_df = connected_components(make_dataframe(spark, edges, "a BIGINT, b BIGINT"))
    assert bag(roots_df) == bag(
        [(node, -150) for node in range(-149, 150)] + [(901, 900)]
    )


@pytest.mark.parametrize(("detectors", "instants"), [(200, 60), (60, 200)])
def test_linked_groups(spark, detectors, instants):
    rng = Random(detectors)
    rows = [
        (rng.randrange(detectors), at(rng.randrange(instants)), None)
        for _ in range(300)
    ]
    potential_rows = [
        (detector_id, at(step), True) for detector_id in (1, 2) for step in (-1, -2)
    ]
    rows += [*rows[:50], *potential_rows, (999, None, None)]

    confirmed_times = {
        d: {
            t
            for other_id, t, is_potential in rows
            if other_id == d and t and not is_potential
        }
        for d, _, _ in rows
    }
    groups = {detector_id: {detector_id} for detector_id in confirmed_times}
    for a, b in combinations(confirmed_times, 2):
        if len(confirmed_times[a] & confirmed_times[b]) >= 2:
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))
    assert max(map(len, groups.values())) > 2
    expected = [
        (detector_id, min(group), len(group)) for detector_id, group in groups.items()
    ]
    assert bag(
        group_linked_detectors(make_dataframe(spark, rows, OBSERVATION_SCHEMA))
    ) == bag(expected)


def test_network_wide_events_and_noisy_detectors_do_not_cause_join_explosion(spark):
    """A self-join on timestamp or detector would produce hundreds of millions of rows here."""
    network_wide_df = spark.range(100_000).selectExpr(
        "id div 2 AS detector", "id % 2 AS second"
    )
    noisy_df = spark.range(100_000).selectExpr(
        "-1 - id % 2 AS detector", "10 + id div 2 AS second"
    )
    dense_df = spark.range(600**2).selectExpr(
        "-10 - id % 600 AS detector", "-1 - id div 600 AS second"
    )
    findings_df = (
        network_wide_df.union(noisy_df)
        .union(dense_df)
        .selectExpr(
            "detector AS checked_detector_id",
            "TIMESTAMP_NTZ '2025-03-09' + second * INTERVAL 1 SECOND AS measurement_start_time",
            "false AS is_potential",
        )
    )
    groups_df = (
        group_linked_detectors(findings_df).groupBy("group_id", "group_size").count()
    )
    assert bag(groups_df) == bag([(0, 50_000, 50_000), (-2, 2, 2), (-609, 600, 600)])
