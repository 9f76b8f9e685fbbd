"""Boundary tests for the detection rules, checked against hand-computed values."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import count, expr, rand

from flowfence.operators import detectors, quantiles
from flowfence.operators.frequencies import value_counts
from flowfence.operators.history import (
    non_negative_changes,
    sliced_history,
    with_history,
    with_trend,
)
from flowfence.series import MAX_COUNT_SERIES, Limits, Series
from tests.support import at, bag, make_dataframe, make_series_rows

BASELINE_COUNTS = [10, 11, 10, 12] * 4
KEY_COLUMNS = ["detector_id"]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        *make_series_rows(1, [*BASELINE_COUNTS, 30]),
        *make_series_rows(2, BASELINE_COUNTS),
        (2, at(17), 30),
        *make_series_rows(3, [*BASELINE_COUNTS, 12, 12, 30]),
        *make_series_rows(4, [*BASELINE_COUNTS, 13, 14, 40]),
        *make_series_rows(5, [*BASELINE_COUNTS, 0]),
        *make_series_rows(6, [10, 30, *BASELINE_COUNTS]),
        *make_series_rows(7, [7]),
        *make_series_rows(8, [5] * 5),
        *make_series_rows(9, [*BASELINE_COUNTS, 30] * 100),
    ]
    return make_dataframe(spark, rows)


# In detector 9 a rise of 18 occurs 100 times and a drop of 20 occurs 99 times.
RISES = [(9, at(step)) for step in range(16, 1700, 17)]
DROPS = [(9, at(step)) for step in range(17, 1700, 17)]
SPIKES = [(1, at(16)), (2, at(17)), (3, at(18)), (4, at(18)), (6, at(1))]
OUTLIERS = [*SPIKES, (5, at(16)), (6, at(2)), *RISES, *DROPS]


def test_detect_anomalies(readings):
    findings_df = detectors.detect_anomalies(readings)
    columns = (
        "detector_id",
        "starttime",
        "abs_diff",
        "r2",
        "is_potential",
        "gap_micros",
    )
    assert bag(findings_df, *columns) == bag(
        [
            (1, at(16), 18, 0.25, None, None),
            (2, at(17), 18, 0.25, True, 180_000_000),
            (5, at(16), 12, 0.25, None, None),
            *[(*drop, 20, 75 / 91, None, None) for drop in DROPS],
        ]
    )


def test_limits_are_exclusive(readings):
    def count_findings(**limits):
        findings_df = detectors.detect_anomalies(readings, Limits(**limits))
        return tuple(findings_df.agg(count("*"), count("is_potential")).first())

    assert count_findings(frequency_limit=101) == (202, 1)
    assert count_findings(
        frequency_limit=99, gap_limit=timedelta(seconds=180, microseconds=1)
    ) == (3, 0)
    assert count_findings(r2_limit=0.25) == (0, 0)
    assert count_findings(multiplier=16) == (99, 0)


def test_verdicts_identify_deciding_rule(readings):
    verdicts = bag(detectors.explain_candidates(readings), "detector_id", "verdict")
    assert verdicts == {
        (1, "confirmed"): 1,
        (2, "potential"): 1,
        (3, "flat"): 1,
        (4, "trend"): 1,
        (5, "confirmed"): 1,
        (6, "short"): 2,
        (9, "frequent"): 100,
        (9, "confirmed"): 99,
    }


def test_findings_are_independent_of_row_order_offset_and_other_detectors(readings):
    perturbed_df = readings.where("detector_id % 2 = 1").orderBy(rand(1))
    perturbed_df = perturbed_df.withColumn(
        "vehicle_count", expr("smallint(vehicle_count - 1000)")
    )
    expected_df = detectors.detect_anomalies(readings).where("detector_id % 2 = 1")
    columns = ("detector_id", "starttime", "abs_diff", "r2")
    assert bag(detectors.detect_anomalies(perturbed_df), *columns) == bag(
        expected_df, *columns
    )


def test_unkeyed_series_is_treated_as_single_detector(readings):
    unkeyed_df = readings.where("detector_id = 9").drop("detector_id")
    findings_df = detectors.detect_anomalies(unkeyed_df, series=Series(keys=()))
    assert bag(findings_df, "9", "starttime") == bag(DROPS)


def test_detect_jumps_flags_only_increases(readings):
    assert bag(detectors.detect_jumps(readings), "detector_id", "starttime") == bag(
        SPIKES + RISES
    )
    assert bag(detectors.detect_jumps(readings, 20), "detector_id", "diff") == bag(
        [(4, 26)]
    )


def test_detect_outliers_labels_both_tails(readings):
    labelled = bag(
        detectors.detect_outliers(readings), "detector_id", "starttime", "label"
    )
    low_outliers = [(8, at(step), "NEGATIVE") for step in range(1, 5)]
    assert labelled == bag([(*row, "POSITIVE") for row in OUTLIERS] + low_outliers)


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        pytest.param(1000, OUTLIERS, id="all rare"),
        pytest.param(
            99, [row for row in OUTLIERS if row not in RISES], id="limit is inclusive"
        ),
        pytest.param(98, OUTLIERS, id="waived where nothing is rare"),
    ],
)
def test_signed_outliers(readings, limit, expected):
    findings_df = detectors.detect_signed(readings, limit, series=MAX_COUNT_SERIES)
    assert bag(findings_df, "detector_id", "starttime") == bag(expected)


def test_absolute_and_signed_fences(readings):
    columns = ("detector_id", "lower_fence", "upper_fence")
    absolute_fences_df = detectors.compute_change_fences(sliced_history(readings))
    assert bag(absolute_fences_df, *columns) == bag(
        [(8, 0, 0)] + [(d, -0.5, 3.5) for d in (1, 2, 3, 4, 5, 6, 9)]
    )
    signed_fences_df = quantiles.nearest_rank_fences(
        value_counts(with_history(readings), KEY_COLUMNS, "diff"), KEY_COLUMNS, "diff"
    )
    baseline_fences = [(d, -5.5, 6.5) for d in (1, 2, 3, 4, 9)]
    assert bag(signed_fences_df, *columns) == bag(
        [*baseline_fences, (5, -6.5, 5.5), (6, -8, 8), (8, 0, 0)]
    )


@pytest.mark.parametrize(
    ("percentiles", "expected"),
    [
        (quantiles.rounded_percentiles, [(2, 2), (2, 4), (2, 3), (20, 40), (7, 7)]),
        (
            quantiles.nearest_rank_percentiles,
            [(1, 2), (2, 3), (1, 3), (10, 40), (None, 7)],
        ),
    ],
)
def test_quartiles(spark, percentiles, expected):
    samples = [[1, 2, 3], [2, 3, 4], [1, 2, 3, 4], [10, 20, 30, 40, 50], [7]]
    rows = [
        row
        for key, values in enumerate(samples)
        for row in make_series_rows(key, values)
    ]
    counts_df = value_counts(make_dataframe(spark, rows), KEY_COLUMNS, "vehicle_count")
    assert bag(percentiles(counts_df, KEY_COLUMNS, "vehicle_count", [25, 75])) == bag(
        (key, pct, value)
        for key, quartiles in enumerate(expected)
        for pct, value in zip([25, 75], quartiles)
    )


def test_trend_fit(spark):
    expected_fits = [
        (12, 10, 11, -0.5, 7.5, 0.25),
        (14, 13, 12, -1, 15, 1),
        (3, 32767, 3, 0, 2, 0),
        (5, 7, None, 0.5, -1.5, 1),
        (5, None, 7, 1, -4, 1),
        (5, 5, 5, None, None, None),
        (5, None, None, None, None, None),
    ]
    history_df = make_dataframe(
        spark,
        expected_fits,
        "previous_1 SMALLINT, previous_2 SMALLINT, previous_3 SMALLINT",
    )
    assert bag(with_trend(history_df)) == bag(expected_fits)


def test_null_count_propagates_for_readings_but_is_skipped_for_points(spark):
    df = make_dataframe(spark, make_series_rows(1, [1, None, 4, 6]))
    assert bag(with_history(df), "diff") == bag([(None,)] * 3 + [(2,)])
    assert bag(with_history(df, MAX_COUNT_SERIES), "diff") == bag([(None,), (3,), (2,)])


def test_negative_changes_are_filtered_not_clamped(spark):
    changes_df = non_negative_changes(
        make_dataframe(spark, make_series_rows(1, [5, 3, 3, 7]))
    )
    assert bag(changes_df, "diff") == bag([(0,), (4,)])


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="three readings"):
        Limits(history=2)
    with pytest.raises(ValueError, match="between 0 and 1"):
        Limits(r2_limit=90)
    with pytest.raises(ValueError, match="plain column name"):
        Series(value="vehicle count")
