"""Tests for the machine learning jobs against brute-force references or holdout data."""

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from flowfence.learning.forecast import forecast_last_day
from flowfence.learning.incidents import learn_incident_scores
from flowfence.learning.next_count import fit_next_count
from flowfence.learning.peers import find_nearest_neighbours
from flowfence.learning.shapes import learn_daily_shapes
from flowfence.queries import learned
from flowfence.queries.definitions import HISTORY_CTE
from flowfence.queries.inputs import load, get_table_path
from flowfence.schemas import VERDICTS_SCHEMA
from flowfence.sources.tables import read_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    bag,
    make_dataframe,
    run_sql,
    make_series_rows,
    write_rows,
)

PLAUSIBLE_READINGS_CTE = """plausible AS (
    SELECT * FROM traffic
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL AND vehicle_count BETWEEN 0 AND 254
)"""
LABELS_CTE = """labels AS (
    SELECT detector_id, starttime, arg_max(is_incident, review_id) AS is_incident
    FROM reading_reviews SEMI JOIN traffic USING (detector_id, starttime)
    WHERE is_incident IS NOT NULL GROUP BY ALL
)"""
HOLDOUT_LABELS_SQL = f"""
WITH {LABELS_CTE} SELECT * FROM labels
WHERE starttime > (SELECT list(starttime ORDER BY starttime)[(7 * count(*) + 9) // 10] FROM labels)
"""


def _area_under_curve(scored: pd.DataFrame) -> float:
    ranks = scored["score"].rank()
    is_positive = scored["is_incident"]
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _compute_normalized_profiles(data_dir) -> dict[int, np.ndarray]:
    sql = f"""
    WITH {PLAUSIBLE_READINGS_CTE} SELECT detector_id, list(mean ORDER BY hour)
    FROM (
        SELECT detector_id, hour(starttime) AS hour, avg(vehicle_count) AS mean
        FROM plausible GROUP BY ALL
    )
    GROUP BY detector_id HAVING count(*) = 24 AND sum(mean) > 0"""
    return {
        key: np.divide(hourly_means, sum(hourly_means))
        for key, hourly_means in zip(*run_sql(data_dir, sql).to_pydict().values())
    }


def test_incident_scores_meet_auc_threshold_on_holdout(spark, medium_dir):
    scored = learned.learn_incident_scores(spark, medium_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_sql(medium_dir, HOLDOUT_LABELS_SQL)
    )
    assert _area_under_curve(scored.to_pandas()) >= 0.9


def test_holdout_labels_do_not_leak_into_incident_model(spark, awkward_dir, tmp_path):
    scored = learned.learn_incident_scores(spark, awkward_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_sql(awkward_dir, HOLDOUT_LABELS_SQL)
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())

    holdout_start = min(scored["starttime"].to_pylist())
    flipped_reviews = [
        (
            review_id,
            detector_id,
            time,
            label if label is None or time < holdout_start else not label,
        )
        for review_id, detector_id, time, label in load(
            spark, awkward_dir, "reading_reviews"
        ).collect()
    ]
    reviews_path = write_rows(
        tmp_path / "flipped.parquet", flipped_reviews, VERDICTS_SCHEMA
    )
    rescored_df = learn_incident_scores(
        spark,
        get_table_path(awkward_dir, "traffic"),
        reviews_path,
        str(tmp_path / "model"),
    )
    assert_same_rows(
        rescored_df.drop("is_incident").toArrow(), scored.drop_columns("is_incident")
    )


def test_unsupervised_scores_detect_incidents(spark, medium_dir):
    scores = learned.learn_unlabelled_scores(spark, medium_dir).toArrow().to_pandas()
    labels = run_sql(medium_dir, f"WITH {LABELS_CTE} SELECT * FROM labels").to_pandas()
    assert _area_under_curve(scores.merge(labels)) >= 0.85
    assert 0.003 < (scores["score"] >= 2).mean() < 0.012


def test_every_change_has_finite_anomaly_score(spark, awkward_dir):
    scores = learned.learn_unlabelled_scores(spark, awkward_dir).toArrow()
    changes_sql = "SELECT detector_id, starttime, vehicle_count, diff FROM history WHERE diff NOT NULL"
    assert_same_rows(
        scores.drop_columns("score"),
        run_sql(awkward_dir, f"WITH {HISTORY_CTE} {changes_sql}"),
    )
    assert all(0 <= score < 10 for score in scores["score"].to_pylist())


def test_next_count_model_matches_least_squares_rmse(spark, tmp_path):
    rows = awkward.readings(Random(8))
    patterns = {
        -1: [254] * 200,
        -2: [0, 1] * 100,
        -3: list(range(200)),
        -4: [3, 200, 41] * 70,
        -5: [7] * 199 + [250],
        -6: [0, 254] * 1500 + [1, 254, 0, 9],
        -8: [1, 2] * 51,
    }
    rows += [
        row for key, counts in patterns.items() for row in make_series_rows(key, counts)
    ]
    write_rows(tmp_path / "traffic.parquet", rows)
    range_filter = " AND ".join(
        f"{c} BETWEEN 0 AND 254" for c in ("vehicle_count", "p1", "p2", "p3")
    )
    columns = "detector_id, 1, p1, p2, p3, vehicle_count"
    sql = f"WITH {HISTORY_CTE} SELECT {columns} FROM history WHERE {range_filter}"
    groups = run_sql(tmp_path, sql).to_pandas().groupby("detector_id")
    examples = {
        key: group.to_numpy(float)[:, 1:] for key, group in groups if len(group) >= 100
    }

    models = fit_next_count(make_dataframe(spark, rows)).collect()
    assert sorted(model.detector_id for model in models) == sorted(examples)
    for key, num_examples, *coefficients, rmse in models:
        x, y = examples[key][:, :-1], examples[key][:, -1]
        optimal_rmse = np.sqrt(np.mean((x @ np.linalg.lstsq(x, y)[0] - y) ** 2))
        assert num_examples == len(y)
        assert rmse == (
            0 if optimal_rmse < 1e-4 else pytest.approx(optimal_rmse, rel=1e-6)
        )
        assert np.sqrt(np.mean((x @ coefficients - y) ** 2)) == pytest.approx(
            optimal_rmse, abs=1e-6
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "medium_dir"])
def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    baseline = run_sql(
        data_dir,
        f"""
        WITH {PLAUSIBLE_READINGS_CTE},
        split AS (
            SELECT *, hour(starttime) AS h, starttime::DATE = max(starttime::DATE) OVER () AS tested
            FROM plausible
        ),
        overall AS (
            SELECT detector_id, avg(vehicle_count) AS mean
            FROM split WHERE NOT tested GROUP BY ALL HAVING count(*) >= 960
        ),
        hourly AS (
            SELECT detector_id, h, avg(vehicle_count) AS mean
            FROM split WHERE NOT tested GROUP BY ALL
        )
        SELECT detector_id, date_trunc('hour', starttime) AS hour_start,
            avg(vehicle_count) AS actual,
            coalesce(hourly.mean, overall.mean) AS forecast
        FROM split JOIN overall USING (detector_id) LEFT JOIN hourly USING (detector_id, h)
        WHERE tested GROUP BY ALL
        """,
    )
    forecasts = learned.forecast_hourly_counts(spark, data_dir).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"), baseline.drop_columns("forecast")
    )

    def sum_absolute_errors(table):
        return np.abs(table["actual"].to_numpy() - table["forecast"].to_numpy()).sum()

    assert sum_absolute_errors(forecasts) <= 1.1 * sum_absolute_errors(baseline)


def test_holdout_day_does_not_leak_into_forecast(spark):
    training_rows = [(1, at(step / 30), step % 7) for step in range(960)]

    def run_forecast(holdout_value):
        rows = training_rows + [
            (1, at(960), holdout_value),
            (1, at(1400), holdout_value),
        ]
        return bag(
            forecast_last_day(make_dataframe(spark, rows)), "hour_start", "forecast"
        )

    assert run_forecast(0) == run_forecast(200)
    assert len(run_forecast(0)) == 2


def test_clustering_is_near_optimal(spark, tmp_path):
    rng = Random(9)
    hourly_counts = [
        [rng.randint(0, 9) + 40 * (hour == key % 5) for hour in range(24)]
        for key in range(7)
    ]
    hourly_counts += [hourly_counts[0], [0] * 24, [1] * 23]
    rows = [
        (key, at(40 * hour), n)
        for key, counts in enumerate(hourly_counts)
        for hour, n in enumerate(counts)
    ]
    source = write_rows(
        tmp_path / "traffic.parquet", [*rows, (0, at(0), 255), (None, at(0), 1)]
    )
    profiles = _compute_normalized_profiles(tmp_path)
    clustered_df = learn_daily_shapes(spark, source, str(tmp_path / "means"))
    members = clustered_df.orderBy("detector_id").toPandas()
    assert list(members["detector_id"]) == sorted(profiles) == list(range(8))
    assert members["cluster_id"][7] == members["cluster_id"][0]

    centroids = {
        row.cluster_id: row.mean_shape
        for row in read_table(spark, str(tmp_path / "means")).collect()
    }
    points = np.array([profiles[key] for key in range(8)])
    assert len(centroids) <= 4
    for cluster_id, cluster in members.groupby("cluster_id"):
        assert cluster_id == cluster["detector_id"].min()
        np.testing.assert_allclose(
            centroids[cluster_id], points[cluster.index].mean(axis=0)
        )
        distances = np.linalg.norm(
            points[cluster.index] - centroids[cluster_id], axis=1
        )
        np.testing.assert_allclose(cluster["distance"], distances, atol=1e-12)

    def compute_inertia(assignment):
        return sum(
            points[assignment == c].var(axis=0).sum() * (assignment == c).sum()
            for c in set(assignment)
        )

    min_inertia = min(
        compute_inertia(np.array([0, *rest, 0])) for rest in product(range(4), repeat=6)
    )
    assert (members["distance"] ** 2).sum() <= min_inertia + compute_inertia(
        np.zeros(8)
    ) / 10


def _compute_peer_precision(
    peers: pd.DataFrame, profiles: dict[int, np.ndarray]
) -> float:
    points = np.array(list(profiles.values()))
    k = min(3, len(profiles) - 1)
    assert len(peers) == k * len(profiles)
    true_positives = 0
    for key, neighbours in peers.sort_values("place").groupby("detector_id"):
        assert list(neighbours["place"]) == list(range(1, k + 1))
        assert len({key, *neighbours["peer_id"]}) == k + 1
        ranking = list(zip(neighbours["distance"], neighbours["peer_id"]))
        assert ranking == sorted(ranking)
        true_distances = [
            np.linalg.norm(profiles[key] - profiles[peer_id])
            for peer_id in neighbours["peer_id"]
        ]
        np.testing.assert_allclose(neighbours["distance"], true_distances, atol=1e-12)
        kth_distance = np.sort(np.linalg.norm(points - profiles[key], axis=1))[k]
        true_positives += (neighbours["distance"] <= kth_distance + 1e-12).sum()
    return true_positives / len(peers)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_nearest_neighbour_precision_on_stored_detectors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    peers = learned.approx_similar_detectors(spark, data_dir).toPandas()
    assert (
        _compute_peer_precision(peers, _compute_normalized_profiles(Path(data_dir)))
        >= 0.95
    )


def test_nearest_neighbour_precision_on_noisy_and_duplicate_profiles(spark):
    rng = np.random.default_rng(10)
    patterns = rng.random((4, 24))[rng.integers(4, size=2400)]
    points = patterns + rng.normal(0, 0.05, patterns.shape)
    points[::3] = points[0]
    profiles = dict(enumerate(points))
    profiles_df = make_dataframe(
        spark,
        [(key, list(profile)) for key, profile in profiles.items()],
        "detector_id BIGINT, shape ARRAY<DOUBLE>",
    )
    assert (
        _compute_peer_precision(
            find_nearest_neighbours(profiles_df).toPandas(), profiles
        )
        >= 0.95
    )


def test_two_detectors_have_one_neighbour_each(spark):
    profiles_df = make_dataframe(
        spark,
        [(1, [0.0, 1.0]), (2, [0.0, 0.5])],
        "detector_id BIGINT, shape ARRAY<DOUBLE>",
    )
    assert bag(find_nearest_neighbours(profiles_df)) == bag(
        [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    )
