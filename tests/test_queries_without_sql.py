"""Test queries with no SQL equivalent against brute force, each other, and injected faults."""

from datetime import timedelta

import numpy as np
import pytest

from meterwatch.queries import cleaning, detectors, reports
from meterwatch.runtime import create_local_df
from meterwatch.schema import PREDICTIONS_SCHEMA, READINGS_SCHEMA, VOTES
from tests import brute_force, samples
from tests.comparing import collect_sorted_by_row_id

POINTS = samples.make_clusters_with_outliers(400, dimensions=25)
POINTS[:, 3] = 0
POINTS[:30] = POINTS[0]
INVALID_VECTORS = [[], [0.5] * 24, [np.nan] * 25, [None] * 25]
FAULT_INTERVAL = 50


def make_estate_rows(
    num_steps: int, buildings: list[str | None], seed: int
) -> list[tuple]:
    """Generate stable readings with all meters spiking every 50th row and some null timestamps."""
    rng, rows = np.random.default_rng(seed), []
    for row_id in range(num_steps * len(buildings)):
        step, building_index = divmod(row_id, len(buildings))
        values = rng.normal(50, 2, 8)
        values[:6] *= 4 if row_id % FAULT_INTERVAL == FAULT_INTERVAL - 1 else 1
        ts = None if row_id % 97 == 0 else samples.START + timedelta(hours=3 * step)
        rows.append((row_id, ts, buildings[building_index], *values))
    return rows


def is_fault(rows):
    return rows["row_id"] % FAULT_INTERVAL == FAULT_INTERVAL - 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    vectors = enumerate(POINTS.tolist() + INVALID_VECTORS)
    new_rows = make_estate_rows(100, ["a", "unseen", None], seed=1)
    for name, rows, schema in [
        ("feature_vectors", vectors, "row_id bigint, features array<double>"),
        (
            "meter_readings",
            make_estate_rows(300, ["a", "A", "b", None, "faulty"], 0),
            READINGS_SCHEMA,
        ),
        ("new_readings", new_rows + new_rows[:20], READINGS_SCHEMA),
        ("scored_history", samples.make_prediction_rows(500), PREDICTIONS_SCHEMA),
    ]:
        create_local_df(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_isolation_forest_queries_use_same_model(spark, folder):
    nodes_df = detectors.isolation_forest_fit(spark, folder)
    scores = collect_sorted_by_row_id(detectors.isolation_forest_score(spark, folder))[
        "isolation_score"
    ]
    np.testing.assert_allclose(
        scores, brute_force.isolation_scores(nodes_df.collect(), POINTS)
    )

    splits = nodes_df.where("feature IS NOT NULL").toArrow().to_pandas()
    split_fractions = splits.groupby("tree_id")["feature"].value_counts(normalize=True)
    expected = (split_fractions.groupby("feature").sum() / 200).nlargest(15)
    ranked = sorted(detectors.top_feature_importance(spark, folder).collect())
    assert [row.feature for row in ranked] == expected.index.tolist()
    assert [row.importance for row in ranked] == pytest.approx(expected.tolist())


@pytest.mark.parametrize(
    "query, least_share",
    [(detectors.nearest_neighbours, 1), (detectors.approx_nearest_neighbours, 0.95)],
)
def test_nearest_neighbours_meet_minimum_recall(spark, folder, query, least_share):
    expected_neighbours, _ = brute_force.find_nearest_neighbours(POINTS, 20)
    edges = query(spark, folder).collect()
    assert len(edges) == 20 * len(POINTS)
    assert (
        np.mean(
            [edge.neighbour_id in expected_neighbours[edge.row_id] for edge in edges]
        )
        >= least_share
    )


@pytest.mark.parametrize(
    "query, error",
    [
        (detectors.local_outlier_factor, 1e-12),
        (detectors.approx_local_outlier_factor, 0.05),
    ],
)
def test_local_outlier_factors_match_brute_force(spark, folder, query, error):
    expected = brute_force.outlier_factors(POINTS, 20)[2]
    np.testing.assert_allclose(
        collect_sorted_by_row_id(query(spark, folder))["lof"], expected, rtol=error
    )


def test_robust_distances_are_consistent_with_saved_parameters(spark, folder):
    params = np.array(sorted(detectors.robust_covariance_fit(spark, folder).collect()))
    offsets = POINTS - params[::25, 4]
    scatter = params[:, 5].reshape(25, 25)
    expected = (offsets @ np.linalg.pinv(scatter) * offsets).sum(axis=1)
    scored = collect_sorted_by_row_id(detectors.robust_covariance_score(spark, folder))
    np.testing.assert_allclose(scored["robust_distance"], expected)
    assert scored["in_sample"].all()


def test_ensemble_votes_match_individual_detectors(spark, folder):
    ensemble = collect_sorted_by_row_id(detectors.ensemble_vote(spark, folder))
    detector_queries = [
        detectors.isolation_forest_score,
        detectors.approx_local_outlier_factor,
        detectors.robust_covariance_score,
    ]
    for vote_col, query in zip(VOTES, detector_queries):
        assert (
            ensemble[vote_col].tolist()
            == collect_sorted_by_row_id(query(spark, folder))[vote_col].tolist()
        )
    assert ensemble["is_anomaly"][-10:].all()


def test_small_table_is_fully_sampled_and_accurately_estimated(spark, folder):
    assert (
        collect_sorted_by_row_id(detectors.fixed_size_sample(spark, folder))[
            "row_id"
        ].size
        == 1_500
    )
    exact, estimated = (
        np.array([row[1:] for row in sorted(query(spark, folder).collect())])
        for query in (cleaning.quantile_bounds, cleaning.approx_quantile_bounds)
    )
    np.testing.assert_allclose(estimated, exact, rtol=0.01)
    for month in detectors.approx_monthly_cutoffs(spark, folder).collect():
        assert month.flagged <= 0.05 * month.records


def test_model_health_flags_high_null_timestamp_rate(spark, folder):
    rows = reports.evaluate_model_health(spark, folder).collect()
    verdicts = {row.criterion: row for row in rows}
    null_ts_count = sum(row[1] is None for row in samples.make_prediction_rows(500))
    assert verdicts["timestamp_quality"].value == pytest.approx(null_ts_count / 5)
    assert (
        verdicts["timestamp_quality"].verdict
        == verdicts["overall"].verdict
        == "needs_attention"
    )
