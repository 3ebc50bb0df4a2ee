from dataclasses import replace

import numpy as np
import pytest

from meterwatch.detectors.robust_covariance import RobustCovariance, chi_square_quantile
from meterwatch.operators.sampling import fixed_size_sample
from meterwatch.settings import DEFAULTS
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_by_row_id


def mahalanobis(points, ellipsoid):
    offsets = points - ellipsoid.centre
    return ((offsets @ np.linalg.pinv(ellipsoid.scatter, 1e-10)) * offsets).sum(axis=1)


def log_determinant(points):
    return np.linalg.slogdet(np.cov(points.T, bias=True))[1]


@pytest.mark.parametrize(
    "probability, degrees, expected",
    [
        (0.5, 1, 0.454936),
        (0.5, 25, 24.336587),
        (0.975, 25, 40.646469),
        (0.975, 100, 129.561197),
    ],
)
def test_chi_square_quantiles_match_published_tables(probability, degrees, expected):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        expected, abs=1e-6
    )


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 1, (800, 4)), rng.normal(30, 1, (200, 4))])
    model = RobustCovariance.fit(samples.vectors(spark, points))

    assert np.abs(model.reweighted.centre).max() < 0.2
    distances = mahalanobis(points, model.raw)
    support_size = 503
    assert (
        log_determinant(points[np.argsort(distances)[:support_size]])
        > model.raw.log_determinant - 0.01
    )
    nearest_to_median = np.argsort(
        np.linalg.norm(points - np.median(points, axis=0), axis=1)
    )[:support_size]
    assert log_determinant(points[nearest_to_median]) >= model.raw.log_determinant
    inliers = points[distances / np.median(distances) * 3.356694 < 11.143287]
    np.testing.assert_allclose(model.reweighted.centre, inliers.mean(axis=0))
    np.testing.assert_allclose(model.reweighted.scatter, np.cov(inliers.T, bias=True))


def test_cutoff_fitted_on_singular_sample_applies_to_all_rows(spark, tmp_path):
    points = samples.make_clusters_with_outliers(1_000)
    points = np.column_stack([points, np.ones(1_000), np.sin(np.arange(1_000)) > 0.7])
    points[1] = points[0]
    settings = replace(DEFAULTS, covariance_rows=400)
    vectors = samples.vectors(spark, points)
    model = RobustCovariance.fit(vectors, settings)

    def score(fitted_model):
        distances_df = fitted_model.add_distance(vectors.frame).drop("features")
        return fitted_model.mark_sample(fitted_model.add_vote(distances_df))

    rows = collect_sorted_by_row_id(score(model))
    np.testing.assert_allclose(
        rows["robust_distance"], mahalanobis(points, model.reweighted)
    )
    assert rows["robust_distance"][0] == rows["robust_distance"][1]
    assert rows["in_sample"].sum() == 400
    assert rows["vote_robust"][rows["in_sample"] == 1].sum() == 20
    assert rows["vote_robust"][-10:].all()

    RobustCovariance.fit(samples.vectors(spark, points, 16), settings).save(
        spark, str(tmp_path)
    )
    assert_same_rows(
        score(RobustCovariance.load(spark, str(tmp_path))), score(model), error=0
    )


@pytest.mark.parametrize("others", [0, 20])
def test_mostly_identical_rows_fall_back_to_raw_estimate(spark, others):
    points = np.vstack(
        [
            np.full((1 + 4 * others, 5), 0.1),
            samples.make_clusters_with_outliers(20)[:others],
        ]
    )
    model = RobustCovariance.fit(samples.vectors(spark, points))
    assert model.reweighted.centre.tolist() == [0.1] * 5
    assert not model.reweighted.scatter.any()
    assert model.cutoff == 0


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def sample_row_ids(num_partitions, seed):
        df = spark.range(0, 100_000, 1, num_partitions).toDF("row_id")
        return collect_sorted_by_row_id(fixed_size_sample(df, 5_000, seed))[
            "row_id"
        ].to_numpy()

    ids = sample_row_ids(1, 42)
    assert len(set(ids)) == 5_000
    assert np.abs(np.bincount(ids // 10_000) - 500).max() < 100
    assert (ids == sample_row_ids(13, 42)).all()
    assert len(set(ids) & set(sample_row_ids(1, 43))) < 400
