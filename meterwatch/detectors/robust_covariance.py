"""Robust covariance detector: Mahalanobis distance from an outlier-resistant centre and scatter.

The minimum covariance determinant (MCD; Rousseeuw and Van Driessen, 1999) is fitted on a fixed-size
sample, so its cost does not grow with the table. Independent MCD searches run as parallel tasks,
and the estimate with the lowest determinant is selected. Scoring is one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from meterwatch.detectors.vectors import (
    Vectors,
    to_matrix,
    flatten_lists,
    to_sorted_feature_matrix,
)
from meterwatch.detectors.votes import vote_above_cutoff
from meterwatch.operators.sampling import fixed_size_sample
from meterwatch.runtime import broadcast_if_small, run_concurrently, create_local_df
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.tables import read_with_schema, write_table

PARAMETER_SCHEMA = (
    "feature_a int, feature_b int, raw_centre double, raw_scatter double, "
    "centre double, scatter double"
)
_SEARCH_SCHEMA = (
    "search int, log_determinant double, cutoff double, raw_centre array<double>, "
    "raw_scatter array<double>, centre array<double>, scatter array<double>, ids array<bigint>"
)
# Directions with at most this variance are treated as constant and excluded from distances.
_SINGULARITY_TOLERANCE = 1e-12
_NUM_SEARCHES = 4
_TRIALS_PER_SEARCH = 40
_TRIAL_SAMPLE_SIZE = 1_500
_CONVERGENCE_TOLERANCE = 1e-3
_INLIER_PROBABILITY = 0.975


class Ellipsoid:
    """A centre and a scatter matrix, which may be singular."""

    def __init__(self, centre: np.ndarray, scatter: np.ndarray):
        self.centre = np.asarray(centre, float)
        self.scatter = np.reshape(scatter, (len(centre), len(centre)))
        variances, eigenvectors = np.linalg.eigh(self.scatter)
        self.log_determinant = float(
            np.log(np.maximum(variances, _SINGULARITY_TOLERANCE)).sum()
        )
        nonzero = variances > _SINGULARITY_TOLERANCE
        self._whitening = np.ascontiguousarray(
            (eigenvectors[:, nonzero] / np.sqrt(variances[nonzero])).T
        )

    @classmethod
    def around(cls, points: np.ndarray) -> "Ellipsoid":
        """Fit an ellipsoid using the mean and population covariance of ``points``."""
        centre = points[0] + (points - points[0]).mean(axis=0)
        centred = points - centre
        return cls(centre, centred.T @ centred / len(points))

    def distances(self, points: np.ndarray, repeatable: bool = True) -> np.ndarray:
        """Return the squared Mahalanobis distance of each point.

        BLAS is faster, but its rounding depends on a row's position in the batch. With
        ``repeatable``, each distance depends only on the row's values.
        """
        centred = points - self.centre
        whitened = np.einsum(
            "ij,kj->ik", centred, self._whitening, optimize=not repeatable
        )
        return np.einsum("ik,ik->i", whitened, whitened)


@dataclass(frozen=True)
class RobustCovariance:
    """A fitted MCD model: the ``raw`` and ``reweighted`` estimates, cutoff and sample row ids."""

    raw: Ellipsoid
    reweighted: Ellipsoid
    cutoff: float | None
    sample_ids: pa.Table

    @classmethod
    def fit(cls, vectors: Vectors, settings: Settings = DEFAULTS) -> "RobustCovariance":
        """Fit the model and its distance cutoff on at most ``covariance_rows`` sampled rows."""
        seed = settings.seed
        fraction = settings.cutoff_fraction
        sample_df = fixed_size_sample(
            vectors.points, settings.covariance_rows, seed, vectors.rows
        )

        def run_mcd_search(group: pa.Table) -> pa.Table:
            search_id = group["search"][0].as_py()
            points = to_sorted_feature_matrix(group)
            raw = _fit_raw_mcd(
                points, np.random.default_rng([seed, search_id]) if search_id else None
            )
            reweighted = _reweight(points, raw)
            result = {
                "search": np.int32(search_id),
                "log_determinant": raw.log_determinant,
                "cutoff": np.quantile(reweighted.distances(points), fraction),
                "raw_centre": raw.centre,
                "raw_scatter": raw.scatter.ravel(),
                "centre": reweighted.centre,
                "scatter": reweighted.scatter.ravel(),
                "ids": np.sort(group["row_id"].to_numpy()),
            }
            return pa.Table.from_pylist([result])

        results = (
            sample_df.selectExpr(
                "*", f"explode(sequence(0, {_NUM_SEARCHES - 1})) AS search"
            )
            .repartitionById(_NUM_SEARCHES, "search")
            .groupBy("search")
            .applyInArrow(run_mcd_search, _SEARCH_SCHEMA)
            .toArrow()
        )
        best = results.sort_by(
            [("log_determinant", "ascending"), ("search", "ascending")]
        )[:1]
        return cls(
            Ellipsoid(
                flatten_lists(best["raw_centre"]), flatten_lists(best["raw_scatter"])
            ),
            Ellipsoid(flatten_lists(best["centre"]), flatten_lists(best["scatter"])),
            best["cutoff"][0].as_py() if len(best) else None,
            pa.table({"row_id": flatten_lists(best["ids"])}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RobustCovariance":
        """Load a model written by :meth:`save`."""
        parameters_df = read_with_schema(spark, f"{path}/parameters", PARAMETER_SCHEMA)
        rows = sorted(parameters_df.collect())
        diagonal = [row for row in rows if row.feature_a == row.feature_b]
        return cls(
            Ellipsoid(
                [row.raw_centre for row in diagonal], [row.raw_scatter for row in rows]
            ),
            Ellipsoid([row.centre for row in diagonal], [row.scatter for row in rows]),
            read_with_schema(spark, f"{path}/cutoff", "cutoff double").first().cutoff,
            read_with_schema(spark, f"{path}/sample", "row_id bigint").toArrow(),
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the parameters, cutoff and sample ids, and return the written parameters."""
        cutoff_df = create_local_df(spark, [(self.cutoff,)], "cutoff double")
        parameters_df, _, _ = run_concurrently(
            spark,
            lambda: write_table(self.parameters(spark), f"{path}/parameters"),
            lambda: write_table(cutoff_df, f"{path}/cutoff"),
            lambda: write_table(self._sample(spark), f"{path}/sample"),
        )
        return parameters_df

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters per feature pair; the centres refer to ``feature_a``."""
        raw, final = self.raw, self.reweighted
        rows = [
            (
                a,
                b,
                raw.centre[a],
                raw.scatter[a, b],
                final.centre[a],
                final.scatter[a, b],
            )
            for a, b in np.ndindex(raw.scatter.shape)
        ]
        return create_local_df(spark, rows, PARAMETER_SCHEMA)

    def add_distance(self, df: DataFrame) -> DataFrame:
        """Add ``robust_distance``, computed from ``features`` without a shuffle."""
        ellipsoid = self.reweighted
        if self.cutoff is None:
            return df.withColumn("robust_distance", lit(None).cast("double"))

        @arrow_udf("double")
        def robust_distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in batches:
                yield pa.array(ellipsoid.distances(to_matrix(features)))

        return df.withColumn("robust_distance", robust_distance("features"))

    def add_vote(self, scored_df: DataFrame) -> DataFrame:
        """Add ``vote_robust`` by comparing ``robust_distance`` with the cutoff."""
        return scored_df.withColumn(
            "vote_robust", vote_above_cutoff(col("robust_distance"), self.cutoff)
        )

    def mark_sample(self, df: DataFrame) -> DataFrame:
        """Add an ``in_sample`` flag: 1 for rows in the training sample, otherwise 0."""
        flags_df = self._sample(df.sparkSession).withColumn("in_sample", lit(1))
        joined_df = df.join(
            broadcast_if_small(flags_df, len(self.sample_ids)), "row_id", "left"
        )
        return joined_df.fillna({"in_sample": 0})

    def _sample(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.sample_ids).coalesce(1)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma series."""
    shape = dof / 2

    def cdf(x: float) -> float:
        terms = np.cumprod(x / 2 / (shape + np.arange(1, 200 + 2 * dof)))
        first_term = math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        return first_term * (1 + terms.sum())

    low = 0.0
    high = dof + 10 * math.sqrt(2 * dof) + 20
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _fit_nearest_half(points: np.ndarray, distances: np.ndarray) -> Ellipsoid:
    support_size = min(len(points), math.ceil((len(points) + points.shape[1] + 1) / 2))
    return Ellipsoid.around(
        points[np.sort(np.argpartition(distances, support_size - 1)[:support_size])]
    )


def _concentration_step(points: np.ndarray, estimate: Ellipsoid) -> Ellipsoid:
    """Run one C-step: refit on the half of the points nearest to ``estimate``."""
    return _fit_nearest_half(points, estimate.distances(points, repeatable=False))


def _fit_raw_mcd(points: np.ndarray, rng: np.random.Generator | None) -> Ellipsoid:
    """Run C-steps to convergence from a random start, or from the medians if ``rng`` is None."""
    if rng is None:
        best = _fit_nearest_half(
            points, np.square(points - np.median(points, axis=0)).sum(axis=1)
        )
    else:
        subset = points[rng.permutation(len(points))[:_TRIAL_SAMPLE_SIZE]]
        trials = []
        for _ in range(_TRIALS_PER_SEARCH):
            initial = Ellipsoid.around(
                subset[rng.permutation(len(subset))[: subset.shape[1] + 1]]
            )
            trials.append(
                _concentration_step(subset, _concentration_step(subset, initial))
            )
        best = _concentration_step(
            points, min(trials, key=lambda trial: trial.log_determinant)
        )
    while True:
        refit = _concentration_step(points, best)
        if not refit.log_determinant < best.log_determinant - _CONVERGENCE_TOLERANCE:
            return best
        best = refit


def _reweight(points: np.ndarray, raw: Ellipsoid) -> Ellipsoid:
    """Refit on the inliers: points whose rescaled raw distance is below a chi-square threshold."""
    distances = raw.distances(points, repeatable=False)
    dof = points.shape[1]
    median = np.median(distances)
    if median == 0:
        return raw
    rescaled = distances * (chi_square_quantile(0.5, dof) / median)
    return Ellipsoid.around(
        points[rescaled < chi_square_quantile(_INLIER_PROBABILITY, dof)]
    )
