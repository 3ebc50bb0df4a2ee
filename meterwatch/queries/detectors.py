"""Run the individual detectors and the ensemble on pre-scaled feature vectors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from meterwatch.detectors.isolation_forest import IsolationForest, top_features
from meterwatch.detectors.local_outlier_factor import local_outlier_factors
from meterwatch.detectors.neighbours import find_neighbours
from meterwatch.detectors.robust_covariance import RobustCovariance
from meterwatch.detectors.vectors import Vectors
from meterwatch.detectors.votes import add_contamination_vote, estimate_monthly_cutoffs
from meterwatch.operators import sampling
from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.plans.detection import run_ensemble
from meterwatch.runtime import new_work_folder
from meterwatch.schema import VOTES
from meterwatch.settings import DEFAULTS
from meterwatch.sources.tables import read_table

_NUM_DIMENSIONS = 25
_EXACT_NEIGHBOUR_SETTINGS = replace(DEFAULTS, exact_neighbours=True)


def _load_feature_vectors(spark: SparkSession, data_dir: str) -> Vectors:
    return Vectors.complete(
        read_table(spark, data_dir, "feature_vectors"), _NUM_DIMENSIONS
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of exactly 50,000 readings, or all if there are fewer."""
    readings = read_table(spark, data_dir, "meter_readings")
    projected = nullify_non_finite(
        readings.select("row_id", "ts", "building_id", "electricity")
    )
    return sampling.fixed_size_sample(
        projected, DEFAULTS.covariance_rows, DEFAULTS.seed
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isolation forest, and return its saved nodes."""
    forest = IsolationForest.fit(_load_feature_vectors(spark, data_dir))
    return forest.save(spark, new_work_folder(spark, "forest"))


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's isolation score and vote, and save the forest and its cut-off."""
    forest, scored = IsolationForest.fit_and_score(
        _load_feature_vectors(spark, data_dir)
    )
    forest.save(spark, new_work_folder(spark, "forest"))
    return scored


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's top 15 features by split count."""
    return top_features(
        IsolationForest.fit(_load_feature_vectors(spark, data_dir)).nodes(spark),
        _NUM_DIMENSIONS,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's exact 20 nearest neighbours, excluding itself."""
    return find_neighbours(
        _load_feature_vectors(spark, data_dir), _EXACT_NEIGHBOUR_SETTINGS
    ).edges()


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's 20 approximate nearest neighbours, with high recall."""
    return find_neighbours(_load_feature_vectors(spark, data_dir)).edges()


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's exact local outlier factor and vote."""
    return local_outlier_factors(
        _load_feature_vectors(spark, data_dir), _EXACT_NEIGHBOUR_SETTINGS
    )


def approx_local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's local outlier factor and vote using approximate neighbour search."""
    return local_outlier_factors(_load_feature_vectors(spark, data_dir)).select(
        "row_id", "lof", "vote_lof"
    )


def robust_covariance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the raw and reweighted robust location and covariance estimates."""
    model = RobustCovariance.fit(_load_feature_vectors(spark, data_dir))
    return model.save(spark, new_work_folder(spark, "covariance"))


def robust_covariance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's robust distance and vote, and save the model."""
    vectors = _load_feature_vectors(spark, data_dir)
    model = RobustCovariance.fit(vectors)
    model.save(spark, new_work_folder(spark, "covariance"))
    scored = model.mark_sample(model.add_vote(model.add_distance(vectors.frame)))
    return scored.select("row_id", "in_sample", "robust_distance", "vote_robust")


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each vector's three votes and majority label, and save the models."""
    labelled = run_ensemble(
        _load_feature_vectors(spark, data_dir), new_work_folder(spark, "ensemble")
    )
    return labelled.select(
        "row_id", *VOTES, "anomaly_votes", "is_anomaly", "anomaly_score"
    )


def contamination_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute votes from the historical forest scores using one exact global cut-off."""
    votes = add_contamination_vote(
        read_table(spark, data_dir, "scored_history"), "forest_score"
    )
    return votes.select("row_id", "cutoff", "margin", "vote")


CONTAMINATION_VOTES_SQL = """
SELECT row_id, quantile_cont(forest_score, 0.95) OVER () AS cutoff,
    forest_score - cutoff AS margin, (forest_score > cutoff)::INT AS vote
FROM scored_history
"""


def approx_monthly_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly cut-offs for the historical forest scores, with flagged row counts."""
    return estimate_monthly_cutoffs(
        read_table(spark, data_dir, "scored_history"), "forest_score"
    )
