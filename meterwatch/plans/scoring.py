"""Training and batch scoring for the two detectors that can score unseen readings."""

from pyspark.sql import DataFrame

from meterwatch.detectors.ensemble import fit_reusable_detectors
from meterwatch.operators.cleaning import CapBounds
from meterwatch.operators.features import add_model_features
from meterwatch.operators.scaling import Scaler
from meterwatch.plans.models import FittedModels, require_same_features
from meterwatch.plans.preparation import clean_as_series, prepare_model_input
from meterwatch.reports.anomalies import is_alert
from meterwatch.runtime import release_checkpoints
from meterwatch.schema import ID_COLUMNS, MEASURES, get_existing_columns
from meterwatch.settings import WHOLE_ESTATE, Settings
from meterwatch.sources.tables import write_table


def train_models(
    readings: DataFrame, model_dir: str, settings: Settings = WHOLE_ESTATE
) -> FittedModels:
    """Fit and save the bounds, the scaler, the forest, the covariance model and their cut-offs."""
    prepared = prepare_model_input(readings, settings)
    fitted = fit_reusable_detectors(prepared.vectors(), settings)
    release_checkpoints(prepared.features, fitted.rows)
    detectors = (fitted.forest, fitted.covariance)
    models = FittedModels(settings, prepared.bounds, prepared.scaler, *detectors)
    models.save(readings.sparkSession, model_dir)
    return models


def prepare_scoring_vectors(
    readings: DataFrame, settings: Settings, bounds: CapBounds, scaler: Scaler
) -> DataFrame:
    """Build ``features`` with the fitted bounds and scaler, keeping ids, electricity and z-score."""
    require_same_features(scaler, readings)
    input_df = readings.select(get_existing_columns(readings, [*ID_COLUMNS, *MEASURES]))
    cleaned, series, _ = clean_as_series(input_df, settings, bounds)
    return add_model_features(cleaned, series, settings).select(
        *get_existing_columns(cleaned, ID_COLUMNS),
        "electricity",
        "electricity_dev",
        scaler.vector().alias("features"),
    )


def score_readings(readings: DataFrame, models: FittedModels) -> DataFrame:
    """Score readings from known or new buildings without refitting.

    Gap filling and baselines use only ``readings``; caps, scaling and cut-offs come from ``models``.
    """
    vectors = prepare_scoring_vectors(
        readings, models.settings, models.bounds, models.scaler
    )
    scored = models.covariance.add_distance(models.forest.add_score(vectors)).drop(
        "features"
    )
    with_votes = models.covariance.add_vote(models.forest.add_vote(scored))
    return with_votes.withColumn("alert", is_alert(models.settings).cast("int"))


def run_scoring(readings: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score ``readings`` with the saved models, write ``scores`` and return that table."""
    models = FittedModels.load(readings.sparkSession, model_dir)
    scored = score_readings(readings, models)
    written = write_table(scored, f"{output_dir}/scores")
    release_checkpoints(scored)
    return written
