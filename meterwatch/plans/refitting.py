"""Fit isolation forests per month to handle drift, or per building to handle differing usage."""

import json
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from meterwatch.detectors.isolation_forest import (
    TREE_SCHEMA,
    GroupForests,
    IsolationForest,
)
from meterwatch.detectors.isolation_trees import NODE_FIELDS
from meterwatch.functions.times import month_start
from meterwatch.operators.cleaning import CapBounds
from meterwatch.operators.scaling import Scaler
from meterwatch.plans.models import UnusableModelsError
from meterwatch.plans.preparation import prepare_model_input
from meterwatch.plans.scoring import prepare_scoring_vectors
from meterwatch.reports.anomalies import is_alert
from meterwatch.runtime import materialize, release_checkpoints
from meterwatch.settings import WHOLE_ESTATE, Settings
from meterwatch.sources.files import read_text, write_text
from meterwatch.sources.tables import read_or_empty, write_table

_PREPARATION_FILENAME = "_preparation.json"
_VERDICT_TYPES = {
    "isolation_score": "double",
    "anomaly_score": "double",
    "vote_iso": "int",
}


class _Preparation(NamedTuple):
    """The preprocessing parameters used to derive, cap and scale a refit's features."""

    settings: Settings
    bounds: CapBounds
    scaler: Scaler

    @classmethod
    def from_json(cls, text: str) -> "_Preparation":
        payload = json.loads(text)
        settings = Settings.from_json(payload.get("settings", WHOLE_ESTATE.to_json()))
        return cls(settings, CapBounds(payload["bounds"]), Scaler(payload["scaler"]))

    def to_json(self) -> str:
        fitted_params = {"bounds": self.bounds.meters, "scaler": self.scaler.ranges}
        return json.dumps({"settings": self.settings.to_json(), **fitted_params})


def refit_monthly(
    readings: DataFrame,
    model_path: str,
    settings: Settings = WHOLE_ESTATE,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Fit and save a forest per calendar month, optionally limited to ``months`` (start dates).

    Returns those months' rows, each scored by its own month's forest. Each model is stored in one
    partition with its cut-off, bounds and scaler. Only the refitted partitions are overwritten.
    """
    spark = readings.sparkSession
    prepared = prepare_model_input(readings, settings)
    vectors = prepared.vectors("ts").frame.filter("ts IS NOT NULL")
    vectors = vectors.withColumn("month_start", month_start())
    if months is not None:
        vectors = vectors.filter(col("month_start").isin(list(months)))
    forests = GroupForests.fit_and_score(vectors, ["month_start"], settings)
    preparation_json = _Preparation(
        settings, prepared.bounds, prepared.scaler
    ).to_json()
    (
        forests.trees.join(forests.cutoffs, "month_start")
        .repartition(spark.sparkContext.defaultParallelism, "month_start")
        .withColumn("preparation", lit(preparation_json))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_start")
        .parquet(model_path)
    )
    write_text(spark, f"{model_path}/{_PREPARATION_FILENAME}", preparation_json)
    release_checkpoints(prepared.features, forests.trees)
    return forests.scored


def load_monthly_model(
    spark: SparkSession, model_path: str, month: date
) -> tuple[CapBounds, Scaler, IsolationForest]:
    """Load the model saved by :func:`refit_monthly` for the month starting on ``month``."""
    trees = (
        _load_saved_trees(spark, model_path)
        .filter(col("month_start") == month)
        .toArrow()
    )
    if not len(trees):
        raise UnusableModelsError(
            f"There is no forest for {month:%Y-%m} in {model_path}."
        )
    _, bounds, scaler = _Preparation.from_json(trees["preparation"][0].as_py())
    forest = IsolationForest(
        trees.select(["tree_id", *NODE_FIELDS]), trees["cutoff"][0].as_py()
    )
    return bounds, scaler, forest


def run_monthly_scoring(
    readings: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score ``readings`` with the saved monthly forests, write ``scores`` and return that table.

    A reading's ``model_month`` is its own month if that has a forest, falling back to the latest
    fitted month. Features use that month's bounds and scaler. If no forest exists, ``model_month``
    and the score and vote columns are null.
    """
    spark = readings.sparkSession
    last_preparation_json = read_text(spark, f"{model_path}/{_PREPARATION_FILENAME}")
    if not last_preparation_json:
        raise UnusableModelsError(f"There are no monthly models in {model_path}.")
    trees = _load_saved_trees(spark, model_path).withColumnRenamed(
        "month_start", "model_month"
    )
    # Months fitted together share preprocessing parameters, so they need one pass over the readings.
    months_by_refit = dict(
        trees.groupBy("preparation").agg(collect_set("model_month")).collect()
    )
    months = [
        month for fitted_months in months_by_refit.values() for month in fitted_months
    ]
    latest_month = lit(max(months, default=None)).cast("date")
    model_month = when(month_start().isin(months), month_start()).otherwise(
        latest_month
    )

    def score_months(preparation: _Preparation, fitted_months: list[date]) -> DataFrame:
        vectors = prepare_scoring_vectors(readings, *preparation).withColumn(
            "model_month", model_month
        )
        if fitted_months:
            month_vectors = materialize(
                vectors.filter(col("model_month").isin(fitted_months))
            )
            release_checkpoints(vectors)
            scores = GroupForests.score(
                month_vectors, ["model_month"], trees.drop("preparation")
            )
        else:
            null_columns = {
                name: lit(None).cast(dtype) for name, dtype in _VERDICT_TYPES.items()
            }
            scores = vectors.drop("features").withColumns(null_columns)
        return scores.withColumn("alert", is_alert(preparation.settings).cast("int"))

    scored_dfs = (
        score_months(_Preparation.from_json(preparation_json), fitted_months)
        for preparation_json, fitted_months in (
            months_by_refit or {last_preparation_json: []}
        ).items()
    )
    scored = reduce(DataFrame.unionByName, scored_dfs)
    written = write_table(scored, f"{output_dir}/scores")
    release_checkpoints(scored)
    return written


def score_per_building(
    readings: DataFrame, settings: Settings = WHOLE_ESTATE
) -> DataFrame:
    """Fit and score one forest per building, so differences between buildings are not flagged."""
    prepared = prepare_model_input(readings, settings)
    vectors = prepared.vectors("building_id").frame.filter("building_id IS NOT NULL")
    forests = GroupForests.fit_and_score(vectors, ["building_id"], settings)
    release_checkpoints(prepared.features, forests.trees)
    return forests.scored


def _load_saved_trees(spark: SparkSession, model_path: str) -> DataFrame:
    schema = f"{TREE_SCHEMA}, cutoff double, preparation string, month_start date"
    return read_or_empty(spark, model_path, schema)
