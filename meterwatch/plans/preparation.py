"""Build the feature table and detector input from loaded readings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterwatch.detectors.vectors import Vectors
from meterwatch.operators.cleaning import (
    CapBounds,
    all_zero_summary,
    fill_gaps,
    flag_all_zero,
)
from meterwatch.operators.features import (
    add_all_features,
    add_model_features,
    model_feature_names,
)
from meterwatch.operators.scaling import Scaler
from meterwatch.operators.selection import select_and_count
from meterwatch.operators.series import BY_BUILDING, POOLED, Series
from meterwatch.runtime import (
    materialize,
    release_checkpoints,
    run_concurrently,
    materialize_and_clean_shuffle,
)
from meterwatch.schema import (
    ID_COLUMNS,
    MEASURES,
    get_existing_columns,
    require_columns,
)
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.tables import write_table


class CleanedReadings(NamedTuple):
    """Cleaned readings with their series plan (pooled or per building) and capping bounds."""

    rows: DataFrame
    series: Series
    bounds: CapBounds


@dataclass(frozen=True)
class ModelInput:
    """Unscaled model features with their row count, fitted capping bounds and fitted scaler."""

    features: DataFrame
    rows: int
    bounds: CapBounds
    scaler: Scaler

    def vectors(self, *passthrough_cols: str) -> Vectors:
        """Return the scaled vectors with ``row_id`` and any ``passthrough_cols`` that exist."""
        columns = get_existing_columns(
            self.features, dict.fromkeys(["row_id", *passthrough_cols])
        )
        vector = self.scaler.vector().alias("features")
        return Vectors(self.features.select(*columns, vector), self.rows)


def select_and_clean(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> CleanedReadings:
    """Select the buildings for a run and clean their readings.

    Rows dropped for invalid timestamps do not count towards coverage.
    """
    require_columns(readings_df.columns, ["ts", "electricity"], "the readings")
    filtered_df = (
        readings_df.filter("ts IS NOT NULL") if settings.drop_bad_times else readings_df
    )
    selected_df, row_count = select_and_count(filtered_df, settings)
    return clean_as_series(selected_df, settings, rows=row_count)


def clean_as_series(
    readings_df: DataFrame,
    settings: Settings = DEFAULTS,
    bounds: CapBounds | None = None,
    rows: int | None = None,
) -> CleanedReadings:
    """Fill gaps, flag all-zero rows, then cap meter values at ``bounds`` (fitted if omitted)."""
    require_columns(readings_df.columns, ["ts", "electricity"], "the readings")
    keyed_df = (
        readings_df if "row_id" in readings_df.columns else _with_row_id(readings_df)
    )
    partition_cols = (
        POOLED if settings.pooled else get_existing_columns(keyed_df, BY_BUILDING)
    )
    series = Series.plan(keyed_df, partition_cols, rows=rows)
    filled_df = materialize_and_clean_shuffle(
        flag_all_zero(fill_gaps(keyed_df, series))
    )
    if keyed_df is not readings_df:
        release_checkpoints(keyed_df)
    bounds = bounds or CapBounds.fit(filled_df, settings, series.rows)
    return CleanedReadings(bounds.cap(filled_df), series, bounds)


def prepare_model_input(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> ModelInput:
    """Select and clean readings, add model features and fit the scaler. Drops unknown columns."""
    projected_df = readings_df.select(
        get_existing_columns(readings_df, [*ID_COLUMNS, *MEASURES])
    )
    cleaned_df, series, bounds = select_and_clean(projected_df, settings)
    enriched_df = add_model_features(cleaned_df, series, settings)
    scaler, features_df = Scaler.fit_while_storing(
        enriched_df, model_feature_names(projected_df)
    )
    release_checkpoints(cleaned_df)
    return ModelInput(features_df, series.rows, bounds, scaler)


def write_clean_table(
    readings_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select and clean readings, write them to ``output_dir/cleaned`` and return that table."""
    cleaned_df = select_and_clean(readings_df, settings).rows
    written_df = write_table(cleaned_df, f"{output_dir}/cleaned")
    release_checkpoints(cleaned_df)
    return written_df


def write_feature_table(
    readings_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write ``features`` and ``all_zero_summary`` to ``output_dir``; return the feature table."""
    cleaned_df, series, _ = select_and_clean(readings_df, settings)
    features_df, _ = run_concurrently(
        readings_df.sparkSession,
        lambda: write_table(
            add_all_features(cleaned_df, series, settings), f"{output_dir}/features"
        ),
        lambda: write_table(
            all_zero_summary(cleaned_df), f"{output_dir}/all_zero_summary"
        ),
    )
    release_checkpoints(cleaned_df)
    return features_df


def _with_row_id(readings_df: DataFrame) -> DataFrame:
    """Assign ``row_id`` in timestamp order so that ids do not depend on file listing order.

    Ties are broken by file path and line number if available, otherwise by building id.
    """
    tie_breakers = get_existing_columns(readings_df, ["file_path", "line_no"]) or [
        "building_id"
    ]
    require_columns(readings_df.columns, tie_breakers, "readings without a row_id")
    series = Series.plan(readings_df, POOLED, ["ts", *tie_breakers])
    return materialize(series.number(readings_df, "row_id"))
