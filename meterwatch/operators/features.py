"""Time-series and calendar features of the readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from meterwatch.functions.numbers import finite_or_null
from meterwatch.functions.times import calendar_columns
from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.operators.rolling import STATISTICS, add_rolling_statistics
from meterwatch.operators.series import Series
from meterwatch.schema import CALENDAR, MEASURES, METERS, get_existing_columns, quoted
from meterwatch.settings import DEFAULTS, Settings


def add_rolling_baselines(
    readings: DataFrame,
    series: Series,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = METERS,
) -> DataFrame:
    """Add each meter's rolling mean (``_rmean``), stddev (``_rstd``) and z-score (``_dev``).

    The window frame covers ``window_rows`` rows of the series, ending at the current row.
    """
    blocks = series.with_history(readings, settings.window_rows - 1)
    with_stats = add_rolling_statistics(
        blocks, series, get_existing_columns(readings, columns), settings
    )
    return series.without_history(with_stats)


def add_lags(
    readings: DataFrame, series: Series, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add row-based lag features for each meter (such as ``_lag24``), defaulting to 0."""
    blocks = series.with_history(
        nullify_non_finite(readings), max(settings.lags, default=0)
    )
    return series.without_history(_with_lags(blocks, series, settings))


def add_window_features(
    readings: DataFrame, series: Series, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add rolling baselines and lags in one shuffle, with the new columns grouped by meter."""
    meters = get_existing_columns(readings, METERS)
    lookback_rows = max([settings.window_rows - 1, *settings.lags])
    blocks = series.with_history(nullify_non_finite(readings), lookback_rows)
    with_stats = add_rolling_statistics(
        _with_lags(blocks, series, settings), series, meters, settings
    )
    suffixes = [*STATISTICS, *(f"lag{lag}" for lag in settings.lags)]
    return series.without_history(with_stats).selectExpr(
        *map(quoted, readings.columns),
        *(f"{meter}_{suffix}" for meter in meters for suffix in suffixes),
    )


def add_calendar(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add hour, weekday, month and the weekend and business-hour flags."""
    return readings.withColumns(calendar_columns(settings))


def add_weather_interaction(readings: DataFrame) -> DataFrame:
    """Add ``temp_x_elec`` if there is a temperature column; it is 0 where a factor is missing."""
    if "temperature" not in readings.columns:
        return readings
    product = finite_or_null("temperature") * finite_or_null("electricity")
    return readings.withColumn("temp_x_elec", coalesce(product, lit(0.0)))


def add_all_features(
    cleaned: DataFrame, series: Series, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add per-meter rolling and lag features, calendar features and the weather interaction."""
    windowed = add_window_features(cleaned, series, settings)
    return add_weather_interaction(add_calendar(windowed, settings))


def add_model_features(
    cleaned: DataFrame, series: Series, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add only the features that the detectors use, to reduce shuffle and compute cost."""
    with_baselines = add_rolling_baselines(cleaned, series, settings)
    return add_calendar(
        with_baselines.drop(*(f"{meter}_rstd" for meter in METERS)), settings
    )


def model_feature_names(readings: DataFrame) -> list[str]:
    """Return the detectors' feature names in vector order (25 with all meters and weather)."""
    meters = get_existing_columns(readings, METERS)
    baselines = [
        f"{meter}_{statistic}" for meter in meters for statistic in ("rmean", "dev")
    ]
    return [*get_existing_columns(readings, MEASURES), *CALENDAR, *baselines]


def _with_lags(blocks: DataFrame, series: Series, settings: Settings) -> DataFrame:
    return blocks.selectExpr(
        "*",
        *(
            f"coalesce(lag({meter}, {lag}) {series.over()}, 0d) AS {meter}_lag{lag}"
            for meter in get_existing_columns(blocks, METERS)
            for lag in settings.lags
        ),
    )
