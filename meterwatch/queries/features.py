"""Rolling, lag and calendar features, and their scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterwatch.operators.features import (
    add_calendar,
    add_lags,
    add_rolling_baselines,
    add_weather_interaction,
    add_window_features,
)
from meterwatch.operators.scaling import Scaler
from meterwatch.operators.series import BY_BUILDING, POOLED, Series
from meterwatch.plans.baseline_store import BaselineStore
from meterwatch.plans.preparation import prepare_model_input, write_feature_table
from meterwatch.queries.cleaning import (
    BUILDING_WINDOW_SQL,
    CLEANED_READINGS_SQL,
    POOLED_WINDOW_SQL,
    cleaned_sql,
)
from meterwatch.queries.loading import (
    TOP_BUILDING_READINGS_SQL,
    FINITE_MEASURES_SQL,
    FINITE_READINGS_SQL,
)
from meterwatch.runtime import new_work_folder
from meterwatch.schema import CALENDAR, MEASURES, METERS
from meterwatch.settings import WHOLE_ESTATE
from meterwatch.sources.tables import read_table, deduplicate_feed, write_table

_SERIES_INPUT_COLUMNS = ("ts", "building_id", *METERS)

_CALENDAR_COLUMNS_SQL = """
coalesce(hour(ts), 0)::INT AS hour, coalesce(isodow(ts) - 1, 0)::INT AS day_of_week,
coalesce(month(ts), 0)::INT AS month, if(isodow(ts) >= 6, 1, 0) AS is_weekend,
if(hour(ts) BETWEEN 8 AND 18, 1, 0) AS is_business_hour,
coalesce(temperature * electricity, 0) AS temp_x_elec
"""


def baseline_sql(meter: str, window: str) -> str:
    """Build SQL for a meter's rolling mean, standard deviation and z-score over ``window``."""
    frame = f"OVER ({window} ROWS 167 PRECEDING)"
    mean = f"avg({meter}) {frame}"
    stddev = f"stddev_samp({meter}) {frame}"
    has_variance = f"min({meter}) {frame} < max({meter}) {frame}"
    return (
        f"coalesce(if({has_variance}, {mean}, min({meter}) {frame}), 0) AS {meter}_rmean, "
        f"if({has_variance}, {stddev}, 0) AS {meter}_rstd, "
        f"coalesce(if({has_variance}, ({meter} - {mean}) / ({stddev} + 1e-5), 0), 0) AS {meter}_dev"
    )


def _lags_sql(meter: str, window: str) -> str:
    return ", ".join(
        f"coalesce(lag({meter}, {lag}) OVER ({window}), 0) AS {meter}_lag{lag}"
        for lag in (1, 24, 168)
    )


def _per_meter_sql(window: str, builders: Sequence = (baseline_sql, _lags_sql)) -> str:
    return ", ".join(build(meter, window) for meter in METERS for build in builders)


def _load_meter_series(
    spark: SparkSession, data_dir: str, partition_columns: Sequence[str]
) -> tuple[DataFrame, Series]:
    readings = read_table(spark, data_dir, "meter_readings").select(
        "row_id", *_SERIES_INPUT_COLUMNS
    )
    return readings, Series.plan(readings, partition_columns)


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw meter's 168-row rolling mean, standard deviation and z-score per building."""
    return add_rolling_baselines(
        *_load_meter_series(spark, data_dir, BY_BUILDING)
    ).drop(*_SERIES_INPUT_COLUMNS)


ROLLING_BASELINES_SQL = f"""
SELECT row_id, {_per_meter_sql(BUILDING_WINDOW_SQL, [baseline_sql])} FROM ({FINITE_READINGS_SQL})
"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag each meter's raw value by 1, 24 and 168 rows within each building."""
    return add_lags(*_load_meter_series(spark, data_dir, BY_BUILDING)).drop(
        *_SERIES_INPUT_COLUMNS
    )


LAGS_SQL = f"""
SELECT row_id, {_per_meter_sql(BUILDING_WINDOW_SQL, [_lags_sql])} FROM ({FINITE_READINGS_SQL})
"""


def pooled_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics and lags of the raw meters in global timestamp order."""
    return add_window_features(*_load_meter_series(spark, data_dir, POOLED)).drop(
        *_SERIES_INPUT_COLUMNS
    )


POOLED_WINDOWS_SQL = f"""
SELECT row_id, {_per_meter_sql(POOLED_WINDOW_SQL)} FROM ({FINITE_READINGS_SQL})
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's calendar features and temperature-electricity interaction term."""
    features = add_weather_interaction(
        add_calendar(read_table(spark, data_dir, "meter_readings"))
    )
    return features.select("row_id", *CALENDAR, "temp_x_elec")


CALENDAR_SQL = f"SELECT row_id, {_CALENDAR_COLUMNS_SQL} FROM ({FINITE_READINGS_SQL})"


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for all buildings, treating each as a separate series."""
    readings = read_table(spark, data_dir, "meter_readings")
    return write_feature_table(
        readings, new_work_folder(spark, "features"), WHOLE_ESTATE
    )


ESTATE_FEATURES_SQL = f"""
SELECT *, {_per_meter_sql(BUILDING_WINDOW_SQL)}, {_CALENDAR_COLUMNS_SQL}
FROM ({CLEANED_READINGS_SQL})
"""


def build_pooled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return features for the top five buildings by coverage, pooled into one series."""
    readings = read_table(spark, data_dir, "meter_readings")
    return write_feature_table(readings, new_work_folder(spark, "features"))


POOLED_FEATURES_SQL = f"""
SELECT *, {_per_meter_sql(POOLED_WINDOW_SQL)}, {_CALENDAR_COLUMNS_SQL}
FROM ({cleaned_sql(TOP_BUILDING_READINGS_SQL, POOLED_WINDOW_SQL)})
"""


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each reading's model features to [0, 1] and save the scaler."""
    prepared = prepare_model_input(
        read_table(spark, data_dir, "meter_readings"), WHOLE_ESTATE
    )
    scaler = prepared.scaler
    write_table(scaler.to_table(spark), new_work_folder(spark, "scaler"))
    return scaler.transform(prepared.features).select("row_id", *scaler.features)


_SCALED_FEATURES_SQL = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) "
    f"/ nullif(max({name}) OVER () - min({name}) OVER (), 0), 0) AS {name}"
    for name in (
        *MEASURES,
        *CALENDAR,
        *(f"{m}_{suffix}" for m in METERS for suffix in ("rmean", "dev")),
    )
)
MODEL_MATRIX_SQL = f"SELECT row_id, {_SCALED_FEATURES_SQL} FROM ({ESTATE_FEATURES_SQL})"


def scale_with_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the new readings with a saved and reloaded scaler, and count out-of-range values."""
    fitted_scaler = Scaler.fit(read_table(spark, data_dir, "meter_readings"), MEASURES)
    scaler_table = write_table(
        fitted_scaler.to_table(spark), new_work_folder(spark, "scaler")
    )
    scaler = Scaler.from_table(scaler_table)
    feed = read_table(spark, data_dir, "new_readings")
    new_readings = deduplicate_feed(feed.drop("ts", "building_id"))
    return scaler.transform(scaler.add_out_of_range(new_readings))


_RANGES_SQL = ", ".join(
    f"(SELECT {agg}({name}) FROM meter_readings WHERE isfinite({name})) AS {name}_{agg}"
    for name in MEASURES
    for agg in ("min", "max")
)
_SCALED_MEASURES_SQL = ", ".join(
    f"({name} - {name}_min) / coalesce(nullif({name}_max - {name}_min, 0), 1) AS {name}"
    for name in MEASURES
)
_OUT_OF_RANGE_COUNT_SQL = " + ".join(
    f"if({n} < {n}_min OR {n} > {n}_max, 1, 0)" for n in MEASURES
)
SCALED_NEW_READINGS_SQL = f"""
SELECT row_id, {_SCALED_MEASURES_SQL}, {_OUT_OF_RANGE_COUNT_SQL} AS out_of_range
FROM (SELECT DISTINCT row_id, {FINITE_MEASURES_SQL}, {_RANGES_SQL} FROM new_readings)
"""


def refresh_rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the electricity baselines, apply the new delivery, and return the rows it changed."""
    store = BaselineStore(spark, new_work_folder(spark, "baselines"))
    store.create(read_table(spark, data_dir, "meter_readings"))
    changed = store.refresh(read_table(spark, data_dir, "new_readings"), delivery=1)
    with_origin = changed.selectExpr("if(delivery = 0, 'stored', 'new') AS origin", "*")
    return with_origin.drop("delivery", "electricity")


_DELIVERY_WINDOW_SQL = (
    "PARTITION BY building_id ORDER BY ts NULLS LAST, origin DESC, row_id"
)
REFRESHED_BASELINES_SQL = f"""
WITH combined AS (
    SELECT origin, row_id, ts, building_id, {FINITE_MEASURES_SQL}
    FROM (
        SELECT 'stored' AS origin, * FROM meter_readings
        UNION ALL SELECT DISTINCT 'new', * FROM new_readings
    )
)
SELECT origin, row_id, ts, building_id, {baseline_sql("electricity", _DELIVERY_WINDOW_SQL)}
FROM combined
QUALIFY bool_or(origin = 'new') OVER ({_DELIVERY_WINDOW_SQL} ROWS 167 PRECEDING)
"""
