"""Filling gaps, capping outliers and finding offline periods."""

from pyspark.sql import DataFrame, SparkSession

from meterwatch.operators.audits import find_all_zero_runs, find_stuck_runs
from meterwatch.operators.cleaning import (
    CapBounds,
    all_zero_summary,
    estimate_cap_bounds,
    fill_gaps,
    flag_all_zero,
    nullify_non_finite,
)
from meterwatch.operators.series import BY_BUILDING, POOLED, Series
from meterwatch.plans.preparation import write_clean_table
from meterwatch.queries.loading import FINITE_READINGS_SQL
from meterwatch.runtime import new_work_folder
from meterwatch.schema import MEASURES, METERS
from meterwatch.settings import WHOLE_ESTATE
from meterwatch.sources.tables import read_table

POOLED_WINDOW_SQL = "ORDER BY ts NULLS LAST, row_id"
BUILDING_WINDOW_SQL = f"PARTITION BY building_id {POOLED_WINDOW_SQL}"
_IS_ALL_ZERO_SQL = f"({' + '.join(METERS)} = 0)"


def _filled_sql(source: str, window: str) -> str:
    measures = ", ".join(
        f"coalesce(last_value({name} IGNORE NULLS) OVER ({window} ROWS UNBOUNDED PRECEDING), "
        f"first_value({name} IGNORE NULLS) "
        f"OVER ({window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {name}"
        for name in MEASURES
    )
    return f"SELECT row_id, ts, building_id, {measures} FROM ({source})"


def _capped_sql(source: str) -> str:
    meters = ", ".join(
        f"if({meter} IS NULL, NULL, least(greatest({meter}, quantile_cont({meter}, 0.01) OVER ()), "
        f"quantile_cont({meter}, 0.99) OVER ())) AS {meter}"
        for meter in METERS
    )
    return f"SELECT * REPLACE ({meters}) FROM ({source})"


def cleaned_sql(source: str, window: str) -> str:
    """Build SQL that fills gaps, flags all-zero rows and caps outliers in the ``source`` query."""
    filled = _filled_sql(source, window)
    return _capped_sql(f"SELECT *, {_IS_ALL_ZERO_SQL}::INT AS all_zero FROM ({filled})")


def fill_gaps_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, backfill, then zero-fill missing values within each building."""
    readings = read_table(spark, data_dir, "meter_readings")
    return fill_gaps(readings, Series.plan(readings, BY_BUILDING))


FILLED_BY_BUILDING_SQL = _filled_sql(FINITE_READINGS_SQL, BUILDING_WINDOW_SQL)


def fill_gaps_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in global timestamp order, so values can propagate across buildings."""
    readings = read_table(spark, data_dir, "meter_readings")
    return fill_gaps(readings, Series.plan(readings, POOLED))


FILLED_POOLED_SQL = _filled_sql(FINITE_READINGS_SQL, POOLED_WINDOW_SQL)


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's exact 1st and 99th percentiles."""
    return CapBounds.fit(read_table(spark, data_dir, "meter_readings")).to_table(spark)


CAP_BOUNDS_SQL = " UNION ALL ".join(f"""
    SELECT '{meter}' AS meter, count({meter}) AS value_count,
        quantile_cont({meter}, 0.01) AS lower_bound, quantile_cont({meter}, 0.99) AS upper_bound
    FROM meter_readings WHERE isfinite({meter})
    """ for meter in METERS)


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's 1st and 99th percentiles in one pass, within a rank error of 0.05%."""
    return estimate_cap_bounds(read_table(spark, data_dir, "meter_readings"))


def winsorize_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each meter at its 1st and 99th percentiles, leaving missing values null."""
    readings = read_table(spark, data_dir, "meter_readings").select("row_id", *MEASURES)
    return nullify_non_finite(CapBounds.fit(readings).cap(readings))


CAPPED_MEASURES_SQL = _capped_sql(
    f"SELECT * EXCLUDE (ts, building_id) FROM ({FINITE_READINGS_SQL})"
)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps per building, flag all-zero rows, cap outliers and write the cleaned table."""
    readings = read_table(spark, data_dir, "meter_readings")
    return write_clean_table(readings, new_work_folder(spark, "cleaning"), WHOLE_ESTATE)


CLEANED_READINGS_SQL = cleaned_sql(FINITE_READINGS_SQL, BUILDING_WINDOW_SQL)


def all_zero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of readings whose meters sum to 0 after gap filling."""
    return all_zero_summary(flag_all_zero(fill_gaps_by_building(spark, data_dir)))


ALL_ZERO_RATE_SQL = f"""
SELECT count(*) AS records, count(*) FILTER {_IS_ALL_ZERO_SQL} AS all_zero_records,
    100 * all_zero_records / nullif(records, 0) AS all_zero_percent
FROM ({FILLED_BY_BUILDING_SQL})
"""


def offline_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive all-zero readings for each building."""
    return find_all_zero_runs(read_table(spark, data_dir, "meter_readings"))


_KEYED_READINGS_SQL = (
    f"{FINITE_READINGS_SQL} WHERE ts IS NOT NULL AND building_id IS NOT NULL"
)
OFFLINE_PERIODS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({BUILDING_WINDOW_SQL}) AS place
    FROM ({_filled_sql(_KEYED_READINGS_SQL, BUILDING_WINDOW_SQL)})
), zeros AS (
    SELECT *, place - row_number() OVER ({BUILDING_WINDOW_SQL}) AS run
    FROM numbered WHERE {_IS_ALL_ZERO_SQL}
)
SELECT building_id, arg_min(row_id, place) AS first_row_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS records
FROM zeros GROUP BY building_id, run
"""


def stuck_meter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 12 or more identical non-zero values for each building and meter."""
    return find_stuck_runs(read_table(spark, data_dir, "meter_readings"))


STUCK_PERIODS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter {POOLED_WINDOW_SQL}) AS place,
        row_number() OVER (PARTITION BY building_id, meter, value {POOLED_WINDOW_SQL}) AS repeat_no
    FROM (UNPIVOT ({_KEYED_READINGS_SQL}) ON {", ".join(METERS)} INTO NAME meter VALUE value)
)
SELECT building_id, meter, arg_min(row_id, place) AS first_row_id, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS records, value
FROM numbered WHERE value != 0
GROUP BY building_id, meter, value, place - repeat_no HAVING records >= 12
"""
