"""Loading, merging and profiling readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterwatch.functions.times import parse_logged_time
from meterwatch.operators.audits import audit_reading_intervals
from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.operators.profile import describe_readings, missing_values
from meterwatch.operators.selection import rank_by_coverage, select_buildings
from meterwatch.operators.series import POOLED, Series
from meterwatch.plans.reading_store import ReadingStore
from meterwatch.runtime import new_work_folder
from meterwatch.schema import MEASURES
from meterwatch.sources.tables import read_table, union_tables_by_name

FINITE_MEASURES_SQL = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASURES
)
FINITE_READINGS_SQL = (
    f"SELECT row_id, ts, building_id, {FINITE_MEASURES_SQL} FROM meter_readings"
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plant's timestamps day-first, keeping unparseable rows with a null ``ts``."""
    readings = read_table(spark, data_dir, "plant_readings")
    return readings.select("row_id", parse_logged_time(col("time_text")).alias("ts"))


PARSED_TIMES_SQL = r"""
SELECT row_id, CASE
    WHEN regexp_full_match(text, '(\d\d?-\d\d?-|\d\d?/\d\d?/)\d{4}( \d\d?:\d\d(:\d\d)?)?')
    THEN try_strptime(replace(text, '/', '-'), ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y'])
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d(:\d\d)?)?')
    THEN try_strptime(replace(text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
    END AS ts
FROM (SELECT row_id, trim(time_text, ' ') AS text FROM plant_readings)
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three reading tables by column name, filling missing columns with null."""
    table_names = ("meter_readings", "new_readings", "plant_readings")
    unioned = union_tables_by_name(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
    columns = ["source_table", "row_id", "ts", "time_text", "building_id", *MEASURES]
    return nullify_non_finite(unioned).select(columns)


UNIONED_READINGS_SQL = f"""
SELECT source_table, row_id, ts, time_text, building_id, {FINITE_MEASURES_SQL}
FROM (
    SELECT 'meter_readings' AS source_table, * FROM meter_readings
    UNION ALL BY NAME SELECT 'new_readings' AS source_table, * FROM new_readings
    UNION ALL BY NAME SELECT 'plant_readings' AS source_table, * FROM plant_readings
)
"""


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a zero-based row number in global timestamp order."""
    readings = read_table(spark, data_dir, "meter_readings").select(
        "row_id", "ts", "building_id"
    )
    numbered = Series.plan(readings, POOLED).number(readings, "row_no")
    return numbered.select("row_no", *readings.columns)


TIME_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY ts NULLS LAST, row_id) - 1 AS row_no, row_id, ts, building_id
FROM meter_readings
"""


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings, upsert the new delivery, and return the merge outcome for each key."""
    store = ReadingStore(spark, new_work_folder(spark, "readings"))
    store.create(read_table(spark, data_dir, "meter_readings"))
    store.merge(read_table(spark, data_dir, "new_readings"), delivery=1)
    return store.outcomes(delivery=1)


MERGED_READINGS_SQL = f"""
SELECT building_id, ts, row_id, {FINITE_MEASURES_SQL},
    CASE WHEN min(delivery) OVER same_key = 1 THEN 'inserted'
         WHEN delivery = 1 THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT 0 AS delivery, * FROM meter_readings UNION ALL SELECT 1, * FROM new_readings)
WHERE building_id IS NOT NULL AND ts IS NOT NULL
WINDOW same_key AS (PARTITION BY building_id, ts)
QUALIFY row_number() OVER (same_key ORDER BY delivery DESC, row_id DESC) = 1
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings: row count, columns, date range and building count."""
    return describe_readings(read_table(spark, data_dir, "meter_readings"))


PROFILE_SQL = """
WITH columns AS (SELECT column_name FROM (DESCRIBE meter_readings))
SELECT count(*) AS row_count,
    (SELECT count(*)::INT FROM columns) AS column_count,
    (SELECT string_agg(column_name, ',') FROM columns) AS column_names,
    min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT building_id) AS building_count
FROM meter_readings
"""


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing values in each column of the readings."""
    return missing_values(read_table(spark, data_dir, "meter_readings"))


MISSING_VALUES_SQL = f"""
WITH counts AS (SELECT count(*) AS records, count(COLUMNS(*)) FROM ({FINITE_READINGS_SQL}))
SELECT column_name, records - filled AS missing_count,
    round_even(10000 * (records - filled) / nullif(records, 0), 0) / 100 AS missing_percent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE records) INTO NAME column_name VALUE filled)
"""


def building_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buildings by their number of non-missing electricity readings."""
    return rank_by_coverage(read_table(spark, data_dir, "meter_readings"))


COVERAGE_SQL = f"""
SELECT building_id, count(*) AS total_records, count(electricity) AS coverage,
    row_number() OVER (ORDER BY count(electricity) DESC, building_id) AS coverage_rank
FROM ({FINITE_READINGS_SQL}) WHERE building_id IS NOT NULL GROUP BY building_id
"""


def keep_top_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to the top five buildings by coverage."""
    return nullify_non_finite(
        select_buildings(read_table(spark, data_dir, "meter_readings"))
    )


TOP_BUILDING_READINGS_SQL = f"""
{FINITE_READINGS_SQL}
WHERE building_id IN (SELECT building_id FROM ({COVERAGE_SQL}) WHERE coverage_rank <= 5)
"""


def hourly_spacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing hours, duplicate timestamps and late-arriving rows per building."""
    return audit_reading_intervals(read_table(spark, data_dir, "meter_readings"))


READING_INTERVALS_SQL = """
WITH marked AS (
    SELECT building_id, ts,
        ts < max(ts) OVER (PARTITION BY building_id ORDER BY row_id) AS is_late,
        date_diff('hour', lag(ts) OVER (PARTITION BY building_id ORDER BY ts), ts) - 1 AS gap
    FROM meter_readings WHERE building_id IS NOT NULL AND ts IS NOT NULL
)
SELECT building_id, count(*) AS records, count(DISTINCT date_trunc('hour', ts)) AS hours_present,
    date_diff('hour', min(ts), max(ts)) + 1 - hours_present AS hours_missing,
    greatest(max(gap), 0) AS longest_gap_hours,
    count(*) - count(DISTINCT ts) AS repeated_times, count(*) FILTER (is_late) AS late_rows
FROM marked GROUP BY building_id
"""
