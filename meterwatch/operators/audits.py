"""Data quality checks per building: hourly gaps, late arrivals, outages and stuck meters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterwatch.functions.times import hours_since_epoch
from meterwatch.operators.cleaning import fill_gaps, flag_all_zero, nullify_non_finite
from meterwatch.operators.series import ARRIVAL_ORDER, BY_BUILDING, Series
from meterwatch.schema import HAS_KEY, METERS, get_existing_columns


def flag_late_arrivals(readings: DataFrame, arrival_series: Series) -> DataFrame:
    """Add ``is_late``: whether a row of the same series with a later ``ts`` arrived earlier."""
    with_max_ts = arrival_series.running_max(readings, "_latest", "ts")
    return with_max_ts.withColumn("is_late", expr("ts < _latest")).drop("_latest")


def audit_reading_intervals(readings: DataFrame) -> DataFrame:
    """Report hourly coverage, the longest gap, duplicate timestamps and late rows per building.

    Windows and lags are row-based, so they span a week only where readings are hourly. Gaps are
    measured after aggregating to one row per building and hour, so the date range bounds the
    size of each window partition.
    """
    valid_readings = readings.filter(HAS_KEY).select("row_id", "ts", "building_id")
    hourly_counts = (
        flag_late_arrivals(
            valid_readings, Series.plan(valid_readings, BY_BUILDING, ARRIVAL_ORDER)
        )
        .groupBy("building_id", hours_since_epoch().alias("hour"))
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT ts) AS times"),
            expr("count_if(is_late) AS late_rows"),
        )
    )
    previous_hour = "lag(hour) OVER (PARTITION BY building_id ORDER BY hour)"
    return (
        hourly_counts.selectExpr("*", f"coalesce(hour - {previous_hour} - 1, 0) AS gap")
        .groupBy("building_id")
        .agg(
            expr("sum(records) AS records"),
            expr("count(*) AS hours_present"),
            expr("sum(gap) AS hours_missing"),
            expr("max(gap) AS longest_gap_hours"),
            expr("sum(records - times) AS repeated_times"),
            expr("sum(late_rows) AS late_rows"),
        )
    )


def find_consecutive_runs(
    df: DataFrame, series: Series, condition: str, *agg_exprs: str
) -> DataFrame:
    """Summarise each maximal run of consecutive rows meeting ``condition`` with SQL ``agg_exprs``.

    Uses gaps-and-islands grouping: rows in a run share the same count of earlier non-matching rows.
    """
    with_run_ids = series.running_sum(df, "_run", f"if({condition}, 0, 1)")
    return _summarise_runs(with_run_ids.filter(condition), series, *agg_exprs)


def find_runs_with_max_gap(
    df: DataFrame, series: Series, condition: str, max_gap: timedelta, *agg_exprs: str
) -> DataFrame:
    """Like :func:`find_consecutive_runs`, but also split runs at time gaps over ``max_gap``."""
    gap = f"timestampdiff(MICROSECOND, lag(ts) {series.over()}, ts)"
    exceeds_max_gap = expr(
        f"coalesce({gap} > {max_gap // timedelta(microseconds=1)}, false)"
    )
    flagged = series.without_history(
        series.with_history(df, 1).withColumn("_is_far", exceeds_max_gap)
    )
    run_boundary = f"if(({condition}) AND NOT _is_far, 0, 1)"
    with_run_ids = series.running_sum(
        series.between_steps(flagged), "_run", run_boundary
    )
    return _summarise_runs(with_run_ids.filter(condition), series, *agg_exprs)


def find_all_zero_runs(readings: DataFrame) -> DataFrame:
    """Find each building's likely outages: runs of readings whose gap-filled meters sum to 0."""
    columns = ["row_id", "ts", "building_id", *get_existing_columns(readings, METERS)]
    valid_readings = readings.filter(HAS_KEY).select(columns)
    series = Series.plan(valid_readings, BY_BUILDING)
    flagged = flag_all_zero(fill_gaps(valid_readings, series)).drop(*METERS)
    return find_consecutive_runs(series.between_steps(flagged), series, "all_zero = 1")


def find_stuck_runs(readings: DataFrame, min_records: int = 12) -> DataFrame:
    """Find runs of at least ``min_records`` readings in which a meter repeats one non-zero value.

    A stuck meter deviates from its baseline by exactly 0, so no detector flags it. Missing values
    neither count towards a run nor end it. The readings are shuffled once, in wide format; later
    shuffles include only long runs and the first and last run of each block.
    """
    meters = get_existing_columns(readings, METERS)
    valid_readings = nullify_non_finite(
        readings.filter(HAS_KEY).select("row_id", "ts", "building_id", *meters)
    )
    block_runs = _find_runs_within_blocks(valid_readings, meters, min_records)
    # Runs merge only at block boundaries: a block's first run may continue an earlier block's last.
    tagged_runs = block_runs.selectExpr(
        "*", "if(_is_first OR _is_last, NULL, _block) AS _inside"
    )
    window_spec = "PARTITION BY building_id, meter, _inside ORDER BY _block, _piece"
    is_continuation = f"_is_first AND value <=> lag(value) OVER ({window_spec})"
    return (
        tagged_runs.filter(f"_inside IS NULL OR records >= {min_records}")
        .selectExpr("*", f"if({is_continuation}, 0, 1) AS _new")
        .selectExpr(
            "*", f"sum(_new) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _run"
        )
        .filter("value != 0")
        .groupBy("building_id", "meter", "_inside", "_run")
        .agg(
            expr("min(_start).row_id AS first_row_id"),
            expr("min(_start).ts AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("sum(records) AS records"),
            expr("max(value) AS value"),
        )
        .filter(f"records >= {min_records}")
        .drop("_inside", "_run")
    )


def _find_runs_within_blocks(
    readings: DataFrame, meters: list[str], min_records: int
) -> DataFrame:
    """Find the first, last and potentially long runs of equal values per block and meter."""
    series = Series.plan(readings, BY_BUILDING)
    lag_lead_exprs = [
        f"{func}({meter}) IGNORE NULLS {series.over()} AS _{func}_{meter}"
        for meter in meters
        for func in ("lag", "lead")
    ]

    def build_candidate_struct(meter: str) -> str:
        lag_col = f"_lag_{meter}"
        lead_col = f"_lead_{meter}"
        may_be_long = (
            f"{meter} IN ({lag_col}, {lead_col})" if min_records > 1 else "true"
        )
        is_candidate = f"{lag_col} IS NULL OR {lead_col} IS NULL OR ({meter} != 0 AND {may_be_long})"
        fields = (
            f"'{meter}' AS meter, {meter} AS value, {lag_col} IS NULL AS _is_first, "
            f"{lead_col} IS NULL AS _is_last, int({meter} = 0 OR NOT {meter} <=> {lag_col}) AS _new"
        )
        return f"if({meter} IS NOT NULL AND ({is_candidate}), struct({fields}), NULL)"

    window_spec = (
        "PARTITION BY _block, building_id, meter ORDER BY ts, row_id, _new DESC"
    )
    unpivot_expr = (
        f"explode(array({', '.join(map(build_candidate_struct, meters))})) AS _cell"
    )
    return (
        series.with_history(readings, 0)
        .selectExpr("*", *lag_lead_exprs)
        .selectExpr("_block", "building_id", "ts", "row_id", unpivot_expr)
        .filter("_cell IS NOT NULL")
        .select("_block", "building_id", "ts", "row_id", "_cell.*")
        .selectExpr(
            "*", f"sum(_new) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _piece"
        )
        .groupBy("_block", "building_id", "meter", "_piece")
        .agg(
            expr("min(struct(ts, row_id)) AS _start"),
            expr("max(ts) AS end_ts"),
            expr("count(*) AS records"),
            *(F.max(name).alias(name) for name in ("value", "_is_first", "_is_last")),
        )
    )


def _summarise_runs(
    with_run_ids: DataFrame, series: Series, *agg_exprs: str
) -> DataFrame:
    return (
        with_run_ids.groupBy(*series.by, "_run")
        .agg(
            expr("min(struct(ts, row_id)).row_id AS first_row_id"),
            expr("min(ts) AS start_ts"),
            expr("max(ts) AS end_ts"),
            expr("count(*) AS records"),
            *map(expr, agg_exprs),
        )
        .drop("_run")
    )
