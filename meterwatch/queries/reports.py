"""Report and export queries over the scored history table."""

from pyspark.sql import DataFrame, SparkSession

from meterwatch.detectors.votes import label_predictions
from meterwatch.plans import publishing
from meterwatch.queries.cleaning import BUILDING_WINDOW_SQL
from meterwatch.queries.features import baseline_sql
from meterwatch.reports import (
    advice,
    agreement,
    anomalies,
    buildings,
    costs,
    fitness,
    patterns,
)
from meterwatch.reports.tally import build_tally
from meterwatch.runtime import new_work_folder
from meterwatch.sources.tables import read_table

LABELLED_SQL = """(
    SELECT *, (pred_iso = -1)::INT AS vote_iso, (pred_lof = -1)::INT AS vote_lof,
        (pred_robust = -1)::INT AS vote_robust, vote_iso + vote_lof + vote_robust AS anomaly_votes,
        (anomaly_votes >= 2)::INT AS is_anomaly, forest_score - forest_cutoff AS anomaly_score,
        coalesce(hour(ts), 0)::INT AS hour, coalesce(month(ts), 0)::INT AS month,
        coalesce(strftime(ts, '%b'), 'Unknown') AS month_label
    FROM scored_history
)"""
_ANOMALIES_SQL = "count(*) FILTER (is_anomaly = 1)"
_RATE_SQL = (
    f"{_ANOMALIES_SQL} AS anomaly_count, 100 * anomaly_count / count(*) AS anomaly_rate"
)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_predictions(read_table(spark, data_dir, "scored_history"))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all predictions to CSV in timestamp order and read them back."""
    output_dir = new_work_folder(spark, "export")
    return publishing.write_predictions(
        _read_labelled_predictions(spark, data_dir), output_dir
    )


PREDICTIONS_SQL = f"""
SELECT ts, building_id, electricity, temperature, is_anomaly, anomaly_votes, anomaly_score,
    vote_iso, vote_lof, vote_robust
FROM {LABELLED_SQL}
"""


def export_building_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the building summary to CSV, highest anomaly rate first, and read it back."""
    output_dir = new_work_folder(spark, "export")
    return publishing.write_building_summary(
        _read_labelled_predictions(spark, data_dir), output_dir
    )


BUILDING_SUMMARY_SQL = f"""
SELECT building_id, count(*) AS total_records, {_ANOMALIES_SQL} AS anomaly_count,
    round_even(avg(electricity) * 100, 0) / 100 AS avg_electricity,
    round_even(10000 * anomaly_count / total_records, 0) / 100 AS anomaly_rate
FROM {LABELLED_SQL} WHERE building_id IS NOT NULL GROUP BY building_id
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the three detector flags and the ensemble flag."""
    return agreement.flag_correlations(_read_labelled_predictions(spark, data_dir))


FLAG_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model_a}' AS model_a, '{model_b}' AS model_b,
        nullif(corr({flag_a}, {flag_b}), 'NaN'::DOUBLE) AS correlation
    FROM {LABELLED_SQL}
    """
    for model_a, flag_a in agreement.MODEL_FLAGS.items()
    for model_b, flag_b in agreement.MODEL_FLAGS.items()
)


def vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by zero, one, two and three detectors."""
    return agreement.vote_counts(_read_labelled_predictions(spark, data_dir))


VOTE_COUNTS_SQL = f"""
SELECT anomaly_votes, count(row_id) AS records
FROM (VALUES (0), (1), (2), (3)) levels(anomaly_votes)
LEFT JOIN {LABELLED_SQL} USING (anomaly_votes) GROUP BY anomaly_votes
"""


def detector_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flag rate of each detector and the ensemble with the expected 5%."""
    return agreement.flag_rates(_read_labelled_predictions(spark, data_dir))


FLAG_RATES_SQL = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, count(*) AS records, count(*) FILTER ({flag} = 1) AS flagged,
        100 * avg({flag}) AS flag_rate, flag_rate - 5 AS rate_gap
    FROM {LABELLED_SQL}
    """ for model, flag in agreement.MODEL_FLAGS.items())


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean score between anomalous and normal rows."""
    return agreement.score_gap(_read_labelled_predictions(spark, data_dir))


SCORE_GAP_SQL = f"""
SELECT avg(anomaly_score) FILTER (is_anomaly = 0) AS normal_mean,
    avg(anomaly_score) FILTER (is_anomaly = 1) AS anomaly_mean,
    anomaly_mean - normal_mean AS score_gap
FROM {LABELLED_SQL}
"""


def anomaly_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly rate by hour of day."""
    return patterns.hourly_rates(_read_labelled_predictions(spark, data_dir))


HOURLY_RATES_SQL = (
    f"SELECT hour, count(*) AS records, {_RATE_SQL} FROM {LABELLED_SQL} GROUP BY 1"
)


def anomaly_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly rate by month of year."""
    return patterns.monthly_rates(_read_labelled_predictions(spark, data_dir))


MONTHLY_RATES_SQL = f"""
SELECT month, month_label, count(*) AS records, {_RATE_SQL} FROM {LABELLED_SQL} GROUP BY 1, 2
"""


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by month of year and flag the peak month."""
    return patterns.anomalies_by_month(_read_labelled_predictions(spark, data_dir))


PEAK_MONTHS_SQL = f"""
SELECT month, month_label, count(*) AS anomaly_count,
    (row_number() OVER (ORDER BY count(*) DESC, month) = 1)::INT AS is_peak
FROM {LABELLED_SQL} WHERE is_anomaly = 1 GROUP BY 1, 2
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most anomalies."""
    return patterns.top_anomaly_hours(_read_labelled_predictions(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, hour))::INT AS hour_rank, hour,
    count(*) AS anomaly_count
FROM {LABELLED_SQL} WHERE is_anomaly = 1 GROUP BY hour QUALIFY hour_rank <= 5
"""


def temporal_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviations of the hourly and monthly anomaly rates."""
    return patterns.rate_dispersion(_read_labelled_predictions(spark, data_dir))


RATE_DISPERSION_SQL = f"""
SELECT 'hour' AS dimension, count(*)::INT AS group_count, stddev_samp(anomaly_rate) AS rate_std
FROM ({HOURLY_RATES_SQL})
UNION ALL SELECT 'month', count(*)::INT, stddev_samp(anomaly_rate) FROM ({MONTHLY_RATES_SQL})
"""


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with invalid timestamps and the anomalies among them."""
    return patterns.audit_invalid_timestamps(
        _read_labelled_predictions(spark, data_dir)
    )


TIMESTAMP_AUDIT_SQL = f"""
SELECT count(*) AS records, count(*) - count(ts) AS bad_records,
    100 * avg((ts IS NULL)::INT) AS bad_percent,
    count(*) FILTER (ts IS NULL AND is_anomaly = 1) AS bad_anomalies,
    100 * avg(is_anomaly) FILTER (ts IS NULL) AS bad_anomaly_rate,
    100 * avg(is_anomaly) FILTER (ts IS NOT NULL) AS good_anomaly_rate
FROM {LABELLED_SQL}
"""


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 readings by timestamp, with anomaly flags, for a time-series chart."""
    return patterns.timeline(_read_labelled_predictions(spark, data_dir))


TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY ts NULLS LAST, row_id) - 1 AS row_no,
    row_id, ts, building_id, electricity, is_anomaly
FROM {LABELLED_SQL} QUALIFY row_no < 2000
"""


def classify_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each anomaly as a drop, spike or normal range against its building's baseline."""
    return anomalies.classify(_read_labelled_predictions(spark, data_dir))


CLASSIFIED_ANOMALIES_SQL = f"""
SELECT row_id, ts, building_id, electricity_dev,
    CASE WHEN electricity_dev > 1.5 THEN 'Spike (Over-consumption)'
         WHEN electricity_dev > -1.5 THEN 'Normal Range'
         ELSE 'Drop (Under-consumption)' END AS anomaly_type
FROM (SELECT *, {baseline_sql("electricity", BUILDING_WINDOW_SQL)} FROM {LABELLED_SQL})
WHERE is_anomaly = 1
"""


def anomaly_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by type: drop, spike or normal range."""
    return anomalies.type_counts(_read_labelled_predictions(spark, data_dir))


TYPE_COUNTS_SQL = f"""
SELECT anomaly_type, count(row_id) AS anomaly_count
FROM unnest({list(anomalies.ANOMALY_TYPES)}) kinds(anomaly_type)
LEFT JOIN ({CLASSIFIED_ANOMALIES_SQL}) USING (anomaly_type) GROUP BY anomaly_type
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each building's consecutive anomalies, at most three hours apart, into episodes."""
    return anomalies.group_into_episodes(_read_labelled_predictions(spark, data_dir))


EPISODES_SQL = f"""
WITH current AS (
    FROM {LABELLED_SQL} WHERE ts IS NOT NULL AND building_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY building_id, ts)
), marked AS (
    SELECT *, lag(is_anomaly) OVER w = 1 AND ts <= lag(ts) OVER w + INTERVAL 3 HOURS AS continues
    FROM current WINDOW w AS ({BUILDING_WINDOW_SQL})
), flagged AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({BUILDING_WINDOW_SQL}) AS run
    FROM marked WHERE is_anomaly = 1
)
SELECT building_id, arg_min(row_id, ts) AS first_row_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS records, max(forest_score) AS peak_score, sum(electricity) AS electricity_kwh
FROM flagged GROUP BY building_id, run
"""


def score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a raw isolation score above 0.6, regardless of the other detectors."""
    alerts = _read_labelled_predictions(spark, data_dir).filter(anomalies.is_alert())
    return alerts.select(
        "row_id", "ts", "building_id", "electricity", "forest_score", "is_anomaly"
    )


ALERTS_SQL = f"""
SELECT row_id, ts, building_id, electricity, forest_score, is_anomaly
FROM {LABELLED_SQL} WHERE forest_score > 0.6
"""


def excess_per_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anomaly's excess electricity over the mean of all normal rows, and its cost."""
    labelled_df = _read_labelled_predictions(spark, data_dir)
    return costs.priced_anomalies(labelled_df, costs.normal_baseline(labelled_df))


_NORMAL_MEAN_SQL = "avg(electricity) FILTER (is_anomaly = 0)"
ANOMALY_COSTS_SQL = f"""
SELECT row_id, ts, building_id, electricity, {_NORMAL_MEAN_SQL} OVER () AS baseline_kwh,
    greatest(electricity, baseline_kwh) - baseline_kwh AS excess_kwh, 0.12 * excess_kwh AS cost
FROM {LABELLED_SQL} QUALIFY is_anomaly = 1
"""


def excess_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total excess energy, cost and recoverable savings across all anomalies."""
    labelled_df = _read_labelled_predictions(spark, data_dir)
    return costs.total_cost(labelled_df, costs.normal_baseline(labelled_df))


_COST_COLUMNS_SQL = f"""
{_ANOMALIES_SQL} AS anomaly_count, max(baseline) AS baseline_kwh,
coalesce(sum(greatest(electricity - baseline, 0)) FILTER (is_anomaly = 1), 0) AS excess_kwh,
0.12 * excess_kwh AS cost, 0.4 * cost AS recoverable
"""
TOTAL_COST_SQL = f"""
SELECT {_COST_COLUMNS_SQL}
FROM (SELECT *, {_NORMAL_MEAN_SQL} OVER () AS baseline FROM {LABELLED_SQL})
"""


def excess_cost_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's anomaly cost relative to its own normal baseline."""
    return costs.cost_by_building(_read_labelled_predictions(spark, data_dir))


COST_BY_BUILDING_SQL = f"""
SELECT building_id, {_COST_COLUMNS_SQL}
FROM (SELECT *, {_NORMAL_MEAN_SQL} OVER (PARTITION BY building_id) AS baseline FROM {LABELLED_SQL})
WHERE building_id IS NOT NULL GROUP BY building_id
"""


def inspection_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings with an anomaly rate above 10%."""
    return buildings.buildings_to_inspect(_read_labelled_predictions(spark, data_dir))


BUILDINGS_TO_INSPECT_SQL = f"""
SELECT building_id, count(*) AS total_records, {_RATE_SQL}
FROM {LABELLED_SQL} WHERE building_id IS NOT NULL
GROUP BY building_id HAVING 10 * anomaly_count > total_records
"""


def anomaly_magnitude_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of mean anomalous to mean normal electricity usage per building."""
    return buildings.magnitude_ratios(_read_labelled_predictions(spark, data_dir))


MAGNITUDE_RATIOS_SQL = f"""
SELECT building_id, {_ANOMALIES_SQL} AS anomaly_count,
    avg(electricity) FILTER (is_anomaly = 1) AS anomaly_mean, {_NORMAL_MEAN_SQL} AS normal_mean,
    anomaly_mean / nullif(normal_mean, 0) AS magnitude_ratio
FROM {LABELLED_SQL} WHERE building_id IS NOT NULL GROUP BY building_id
"""


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five recommended actions."""
    labelled_df = _read_labelled_predictions(spark, data_dir)
    return advice.action_list(labelled_df, build_tally(labelled_df))


RECOMMENDATIONS_SQL = f"""
SELECT 1 AS action_no, 'inspection' AS action, count(*)::DOUBLE AS amount, '10%' AS label
FROM ({BUILDINGS_TO_INSPECT_SQL})
UNION ALL SELECT 2, 'scheduling', hour, printf('%02d:00', hour)
FROM ({PEAK_HOURS_SQL}) WHERE hour_rank = 1
UNION ALL SELECT 3, 'maintenance', month, month_label FROM ({PEAK_MONTHS_SQL}) WHERE is_peak = 1
UNION ALL SELECT 4, 'cost_recovery', recoverable, printf('$%,d', round_even(recoverable, 0)::BIGINT)
FROM ({TOTAL_COST_SQL})
UNION ALL SELECT 5, 'alerting', count(*), '0.6' FROM ({ALERTS_SQL})
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten reports, read them back and return their row counts and control totals."""
    output_dir = new_work_folder(spark, "reports")
    reports = publishing.write_reports(
        _read_labelled_predictions(spark, data_dir), output_dir
    )
    return publishing.compute_control_totals(reports)


CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count,
        coalesce(sum({column}), 0)::DOUBLE AS control_total
    FROM ({sql})
    """
    for report, column, sql in [
        ("model_agreement", "correlation", FLAG_CORRELATIONS_SQL),
        ("vote_distribution", "records", VOTE_COUNTS_SQL),
        ("anomaly_rate_by_hour", "anomaly_rate", HOURLY_RATES_SQL),
        ("anomaly_rate_by_month", "anomaly_rate", MONTHLY_RATES_SQL),
        ("anomaly_timeline", "electricity", TIMELINE_SQL),
        ("excess_cost", "cost", TOTAL_COST_SQL),
        ("peak_months", "anomaly_count", PEAK_MONTHS_SQL),
        ("peak_hours", "anomaly_count", PEAK_HOURS_SQL),
        ("anomaly_type_breakdown", "anomaly_count", TYPE_COUNTS_SQL),
        ("recommendations", "amount", RECOMMENDATIONS_SQL),
    ]
)


def evaluate_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six model health checks on the scored history and add an overall status."""
    labelled_df = _read_labelled_predictions(spark, data_dir)
    return fitness.assess_run(labelled_df, build_tally(labelled_df))
