"""Temporal anomaly patterns, aggregated across all dates and buildings.

Null timestamps map to hour 0 and month 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterwatch.functions.numbers import percent
from meterwatch.functions.times import month_label
from meterwatch.operators.ranking import top_rows
from meterwatch.reports.tally import to_tally_schema
from meterwatch.schema import get_existing_columns
from meterwatch.settings import DEFAULTS, Settings


def rates_by(tally_df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate a tally by ``group_keys`` into record count, anomaly count and anomaly rate."""
    return (
        tally_df.groupBy(*group_keys)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(records * is_anomaly) AS anomaly_count"),
        )
        .withColumn("anomaly_rate", percent("anomaly_count", "records"))
    )


def hourly_rates(df: DataFrame) -> DataFrame:
    """Compute the anomaly rate for each hour of day present in the data."""
    return rates_by(to_tally_schema(df), "hour")


def monthly_rates(df: DataFrame) -> DataFrame:
    """Compute the anomaly rate for each month of year present in the data."""
    label = month_label(col("month")).alias("month_label")
    rates_df = rates_by(to_tally_schema(df), "month")
    return rates_df.select("month", label, "records", "anomaly_count", "anomaly_rate")


def top_anomaly_hours(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top hours by anomaly count (not rate), breaking ties by earliest hour."""
    counts_df = hourly_rates(df.filter("is_anomaly = 1")).select(
        "hour", "anomaly_count"
    )
    return top_rows(
        counts_df, ["-anomaly_count", "hour"], settings.top_hours, "hour_rank"
    )


def anomalies_by_month(df: DataFrame) -> DataFrame:
    """Count anomalies for each month that has any (at most 13 rows, including month 0).

    ``is_peak`` flags the month with the highest count, breaking ties by earliest month.
    """
    counts_df = monthly_rates(df.filter("is_anomaly = 1"))
    ranked_df = top_rows(counts_df, ["-anomaly_count", "month"], 13, "month_rank")
    is_peak = "int(month_rank = 1) AS is_peak"
    return ranked_df.selectExpr("month", "month_label", "anomaly_count", is_peak)


def rates_by_dimension(tally_df: DataFrame) -> DataFrame:
    """Return a tally's hourly and monthly rates, keyed by ``dimension`` and ``period``."""
    long_df = tally_df.selectExpr(
        "*", "stack(2, 'hour', hour, 'month', month) AS (dimension, period)"
    )
    return rates_by(long_df, "dimension", "period")


def rate_dispersion(df: DataFrame) -> DataFrame:
    """Compute the unweighted sample standard deviations of the hourly and monthly rates."""
    stats_sql = ", ".join(
        f"struct('{name}' AS dimension, int(count_if(dimension = '{name}')) AS group_count, "
        f"stddev_samp(anomaly_rate) FILTER (WHERE dimension = '{name}') AS rate_std)"
        for name in ("hour", "month")
    )
    stats_df = rates_by_dimension(to_tally_schema(df)).selectExpr(
        f"array({stats_sql}) AS figures"
    )
    return stats_df.selectExpr("inline(figures)")


def audit_invalid_timestamps(df: DataFrame) -> DataFrame:
    """Return one row comparing readings with invalid timestamps to those with valid ones."""

    def sum_or_zero_sql(expr: str, alias: str) -> str:
        return f"coalesce(sum({expr}), 0) AS {alias}"

    return (
        to_tally_schema(df)
        .selectExpr(
            sum_or_zero_sql("records", "records"),
            sum_or_zero_sql("if(month > 0, records * is_anomaly, 0)", "good_anomalies"),
            sum_or_zero_sql("if(month = 0, records, 0)", "bad_records"),
            sum_or_zero_sql("if(month = 0, records * is_anomaly, 0)", "bad_anomalies"),
        )
        .select(
            "records",
            "bad_records",
            percent("bad_records", "records").alias("bad_percent"),
            "bad_anomalies",
            percent("bad_anomalies", "bad_records").alias("bad_anomaly_rate"),
            percent("good_anomalies", "records - bad_records").alias(
                "good_anomaly_rate"
            ),
        )
    )


def timeline(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the earliest ``timeline_rows`` readings with their anomaly flags, numbered from 0."""
    columns = get_existing_columns(
        labelled_df, ["row_id", "ts", "building_id", "electricity", "is_anomaly"]
    )
    sort_keys = ["ts IS NULL", "ts", "row_id"]
    earliest_df = top_rows(
        labelled_df.select(columns), sort_keys, settings.timeline_rows, "row_no"
    )
    return earliest_df.withColumn("row_no", F.expr("row_no - 1L"))
