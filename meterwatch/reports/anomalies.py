"""Anomaly classification, episode grouping and alert conditions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from meterwatch.operators.audits import find_runs_with_max_gap
from meterwatch.operators.features import add_rolling_baselines
from meterwatch.operators.series import BY_BUILDING, Series
from meterwatch.schema import HAS_KEY, get_existing_columns
from meterwatch.settings import DEFAULTS, Settings

# Anomaly types, ordered from lowest to highest electricity deviation.
ANOMALY_TYPES = ("Drop (Under-consumption)", "Normal Range", "Spike (Over-consumption)")


def is_alert(settings: Settings = DEFAULTS) -> Column:
    """Check whether the raw isolation score (0 to 1) is strictly above the alert threshold."""
    return col("isolation_score") > settings.alert_score


def anomaly_type(z_score: Column, settings: Settings = DEFAULTS) -> Column:
    """Map a z-score to an anomaly type. Boundary values fall into the lower bucket."""
    drop, normal, spike = ANOMALY_TYPES
    threshold = settings.spike_deviation
    return (
        when(z_score <= -threshold, drop)
        .when(z_score <= threshold, normal)
        .otherwise(spike)
    )


def classify(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each anomaly, computing ``electricity_dev`` per building if the column is absent."""
    id_columns = get_existing_columns(labelled_df, ["row_id", "ts", "building_id"])
    if "electricity_dev" not in labelled_df.columns:
        projected_df = labelled_df.select(*id_columns, "electricity", "is_anomaly")
        series = Series.plan(
            projected_df, get_existing_columns(projected_df, BY_BUILDING)
        )
        labelled_df = add_rolling_baselines(projected_df, series, settings)
    type_column = anomaly_type(col("electricity_dev"), settings).alias("anomaly_type")
    return labelled_df.filter("is_anomaly = 1").select(
        *id_columns, "electricity_dev", type_column
    )


def type_counts(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count anomalies by type, always returning all three types."""
    counts_sql = ", ".join(
        f"'{name}', count_if(anomaly_type = '{name}')" for name in ANOMALY_TYPES
    )
    counts_df = classify(labelled_df, settings).selectExpr(
        f"map({counts_sql}) AS counts"
    )
    return counts_df.selectExpr("explode(counts) AS (anomaly_type, anomaly_count)")


def group_into_episodes(
    labelled_df: DataFrame, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Group each building's consecutive anomalies into episodes with peak score and total energy.

    An episode ends at a normal reading or a gap longer than ``max_gap``. Readings are first
    deduplicated by building and timestamp, keeping the highest ``row_id``.
    """
    value_columns = ["row_id", "is_anomaly", "isolation_score", "electricity"]
    keyed_df = labelled_df.filter(HAS_KEY).select("ts", "building_id", *value_columns)
    deduplicated_df = (
        keyed_df.groupBy("ts", "building_id")
        .agg(F.max(struct(*value_columns)).alias("last"))
        .select("ts", "building_id", "last.*")
    )
    agg_exprs = [
        "max(isolation_score) AS peak_score",
        "sum(electricity) AS electricity_kwh",
    ]
    series = Series.plan(keyed_df, BY_BUILDING)
    return find_runs_with_max_gap(
        deduplicated_df, series, "is_anomaly = 1", max_gap, *agg_exprs
    )
