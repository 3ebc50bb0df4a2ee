"""Per-building anomaly reports. Rows with a null building ID are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from meterwatch.functions.numbers import percent, rounded_percent, round_two_decimals
from meterwatch.settings import DEFAULTS, Settings


def aggregate_building_metrics(labelled_df: DataFrame) -> DataFrame:
    """Compute counts, unrounded anomaly rate and mean usage per building (batch or streaming)."""
    if "building_id" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("building_id", lit(None).cast("string"))
    return (
        labelled_df.filter("building_id IS NOT NULL")
        .groupBy("building_id")
        .agg(
            expr("count(*) AS total_records"),
            expr("count_if(is_anomaly = 1) AS anomaly_count"),
            expr("avg(electricity) AS avg_electricity"),
            expr("avg(electricity) FILTER (WHERE is_anomaly = 1) AS anomaly_mean"),
            expr("avg(electricity) FILTER (WHERE is_anomaly = 0) AS normal_mean"),
        )
        .withColumn("anomaly_rate", percent("anomaly_count", "total_records"))
        .withColumn("magnitude_ratio", try_divide("anomaly_mean", "normal_mean"))
    )


def needs_inspection(settings: Settings = DEFAULTS) -> Column:
    """Check from raw counts whether the anomaly rate is strictly above the inspection threshold."""
    return expr(f"100 * anomaly_count > {settings.inspection_percent} * total_records")


def building_summary(labelled_df: DataFrame) -> DataFrame:
    """Summarise buildings for display: highest anomaly rate first, rounded to two decimals."""
    return (
        aggregate_building_metrics(labelled_df)
        .orderBy(desc("anomaly_rate"), "building_id")
        .select(
            "building_id",
            "total_records",
            "anomaly_count",
            round_two_decimals(col("avg_electricity")).alias("avg_electricity"),
            rounded_percent("anomaly_count", "total_records").alias("anomaly_rate"),
        )
    )


def buildings_to_inspect(
    labelled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the buildings whose anomaly rate exceeds the inspection threshold."""
    flagged_df = aggregate_building_metrics(labelled_df).filter(
        needs_inspection(settings)
    )
    return flagged_df.select(
        "building_id", "total_records", "anomaly_count", "anomaly_rate"
    )


def magnitude_ratios(labelled_df: DataFrame) -> DataFrame:
    """Compute the ratio of mean anomalous to mean normal electricity usage per building.

    A ratio near 1 suggests that the flags are driven by something other than electricity.
    """
    return aggregate_building_metrics(labelled_df).select(
        "building_id", "anomaly_count", "anomaly_mean", "normal_mean", "magnitude_ratio"
    )
