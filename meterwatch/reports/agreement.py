"""Detector diagnostics: flag rates, model agreement and score separation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterwatch.functions.numbers import percent
from meterwatch.reports.tally import to_tally_schema, conditional_mean_sql
from meterwatch.schema import VOTES
from meterwatch.settings import DEFAULTS, Settings

# Maps each model's display name in reports to its flag column.
MODEL_FLAGS = {
    "IsolationForest": "vote_iso",
    "LOF": "vote_lof",
    "RobustCov": "vote_robust",
    "Ensemble": "is_anomaly",
}


def flag_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of flags; null if either is constant.

    The flags are binary, so the result is derived from counts and does not depend on partitioning.
    """
    flag_entries = ", ".join(
        f"'{model}', {flag}" for model, flag in MODEL_FLAGS.items()
    )
    counts_df = (
        to_tally_schema(df)
        .groupBy(*MODEL_FLAGS.values())
        .agg(F.sum("records").alias("records"))
    )
    # A zero-count placeholder row keeps all pairs in the result when the input is empty.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *["0"] * len(counts_df.columns)
    )
    p_a, p_b, p_ab = (
        f"try_divide(sum(records * {x}), sum(records))" for x in ("a", "b", "a * b")
    )
    corr_sql = f"try_divide({p_ab} - {p_a} * {p_b}, sqrt(({p_a} - {p_a} * {p_a}) * ({p_b} - {p_b} * {p_b})))"
    return (
        counts_df.union(placeholder_df)
        .coalesce(1)
        .selectExpr("*", f"explode(map({flag_entries})) AS (model_a, a)")
        .selectExpr("*", f"explode(map({flag_entries})) AS (model_b, b)")
        .groupBy("model_a", "model_b")
        .agg(expr(f"{corr_sql} AS correlation"))
    )


def vote_counts(df: DataFrame) -> DataFrame:
    """Count the rows with 0, 1, 2 and 3 votes, always returning all four counts."""
    counts_sql = ", ".join(
        f"coalesce(sum(if(anomaly_votes = {votes}, records, 0)), 0)"
        for votes in range(len(VOTES) + 1)
    )
    counts_df = to_tally_schema(df).selectExpr(f"array({counts_sql}) AS levels")
    return counts_df.selectExpr("posexplode(levels) AS (anomaly_votes, records)")


def flag_rates(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the flag rate of each detector and the ensemble with the expected contamination."""
    counts_sql = ", ".join(
        f"'{model}', coalesce(sum(records * {flag}), 0)"
        for model, flag in MODEL_FLAGS.items()
    )
    return (
        to_tally_schema(df)
        .selectExpr(
            "coalesce(sum(records), 0) AS records", f"map({counts_sql}) AS counts"
        )
        .selectExpr("records", "explode(counts) AS (model, flagged)")
        .select(
            "model",
            "records",
            "flagged",
            percent("flagged", "records").alias("flag_rate"),
        )
        .withColumn("rate_gap", col("flag_rate") - 100 * settings.contamination)
    )


def anomaly_totals(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the record count, anomaly count and anomaly percentage."""
    counts_df = labelled_df.selectExpr(
        "count(*) AS records", "count_if(is_anomaly = 1) AS anomaly_count"
    )
    return counts_df.withColumn("anomaly_rate", percent("anomaly_count", "records"))


def score_gap(df: DataFrame) -> DataFrame:
    """Return one row with the mean scores of normal and anomalous rows and their difference."""
    means_df = to_tally_schema(df).selectExpr(
        f"{conditional_mean_sql('score_total', 0)} AS normal_mean",
        f"{conditional_mean_sql('score_total', 1)} AS anomaly_mean",
    )
    return means_df.selectExpr("*", "anomaly_mean - normal_mean AS score_gap")
