"""Threshold detector scores into votes and combine the votes into an anomaly label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, percentile_approx, when

from meterwatch.functions.times import month_start
from meterwatch.operators.percentiles import column_percentiles
from meterwatch.schema import VOTES, require_columns
from meterwatch.settings import DEFAULTS, Settings

_PREDICTION_COLUMNS = ("pred_iso", "pred_lof", "pred_robust")


def compute_score_cutoff(
    scored_df: DataFrame,
    score_col: str,
    settings: Settings = DEFAULTS,
    row_count: int | None = None,
) -> float | None:
    """Return the exact score percentile that leaves the expected fraction of anomalies above it."""
    return column_percentiles(
        scored_df, [score_col], [settings.cutoff_fraction], row_count
    )[score_col].values[0]


def vote_above_cutoff(score: Column, cutoff: Column | float | None) -> Column:
    """Return 1 for scores strictly above the cutoff, else 0, so tied scores get the same vote."""
    return when(score > cutoff, 1).otherwise(0)


def add_contamination_vote(
    scored_df: DataFrame, score_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the global ``cutoff`` for ``score_col``, and each row's ``margin`` and ``vote``."""
    score = col(score_col)
    cutoff = lit(compute_score_cutoff(scored_df, score_col, settings)).cast("double")
    return scored_df.withColumns(
        {
            "cutoff": cutoff,
            "margin": score - cutoff,
            "vote": vote_above_cutoff(score, cutoff),
        }
    )


def estimate_monthly_cutoffs(
    scored_df: DataFrame,
    score_col: str,
    settings: Settings = DEFAULTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly cutoffs within ``rank_error``, with the exact count of rows above each."""
    monthly_df = scored_df.filter("ts IS NOT NULL").select(
        month_start().alias("month_start"), score_col
    )
    approx_cutoff = percentile_approx(
        score_col, settings.cutoff_fraction, round(2 / rank_error)
    )
    cutoffs_df = monthly_df.groupBy("month_start").agg(approx_cutoff.alias("cutoff"))
    # The cutoffs are safe to broadcast: at most twelve rows per year.
    return (
        monthly_df.join(broadcast(cutoffs_df), "month_start")
        .groupBy("month_start", "cutoff")
        .agg(
            expr("count(*) AS records"),
            expr(f"count_if({score_col} > cutoff) AS flagged"),
        )
        .select("month_start", "records", "cutoff", "flagged")
    )


def add_majority_vote(votes_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``anomaly_votes``, the sum of the three votes, and the ``is_anomaly`` label."""
    vote_sum = " + ".join(VOTES)
    return votes_df.selectExpr(
        "*",
        f"{vote_sum} AS anomaly_votes",
        f"int({vote_sum} >= {settings.votes_needed}) AS is_anomaly",
    )


def label_predictions(
    predictions_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the standard vote, score and label columns to archived batch or streaming predictions.

    The archive encodes outliers as -1 and stores the isolation forest's raw score and cutoff.
    """
    required_cols = [*_PREDICTION_COLUMNS, "forest_score", "forest_cutoff"]
    require_columns(predictions_df.columns, required_cols, "the detectors' output")
    votes_df = predictions_df.selectExpr(
        "*",
        *(
            f"if({pred_col} = -1, 1, 0) AS {vote_col}"
            for pred_col, vote_col in zip(_PREDICTION_COLUMNS, VOTES)
        ),
        "forest_score AS isolation_score",
        "forest_score - forest_cutoff AS anomaly_score",
    )
    return add_majority_vote(votes_df, settings)
