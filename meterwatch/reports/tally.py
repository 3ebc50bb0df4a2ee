"""The tally: a small pre-aggregation of labelled readings that most reports are derived from.

Reports that call :func:`to_tally_schema` accept either labelled rows or a tally. A standalone
report reads only the columns it needs; a job with many reports calls :func:`build_tally` to scan
the input once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterwatch.functions.times import hour_of_day, month_of_year
from meterwatch.schema import VOTES
from meterwatch.settings import DEFAULTS, Settings

_GROUP_KEYS = ("hour", "month", *VOTES, "anomaly_votes", "is_anomaly")
_SUM_COLUMNS = ("records", "alerts", "electricity_total", "score_total")


def to_tally_schema(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Project labelled rows to the tally schema, or return an existing tally unchanged.

    Null timestamps map to hour 0 and month 0.
    """
    if set(_SUM_COLUMNS) <= set(df.columns):
        return df
    return df.withColumns({"hour": hour_of_day(), "month": month_of_year()}).selectExpr(
        *_GROUP_KEYS,
        "1L AS records",
        f"bigint(isolation_score > {settings.alert_score!r}d) AS alerts",
        "electricity AS electricity_total",
        "anomaly_score AS score_total",
    )


def build_tally(labelled_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate by hour, month and votes into a local relation of at most 24 x 13 x 8 rows."""
    agg_exprs = [expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    tally_df = (
        to_tally_schema(labelled_df, settings).groupBy(*_GROUP_KEYS).agg(*agg_exprs)
    )
    return labelled_df.sparkSession.createDataFrame(
        tally_df.toArrow(), tally_df.schema
    ).coalesce(1)


def conditional_mean_sql(sum_column: str, is_anomaly: int) -> str:
    """Build SQL for the per-record mean of a tally's ``sum_column``, filtered by ``is_anomaly``."""
    filter_clause = f"FILTER (WHERE is_anomaly = {is_anomaly})"
    return f"(sum({sum_column}) {filter_clause} / sum(records) {filter_clause})"
