"""Persisted rolling electricity baselines, refreshed incrementally for each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from meterwatch.operators.features import add_rolling_baselines
from meterwatch.operators.groups import join_group_stats
from meterwatch.operators.series import BY_BUILDING, Series
from meterwatch.runtime import materialize, release_checkpoints
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.keyed_table import BY_MONTH, KeyedTable
from meterwatch.sources.tables import deduplicate_feed

_READING_COLUMNS = ("delivery", "row_id", "ts", "building_id", "electricity")
_BASELINE_COLUMNS = ("electricity_rmean", "electricity_rstd", "electricity_dev")
_SCHEMA = (
    "delivery int, row_id bigint, ts timestamp_ntz, building_id string, electricity double, "
    "electricity_rmean double, electricity_rstd double, electricity_dev double"
)
_SORT_COLUMNS = ("ts", "delivery", "row_id")
# Null-safe (building, day) join key. Null timestamps map to a sentinel day that sorts last.
_SERIES_DAY_EXPRS = (
    "struct(building_id) AS series",
    f"coalesce(unix_date(date(ts)), {2**31 - 1}) AS day",
)


class BaselineStore:
    """Stores every delivered reading with its building's rolling baseline.

    Readings are never replaced. Those with the same timestamp are ordered earliest delivery first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        partitioning: str = BY_MONTH,
    ):
        self.table = KeyedTable(
            spark, path, _SCHEMA, ("delivery", "row_id"), partitioning
        )
        self.settings = settings

    def create(self, readings_df: DataFrame) -> None:
        """Initialize the table with ``readings_df`` as delivery 0, overwriting existing data."""
        self.table.replace(
            self._roll(_tag_with_delivery(readings_df, 0), ["electricity"])
        )

    def refresh(self, readings_df: DataFrame, delivery: int) -> DataFrame:
        """Upsert a delivery and return its rows plus the existing rows whose windows include them.

        The operation is idempotent, and the resulting table matches a full recomputation.
        """
        new_df = materialize(
            deduplicate_feed(_tag_with_delivery(readings_df, delivery))
        )
        existing_df = (
            self.table.read()
            .filter(f"delivery != {delivery}")
            .select(*_READING_COLUMNS)
        )
        days_df = materialize(self._days_within_reach(existing_df, new_df))
        context_df = join_group_stats(
            existing_df.selectExpr("*", *_SERIES_DAY_EXPRS), days_df, ["series", "day"]
        )
        combined_df = materialize(
            context_df.select(*_READING_COLUMNS).unionByName(new_df)
        )
        # A window contains a new row if and only if the rolling mean of this flag is positive.
        flagged_df = combined_df.withColumn(
            "is_new", expr(f"double(delivery = {delivery})")
        )
        baselines_df = self._roll(flagged_df, ["electricity", "is_new"])
        changed_df = materialize(
            baselines_df.filter("is_new_rmean > 0").select(
                *_READING_COLUMNS, *_BASELINE_COLUMNS
            )
        )
        release_checkpoints(new_df, days_df, combined_df)
        self.table.upsert(changed_df)
        return changed_df

    def _roll(self, df: DataFrame, columns: list[str]) -> DataFrame:
        series = Series.plan(df, BY_BUILDING, _SORT_COLUMNS)
        return add_rolling_baselines(df, series, self.settings, columns)

    def _days_within_reach(
        self, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Return each building's days that contain a new row or are within one window of one.

        Uses daily row counts to avoid sorting or shuffling the full history.
        """
        flagged_df = existing_df.selectExpr(
            *_SERIES_DAY_EXPRS, "false AS is_new"
        ).union(new_df.selectExpr(*_SERIES_DAY_EXPRS, "true"))
        asc_window, desc_window = (
            f"OVER (PARTITION BY series ORDER BY day {direction} ROWS UNBOUNDED PRECEDING)"
            for direction in ("ASC", "DESC")
        )
        rows_since_new_sql = (
            f"up_to - held - max(if(has_new, up_to, NULL)) {asc_window}"
        )
        rows_until_new_sql = (
            f"min(if(has_new, up_to - held, NULL)) {desc_window} - up_to"
        )
        return (
            flagged_df.groupBy("series", "day")
            .agg(expr("count_if(NOT is_new) AS held"), expr("any(is_new) AS has_new"))
            .selectExpr("*", f"sum(held) {asc_window} AS up_to")
            .selectExpr(
                "series",
                "day",
                f"least({rows_since_new_sql}, {rows_until_new_sql}) AS rows_between",
            )
            .filter(f"rows_between < {self.settings.window_rows - 1}")
            .drop("rows_between")
        )


def _tag_with_delivery(readings_df: DataFrame, delivery: int) -> DataFrame:
    return readings_df.withColumn("delivery", lit(delivery)).select(*_READING_COLUMNS)
