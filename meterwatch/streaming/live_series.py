"""Rolling baselines and anomaly scores for a feed ordered by ``row_id`` within each building.

A stateful per-key operator would send all rows of a skewed building to one task. Instead, each
building's trailing rows are stored in a state table and prepended to the next micro-batch, which
then runs through the batch operators. Skewed buildings are therefore split like any long series,
and streaming features are computed by the same code as training features. Each micro-batch reads
and writes state only for the buildings it contains.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from meterwatch.operators.audits import flag_late_arrivals
from meterwatch.operators.cleaning import fill_gaps
from meterwatch.operators.features import add_model_features, add_rolling_baselines
from meterwatch.operators.groups import join_group_stats
from meterwatch.operators.series import ARRIVAL_ORDER, BY_BUILDING, Series
from meterwatch.plans.models import FittedModels, require_same_features
from meterwatch.reports.anomalies import is_alert
from meterwatch.runtime import materialize, release_checkpoints, run_concurrently
from meterwatch.schema import HAS_KEY, MEASURES, get_existing_columns
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.keyed_table import BY_BUILDING_HASH, KeyedTable
from meterwatch.sources.tables import deduplicate_feed
from meterwatch.streaming.batches import append_batch, for_each_batch, read_appended

_READING_SCHEMA = (
    "row_id bigint, ts timestamp_ntz, building_id string, electricity double"
)
_DEVIATION_SCHEMA = f"{_READING_SCHEMA}, electricity_rmean double, electricity_rstd double, electricity_dev double"
_SCORE_SCHEMA = (
    f"{_READING_SCHEMA}, electricity_dev double, isolation_score double, alert int"
)

# Takes the gap-filled rows (``is_new`` is false for rows from state), their series and batch ID.
_EmitCallback = Callable[[DataFrame, Series, int], None]


def track_deviation(
    feed_df: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Append each accepted reading with its rolling electricity baseline to ``deviations``."""

    def emit(filled_df: DataFrame, series: Series, batch_id: int) -> None:
        baselines_df = add_rolling_baselines(filled_df, series, settings)
        append_batch(
            baselines_df.filter("is_new").drop("is_new"),
            f"{folder}/deviations",
            batch_id,
        )

    return _process_building_series(feed_df, folder, ["electricity"], settings, emit)


def read_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deviations that :func:`track_deviation` has written so far."""
    return read_appended(spark, f"{folder}/deviations", _DEVIATION_SCHEMA)


def score_feed(feed_df: DataFrame, model_folder: str, folder: str) -> DataStreamWriter:
    """Score accepted readings with the saved isolation forest into ``scores`` and ``alerts``."""
    models = FittedModels.load(feed_df.sparkSession, model_folder)
    require_same_features(models.scaler, feed_df)
    settings = models.settings

    def emit(filled_df: DataFrame, series: Series, batch_id: int) -> None:
        features_df = add_model_features(
            models.bounds.cap(filled_df), series, settings
        ).filter("is_new")
        output_cols = ("row_id", "ts", "building_id", "electricity", "electricity_dev")
        vectors_df = features_df.select(
            *output_cols, models.scaler.vector().alias("features")
        )
        scored_df = models.forest.add_score(vectors_df).drop("features")
        flagged_df = scored_df.withColumn("alert", is_alert(settings).cast("int"))
        written_df = append_batch(flagged_df, f"{folder}/scores", batch_id)
        append_batch(written_df.filter("alert = 1"), f"{folder}/alerts", batch_id)

    return _process_building_series(
        feed_df, folder, get_existing_columns(feed_df, MEASURES), settings, emit
    )


def read_scores(spark: SparkSession, folder: str, table: str = "scores") -> DataFrame:
    """Read the ``scores`` or ``alerts`` that :func:`score_feed` has written so far."""
    return read_appended(spark, f"{folder}/{table}", _SCORE_SCHEMA)


def _process_building_series(
    feed_df: DataFrame,
    folder: str,
    measures: Sequence[str],
    settings: Settings,
    emit: _EmitCallback,
) -> DataStreamWriter:
    """For each micro-batch, quarantine invalid rows, forward-fill gaps and call ``emit``.

    A row goes to ``quarantine`` if its key is missing, its timestamp precedes that of an earlier
    arrival for its building, or its ``row_id`` is at or below the building's high-water mark.
    """
    readings_df = feed_df.select("row_id", "ts", "building_id", *measures)
    payload_df = readings_df.drop("building_id")
    state_schema = f"building_id string, last_id bigint, recent array<{payload_df.schema.simpleString()}>"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_table = KeyedTable(
            spark, f"{folder}/carried", state_schema, BY_BUILDING, BY_BUILDING_HASH
        )
        state_table.undo(batch_id)
        new_df = materialize(deduplicate_feed(batch_df))
        state_df = materialize(_join_carried_state(new_df, state_table))
        joined_df = join_group_stats(
            new_df.filter(HAS_KEY), state_df.drop("recent"), BY_BUILDING
        )
        problem_sql = "if(row_id <= last_id, 'already_passed', NULL) AS problem"
        validated_df = joined_df.selectExpr(
            *new_df.columns, "true AS is_new", problem_sql
        )
        missing_key_df = new_df.filter(f"NOT ({HAS_KEY})").selectExpr(
            "*", "true", "'no_key'"
        )
        history_df = state_df.selectExpr(
            "building_id", "inline(recent)", "false AS is_new"
        )
        combined_df = materialize(
            validated_df.union(missing_key_df).unionByName(
                history_df, allowMissingColumns=True
            )
        )

        candidates_df = combined_df.filter("problem IS NULL").drop("problem")
        series = Series.plan(candidates_df, BY_BUILDING, ARRIVAL_ORDER)
        flagged_df = series.between_steps(flag_late_arrivals(candidates_df, series))
        accepted_df = flagged_df.filter("NOT is_late").drop("is_late")
        filled_df = materialize(
            fill_gaps(accepted_df, series, measures, backward=False)
        )
        late_df = (
            flagged_df.filter("is_late")
            .drop("is_late")
            .withColumn("problem", lit("late"))
        )
        rejected_df = (
            combined_df.filter("problem IS NOT NULL")
            .unionByName(late_df)
            .drop("is_new")
        )
        next_state_df = (
            _get_trailing_rows(filled_df, series, settings)
            .groupBy("building_id")
            .agg(F.max("row_id"), collect_list(struct(*payload_df.columns)))
            .toDF("building_id", "last_id", "recent")
        )
        run_concurrently(
            spark,
            lambda: emit(filled_df, series, batch_id),
            lambda: append_batch(
                rejected_df.hint("rebalance"), f"{folder}/quarantine", batch_id
            ),
            lambda: state_table.upsert(next_state_df, batch_id),
        )
        release_checkpoints(new_df, state_df, combined_df, flagged_df, filled_df)

    return for_each_batch(readings_df, folder, process_batch)


def _join_carried_state(batch_df: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Left-join the batch's distinct buildings to their state from previous batches."""
    buildings_df = batch_df.filter(HAS_KEY).select("building_id").distinct()
    buckets = buildings_df.selectExpr(f"collect_set({BY_BUILDING_HASH})").first()[0]
    return buildings_df.join(state_table.read(buckets), "building_id", "left")


def _get_trailing_rows(
    filled_df: DataFrame, series: Series, settings: Settings
) -> DataFrame:
    """Return each building's latest ``window_rows`` rows, with a salted first pass if skewed."""

    def get_latest_rows(df: DataFrame, partition_by: str) -> DataFrame:
        rank = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY row_id DESC)"
        )
        return (
            df.withColumn("back", rank)
            .filter(f"back <= {settings.window_rows}")
            .drop("back")
        )

    if series.cuts:
        filled_df = get_latest_rows(
            filled_df, f"building_id, pmod(xxhash64(row_id), {series.tasks})"
        )
    return get_latest_rows(filled_df, "building_id")
