"""Streaming tests that stop each job after every delivery and replay its last batch on restart."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from meterwatch.detectors.votes import label_predictions
from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.operators.features import add_rolling_baselines
from meterwatch.operators.selection import coverage_by_building
from meterwatch.operators.series import BY_BUILDING, Series
from meterwatch.plans.reading_store import ReadingStore
from meterwatch.plans.scoring import score_readings, train_models
from meterwatch.reports.buildings import aggregate_building_metrics
from meterwatch.runtime import create_local_df
from meterwatch.schema import HAS_KEY, MEASURES, PREDICTIONS_SCHEMA, READINGS_SCHEMA
from meterwatch.settings import Settings
from meterwatch.streaming import ingest, live_series, monitors
from meterwatch.streaming.batches import process_available, read_feed
from tests import brute_force, samples
from tests.comparing import assert_same_rows
from tests.test_file_sources import EXPORTS

READINGS = samples.make_reading_rows(900)
PREDICTIONS = samples.make_prediction_rows(300)


def delete_last_commit(output: Path):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output / "checkpoint/commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()


def run_incremental_deliveries(spark, tmp_path, deliveries, schema, job):
    for index, rows in enumerate(deliveries):
        create_local_df(spark, rows, schema).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        if index:
            delete_last_commit(tmp_path / "out")
        process_available(job(read_feed(spark, f"{tmp_path}/feed", schema)))


def expected_filled_readings(spark):
    """Return the readings a streaming job accepts, forward-filled with a plain window function."""
    cumulative_window = "OVER (PARTITION BY building_id ORDER BY row_id)"
    return (
        nullify_non_finite(
            create_local_df(spark, READINGS, READINGS_SCHEMA).filter(HAS_KEY)
        )
        .withColumn("latest", expr(f"max(ts) {cumulative_window}"))
        .filter("ts = latest")
        .withColumns(
            {
                m: expr(f"coalesce(last({m}, true) {cumulative_window}, 0)")
                for m in MEASURES
            }
        )
    )


def test_ingests_each_file_exactly_once(spark, tmp_path, set_limits):
    set_limits(wholeFileBytes=1_000)
    files = list(EXPORTS.items())
    output = tmp_path / "out"
    for index, new_files in enumerate([files[:2], files[2:]]):
        folder = samples.write_files(tmp_path / "drop", dict(new_files))
        if index:
            delete_last_commit(output)
        process_available(ingest.ingest_drop_folder(spark, folder, str(output)))

    ingested_df = ingest.read_ingested(spark, str(output)).drop("extras")
    assert sorted(ingested_df.collect()) == brute_force.parse_drop_folder(EXPORTS)
    assert spark.read.parquet(f"{output}/quarantine/lines").count() == 2


def test_upsert_keeps_highest_row_id_regardless_of_arrival_order(spark, tmp_path):
    streaming_store, batch_store = (
        ReadingStore(spark, f"{tmp_path}/{name}") for name in ("out", "batch")
    )
    batch_store.create(create_local_df(spark, READINGS, READINGS_SCHEMA))

    def job(feed):
        return monitors.maintain_latest_readings(feed, streaming_store)

    run_incremental_deliveries(
        spark, tmp_path, [READINGS[400:], READINGS[:500]], READINGS_SCHEMA, job
    )
    assert_same_rows(streaming_store.read(), batch_store.read(), error=0)


def test_coverage_counts_duplicate_rows_once(spark, tmp_path):
    table = monitors.coverage_table(spark, f"{tmp_path}/out")

    def job(feed):
        return monitors.maintain_coverage(feed, table)

    run_incremental_deliveries(
        spark, tmp_path, [READINGS[:890], READINGS[880:] * 2], READINGS_SCHEMA, job
    )
    expected_df = coverage_by_building(
        create_local_df(spark, READINGS, READINGS_SCHEMA)
    )
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_streaming_summary_matches_batch_summary(spark, tmp_path):
    table = monitors.summary_table(spark, f"{tmp_path}/out")

    def job(feed):
        return monitors.maintain_building_summary(label_predictions(feed), table)

    run_incremental_deliveries(
        spark, tmp_path, [PREDICTIONS[3:], PREDICTIONS[:3]], PREDICTIONS_SCHEMA, job
    )
    actual_df = table.read().drop("needs_inspection")
    expected_df = aggregate_building_metrics(
        label_predictions(create_local_df(spark, PREDICTIONS, PREDICTIONS_SCHEMA))
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_late_predictions_update_daily_rates_by_event_date(spark, tmp_path):
    table = monitors.daily_rates_table(spark, f"{tmp_path}/out")
    start_ts = samples.START
    later_ts = samples.START.replace(year=2026)
    normal = (1, -1, 1, 0.6, 0.5)
    alert = (-1, -1, 1, 0.7, 0.5)
    initial_rows = [
        (1, start_ts, "a", 1.0, None, *normal),
        (2, later_ts, "a", 1.0, None, *normal),
    ]
    late_rows = [
        (3, start_ts, None, 1.0, None, *alert),
        (4, None, "a", 1.0, None, *alert),
    ]

    def job(feed):
        return monitors.maintain_daily_rates(label_predictions(feed), table)

    run_incremental_deliveries(
        spark, tmp_path, [initial_rows, late_rows], PREDICTIONS_SCHEMA, job
    )
    assert sorted(table.read().collect()) == [
        (start_ts.date(), 2, 1, 2, 0, 1, 50.0, 1),
        (later_ts.date(), 1, 0, 1, 0, 0, 0.0, 0),
    ]


@pytest.mark.parametrize("task_rows", [100, 1_000_000])
def test_streaming_baselines_match_batch_for_accepted_rows(
    spark, tmp_path, set_limits, task_rows
):
    set_limits(maxTaskRows=task_rows)
    output = f"{tmp_path}/out"

    def job(feed):
        return live_series.track_deviation(feed, output)

    deliveries = [READINGS[:700], [], READINGS[700:]]
    run_incremental_deliveries(spark, tmp_path, deliveries, READINGS_SCHEMA, job)
    accepted_df = expected_filled_readings(spark)
    actual_df = live_series.read_deviations(spark, output)
    expected_df = add_rolling_baselines(
        accepted_df, Series.plan(accepted_df, BY_BUILDING)
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns), error=0)
    quarantined_rows = spark.read.parquet(f"{output}/quarantine").collect()
    assert actual_df.count() + len(quarantined_rows) == len(READINGS)
    assert {row.problem for row in quarantined_rows} == {"late", "no_key"}


def test_state_retains_week_of_five_minute_readings_for_split_building(
    spark, tmp_path, set_limits
):
    set_limits(maxTaskRows=1_000)
    rows_per_week = 2016
    rows = [
        (n, samples.START, "hall", *[float(n)] * len(MEASURES)) for n in range(3_000)
    ]

    def job(feed):
        return live_series.track_deviation(
            feed, f"{tmp_path}/out", Settings(window_rows=rows_per_week)
        )

    run_incremental_deliveries(
        spark, tmp_path, [rows[:2_900], rows[2_900:]], READINGS_SCHEMA, job
    )
    actual_df = live_series.read_deviations(spark, f"{tmp_path}/out")
    expected = {n: (max(0, n - rows_per_week + 1) + n) / 2 for n in range(3_000)}
    assert dict(
        actual_df.select("row_id", "electricity_rmean").collect()
    ) == pytest.approx(expected)


def test_scores_building_with_lower_row_ids_and_updates_only_its_state(spark, tmp_path):
    def make_reading(row_id, building_id):
        return (row_id, samples.START, building_id, *[1.0] * len(MEASURES))

    def job(feed):
        return live_series.track_deviation(feed, f"{tmp_path}/out")

    deliveries = [
        [make_reading(100, "a")],
        [make_reading(row_id, "b") for row_id in range(10)],
    ]
    run_incremental_deliveries(spark, tmp_path, deliveries, READINGS_SCHEMA, job)
    actual_df = live_series.read_deviations(spark, f"{tmp_path}/out")
    assert sorted(row.row_id for row in actual_df.collect()) == [*range(10), 100]
    last_state_update_df = spark.read.parquet(
        f"{tmp_path}/out/carried/data-0/changes/change=1"
    )
    assert [row.building_id for row in last_state_update_df.collect()] == ["b"]


def test_streaming_scores_match_batch_without_duplicate_alerts(spark, tmp_path):
    output = f"{tmp_path}/out"
    model_folder = f"{tmp_path}/models"
    mostly_constant_measures = {
        name: expr(f"if(hash(row_id) > 2e9, {name}, 40)") for name in MEASURES
    }
    models = train_models(
        samples.make_readings_df(spark, 400, seed=5).withColumns(
            mostly_constant_measures
        ),
        model_folder,
    )

    def job(feed):
        return live_series.score_feed(feed, model_folder, output)

    run_incremental_deliveries(
        spark, tmp_path, [READINGS[:500] * 2, READINGS[450:]], READINGS_SCHEMA, job
    )
    actual_df = live_series.read_scores(spark, output)
    expected_df = score_readings(expected_filled_readings(spark), models).select(
        actual_df.columns
    )
    assert_same_rows(actual_df, expected_df, error=0)
    alerts_df = live_series.read_scores(spark, output, "alerts")
    assert alerts_df.count() > 0
    assert_same_rows(alerts_df, actual_df.filter("isolation_score > 0.6"), error=0)
