"""End-to-end tests for the detection pipeline and jobs that use its models, via the CLI where possible."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from meterwatch.cli import main
from meterwatch.operators.selection import select_buildings
from meterwatch.plans.preparation import prepare_model_input
from meterwatch.plans.publishing import CONTROL_COLUMNS
from meterwatch.plans.refitting import load_monthly_model, refit_monthly
from meterwatch.schema import MEASURES, VOTES
from meterwatch.settings import DEFAULTS, WHOLE_ESTATE
from meterwatch.sources.files import is_complete
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_by_row_id

HEADER = ("timestamp", "building_id", *MEASURES)


def write_export(path: Path, rows: list[tuple], columns=HEADER) -> str:
    with path.open("w", newline="", encoding="utf-8") as stream:
        writer = csv.DictWriter(stream, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(dict(zip(HEADER, row[1:])) for row in rows)
    return str(path)


@pytest.fixture(scope="module")
def estate_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("estate")
    export_path = write_export(run_dir / "readings.csv", samples.make_reading_rows(600))
    main(["detect", export_path, f"{run_dir}/out", "--all-buildings"])
    return run_dir / "out"


def test_detectors_flag_expected_fraction_and_label_by_majority_vote(spark, estate_run):
    labelled = collect_sorted_by_row_id(
        spark.read.parquet(f"{estate_run}/results/labelled")
    )
    assert sorted(labelled["line_no"]) == list(range(2, 602))
    assert labelled[list(VOTES)].sum().tolist() == [30, 30, 30]
    assert (labelled["anomaly_votes"] == labelled[list(VOTES)].sum(axis=1)).all()
    assert (labelled["is_anomaly"] == (labelled["anomaly_votes"] >= 2)).all()
    assert (labelled["vote_iso"] == (labelled["anomaly_score"] > 0)).all()


def test_run_writes_all_result_tables(spark, estate_run, capsys):
    main(["assess", str(estate_run)])
    assert "timestamp_quality" in capsys.readouterr().out
    other_tables = {
        "anomaly_predictions",
        "building_summary",
        "input_profile",
        "top_features",
        "fitness",
    }
    written_tables = {
        marker.parent.name for marker in estate_run.glob("results/*/_SUCCESS")
    }
    assert written_tables >= set(CONTROL_COLUMNS) | other_tables
    assert is_complete(spark, f"{estate_run}/results")


def test_work_lists_are_consistent_with_labels_and_reports(spark, estate_run):
    def read_result(name):
        return spark.read.parquet(f"{estate_run}/results/{name}").toArrow().to_pandas()

    labelled = read_result("labelled")
    anomalies = read_result("anomalies")
    assert set(anomalies["row_id"]) == set(
        labelled["row_id"][labelled["is_anomaly"] == 1]
    )
    assert set(read_result("alerts")["row_id"]) == set(
        labelled["row_id"][labelled["isolation_score"] > 0.6]
    )
    anomaly_rates = labelled.groupby("building_id")["is_anomaly"].mean()
    assert set(read_result("inspection_list")["building_id"]) == set(
        anomaly_rates.index[anomaly_rates > 0.1]
    )
    assert anomalies["cost"].sum() == pytest.approx(
        read_result("excess_cost")["cost"][0]
    )
    type_counts = read_result("anomaly_type_breakdown").query("anomaly_count > 0")
    assert anomalies["anomaly_type"].value_counts().to_dict() == dict(
        type_counts.to_numpy()
    )


def test_saved_models_reproduce_original_scores(spark, estate_run, tmp_path):
    main(["score", f"{estate_run}/readings", f"{estate_run}/models", str(tmp_path)])
    columns = [
        "line_no",
        "isolation_score",
        "robust_distance",
        "vote_iso",
        "vote_robust",
    ]
    original = spark.read.parquet(f"{estate_run}/results/labelled").select(columns)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").select(columns), original, error=0
    )


def test_job_cleans_up_checkpoint_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    export_path = write_export(
        tmp_path / "readings.csv", samples.make_reading_rows(250)
    )
    main(["detect", export_path, f"{tmp_path}/out", "--buildings", "hall"])
    assert set(checkpoint_dir.rglob("part-*")) == files_before


def test_explicit_building_list_overrides_coverage_based_selection(spark):
    readings = samples.make_readings_df(spark, 200)
    selected = select_buildings(
        readings, replace(DEFAULTS, buildings=("Hall", "nowhere"))
    )
    assert {row.building_id for row in selected.collect()} == {"Hall"}
    assert select_buildings(readings.drop("building_id")).count() == 200


def test_refitting_one_month_preserves_other_monthly_models(spark, tmp_path):
    march = date(2024, 3, 1)
    april = date(2024, 4, 1)
    models_path = f"{tmp_path}/models"
    shifted_ts = expr("if(humidity > 50, ts + INTERVAL 30 DAYS, ts)")
    readings = samples.make_readings_df(spark, 400).withColumn("ts", shifted_ts)
    initial_scores = collect_sorted_by_row_id(refit_monthly(readings, models_path))
    april_cutoff = load_monthly_model(spark, models_path, april)[2].cutoff
    refit_scores = collect_sorted_by_row_id(
        refit_monthly(
            readings, models_path, replace(WHOLE_ESTATE, seed=1), months=[april]
        )
    )

    assert load_monthly_model(spark, models_path, april)[2].cutoff != april_cutoff
    _, scaler, forest = load_monthly_model(spark, models_path, march)
    features = prepare_model_input(readings, WHOLE_ESTATE).features.where(
        "month(ts) = 3"
    )
    rescored = forest.add_vote(
        forest.add_score(features.withColumn("features", scaler.vector()))
    )
    expected = initial_scores["anomaly_score"][initial_scores["month_start"] == march]
    np.testing.assert_array_equal(
        collect_sorted_by_row_id(rescored)["anomaly_score"], expected
    )

    readings.write.parquet(f"{tmp_path}/readings")
    main(["score-monthly", f"{tmp_path}/readings", models_path, str(tmp_path)])
    predictions = collect_sorted_by_row_id(spark.read.parquet(f"{tmp_path}/scores"))
    assert set(predictions["model_month"][predictions["ts"].isna()]) == {april}
    for month, training_scores in ((3, expected), (4, refit_scores["anomaly_score"])):
        inference_scores = predictions["anomaly_score"][
            predictions["ts"].dt.month == month
        ]
        np.testing.assert_array_equal(inference_scores, training_scores)
