from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from meterwatch import runtime
from meterwatch.queries import cleaning, features, loading, reports
from meterwatch.settings import DEFAULTS, Settings


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_release_removes_only_its_own_checkpoints(spark):
    shared_dir = Path(urlsplit(runtime.get_shared_folder(spark)).path)
    assert shared_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    external_df = spark.range(5).checkpoint()
    paths_before = set(shared_dir.iterdir())
    materialized_df = runtime.materialize(spark.range(3))
    assert set(shared_dir.iterdir()) > paths_before

    runtime.release_checkpoints(materialized_df.union(external_df))
    assert set(shared_dir.iterdir()) == paths_before
    assert external_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_task_count_scales_with_input_size(spark):
    assert runtime.task_count(spark, 0) == 1
    assert runtime.task_count(spark, 10**10) == 10**4


def test_settings_validation_and_json_round_trip():
    settings = replace(DEFAULTS, buildings=("a", "b"), tariff_per_kwh=0.3)
    assert Settings.from_json(settings.to_json()) == settings
    with pytest.raises(ValueError, match="contamination"):
        replace(DEFAULTS, contamination=5)
    with pytest.raises(ValueError, match="Unknown settings: tarif"):
        Settings.from_json('{"tarif": 1}')


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    assert "In(building_id" in physical_plan(
        loading.keep_top_buildings(spark, data_dir), capsys
    )
    alerts_plan = physical_plan(reports.score_alerts(spark, data_dir), capsys)
    assert "GreaterThan(forest_score,0.6)" in alerts_plan
    votes_plan = physical_plan(reports.vote_distribution(spark, data_dir), capsys)
    assert "ReadSchema: struct<pred_iso:int,pred_lof:int,pred_robust:int>" in votes_plan


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_baselines,
        cleaning.offline_periods,
        loading.hourly_spacing_audit,
    ],
)
def test_buildings_that_fit_in_one_task_are_shuffled_once(
    spark, data_dir, capsys, query
):
    assert physical_plan(query(spark, data_dir), capsys).count(") Exchange") == 1


def test_rolling_baselines_plan_has_no_window_operator(spark, data_dir, capsys):
    assert ") Window" not in physical_plan(
        features.rolling_baselines(spark, data_dir), capsys
    )
