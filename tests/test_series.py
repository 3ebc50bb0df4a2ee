from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from meterwatch.operators.cleaning import fill_gaps
from meterwatch.operators.features import add_rolling_baselines, add_window_features
from meterwatch.operators.series import BY_BUILDING, POOLED, Series
from meterwatch.runtime import create_local_df
from meterwatch.settings import DEFAULTS
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_by_row_id


def make_series_df(spark, values):
    rows = [(row_id, samples.START, value) for row_id, value in enumerate(values)]
    return create_local_df(
        spark, rows, "row_id bigint, ts timestamp_ntz, electricity double"
    )


@pytest.mark.parametrize("by", [POOLED, BY_BUILDING])
def test_blocks_smaller_than_window_give_identical_results(spark, set_limits, by):
    readings_df = samples.make_readings_df(spark, 600)
    unsplit_plan = Series.plan(readings_df, by)
    set_limits(maxTaskRows=25)
    split_plan = Series.plan(readings_df, by)
    assert not unsplit_plan.cuts and len(split_plan.cuts) > 10

    # The plan was built on the unfiltered data, so some blocks are undersized and some are empty.
    subset_df = readings_df.filter("hour(ts) != 2 OR ts IS NULL")
    for operator in (
        fill_gaps,
        add_window_features,
        lambda df, plan: plan.number(df, "place"),
    ):
        assert_same_rows(
            operator(subset_df, split_plan), operator(subset_df, unsplit_plan), error=0
        )


def test_stored_block_boundaries_are_not_inlined_and_preserve_results(
    spark, set_limits, capsys
):
    readings_df = samples.make_readings_df(spark, 300).select(
        "row_id", "ts", "electricity"
    )
    unsplit_plan = Series.plan(readings_df, POOLED)
    set_limits(minTaskRows=50, inlineCuts=0)
    split_plan = Series.plan(readings_df, POOLED)
    baselines_df = add_rolling_baselines(readings_df, split_plan)
    baselines_df.explain(extended=True)
    assert split_plan.cuts[0] not in capsys.readouterr().out
    assert_same_rows(
        baselines_df, add_rolling_baselines(readings_df, unsplit_plan), error=0
    )
    assert_same_rows(
        fill_gaps(readings_df, split_plan),
        fill_gaps(readings_df, unsplit_plan),
        error=0,
    )


@pytest.mark.parametrize("ts", ["NULL", "'2024-01-01'"])
def test_skewed_building_with_tied_timestamps_is_split_across_partitions(
    spark, set_limits, ts
):
    set_limits(maxTaskRows=1_000)
    df = spark.range(30_000).selectExpr(
        "id AS row_id",
        f"cast({ts} AS timestamp_ntz) AS ts",
        "if(id < 10000, NULL, string(id DIV 10)) AS building_id",
    )
    blocks_df = Series.plan(df, BY_BUILDING).with_history(df, 167)
    partition_counts_df = blocks_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 3_000


def test_gaps_are_filled_forward_then_backward_then_with_zero(spark):
    df = make_series_df(spark, [None, 2.0, float("nan"), 5.0, None]).withColumns(
        {"gas": lit(None).cast("double"), "logger no.": when(col("row_id") == 3, 7)}
    )
    filled = collect_sorted_by_row_id(fill_gaps(df, Series.plan(df, POOLED)))
    assert filled["electricity"].tolist() == [2, 2, 2, 5, 5]
    assert filled["gas"].tolist() == [0] * 5
    assert filled["logger no."].tolist() == [7] * 5


def test_default_window_spans_168_rows(spark):
    df = make_series_df(spark, np.arange(1.0, 171.0))
    features = collect_sorted_by_row_id(
        add_window_features(df, Series.plan(df, POOLED))
    )
    assert features["electricity_rmean"][[0, 1, 168]].tolist() == [1, 1.5, 85.5]
    assert features["electricity_rstd"][0] == 0
    assert features["electricity_lag168"][[167, 168]].tolist() == [0, 1]


def test_spike_causes_no_rounding_error_in_later_constant_windows(spark):
    df = make_series_df(spark, [3e12] + [123456.78, None, 123456.78] * 70)
    after_spike = collect_sorted_by_row_id(
        add_rolling_baselines(df, Series.plan(df, POOLED))
    )[168:]
    assert set(after_spike["electricity_rmean"]) == {123456.78}
    assert (
        set(after_spike["electricity_rstd"])
        == set(after_spike["electricity_dev"])
        == {0}
    )


@pytest.mark.parametrize("window_rows", [1, 7, 64])
def test_rolling_windows_span_arrow_batches(spark, window_rows):
    values = np.random.default_rng(0).normal(size=25_000)
    df = make_series_df(spark, values)
    unsplit_plan = Series.plan(df, POOLED, rows=1)
    settings = replace(DEFAULTS, window_rows=window_rows)
    baselines = collect_sorted_by_row_id(
        add_rolling_baselines(df, unsplit_plan, settings)
    )
    windows = baselines["electricity"].rolling(window_rows, min_periods=1)
    np.testing.assert_allclose(
        baselines["electricity_rmean"], windows.mean(), atol=1e-9
    )
    np.testing.assert_allclose(
        baselines["electricity_rstd"], np.nan_to_num(windows.std()), atol=1e-9
    )
