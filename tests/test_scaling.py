import math

import pytest

from meterwatch.operators.scaling import Scaler
from meterwatch.runtime import create_local_df

SCHEMA = "load double, hour int, unused double"
ROWS = [
    (-2.5, 3, None),
    (math.inf, 23, math.nan),
    (7.0, None, -math.inf),
    (math.nan, 0, None),
]


def test_fit_while_storing_computes_finite_ranges_and_preserves_rows(spark):
    df = create_local_df(spark, ROWS, SCHEMA).repartition(3)
    scaler, stored_df = Scaler.fit_while_storing(df, df.columns)
    assert scaler.ranges == {
        "load": (-2.5, 7.0),
        "hour": (0.0, 23.0),
        "unused": (None, None),
    }
    assert scaler == Scaler.fit(df, df.columns)
    assert stored_df.count() == len(ROWS) and stored_df.exceptAll(df).isEmpty()


@pytest.mark.parametrize("condition", ["false", "hour > 99"])
def test_fit_while_storing_returns_null_ranges_for_empty_input(spark, condition):
    df = spark.range(24).toDF("hour").filter(condition).repartition(2, "hour")
    scaler, stored_df = Scaler.fit_while_storing(df, ["hour"])
    assert scaler.ranges == {"hour": (None, None)} and stored_df.isEmpty()


def test_fit_while_storing_runs_one_spark_job(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("spark.jobGroup.id", "scaler")
    try:
        Scaler.fit_while_storing(spark.range(100), ["id"])
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark_context.statusTracker().getJobIdsForGroup("scaler")) == 1


def test_fit_while_storing_cleans_up_shuffle_files(spark, new_shuffle_bytes):
    _, stored_df = Scaler.fit_while_storing(spark.range(10_000).repartition(2), ["id"])
    assert len(stored_df.collect()) == 10_000
    assert new_shuffle_bytes() == 0
