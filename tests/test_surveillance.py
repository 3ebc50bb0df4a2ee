"""Tests for drift, incidents, stuck meters and injected faults, using data with known results."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from meterwatch.operators.audits import find_stuck_runs
from meterwatch.operators.drift import compute_drift_by_measure
from meterwatch.reports.anomalies import group_into_episodes
from meterwatch.runtime import create_local_df
from tests.samples import START

READING_SCHEMA = (
    "row_id bigint, ts timestamp_ntz, building_id string, electricity double"
)


def timestamp_at(hours: int):
    return START + timedelta(hours=hours)


@pytest.fixture
def year(spark):
    """Return one year of hourly readings with stable electricity and seasonal temperature."""
    return spark.range(8_760).selectExpr(
        "id AS row_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2023-01-01') AS ts",
        "'hall' AS building_id",
        "50 + hash(id) / 1e9 AS electricity",
        "10 - 15 * cos(id / 1394) + hash(-id) / 1e9 AS temperature",
    )


def test_drift_ignores_seasonality_and_detects_mean_shift(year):
    def get_drift_flags(recent_df):
        return dict(
            compute_drift_by_measure(year, recent_df)
            .select("measure", "has_shifted")
            .collect()
        )

    winter_df = year.filter("month(ts) <= 2 OR row_id % 97 = 0")
    assert get_drift_flags(winter_df) == {"electricity": 0, "temperature": 0}
    shifted_df = winter_df.withColumn("electricity", col("electricity") + 2)
    assert get_drift_flags(shifted_df) == {"electricity": 1, "temperature": 0}
    assert get_drift_flags(year.limit(0)) == {"electricity": None, "temperature": None}


def test_episodes_end_at_gap_or_normal_reading_and_count_duplicates_once(spark):
    hour_flags = [
        (0, 1),
        (1, 1),
        (4, 1),
        (148, 1),
        (149, 1),
        (150, 1),
        (1, 1),
        (149, 0),
    ]
    rows = [
        (n, timestamp_at(h), "hall", 10.0**n, flag, n / 10)
        for n, (h, flag) in enumerate(hour_flags)
    ]
    labelled_df = create_local_df(
        spark, rows, f"{READING_SCHEMA}, is_anomaly int, isolation_score double"
    )
    assert sorted(group_into_episodes(labelled_df).collect()) == [
        ("hall", 0, timestamp_at(0), timestamp_at(4), 3, 0.6, 1_000_101),
        ("hall", 3, timestamp_at(148), timestamp_at(148), 1, 0.3, 1_000),
        ("hall", 5, timestamp_at(150), timestamp_at(150), 1, 0.5, 100_000),
    ]


def test_stuck_runs_span_nulls_and_exclude_zeros(spark):
    values = [1.0, 2.0, 2.0, None, 2.0, 0.0, 0.0, 0.0, 2.0, 2.0]
    readings_df = create_local_df(
        spark,
        [(n, timestamp_at(n), "hall", x) for n, x in enumerate(values)],
        READING_SCHEMA,
    )
    assert find_stuck_runs(readings_df, 3).collect() == [
        ("hall", "electricity", 1, timestamp_at(1), timestamp_at(4), 3, 2.0)
    ]


@pytest.mark.parametrize("least", [1, 4])
def test_stuck_runs_span_blocks_without_materializing_values(
    spark, set_limits, capsys, least
):
    set_limits(maxTaskRows=25)
    rng = Random(0)
    run_lengths = [1, 1, 1, 2, 3, 5, 40]
    runs = [
        [rng.choice([None, 0.0, 1.0, 2.0])] * rng.choice(run_lengths) for _ in range(60)
    ]
    indexed_values = list(enumerate(sum(runs, [])))
    expected = []
    for value, run in groupby(
        (pair for pair in indexed_values if pair[1] is not None), lambda p: p[1]
    ):
        row_ids = [n for n, _ in run]
        if value and len(row_ids) >= least:
            run_summary = (
                row_ids[0],
                timestamp_at(row_ids[0]),
                timestamp_at(row_ids[-1]),
                len(row_ids),
                value,
            )
            expected.append(("hall", "electricity", *run_summary))

    readings_df = create_local_df(
        spark,
        [(n, timestamp_at(n), "hall", x) for n, x in indexed_values],
        READING_SCHEMA,
    )
    stuck_runs_df = find_stuck_runs(readings_df, least)
    assert sorted(stuck_runs_df.collect()) == expected
    stuck_runs_df.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
