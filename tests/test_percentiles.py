import numpy as np
import pytest
from pyspark.sql.functions import expr

from meterwatch.detectors.votes import estimate_monthly_cutoffs
from meterwatch.operators.cleaning import estimate_cap_bounds
from meterwatch.operators.groups import Groups
from meterwatch.operators.percentiles import column_percentiles, group_percentiles
from meterwatch.runtime import create_local_df

FRACTIONS = [0, 0.01, 0.5, 0.5, 0.99, 1]


@pytest.mark.parametrize("buffer_rows", [3, 100_000])
def test_column_percentiles_are_exact_for_any_distribution(
    spark, set_limits, buffer_rows
):
    set_limits(percentileRows=buffer_rows)
    rng, num_rows = np.random.default_rng(0), 2_000
    columns = {
        "wide": rng.choice([-1, 1], num_rows) * 10 ** rng.uniform(-300, 300, num_rows),
        "adjacent": np.append(
            1 + rng.integers(50, size=num_rows - 1) * 2.0**-52, 1.001
        ),
        "tied": rng.choice([-0.0, 0.0, 0.3, 7.0], num_rows),
        "gappy": rng.choice([np.nan, np.inf, -np.inf, 1.0, 2.5], num_rows),
        "empty": np.full(num_rows, np.nan),
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    actual = column_percentiles(df.repartition(3), list(columns), FRACTIONS)

    assert actual.pop("empty") == (0, (None,) * len(FRACTIONS))
    for name, (value_count, values) in actual.items():
        finite_values = columns[name][np.isfinite(columns[name])]
        assert value_count == len(finite_values)
        np.testing.assert_allclose(
            values, np.quantile(finite_values, FRACTIONS), rtol=1e-12
        )
    assert actual["adjacent"].values[2] == np.median(columns["adjacent"])


@pytest.mark.parametrize("broadcast_rows", [2, 1_000])
def test_group_percentiles_handle_skewed_groups(spark, set_limits, broadcast_rows):
    set_limits(percentileRows=10, maxTaskRows=200, broadcastRows=broadcast_rows)
    df = spark.range(3_000).selectExpr(
        "id AS row_id",
        "if(id < 2000, -1, int(sqrt(id - 2000))) AS key",
        "rint(sin(id) * 999) AS x",
    )
    actual = group_percentiles(df, Groups.measure(df, ["key"]), "x", [0.95]).collect()
    expected = df.toArrow().to_pandas().groupby("key")["x"].quantile(0.95)
    assert {row.key: row.percentiles[0] for row in actual} == pytest.approx(
        expected.to_dict()
    )


def test_estimated_bounds_are_within_rank_error_tolerance(spark):
    num_rows = 200_000
    df = spark.range(num_rows).selectExpr("double(id) AS gas", "double('nan') AS steam")
    bounds = {
        row.meter: row for row in estimate_cap_bounds(df.repartition(7)).collect()
    }
    assert bounds["steam"][1:] == (0, None, None)
    assert bounds["gas"].value_count == num_rows
    assert bounds["gas"].lower_bound / num_rows == pytest.approx(0.01, abs=0.0005)
    assert bounds["gas"].upper_bound / num_rows == pytest.approx(0.99, abs=0.0005)


def test_monthly_cutoffs_report_exact_flagged_counts(spark):
    scored_df = spark.range(60_000).select(
        expr("try_make_timestamp_ntz(2024, int(id DIV 20000), 1, 0, 0, 0) AS ts"),
        expr("sin(id) AS score"),
    )
    rows = scored_df.toArrow().to_pandas()
    monthly_cutoffs = estimate_monthly_cutoffs(scored_df, "score").collect()
    assert sorted(month.month_start.month for month in monthly_cutoffs) == [1, 2]
    for month in monthly_cutoffs:
        scores = rows["score"][rows["ts"].dt.month == month.month_start.month]
        assert (month.records, month.flagged) == (
            len(scores),
            (scores > month.cutoff).sum(),
        )
        assert month.flagged / month.records == pytest.approx(0.05, abs=0.001)
