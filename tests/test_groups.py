import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from meterwatch.operators.groups import Groups


@pytest.fixture
def skewed(spark):
    """Return skewed data: a hot key with a third of the rows, 20 large and 1,000 small groups."""
    key_expr = "CASE WHEN id < 10000 THEN -1 WHEN id < 20000 THEN id DIV 500 ELSE id DIV 10 END"
    return spark.range(30_000).selectExpr("id AS row_id", f"{key_expr} AS key")


@pytest.mark.parametrize("broadcast_rows", [5, 50, 5_000])
def test_slice_size_is_bounded_for_any_number_of_large_groups(
    skewed, set_limits, broadcast_rows
):
    set_limits(broadcastRows=broadcast_rows, maxTaskRows=5_000)
    groups = Groups.measure(skewed, ["key"])

    def summarize_slice(rows, model):
        has_own_model = model["key"].to_pylist() == rows["key"].unique().to_pylist()
        return pa.table({"rows": [len(rows)], "has_own_model": [has_own_model]})

    slices_df = groups.apply(
        skewed, groups.sizes, summarize_slice, "rows long, has_own_model boolean", 100
    )
    total_rows, max_slice_rows, models_match = slices_df.selectExpr(
        "sum(rows)", "max(rows)", "every(has_own_model)"
    ).first()
    assert total_rows == 30_000 and max_slice_rows < 150 and models_match


def test_non_broadcast_join_spreads_hot_key_across_partitions(
    skewed, set_limits, set_option
):
    set_limits(broadcastRows=500, maxTaskRows=100)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    groups = Groups.measure(skewed, ["key"])
    joined_df = groups.attach(skewed, groups.sizes).withColumn(
        "task", spark_partition_id()
    )
    hot_key_counts_df = joined_df.filter("group_rows = 10000").groupBy("task").count()
    rows_per_task = [row["count"] for row in hot_key_counts_df.collect()]
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) < 2_500
