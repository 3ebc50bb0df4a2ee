"""Data drift detection between the training data and recent readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.operators.percentiles import column_percentiles
from meterwatch.schema import MEASURES, get_existing_columns, require_columns
from meterwatch.sources.tables import union_tables_by_name

_DECILES = [i / 10 for i in range(1, 10)]
# Floor for bin fractions, since the logarithm would be infinite for an empty bin.
_MIN_BIN_FRACTION = 1e-4


def compute_drift_by_measure(
    training_df: DataFrame, recent_df: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Compute the population stability index (PSI) and ``has_shifted`` flag for each measure.

    PSI compares the distributions of both DataFrames over the deciles of ``training_df``. It is 0
    for identical distributions, and a value above 0.25 conventionally calls for retraining.
    Measures without timestamped values are omitted.

    To avoid reporting seasonality as drift, the training data is reweighted to match the recent
    data by calendar month. Only months present in both are compared and counted; if there are
    none, the index and the flag are null.
    """
    measures = get_existing_columns(training_df, MEASURES)
    require_columns(recent_df.columns, ["ts", *measures], "the recent readings")
    bin_structs = []
    for name, (count, edges) in column_percentiles(
        training_df, measures, _DECILES
    ).items():
        bin_index = (
            " + ".join(f"int({name} > {edge!r}d)" for edge in edges) if count else "0"
        )
        bin_structs.append(
            f"struct('{name}' AS measure, {name} AS value, {bin_index} AS bin)"
        )

    columns = ["ts", *measures]
    datasets = {
        "trained": training_df.select(columns),
        "recent": recent_df.select(columns),
    }
    month_window = "OVER (PARTITION BY measure, month)"
    weight_expr = f"coalesce(try_divide(sum(recent) {month_window}, sum(trained) {month_window}), 0) AS weight"
    fraction_exprs = [
        f"greatest(try_divide({dataset}, sum({dataset}) OVER (PARTITION BY measure)), {_MIN_BIN_FRACTION}d) "
        f"AS {dataset}_share"
        for dataset in ("expected", "recent")
    ]
    psi_expr = (
        "sum((recent_share - expected_share) * ln(recent_share / expected_share))"
    )
    return (
        nullify_non_finite(union_tables_by_name(datasets, "side"))
        .selectExpr(
            "side", "month(ts) AS month", f"inline(array({', '.join(bin_structs)}))"
        )
        .filter("month IS NOT NULL AND value IS NOT NULL")
        .groupBy("measure", "month", "bin")
        .agg(
            *(
                expr(f"count_if(side = '{dataset}') AS {dataset}")
                for dataset in datasets
            )
        )
        .repartition("measure")
        .selectExpr("*", weight_expr)
        .groupBy("measure", "bin")
        .agg(
            *(
                expr(f"sum(if(weight > 0, {dataset}, 0)) AS {dataset}")
                for dataset in datasets
            ),
            expr("sum(weight * trained) AS expected"),
        )
        .selectExpr("*", *fraction_exprs)
        .groupBy("measure")
        .agg(
            *(expr(f"sum({dataset}) AS {dataset}_values") for dataset in datasets),
            expr(f"if(sum(recent) > 0, {psi_expr}, NULL) AS stability_index"),
        )
        .selectExpr("*", f"int(stability_index > {threshold}d) AS has_shifted")
    )
