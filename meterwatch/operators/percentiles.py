"""Exact, linearly interpolated percentiles for datasets of any size.

Spark's built-in ``percentile`` buffers every distinct value of a group in memory, so it is used
only for groups known to be small. Larger groups use iterative histogram refinement: each pass
counts values per bucket and keeps the bucket containing the target rank for the next pass to split.
Each pass is a pre-aggregated scan; a few million values take two passes, a trillion take four.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from meterwatch.functions.numbers import finite_or_null
from meterwatch.operators.groups import Groups
from meterwatch.runtime import limit, materialize
from meterwatch.schema import quoted

# Log-scale buckets let the first pass run without knowing the value range. There are 64 per power
# of two, with the exponent offset to stay positive so that applying the sign preserves order.
_LOG_BUCKET_SQL = (
    "if(value = 0, 0, signum(value) * floor(64 * (log2(abs(value)) + 1100)))"
)
_BUCKETS_PER_PASS = 4096

# Materializes a pass's brackets and also returns the value count of the largest unresolved one.
_Materializer = Callable[[DataFrame], tuple[DataFrame, int]]


class Percentiles(NamedTuple):
    """The number of finite values in a column, and one percentile (or None) per fraction."""

    value_count: int
    values: tuple[float | None, ...]


def column_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    row_count: int | None = None,
) -> dict[str, Percentiles]:
    """Compute percentiles of each column's finite values. Pass ``row_count`` to skip a count."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (column_no, value)")
    values_df = values_df.filter(finite_or_null("value").isNotNull())

    def materialize_brackets(brackets_df: DataFrame) -> tuple[DataFrame, int]:
        """Collect the brackets into a local DataFrame; there are two per column and fraction."""
        table = brackets_df.toArrow()
        unresolved = table.filter(pc.field("low") < pc.field("high"))
        return spark.createDataFrame(table), pc.max(unresolved["inside"]).as_py() or 0

    if row_count <= limit(spark, "percentileRows"):
        result_df = _percentiles_in_memory(values_df, ["column_no"], fractions)
    else:
        result_df = _percentiles_by_histograms(
            values_df,
            ["column_no"],
            fractions,
            materialize_brackets,
            lambda brackets_df: values_df.join(broadcast(brackets_df), "column_no"),
        )
    percentiles_by_column = {
        columns[row.column_no]: Percentiles(row.value_count, tuple(row.percentiles))
        for row in result_df.collect()
    }
    empty_result = Percentiles(0, (None,) * len(fractions))
    return {name: percentiles_by_column.get(name, empty_result) for name in columns}


def group_percentiles(
    df: DataFrame, groups: Groups, column: str, fractions: Sequence[float]
) -> DataFrame:
    """Return ``value_count`` and a ``percentiles`` array for each group with finite values."""
    values_df = df.select(
        *groups.by, "row_id", finite_or_null(column).cast("double").alias("value")
    )
    values_df = values_df.filter("value IS NOT NULL")
    if groups.largest <= limit(df.sparkSession, "percentileRows"):
        return _percentiles_in_memory(values_df, groups.by, fractions)

    def materialize_brackets(brackets_df: DataFrame) -> tuple[DataFrame, int]:
        materialized_df = materialize(brackets_df)
        return (
            materialized_df,
            materialized_df.filter("low < high").agg(F.max("inside")).first()[0] or 0,
        )

    return _percentiles_by_histograms(
        values_df,
        groups.by,
        fractions,
        materialize_brackets,
        lambda brackets_df: groups.attach(values_df, brackets_df),
    )


def _double_array_sql(fractions: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(fraction)!r}d' for fraction in fractions)})"


def _percentiles_in_memory(
    values_df: DataFrame, group_cols: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    return values_df.groupBy(*group_cols).agg(
        expr("count(*) AS value_count"),
        expr(f"percentile(value + 0d, {_double_array_sql(fractions)}) AS percentiles"),
    )


def _percentiles_by_histograms(
    values_df: DataFrame,
    group_cols: Sequence[str],
    fractions: Sequence[float],
    materialize_brackets: _Materializer,
    join_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Narrow a bracket around each percentile's lower and upper rank, then interpolate.

    A bracket is the range from ``low`` to ``high``. It contains ``inside`` values, and ``rank`` is
    the target value's offset among them. It is resolved once ``low`` equals ``high``.
    """
    position_sql = "fraction * (value_count - 1)"
    bracket_keys = [*group_cols, "fraction", "is_upper", "value_count"]
    brackets_df = _find_bucket_for_rank(
        _build_histogram(values_df, group_cols, _LOG_BUCKET_SQL)
        .selectExpr(
            "*",
            f"sum(inside) OVER (PARTITION BY {', '.join(group_cols)}) AS value_count",
        )
        .selectExpr(
            "*", f"explode(array_distinct({_double_array_sql(fractions)})) AS fraction"
        )
        .selectExpr("*", "explode(array(false, true)) AS is_upper")
        .selectExpr(
            "*", f"if(is_upper, ceil({position_sql}), floor({position_sql})) AS rank"
        ),
        bracket_keys,
    )

    row_limit = limit(values_df.sparkSession, "percentileRows")
    bucket_sql = f"if(inside <= {row_limit}, value, floor((value - low) / (high - low) * {_BUCKETS_PER_PASS}))"
    while True:
        brackets_df, max_unresolved_count = materialize_brackets(brackets_df)
        if max_unresolved_count:
            in_range_df = join_values(brackets_df.filter("low < high")).filter(
                "value BETWEEN low AND high"
            )
            refined_df = _find_bucket_for_rank(
                _build_histogram(in_range_df, [*bracket_keys, "rank"], bucket_sql),
                bracket_keys,
            )
            brackets_df = brackets_df.filter("low = high").unionByName(refined_df)
        if max_unresolved_count <= row_limit:
            break

    lower_sql, upper_sql = "min(low)", "max(low)"
    interpolation_sql = f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({position_sql} - floor({position_sql}))"
    percentile_map_sql = "map_from_entries(collect_list(struct(fraction, value)))"
    return (
        brackets_df.repartition(*group_cols)
        .groupBy(*group_cols, "value_count", "fraction")
        .agg(expr(f"{interpolation_sql} AS value"))
        .groupBy(*group_cols, "value_count")
        .agg(expr(f"{percentile_map_sql} AS found"))
        .selectExpr(
            *group_cols,
            "value_count",
            f"transform({_double_array_sql(fractions)}, f -> found[f]) AS percentiles",
        )
    )


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Return each bucket's min, max and count, and the cumulative count of all lower buckets."""
    cumulative_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY bucket ROWS UNBOUNDED PRECEDING)"
    return (
        values_df.groupBy(*group_cols, expr(f"{bucket_sql} AS bucket"))
        .agg(
            *map(
                expr, ["min(value) AS low", "max(value) AS high", "count(*) AS inside"]
            )
        )
        .selectExpr("*", f"sum(inside) {cumulative_window} - inside AS below")
    )


def _find_bucket_for_rank(
    histogram_df: DataFrame, bracket_keys: Sequence[str]
) -> DataFrame:
    return histogram_df.filter("below <= rank AND rank < below + inside").selectExpr(
        *bracket_keys, "rank - below AS rank", "low", "high", "inside"
    )
