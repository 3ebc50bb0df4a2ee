"""Gap filling, the all-zero flag and outlier capping. No step drops a row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, percentile_approx, struct
from pyspark.sql.types import NumericType

from meterwatch.functions.numbers import finite_or_null, percent
from meterwatch.operators.percentiles import column_percentiles
from meterwatch.operators.series import Series
from meterwatch.runtime import create_local_df
from meterwatch.schema import (
    ID_COLUMNS,
    MEASURES,
    METERS,
    get_existing_columns,
    quoted,
    require_columns,
)
from meterwatch.settings import DEFAULTS, Settings

BOUNDS_SCHEMA = (
    "meter string, value_count bigint, lower_bound double, upper_bound double"
)


def nullify_non_finite(
    readings: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns``, skipping absent columns."""
    return readings.withColumns(
        {name: finite_or_null(name) for name in get_existing_columns(readings, columns)}
    )


def numeric_columns(readings: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the id columns."""
    return [
        field.name
        for field in readings.schema
        if isinstance(field.dataType, NumericType) and field.name not in ID_COLUMNS
    ]


def fill_gaps(
    readings: DataFrame,
    series: Series,
    columns: Sequence[str] | None = None,
    backward: bool = True,
) -> DataFrame:
    """Forward-fill missing values within each series, then backward-fill, then default to 0.

    ``columns`` defaults to all numeric non-id columns. Pass ``backward=False`` for a live feed,
    where later values are not yet available.
    """
    columns = numeric_columns(readings) if columns is None else columns
    filled = series.fill(nullify_non_finite(readings, columns), columns, backward)
    return filled.withColumns(
        {name: expr(f"coalesce({quoted(name)}, 0)") for name in columns}
    )


def flag_all_zero(filled: DataFrame) -> DataFrame:
    """Add ``all_zero``: 1 where the meters sum to 0, a sign that the sensors were offline."""
    sum_expr = " + ".join(get_existing_columns(filled, METERS))
    return filled.withColumn("all_zero", expr(f"int({sum_expr} = 0)"))


def all_zero_summary(flagged: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of all-zero readings."""
    return flagged.selectExpr(
        "count(*) AS records", "count_if(all_zero = 1) AS all_zero_records"
    ).withColumn("all_zero_percent", percent("all_zero_records", "records"))


@dataclass(frozen=True)
class CapBounds:
    """The value count and the fitted lower and upper capping bounds for each meter."""

    meters: Mapping[str, tuple[int, float | None, float | None]]

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        settings: Settings = DEFAULTS,
        row_count: int | None = None,
    ) -> "CapBounds":
        """Fit bounds from the exact percentiles of each available meter, across all buildings."""
        meters = get_existing_columns(readings, METERS)
        percentiles = column_percentiles(
            readings, meters, settings.cap_fractions, row_count
        )
        return cls(
            {meter: (count, *bounds) for meter, (count, bounds) in percentiles.items()}
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "CapBounds":
        """Load bounds from a DataFrame produced by :meth:`to_table`."""
        return cls({meter: tuple(stats) for meter, *stats in df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the bounds as a DataFrame with one row per meter."""
        rows = [(meter, *stats) for meter, stats in self.meters.items()]
        return create_local_df(spark, rows, BOUNDS_SCHEMA)

    def cap(self, readings: DataFrame) -> DataFrame:
        """Clamp each meter to its bounds. Missing values stay missing and are not clamped."""
        require_columns(readings.columns, self.meters, "the readings to cap")
        capped_cols = {
            meter: expr(
                f"CASE WHEN {meter} < {lower!r}d THEN {lower!r}d "
                f"WHEN {meter} > {upper!r}d THEN {upper!r}d ELSE {meter} END"
            )
            for meter, (count, lower, upper) in self.meters.items()
            if count
        }
        return nullify_non_finite(readings, list(self.meters)).withColumns(capped_cols)


def estimate_cap_bounds(
    readings: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the :class:`CapBounds` table within ``rank_error`` using single-pass sketches."""
    accuracy = round(2 / rank_error)
    agg_exprs = [
        struct(
            lit(meter).alias("meter"),
            F.count(meter).alias("value_count"),
            percentile_approx(meter, list(settings.cap_fractions), accuracy).alias(
                "bounds"
            ),
        )
        for meter in get_existing_columns(readings, METERS)
    ]
    return (
        nullify_non_finite(readings)
        .agg(array(*agg_exprs).alias("meters"))
        .select(inline("meters"))
        .selectExpr(
            "meter",
            "value_count",
            "bounds[0] AS lower_bound",
            "bounds[1] AS upper_bound",
        )
    )
