"""Min-max scaling, with fitted parameters that can be saved and applied to new readings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterwatch.functions.numbers import finite_or_null
from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.runtime import create_local_df, materialize_and_clean_shuffle
from meterwatch.schema import quoted, require_columns

SCALER_SCHEMA = "position int, feature string, minimum double, maximum double"


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler that stores each feature's fitted range in vector order.

    Both bounds are None for a feature with no finite values. A constant feature scales to 0,
    whereas MLlib's scaler gives 0.5. New values are not clamped, so they may scale outside [0, 1].
    """

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the range of each feature's finite values in one pass."""
        return cls._from_extremes(
            features, df.agg(*_min_max_aggregates(df, features)).first().asDict()
        )

    @classmethod
    def fit_while_storing(
        cls, df: DataFrame, features: Sequence[str]
    ) -> tuple["Scaler", DataFrame]:
        """Materialize ``df`` and fit the scaler from observed metrics to avoid a second scan.

        Min and max are idempotent, so task retries after executor loss do not affect the result.
        """
        observation = Observation()
        materialized_df = materialize_and_clean_shuffle(
            df.observe(observation, *_min_max_aggregates(df, features))
        )
        return cls._from_extremes(features, observation.get), materialized_df

    @classmethod
    def _from_extremes(
        cls, features: Sequence[str], stats: Mapping[str, float | None]
    ) -> "Scaler":
        return cls(
            {
                name: (stats[f"min{i}"], stats[f"max{i}"])
                for i, name in enumerate(features)
            }
        )

    @classmethod
    def from_table(cls, scaler_df: DataFrame) -> "Scaler":
        """Load a scaler from the output of :meth:`to_table`."""
        rows = sorted(scaler_df.collect(), key=lambda row: row.position)
        return cls({row.feature: (row.minimum, row.maximum) for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its vector position and fitted range."""
        rows = [
            (position, name, *bounds)
            for position, (name, bounds) in enumerate(self.ranges.items())
        ]
        return create_local_df(spark, rows, SCALER_SCHEMA)

    @property
    def features(self) -> list[str]:
        """The feature names in vector order."""
        return list(self.ranges)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value. Missing and non-finite values become null."""
        require_columns(df.columns, self.ranges, "the rows to scale")
        scaled_cols = {name: expr(self._scaled(name)) for name in self.ranges}
        return nullify_non_finite(df, self.features).withColumns(scaled_cols)

    def vector(self) -> Column:
        """Return the scaled feature array used as detector input. Assumes no missing values."""
        return expr(f"array({', '.join(map(self._scaled, self.ranges))})")

    def add_out_of_range(self, df: DataFrame) -> DataFrame:
        """Add a per-row count of finite, unscaled features that are outside their fitted range."""
        require_columns(df.columns, self.ranges, "the rows to scale")
        out_of_range_exprs = [
            f"if(abs({quoted(name)}) < double('inf') "
            f"AND {quoted(name)} NOT BETWEEN {low!r}d AND {high!r}d, 1, 0)"
            for name, (low, high) in self.ranges.items()
            if low is not None
        ]
        return df.withColumn(
            "out_of_range", expr(" + ".join(out_of_range_exprs) or "0")
        )

    def _scaled(self, name: str) -> str:
        low, high = self.ranges[name]
        if low is None:
            return "double(NULL)"
        return f"({quoted(name)} - ({low!r}d)) / {(high - low) or 1.0!r}d"


def _min_max_aggregates(df: DataFrame, features: Sequence[str]) -> list[Column]:
    require_columns(df.columns, features, "the rows to fit a scaler on")
    return [
        agg_func(finite_or_null(name)).cast("double").alias(f"{prefix}{i}")
        for i, name in enumerate(features)
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
