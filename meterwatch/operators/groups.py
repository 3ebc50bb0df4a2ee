"""Skew-aware joins and cogroups of rows with their per-group statistics or models."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from meterwatch.runtime import limit, materialize, create_local_df, task_count

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Groups:
    """Row counts per group. ``sizes`` has the non-null keys ``by`` and ``group_rows``."""

    by: tuple[str, ...]
    sizes: DataFrame
    count: int
    rows: int
    largest: int

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        weight_expr: str = "1",
        collect_sizes: bool = False,
    ) -> "Groups":
        """Count the rows in each group, weighting each row by the SQL ``weight_expr``.

        For low-cardinality keys, set ``collect_sizes`` to collect the sizes to the driver and
        inline them in the query plan.
        """
        sizes = df.groupBy(*group_cols).agg(expr(f"sum({weight_expr}) AS group_rows"))
        if collect_sizes:
            size_rows = sizes.collect()
            counts = [group.group_rows for group in size_rows]
            sizes = create_local_df(df.sparkSession, size_rows, sizes.schema)
            return cls(
                tuple(group_cols),
                sizes,
                len(counts),
                sum(counts),
                max(counts, default=0),
            )
        sizes = materialize(sizes)
        group_count, row_count, max_group_size = sizes.selectExpr(
            "count(*)", "coalesce(sum(group_rows), 0)", "coalesce(max(group_rows), 0)"
        ).first()
        return cls(tuple(group_cols), sizes, group_count, row_count, max_group_size)

    def attach(
        self, df: DataFrame, group_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` with ``group_stats``, a narrow table with a few rows per group.

        The statistics are broadcast if there are few groups. Otherwise the largest groups are
        salted by ``row_id``, so that the shuffle join spreads each of them across tasks.
        """
        if self.count <= self._broadcast_rows:
            return df.join(broadcast(group_stats), list(self.by), how)
        # Few enough groups can exceed this size that their keys can always be broadcast.
        skew_threshold = math.ceil(self.rows / self._broadcast_rows)
        rows_per_slice = max(skew_threshold, limit(df.sparkSession, "maxTaskRows"))
        salted, replicated = self._slices(df, group_stats, rows_per_slice)
        return salted.join(replicated, [*self.by, _SLICE_COLUMN], how).drop(
            _SLICE_COLUMN
        )

    def apply(
        self,
        df: DataFrame,
        models: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        rows_per_slice: int,
        min_partitions: int = 1,
    ) -> DataFrame:
        """Call ``func(rows, model_rows)`` on each group in slices of about ``rows_per_slice`` rows.

        Every slice gets its own copy of its group's rows in ``models``. Either side may be empty.
        """
        salted, replicated = self._slices(df, models, rows_per_slice)
        keys = [*self.by, _SLICE_COLUMN]
        num_partitions = max(
            min_partitions, task_count(df.sparkSession, self.rows, weight=8)
        )

        def process_slice(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
            return func(rows.drop_columns(_SLICE_COLUMN), model_rows)

        return (
            salted.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .cogroup(replicated.repartition(num_partitions, *keys).groupBy(*keys))
            .applyInArrow(process_slice, schema)
        )

    @property
    def _broadcast_rows(self) -> int:
        return max(1, limit(self.sizes.sparkSession, "broadcastRows"))

    def _slices(
        self, df: DataFrame, per_group_df: DataFrame, rows_per_slice: int
    ) -> tuple[DataFrame, DataFrame]:
        """Salt large groups into slices, and replicate ``per_group_df`` for each salt value."""
        if self.largest <= rows_per_slice:
            return df.withColumn(_SLICE_COLUMN, lit(0)), per_group_df.withColumn(
                _SLICE_COLUMN, lit(0)
            )
        large_groups = self.sizes.filter(f"group_rows > {rows_per_slice}")
        slice_counts = large_groups.selectExpr(
            *self.by, f"ceil(group_rows / {rows_per_slice}) AS _slices"
        )
        max_large_groups = min(self.count, self.rows // rows_per_slice)
        if (
            max_large_groups <= self._broadcast_rows
            or large_groups.count() <= self._broadcast_rows
        ):
            slice_counts = broadcast(slice_counts)
            with_slice_counts = df.join(slice_counts, list(self.by), "left")
        else:
            # Rename temporarily to avoid colliding with the salted join's own _slices column.
            joined = self.attach(
                df, slice_counts.withColumnRenamed("_slices", "_wanted"), "left"
            )
            with_slice_counts = joined.withColumnRenamed("_wanted", "_slices")
        row_salt = expr("pmod(hash(row_id), coalesce(_slices, 1))").alias(_SLICE_COLUMN)
        all_salts = expr("explode(sequence(0L, coalesce(_slices, 1) - 1))").alias(
            _SLICE_COLUMN
        )
        return (
            with_slice_counts.select(*df.columns, row_salt),
            per_group_df.join(slice_counts, list(self.by), "left").select(
                *per_group_df.columns, all_salts
            ),
        )


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Broadcast-join materialized ``group_stats`` if small, else use :meth:`Groups.attach`."""
    if group_stats.count() <= limit(df.sparkSession, "broadcastRows"):
        return df.join(broadcast(group_stats), list(group_cols))
    return Groups.measure(df, group_cols).attach(df, group_stats)
