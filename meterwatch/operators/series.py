"""Window computations over ordered series of any length.

A plain ``Window.partitionBy(building)`` sends a whole building to one task, and a window over the
pooled series sends the whole table. To avoid this skew, long series are range-partitioned into
blocks at sampled split points. Windows are evaluated per block, and state crosses block boundaries
in one of two ways: as one carry-over row per block (running totals and fills), or as copies of the
few preceding rows (sliding windows and lags).

Split points use the full sort key, so even rows with the same timestamp can be distributed. They
affect only load balancing, never the result, so a plan can be reused for any subset of its rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from meterwatch.runtime import (
    limit,
    materialize,
    new_work_folder,
    create_local_df,
    task_count,
)
from meterwatch.schema import quoted
from meterwatch.sources.tables import write_table

BY_BUILDING = ("building_id",)
POOLED = ()
TIME_ORDER = ("ts", "row_id")
ARRIVAL_ORDER = ("row_id",)

# Approximate limit; bounds the size of every per-block table that is collected or broadcast.
MAX_SPLIT_POINTS = 100_000
# Keys sampled per block. Reduced when there are many blocks, as one task sorts a series' sample.
_SAMPLES_PER_BLOCK = 100
_MAX_SAMPLES = 1_000_000

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Series:
    """Partitioning plan that defines a table's series keys, sort order and split points.

    ``by`` lists the columns that identify a series; null is a valid key. ``order`` lists the sort
    columns, ascending with nulls last; together they must be unique within a series. ``cuts`` holds
    the split points (the first key of each block after the first) as JSON in ascending order, and
    ``cut_series`` holds the hashes of the series they split. Inlining many split points would slow
    down query planning, so large sets are read from ``stored_cuts`` instead.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    rows: int
    tasks: int
    cuts: tuple[str, ...] = ()
    cut_series: tuple[int, ...] = ()
    stored_cuts: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        partition_cols: Sequence[str],
        order: Sequence[str] = TIME_ORDER,
        rows: int | None = None,
    ) -> "Series":
        """Choose split points for series too large for one task. Pass ``rows`` to skip a count."""
        rows = df.count() if rows is None else rows
        num_tasks = min(task_count(df.sparkSession, rows), MAX_SPLIT_POINTS)
        series = cls(tuple(partition_cols), tuple(order), rows, num_tasks)
        if num_tasks == 1:
            return series
        rows_per_block = math.ceil(rows / num_tasks)
        samples_per_block = min(
            _SAMPLES_PER_BLOCK, rows_per_block, _MAX_SAMPLES // num_tasks
        )
        position_sql = f"row_number() {_over_clause(['key.series'], ['key'])} - 1"
        split_points = sorted(
            df.select(*partition_cols, *order)
            .sample(samples_per_block / rows_per_block, seed=0)
            .selectExpr(f"{series._key} AS key")
            .selectExpr(
                "key", f"({position_sql}) / {samples_per_block} AS blocks_before"
            )
            .filter("blocks_before > 0 AND blocks_before = floor(blocks_before)")
            .selectExpr("key.series", "blocks_before", "to_json(key) AS key")
            .collect()
        )
        series_hashes = tuple({point.series for point in split_points})
        series = replace(
            series,
            cuts=tuple(point.key for point in split_points),
            cut_series=series_hashes,
        )
        spark = df.sparkSession
        if len(split_points) <= limit(spark, "inlineCuts"):
            return series
        levels_df = create_local_df(
            spark, [(series._search_levels,)], "levels array<string>"
        )
        return replace(
            series, stored_cuts=write_table(levels_df, new_work_folder(spark, "cuts"))
        )

    def number(self, df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
        """Add a row number within each series, beginning at ``start``."""
        return self.running_sum(df, output_col, "1").withColumn(
            output_col, col(output_col) + (start - 1)
        )

    def running_sum(self, df: DataFrame, output_col: str, value_sql: str) -> DataFrame:
        """Add the inclusive cumulative sum of ``value_sql``, which must not evaluate to null."""
        return self._running(
            df, output_col, value_sql, "sum", f"{output_col} + coalesce(_earlier, 0)"
        )

    def running_max(self, df: DataFrame, output_col: str, value_sql: str) -> DataFrame:
        """Add the inclusive cumulative maximum of ``value_sql``."""
        return self._running(
            df, output_col, value_sql, "max", f"greatest({output_col}, _earlier)"
        )

    def fill(self, df: DataFrame, columns: Sequence[str], backfill: bool) -> DataFrame:
        """Forward-fill nulls, then backfill any remaining ones if ``backfill`` is set.

        Only leading nulls remain after the forward fill, so backfilling uses the first non-null
        value in the series.
        """
        value_cols = [quoted(name) for name in columns]
        blocks_df = self._distribute(self._with_block(df))
        if self.cuts:
            blocks_df = self._with_carried(
                blocks_df, self._entering_values(df, value_cols, backfill)
            )
        fill_exprs = {}
        for i, column in enumerate(value_cols):
            ffill_sql = f"last({column}, true) {self.over(_CUMULATIVE_FRAME)}"
            carryover_sql = f"_entering{i}" if self.cuts else "NULL"
            bfill_sql = (
                f"first({column}, true) {self.over(_UNBOUNDED_FRAME)}"
                if backfill
                else "NULL"
            )
            fill_exprs[column] = (
                f"coalesce({ffill_sql}, {carryover_sql}, {bfill_sql}) AS {column}"
            )
        return blocks_df.selectExpr(
            *(fill_exprs.get(name, name) for name in map(quoted, df.columns))
        )

    def between_steps(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if any series is split, because the next step then reads it twice."""
        return materialize(df) if self.cuts else df

    def with_history(self, df: DataFrame, lookback: int) -> DataFrame:
        """Partition rows into blocks, each prefixed with copies of the previous ``lookback`` rows.

        Windows from :meth:`over` that span at most ``lookback`` preceding rows are then correct for
        every row except the copies, which :meth:`without_history` removes.
        """
        blocks_df = self._with_block(df).withColumn("_is_history", lit(False))
        if self.cuts and lookback:
            blocks_df = blocks_df.unionByName(self._history(df, lookback))
        return self._distribute(blocks_df)

    def over(self, window_frame: str = "") -> str:
        """Return the SQL ``OVER`` clause for a window within one block."""
        return _over_clause(["_block", *self.by], self.order, window_frame)

    def in_order(self, blocks_df: DataFrame) -> DataFrame:
        """Sort each partition by block, series and sort key for sequential processing."""
        return blocks_df.sortWithinPartitions(
            "_block", *self.by, *map(asc_nulls_last, self.order)
        )

    @staticmethod
    def without_history(blocks_df: DataFrame) -> DataFrame:
        """Drop the lookback rows and helper columns added by :meth:`with_history`."""
        return blocks_df.filter("NOT _is_history").drop("_block", "_is_history")

    @property
    def _hash(self) -> str:
        # The pooled series always hashes to 0. Using a literal would trigger Spark's unpartitioned
        # window warning for each of the small per-block tables.
        return (
            f"xxhash64({_sort_key_sql(self.by)})"
            if self.by
            else f"xxhash64({self.order[-1]}) & 0"
        )

    @property
    def _identity(self) -> Column:
        return expr(f"struct({self._hash} AS series, {_sort_key_sql(self.by)} AS ids)")

    @property
    def _key(self) -> str:
        return f"struct({self._hash} AS series, {_sort_key_sql(self.order)} AS place)"

    @property
    def _search_levels(self) -> list[str]:
        """One JSON array of candidate split points for each level of the binary search."""
        bits = reversed(range(len(self.cuts).bit_length()))
        return [f"[{','.join(self.cuts[(1 << bit) - 1 :: 2 << bit])}]" for bit in bits]

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Assign consecutive block ids within each series, offset by its hash to balance tasks.

        A binary search counts the split points at or before each row. It is unrolled into one
        projection per bit so that it is compiled together with the scan.
        """
        search_df = df.selectExpr("*", f"{self._key} AS _key", "0 AS _block")
        for level, level_json in enumerate(self._search_levels):
            key_array_type = ArrayType(search_df.schema["_key"].dataType)
            if self.stored_cuts is None:
                split_keys = from_json(lit(level_json), key_array_type)
            else:
                stored_keys = from_json(get("levels", level), key_array_type)
                split_keys = self.stored_cuts.select(stored_keys).scalar()
            in_upper_half = when(get(split_keys, "_block") <= col("_key"), 1).otherwise(
                0
            )
            search_df = search_df.withColumn(
                "_block", expr("2 * _block") + in_upper_half
            )
        block_id = expr(f"_block + int(shiftrightunsigned({self._hash}, 34))")
        if self.cuts:
            # The optimizer traces a join key back through projections, doubling the expression size
            # at each search level. A generator acts as an optimization barrier.
            block_id = explode(array(block_id))
        return search_df.withColumn("_block", block_id).drop("_key")

    def _distribute(self, blocks_df: DataFrame) -> DataFrame:
        """Assign blocks to partitions round-robin.

        Without split points, keyed series are hash-partitioned instead so that later steps can
        reuse the partitioning.
        """
        if self.by and not self.cuts:
            return blocks_df.repartition(max(2, self.tasks), *self.by)
        return blocks_df.repartitionById(self.tasks, "_block")

    def _cut_blocks(self, df: DataFrame) -> DataFrame:
        """Return the rows of series that span multiple blocks, with their block and series ids."""
        is_split_sql = f"{self._hash} IN ({', '.join(f'{series_hash}L' for series_hash in self.cut_series)})"
        return self._with_block(df.filter(is_split_sql)).withColumn(
            "_series", self._identity
        )

    def _with_carried(self, blocks_df: DataFrame, carryover_df: DataFrame) -> DataFrame:
        """Broadcast-join one row per block of each split series (at most two per split point)."""
        keyed_df = blocks_df.withColumn("_series", self._identity)
        return keyed_df.join(
            broadcast(carryover_df), ["_series", "_block"], "left"
        ).drop("_series")

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value_sql: str,
        agg_func: str,
        merge_sql: str,
    ) -> DataFrame:
        running_agg = expr(f"{agg_func}({value_sql}) {self.over(_CUMULATIVE_FRAME)}")
        blocks_df = self._distribute(self._with_block(df)).withColumn(
            output_col, running_agg
        )
        if self.cuts:
            carryover_sql = f"{agg_func}(total) {_over_clause(['_series'], ['_block'], _PRECEDING_FRAME)} AS _earlier"
            carryover_df = (
                self._cut_blocks(df)
                .groupBy("_block", "_series")
                .agg(expr(f"{agg_func}({value_sql}) AS total"))
                .selectExpr("_series", "_block", carryover_sql)
            )
            blocks_df = self._with_carried(blocks_df, carryover_df).withColumn(
                output_col, expr(merge_sql)
            )
        return blocks_df.drop("_block", "_earlier")

    def _entering_values(
        self, df: DataFrame, value_cols: list[str], backfill: bool
    ) -> DataFrame:
        """Return the filled values of each block's first row.

        Keeping the first and last row per null pattern preserves every column's first and last
        non-null value in a block. Each series is reduced to those rows and filled in one window.
        """
        row_sql = f"struct({', '.join([f'{_sort_key_sql(self.order)} AS _place', *value_cols])})"
        null_pattern = expr(
            f"array({', '.join(f'{column} IS NULL' for column in value_cols)})"
        )
        cumulative_window, full_window = (
            _over_clause(["_series"], ["_place"], frame)
            for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
        )

        def build_fill_sql(column: str) -> str:
            ffill_sql = f"last({column}, true) {cumulative_window}"
            return (
                f"coalesce({ffill_sql}, first({column}, true) {full_window})"
                if backfill
                else ffill_sql
            )

        return (
            self._cut_blocks(df)
            .groupBy(F.hash(null_pattern), "_block", "_series", null_pattern)
            .agg(expr(f"array(min({row_sql}), max({row_sql})) AS ends"))
            .selectExpr("_series", "_block", "inline(ends)")
            .selectExpr(
                "_series",
                "_block",
                f"lag(_block) {_over_clause(['_series'], ['_place'])} AS _previous",
                *(
                    f"{build_fill_sql(column)} AS _entering{i}"
                    for i, column in enumerate(value_cols)
                ),
            )
            .filter("NOT _previous <=> _block")
            .drop("_previous")
        )

    def _history(self, df: DataFrame, lookback: int) -> DataFrame:
        """Copy the last ``lookback`` rows of each block to every later block that needs them.

        This is only the next block, unless a block has fewer than ``lookback`` rows. If there are
        too many rows to sort in one task, the target blocks are derived from block sizes instead.
        """
        reverse_window = _over_clause(
            ["_block", *self.by], self.order, direction="DESC NULLS FIRST"
        )
        blocks_df = self._cut_blocks(df)
        numbered_df = blocks_df.selectExpr(
            "*", f"row_number() {reverse_window} AS _from_end"
        )
        tail_df = numbered_df.filter(f"_from_end <= {lookback}")
        if len(self.cuts) * lookback > limit(df.sparkSession, "maxTaskRows"):
            target_blocks_sql = (
                "explode(filter(_viewers, viewer -> viewer.rows >= _from_end).block)"
            )
            return (
                self._with_carried(tail_df, _find_lookback_blocks(blocks_df, lookback))
                .withColumn("_block", expr(target_blocks_sql))
                .withColumn("_is_history", lit(True))
                .drop("_from_end", "_viewers")
            )
        lead_block_sql = (
            f"lead(_block, {lookback}) {_over_clause(['_series'], self.order)}"
        )
        last_block_sql = (
            f"max(_block) {_over_clause(['_series'], self.order, _UNBOUNDED_FRAME)}"
        )
        return (
            tail_df.selectExpr(
                "*",
                f"coalesce({lead_block_sql}, {last_block_sql}) AS _reach",
                "true AS _is_history",
            )
            .filter("_reach > _block")
            .withColumn("_block", expr("explode(sequence(_block + 1, _reach))"))
            .drop("_series", "_from_end", "_reach")
        )


def _find_lookback_blocks(blocks_df: DataFrame, lookback: int) -> DataFrame:
    """For each block, list the later blocks whose lookback overlaps it, and by how many rows."""
    cumulative_count_sql = f"sum(count) {_over_clause(['_series'], ['_block'], _CUMULATIVE_FRAME)} AS up_to"
    following_window = _over_clause(
        ["_series"], ["_block"], f"ROWS BETWEEN 1 FOLLOWING AND {lookback} FOLLOWING"
    )
    later_blocks_sql = f"collect_list(struct(_block, up_to - count AS start)) {following_window} AS later"
    overlap_sql = f"other -> struct(other._block AS block, {lookback} - (other.start - up_to) AS rows)"
    return (
        blocks_df.groupBy("_block", "_series")
        .count()
        .selectExpr("*", cumulative_count_sql)
        .selectExpr("*", later_blocks_sql)
        .selectExpr(
            "_series",
            "_block",
            f"filter(transform(later, {overlap_sql}), v -> v.rows > 0) AS _viewers",
        )
    )


def _over_clause(
    partition_cols: Sequence[str],
    order: Sequence[str],
    window_frame: str = "",
    direction: str = "ASC NULLS LAST",
) -> str:
    order_by_sql = ", ".join(f"{name} {direction}" for name in order)
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by_sql} {window_frame})"


def _sort_key_sql(columns: Sequence[str]) -> str:
    """Build a composite sort key from ``columns`` in which nulls sort last and compare equal."""
    fields = (
        f"{name} IS NULL AS n{i}, {name} AS v{i}" for i, name in enumerate(columns)
    )
    return f"struct({', '.join(fields)})"
