"""Tables with one row per feature-space cell, and message passing between cells.

Cells are small, so one row stores the data for all of a cell's points as packed binary arrays.
Spark then shuffles a few large values instead of many small ones. Large tables are processed in
passes: each step shuffles one subset of cells and cleans up its files before starting the next.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterwatch.runtime import limit, release_checkpoints, materialize_and_clean_shuffle

# Each pass does full table scans, so the pass count must stay bounded as the row count grows.
_MAX_PASSES = 8

# Takes a cell's row and the messages whose ``recipient`` is that cell.
CellHandler = Callable[[dict, pa.Table], pa.Table]


@dataclass(frozen=True)
class Blocks:
    """One materialized DataFrame per pass (``waves``) and the task count per pass (``tasks``)."""

    waves: tuple[DataFrame, ...]
    tasks: int

    def whole(self) -> DataFrame:
        """Union all passes into one DataFrame."""
        return reduce(DataFrame.unionByName, self.waves).coalesce(self.tasks)

    def consume(
        self, messages: DataFrame, handler: CellHandler, schema: pa.Schema
    ) -> "Blocks":
        """Apply ``handler`` to each cell, releasing the input block and message checkpoints."""
        results = []
        for pass_index, cells in enumerate(self.waves):
            pass_messages = messages.where(
                pass_filter_sql("recipient", pass_index, len(self.waves))
            )
            results.append(
                materialize_and_clean_shuffle(
                    apply_per_cell(cells, pass_messages, handler, schema, self.tasks)
                )
            )
            release_checkpoints(cells)
        release_checkpoints(messages)
        return Blocks(tuple(results), self.tasks)


def apply_per_cell(
    cells: DataFrame,
    messages: DataFrame,
    handler: CellHandler,
    schema: pa.Schema,
    num_partitions: int,
) -> DataFrame:
    """Call ``handler`` once per cell, including cells with no messages."""

    def handle_cell(cell: pa.Table, cell_messages: pa.Table) -> pa.Table:
        return handler(cell.to_pylist()[0], cell_messages)

    return (
        cells.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(messages.repartition(num_partitions, "recipient").groupBy("recipient"))
        .applyInArrow(handle_cell, from_arrow_schema(schema))
    )


def get_pass_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of passes used to process ``num_rows`` points."""
    return max(1, min(_MAX_PASSES, math.ceil(num_rows / limit(spark, "waveRows"))))


def pass_filter_sql(cell_col: str, pass_index: int, num_passes: int) -> str:
    """Build a SQL predicate for the cells in one pass. Subcells share their parent cell's pass."""
    return (
        f"pmod(hash(substring_index({cell_col}, '/', 2)), {num_passes}) = {pass_index}"
    )


def packed_array_fields(*names: str) -> list[pa.Field]:
    """Return a binary schema field for each named packed array."""
    return [pa.field(name, pa.binary()) for name in names]


def pack_arrays(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Split the rows of ``values`` into consecutive packed arrays of the given lengths."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * row_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Decode a column of packed arrays into one flat array, preserving order."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct integer in ``values`` with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
