"""Feature vectors for the detectors, and Arrow/NumPy conversion helpers used inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from meterwatch.runtime import task_count
from meterwatch.schema import require_columns


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of unique ``row_id`` and finite, equal-length ``features``, with its row count.

    The detectors read ``frame`` several times, so it should be a scan or a materialized table.
    """

    frame: DataFrame
    rows: int
    has_few_splits: bool = False

    @classmethod
    def complete(cls, df: DataFrame, dimensions: int) -> "Vectors":
        """Build from the rows of ``df`` that have exactly ``dimensions`` features, all finite."""
        require_columns(df.columns, ["row_id", "features"], "the feature vectors")
        valid_df = df.filter(
            f"size(features) = {dimensions} AND forall(features, x -> abs(x) < double('inf'))"
        )
        row_count = valid_df.count()
        spark = df.sparkSession
        # A small table stored in a few files has too few input splits to use all cores.
        parallelism = spark.sparkContext.defaultParallelism
        return cls(
            valid_df,
            row_count,
            len(df.inputFiles()) < task_count(spark, row_count) <= parallelism,
        )

    @property
    def spark(self) -> SparkSession:
        """The DataFrame's Spark session."""
        return self.frame.sparkSession

    @property
    def points(self) -> DataFrame:
        """The ``row_id`` and ``features`` columns."""
        return self.frame.select("row_id", "features")

    def spread(self) -> DataFrame:
        """Return ``frame`` for an expensive full pass, repartitioned only if it has few splits."""
        num_partitions = task_count(self.spark, self.rows)
        return (
            self.frame.repartition(num_partitions, "row_id")
            if self.has_few_splits
            else self.frame
        )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_sorted_feature_matrix(group: pa.Table) -> np.ndarray:
    """Return a group's feature matrix, sorted by ``row_id`` to be independent of shuffle order."""
    return to_matrix(group["features"])[np.argsort(group["row_id"].to_numpy())]


def repeat_keys(
    group: pa.Table, keys: tuple[str, ...], row_count: int
) -> dict[str, pa.Array]:
    """Repeat a non-empty group's key values to fill columns of ``row_count`` rows."""
    return {name: pa.repeat(group[name][0], row_count) for name in keys}
