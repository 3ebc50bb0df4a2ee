"""Rolling mean, standard deviation and z-score over a row-based window.

Spark evaluates a sliding window by re-aggregating the whole frame for every row. For a one-week
window over six meters, that is over ten times slower than the preceding shuffle. Instead, Spark
only partitions and sorts the series, and the windows are aggregated in Arrow batches in
O(log(window size)) steps. Each task holds one batch in memory at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from meterwatch.operators.series import Series
from meterwatch.settings import Settings

STATISTICS = ("rmean", "rstd", "dev")

# Per-row count, mean and sum of squared deviations (M2) over a span of rows.
_Moments = tuple[np.ndarray, np.ndarray, np.ndarray]


def add_rolling_statistics(
    blocks_df: DataFrame, series: Series, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Add ``_rmean``, ``_rstd`` and ``_dev`` per column to the output of ``series.with_history``.

    Nulls count towards the window size but are not aggregated. Undefined statistics are set to 0.
    """
    output_cols = [
        f"{name}_{statistic}" for name in columns for statistic in STATISTICS
    ]
    schema = StructType(
        [*blocks_df.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    window_rows = settings.window_rows
    epsilon = settings.deviation_epsilon
    group_cols = ["_block", *series.by]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*lookback_batches, batch])
            row_offsets, batch_start = _row_offsets_in_group(
                table.select(group_cols)
            ), len(table) - len(batch)
            results = [
                pa.array(result[batch_start:])
                for name in columns
                for result in _compute_rolling_statistics(
                    table[name].to_numpy(), row_offsets, window_rows, epsilon
                )
            ]
            yield pa.record_batch(batch.columns + results, schema.names)
            lookback_batches = table.slice(
                max(0, len(table) - window_rows)
            ).to_batches()

    return series.in_order(blocks_df).mapInArrow(process_batches, schema)


def _row_offsets_in_group(keys: pa.Table) -> np.ndarray:
    """Return each row's zero-based offset within its run of consecutive equal keys."""
    indices = np.arange(len(keys))
    is_group_start = np.zeros(len(keys), bool)
    for key in keys.columns:
        is_group_start[1:] |= np.diff(pc.index_in(key, pc.unique(key)).to_numpy()) != 0
    return indices - np.maximum.accumulate(np.where(is_group_start, indices, 0))


def _compute_rolling_statistics(
    values: np.ndarray, row_offsets: np.ndarray, window_rows: int, epsilon: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rolling mean, standard deviation and z-score for each row.

    ``row_offsets`` is the number of preceding rows in each row's series. Spans of 1, 2, 4, ... rows
    are merged pairwise. No running total is ever subtracted, so spikes leave no residual rounding
    error, constant windows have exactly zero variance, and results are bitwise identical regardless
    of batch boundaries.
    """
    values = np.asarray(values, float)
    is_finite = np.isfinite(values)
    span_moments = (
        is_finite.astype(float),
        np.where(is_finite, values, 0.0),
        np.zeros(len(values)),
    )
    window_moments, merged_rows = None, 0
    for bit in range(window_rows.bit_length()):
        if bit:
            span_moments = _merge_moments(
                span_moments, span_moments, 1 << (bit - 1), row_offsets
            )
        if window_rows >> bit & 1:
            window_moments = (
                _merge_moments(window_moments, span_moments, merged_rows, row_offsets)
                if window_moments
                else span_moments
            )
            merged_rows += 1 << bit
    count, mean, m2 = window_moments
    stddev = np.sqrt(m2 / np.maximum(count - 1, 1))
    z_score = np.zeros(len(values))
    np.divide(
        values - mean, stddev + epsilon, out=z_score, where=is_finite & (stddev > 0)
    )
    return mean, stddev, z_score


def _merge_moments(
    recent: _Moments, other: _Moments, lag: int, row_offsets: np.ndarray
) -> _Moments:
    """Merge each row's ``recent`` moments with the ``other`` moments from ``lag`` rows earlier."""
    count, mean, m2 = (moment.copy() for moment in recent)
    in_series = row_offsets[lag:] >= lag
    lagged_count, lagged_mean, lagged_m2 = (
        np.where(in_series, moment[:-lag], 0.0) for moment in other
    )
    total_count = count[lag:] + lagged_count
    delta = lagged_mean - mean[lag:]
    mean_shift = delta * (lagged_count / np.maximum(total_count, 1))
    m2[lag:] += lagged_m2 + mean_shift * (delta * count[lag:])
    mean[lag:] += mean_shift
    count[lag:] = total_count
    return count, mean, m2
