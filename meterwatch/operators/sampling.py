"""Deterministic sampling by seed and row id, independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def uniform_draw(seed: int, salt: str) -> Column:
    """Hash ``row_id`` to a uniform value in [0, 1). Different salts give independent values."""
    return expr(
        f"shiftrightunsigned(xxhash64('{salt}', {seed}L, row_id), 11) / {2**53}d"
    )


def oversampled_size(size: int) -> float:
    """Return a target size for Bernoulli sampling that almost always yields ``size`` or more."""
    return size + 10 * math.sqrt(size) + 100


def fixed_size_sample(
    df: DataFrame, size: int, seed: int, row_count: int | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the smallest random keys. A pre-filter first reduces the input to about
    ``size`` rows plus ten standard deviations, so the final sort does not grow with the table.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= size:
        return df
    random_key = uniform_draw(seed, "sample")
    return (
        df.filter(random_key < oversampled_size(size) / row_count)
        .orderBy(random_key, "row_id")
        .limit(size)
    )
