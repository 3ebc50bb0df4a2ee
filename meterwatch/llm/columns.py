"""Column expressions and small helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum texts converted to Python objects at once, regardless of Spark's Arrow batch size.
SLICE_ROWS = 256

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SMALL_BUFFER_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def use_small_buffers(spark: SparkSession) -> None:
    """Configure the session to use small Arrow and Parquet buffers, keeping any existing settings.

    By default a task sends Python up to 64 MB at once, and reads a row group's whole text column
    in one request. Executors retain those off-heap buffers long after the task has ended.
    """
    for key, value in _SMALL_BUFFER_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace; 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def map_texts(
    text: Column | str, func: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                texts = batch.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist()
                yield pa.array([func(data or b"") for data in texts], arrow_type)

    return map_batches(text)


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate ``df`` by ``key``, for joining back to data that may be skewed on that key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Also
    grouping by the key's hash prevents the join from reusing the aggregate's partitioning.
    """
    return df.groupBy(key, F.hash(key).alias("_hash")).agg(*agg_exprs).drop("_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
