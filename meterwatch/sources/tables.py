"""Helpers to read and write Parquet tables and to union tables with different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterwatch.runtime import create_local_df
from meterwatch.sources.files import exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return read_with_schema(spark, path, schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def union_tables_by_name(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Union ``tables`` by column name, tagging rows with their source. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed. Redelivered rows are identical in every column."""
    return feed_df.distinct()
