"""Sources, sinks and triggers shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterwatch.sources.tables import read_or_empty, write_table


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode ``foreachBatch`` writer that checkpoints under ``folder``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def append_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Append ``rows`` idempotently as a per-batch partition, which a replay overwrites."""
    return write_table(rows, f"{path}/batch={batch}")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written to ``path`` by :func:`append_batch`."""
    return read_or_empty(spark, path, schema).drop("batch")


def process_available(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
