"""Watch a drop folder and ingest each new CSV export exactly once.

Spark's file source skips some file names and tracks all seen paths on the driver. Instead, each
micro-batch lists the folder and loads the files not yet recorded in the ``loaded_files`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterwatch.runtime import materialize, release_checkpoints
from meterwatch.schema import MEASURES
from meterwatch.sources.drop_folder import list_exports, load_lines, split_lines
from meterwatch.sources.files import folder_prefix
from meterwatch.sources.tables import read_or_empty
from meterwatch.streaming.batches import append_batch, for_each_batch, read_appended

_LOADED_SCHEMA = (
    "file_path string, line_no bigint, ts timestamp_ntz, building_id string, "
    f"{', '.join(f'{name} double' for name in MEASURES)}, extras map<string, string>"
)


def ingest_drop_folder(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    time_formats: Sequence[str] = (),
) -> DataStreamWriter:
    """Append to ``readings`` and ``quarantine`` using the same rules as the batch loader.

    The folder is polled once a minute unless the returned writer's trigger is overridden.
    """
    prefix = folder_prefix(spark, drop_folder)
    manifest_path = f"{output_folder}/loaded_files"

    def load_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        files_df = list_exports(trigger_df.sparkSession, drop_folder)
        manifest_df = read_or_empty(
            trigger_df.sparkSession, manifest_path, "file_path string, batch bigint"
        )
        # A replayed batch reloads its own files and overwrites its previous output.
        loaded_files_df = manifest_df.filter(f"batch < {batch_id}")
        new_files_df = materialize(
            files_df.join(loaded_files_df, "file_path", "left_anti")
        )
        if not new_files_df.isEmpty():
            append = partial(append_batch, batch=batch_id)
            append(new_files_df.select("file_path"), manifest_path)
            load_lines(
                split_lines(new_files_df, prefix), output_folder, time_formats, append
            )
        release_checkpoints(files_df, new_files_df)

    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(reader.load(), output_folder, load_new_files).trigger(
        processingTime="1 minute"
    )


def read_ingested(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the readings that :func:`ingest_drop_folder` has loaded so far."""
    return read_appended(spark, f"{output_folder}/readings", _LOADED_SCHEMA)
