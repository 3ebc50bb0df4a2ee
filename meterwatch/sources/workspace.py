"""Temporary storage for the intermediate tables of a multi-step job."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterwatch.runtime import SHUFFLE_CLEANUP_KEY, new_work_folder
from meterwatch.sources.tables import read_with_schema


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Its tables outlive any executor. Whatever is needed after the block must be stored elsewhere.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_folder(spark, label)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        sc = self._spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and clean up the shuffle files used to compute it."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
        return read_with_schema(self._spark, path, df.schema)
