"""A table of the latest reading per building and timestamp, maintained by upserting deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from meterwatch.operators.cleaning import nullify_non_finite
from meterwatch.runtime import limit, run_concurrently, task_count
from meterwatch.schema import HAS_KEY, MEASURES, READINGS_SCHEMA
from meterwatch.sources.keyed_table import BY_MONTH, KeyedTable
from meterwatch.sources.tables import write_table

_KEY_COLUMNS = ("ts", "building_id")
_SAMPLES_PER_TASK = 100


class ReadingStore:
    """Stores one reading per building and timestamp: latest delivery, then highest ``row_id``.

    Row ids are compared only within a delivery. Merges are idempotent and order-independent, so a
    delivery can be replayed, split into batches or applied out of order with the same result.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, partitioning: str = BY_MONTH
    ):
        schema = f"{READINGS_SCHEMA}, delivery int, first_delivery int"
        self.table = KeyedTable(
            spark, table_dir, schema, _KEY_COLUMNS, partitioning, resolve=_winners
        )

    def create(self, readings: DataFrame) -> None:
        """Create or overwrite the table with ``readings`` as delivery 0."""
        run_concurrently(
            readings.sparkSession,
            lambda: self.table.replace(
                self._clustered_winners(readings), are_clustered=True
            ),
            lambda: self._quarantine(readings, 0, 0),
        )

    def merge(self, readings: DataFrame, delivery: int, batch: int = 0) -> None:
        """Upsert a delivery, or one ``batch`` of it. Rows without a key go to ``quarantine``."""
        run_concurrently(
            readings.sparkSession,
            lambda: self.table.upsert(_winners(_candidates(readings, delivery))),
            lambda: self._quarantine(readings, delivery, batch),
        )

    def read(self) -> DataFrame:
        """Return the current readings."""
        return self.table.read().select("building_id", "ts", "row_id", *MEASURES)

    def outcomes(self, delivery: int) -> DataFrame:
        """Label each reading inserted, updated or kept by ``delivery``, which must be the latest."""
        outcome = (
            f"CASE WHEN first_delivery = {delivery} THEN 'inserted' "
            f"WHEN delivery = {delivery} THEN 'updated' ELSE 'kept' END AS outcome"
        )
        return self.table.read().selectExpr(
            "building_id", "ts", "row_id", *MEASURES, outcome
        )

    def _clustered_winners(self, readings: DataFrame) -> DataFrame:
        """Deduplicate by key and cluster by table partition in a single shuffle.

        If sampling finds a skewed key large enough to fill a task, rows are pre-aggregated first.
        """
        spark = readings.sparkSession
        candidates = _candidates(readings, 0)
        num_tasks = task_count(spark, readings.count())
        max_task_rows = limit(spark, "maxTaskRows")
        samples_per_task = min(_SAMPLES_PER_TASK, max_task_rows)
        key_counts = (
            candidates.select(*_KEY_COLUMNS)
            .sample(samples_per_task / max_task_rows, seed=0)
            .groupBy(*_KEY_COLUMNS)
            .count()
        )
        if not key_counts.filter(f"count >= {samples_per_task}").isEmpty():
            candidates = _winners(candidates)
        with_partition = candidates.withColumn("_part", expr(self.table.partitioning))
        return _winners(
            with_partition.repartitionByRange(num_tasks, "_part", *_KEY_COLUMNS),
            "_part",
        )

    def _quarantine(self, readings: DataFrame, delivery: int, batch: int) -> None:
        path = f"{self.table.folder}/quarantine/delivery={delivery}/batch={batch}"
        write_table(readings.filter(f"NOT ({HAS_KEY})"), path)


def _candidates(readings: DataFrame, delivery: int) -> DataFrame:
    delivery_col = lit(delivery)
    valid_readings = nullify_non_finite(readings.filter(HAS_KEY))
    return valid_readings.withColumns(
        {"delivery": delivery_col, "first_delivery": delivery_col}
    )


def _winners(candidates: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep the latest row per key, using an aggregate so hot keys are reduced before the shuffle."""
    latest = F.max(struct("delivery", "row_id", *MEASURES)).alias("latest")
    return (
        candidates.groupBy(*partition_columns, *_KEY_COLUMNS)
        .agg(latest, F.min("first_delivery").alias("first_delivery"))
        .select(*_KEY_COLUMNS, "latest.*", "first_delivery")
    )
