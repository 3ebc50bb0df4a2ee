"""Tables that are updated incrementally as readings and anomaly labels arrive.

Late rows must always be counted, so there are no watermarks. Totals use Spark's built-in streaming
aggregations, which partially aggregate each batch before the shuffle and keep one state row per key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from meterwatch.functions.numbers import percent
from meterwatch.operators.selection import coverage_by_building
from meterwatch.plans.reading_store import ReadingStore
from meterwatch.reports.anomalies import is_alert
from meterwatch.reports.buildings import aggregate_building_metrics, needs_inspection
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.keyed_table import BY_BUILDING_HASH, KeyedTable
from meterwatch.streaming.batches import for_each_batch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def maintain_latest_readings(
    feed_df: DataFrame, store: ReadingStore, delivery: int = 0
) -> DataStreamWriter:
    """Merge each batch into ``store``. All rows share a delivery, so the highest row ID wins."""
    return for_each_batch(
        feed_df,
        store.table.folder,
        lambda df, batch_id: store.merge(df, delivery, batch_id),
    )


def coverage_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for :func:`maintain_coverage`."""
    metrics_ddl = (
        "total_records bigint, coverage bigint, bad_times bigint, last_ts timestamp_ntz"
    )
    return _building_table(spark, folder, metrics_ddl)


def maintain_coverage(feed_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Count readings per building, deduplicating by ``row_id`` however late a duplicate arrives.

    Seen IDs are kept in state, evenly partitioned by ID. To hold that state on disk, this enables
    the RocksDB state store for the session unless another provider is already configured.
    """
    if feed_df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        feed_df.sparkSession.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    valid_df = feed_df.filter("building_id IS NOT NULL")
    projected_df = valid_df.select("row_id", "ts", "building_id", "electricity")
    deduped_df = projected_df.dropDuplicates(["row_id"])
    totals_df = coverage_by_building(
        deduped_df,
        expr("count_if(ts IS NULL) AS bad_times"),
        expr("max(ts) AS last_ts"),
    )
    return _upsert_changes(totals_df, table)


def summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for :func:`maintain_building_summary`."""
    metrics_ddl = (
        "total_records bigint, anomaly_count bigint, avg_electricity double, anomaly_rate double, "
        "needs_inspection int"
    )
    return _building_table(spark, folder, metrics_ddl)


def maintain_building_summary(
    labelled_df: DataFrame, table: KeyedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain each building's anomaly rate and inspection flag."""
    flag = needs_inspection(settings).cast("int")
    return _upsert_changes(
        aggregate_building_metrics(labelled_df).withColumn("needs_inspection", flag),
        table,
    )


def daily_rates_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for :func:`maintain_daily_rates`."""
    schema = (
        "reading_date date, records bigint, iso_flags bigint, lof_flags bigint, "
        "robust_flags bigint, anomaly_count bigint, anomaly_rate double, alerts bigint"
    )
    return KeyedTable(spark, folder, schema, ("reading_date",), "year(reading_date)")


def maintain_daily_rates(
    labelled_df: DataFrame, table: KeyedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain flag and alert counts per reading date, updating past dates as late rows arrive."""
    daily_df = (
        labelled_df.filter("ts IS NOT NULL")
        .groupBy(expr("date(ts) AS reading_date"))
        .agg(
            expr("count(*) AS records"),
            expr("sum(vote_iso) AS iso_flags"),
            expr("sum(vote_lof) AS lof_flags"),
            expr("sum(vote_robust) AS robust_flags"),
            expr("sum(is_anomaly) AS anomaly_count"),
            count_if(is_alert(settings)).alias("alerts"),
        )
        .withColumn("anomaly_rate", percent("anomaly_count", "records"))
    )
    return _upsert_changes(daily_df, table)


def _building_table(spark: SparkSession, folder: str, metrics_ddl: str) -> KeyedTable:
    schema = f"building_id string, {metrics_ddl}"
    return KeyedTable(spark, folder, schema, ("building_id",), BY_BUILDING_HASH)


def _upsert_changes(totals_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the changed keys. Rows hold cumulative totals, so replaying a batch is idempotent."""
    return for_each_batch(
        totals_df, table.folder, lambda changes_df, _: table.upsert(changes_df)
    )
