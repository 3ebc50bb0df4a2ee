"""Spark runtime helpers: shared storage, task sizing, size limits and concurrent actions."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size limits, each overridable with the Spark config ``spark.meterwatch.<name>``.
# They only affect plan selection; results are identical up to floating-point rounding.
LIMITS = {
    # Maximum rows a task should sort or hold, and minimum rows that justify a separate task.
    "maxTaskRows": 1_000_000,
    "minTaskRows": 8_192,
    # Maximum row count for broadcasting a narrow lookup table.
    "broadcastRows": 500_000,
    # Maximum number of values in one exact-percentile buffer.
    "percentileRows": 100_000,
    # Maximum number of split points for long series to inline in a query plan.
    "inlineCuts": 1_000,
    # Maximum rows per neighbour search; larger inputs run in sequential batches to save disk space.
    "waveRows": 2_000_000,
    # Maximum size of a text file read by a single task; larger files use splits of this size.
    "wholeFileBytes": 16 * 1024 * 1024,
}

# Reduce the fixed overhead of jobs with many short stages: cache generated code, disable
# per-session class loaders, and skip capturing the Python call site of every expression.
SESSION_TUNING = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_tracked_checkpoints: set[str] = set()
_conf_lock = threading.Lock()


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Cluster sizing is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=SESSION_TUNING)
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size limit, falling back to :data:`LIMITS`."""
    return int(spark.conf.get(f"spark.meterwatch.{name}", str(LIMITS[name])))


def task_count(spark: SparkSession, row_count: int, weight: int = 1) -> int:
    """Return the number of tasks to use for ``row_count`` rows.

    Uses every core if there is enough work, and adds tasks as needed to respect ``maxTaskRows``.
    ``weight`` is the per-row cost relative to a plain sort.
    """
    max_useful_tasks = math.ceil(row_count * weight / limit(spark, "minTaskRows"))
    min_required_tasks = math.ceil(row_count / limit(spark, "maxTaskRows"))
    return max(
        1,
        min_required_tasks,
        min(max_useful_tasks, spark.sparkContext.defaultParallelism),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without the setting, only a local session goes on, in a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    base_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not base_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if not base_dir:
        base_dir = temp_dir = tempfile.mkdtemp(prefix="meterwatch-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _tracked_checkpoints.update(_get_checkpoint_paths(checkpointed_df))
    return checkpointed_df


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame with :func:`materialize` and delete its upstream shuffle files.

    Spark would otherwise keep them until garbage collection runs on the driver.
    """
    conf = df.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
    return materialize(cleanup_enabled_df)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the checkpoints backing ``dfs``. Call this only once they are no longer needed.

    A long job would otherwise retain several copies of its input until the application ends. Only
    checkpoints written by :func:`materialize` in this process are deleted.
    """
    for df in dfs:
        sc = df.sparkSession.sparkContext
        for checkpoint_dir in _get_checkpoint_paths(df) & _tracked_checkpoints:
            path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
            _tracked_checkpoints.discard(checkpoint_dir)


def _get_checkpoint_paths(df: DataFrame) -> set[str]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    files = (
        scan.rdd().getCheckpointFile()
        for scan in scans
        if scan.nodeName() == "LogicalRDD"
    )
    return {file.get() for file in files if file.isDefined()}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation for model parameters or labels, so no task is needed to build it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``row_count`` is within the ``broadcastRows`` limit."""
    return broadcast(df) if row_count <= limit(df.sparkSession, "broadcastRows") else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
