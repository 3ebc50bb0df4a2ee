"""A shared local Spark session, and fixtures that force the query plans used for large inputs."""

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterwatch.runtime import LIMITS, SESSION_TUNING

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("meterwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_TUNING)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # A time zone with daylight saving exposes accidental use of timezone-aware timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def set_option(spark):
    """Override Spark session config for one test."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def set_limits(set_option):
    """Lower size limits for one test so that small inputs exercise the large-scale code paths."""

    def override_limits(**limits):
        assert limits.keys() <= LIMITS.keys()
        for name, value in limits.items():
            set_option(f"spark.meterwatch.{name}", value)

    return override_limits


@pytest.fixture
def new_shuffle_bytes(spark):
    """Return a function that measures the bytes in shuffle files created since its last call."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    seen_files = set()

    def measure():
        files = {
            file
            for root in local_dirs
            for file in Path(root.getPath()).glob("*/shuffle_*.data")
        }
        total_bytes = 0
        for file in files - seen_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        seen_files.update(files)
        return total_bytes

    measure()
    return measure
