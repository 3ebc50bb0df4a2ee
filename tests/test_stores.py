from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from meterwatch.plans.baseline_store import BaselineStore
from meterwatch.plans.reading_store import ReadingStore
from meterwatch.runtime import create_local_df
from meterwatch.schema import HAS_KEY, MEASURES, READINGS_SCHEMA
from meterwatch.sources.keyed_table import BY_DAY, BY_MONTH, KeyedTable
from tests import samples
from tests.comparing import assert_same_rows

SCHEMA = "ts timestamp_ntz, value int"
JANUARY, FEBRUARY, LATER_IN_FEBRUARY = (
    datetime(2024, *day) for day in [(1, 1), (2, 1), (2, 2)]
)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("ts",), BY_MONTH)
    table.replace(
        create_local_df(
            spark, [(JANUARY, 1), (FEBRUARY, 2), (LATER_IN_FEBRUARY, 3)], SCHEMA
        )
    )
    return table


def values(table):
    return [row.value for row in sorted(table.read().collect())]


def count_rows_written(folder, action):
    """Count rows in the Parquet files ``action`` adds to ``folder``; assert no file is deleted."""
    files_before = set(folder.rglob("*.parquet"))
    action()
    files_after = set(folder.rglob("*.parquet"))
    assert files_after >= files_before
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def test_upsert_writes_only_changed_rows(spark, table, tmp_path):
    changes_df = create_local_df(spark, [(FEBRUARY, 20)], SCHEMA)
    assert count_rows_written(tmp_path, lambda: table.upsert(changes_df)) == 1
    assert values(table) == [1, 20, 3]
    assert table.read(parts=[202401]).collect() == [(JANUARY, 1)]


def test_compaction_preserves_rows_and_allows_last_batch_rollback(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("ts",), BY_MONTH, compact_after=2)
    for batch_id, ts in enumerate(
        [JANUARY, FEBRUARY, FEBRUARY, LATER_IN_FEBRUARY, JANUARY]
    ):
        table.upsert(create_local_df(spark, [(ts, batch_id)], SCHEMA), batch_id)
    table.undo(5)
    assert values(table) == [4, 2, 3]
    table.undo(4)
    table.undo(4)
    assert values(table) == [0, 2, 3]


@contextmanager
def stopping_halfway():
    """Simulate a crash mid-commit, with the data written and the state file partially written."""

    def interrupt_commit(self, state):
        Path(f"{self.folder}/._STATE-{state.version % 2}.crc").unlink(missing_ok=True)
        Path(f"{self.folder}/_STATE-{state.version % 2}").write_text('{"version": 9')
        raise InterruptedError

    with patch.object(KeyedTable, "_commit", interrupt_commit), pytest.raises(
        InterruptedError
    ):
        yield


def test_interrupted_upsert_or_compaction_causes_no_data_loss(spark, table):
    changes_df = create_local_df(spark, [(FEBRUARY, 20)], SCHEMA)
    with stopping_halfway():
        table.upsert(changes_df)
    assert values(table) == [1, 2, 3]
    table.upsert(changes_df)
    with stopping_halfway():
        table.compact()
    assert values(table) == [1, 20, 3]


def test_small_delivery_across_months_writes_only_affected_rows(spark, tmp_path):
    hourly_df = spark.range(8_000).selectExpr(
        "id AS row_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01') AS ts",
        "'hall' AS building_id",
        *(f"double(id % 7) AS {name}" for name in MEASURES),
    )
    delivery_df = hourly_df.filter("row_id % 800 < 8")
    reading_store = ReadingStore(spark, f"{tmp_path}/a")
    baseline_store = BaselineStore(spark, f"{tmp_path}/b")
    reading_store.create(hourly_df)
    baseline_store.create(hourly_df)
    assert (
        count_rows_written(tmp_path, lambda: reading_store.merge(delivery_df, 1)) == 80
    )
    assert count_rows_written(
        tmp_path, lambda: baseline_store.refresh(delivery_df, 1)
    ) == 10 * (8 + 7 + 167)


def test_merge_is_idempotent(spark, tmp_path):
    stored_df = samples.make_readings_df(spark, 300)
    delivery_df = samples.make_readings_df(spark, 400, seed=1)
    store = ReadingStore(spark, str(tmp_path), BY_DAY)
    store.create(stored_df)
    store.merge(delivery_df, 1)
    first_outcomes = store.outcomes(1).toArrow()
    store.merge(delivery_df.union(delivery_df).distinct(), 1)

    assert_same_rows(store.outcomes(1), first_outcomes, error=0)
    assert set(first_outcomes["outcome"].to_pylist()) == {"inserted", "updated", "kept"}
    missing_key_df = stored_df.union(delivery_df).filter(f"NOT ({HAS_KEY})")
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == missing_key_df.count()
        > 0
    )


def test_incremental_baselines_match_full_recompute_after_interruption(spark, tmp_path):
    rows = samples.make_reading_rows(1_500)
    first_df, second_df, third_df = (
        create_local_df(spark, batch_rows, READINGS_SCHEMA)
        for batch_rows in (rows[:1_300], rows[1_300:-5], rows[-5:])
    )
    incremental_store, full_store = (
        BaselineStore(spark, f"{tmp_path}/{name}") for name in ("steps", "once")
    )
    full_store.create(create_local_df(spark, rows, READINGS_SCHEMA))
    incremental_store.create(first_df)
    with stopping_halfway():
        incremental_store.refresh(second_df, 1)
    incremental_store.refresh(second_df, 1)
    changed_rows = incremental_store.refresh(third_df, 2).toArrow()

    assert 5 <= len(changed_rows) < 1_000
    assert_same_rows(incremental_store.refresh(third_df, 2), changed_rows, error=0)
    assert_same_rows(
        *(s.table.read().drop("delivery") for s in (incremental_store, full_store)),
        error=0,
    )


def test_write_and_read_each_shuffle_readings_once(
    spark, tmp_path, set_option, new_shuffle_bytes
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    readings_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS row_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-25') AS ts",
        "if(id % 2 = 0, 'hall', 'lab') AS building_id",
        *(f"xxhash64(id, '{name}') / 1e17 AS {name}" for name in MEASURES),
    )
    shuffled_df = readings_df.repartition(2, "ts")
    shuffled_df.collect()
    single_shuffle_bytes = new_shuffle_bytes()

    store = ReadingStore(spark, str(tmp_path))
    store.create(readings_df)
    assert new_shuffle_bytes() < 1.5 * single_shuffle_bytes
    store.merge(readings_df.filter("row_id < 10"), delivery=1)
    outcomes = store.outcomes(delivery=1).toArrow()["outcome"].to_pylist()
    assert (outcomes.count("updated"), len(outcomes)) == (10, 20_000)
    assert new_shuffle_bytes() < 1.5 * single_shuffle_bytes


def test_hot_key_deduplicates_to_latest_reading(spark, tmp_path, set_limits):
    set_limits(maxTaskRows=50)
    rows = [(n, samples.START, "hall", *[float(n)] * len(MEASURES)) for n in range(200)]
    store = ReadingStore(spark, str(tmp_path))
    store.create(create_local_df(spark, rows, READINGS_SCHEMA))
    assert store.read().select("row_id", "electricity").collect() == [(199, 199.0)]
