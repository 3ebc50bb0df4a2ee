"""A merge-on-read Parquet table with one row per key. Upsert cost scales with the change set."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from meterwatch.runtime import create_local_df
from meterwatch.sources.files import read_text, write_text
from meterwatch.sources.tables import read_with_schema

# Partitioning schemes. Each is a SQL expression for an int that never changes for a given key.
BY_DAY = "coalesce(year(ts) * 10000 + month(ts) * 100 + day(ts), 0)"
BY_MONTH = "coalesce(year(ts) * 100 + month(ts), 0)"
BY_BUILDING_HASH = "pmod(hash(building_id), 64)"

_PARTITION_COLUMN = "part"


class _TableState(NamedTuple):
    """The table's committed files: a base (unless ``generation`` is 0) and its change sets."""

    version: int = 0
    generation: int = 0
    changes: int = 0
    last_batch: int | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned base table plus appended change sets, which :meth:`read` merges.

    For rows sharing a non-null ``key``, the latest write wins. If ``resolve`` is given, it instead
    receives the conflicting rows and returns one row per key. After ``compact_after`` upserts, or
    on :meth:`compact`, the changes are compacted into a new base alongside the old one.

    Data files become visible only once committed to a state file, so an interrupted job leaves the
    table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    partitioning: str
    resolve: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 100

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by partition. Empty before any write."""
        state = self._state()
        schema = f"{self.schema}, {_PARTITION_COLUMN} int"
        predicate = (
            lit(True) if parts is None else col(_PARTITION_COLUMN).isin(list(parts))
        )
        if state.generation:
            stored_df = read_with_schema(self.spark, self._path(state, "base"), schema)
            base_df = stored_df.filter(predicate).drop(_PARTITION_COLUMN)
        else:
            base_df = create_local_df(self.spark, [], self.schema)
        if not state.changes:
            return base_df

        folder = self._path(state, "changes")
        reader = self.spark.read.schema(f"{schema}, change int").option(
            "basePath", folder
        )
        paths = (f"{folder}/change={change_id}" for change_id in range(state.changes))
        changes_df = reader.parquet(*paths).filter(predicate).drop(_PARTITION_COLUMN)
        if not state.generation:
            return self._winners(changes_df)
        keys_df = changes_df.select(*self.key).distinct()
        # A semi join implicitly drops null keys. Applying the same filter before both joins lets
        # them reuse one shuffle of the base when the key set is too large to broadcast.
        has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in self.key))
        keyed_df = base_df.filter(has_key)
        matched_df = keyed_df.join(keys_df, list(self.key), "left_semi").withColumn(
            "change", lit(-1)
        )
        resolved_df = self._winners(
            changes_df.unionByName(matched_df) if self.resolve else changes_df
        )
        unchanged_df = keyed_df.join(keys_df, list(self.key), "left_anti")
        return resolved_df.unionByName(unchanged_df).unionByName(
            base_df.filter(~has_key)
        )

    def replace(self, rows: DataFrame, are_clustered: bool = False) -> None:
        """Overwrite the table with ``rows``, rebalancing by partition unless ``are_clustered``."""
        previous_state = self._state()
        state = _TableState(previous_state.version + 1, previous_state.generation + 1)
        output_df = self._partitioned(rows)
        clustered_df = (
            output_df
            if are_clustered
            else output_df.hint("rebalance", _PARTITION_COLUMN)
        )
        writer = clustered_df.write.partitionBy(_PARTITION_COLUMN)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._path(state, "base"), mode="overwrite"
        )
        self._commit(state)

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``changes_df`` (one row per key). Pass a ``batch`` ID to enable :meth:`undo`."""
        if self._state().changes >= self.compact_after:
            self.compact()
        state = self._state()
        path = self._path(state, f"changes/change={state.changes}")
        self._partitioned(changes_df).write.parquet(path, mode="overwrite")
        self._commit(
            _TableState(state.version + 1, state.generation, state.changes + 1, batch)
        )

    def undo(self, batch: int) -> None:
        """Roll back the last upsert if ``batch`` wrote it, so a replay sees the original state."""
        state = self._state()
        if state.last_batch == batch:
            self._commit(
                _TableState(state.version + 1, state.generation, state.changes - 1)
            )

    def compact(self) -> None:
        """Merge the changes into the base so that reads need no join."""
        self.replace(self.read())

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        if self.resolve:
            return self.resolve(candidates_df.drop("change")).select(columns)
        latest = max_by(struct(*columns), "change").alias("latest")
        return candidates_df.groupBy(*self.key).agg(latest).select("latest.*")

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        return rows.selectExpr(*columns, f"{self.partitioning} AS {_PARTITION_COLUMN}")

    def _path(self, state: _TableState, name: str) -> str:
        return f"{self.folder}/data-{state.generation % 2}/{name}"

    def _state(self) -> _TableState:
        texts = (
            read_text(self.spark, f"{self.folder}/_STATE-{slot}") or ""
            for slot in (0, 1)
        )
        valid_states = (
            _TableState(**json.loads(text)) for text in texts if text.endswith("}")
        )
        return max(valid_states, default=_TableState())

    def _commit(self, state: _TableState) -> None:
        """Alternate between two state files so the previous state survives a partial write."""
        path = f"{self.folder}/_STATE-{state.version % 2}"
        write_text(self.spark, path, json.dumps(state._asdict()))
