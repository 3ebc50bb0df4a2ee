"""Embedding tables and a block-wise cross join of queries with candidates."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwatch.runtime import materialize, task_count

# A task holds one block of queries and one of candidates, each of about this many components.
BLOCK_COMPONENTS = 2**21


@dataclass(frozen=True)
class Embeddings:
    """A materialized table with a unique ``vec_id`` and equal-length arrays of finite doubles."""

    frame: DataFrame
    rows: int
    dimensions: int
    largest_norm: float

    @classmethod
    def of(cls, df: DataFrame, dimensions: int | None = None) -> "Embeddings":
        """Build from the valid rows of a DataFrame with ``vec_id`` and ``embedding``.

        Rows are dropped if the id is null, or if the vector is null, empty, contains a null or
        non-finite component, or is not ``dimensions`` long (by default the most common length).
        Ids are deduplicated, keeping the lexicographically smallest vector. Other columns are
        ignored.
        """
        deduplicated = materialize(
            df.select(
                col("vec_id").cast("long"), col("embedding").cast("array<double>")
            )
            .where("vec_id IS NOT NULL AND size(embedding) > 0")
            .where("forall(embedding, x -> abs(x) < double('inf'))")
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        length = size("embedding")
        norm = expr("sqrt(aggregate(embedding, 0d, (total, x) -> total + x * x))")
        most_common = (
            (
                deduplicated
                if dimensions is None
                else deduplicated.where(length == dimensions)
            )
            .groupBy(length.alias("length"))
            .agg(count("*").alias("rows"), F.max(norm))
            .orderBy(desc("rows"), "length")
            .first()
        )
        dimensions, row_count, largest_norm = most_common or (0, 0, 0.0)
        return cls(
            deduplicated.where(length == dimensions),
            row_count,
            dimensions,
            largest_norm,
        )


@dataclass(frozen=True)
class Tiling:
    """A grid of tasks that pairs every query block with every candidate block exactly once.

    Neither side is broadcast, so both may be of any size. Rows are hash-partitioned by id, so
    duplicate vectors do not cause skew.
    """

    query_blocks: int
    candidate_blocks: int

    @classmethod
    def of(
        cls, queries: Embeddings, candidates: Embeddings, block_components: int
    ) -> "Tiling":
        """Choose the fewest blocks that fit ``block_components`` and give enough parallelism."""
        rows_per_block = max(1, block_components // max(1, candidates.dimensions))
        query_blocks = max(1, math.ceil(queries.rows / rows_per_block))
        min_candidate_blocks = (
            task_count(candidates.frame.sparkSession, candidates.rows) / query_blocks
        )
        return cls(
            query_blocks,
            math.ceil(max(candidates.rows / rows_per_block, min_candidate_blocks)),
        )

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        func: Callable[[pa.Table, pa.Table], list[tuple[np.ndarray, ...]]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func``, which returns tuples of column arrays, to each pair of blocks.

        It is called only on non-empty blocks, with the candidates sorted by ``vec_id``.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        block_counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidate_blocks,
        }

        def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
            return (
                df.withColumn(
                    hash_col,
                    pmod(xxhash64("vec_id"), block_counts[hash_col]).cast("int"),
                )
                .withColumn(
                    replica_col,
                    explode(sequence(lit(0), lit(block_counts[replica_col] - 1))),
                )
                .repartition(self.query_blocks * self.candidate_blocks, *block_counts)
                .groupBy(*block_counts)
            )

        def process_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            if not (len(query_rows) and len(candidate_rows)):
                return arrow_schema.empty_table()
            batches = func(query_rows, candidate_rows.sort_by("vec_id"))
            columns = [np.concatenate(column) for column in zip(*batches, strict=True)]
            return pa.Table.from_arrays(columns, schema=arrow_schema)

        return (
            group_by_tile(
                queries.toDF(*queries.columns), "query_block", "candidate_block"
            )
            .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
            .applyInArrow(process_tile, schema)
        )


def rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores with a 1-based ``rank``; ties go to the smaller id."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    other_cols = [name for name in scored.columns if name != "query_id"]
    ranked = scored.select(
        "query_id", row_number().over(window).alias("rank"), *other_cols
    )
    return ranked.where(col("rank") <= k)
