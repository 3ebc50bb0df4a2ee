"""Approximate maximum inner product search (MIPS) using multi-index hashing.

Every vector gets a learned binary code. A task indexes its block of codes by substring, retrieves
all codes within a Hamming radius of each query, and reranks only those by their original vectors.
The radius is tuned on the exact nearest neighbours of a sample of the queries.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, lit

from meterwatch.detectors.vectors import to_list_array, to_matrix
from meterwatch.llm.binary_codes import BinaryCoder, MultiIndexHashTables
from meterwatch.llm.vectors import BLOCK_COMPONENTS, Embeddings, Tiling, rank_top_k
from meterwatch.runtime import materialize, release_checkpoints, create_local_df

_RESULT_SCHEMA = "query_id long, vec_id long, score double, hamming int"


@dataclass(frozen=True)
class HammingIndex:
    """An index of valid vectors with their binary ``code``; ``coder`` is None if it is empty.

    Zero vectors and rows dropped by :meth:`Embeddings.of` are excluded. Searches return
    ``query_id``, ``rank``, ``vec_id``, ``score`` (the inner product in double precision) and
    ``hamming``. A query never matches the row with its own id, and ties go to the smaller id.
    """

    vectors: Embeddings
    coder: BinaryCoder | None
    bits: int
    block_components: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        bits: int = 64,
        sample_rows: int = 8192,
        seed: int = 42,
        block_components: int = BLOCK_COMPONENTS,
    ) -> "HammingIndex":
        """Fit the coder on at most ``sample_rows`` rows, sampled by hash, and encode all rows."""
        if bits <= 0 or bits % 64:
            raise ValueError("bits must be a positive multiple of 64.")
        vectors = _nonzero_embeddings(df)
        if not vectors.rows:
            return cls(vectors, None, bits, block_components)
        sample = to_matrix(_sample(vectors, sample_rows).frame.toArrow()["embedding"])
        coder = BinaryCoder.fit(sample, vectors.largest_norm, bits, seed)

        @arrow_udf("array<long>")
        def encode(embeddings: pa.Array) -> pa.Array:
            words = coder.encode(to_matrix(embeddings)).view(np.int64)
            return to_list_array(words.ravel(), np.full(len(words), bits // 64))

        encoded_df = materialize(vectors.frame.withColumn("code", encode("embedding")))
        release_checkpoints(vectors.frame)
        return cls(replace(vectors, frame=encoded_df), coder, bits, block_components)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = 0.97,
        num_tuning_queries: int = 100,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours, or all candidates if fewer.

        Uses the smallest radius that reaches ``target_recall`` on up to ``num_tuning_queries``
        sampled queries. Queries with fewer than ``k`` results are retried with a larger radius.
        """
        pending = _nonzero_embeddings(queries_df, self.vectors.dimensions)
        result_df = self._nothing()
        if not pending.rows:
            return result_df
        ground_truth_df = self._search(
            _sample(pending, num_tuning_queries), k, radius=None
        )
        distances = [
            row.hamming for row in ground_truth_df.select("hamming").collect()
        ] or [self.bits]
        radius = int(np.quantile(distances, target_recall, method="higher"))
        while True:
            matches_df = materialize(self._search(pending, k, radius))
            if radius >= self.bits:
                return result_df.unionByName(matches_df)
            completed_df = matches_df.filter(col("rank") == k).select("query_id")
            num_remaining = pending.rows - completed_df.count()
            if not num_remaining:
                return result_df.unionByName(matches_df)
            result_df = result_df.unionByName(
                matches_df.join(completed_df, "query_id", "left_semi")
            )
            remaining_df = pending.frame.join(
                completed_df.toDF("vec_id"), "vec_id", "left_anti"
            )
            pending = replace(
                pending, frame=materialize(remaining_df), rows=num_remaining
            )
            radius += max(radius // 2, self.bits // 8)

    def search_within(
        self, queries_df: DataFrame, k: int, radius: int | None
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours within a Hamming ``radius``; None scans all rows."""
        queries = _nonzero_embeddings(queries_df, self.vectors.dimensions)
        return self._search(queries, k, radius) if queries.rows else self._nothing()

    def recall(self, queries_df: DataFrame, matches_df: DataFrame, k: int) -> float:
        """Compute recall@k of ``matches_df`` against a brute-force search."""
        hits_df = matches_df.select("query_id", "vec_id", lit(1).alias("hit"))
        ground_truth_df = self.search_within(queries_df, k, None).join(
            hits_df, ["query_id", "vec_id"], "left"
        )
        return ground_truth_df.selectExpr(
            "coalesce(try_divide(count(hit), count(*)), 1d)"
        ).first()[0]

    def _search(self, queries: Embeddings, k: int, radius: int | None) -> DataFrame:
        tiling = Tiling.of(queries, self.vectors, self.block_components)
        search_tile = _make_tile_search(self.coder, k, radius)
        return rank_top_k(
            tiling.apply(
                queries.frame, self.vectors.frame, search_tile, _RESULT_SCHEMA
            ),
            k,
        )

    def _nothing(self) -> DataFrame:
        return rank_top_k(
            create_local_df(self.vectors.frame.sparkSession, [], _RESULT_SCHEMA), 0
        )


def _nonzero_embeddings(df: DataFrame, dimensions: int | None = None) -> Embeddings:
    return Embeddings.of(df.filter(exists("embedding", lambda x: x != 0)), dimensions)


def _sample(vectors: Embeddings, max_rows: int) -> Embeddings:
    sample_df = vectors.frame.orderBy(F.hash("vec_id"), "vec_id").limit(max_rows)
    return replace(vectors, frame=sample_df, rows=min(max_rows, vectors.rows))


def _make_tile_search(coder: BinaryCoder, k: int, radius: int | None) -> Callable:
    def search_tile(
        queries: pa.Table, candidates: pa.Table
    ) -> list[tuple[np.ndarray, ...]]:
        ids = candidates["vec_id"].to_numpy()
        vectors = to_matrix(candidates["embedding"])
        codes = to_matrix(candidates["code"]).view(np.uint8)
        hash_tables = None if radius is None else MultiIndexHashTables(codes, radius)
        query_vectors = to_matrix(queries["embedding"])
        results = []
        for query_id, query_vector, query_code in zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            coder.encode_queries(query_vectors),
            strict=True,
        ):
            indices = (
                hash_tables.within_radius(query_code)
                if hash_tables
                else np.arange(len(ids))
            )
            indices = indices[ids[indices] != query_id]
            # Unlike a matrix product, einsum rounds equal vectors identically at any row position.
            scores = np.einsum("ij,j->i", vectors[indices], query_vector)
            top_k = _top_k_indices(scores, k)
            indices = indices[top_k]
            distances = np.bitwise_count(codes[indices] ^ query_code).sum(
                axis=1, dtype=np.int32
            )
            results.append(
                (
                    np.full(len(indices), query_id),
                    ids[indices],
                    scores[top_k],
                    distances,
                )
            )
        return results

    return search_tile


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
