"""Exact top-k by integer inner product, selected with global score histograms.

Pairwise scores are not materialized or shuffled. In each pass, tasks score all their pairs and emit
a histogram per query over that query's current score range. The merged histograms identify the bin
containing the k-th score, which becomes the next range. Once a range narrows to a single score, a
final pass selects all higher scores and fills the remaining slots with ties, smallest ids first.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, transform, when

from meterwatch.detectors.vectors import to_matrix
from meterwatch.llm.vectors import BLOCK_COMPONENTS, Embeddings, Tiling, rank_top_k
from meterwatch.runtime import materialize, release_checkpoints

_SCORES_PER_BATCH = 2**18
_MAX_SCORE = 2**61
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(``scale`` * x), preserving null and non-finite values."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_EXACT_DOUBLE_INT, floor(scaled)).otherwise(
            scaled
        )

    return transform(embedding, quantize_component)


def top_k_by_histograms(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    bin_bits: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs have ``vec_id`` and ``embedding``; the score is the inner product after
    :func:`quantize`. Self-matches by id are excluded, all candidates are returned if there are
    fewer than ``k``, and ties are broken by smaller id. Zero vectors are included; see
    :meth:`Embeddings.of` for which rows are dropped. Empty input returns no rows. A histogram has
    up to 2 ** ``bin_bits`` bins. Raises ``ValueError`` if scores could overflow a long.
    """

    def quantize_embeddings(df: DataFrame) -> DataFrame:
        return df.select("vec_id", quantize("embedding", scale).alias("embedding"))

    corpus = Embeddings.of(quantize_embeddings(candidates))
    query_set = Embeddings.of(quantize_embeddings(queries), corpus.dimensions)
    # An inner product is at most the product of the norms; the factor covers their rounding error.
    max_abs_score = query_set.largest_norm * corpus.largest_norm * 1.001
    if not max_abs_score < _MAX_SCORE:
        raise ValueError("Scores would overflow a long. Choose a smaller scale.")
    bound = math.ceil(max_abs_score)
    tiling = Tiling.of(query_set, corpus, block_components)

    # Invariant: the k-th score is the ``wanted``-th highest in [low, low + 2 ** range_bits).
    ranges = query_set.frame.withColumns(
        {"low": lit(-bound).cast("long"), "wanted": lit(k)}
    )
    range_bits = (2 * bound).bit_length()
    while range_bits:
        shift = max(0, range_bits - bin_bits)
        histogram_fn = partial(
            _compute_score_histograms,
            bound=bound,
            shift=shift,
            bins=1 << (range_bits - shift),
        )
        histograms = tiling.apply(
            ranges, corpus.frame, histogram_fn, "vec_id long, bin long, n long"
        )
        narrowed_ranges = materialize(_narrow_brackets(ranges, histograms, shift))
        release_checkpoints(ranges)
        ranges, range_bits = narrowed_ranges, shift

    select_fn = partial(_select_top_k_with_ties, bound=bound)
    matches = tiling.apply(
        ranges, corpus.frame, select_fn, "query_id long, vec_id long, score long"
    )
    return rank_top_k(matches, k)


def _narrow_brackets(ranges: DataFrame, histograms: DataFrame, shift: int) -> DataFrame:
    """Narrow each range to its lowest non-empty bin with fewer than ``wanted`` scores above it."""
    desc_bin_window = Window.partitionBy("vec_id").orderBy(desc("bin"))
    selected_bins = (
        histograms.groupBy("vec_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(desc_bin_window) - col("n"))
        .join(ranges.select("vec_id", "wanted"), "vec_id")
        .filter("above < wanted")
        .groupBy("vec_id")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return ranges.join(selected_bins, "vec_id").selectExpr(
        "vec_id",
        "embedding",
        f"low + shiftleft(bin, {shift}) AS low",
        "wanted - above AS wanted",
    )


def _iter_score_offsets(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their scores as offsets from ``low``; self-matches are set to -1."""
    exact_dtype = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
    vectors = to_matrix(candidates["embedding"]).astype(exact_dtype)
    candidate_ids = candidates["vec_id"].to_numpy()
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(candidate_ids), 1024))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        offsets = (
            to_matrix(batch["embedding"]).astype(exact_dtype) @ vectors.T
        ).astype(np.int64)
        offsets -= batch["low"].to_numpy()[:, None]
        offsets[batch["vec_id"].to_numpy()[:, None] == candidate_ids] = -1
        yield batch, offsets


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, bound: int, shift: int, bins: int
) -> list[tuple[np.ndarray, ...]]:
    results = []
    for batch, offsets in _iter_score_offsets(queries, candidates, bound):
        # Out-of-range scores go into an underflow or overflow bin.
        bin_indices = np.clip(offsets >> shift, -1, bins)
        bin_indices += 1 + (bins + 2) * np.arange(len(batch))[:, None]
        counts = np.bincount(bin_indices.ravel(), minlength=len(batch) * (bins + 2))
        counts = counts.reshape(len(batch), -1)[:, 1:-1]
        # A bin cannot contain the k-th score if this block alone has enough scores above it.
        num_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (num_above < batch["wanted"].to_numpy()[:, None])
        )
        results.append(
            (batch["vec_id"].to_numpy()[query_idx], bin_idx, counts[query_idx, bin_idx])
        )
    return results


def _select_top_k_with_ties(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> list[tuple[np.ndarray, ...]]:
    results = []
    candidate_ids = candidates["vec_id"].to_numpy()
    for batch, offsets in _iter_score_offsets(queries, candidates, bound):
        is_tied = offsets == 0
        selected_ties = is_tied & (
            is_tied.cumsum(axis=1) <= batch["wanted"].to_numpy()[:, None]
        )
        query_idx, candidate_idx = np.nonzero((offsets > 0) | selected_ties)
        scores = offsets[query_idx, candidate_idx] + batch["low"].to_numpy()[query_idx]
        results.append(
            (
                batch["vec_id"].to_numpy()[query_idx],
                candidate_ids[candidate_idx],
                scores,
            )
        )
    return results
