"""Upsample and downsample documents so that each source reaches its target share of a corpus.

A source's sampling *rate* is its target divided by the total size of its documents. Each document
is emitted floor(rate) times, plus once more if its hash is below the fractional part of the rate.
Sampling is decided per row, so it is deterministic, does not shuffle documents and is unaffected by
source skew. Only built-in Spark expressions are used.

Documents are never split, so a source meets its target in expectation, and more closely the more
documents it has. :func:`select_best_seeds` reduces the sampling error for small sources.
Duplicate rows are counted separately, and empty input produces empty output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterwatch.llm.columns import unique_column_name, word_count
from meterwatch.runtime import broadcast_if_small, materialize, release_checkpoints

# ``monotonically_increasing_id`` stores the row number in the low bits, below the partition id.
_ROW_BITS = 33


def compute_source_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source``.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a
    sequence assigned round-robin to sources in code point order, nulls last. The budget,
    ``budget_fraction`` times the total size, is allocated by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the others by weight.

    Null is treated as a regular source, and a null size as 0. A source of size 0 has rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_fraction < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "Give weights and a budget that are not negative, and max_repeats >= 1."
        )
    sizes = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    assign_weights = (
        _assign_weights_by_name
        if isinstance(weights, Mapping)
        else _assign_weights_round_robin
    )
    weighted = assign_weights(sizes, weights)
    size_cap = col("source_size").cast("double") * max_repeats
    target = least(
        size_cap,
        col("weight") * _solve_size_per_weight(weighted, size_cap, budget_fraction),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return weighted.withColumns({"target": target, "rate": rate, "seed": lit(seed)})


def select_best_seeds(
    docs: DataFrame, rates: DataFrame, size: Column, key: Column, n_trials: int = 32
) -> DataFrame:
    """Try ``n_trials`` seeds per source and return ``rates`` with the one that best meets the target.

    A few long documents can push a single sample far from its target. All trials are aggregated in
    one pass, and the best of n has about 1/n of the error. Ties go to the smallest seed.
    """
    doc_sizes = docs.select("source", size.cast("long").alias("size"), key.alias("key"))
    joined, params_col = _join_source_rates(doc_sizes, rates)
    sampled_sizes = (
        F.sum(
            coalesce("size", lit(0)) * _copy_count(col(params_col), col("key"), trial)
        )
        for trial in range(n_trials)
    )
    trial_totals = joined.groupBy(col("source").alias("tried")).agg(
        array(*sampled_sizes).alias("taken")
    )
    errors = transform(
        "taken", lambda sampled_size: F.abs(sampled_size - col("target"))
    )
    best_trial = coalesce(array_position(errors, array_min(errors)) - 1, lit(0)).cast(
        "int"
    )
    return materialize(
        rates.join(trial_totals, col("source").eqNullSafe(col("tried")), "left")
        .withColumn("seed", col("seed") + best_trial)
        .select(rates.columns)
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` (in words) and ``key`` so text is read only once."""
    size = word_count("text").alias("size")
    key = document_sampling_key().alias("key")
    return materialize(docs.select("doc_id", "source", size, key))


def plan_mix(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Compute each source's rate and best seed from the output of :func:`compute_document_sizes`."""
    size = col("size")
    return select_best_seeds(
        doc_sizes, compute_source_rates(doc_sizes, size, weights), size, col("key")
    )


def add_copy_counts(docs: DataFrame, rates: DataFrame, key: Column) -> DataFrame:
    """Add each document's number of ``copies`` and its source's ``source_size`` and ``target``.

    Sampling is determined by ``key`` and the source's ``seed``, so equal keys within a source get
    the same count. Sources missing from ``rates`` get zero copies. Existing columns are preserved
    unless an output column has the same name.
    """
    joined, params_col = _join_source_rates(docs, rates)
    source_cols = {name: col(params_col)[name] for name in ("source_size", "target")}
    return joined.withColumns(
        source_cols | {"copies": _copy_count(col(params_col), key)}
    ).drop(params_col)


def resample_documents(docs: DataFrame, rates: DataFrame, key: Column) -> DataFrame:
    """Emit each row once per copy, as counted by :func:`add_copy_counts`, preserving all columns."""
    joined, params_col = _join_source_rates(docs, rates)
    exploded_copies = explode(array_repeat(lit(0), _copy_count(col(params_col), key)))
    return joined.withColumn(params_col, exploded_copies).drop(params_col)


def document_sampling_key() -> Column:
    """Return the sampling key: a hash of ``doc_id``, or of ``text`` if the id is null."""
    return when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))


def _copy_count(params: Column, key: Column, trial: int = 0) -> Column:
    rate = params["rate"]
    uniform_draw = shiftrightunsigned(
        xxhash64(key, params["seed"] + trial), 11
    ) / float(2**53)
    copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")
    return coalesce(copies, lit(0)).cast("int")


def _join_source_rates(docs: DataFrame, rates: DataFrame) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of per-source sampling parameters, and its name."""
    source_col = unique_column_name(docs, "rated_source")
    params_col = unique_column_name(docs, "figures")
    params = struct("source_size", "target", "rate", "seed")
    lookup = rates.select("source", params).toDF(source_col, params_col)
    join_condition = col("source").eqNullSafe(col(source_col))
    joined = docs.join(
        broadcast_if_small(lookup, rates.count()), join_condition, "left"
    )
    return joined.drop(source_col), params_col


def _assign_weights_by_name(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    weight_cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return materialize(sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0))))


def _assign_weights_round_robin(
    sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin by source rank, without moving all sources to one partition."""
    indexed = materialize(
        sizes.orderBy(asc_nulls_last("source"))
        .withColumn("number", monotonically_increasing_id())
        .withColumn("part", shiftright("number", _ROW_BITS))
    )
    # This window processes only one row per partition, regardless of the number of sources.
    running_count = F.sum("count").over(
        Window.partitionBy(isnull("part")).orderBy("part")
    )
    partition_offsets = (
        indexed.groupBy("part")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    rank = col("start") + col("number") % 2**_ROW_BITS
    weight = lit([float(value) for value in weights])[(rank % len(weights)).cast("int")]
    weighted = materialize(
        indexed.join(broadcast(partition_offsets), "part").select(
            "source", "source_size", weight.alias("weight")
        )
    )
    release_checkpoints(indexed)
    return weighted


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget_fraction: float
) -> float:
    """Solve for the size allocated per unit of weight, with each source limited to ``size_cap``."""
    estimate = 0.0
    while True:
        is_capped = size_cap <= col("weight") * estimate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget_fraction * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate
