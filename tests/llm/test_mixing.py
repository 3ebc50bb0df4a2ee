import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from meterwatch.llm import mixing, queries
from meterwatch.llm.columns import word_count

DOCS_SCHEMA = "doc_id long, text string, source string, rate int, figures int"


def compute_capped_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_resampling_meets_redistributed_targets(table, set_option, set_limits):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_limits(broadcastRows=2)
    counts = {
        "Z": 30,
        "a": 4000,
        "b": 700,
        "é": 600,
        "\uffff": 900,
        "😀": 800,
        None: 2000,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w\x0b" * (1 + n % 5), source, 1, 2) for n, source in enumerate(sources)
    ]
    rows += [
        (None, "w", "Z", 1, 2),
        rows[0],
        (-1, None, "void", 1, 2),
        (-2, " ", "void", 1, 2),
    ]
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    docs = table(rows, DOCS_SCHEMA)

    rates = mixing.compute_source_rates(docs, word_count("text"), (5, 2, 1))
    assert dict(rates.select("source", "target").collect()) == pytest.approx(
        compute_capped_targets(sizes)
    )
    sampled_counts = Counter(
        map(
            tuple,
            mixing.resample_documents(
                docs, rates, mixing.document_sampling_key()
            ).collect(),
        )
    )
    repartitioned_sample = mixing.resample_documents(
        docs.repartition(5), rates, mixing.document_sampling_key()
    )
    assert Counter(map(tuple, repartitioned_sample.collect())) == sampled_counts

    rate_by_source = dict(rates.select("source", "rate").collect())
    sampled_sizes = Counter()
    for row, input_count in Counter(rows).items():
        assert (
            math.floor(rate_by_source[row[2]])
            <= sampled_counts[row] / input_count
            <= math.ceil(rate_by_source[row[2]])
            <= 3
        )
        sampled_sizes[row[2]] += sampled_counts[row] * len((row[1] or "").split())
    assert dict(sampled_sizes) == pytest.approx(compute_capped_targets(sizes), rel=0.08)


def test_best_seed_reduces_target_error_for_small_skewed_sources(table):
    rng = random.Random(2)
    sources = [*"abcdefg", None] * 30
    rows = [
        (n, "w " * rng.randint(1, 30) ** 2, source, 1, 2)
        for n, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "w", "a", 1, 2), (-1, None, "void", 1, 2)]
    doc_sizes = mixing.compute_document_sizes(table(rows, DOCS_SCHEMA))

    def compute_relative_errors(rates) -> dict:
        per_source = mixing.add_copy_counts(doc_sizes, rates, col("key")).groupBy(
            "source"
        )
        error_expr = "abs(sum(size * copies) - max(target)) / greatest(max(target), 1)"
        return dict(per_source.agg(expr(error_expr)).collect())

    single_seed_errors = compute_relative_errors(
        mixing.compute_source_rates(doc_sizes, col("size"), (5, 2, 1))
    )
    best_seed_errors = compute_relative_errors(mixing.plan_mix(doc_sizes, (5, 2, 1)))
    assert all(
        best_seed_errors[source] <= single_seed_errors[source]
        for source in single_seed_errors
    )
    assert (
        max(best_seed_errors.values()) < 0.04 and max(single_seed_errors.values()) > 0.1
    )
    assert (
        compute_relative_errors(mixing.plan_mix(doc_sizes.repartition(5), (5, 2, 1)))
        == best_seed_errors
    )


def test_targets_with_named_weights_and_long_document(table):
    rows = [(1, "w " * 200_000, "a", 0, 0), (2, "w", None, 0, 0), (3, "w", "b", 0, 0)]
    rates = mixing.compute_source_rates(
        table(rows, DOCS_SCHEMA), word_count("text"), {"a": 1, None: 1}, 0.5
    )
    assert dict(rates.select("source", "target").collect()) == {
        "a": 99_998,
        None: 3,
        "b": 0,
    }


def test_empty_input_returns_no_rows(table):
    empty_df = table([], DOCS_SCHEMA)
    rates = mixing.compute_source_rates(empty_df, word_count("text"), (5, 2, 1))
    assert mixing.add_copy_counts(empty_df, rates, col("doc_id")).collect() == []
    assert (
        mixing.plan_mix(mixing.compute_document_sizes(empty_df), (5, 2, 1)).collect()
        == []
    )


def test_source_mix_query_runs_without_python_udfs(spark, data_dir, capsys):
    result = queries.source_mix(spark, data_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    rows = result.collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert {row.doc_id: row.size for row in rows} == {
        d.doc_id: len(d.text.split()) for d in docs
    }
    sizes = {row.source: row.source_size for row in rows}
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_capped_targets(sizes)
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)
