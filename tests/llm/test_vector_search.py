import math

import numpy as np
import pytest

from meterwatch.llm import queries
from meterwatch.llm.binary_codes import BinaryCoder, MultiIndexHashTables
from meterwatch.llm.hamming_search import HammingIndex
from meterwatch.llm.top_k import top_k_by_histograms
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "vec_id long, embedding array<double>, score string, code int"
INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0, 0.0]),
    (903, [math.nan, 1.0, 0.0, 0.0]),
    (904, [math.inf, 1.0, 0.0, 0.0]),
    (905, [1.0, 2.0]),
    (None, [9.0, 9.0, 9.0, 9.0]),
]


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector, strict=True))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


@pytest.fixture
def awkward(table):
    """Vectors with mixed norms (a third identical), and a DataFrame that adds duplicate and invalid rows."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(150, 4)) * rng.uniform(0.2, 2, size=(150, 1))
    matrix[::3] = [3, -3, 2, 1]
    matrix[10] = 0
    vectors = dict(enumerate(matrix.tolist()))
    rows = [*vectors.items(), *list(vectors.items())[:20], *INVALID_VECTORS]
    return vectors, table([(*row, "mine", 0) for row in rows], SCHEMA)


@pytest.mark.parametrize(("scale", "bin_bits"), [(4, 4), (2**27, 16)])
def test_histogram_top_k_matches_brute_force(awkward, scale, bin_bits):
    vectors, df = awkward
    actual = top_k_by_histograms(
        df.filter("vec_id % 10 = 0"), df, 7, scale, bin_bits, block_components=4 * 14
    )
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert sorted(map(tuple, actual.collect())) == brute_force_knn(
        quantized, range(0, 150, 10), 7
    )


def test_top_scores_match_reference_sql(spark, data_dir):
    expected = run_sql(queries.TOP_SCORES_SQL, data_dir)
    assert_same_rows(queries.exact_top_scores(spark, data_dir), expected)


def test_score_overflow_raises_value_error(table):
    overflow_df = table([(0, [1e30], "", 0), (1, [1e30], "", 0)], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_k_by_histograms(overflow_df, overflow_df, 1)


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(table, rows):
    vectors = dict(enumerate([[1.0, 0.0], [-1.0, 0.0], [2.0, 5.0]][:rows]))
    df = table([(*row, "", 0) for row in vectors.items()], SCHEMA)
    expected = brute_force_knn(vectors, vectors, 5)
    assert sorted(map(tuple, top_k_by_histograms(df, df, 5, 1).collect())) == expected
    actual = HammingIndex.build(df).search(df, 5).drop("hamming")
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("width", [8, 16])
def test_probing_finds_every_code_within_any_radius(width):
    rng = np.random.default_rng(0)
    flips = rng.random((2000, 8 * width)) < rng.random((2000, 1))
    codes = np.packbits(flips, axis=1) ^ rng.integers(256, size=width, dtype=np.uint8)
    for radius in range(8 * width + 1):
        distances = np.bitwise_count(codes ^ codes[radius]).sum(axis=1)
        actual = MultiIndexHashTables(codes, radius).within_radius(codes[radius])
        assert actual.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_learned_bits_are_balanced_for_data_with_nonzero_mean():
    sample = 5 + np.random.default_rng(0).normal(size=(1000, 100)) * np.linspace(
        0.1, 2, 100
    )
    coder = BinaryCoder.fit(
        sample, np.linalg.norm(sample, axis=1).max(), bits=64, seed=0
    )
    assert (
        np.abs(np.unpackbits(coder.encode(sample), axis=1).mean(axis=0) - 0.5).max()
        < 0.1
    )


def test_hamming_search_ranks_edge_case_vectors_and_expands_radius_to_reach_k(awkward):
    vectors, df = awkward
    del vectors[10]
    query_df = df.filter("vec_id % 10 = 0")
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
    )
    index = HammingIndex.build(df, block_components=4 * 50)

    exhaustive_rows = sorted(index.search_within(query_df, 7, radius=64).collect())
    assert [row[:3] for row in exhaustive_rows] == [row[:3] for row in expected]
    assert [row.score for row in exhaustive_rows] == pytest.approx(
        [row[3] for row in expected]
    )
    approximate_df = index.search(query_df, 7, target_recall=0.5)
    actual = sorted(approximate_df.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert index.recall(query_df, approximate_df, 7) == pytest.approx(
        len(hits) / len(expected)
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.approximate_neighbours(spark, data_dir).collect()
    assert len(actual) == len(ground_truth)
    hits = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in ground_truth
    }
    assert len(hits) >= 0.9 * len(ground_truth)
