import random
from collections import Counter
from itertools import combinations

import pytest

from meterwatch.llm import queries
from meterwatch.llm.components import connected_components
from meterwatch.llm.jaccard_join import (
    find_similar_pairs,
    cluster_similar_documents,
    remove_near_duplicates,
)
from meterwatch.llm.shingles import SimilarityConfig
from meterwatch.sources.workspace import Workspace
from tests.comparing import assert_same_rows, run_sql
from tests.llm.prose import apply_random_edits, prose, generate_words

DOCS_SCHEMA = "doc_id long, text string"


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets: dict, threshold_percent: int) -> dict:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n
    )
    return {
        (a, b): n / union
        for a, b, n, union in candidates
        if 100 * n >= threshold_percent * union
    }


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates around the threshold, overlap chains, boilerplate, duplicates and short texts."""
    rng = random.Random(7)
    corpus = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "one two",
        "ONE  two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    for length in (12, 40, 150, 400):
        base = prose(rng, length)
        corpus += [
            apply_random_edits(rng, base, rng.randint(1, 1 + length // 40))
            for _ in range(45)
        ]
    words = generate_words(rng, 400)
    corpus += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    corpus += [" ".join(words[:length]) for length in range(3, 40)]
    boilerplate = prose(rng, 60)
    corpus += [f"{boilerplate}\n{prose(rng, rng.randint(1, 20))}" for _ in range(50)]
    long_text = prose(rng, 30_000)
    corpus += [long_text, apply_random_edits(rng, long_text, 100), *[corpus[100]] * 60]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
)
def test_clusters_match_brute_force(table, texts, similarity, set_limits):
    set_limits(broadcastRows=2)
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    roots = find_connected_components(
        shingle_sets, links(shingle_sets, similarity.percent)
    )
    actual = cluster_similar_documents(
        table(texts.items(), DOCS_SCHEMA), similarity, tile_sets=7
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def test_similar_pairs_match_brute_force(table, texts):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    canonical_ids = {
        tokens: doc_id for doc_id, tokens in reversed(shingle_sets.items()) if tokens
    }
    pairs, members = find_similar_pairs(table(texts.items(), DOCS_SCHEMA), tile_sets=7)
    degrees = Counter(doc_id for pair in links(shingle_sets, 80) for doc_id in pair)
    assert sorted(members.collect()) == [
        (doc_id, canonical_ids[shingle_sets[doc_id]], degrees[doc_id])
        for doc_id in shingle_sets
        if shingle_sets[doc_id]
    ]
    expected = links({doc_id: tokens for tokens, doc_id in canonical_ids.items()}, 80)
    assert sorted(map(tuple, pairs.collect())) == [
        (*pair, jaccard) for pair, jaccard in expected.items()
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(table):
    rng = random.Random(1)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    expected = [(1, a), (1, b), (None, c), (5, d), (8, None), (8, None), (9, "")]
    duplicates = [
        (2, apply_random_edits(rng, a, 1)),
        (None, a),
        (3, b.lower()),
        (None, c),
        (5, d),
        (5, d),
    ]
    docs = table(
        [(*row, "mine", 4) for row in duplicates + expected],
        f"{DOCS_SCHEMA}, KEY string, size int",
    )
    result = remove_near_duplicates(docs)
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "mine", 4) for row in expected
    )


def test_empty_input_returns_no_rows(table):
    assert cluster_similar_documents(table([], DOCS_SCHEMA)).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, data_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_components_are_merged_across_tasks(spark, table, set_limits):
    set_limits(maxTaskRows=60)
    nodes = random.Random(4).sample(range(-500, 500), 200)
    edges = list(zip(nodes[:99], nodes[1:100], strict=True))
    edges += [(nodes[100], node) for node in nodes[100:170]] + [
        (nodes[180], nodes[181])
    ] * 2
    with Workspace(spark, "test") as workspace:
        actual = connected_components(
            table(edges, "a long, b long"), workspace
        ).collect()
    expected = find_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
