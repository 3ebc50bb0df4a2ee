from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from meterwatch.detectors import isolation_forest
from meterwatch.detectors.isolation_forest import (
    GroupForests,
    IsolationForest,
    explode_tree_nodes,
    top_features,
)
from meterwatch.detectors.isolation_trees import (
    BitsetForest,
    draw_sample_indices,
    average_path_length,
    build_trees,
)
from meterwatch.detectors.vectors import Vectors
from meterwatch.runtime import create_local_df
from meterwatch.settings import DEFAULTS
from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_sorted_by_row_id

SMALL_FOREST = replace(DEFAULTS, trees=20, tree_rows=16)


def test_trees_split_until_rows_are_identical_or_max_depth_is_reached(spark):
    points = np.column_stack([samples.make_clusters_with_outliers(300), np.ones(300)])
    nodes = IsolationForest.fit(samples.vectors(spark, points)).nodes(spark).collect()
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes}

    assert [nodes_by_id[tree_id, 1].sample_rows for tree_id in range(200)] == [
        256
    ] * 200
    for (tree_id, node_id), node in nodes_by_id.items():
        children = [nodes_by_id.get((tree_id, 2 * node_id + side)) for side in (0, 1)]
        assert node.depth == node_id.bit_length() - 1
        if node.sample_rows == 1 or node.depth == 8:
            assert (node.feature, node.threshold, children) == (
                None,
                None,
                [None, None],
            )
        else:
            assert node.feature in range(5)
            assert sum(child.sample_rows for child in children) == node.sample_rows


def test_scores_match_brute_force_and_are_unchanged_after_reload(spark, tmp_path):
    points = samples.make_clusters_with_outliers(200)
    vectors = samples.vectors(spark, points)
    forest, scored_df = IsolationForest.fit_and_score(vectors)
    nodes = forest.save(spark, str(tmp_path)).collect()
    rows = collect_sorted_by_row_id(scored_df)

    np.testing.assert_allclose(
        rows["isolation_score"], brute_force.isolation_scores(nodes, points)
    )
    assert forest.cutoff == pytest.approx(np.quantile(rows["isolation_score"], 0.95))
    assert rows["vote_iso"].tolist() == [0] * 190 + [1] * 10
    loaded_forest = IsolationForest.load(spark, str(tmp_path))
    rescored_df = loaded_forest.add_vote(
        loaded_forest.add_score(vectors.frame).drop("features")
    )
    assert_same_rows(rescored_df, scored_df, error=0)


def test_scores_match_recursive_reference_implementation():
    rng = np.random.default_rng(1)
    points = np.column_stack(
        [samples.make_clusters_with_outliers(400), rng.random(400) < 0.2, np.zeros(400)]
    )

    def compute_path_lengths(sample, rows, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(varying_features):
            return np.full(
                len(rows), depth + average_path_length(np.array(len(sample)))
            )
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(rows))
        for compare in (np.less_equal, np.greater):
            branch_mask = compare(rows[:, feature], threshold)
            branch_sample = sample[compare(sample[:, feature], threshold)]
            lengths[branch_mask] = compute_path_lengths(
                branch_sample, rows[branch_mask], depth + 1
            )
        return lengths

    path_lengths = [
        compute_path_lengths(rng.permutation(points)[:256], points, 0)
        for _ in range(200)
    ]
    expected = 2 ** (
        -np.mean(path_lengths, axis=0) / average_path_length(np.array(256))
    )
    trees = pa.table({"tree_id": np.arange(200), **build_trees(points, 200, 256, rng)})
    assert np.abs(BitsetForest(trees).scores(points) - expected).mean() < 0.01


@pytest.mark.parametrize("table_rows", [300, 6_400, 50_000, 10**12])
def test_sample_overlap_matches_independent_sampling(table_rows):
    indices = draw_sample_indices(
        min(table_rows, 6_400), table_rows, 25, 256, np.random.default_rng(0)
    )
    assert all(len(set(sample)) == 256 for sample in indices.reshape(25, 256))
    assert len(set(indices)) == pytest.approx(
        table_rows * (1 - (1 - 256 / table_rows) ** 25), 0.02
    )


def test_forest_is_independent_of_partitioning(spark):
    points = samples.make_clusters_with_outliers(5_000)
    single_partition_df, multi_partition_df = (
        IsolationForest.fit(
            samples.vectors(spark, points, num_partitions), SMALL_FOREST
        ).nodes(spark)
        for num_partitions in (1, 16)
    )
    assert_same_rows(single_partition_df, multi_partition_df, error=0)
    assert single_partition_df.filter("node_id = 1 AND sample_rows = 16").count() == 20


@pytest.mark.parametrize(
    "points", [np.empty((0, 3)), np.ones((1, 3)), np.ones((30, 3))]
)
def test_identical_rows_score_one_half(spark, points):
    _, scored_df = IsolationForest.fit_and_score(samples.vectors(spark, points))
    rows = collect_sorted_by_row_id(scored_df)
    assert rows["isolation_score"].tolist() == pytest.approx([0.5] * len(points))
    assert not rows["vote_iso"].any()


def test_incomplete_vectors_are_filtered_out(spark):
    features = [[1.0, 2.0], [1.0], [1.0, None], [np.nan, 2.0], [np.inf, 2.0], [], None]
    df = create_local_df(
        spark, enumerate(features), "row_id bigint, features array<double>"
    )
    valid_vectors = Vectors.complete(df, 2)
    assert (valid_vectors.rows, valid_vectors.frame.first().row_id) == (1, 0)


def test_importances_sum_to_one_and_constant_features_rank_last(spark):
    points = np.column_stack(
        [
            np.ones(100),
            np.ones(100),
            samples.make_clusters_with_outliers(100, dimensions=3),
        ]
    )
    nodes_df = IsolationForest.fit(samples.vectors(spark, points)).nodes(spark)
    ranked = sorted(top_features(nodes_df, 5).collect())
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[3:] == [(4, 0, 0.0), (5, 1, 0.0)]


def test_each_group_is_scored_by_its_own_forest(spark, set_limits, monkeypatch):
    set_limits(broadcastRows=2, percentileRows=50, maxTaskRows=200)
    monkeypatch.setattr(isolation_forest, "_ROWS_PER_SCORING_SLICE", 100)
    points = samples.make_clusters_with_outliers(1_000)
    site_col = expr(
        "CASE WHEN row_id = 0 THEN 'lone' WHEN row_id < 40 THEN 'small' ELSE 'big' END"
    )
    df = samples.vectors(spark, points).frame.withColumn("site", site_col)
    forests = GroupForests.fit_and_score(df, ["site"], SMALL_FOREST)
    rows = collect_sorted_by_row_id(forests.scored)
    nodes = explode_tree_nodes(forests.trees).collect()

    assert rows["row_id"].tolist() == list(range(1_000))
    assert rows.loc[0, ["isolation_score", "anomaly_score", "vote_iso"]].tolist() == [
        0.5,
        0,
        0,
    ]
    for site, site_rows in rows[1:].groupby("site"):
        site_nodes = [node for node in nodes if node.site == site]
        expected = brute_force.isolation_scores(site_nodes, points[site_rows["row_id"]])
        margin = expected - np.quantile(expected, 0.95)
        np.testing.assert_allclose(site_rows["anomaly_score"], margin, atol=1e-12)


def test_few_large_groups_are_scored_without_shuffle(spark, set_limits, monkeypatch):
    settings = replace(DEFAULTS, trees=4, tree_rows=16)
    df = samples.vectors(spark, samples.make_clusters_with_outliers(900)).frame
    df = df.withColumn("site", expr("if(row_id < 20, -1, row_id % 3)"))
    with monkeypatch.context() as patcher:
        patcher.delattr(isolation_forest, "_score_groups")
        broadcast_df = GroupForests.fit_and_score(df, ["site"], settings).scored
    set_limits(broadcastRows=2)
    monkeypatch.setattr(isolation_forest, "_ROWS_PER_SCORING_SLICE", 100)
    sliced_df = GroupForests.fit_and_score(df, ["site"], settings).scored
    assert broadcast_df.count() == 900
    assert_same_rows(broadcast_df, sliced_df, error=0)


@pytest.mark.parametrize("count, tree_rows", [(1, 2), (65, 256), (1_100, 700)])
def test_bitset_traversal_matches_row_by_row_traversal(count, tree_rows):
    points = samples.make_clusters_with_outliers(1_100)
    nodes = build_trees(points, 3, tree_rows, np.random.default_rng(0))
    trees = pa.table({"tree_id": np.arange(3), **nodes})
    first_tree = trees.to_pylist()[0]
    points[0, first_tree["feature"][0]], points[1] = first_tree["threshold"][0], np.nan
    forest = BitsetForest(trees)

    def find_leaf_index(tree, row):
        splits = dict(zip(tree["node_id"], zip(tree["feature"], tree["threshold"])))
        node_id = 1
        for _ in forest.levels:
            feature, threshold = splits.get(node_id, (None, None))
            node_id = 2 * node_id + int(
                feature is not None and row[feature] > threshold
            )
        return node_id - 2 ** len(forest.levels)

    expected = [
        [find_leaf_index(tree, row) for row in points[:count]]
        for tree in trees.to_pylist()
    ]
    assert forest._turns(points[:count]).T.tolist() == expected


def test_many_small_groups_are_scored_during_fit(spark, set_limits, monkeypatch):
    set_limits(broadcastRows=20)
    monkeypatch.delattr(isolation_forest, "_score_groups")
    points = samples.make_clusters_with_outliers(200)
    df = samples.vectors(spark, points).frame.withColumn("site", expr("row_id % 10"))
    forests = GroupForests.fit_and_score(df, ["site"], SMALL_FOREST)
    rows = collect_sorted_by_row_id(forests.scored)
    nodes = explode_tree_nodes(forests.trees).filter("site = 3").collect()
    assert rows["row_id"].tolist() == list(range(200))
    expected = brute_force.isolation_scores(nodes, points[3::10])
    np.testing.assert_allclose(rows["isolation_score"][3::10], expected, atol=1e-12)
