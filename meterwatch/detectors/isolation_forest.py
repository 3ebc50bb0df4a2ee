"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take few random splits to isolate.

Each tree needs only a small sample, so fitting avoids a full-table shuffle. Each task builds a
batch of trees from a hash-sampled pool of rows sized for that batch. Regardless of table size,
every tree gets an independent, uniform sample of all rows. The same plan fits a single forest, or
one per building or month.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
)

from meterwatch.detectors.blocks import group_indices_by_value
from meterwatch.detectors.isolation_trees import NODE_FIELDS, BitsetForest, build_trees
from meterwatch.detectors.vectors import (
    Vectors,
    to_list_array,
    to_matrix,
    to_sorted_feature_matrix,
    repeat_keys,
)
from meterwatch.detectors.votes import compute_score_cutoff, vote_above_cutoff
from meterwatch.operators.groups import Groups
from meterwatch.operators.percentiles import group_percentiles
from meterwatch.operators.ranking import top_rows
from meterwatch.operators.sampling import uniform_draw, oversampled_size
from meterwatch.runtime import (
    limit,
    materialize,
    run_concurrently,
    create_local_df,
    materialize_and_clean_shuffle,
    task_count,
)
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.tables import read_with_schema, write_table

TREE_SCHEMA = (
    "tree_id int, node_id array<int>, depth array<int>, feature array<int>, "
    "threshold array<double>, sample_rows array<int>"
)
NODE_SCHEMA = "tree_id int, node_id int, depth int, feature int, threshold double, sample_rows int"
_NUM_BATCHES = 8
_ROWS_PER_SCORING_SLICE = 20_000
# The nodes built from this many sampled rows use about as much memory as one lookup table row.
_SAMPLED_PER_LOOKUP_ROW = 5


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Its size depends only on the settings: by default up to 102,200 nodes."""

    trees: pa.Table
    cutoff: float | None = None

    @classmethod
    def fit(cls, vectors: Vectors, settings: Settings = DEFAULTS) -> "IsolationForest":
        """Fit the trees. Setting the cutoff requires scoring all rows; see :meth:`fit_and_score`."""
        points_with_size = vectors.points.withColumn("group_rows", lit(vectors.rows))
        return cls(
            _fit_trees(
                points_with_size, (), settings, _NUM_BATCHES, _NUM_BATCHES
            ).toArrow()
        )

    @classmethod
    def fit_and_score(
        cls, vectors: Vectors, settings: Settings = DEFAULTS
    ) -> tuple["IsolationForest", DataFrame]:
        """Return the calibrated forest and the rows with scores and votes instead of features."""
        forest = cls.fit(vectors, settings)
        scored = materialize(forest.add_score(vectors.spread()).drop("features"))
        forest = forest.calibrated(scored, settings, vectors.rows)
        return forest, forest.add_vote(scored)

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, cutoff: float | None = None
    ) -> "IsolationForest":
        """Rebuild a single forest from its node table."""
        array_cols = [col(f"nodes.{name}").alias(name) for name in NODE_FIELDS]
        trees = nodes.groupBy("tree_id").agg(
            collect_list(struct(*NODE_FIELDS)).alias("nodes")
        )
        return cls(trees.select("tree_id", *array_cols).toArrow(), cutoff)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "IsolationForest":
        """Load a forest written by :meth:`save`."""
        cutoff = (
            read_with_schema(spark, f"{model_dir}/cutoff", "cutoff double")
            .first()
            .cutoff
        )
        return cls.from_nodes(
            read_with_schema(spark, f"{model_dir}/nodes", NODE_SCHEMA), cutoff
        )

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Write the node table and the cutoff, and return the written nodes."""
        cutoff = create_local_df(spark, [(self.cutoff,)], "cutoff double")
        nodes, _ = run_concurrently(
            spark,
            lambda: write_table(self.nodes(spark).coalesce(1), f"{model_dir}/nodes"),
            lambda: write_table(cutoff, f"{model_dir}/cutoff"),
        )
        return nodes

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Leaves have a null feature and threshold."""
        return explode_tree_nodes(spark.createDataFrame(self.trees, TREE_SCHEMA))

    def add_score(self, frame: DataFrame) -> DataFrame:
        """Add ``isolation_score`` to rows with ``features``, without a shuffle."""
        if not len(self.trees):
            return frame.withColumn("isolation_score", lit(None).cast("double"))
        broadcast_trees = frame.sparkSession.sparkContext.broadcast(self.trees)

        @arrow_udf("double")
        def isolation_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = BitsetForest(broadcast_trees.value)
            for features in batches:
                yield pa.array(scorer.scores(to_matrix(features)))

        return frame.withColumn("isolation_score", isolation_score("features"))

    def calibrated(
        self, scored: DataFrame, settings: Settings, rows: int
    ) -> "IsolationForest":
        """Return a copy whose cutoff flags the expected fraction of the ``scored`` rows."""
        return replace(
            self, cutoff=compute_score_cutoff(scored, "isolation_score", settings, rows)
        )

    def add_vote(self, scored: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (the margin over the cutoff) and ``vote_iso``."""
        return _with_vote(scored, lit(self.cutoff).cast("double"))


@dataclass(frozen=True)
class GroupForests:
    """One forest per group, with DataFrames of the ``trees``, ``cutoffs`` and ``scored`` rows."""

    trees: DataFrame
    cutoffs: DataFrame
    scored: DataFrame

    @classmethod
    def fit_and_score(
        cls, frame: DataFrame, by: Sequence[str], settings: Settings = DEFAULTS
    ) -> "GroupForests":
        """Fit, score and calibrate per group. The grouping keys ``by`` must be non-null.

        The forests stay in a DataFrame because their number is unbounded. A small group is sent in
        full to the task that fits its trees and is scored there. If there are few large groups,
        their forests are broadcast. Otherwise they are scored in slices, with each group's forest
        replicated to its slices.
        """
        points = frame.select(*by, "row_id", "features")
        groups = Groups.measure(points, by)
        sampled_rows = groups.count * settings.trees * settings.tree_rows
        tasks = task_count(frame.sparkSession, sampled_rows)
        points_with_size = groups.attach(points, groups.sizes)
        small_group_limit = math.floor(
            oversampled_size(settings.trees * settings.tree_rows)
        )
        fitted = materialize_and_clean_shuffle(
            _fit_trees(
                points_with_size,
                by,
                settings,
                batches=1,
                tasks=tasks,
                score_up_to=small_group_limit,
            )
        )
        trees = fitted.drop("row_id", "isolation_score")
        scored = fitted.select(*by, inline(arrays_zip("row_id", "isolation_score")))
        if groups.largest > small_group_limit:
            large_groups = groups.sizes.filter(f"group_rows > {small_group_limit}")
            scored = scored.unionByName(
                _score_selected_groups(points, groups, large_groups, trees, settings)
            )
        scored = materialize_and_clean_shuffle(scored)
        cutoffs = materialize(
            group_percentiles(
                scored, groups, "isolation_score", [settings.cutoff_fraction]
            ).selectExpr(*by, "percentiles[0] AS cutoff")
        )
        with_votes = _with_vote(groups.attach(scored, cutoffs), col("cutoff")).drop(
            "cutoff"
        )
        return cls(trees, cutoffs, with_votes)

    @staticmethod
    def score(frame: DataFrame, by: Sequence[str], trees: DataFrame) -> DataFrame:
        """Replace ``features`` with per-group scores and votes. ``trees`` must include a cutoff."""
        groups = Groups.measure(frame, by)
        cutoffs = (
            trees.select(*by, "cutoff")
            .distinct()
            .join(groups.sizes, list(by), "left_semi")
        )
        scored = groups.attach(_score_groups(frame, groups, trees), cutoffs)
        return _with_vote(scored, col("cutoff")).drop("cutoff")


def explode_tree_nodes(trees: DataFrame) -> DataFrame:
    """Explode one row per tree into one row per node."""
    keys = [name for name in trees.columns if name not in NODE_FIELDS]
    return trees.select(*keys, inline(arrays_zip(*NODE_FIELDS)))


def top_features(
    nodes: DataFrame, dimensions: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by their share of a tree's splits, averaged over the trees.

    This measures how often a feature is used; it does not explain why a row is anomalous.
    """
    split_shares = nodes.filter("feature IS NOT NULL").selectExpr(
        "feature", "1d / count(*) OVER (PARTITION BY tree_id) AS share"
    )
    zero_shares = nodes.sparkSession.range(0, dimensions, 1, 1).selectExpr(
        "int(id)", "0d"
    )
    # Decimal addition is exact, so equal importances tie regardless of partitioning.
    total_sql = "double(sum(cast(share AS decimal(28, 20))))"
    importance = (
        split_shares.union(zero_shares)
        .groupBy("feature")
        .agg(expr(f"{total_sql} / {settings.trees} AS importance"))
    )
    order = ["-importance", "feature"]
    return top_rows(importance, order, settings.top_features, "importance_rank")


def _with_vote(scored: DataFrame, cutoff: Column) -> DataFrame:
    score = col("isolation_score")
    vote_cols = {
        "anomaly_score": score - cutoff,
        "vote_iso": vote_above_cutoff(score, cutoff),
    }
    return scored.withColumns(vote_cols)


def _score_selected_groups(
    points: DataFrame,
    groups: Groups,
    selected_groups: DataFrame,
    trees: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Score points in ``selected_groups``, avoiding a shuffle if the forests can be broadcast."""
    spark = points.sparkSession
    by = list(groups.by)
    keys = selected_groups.select(*groups.by)
    max_sampled_rows = _SAMPLED_PER_LOOKUP_ROW * limit(spark, "broadcastRows")
    max_forests = max_sampled_rows // (settings.trees * settings.tree_rows)
    collected_keys = keys.limit(max_forests + 1).toArrow()
    if not 0 < len(collected_keys) <= max_forests:
        return _score_groups(
            groups.attach(points, keys), groups, trees.join(keys, by, "left_semi")
        )

    indexed_keys = collected_keys.append_column(
        "_forest", pa.array(range(len(collected_keys)))
    )
    forest_ids = broadcast(spark.createDataFrame(indexed_keys))
    selected_trees = trees.join(forest_ids, by).select(
        "_forest", "tree_id", *NODE_FIELDS
    )
    forests = spark.sparkContext.broadcast(selected_trees.toArrow())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_scorer(forest_id: int) -> BitsetForest:
            return BitsetForest(
                forests.value.filter(pc.equal(forests.value["_forest"], forest_id))
            )

        for batch in filter(len, batches):
            vectors = to_matrix(batch["features"])
            scores = np.empty(len(batch))
            for forest_id, indices in group_indices_by_value(
                batch["_forest"].to_numpy()
            ):
                scores[indices] = get_scorer(forest_id).scores(vectors[indices])
            yield batch.select([*by, "row_id"]).append_column(
                "isolation_score", pa.array(scores)
            )

    schema = f"{points.select(*by, 'row_id').schema.toDDL()}, isolation_score double"
    return points.join(forest_ids, by).mapInArrow(score_batches, schema)


def _score_groups(frame: DataFrame, groups: Groups, trees: DataFrame) -> DataFrame:
    def score_slice(rows: pa.Table, group_trees: pa.Table) -> pa.Table:
        scores = (
            BitsetForest(group_trees).scores(to_matrix(rows["features"]))
            if len(rows)
            else []
        )
        scored = rows.drop_columns("features")
        return scored.append_column("isolation_score", pa.array(scores, pa.float64()))

    schema = f"{frame.drop('features').schema.toDDL()}, isolation_score double"
    return groups.apply(frame, trees, score_slice, schema, _ROWS_PER_SCORING_SLICE)


def _fit_trees(
    points_with_size: DataFrame,
    by: Sequence[str],
    settings: Settings,
    batches: int,
    tasks: int,
    score_up_to: int = 0,
) -> DataFrame:
    """Fit trees and return one row per group and tree. ``group_rows`` must hold the group size.

    ``score_up_to`` adds the array columns ``row_id`` and ``isolation_score``. They are populated
    only for the first tree of a group with at most that many rows, all of which must fit in the
    sample pool of one batch.
    """
    by = tuple(by)
    num_trees = settings.trees
    tree_rows = settings.tree_rows
    seed = settings.seed
    batches = min(batches, num_trees)
    sample_fraction = oversampled_size(
        math.ceil(num_trees / batches) * tree_rows
    ) / greatest("group_rows", lit(1))
    draws = array(*(uniform_draw(seed, f"forest {batch}") for batch in range(batches)))
    pools = (
        points_with_size.select(
            *by, "row_id", "features", "group_rows", posexplode(draws)
        )
        .filter(col("col") < sample_fraction)
        .select(*by, "row_id", "features", "group_rows", col("pos").alias("batch"))
    )

    def fit_batch(rows: pa.Table) -> pa.Table:
        batch = rows["batch"][0].as_py()
        table_rows = rows["group_rows"][0].as_py()
        tree_ids = np.arange(batch, num_trees, batches, dtype=np.int32)
        sample_size = min(tree_rows, table_rows)
        rng = np.random.default_rng([seed, batch])
        pool = to_sorted_feature_matrix(rows)
        nodes = build_trees(pool, len(tree_ids), sample_size, rng, table_rows)
        columns = {**repeat_keys(rows, by, len(tree_ids)), "tree_id": tree_ids, **nodes}
        if score_up_to:
            num_scored = len(rows) if table_rows <= score_up_to else 0
            scores = BitsetForest(pa.table(columns)).scores(pool[:num_scored])
            lengths = np.where(tree_ids == 0, num_scored, 0)
            columns["row_id"] = to_list_array(
                np.sort(rows["row_id"].to_numpy())[:num_scored], lengths
            )
            columns["isolation_score"] = to_list_array(scores, lengths)
        return pa.table(columns)

    id_type = dict(points_with_size.dtypes)["row_id"]
    score_ddl = (
        f", row_id array<{id_type}>, isolation_score array<double>"
        if score_up_to
        else ""
    )
    key_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in points_with_size.select(*by).dtypes
    )
    return (
        pools.repartition(tasks, *by, "batch")
        .groupBy(*by, "batch")
        .applyInArrow(fit_batch, key_ddl + TREE_SCHEMA + score_ddl)
    )
