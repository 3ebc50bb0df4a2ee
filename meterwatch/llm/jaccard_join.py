"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple token orderings.

If two sets are similar, their prefixes share a token under *any* global ordering (Rong et al.).
Each ordering admits different false positives, so a candidate pair is verified only if it passes
under all three: longest shingle first, rarest shingle first, and scrambled.

1. Deduplicate identical shingle sets, so duplicates add no downstream cost.
2. Prune sets whose prefix has too little overlap with the union of all other prefixes. This uses
   the longest-first ordering, which needs no token frequencies, and eliminates most of a corpus.
3. Build an inverted index on the rarest-first prefixes of the remaining sets, which keeps
   boilerplate out of the index. Sets that share a prefix token form a *bucket*.
4. Filter each bucket's candidate pairs by prefix overlap under the other two orderings, then
   verify them on their full sets.

Clustering does not need every matching pair. Each set is first compared with the leaders of two of
its buckets, which merges a large cluster of near-duplicates in linear work. All remaining
cross-cluster candidates are then compared, with large buckets split into tiles. Candidates are
never capped, so the clusters equal those of the full join. Shingles are compared as 64-bit hashes.

The input requires ``doc_id`` and ``text``. Text that is null or has no words matches nothing. Each
row is compared on its own full text, even if its id is null or duplicated. Other columns are
ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from meterwatch.llm.columns import aggregate_by_key, unique_column_name
from meterwatch.llm.components import connected_components
from meterwatch.llm.shingles import PARITY_WORDS, SimilarityConfig
from meterwatch.runtime import broadcast_if_small, materialize, release_checkpoints
from meterwatch.sources.workspace import Workspace

SETS_PER_TILE = 1024

_ALTERNATE_TOKEN_ORDERS = ("longest_first", "scrambled")


class SimilarPairs(NamedTuple):
    """All matches between classes of identical shingle sets, and the documents in each class."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> SimilarPairs:
    """Find all similar pairs, as ``class_id``, ``other_class_id`` (the larger id) and ``jaccard``.

    For each row with words, ``members`` contains ``doc_id``, ``class_id`` (the minimum id with the
    same shingle set) and ``n_links`` (the number of other rows it matches, including duplicates).
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(docs, similarity, workspace, tile_sets)
        singleton_postings = join.postings.withColumn("group", col("set_id"))
        edges = workspace.table(join.verified(join.across_groups(singleton_postings)))
        classes = join.sets.select(
            "set_id", "digest", col("first.doc_id").alias("class_id")
        )
        class_ids = col("a.class_id"), col("b.class_id")
        pairs = _join_pair_sets(edges, classes, "class_id").select(
            least(*class_ids).alias("class_id"),
            greatest(*class_ids).alias("other_class_id"),
            "jaccard",
        )
        link_counts = classes.join(_count_links(edges, join.sets), "set_id")
        members = join.rows.join(link_counts, "digest").select(
            "key.doc_id", "class_id", "n_links"
        )
        return SimilarPairs(materialize(pairs), materialize(members))


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``class_id`` is the
    minimum id with the same shingle set. Each is null only if all of those ids are null.
    """
    return _assign_row_groups(docs, similarity, tile_sets).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("group_first.doc_id").alias("component_id"),
        col("first.doc_id").alias("class_id"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each cluster.

    All columns are preserved. Rows without words match nothing, so they are always kept.
    """
    clustered = _assign_row_groups(docs, similarity, tile_sets)
    duplicate_keys = materialize(
        clustered.filter("size > 0")
        .groupBy("key", expr("key = group_first AS is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    release_checkpoints(clustered)
    n_duplicate_keys, n_canonical_keys = duplicate_keys.agg(
        count("*"), count_if("is_first")
    ).first()
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, _row_key())

    def build_lookup(keys: DataFrame, n_keys: int) -> DataFrame:
        return broadcast_if_small(keys.select(col("key").alias(key_col)), n_keys)

    deduplicated = keyed.join(
        build_lookup(duplicate_keys, n_duplicate_keys), key_col, "left_anti"
    )
    if n_canonical_keys:
        canonical = keyed.join(
            build_lookup(duplicate_keys.filter("is_first"), n_canonical_keys),
            key_col,
            "left_semi",
        )
        deduplicated = deduplicated.union(canonical.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last. Rows with the same id and text share a key."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _assign_row_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, with the minimum keys of its set and its cluster."""
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(docs, similarity, workspace, tile_sets)
        components = connected_components(
            join.verified(join.with_leaders()).drop("jaccard"), workspace
        )
        cross_edges = join.verified(
            join.across_groups(_with_group(join.postings, components))
        )
        components = connected_components(
            components.union(cross_edges.drop("jaccard")), workspace
        )

        sets = _with_group(join.sets, components)
        groups = aggregate_by_key(sets, "group", F.min("first").alias("group_first"))
        min_keys = sets.join(groups, "group").select("digest", "first", "group_first")
        coalesced_keys = (
            coalesce(name, "key").alias(name) for name in ("first", "group_first")
        )
        return materialize(
            join.rows.join(min_keys, "digest", "left").select(
                "key", "size", *coalesced_keys
            )
        )


def _count_links(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Count matches per row (``n_links``) for each ``set_id``, without pairing up duplicates."""
    neighbour_counts = _join_pair_sets(edges, sets, "n_rows").selectExpr(
        "stack(2, a_id, b.n_rows, b_id, a.n_rows) AS (set_id, partners)"
    )
    return (
        neighbour_counts.union(sets.selectExpr("set_id", "n_rows - 1"))
        .groupBy("set_id")
        .agg(F.sum("partners").alias("n_links"))
    )


def _with_group(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.toDF("set_id", "group"), "set_id", "left")
    return joined.withColumn("group", coalesce("group", "set_id"))


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` of the sets ``a_id`` and ``b_id`` to ``pairs`` as structs ``a`` and ``b``."""
    lookup = sets.select("set_id", struct(*columns))
    return pairs.join(lookup.toDF("a_id", "a"), "a_id").join(
        lookup.toDF("b_id", "b"), "b_id"
    )


class _SimilarityJoin:
    """Intermediate tables for one join, with its candidate generation and verification steps."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        workspace: Workspace,
        tile_sets: int,
    ):
        self._similarity = similarity
        self._workspace = workspace
        self._tile_sets = tile_sets
        texts = docs.select(_row_key().alias("key"), "text")
        self.rows = workspace.table(
            texts.select("key", similarity.sketch("text").alias("sketch")).select(
                "key", "sketch.*", monotonically_increasing_id().alias("row_no")
            )
        )
        self.sets = workspace.table(self._screened_sets())
        self._profiles = workspace.table(self._profiles_of_screened(texts))
        self.postings = workspace.table(self._rarest_first_prefixes())

    def with_leaders(self) -> DataFrame:
        """Pair each set with the leaders of its rarest and most frequent buckets.

        A bucket's leader is the set with the fewest tokens rarer than the bucket's token. Among
        edited copies of a text, it is therefore the closest to the original.
        """
        postings = self.postings.select(
            "token", struct("position", "set_id", "size").alias("a")
        )
        leaders = aggregate_by_key(postings, "token", F.min("a").alias("b"))
        leader_ids = array(
            min_by("b.set_id", "a.position"), max_by("b.set_id", "a.position")
        )
        return (
            postings.join(leaders, "token")
            .filter((col("a.set_id") != col("b.set_id")) & self._has_room())
            .groupBy(col("a.set_id").alias("a_id"))
            .agg(array_distinct(leader_ids).alias("leaders"))
            .select("a_id", explode("leaders").alias("b_id"))
        )

    def across_groups(self, postings: DataFrame) -> DataFrame:
        """Generate pairs that share a bucket, differ in ``group`` and could meet the threshold.

        A bucket's largest group is never compared with itself. Members outside that group are
        joined to all members of the bucket in tiles of bounded size.
        """
        buckets = aggregate_by_key(
            postings.groupBy("token", "group").count(),
            "token",
            expr("max(struct(count, group)).group AS main"),
            expr("sum(count) AS members"),
            expr("sum(count) - max(count) AS outsiders"),
        ).filter("outsiders > 0")
        members = self._workspace.table(
            postings.join(buckets, "token")
            .join(self._profiles.select("set_id", "parity"), "set_id")
            .withColumn("is_outsider", expr("group != main"))
        )

        def hash_salt(count_col: str) -> Column:
            return pmod(xxhash64("set_id"), ceil(col(count_col) / self._tile_sets))

        def explode_salts(count_col: str) -> Column:
            return explode(sequence(lit(0), ceil(col(count_col) / self._tile_sets) - 1))

        def add_tile_keys(
            df: DataFrame, alias: str, outsider_salt: Callable, member_salt: Callable
        ) -> DataFrame:
            member = struct(
                "set_id", "group", "is_outsider", "size", "position", "parity"
            )
            tile_keys = outsider_salt("outsiders").alias("across"), member_salt(
                "members"
            ).alias("down")
            return df.select("token", *tile_keys, member.alias(alias))

        salted_outsiders = add_tile_keys(
            members.filter("is_outsider"), "a", hash_salt, explode_salts
        )
        salted_members = add_tile_keys(members, "b", explode_salts, hash_salt)
        return (
            salted_outsiders.join(salted_members, ["token", "across", "down"])
            .filter("a.group != b.group AND (NOT b.is_outsider OR a.set_id < b.set_id)")
            .filter(self._has_room() & self._has_close_parity())
            .selectExpr(
                "least(a.set_id, b.set_id) AS a_id",
                "greatest(a.set_id, b.set_id) AS b_id",
            )
            .distinct()
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return pairs that pass the remaining prefix filters and the threshold, with ``jaccard``."""
        prefixes = _join_pair_sets(candidates, self._profiles, *_ALTERNATE_TOKEN_ORDERS)
        for order in _ALTERNATE_TOKEN_ORDERS:
            prefixes = prefixes.filter(arrays_overlap(f"a.{order}", f"b.{order}"))
        overlap = size(array_intersect("a.tokens", "b.tokens")).cast("long")
        total_size = col("a.size") + col("b.size")
        return (
            _join_pair_sets(
                prefixes.select("a_id", "b_id"), self._profiles, "size", "tokens"
            )
            .filter(self._similarity.is_reached(overlap, total_size))
            .select("a_id", "b_id", (overlap / (total_size - overlap)).alias("jaccard"))
        )

    def _screened_sets(self) -> DataFrame:
        """Return ``set_id``, ``digest``, ``first`` key, ``n_rows`` and ``may_link`` per distinct set."""
        rows_by_set = self.rows.filter("size > 0").groupBy("digest", "may_lack")
        set_id = F.min("row_no").alias("set_id")
        unshared_counts = (
            rows_by_set.agg(set_id, first("prefix").alias("prefix"))
            .select("set_id", explode("prefix").alias("token"))
            .groupBy("token")
            .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("set_id")
            .count()
        )
        return (
            rows_by_set.agg(
                set_id, F.min("key").alias("first"), count("*").alias("n_rows")
            )
            .join(unshared_counts, "set_id", "left")
            .withColumn("may_link", expr("coalesce(count, 0) <= may_lack"))
            .select("set_id", "digest", "first", "n_rows", "may_link")
        )

    def _profiles_of_screened(self, texts: DataFrame) -> DataFrame:
        """Recompute the candidates' full sets from text, which is cheaper than storing every set."""
        candidate_keys = self.sets.filter("may_link").select(
            col("first").alias("key"), "set_id"
        )
        return (
            texts.join(
                broadcast_if_small(candidate_keys, candidate_keys.count()), "key"
            )
            .dropDuplicates(["set_id"])
            .select("set_id", self._similarity.profile("text").alias("profile"))
            .select("set_id", "profile.*")
        )

    def _rarest_first_prefixes(self) -> DataFrame:
        """Build the inverted index: ``token``, ``set_id``, ``size`` and ``position`` in the set.

        Tokens unique to one set sort first. They occupy positions but need no posting.
        """
        tokens = self._profiles.select(
            "set_id", "size", explode("tokens").alias("token")
        )
        shared_tokens = aggregate_by_key(
            tokens, "token", count("*").alias("count")
        ).filter("count > 1")
        frequency_window = Window.partitionBy("set_id").orderBy(
            desc("count"), desc("token")
        )
        position = col("size") - row_number().over(frequency_window)
        return (
            tokens.join(shared_tokens, "token")
            .select("token", "set_id", "size", position.alias("position"))
            .filter(self._similarity.is_in_prefix(col("position"), col("size")))
        )

    def _has_room(self) -> Column:
        """Positional filter: check that ``a`` and ``b`` can match if this is their first shared token."""
        max_overlap = expr("least(a.size - a.position, b.size - b.position)")
        return self._similarity.is_reached(max_overlap, col("a.size") + col("b.size"))

    def _has_close_parity(self) -> Column:
        hamming_distance = sum(
            expr(f"bit_count(a.parity[{i}] ^ b.parity[{i}])")
            for i in range(PARITY_WORDS)
        )
        total_size = col("a.size") + col("b.size")
        return self._similarity.is_reached(
            total_size - hamming_distance, 2 * total_size
        )
