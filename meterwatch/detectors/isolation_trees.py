"""Task-local isolation forest routines for building trees and scoring batches of rows.

Nodes use heap numbering: the root is 1, and node ``i`` has children ``2i`` (values up to the
threshold) and ``2i + 1``. Both routines are vectorized across trees and proceed level by level.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterwatch.detectors.vectors import to_list_array, flatten_lists

NODE_FIELDS = ("node_id", "depth", "feature", "threshold", "sample_rows")
_EULER_GAMMA = 0.5772156649
_TRAVERSAL_BATCH_ROWS = 1_024
# A bitset of 64 rows, with the first row in the lowest bit of the first byte.
_ROW_BITSET_DTYPE = np.dtype("<u8")


def build_trees(
    pool: np.ndarray,
    trees: int,
    sample_size: int,
    rng: np.random.Generator,
    table_rows: int | None = None,
) -> dict[str, pa.Array]:
    """Build each tree on its own ``sample_size`` rows. Return one list per tree and node field."""
    row_indices = draw_sample_indices(
        len(pool), table_rows or len(pool), trees, sample_size, rng
    )
    tree, node, sizes = (
        np.arange(trees),
        np.ones(trees, int),
        np.full(trees, sample_size),
    )
    varying_features = np.flatnonzero(np.ptp(pool, axis=0))
    levels = []
    while len(node):
        depth = len(levels)
        feature = np.full(len(node), -1)
        threshold = np.full(len(node), np.nan)
        can_split = (sizes > 1) & (2**depth < sample_size)
        row_indices = row_indices[np.repeat(can_split, sizes)]
        if len(row_indices) and len(varying_features):
            splits = _draw_random_splits(
                pool, varying_features, row_indices, sizes[can_split], rng
            )
            feature[can_split], threshold[can_split] = splits
        levels.append(
            (tree, node, np.full(len(node), depth), feature, threshold, sizes)
        )

        parent = np.repeat(np.flatnonzero(can_split), sizes[can_split])
        row_indices = row_indices[feature[parent] >= 0]
        parent = parent[feature[parent] >= 0]
        child = 2 * parent + (pool[row_indices, feature[parent]] > threshold[parent])
        row_indices = row_indices[np.argsort(child, kind="stable")]
        children, sizes = np.unique(child, return_counts=True)
        tree, node = tree[children // 2], 2 * node[children // 2] + children % 2

    tree, *fields = map(np.concatenate, zip(*levels))
    tree_order = np.argsort(tree, kind="stable")
    node, depth, feature, threshold, sizes = (field[tree_order] for field in fields)
    values = (
        pa.array(node, pa.int32()),
        pa.array(depth, pa.int32()),
        pa.array(feature, pa.int32(), mask=feature < 0),
        pa.array(threshold, mask=feature < 0),
        pa.array(sizes, pa.int32()),
    )
    return {
        name: to_list_array(field, np.bincount(tree))
        for name, field in zip(NODE_FIELDS, values)
    }


def draw_sample_indices(
    pool_rows: int,
    table_rows: int,
    trees: int,
    sample_size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return concatenated pool indices that simulate an independent table sample per tree.

    Each tree draws indices from the full table, and each distinct index maps to a unique pool row.
    If the pool is a large enough uniform sample, this is equivalent to sampling from the table.
    """
    table_indices = np.concatenate(
        [rng.choice(table_rows, sample_size, replace=False) for _ in range(trees)]
    )
    return rng.permutation(pool_rows)[np.unique(table_indices, return_inverse=True)[1]]


def _draw_random_splits(
    pool: np.ndarray,
    varying_features: np.ndarray,
    row_indices: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Uniformly draw a non-constant feature (-1 if none) and a threshold in its range per node.

    The first draw is from ``varying_features``, which vary across the pool. All features are
    scanned only for nodes where the drawn feature is constant.
    """
    feature = rng.choice(varying_features, len(sizes))
    low, high = _segment_min_max(pool[row_indices, np.repeat(feature, sizes)], sizes)
    retry = low == high
    if retry.any():
        lows, highs = _segment_min_max(
            pool[row_indices[np.repeat(retry, sizes)]], sizes[retry]
        )
        feature[retry] = np.where(lows < highs, rng.random(lows.shape), -1).argmax(
            axis=1
        )
        selected = np.arange(len(lows)), feature[retry]
        low[retry], high[retry] = lows[selected], highs[selected]
    threshold = low + rng.random(len(sizes)) * (high - low)
    return np.where(low < high, feature, -1), np.where(threshold < high, threshold, low)


def _segment_min_max(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum(sizes) - sizes
    return np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)


def average_path_length(num_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits to isolate one of ``num_rows`` rows."""
    num_others = np.maximum(num_rows - 1, 1)
    return np.where(
        num_rows > 2,
        2 * (np.log(num_others) + _EULER_GAMMA) - 2 * num_others / num_rows,
        num_rows - 1.0,
    )


class BitsetForest:
    """A forest laid out for bitset traversal, with one bit per row and 64 rows per word.

    Rows that reach a leaf take the left branch at every remaining level.
    """

    def __init__(self, trees: pa.Table):
        trees = trees.sort_by("tree_id")
        node, depth, feature, threshold, sizes = (
            flatten_lists(trees[name]) for name in NODE_FIELDS
        )
        tree = np.repeat(np.arange(len(trees)), pc.list_value_length(trees["node_id"]))
        level_position = (tree << depth) + node - (1 << depth)
        is_leaf = np.isnan(threshold)
        height = int(depth.max())

        self.trees = len(trees)
        self.usual_depth = float(average_path_length(sizes.max()))
        # Split ids are ordered by feature, then threshold.
        splits = np.flatnonzero(~is_leaf)
        splits = splits[np.lexsort((threshold[splits], feature[splits]))]
        self.splits = len(splits)
        self.features, self.starts = np.unique(
            feature[splits].astype(int), return_index=True
        )
        self.thresholds = np.split(threshold[splits], self.starts[1:])
        self.levels, parents = [], np.empty(0, int)
        for level in range(height):
            split_ids = np.flatnonzero(depth[splits] == level)
            split_ids = split_ids[np.argsort(level_position[splits[split_ids]])]
            positions = level_position[splits[split_ids]]
            source_indices = np.searchsorted(parents, positions >> 1) + (
                positions & 1
            ) * len(parents)
            self.levels.append(
                (
                    split_ids,
                    source_indices,
                    _group_indices_by_tree(positions >> level, self.trees),
                )
            )
            parents = positions
        self.path_lengths = np.zeros(self.trees << height)
        leaf_indices = (level_position << (height - depth))[is_leaf]
        self.path_lengths[leaf_indices] = (depth + average_path_length(sizes))[is_leaf]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's isolation score, from 0 to 1; higher is more anomalous."""
        if self.usual_depth == 0:
            return np.full(len(vectors), 0.5)
        mean_path = np.empty(len(vectors))
        for start in range(0, len(vectors), _TRAVERSAL_BATCH_ROWS):
            rows = vectors[start : start + _TRAVERSAL_BATCH_ROWS]
            leaf_indices = self._turns(rows) + (
                np.arange(self.trees) << len(self.levels)
            )
            mean_path[start : start + len(rows)] = self.path_lengths.take(
                leaf_indices
            ).mean(axis=1)
        return np.exp2(-mean_path / self.usual_depth)

    def _turns(self, rows: np.ndarray) -> np.ndarray:
        """Return the root-to-leaf path per row and tree, encoded as bits (1 = right branch)."""
        above_threshold = self._above_thresholds(rows)
        dtype = np.min_scalar_type((1 << len(self.levels)) - 1)
        num_words = above_threshold.shape[1]
        paths = np.zeros((self.trees, 64 * num_words), dtype)
        outgoing = ~np.zeros((1, num_words), _ROW_BITSET_DTYPE)
        for split_ids, source_indices, indices_by_tree in self.levels:
            # Layout: all left-child bitsets, all right-child bitsets, then an empty padding bitset.
            incoming = outgoing
            outgoing = np.empty((2 * len(split_ids) + 1, num_words), _ROW_BITSET_DTYPE)
            left, right, outgoing[-1] = (
                outgoing[: len(split_ids)],
                outgoing[len(split_ids) : -1],
                0,
            )
            # All indices are in range; mode="wrap" only skips NumPy's expensive bounds check.
            incoming.take(source_indices, axis=0, out=left, mode="wrap")
            above_threshold.take(split_ids, axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            right_by_tree = np.bitwise_or.reduce(
                outgoing[len(split_ids) :].take(indices_by_tree, axis=0)
            )
            paths += paths
            paths += np.unpackbits(
                right_by_tree.view(np.uint8), bitorder="little"
            ).reshape(paths.shape)
        return np.ascontiguousarray(paths[:, : len(rows)].T)

    def _above_thresholds(self, rows: np.ndarray) -> np.ndarray:
        """Return bitsets of the rows above each split's threshold, with 64 rows per word.

        All bits are set at a feature's lowest threshold, and each row's bit is cleared at the first
        threshold it does not exceed. A cumulative sum of these deltas gives the bitsets. NaN never
        exceeds a threshold.
        """
        word, bit = np.divmod(np.arange(len(rows)), 64)
        num_words = word[-1] + 1
        clear_bit_delta = -(np.uint64(1) << bit.astype(np.uint64))
        deltas = np.zeros((self.splits + 1, num_words), np.uint64)
        deltas[self.starts] = ~np.uint64(0)
        for feature, start, thresholds in zip(
            self.features, self.starts, self.thresholds
        ):
            values = np.fmax(rows[:, feature], -np.inf)
            order = np.argsort(values)
            split_ids = start + thresholds.searchsorted(values[order])
            np.add.at(
                deltas.reshape(-1),
                split_ids * num_words + word[order],
                clear_bit_delta[order],
            )
        return np.cumsum(deltas, axis=0, out=deltas)


def _group_indices_by_tree(tree_ids: np.ndarray, trees: int) -> np.ndarray:
    """Return indices into sorted ``tree_ids``, one column per tree, padded with its length."""
    counts = np.bincount(tree_ids, minlength=trees)
    offsets = np.arange(counts.max())[:, None]
    return np.where(
        offsets < counts, np.cumsum(counts) - counts + offsets, len(tree_ids)
    )
