"""Histogram-based tree training on binned features, shared by random forests and boosted trees on large tables.

Spark ML keeps several objects per row and visits them once per tree level. Here each feature value takes one byte, and
tasks aggregate whole blocks of rows at once. The algorithm is the same: quantile binning, then choosing the split with
the largest variance reduction, which for binary classification is also the best split by Gini impurity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit

from modelyard.functions.numbers import seeded_hash
from modelyard.models.learners import Task, assemble_features
from modelyard.operators.matrices import Matrix

_MIN_SAMPLE_ROWS = 10_000
# Maximum number of histogram cells that a partition shuffles to one task.
_CELLS_PER_TASK = 1 << 16
# A joint histogram over several features is only worthwhile with at least this many rows per cell.
_ROWS_PER_JOINT_CELL = 4

BlockReader = Callable[..., tuple[np.ndarray, Sequence[np.ndarray]]]


class SplitConfig(NamedTuple):
    """Split parameters for a tree. Each node considers ``tried`` candidate features out of ``width``."""

    depth: int
    min_leaf: int
    width: int
    tried: int
    bins: int
    seed: int

    @property
    def most_cells(self) -> int:
        """The number of histogram cells at the deepest splittable level."""
        return 2**self.depth // 2 * self.tried * self.bins

    def features(self, node_ids: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features. The sample depends on the node id, not on where it is computed."""
        sort_keys = splitmix64(
            node_ids[:, None] * self.width + np.arange(self.width), self.seed
        )
        return np.sort(np.argsort(sort_keys, axis=1)[:, : self.tried], axis=1)


class BestSplits(NamedTuple):
    """The best split per node: its ``feature`` (-1 if none), the last bin on the left, and both children's totals."""

    feature: np.ndarray
    cut: np.ndarray
    sides: np.ndarray


class Tree(NamedTuple):
    """A tree stored in level order. Node ``n`` has children ``2n + 1`` and ``2n + 2``, at ``left`` and ``left + 1``.

    For a leaf, ``feature`` is -1 and ``left`` is its own array index. ``totals`` holds the weighted target sum, the
    total weight and the row count.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    totals: np.ndarray

    @classmethod
    def seedling(cls, node_id: int = 0) -> Tree:
        return cls(
            np.array([node_id]),
            np.array([-1]),
            np.array([0]),
            np.array([0]),
            np.zeros((1, 3)),
        )

    @property
    def means(self) -> np.ndarray:
        return self.totals[:, 0] / np.where(self.totals[:, 1] > 0, self.totals[:, 1], 1)

    @property
    def depth(self) -> int:
        return int(self.node[-1] + 1).bit_length() - 1

    def level(self, depth: int) -> np.ndarray:
        """Return the indices of the nodes at ``depth``."""
        return np.arange(
            *np.searchsorted(self.node, [2**depth - 1, 2 ** (depth + 1) - 1])
        )

    def smaller_siblings(self, depth: int) -> np.ndarray:
        """Return the index of the node with fewer rows in each sibling pair at ``depth``, or the root at depth 0."""
        indices = self.level(depth)
        return (
            indices[::2] + self.totals[indices, 2].reshape(-1, 2).argmin(axis=1)
            if depth
            else indices
        )

    def split(self, indices: np.ndarray, splits: BestSplits) -> Tree:
        """Return a new tree with children added to each node in ``indices`` that has a split."""
        has_split = splits.feature >= 0
        child_ids = (2 * self.node[indices[has_split], None] + [1, 2]).ravel()
        child_indices = len(self.node) + np.arange(len(child_ids))
        leaves = (
            child_ids,
            np.full_like(child_ids, -1),
            np.zeros_like(child_ids),
            child_indices,
            splits.sides[has_split].reshape(-1, 3),
        )
        tree = Tree(*map(np.concatenate, zip(self, leaves)))
        tree.feature[indices], tree.cut[indices], tree.left[indices[has_split]] = (
            splits.feature,
            splits.cut,
            child_indices[::2],
        )
        tree.totals[indices] = splits.sides.sum(axis=1)
        return tree

    def step(self, codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Move each row down one level from its node in ``indices``. ``codes`` has shape (features, rows)."""
        split_bins = np.where(self.feature < 0, 1 << 30, self.cut)
        offsets = np.maximum(self.feature, 0) * len(indices)
        return self.left.take(indices) + (
            codes.take(offsets.take(indices) + np.arange(len(indices)))
            > split_bins.take(indices)
        )

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. If indices fit in a byte, comparing all rows is faster than per-row lookups."""
        indices = np.zeros(codes.shape[1], np.uint8)
        if len(self.node) > 255:
            for _ in range(self.depth):
                indices = self.step(codes, indices)
            return indices
        for node_idx in np.flatnonzero(self.feature >= 0).tolist():
            goes_right = (codes[self.feature[node_idx]] > int(self.cut[node_idx])).view(
                np.uint8
            )
            indices += (indices == node_idx).view(np.uint8) * (
                goes_right + np.uint8(self.left[node_idx] - node_idx)
            )
        return indices

    def thresholds(self, bin_edges: np.ndarray) -> np.ndarray:
        """Return each node's split threshold (the largest value that goes left), or 0 for a leaf."""
        return np.where(self.feature < 0, 0.0, bin_edges[self.feature, self.cut])


class Frontier(NamedTuple):
    """A partially grown tree and the indices of the leaves to split next."""

    rule: SplitConfig
    tree: Tree
    places: np.ndarray

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that fall in a frontier node."""
        in_frontier = np.zeros(len(self.tree.node), bool)
        in_frontier[self.places] = True
        return np.flatnonzero(in_frontier.take(self.tree.leaves(codes)))

    def tally(
        self,
        codes: np.ndarray,
        stats: Sequence[np.ndarray],
        leaves: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sum the per-row ``stats`` into a histogram of shape (statistics, nodes, candidate features, bins).

        The statistics match ``Tree.totals``. The row count may be omitted if it equals the weight.
        """
        config = self.rule
        size = len(self.places) * self.rule.bins
        num_rows = codes.shape[1]
        leaves = (self.tree.leaves(codes) if leaves is None else leaves).astype(
            np.intp, copy=False
        )
        if config.tried == config.width:
            return self._tally_all(codes, stats, leaves)
        starts = np.full(len(self.tree.node), size)
        feature_offsets = np.zeros((config.tried, len(self.tree.node)), np.intp)
        starts[self.places] = np.arange(0, size, config.bins)
        feature_offsets[:, self.places] = (
            config.features(self.tree.node[self.places]).T * num_rows
        )
        starts = starts.take(leaves)
        row_indices = np.arange(num_rows)
        # Pack the first two statistics into a complex number to sum both in a single pass over the rows.
        pairs = np.empty(num_rows, complex)
        hist = np.empty((len(stats), len(self.places), config.tried, config.bins))
        pairs.real, pairs.imag = stats[:2]
        for candidate, offsets in enumerate(feature_offsets):
            cells, pair_sums = offsets.take(leaves), np.zeros(
                size + config.bins, complex
            )
            cells += row_indices
            np.add.at(pair_sums, np.add(starts, codes.take(cells), out=cells), pairs)
            for stat_idx, total in enumerate(
                [
                    pair_sums.real,
                    pair_sums.imag,
                    *(np.bincount(cells, stat, size) for stat in stats[2:]),
                ]
            ):
                hist[stat_idx, :, candidate] = total[:size].reshape(-1, config.bins)
        return hist

    def _tally_all(
        self, codes: np.ndarray, stats: Sequence[np.ndarray], leaves: np.ndarray
    ) -> np.ndarray:
        """Build the histogram over all features, computing those with few bins as marginals of a joint histogram."""
        num_nodes = len(self.places)
        num_bins = codes.max(axis=1, initial=0).astype(int) + 1
        frontier_indices = np.full(len(self.tree.node), num_nodes, np.int32)
        frontier_indices[self.places] = np.arange(num_nodes)
        frontier_indices = frontier_indices.take(leaves)
        hist = np.zeros((len(stats), num_nodes, len(codes), self.rule.bins))
        for bundle in _bundle_features(
            num_bins.tolist(), len(leaves) // (_ROWS_PER_JOINT_CELL * (num_nodes + 1))
        ):
            cells = frontier_indices
            shape = (num_nodes + 1, *num_bins[bundle].tolist())
            for feature, size in zip(bundle, shape[1:]):
                cells = cells * size + codes[feature]
            cells = cells.astype(np.intp)
            for stat_idx, stat in enumerate(stats):
                joint = np.bincount(cells, stat, math.prod(shape)).reshape(shape)[
                    :num_nodes
                ]
                for feature in bundle:
                    hist[stat_idx, :, feature, : num_bins[feature]] = joint.sum(
                        axis=tuple(range(2, joint.ndim))
                    )
                    joint = joint.sum(axis=1)
        return hist

    def best(self, hist: np.ndarray, start: int = 0) -> BestSplits:
        """Find the best splits for the frontier nodes from ``start`` onward, given their histogram over all rows."""
        cumulative = hist.cumsum(axis=3)
        num_nodes = hist.shape[1]
        # Skip empty bins: they give the same split as the previous bin, and most bins are empty in deep nodes.
        nonempty = np.flatnonzero(hist[-1] > 0)
        gain = np.zeros((num_nodes, self.rule.tried * self.rule.bins))
        left = cumulative.reshape(len(hist), -1).take(nonempty, axis=1)
        right = (
            cumulative[..., -1]
            .reshape(len(hist), -1)
            .take(nonempty // self.rule.bins, axis=1)
            - left
        )
        with np.errstate(all="ignore"):
            raw_gains = np.square(left[0] * right[1] - right[0] * left[1]) / (
                left[1] * right[1]
            )
        gain.put(
            nonempty,
            np.where(
                np.minimum(left[-1], right[-1]) >= self.rule.min_leaf, raw_gains, 0
            ),
        )
        indices = np.arange(num_nodes)
        max_gain = gain.max(axis=1)
        # Use tolerances so that floating-point error neither breaks ties nor causes a pure node to be split.
        candidate, split_bin = np.divmod(
            (gain >= max_gain[:, None] * (1 - 1e-10)).argmax(axis=1), self.rule.bins
        )
        feature = self.rule.features(
            self.tree.node[self.places[start : start + num_nodes]]
        )[indices, candidate]
        left_totals = cumulative[:, indices, candidate, split_bin]
        child_totals = np.stack(
            [
                side[[0, 1, -1]].T
                for side in (
                    left_totals,
                    cumulative[:, indices, candidate, -1] - left_totals,
                )
            ],
            axis=1,
        )
        return BestSplits(
            np.where(
                max_gain > 1e-20 * np.square(cumulative[0, :, 0, -1]), feature, -1
            ),
            split_bin,
            child_totals,
        )


def _bundle_features(num_bins: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Yield feature groups with at most ``max_cells`` bin combinations. A single feature may exceed the limit."""
    bundle = []
    for feature in sorted(range(len(num_bins)), key=num_bins.__getitem__):
        if (
            bundle
            and math.prod(num_bins[member] for member in [*bundle, feature]) > max_cells
        ):
            yield bundle
            bundle = []
        bundle.append(feature)
    yield bundle


def split_frontiers(
    blocks: RDD,
    frontiers: Sequence[Frontier],
    read_block: BlockReader,
    level_rdds: list[RDD] | None = None,
) -> list[Tree]:
    """Grow all trees by one level in a single pass.

    ``read_block`` returns a block's bin codes and per-row statistics for a given tree index. Histograms are shuffled
    by tree and node, and only the best splits are collected to the driver.

    Trees grown a full level at a time can keep their histograms in ``level_rdds``, which is empty at the root. In that
    case ``read_block`` must also accept a function that selects rows by their bin codes.
    """
    is_shallow = all(
        config.tried == config.width and config.most_cells <= _CELLS_PER_TASK
        for config, _, _ in frontiers
    )
    chunk_sizes = [
        max(1, _CELLS_PER_TASK // (config.tried * config.bins))
        for config, _, _ in frontiers
    ]
    num_cells = sum(
        len(indices) * config.tried * config.bins for config, _, indices in frontiers
    )
    if not num_cells:
        return [frontier.tree for frontier in frontiers]
    if level_rdds is not None and is_shallow:
        return _split_by_histogram_subtraction(
            blocks, frontiers, read_block, level_rdds
        )

    def build_histograms(partition_id: int, partition: Iterable) -> Iterator[tuple]:
        local_blocks = list(partition)
        for tree_idx, (frontier, chunk_size) in enumerate(zip(frontiers, chunk_sizes)):
            if local_blocks and len(frontier.places):
                hist = sum(
                    frontier.tally(*read_block(block, tree_idx))
                    for block in local_blocks
                )
                for start in range(0, len(frontier.places), chunk_size):
                    yield (tree_idx, start), (
                        partition_id,
                        hist[:, start : start + chunk_size],
                    )

    def find_best_splits(group: tuple) -> tuple:
        (tree_idx, start), parts = group
        sorted_hists = (hist for _, hist in sorted(parts, key=lambda part: part[0]))
        return (tree_idx, start), tuple(
            frontiers[tree_idx].best(sum(sorted_hists), start)
        )

    hist_rdd = blocks.mapPartitionsWithIndex(build_histograms).groupByKey(
        -(-num_cells // _CELLS_PER_TASK)
    )
    best_splits = hist_rdd.map(find_best_splits).collectAsMap()
    trees = []
    for tree_idx, ((_, tree, indices), chunk_size) in enumerate(
        zip(frontiers, chunk_sizes)
    ):
        parts = [
            best_splits[tree_idx, start] for start in range(0, len(indices), chunk_size)
        ]
        trees.append(
            tree.split(indices, BestSplits(*map(np.concatenate, zip(*parts))))
            if parts
            else tree
        )
    return trees


def _split_by_histogram_subtraction(
    blocks: RDD,
    frontiers: Sequence[Frontier],
    read_block: BlockReader,
    level_rdds: list[RDD],
) -> list[Tree]:
    """Build only the smaller sibling's histogram, and derive the other by subtracting it from the parent's.

    All levels of a tree are shuffled to the same task, which rereads earlier levels from their shuffle files.
    """
    smaller_siblings = {
        tree_idx: Frontier(config, tree, tree.smaller_siblings(tree.depth))
        for tree_idx, (config, tree, indices) in enumerate(frontiers)
        if len(indices)
    }
    depth = len(level_rdds)
    num_partitions = math.ceil(
        sum(config.most_cells for config, _, _ in frontiers) / _CELLS_PER_TASK
    )

    def build_histograms(partition_id: int, partition: Iterable) -> Iterator[tuple]:
        hists = {}
        for block in partition:
            for tree_idx, frontier in smaller_siblings.items():
                codes_and_stats = read_block(
                    block, tree_idx, frontier.rows if depth else None
                )
                hists[tree_idx] = hists.get(tree_idx, 0) + frontier.tally(
                    *codes_and_stats
                )
        return (
            (tree_idx, (depth, partition_id, hist)) for tree_idx, hist in hists.items()
        )

    def find_best_splits(group: tuple) -> Iterator[tuple]:
        tree_idx, parts = group
        if tree_idx in smaller_siblings:
            levels = groupby(
                sorted(parts, key=lambda part: part[:2]), key=lambda part: part[0]
            )
            level_hists = [sum(hist for _, _, hist in level) for _, level in levels]
            yield tree_idx, tuple(
                frontiers[tree_idx].best(
                    _reconstruct_histogram(frontiers[tree_idx].tree, level_hists)
                )
            )

    hist_rdd = blocks.mapPartitionsWithIndex(build_histograms).partitionBy(
        num_partitions
    )
    level_rdds.append(level_rdds[-1].union(hist_rdd) if level_rdds else hist_rdd)
    best_splits = (
        level_rdds[-1]
        .groupByKey(num_partitions)
        .flatMap(find_best_splits)
        .collectAsMap()
    )
    return [
        (
            tree.split(indices, BestSplits(*best_splits[tree_idx]))
            if len(indices)
            else tree
        )
        for tree_idx, (_, tree, indices) in enumerate(frontiers)
    ]


def _reconstruct_histogram(tree: Tree, level_hists: Sequence[np.ndarray]) -> np.ndarray:
    """Reconstruct the deepest level's histogram from those of the root and each level's smaller siblings."""
    hist = level_hists[0]
    for depth, smaller_hist in enumerate(level_hists[1:], start=1):
        larger_hist = hist[:, tree.feature[tree.level(depth - 1)] >= 0] - smaller_hist
        indices = tree.level(depth)
        hist = np.empty((len(smaller_hist), len(indices), *smaller_hist.shape[2:]))
        positions = tree.smaller_siblings(depth) - indices[0]
        # Row counts are exact, so use them to zero out floating-point error in empty bins.
        hist[:, positions], hist[:, positions ^ 1] = smaller_hist, np.where(
            larger_hist[-1] > 0, larger_hist, 0
        )
    return hist


def prepare_tree_inputs(
    df: DataFrame, task: Task, subsets: Sequence[Column], seed: int
) -> DataFrame:
    """Select each row's sampling hash (``ticket``), ``inputs``, ``label`` and multiplicity per subset (``counts``)."""
    is_matrix = isinstance(task.features, Matrix)
    counts = (
        greatest(subset.cast("double"), lit(0.0)) for subset in subsets or [lit(1)]
    )
    return df.select(
        seeded_hash(task.key, seed, "trees").alias("ticket"),
        (
            task.features.to_column("double")
            if is_matrix
            else assemble_features(task.features)
        ).alias("inputs"),
        col(task.label).cast("double").alias("label"),
        array(*counts).alias("counts"),
    )


def compute_bin_edges(
    df: DataFrame, num_rows: int, num_bins: int, positive_weight: float = 1.0
) -> np.ndarray:
    """Compute the upper bin edges of each feature, padded with infinity.

    As in Spark ML, the edges are weighted quantiles of a sample of about ``num_bins`` squared rows (at least 10,000).
    """
    sampled_rows = df.filter(
        col("ticket") / 2.0**64 + 0.5 <= bin_sample_fraction(num_rows, num_bins)
    ).toArrow()
    # With few distinct keys there are few distinct hashes, so the sample may be empty.
    sampled_rows = (
        sampled_rows
        if len(sampled_rows)
        else df.orderBy("ticket").limit(_MIN_SAMPLE_ROWS).toArrow()
    ).sort_by("ticket")
    sample = to_matrix(sampled_rows["inputs"])
    weights = np.where(sampled_rows["label"].to_numpy() == 1, positive_weight, 1.0)
    return pad_bin_edges(
        [compute_quantile_edges(column, weights, num_bins) for column in sample.T],
        num_bins,
    )


def bin_sample_fraction(num_rows: int, num_bins: int) -> float:
    """Return the fraction of rows to sample when computing bin edges."""
    return min(1.0, max(num_bins * num_bins, _MIN_SAMPLE_ROWS) / num_rows)


def compute_quantile_edges(
    sample: np.ndarray,
    weights: np.ndarray,
    num_bins: int,
    total_weight: float | None = None,
) -> np.ndarray:
    """Compute edges that give each bin an equal share of ``total_weight``, which defaults to the sample's weight."""
    values, inverse = np.unique(sample, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    if len(values) <= num_bins:
        return midpoints
    stride = (total_weight or cumulative_weights[-1]) / num_bins
    edge_indices = []
    for i in range(len(midpoints)):
        target = stride * (len(edge_indices) + 1)
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            edge_indices.append(i)
    return midpoints[edge_indices]


def pad_bin_edges(bin_edges: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Pad each feature's edges to a common length of at least ``num_bins``, always ending in infinity."""
    width = max(num_bins, 1 + max(map(len, bin_edges)))
    return np.array(
        [
            np.pad(edges, (0, width - len(edges)), constant_values=np.inf)
            for edges in bin_edges
        ]
    )


def bin_features(
    inputs: np.ndarray, labels: np.ndarray, bin_edges: np.ndarray, classifies: bool
) -> np.ndarray:
    """Return bin codes of shape (features, rows). Raises on non-finite values or class labels other than 0 and 1."""
    if not (
        np.isfinite(inputs).all()
        and (np.isin(labels, (0, 1)) if classifies else np.isfinite(labels)).all()
    ):
        raise ValueError(
            "features and labels must be finite numbers, and classes 0 or 1"
        )
    codes = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, inputs.T)
    ]
    return np.array(codes, bin_code_dtype(bin_edges))


def bin_code_dtype(bin_edges: np.ndarray) -> np.dtype:
    return np.min_scalar_type(bin_edges.shape[1] - 1)


def to_binary(rows: np.ndarray) -> pa.Array:
    """Serialize each array row to bytes, for use as a Spark grouping or join key."""
    row_bytes = rows.itemsize * math.prod(rows.shape[1:])
    return pa.Array.from_buffers(
        pa.binary(row_bytes), len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())


def from_binary(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize all values of a binary column into a single array of ``dtype``."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix. Nulls become NaN."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each value to 64 pseudorandom bits with SplitMix64. The result depends only on the value and the seed."""
    bits = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def generate_tree_seeds(seed: int, num_trees: int) -> list[int]:
    return (
        np.random.default_rng(seed % 2**64).integers(1 << 62, size=num_trees).tolist()
    )
