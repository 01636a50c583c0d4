"""Distributed training of deep forests on large tables.

A cell is a group of rows that fall into the same bin for every feature, so no tree can separate them. Spark sorts the
rows by cell, and each tree is trained on per-cell aggregates of its bootstrap sample, so the cost of a level scales
with the number of cells rather than the number of rows.

Deep levels have nearly as many nodes as cells, so exchanging their histograms costs more than shuffling the cells. Only
nodes too large for one task are therefore split using histograms aggregated across partitions. The cells are then
shuffled by subtree, and a single task grows each subtree to full depth. The driver only holds the top levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from modelyard.models.binned import (
    Frontier,
    SplitConfig,
    Tree,
    to_binary,
    to_matrix,
    bin_features,
    bin_code_dtype,
    from_binary,
    splitmix64,
    split_frontiers,
)
from modelyard.operators.joins import Lookup
from modelyard.operators.partitioning import partitions_for
from modelyard.storage import materialize

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, vote double"
# Maximum number of rows in a subtree grown by a single task.
TASK_ROWS = 1 << 21
# Target number of cells per task, summed over all of its trees.
_CELLS_PER_TASK = 1 << 22
_MIN_TASKS = 48
# Skew threshold: cells with more rows than this are salted across partitions.
_CROWD = 1 << 16
# Rows per bootstrap sampling batch, sized to fit in the CPU cache.
_SAMPLING_BATCH_SIZE = 1 << 14
# Sentinel node index that no row reaches. The task that receives it writes the top levels of the tree.
_TOP_SUBTREE_ID = -1
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class TreeSpec(NamedTuple):
    """A tree's split configuration and the row subset its bootstrap sample is drawn from."""

    rule: SplitConfig
    subset: int


class _BinnedRows(NamedTuple):
    """Rows sorted by bin codes. ``codes`` has shape (features, cells) and ``counts`` has shape (subsets, rows)."""

    codes: np.ndarray
    cell_of_row: np.ndarray
    tickets: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> _BinnedRows:
        is_first = np.ones(len(rows), bool)
        is_first[1:] = (rows["codes"][1:] != rows["codes"][:-1]).any(axis=1)
        columns = (
            rows["codes"][is_first].T,
            is_first.cumsum() - 1,
            rows["ticket"],
            rows["label"],
            rows["counts"].T,
        )
        return cls(*map(np.ascontiguousarray, columns))


def grow_trees(
    rows: DataFrame,
    n_rows: int,
    bin_edges: np.ndarray,
    specs: Sequence[TreeSpec],
    classifies: bool,
) -> DataFrame:
    """Grow one tree per spec from ``prepare_tree_inputs`` rows and return the nodes. A leaf is its own child."""
    n_subsets = 1 + max(spec.subset for spec in specs)
    codes_field = ("codes", bin_code_dtype(bin_edges), (len(bin_edges),))
    row_dtype = np.dtype(
        [("ticket", "i8"), ("label", "f8"), ("counts", "f4", (n_subsets,)), codes_field]
    )
    use_subtrees = n_rows > TASK_ROWS
    n_partitions = partitions_for(
        n_rows * (len(specs) if use_subtrees else len(bin_edges)),
        held=n_rows * len(bin_edges),
    )
    blocks = materialize(
        _build_sorted_blocks(
            rows, bin_edges, classifies, row_dtype, n_partitions, use_subtrees
        )
    )
    weighted, n_cells = blocks.agg(F.max("weighted"), F.sum("cells")).first()
    cell_dtype = np.dtype([codes_field, ("terms", "f8", (2 + weighted,))])

    top_trees = (
        _grow_top_levels(blocks, row_dtype, specs, weighted)
        if n_cells > TASK_ROWS
        else [Tree.seedling()] * len(specs)
    )
    n_tasks = max(_MIN_TASKS, rows.sparkSession.sparkContext.defaultParallelism)
    if use_subtrees:
        subtree_roots = [
            (tree_id, np.flatnonzero(_expandable_leaf_mask(top_tree)).tolist())
            for tree_id, top_tree in enumerate(top_trees)
        ]
        groups = [
            ([tree_id], root_idx)
            for tree_id, root_indices in subtree_roots
            for root_idx in [_TOP_SUBTREE_ID, *root_indices]
        ]
        n_tasks = max(n_tasks, math.ceil(n_cells * len(specs) / _CELLS_PER_TASK))
        # With one subtree per tree, an even task count would leave every other task with only top levels to write.
        n_tasks |= 1
    else:
        # When all rows fit in one task, several trees share a single copy of them.
        groups = [
            (tree_ids.tolist(), 0)
            for tree_ids in np.array_split(
                np.arange(len(specs)), min(n_tasks, len(specs))
            )
        ]

    def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_rows = _BinnedRows.of(
            _decode_records(
                (block.as_py() for batch in batches for block in batch["rows"]),
                row_dtype,
            )
        )
        for tree_id, tree_groups in groupby(
            enumerate(groups), key=lambda entry: entry[1][0][0]
        ):
            codes, terms = _bootstrap_cells(binned_rows, specs[tree_id], weighted)
            sampled, leaves = np.empty(codes.shape[1], cell_dtype), top_trees[
                tree_id
            ].leaves(codes)
            sampled["codes"], sampled["terms"] = codes.T, np.transpose(terms)
            group_ids, payloads = zip(
                *(
                    (group_id, sampled[leaves == root_idx].tobytes())
                    for group_id, (_, root_idx) in tree_groups
                )
            )
            partition_ids = [TaskContext.get().partitionId()] * len(payloads)
            yield pa.record_batch(
                {
                    "team": pa.array(group_ids, pa.int32()),
                    "origin": partition_ids,
                    "rows": list(payloads),
                }
            )

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(batch["team"].to_pylist(), batch["rows"])
        )
        for group_id, group_entries in groupby(entries, key=lambda entry: entry[0]):
            data = _decode_records(
                (payload.as_py() for _, payload in group_entries),
                cell_dtype if use_subtrees else row_dtype,
            )
            data = (
                [np.ascontiguousarray(data[name].T) for name in cell_dtype.names]
                if use_subtrees
                else _BinnedRows.of(data)
            )
            tree_ids, root_idx = groups[group_id]
            for tree_id in tree_ids:
                top_tree = top_trees[tree_id]
                spec = specs[tree_id]
                if root_idx == _TOP_SUBTREE_ID:
                    yield _build_node_batch(
                        tree_id, top_tree, bin_edges, ~_expandable_leaf_mask(top_tree)
                    )
                    continue
                codes, terms = (
                    data if use_subtrees else _bootstrap_cells(data, spec, weighted)
                )
                subtree = _grow_branch(
                    spec.rule, int(top_tree.node[root_idx]), codes, terms
                )
                subtree, keep_mask = (
                    _prune_tree(subtree) if classifies else (subtree, True)
                )
                yield _build_node_batch(
                    tree_id, subtree, bin_edges, keep_mask & (subtree.totals[:, 2] > 0)
                )

    if use_subtrees:
        routed_df = blocks.mapInArrow(route_cells, "team int, origin long, rows binary")
    else:
        routed_df = blocks.select(
            explode(sequence(lit(0), lit(len(groups) - 1))).alias("team"),
            "origin",
            "rows",
        )
    partitioned_df = routed_df.repartitionById(min(n_tasks, len(groups)), col("team"))
    return partitioned_df.sortWithinPartitions("team", "origin").mapInArrow(
        grow_subtrees, NODE_SCHEMA
    )


def _build_sorted_blocks(
    rows: DataFrame,
    bin_edges: np.ndarray,
    classifies: bool,
    record: np.dtype,
    partitions: int,
    salt_skewed_cells: bool,
) -> DataFrame:
    """Bin the rows, sort them deterministically by cell, and pack them into blocks with an ``origin`` ID."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            codes = bin_features(
                to_matrix(batch["inputs"]), labels, bin_edges, classifies
            )
            yield batch.drop_columns("inputs").append_column("cell", to_binary(codes.T))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.empty(len(batch), record)
            block["ticket"], block["label"] = (
                batch["ticket"].to_numpy(),
                batch["label"].to_numpy(),
            )
            block["counts"], block["codes"] = to_matrix(batch["counts"]), from_binary(
                batch["cell"], record["codes"]
            )
            weighted = not np.isin(block["counts"], (0, 1)).all()
            n_cells = len(batch["cell"].unique())
            yield pa.record_batch(
                {"rows": [block.tobytes()], "weighted": [weighted], "cells": [n_cells]}
            )

    binned_df = rows.mapInArrow(
        encode, "ticket long, label double, counts array<double>, cell binary"
    )
    salt = lit(0)
    if salt_skewed_cells:
        skewed_cells = (
            binned_df.groupBy("cell")
            .agg(ceil(count("*") / _CROWD).alias("parts"))
            .filter("parts > 1")
        )
        binned_df = Lookup.of(skewed_cells).attach(binned_df, ["cell"])
        salt = pmod("ticket", coalesce("parts", lit(1)))
    sorted_df = binned_df.repartition(partitions, "cell", salt).sortWithinPartitions(
        "cell", "ticket", "label", "counts"
    )
    blocks = sorted_df.mapInArrow(pack, "rows binary, weighted boolean, cells long")
    return blocks.withColumn("origin", monotonically_increasing_id())


def _grow_top_levels(
    blocks: DataFrame, record: np.dtype, specs: Sequence[TreeSpec], weighted: bool
) -> list[Tree]:
    """Grow the trees until every splittable leaf has at most ``TASK_ROWS`` rows."""

    def sample_cells(
        binned_rows: _BinnedRows, tree: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        return _bootstrap_cells(binned_rows, specs[tree], weighted)

    partitions = blocks.rdd.mapPartitions(
        lambda partition: [
            _BinnedRows.of(_decode_records((block.rows for block in partition), record))
        ]
    )
    top_trees = [Tree.seedling()] * len(specs)
    for depth in range(max(spec.rule.depth for spec in specs)):
        frontiers = []
        for (rule, _), top_tree in zip(specs, top_trees):
            node_indices = top_tree.level(depth)
            is_large = (top_tree.totals[node_indices, 2] > TASK_ROWS) | (depth == 0)
            frontiers.append(
                Frontier(rule, top_tree, node_indices[is_large & (depth < rule.depth)])
            )
        top_trees = split_frontiers(partitions, frontiers, sample_cells)
    return top_trees


def _expandable_leaf_mask(top_tree: Tree) -> np.ndarray:
    """Return a mask of leaves to grow into subtrees. Larger leaves have no valid split, so they skip the shuffle."""
    return (top_tree.feature < 0) & (top_tree.totals[:, 2] <= TASK_ROWS)


def _grow_branch(
    rule: SplitConfig, root: int, codes: np.ndarray, terms: Sequence[np.ndarray]
) -> Tree:
    tree = Tree.seedling(root)
    cell_nodes = np.zeros(codes.shape[1], np.intp)
    tree.totals[0] = [terms[i].sum() for i in (0, 1, -1)]
    for depth in range((root + 1).bit_length() - 1, rule.depth):
        node_indices = tree.level(depth)
        node_indices = node_indices[tree.totals[node_indices, 2] >= 2 * rule.min_leaf]
        if not len(node_indices):
            break
        # Dropping cells that have reached a final leaf copies the rest, so defer it until enough rows are finished.
        if tree.totals[node_indices, 2].sum() < 0.7 * terms[-1].sum():
            active = np.flatnonzero(np.isin(cell_nodes, node_indices, kind="table"))
            codes, cell_nodes, terms = (
                codes.take(active, axis=1),
                cell_nodes[active],
                [term[active] for term in terms],
            )
        frontier = Frontier(rule, tree, node_indices)
        tree = tree.split(
            node_indices, frontier.best(frontier.tally(codes, terms, cell_nodes))
        )
        cell_nodes = tree.step(codes, cell_nodes)
    return tree


def _prune_tree(tree: Tree) -> tuple[Tree, np.ndarray]:
    """Collapse splits whose leaves all predict one class, as in Spark ML. Also return a mask of the remaining nodes."""
    feature = tree.feature.copy()
    predictions = tree.means > 0.5
    keep_mask = np.ones(len(tree.node), bool)
    for depth in reversed(range(int(tree.node[-1] + 1).bit_length())):
        node_indices = tree.level(depth)
        node_indices = node_indices[feature[node_indices] >= 0]
        left = tree.left[node_indices]
        is_redundant = (
            (feature[left] < 0)
            & (feature[left + 1] < 0)
            & (predictions[left] == predictions[left + 1])
        )
        feature[node_indices[is_redundant]] = -1
        keep_mask[left[is_redundant, None] + [0, 1]] = False
    return tree._replace(feature=feature), keep_mask


def _bootstrap_counts(row_hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return a Poisson bootstrap count for each row, determined only by its hash and the seed."""
    counts = np.zeros(len(row_hashes), np.uint8)
    thresholds = (_POISSON_CDF * 2**32).astype(np.uint32)
    for start in range(0, len(row_hashes), _SAMPLING_BATCH_SIZE):
        batch_slice = slice(start, start + _SAMPLING_BATCH_SIZE)
        uniform = (splitmix64(row_hashes[batch_slice], seed) >> np.uint64(32)).astype(
            np.uint32
        )
        for threshold in thresholds[thresholds < uniform.max()]:
            counts[batch_slice] += (uniform > threshold).view(np.uint8)
    return counts


def _bootstrap_cells(
    cells: _BinnedRows, spec: TreeSpec, weighted: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Draw a tree's bootstrap sample and return the bin codes and summed statistics of its non-empty cells."""
    subset_weights = cells.counts[spec.subset]
    sample_counts = (
        _bootstrap_counts(cells.tickets, spec.rule.seed) * (subset_weights > 0)
    ).astype(float)
    weights = sample_counts * subset_weights if weighted else sample_counts
    sums = [
        np.bincount(cells.cell_of_row, term)
        for term in [weights * cells.labels, weights, sample_counts][: 2 + weighted]
    ]
    sampled = np.flatnonzero(sums[-1] > 0)
    return cells.codes.take(sampled, axis=1), [term.take(sampled) for term in sums]


def _decode_records(parts: Iterable[bytes], record: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts), record)


def _build_node_batch(
    tree_id: int, tree: Tree, bin_edges: np.ndarray, node_mask: np.ndarray
) -> pa.RecordBatch:
    left, right = (
        np.where(tree.feature < 0, tree.node, 2 * tree.node + offset).astype(np.int32)
        for offset in (1, 2)
    )
    columns = {
        "tree": np.full(len(tree.node), tree_id, np.int32),
        "node": tree.node.astype(np.int32),
        "feature": np.maximum(tree.feature, 0).astype(np.int32),
        "threshold": tree.thresholds(bin_edges),
        "left": left,
        "right": right,
        "vote": tree.means,
    }
    return pa.record_batch(
        {name: values[node_mask] for name, values in columns.items()}
    )
