"""Traversal of stored trees, and distributed scoring of forests that are too large to collect to the driver.

Rows on the same side of every threshold in a forest form a cell and get the same votes, so each cell is scored once.
Cells are packed into chunks, chunks are grouped into shards, and each pair of a shard and a tree batch is scored in its
own task. The votes are summed per chunk and joined back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, sequence, xxhash64

from modelyard.models.binned import to_binary, bin_code_dtype, from_binary
from modelyard.operators.joins import Lookup
from modelyard.operators.matrices import Matrix
from modelyard.operators.reshaping import union_rows
from modelyard.storage import materialize, materialize_with_metric

# Target number of cells per chunk, sized so that a tree traversal fits in the CPU cache.
_PIECE_CELLS = 1 << 12
_CHUNKS_PER_TASK = 64
_TASKS_PER_CORE = 2
_CELL = "_cell"
# Sentinel chunk ID for payloads that contain tree nodes instead of cells.
_NODES = -1
_NODE_DTYPE = np.dtype(
    {
        "names": ["tree", "node", "feature", "threshold", "left", "right", "vote"],
        "formats": ["i4", "i4", "i4", "f8", "i4", "i4", "f8"],
    }
)


def flatten_nodes(nodes: pa.Table) -> tuple[np.ndarray, ...]:
    """Return flat arrays of the root indices and each node's feature, threshold, child indices and vote."""
    tree, node, feature, threshold, left, right, vote = (
        column.to_numpy()
        for column in nodes.sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        ).columns
    )
    tree_offset = tree.astype(np.int64) << 32
    children = np.column_stack(
        [
            np.searchsorted(tree_offset + node, tree_offset + child)
            for child in (right, left)
        ]
    )
    return np.flatnonzero(node == 0), feature, threshold, children.ravel(), vote


def sum_tree_votes(
    block: np.ndarray, depth: int, roots: np.ndarray, *nodes: np.ndarray
) -> np.ndarray:
    """Sum the votes for each row, vectorizing the traversal over all rows and trees."""
    feature, threshold, children, vote = nodes
    node_idx = np.repeat(roots[:, None], len(block), axis=1)
    row_offsets = np.arange(len(block)) * block.shape[1]
    for _ in range(depth):
        node_idx = children.take(
            node_idx
            + node_idx
            + (
                block.take(row_offsets + feature.take(node_idx))
                <= threshold.take(node_idx)
            )
        )
    return vote.take(node_idx).sum(axis=0)[:, None]


def add_votes_by_cell(
    df: DataFrame,
    features: Matrix,
    tree_batches: Sequence[DataFrame],
    depth: int,
    output: str,
) -> DataFrame:
    """Add a column with the sum of all tree votes. Each tree batch is a node table that fits in one task."""
    bin_edges = _collect_thresholds(union_rows(tree_batches), features.width)
    binned_df = materialize(df.withColumn(_CELL, _bin_features(features, bin_edges)))
    cells, n_cells = materialize_with_metric(binned_df.select(_CELL).distinct())
    n_chunks = max(1, math.ceil(n_cells / _PIECE_CELLS))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        n_chunks,
        math.ceil(
            max(
                n_chunks / _CHUNKS_PER_TASK,
                _TASKS_PER_CORE * n_cores / len(tree_batches),
            )
        ),
    )

    cells_by_chunk = cells.withColumn(
        "piece", pmod(xxhash64(_CELL), lit(n_chunks))
    ).groupBy("piece")
    chunks = cells_by_chunk.applyInArrow(_pack_cells, "piece long, content binary")
    chunks = chunks.select(
        "*",
        _explode_range(len(tree_batches)).alias("turn"),
        (col("piece") % n_shards).cast("int").alias("share"),
    )
    packed_nodes = union_rows(
        nodes.mapInArrow(_pack_nodes, "piece long, content binary").withColumn(
            "turn", lit(batch_idx)
        )
        for batch_idx, nodes in enumerate(tree_batches)
    )
    payloads = chunks.unionByName(
        packed_nodes.withColumn("share", _explode_range(n_shards))
    )
    partitioned_df = payloads.repartitionById(
        len(tree_batches) * n_shards, col("turn") * n_shards + col("share")
    )
    partial_votes = partitioned_df.mapInArrow(
        partial(_score_cells, bin_edges, depth),
        "piece long, cells binary, votes binary",
    )

    def sum_chunk_votes(chunk: pa.Table) -> pa.Table:
        # Sort each cell's partial votes so that the floating-point sum doesn't depend on arrival order.
        votes = sum(
            np.sort(
                from_binary(chunk["votes"], np.float64).reshape(len(chunk), -1), axis=0
            )
        )
        keys = from_binary(chunk["cells"], np.uint8).reshape(len(votes), -1)
        return pa.table({_CELL: to_binary(keys), output: votes})

    totals = partial_votes.groupBy("piece").applyInArrow(
        sum_chunk_votes, f"{_CELL} binary, {output} double"
    )
    return Lookup.of(totals).attach(binned_df, [_CELL]).drop(_CELL)


def _collect_thresholds(nodes: DataFrame, width: int) -> np.ndarray:
    """Collect each feature's sorted split thresholds, padded with infinity. The bin count bounds the result size."""
    splits = (
        nodes.filter("left != node").select("feature", "threshold").distinct().toArrow()
    )
    features, values = (column.to_numpy() for column in splits.columns)
    bin_edges = np.full((width, np.bincount(features).max(initial=0) + 1), np.inf)
    for feature, edges in enumerate(bin_edges):
        thresholds = np.sort(values[features == feature])
        edges[: len(thresholds)] = thresholds
    return bin_edges


def _bin_features(features: Matrix, bin_edges: np.ndarray) -> Column:
    """Encode each feature as the index of the first bin edge at or above it. Missing values exceed all thresholds."""
    evaluate = features.evaluator("double")

    def encode(*arrays: pa.Array) -> pa.Array:
        codes = [
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(bin_edges, evaluate(*arrays).T)
        ]
        return to_binary(np.array(codes, bin_code_dtype(bin_edges)).T)

    return arrow_udf(encode, "binary")(*features.inputs)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _pack_cells(cells: pa.Table) -> pa.Table:
    return pa.table(
        {
            "piece": cells["piece"][:1],
            "content": [b"".join(sorted(cells[_CELL].to_numpy()))],
        }
    )


def _pack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.empty(len(batch), _NODE_DTYPE)
        for name in _NODE_DTYPE.names:
            nodes[name] = batch[name].to_numpy(zero_copy_only=False)
        yield pa.record_batch({"piece": [_NODES], "content": [nodes.tobytes()]})


def _score_cells(
    cuts: np.ndarray, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a partition's chunks with one tree batch. Only the first tree batch emits the cell keys."""
    if not (record_batches := list(batches)):
        return
    payloads = pa.Table.from_batches(record_batches)
    is_node_payload = payloads["piece"].to_numpy() == _NODES
    node_records = from_binary(payloads["content"].filter(is_node_payload), _NODE_DTYPE)
    roots, *nodes = flatten_nodes(
        pa.table({name: node_records[name].copy() for name in _NODE_DTYPE.names})
    )
    for chunk in payloads.filter(~is_node_payload).to_pylist():
        codes = np.frombuffer(chunk["content"], bin_code_dtype(cuts)).reshape(
            -1, len(cuts)
        )
        upper_edges = cuts[np.arange(len(cuts)), codes]
        votes = np.zeros((len(codes), 1))
        for root in roots[:, None]:
            votes += sum_tree_votes(upper_edges, depth, root, *nodes)
        cell_keys = b"" if chunk["turn"] else chunk["content"]
        yield pa.record_batch(
            {
                "piece": [chunk["piece"]],
                "cells": [cell_keys],
                "votes": [votes.tobytes()],
            }
        )
