"""Training data cached in blocks for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from modelyard.operators.matrices import Matrix, iter_chunks
from modelyard.operators.partitioning import deal, partitions_for

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 32
# The JVM copies each block several times per pass, which is cheap as long as the block fits in the CPU cache.
_BLOCK_CELLS = 1 << 16
_BLOCKS_PER_BATCH = 8
# Maximum number of elements per shuffled slice of a sum, which also bounds the bytes that one task merges.
_SLICE_CELLS = 1 << 17
# Above this many elements in total, partial sums are merged on the executors, since there may be hundreds of passes.
_COLLECTED_CELLS = 1 << 16


class _PartialSums(NamedTuple):
    """Slice number ``place`` of each partial sum array from partition ``part``, with the full arrays' shapes."""

    part: int
    place: int
    shapes: Sequence[tuple[int, ...]]
    arrays: Sequence[np.ndarray]


@dataclass(frozen=True)
class BlockDataset:
    """Row-aligned matrices, such as features and labels, cached in blocks on the executors.

    Blocks are stored as raw bytes in an RDD, which avoids converting to rows and Arrow batches on every pass.
    A lost block is recomputed from lineage with the same rows. Use as a context manager to unpersist the cache.
    """

    blocks: RDD
    widths: Sequence[int]
    rows: int
    partitions: int

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        key: str,
        parts: Sequence[Matrix],
        *,
        seed: int = 0,
        work: int = 0,
        rows: int | None = None,
        partitions: int | None = None,
    ) -> BlockDataset:
        """Build a cached dataset, shuffling the narrow input columns before expanding them into matrices.

        ``work`` is the number of additional values computed per row in each pass, and is used to choose the default
        for ``partitions``. Pass the row count as ``rows``, if known, to avoid a count.
        """
        widths = [part.width for part in parts]
        rows = df.count() if rows is None else rows
        partitions = partitions or partitions_for(
            rows * (sum(widths) + work), held=rows * sum(widths)
        )
        inputs = [column for part in parts for column in part.inputs]
        evaluators = [(part.evaluator("float"), len(part.inputs)) for part in parts]

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in (
                chunk
                for batch in batches
                for chunk in iter_chunks(batch.columns, sum(widths))
            ):
                arrays = iter(columns)
                matrix = np.hstack(
                    [
                        evaluate(*islice(arrays, n_inputs))
                        for evaluate, n_inputs in evaluators
                    ]
                )
                row_blocks = np.array_split(
                    matrix, min(len(matrix), math.ceil(matrix.size / _BLOCK_CELLS))
                )
                yield pa.record_batch(
                    {"cells": [block.tobytes() for block in row_blocks]}
                )

        inputs_df = df.select(
            key, *(column.alias(f"_input{i}") for i, column in enumerate(inputs))
        )
        blocks = (
            deal(inputs_df, key, partitions, seed)
            .drop(key)
            .mapInArrow(build_blocks, "cells binary")
        )
        cached_rdd = blocks.rdd.map(lambda block: bytes(block.cells)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        return cls(cached_rdd, widths, rows, partitions)

    def total(
        self, partial: Callable[..., Sequence[np.ndarray | float]], size: int = 1
    ) -> list[np.ndarray]:
        """Call ``partial`` on each partition's matrices and sum each returned array across partitions, in one pass.

        ``size`` is the arrays' approximate total element count. It affects where they are summed, but not the order.
        """
        return self.total_by_blocks(
            lambda blocks: partial(*map(np.concatenate, zip(*blocks))), size
        )

    def total_by_blocks(
        self, partial: Callable[[Iterator], Sequence], size: int
    ) -> list[np.ndarray]:
        """Like :meth:`total`, but ``partial`` receives an iterator over small row batches of the matrices."""
        if not self.rows:
            raise ValueError("there are no rows to learn from")
        *offsets, width = accumulate(self.widths)
        n_slices = math.ceil(size / _SLICE_CELLS)

        def aggregate_partition(
            partition_id: int, raw_blocks: Iterable[bytes]
        ) -> Iterator[_PartialSums]:
            decoded = (np.frombuffer(block, np.float32) for block in raw_blocks)
            batches = iter(lambda: list(islice(decoded, _BLOCKS_PER_BATCH)), [])
            blocks = (
                np.split(np.concatenate(batch).reshape(-1, width), offsets, axis=1)
                for batch in batches
            )
            if first := next(blocks, None):
                sums = partial(chain([first], blocks))
                shapes = [np.shape(array) for array in sums]
                for slice_idx, arrays in enumerate(
                    zip(*(np.array_split(np.ravel(array), n_slices) for array in sums))
                ):
                    yield _PartialSums(partition_id, slice_idx, shapes, arrays)

        def merge_sums(
            keyed_sums: Iterable[tuple[int, _PartialSums]],
        ) -> Iterator[_PartialSums]:
            if group := [sums for _, sums in keyed_sums]:
                yield group[0]._replace(
                    part=group[0].part // FAN_IN, arrays=_add_up(group)
                )

        sums_rdd = self.blocks.mapPartitionsWithIndex(aggregate_partition)
        n_parts = self.partitions
        while n_parts > FAN_IN or (n_parts > 2 and n_parts * size > _COLLECTED_CELLS):
            n_parts = math.ceil(n_parts / FAN_IN)
            # Hash partitioning would assign several groups to some tasks and none to others.
            keyed_rdd = sums_rdd.keyBy(
                lambda sums: sums.part // FAN_IN * n_slices + sums.place
            )
            sums_rdd = keyed_rdd.partitionBy(n_parts * n_slices, int).mapPartitions(
                merge_sums
            )
        return _joined_slices(sums_rdd.collect(), n_slices)

    def __enter__(self) -> BlockDataset:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()


def _joined_slices(parts: Sequence[_PartialSums], slices: int) -> list[np.ndarray]:
    totals = (
        _add_up([sums for sums in parts if sums.place == slice_idx])
        for slice_idx in range(slices)
    )
    return [
        np.concatenate(chunks).reshape(shape)[()]
        for chunks, shape in zip(zip(*totals), parts[0].shapes)
    ]


def _add_up(parts: Sequence[_PartialSums]) -> list[np.ndarray]:
    """Sum in partition order so that floating-point rounding doesn't depend on task completion order."""
    ordered_arrays = (sums.arrays for sums in sorted(parts, key=lambda sums: sums.part))
    return [
        sum(array.astype(np.float64) for array in arrays)
        for arrays in zip(*ordered_arrays)
    ]
