"""Partitioning for compute-intensive workloads, where input size is a poor estimate of cost."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from modelyard.functions.numbers import seeded_hash

_MIN_WORK_PER_TASK = 1 << 19
_MAX_SIZE_PER_TASK = 1 << 25


def partitions_for(work: int, held: int = 0) -> int:
    """Return the partition count for a pass that computes ``work`` values and keeps ``held`` values in task memory.

    Partition count and size both grow with the workload, while per-task memory stays bounded. Powers of two spread
    evenly across cores. The count depends only on the data, so training is reproducible on any cluster.
    """
    work_partitions = 2 ** round(math.log2(max(work / _MIN_WORK_PER_TASK, 4)) / 2)
    return max(work_partitions, math.ceil(held / _MAX_SIZE_PER_TASK))


def deal(df: DataFrame, key: str, n_partitions: int, seed: int = 0) -> DataFrame:
    """Repartition rows evenly and sort each partition deterministically by a seeded hash of the unique key."""
    key_hash = seeded_hash(key, seed, "deal")
    return df.repartition(n_partitions, key_hash).sortWithinPartitions(key_hash, key)
