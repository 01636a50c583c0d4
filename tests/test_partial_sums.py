"""Tests for the limits on how many rows and partial sums a single process handles per pass."""

import numpy as np
import pytest

from modelyard.models import examples as examples_module
from modelyard.models.examples import BlockDataset
from modelyard.models.margins import fit_linear_models, hinge_loss
from modelyard.operators.matrices import Matrix


@pytest.fixture
def numbers(spark):
    return spark.range(200).selectExpr(
        "id", "sin(id) AS x", "IF(sin(id) > cos(3 * id), 1, -1) AS sign", "1 AS one"
    )


def test_large_sums_are_aggregated_in_bounded_slices(numbers, monkeypatch):
    original_add_up = examples_module._add_up

    def add_up_with_limit(partial_sums):
        sums = original_add_up(partial_sums)
        if len(partial_sums) > 3 or sum(array.size for array in sums) > 51:
            raise MemoryError("one process got too many sums")
        return sums

    for name, value in {
        "FAN_IN": 3,
        "_SLICE_CELLS": 50,
        "_add_up": add_up_with_limit,
    }.items():
        monkeypatch.setattr(examples_module, name, value)
    matrix = np.arange(144).reshape(12, 12)
    with BlockDataset.pack(
        numbers, "id", [Matrix.of_columns(["id"])], partitions=5
    ) as dataset:
        row_count, sums = dataset.total(
            lambda ids: (len(ids), ids.sum(dtype=float) * matrix), matrix.size
        )
    assert row_count == 200 and (sums == sum(range(200)) * matrix).all()


def test_driver_collects_one_sum_per_pass_for_large_models(numbers, monkeypatch):
    concat = examples_module._joined_slices
    counts = []
    monkeypatch.setattr(examples_module, "_COLLECTED_CELLS", 4)
    monkeypatch.setattr(
        examples_module,
        "_joined_slices",
        lambda slices, n: counts.append(len(slices)) or concat(slices, n),
    )
    matrices = [Matrix.of_columns([name]) for name in ("x", "sign", "one")]
    with BlockDataset.pack(numbers, "id", matrices, partitions=4) as dataset:
        assert (
            fit_linear_models(dataset, np.asarray, hinge_loss(), [1], tolerance=0.01)[
                0
            ].item()
            > 0
        )
    assert set(counts) == {1}


def test_partition_can_be_processed_in_small_blocks(numbers, monkeypatch):
    def measure_blocks(blocks):
        sizes = [len(ids) for (ids,) in blocks]
        return sum(sizes), max(sizes)

    monkeypatch.setattr(examples_module, "_BLOCK_CELLS", 2)
    with BlockDataset.pack(
        numbers, "id", [Matrix.of_columns(["id"])], partitions=1
    ) as dataset:
        assert dataset.total_by_blocks(measure_blocks, 2) == [200, 16]


def test_aggregation_reads_blocks_without_planning_a_query(numbers, monkeypatch):
    with BlockDataset.pack(
        numbers, "id", [Matrix.of_columns(["id"])], partitions=3
    ) as dataset:
        monkeypatch.setattr(
            type(numbers),
            "mapInArrow",
            lambda *_: pytest.fail("the blocks were converted again"),
        )
        assert dataset.total(lambda ids: (len(ids), ids.sum())) == [
            200,
            sum(range(200)),
        ]


def test_converged_models_are_skipped_in_later_passes(numbers, monkeypatch):
    original_total = BlockDataset.total
    sizes = []
    costs = [1e-6, 100]
    monkeypatch.setattr(
        BlockDataset,
        "total",
        lambda *args: sizes.append(args[-1]) or original_total(*args),
    )
    with BlockDataset.pack(
        numbers, "id", [Matrix.of_columns([name]) for name in ("x", "sign", "one")]
    ) as dataset:
        batched_weights = fit_linear_models(dataset, np.asarray, hinge_loss(), costs)
        assert (sizes[1], sizes[-1]) == (4, 2)
        individual_weights = [
            fit_linear_models(dataset, np.asarray, hinge_loss(), [cost])
            for cost in costs
        ]
    np.testing.assert_allclose(
        batched_weights,
        np.concatenate(individual_weights, axis=1),
        rtol=1e-4,
        atol=1e-6,
    )
