"""Tests that tree training aggregates rows with identical bins, so they cost no more than a single row."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.models import binned_forests
from modelyard.models.binned import (
    SplitConfig,
    to_matrix,
    bin_features,
    compute_bin_edges,
    prepare_tree_inputs,
)
from modelyard.models.binned_forests import TreeSpec, grow_trees
from modelyard.models.learners import Task
from modelyard.storage import materialize

ROWS, CELLS = 3000, 5 * 7


@pytest.fixture(scope="module")
def inputs(spark):
    df = spark.range(ROWS).selectExpr(
        "id", "id % 5 AS x", "id % 7 AS y", "id % 5 * (id % 7) + sin(id) AS amount"
    )
    return materialize(
        prepare_tree_inputs(df, Task("id", ["x", "y"], "amount"), [col("id") % 3], 0)
    )


def grow_reference_tree(inputs, bin_edges, config):
    table = inputs.toArrow()
    labels = table["label"].to_numpy()
    counts = to_matrix(table["counts"])[:, 0]
    bootstrap_counts = binned_forests._bootstrap_counts(
        table["ticket"].to_numpy(), config.seed
    ) * (counts > 0).astype(float)
    codes = bin_features(
        to_matrix(table["inputs"]), labels, bin_edges, classifies=False
    )
    return binned_forests._grow_branch(
        config,
        0,
        codes,
        [
            bootstrap_counts * counts * labels,
            bootstrap_counts * counts,
            bootstrap_counts,
        ],
    )


@pytest.mark.parametrize(
    ("task_rows", "crowd", "most"),
    [(ROWS, 50, CELLS), (500, ROWS, CELLS), (500, 50, 2 * CELLS)],
)
def test_tree_from_aggregated_rows_matches_row_level_tree(
    inputs, monkeypatch, task_rows, crowd, most
):
    bin_edges = compute_bin_edges(inputs, ROWS, 32)
    config = SplitConfig(5, 60, 2, 1, 32, 7)
    original_grow_branch = binned_forests._grow_branch

    def grow_with_row_limit(config, root, codes, terms):
        if codes.shape[1] > most:
            raise MemoryError("a tree got single rows")
        return original_grow_branch(config, root, codes, terms)

    expected = grow_reference_tree(inputs, bin_edges, config)
    for name, value in {
        "TASK_ROWS": task_rows,
        "_CROWD": crowd,
        "_grow_branch": grow_with_row_limit,
    }.items():
        monkeypatch.setattr(binned_forests, name, value)
    nodes = (
        grow_trees(inputs, ROWS, bin_edges, [TreeSpec(config, 0)], classifies=False)
        .toArrow()
        .sort_by("node")
    )
    assert len(nodes) > 15 and nodes["node"].to_pylist() == expected.node.tolist()
    assert nodes["threshold"].to_pylist() == expected.thresholds(bin_edges).tolist()
    np.testing.assert_allclose(nodes["vote"].to_numpy(), expected.means, rtol=1e-9)
