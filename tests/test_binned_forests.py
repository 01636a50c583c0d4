"""Tests for forests trained on the executors from binned rows."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col

from modelyard.models import binned_forests
from modelyard.models.binned import (
    SplitConfig,
    bin_features,
    compute_bin_edges,
    prepare_tree_inputs,
)
from modelyard.models.forests import Forest, ForestModelSet
from modelyard.models.learners import Task
from modelyard.storage import materialize

TASK = Task("id", ["x", "y", "z"], "label")


@pytest.fixture(scope="module")
def points(spark):
    column_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in TASK.features
    ]
    df = spark.range(1200).selectExpr("id", "int(id % 2) AS fold", *column_exprs)
    return materialize(
        df.selectExpr("*", "x + y * z AS amount", "int(x + y * z > 0.75) AS label")
    )


def votes(model_set, df):
    return np.array(
        [row.vote for row in model_set.probability(df, "vote").orderBy("id").collect()]
    )


def test_subtree_matches_spark_decision_tree(points):
    df = points.withColumn("features", TASK.vector())
    model = DecisionTreeRegressor(
        labelCol="amount", maxDepth=6, minInstancesPerNode=8
    ).fit(df)
    predictions = model.transform(df).drop("features").toPandas()
    bin_edges = compute_bin_edges(prepare_tree_inputs(points, TASK, (), 0), 1200, 32)
    amounts = predictions["amount"].to_numpy()
    bin_indices = bin_features(
        predictions[TASK.features].to_numpy(), amounts, bin_edges, classifies=False
    )
    tree = binned_forests._grow_branch(
        SplitConfig(6, 8, 3, 3, 32, 0), 0, bin_indices, [amounts, np.ones(1200)]
    )
    np.testing.assert_allclose(
        tree.means[tree.leaves(bin_indices)], predictions["prediction"]
    )


@pytest.mark.parametrize("label", ["amount", "label"])
def test_predictions_are_independent_of_task_row_limit(
    points, binned_trees, monkeypatch, label
):
    forest = Forest(trees=4, depth=6, min_split=8, classifies=False)
    task = Task("id", TASK.features, label)
    expected = votes(forest.fit(points, task), points)
    original_grow_branch = binned_forests._grow_branch

    def grow_with_row_limit(config, root, bin_indices, row_stats):
        if bin_indices.shape[1] > 200:
            raise MemoryError("a task got too many rows")
        return original_grow_branch(config, root, bin_indices, row_stats)

    monkeypatch.setattr(binned_forests, "TASK_ROWS", 200)
    monkeypatch.setattr(binned_forests, "_grow_branch", grow_with_row_limit)
    np.testing.assert_allclose(
        votes(forest.fit(points.repartition(5), task), points), expected
    )


def test_join_based_scoring_of_saved_forest_matches_in_memory_scoring(
    points, binned_trees, out, request
):
    model_set = Forest(trees=3, depth=3).fit(points, TASK, [col("id") % 3])
    model_set.save(out)
    expected = votes(model_set, points)
    assert (
        np.mean(
            (expected > 0.5) == [row.label for row in points.orderBy("id").collect()]
        )
        > 0.85
    )
    request.getfixturevalue("as_if_huge")
    np.testing.assert_allclose(votes(ForestModelSet.load(out, TASK), points), expected)
