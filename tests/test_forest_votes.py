"""Tests that forests too large to broadcast can predict without being collected to the driver."""

import pytest
from pyspark import SparkContext

from modelyard.models import forest_votes
from modelyard.models.forests import Forest
from modelyard.models.learners import Task
from modelyard.session import BROADCAST_BYTES

TASK = Task("id", ["x", "y"], "amount")


def test_large_forest_predictions_are_bitwise_identical_without_broadcast(
    spark, binned_trees, monkeypatch, request
):
    train_df = spark.range(600).selectExpr(
        "id", "double(id % 23) AS x", "sin(id) AS y", "id % 23 * sin(id) AS amount"
    )
    model = Forest(trees=7, depth=4, classifies=False, batch_nodes=100).fit(
        train_df, TASK
    )
    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        *(i + 0.5 for i in range(22)),
    ]
    edge_case_df = spark.createDataFrame(
        [(None, x, x, None) for x in values],
        "id long, x double, y double, amount double",
    )
    test_df = train_df.union(edge_case_df).union(train_df.filter("id < 9")).coalesce(2)

    def collect_predictions(df):
        predictions_df = model.predict(df, "guess")
        return predictions_df.columns, sorted(map(repr, predictions_df.collect()))

    expected = collect_predictions(test_df)
    spark.conf.set(BROADCAST_BYTES, "4800")
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_BYTES))
    monkeypatch.delattr(SparkContext, "broadcast")
    monkeypatch.setattr(forest_votes, "_PIECE_CELLS", 16)
    assert collect_predictions(test_df) == expected
    assert collect_predictions(test_df.filter("id < 0")) == (expected[0], [])
