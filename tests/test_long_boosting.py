"""Tests that boosting with many rounds does not launch a Spark job per tree level."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr
from modelyard.models.learners import Task
from modelyard.models.trees import BoostedTrees, TrainingRows, TreeModelSet
from modelyard.storage import materialize

ROWS = 90_000
TASK = Task("id", ["x", "y", "z"], "label")
LONG_BOOSTING = BoostedTrees(rounds=12, depth=3, rate=0.3, min_split=6)


@pytest.fixture(scope="module")
def points(spark):
    cardinalities = {"x": 100_000, "y": 200, "z": 3, "noise": 1000}
    exprs = [
        f"pmod(xxhash64(id, '{name}'), {n}) / {n} - 0.5 AS {name}"
        for name, n in cardinalities.items()
    ]
    df = spark.range(ROWS).selectExpr("id", *exprs)
    return materialize(df.selectExpr("*", "int(x + y * z + 2 * noise > 0.1) AS label"))


def predict_probabilities(model_set, df):
    return (
        model_set.probability(df, "p")
        .select("id", "p")
        .toArrow()
        .sort_by("id")["p"]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("counts", "settings"), [("1", {}), ("id % 3", {"positive_weight": 4, "seed": 5})]
)
def test_boosting_matches_spark_ml_with_fewer_jobs_than_tree_levels(
    spark, points, request, counts, settings
):
    learner = replace(LONG_BOOSTING, **settings)
    subsets = [expr(counts)]
    sc = spark.sparkContext
    rows = TrainingRows.lay_out(
        points, ROWS, TASK, subsets, classifies=True, fits=1, trees=1
    )
    expected = predict_probabilities(
        TreeModelSet.of(
            TASK, [rows.fit(learner.estimator(), 0, learner.positive_weight)]
        ),
        points,
    )
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    model = learner.fit(points, TASK, subsets)
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup(request.node.name))
        < learner.rounds * learner.depth
    )
    np.testing.assert_allclose(predict_probabilities(model, points), expected)
