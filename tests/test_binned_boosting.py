"""Tests for boosted trees trained on blocks of binned rows."""

from dataclasses import replace

import numpy as np
import pytest

from modelyard.models import binned
from modelyard.models.boosting import fit_with_early_stopping
from modelyard.models.learners import Task
from modelyard.models.trees import BoostedTrees, TreeModelSet, feature_importance
from modelyard.storage import materialize
from tests.compare import auc

TASK = Task("id", ["x", "y", "z"], "label")


@pytest.fixture(scope="module")
def points(spark):
    cardinalities = {"x": 1000, "y": 12, "z": 3, "noise": 1000}
    column_exprs = [
        f"pmod(xxhash64(id, '{name}'), {count}) / {count} AS {name}"
        for name, count in cardinalities.items()
    ]
    df = spark.range(3000).selectExpr("id", "int(id % 2) AS fold", *column_exprs)
    split_expr = "IF(id % 5 = 0, 'valid', 'fit') AS split"
    return materialize(
        df.selectExpr("*", split_expr, "int(x + y * z + noise > 1.2) AS label")
    )


def predict_probabilities(model_set, df, member=None):
    return np.array(
        [
            row.p
            for row in model_set.probability(df, "p", member)
            .orderBy("id")
            .select("p")
            .collect()
        ]
    )


def test_early_stopping_with_deep_subsampled_trees_matches_refit_at_best_round(
    points, binned_trees
):
    learner = BoostedTrees(
        rounds=2,
        depth=9,
        rate=0.3,
        row_share=0.9,
        feature_share=0.6,
        positive_weight=9,
        bins=255,
    )
    result = fit_with_early_stopping(points, TASK, learner, patience=1)
    valid_df = points.filter("split = 'valid'")
    refit_model = replace(learner, rounds=result.best_round).fit(
        points.filter("split = 'fit'").repartition(5), TASK
    )
    probabilities = predict_probabilities(result.model, valid_df)
    np.testing.assert_allclose(
        probabilities, predict_probabilities(refit_model, valid_df)
    )
    # Compute AUC from raw margins, since close margins may round to the same probability.
    rows = (
        result.model.models[0]
        .transform(valid_df.withColumn("_features", TASK.vector()))
        .collect()
    )
    assert result.valid_auc == pytest.approx(
        auc([row.label for row in rows], [row["_raw"][1] for row in rows])
    )
    assert result.valid_auc > 0.7


def test_binned_trees_support_save_load_and_feature_importance(
    points, binned_trees, out
):
    model = BoostedTrees(rounds=2, depth=2, rate=0.3).fit(points, TASK)
    model.save(out)
    np.testing.assert_array_equal(
        predict_probabilities(TreeModelSet.load(out, TASK), points),
        predict_probabilities(model, points),
    )
    assert (
        sum(row.n_splits for row in feature_importance(out, TASK.features).collect())
        == 2 * 3
    )


def test_low_cardinality_features_share_histogram_passes(monkeypatch):
    rng = np.random.default_rng(0)
    bincount = np.bincount
    calls = []
    bin_indices = rng.integers(
        [2, 32, 3, 1, 5, 8], size=(4000, 6), dtype=np.uint8
    ).T.copy()
    row_stats = [rng.normal(size=4000), np.ones(4000)]
    leaves = 1 + bin_indices[0]
    stump = binned.Tree.seedling().split(
        np.arange(1), binned.BestSplits(np.arange(1), np.arange(1), np.ones((1, 2, 3)))
    )
    expected = [
        [[bincount(feature, stat * (leaves == 2), 32) for feature in bin_indices]]
        for stat in row_stats
    ]
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    frontier = binned.Frontier(
        binned.SplitConfig(2, 1, 6, 6, 32, 0), stump, np.array([2])
    )
    np.testing.assert_allclose(
        frontier.tally(bin_indices, row_stats), expected, atol=1e-10
    )
    assert len(calls) == 2 * 2
