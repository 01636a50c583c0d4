"""Tests for the learners on small synthetic datasets with known solutions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sin

from modelyard.models import examples as examples_module
from modelyard.models.boosting import find_best_and_stop_rounds, fit_with_early_stopping
from modelyard.models.examples import BlockDataset
from modelyard.models.forests import Forest
from modelyard.models.kernels import KernelClassifier, KernelModelSet, KernelRegression
from modelyard.models.learners import Task
from modelyard.models.logistic import OnlineLogistic, fit_logistic
from modelyard.models.margins import fit_linear_models, hinge_loss
from modelyard.models.trees import BoostedTrees, TreeModelSet, feature_importance
from modelyard.operators.matrices import Matrix
from modelyard.storage import materialize
from tests.compare import auc

RING_TASK = Task("id", ["x", "y"], "ring")


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    ids, (x, y) = np.arange(1500), rng.normal(size=(2, 1500))
    columns = {
        "ring": (x * x + y * y > 1.4).astype(int),
        "tilt": (rng.logistic(2 * x - y) > 0.5).astype(int),
        "wave": np.sin(2 * x) + 1000 * (ids % 50 == 0),
        "fold": ids % 3,
        "split": np.where(ids % 5 == 0, "valid", "fit"),
    }
    return pd.DataFrame({"id": ids, "x": x, "y": y, "constant": 4.0, **columns})


@pytest.fixture(scope="module")
def points(spark, frame):
    return materialize(spark.createDataFrame(frame))


def compute_accuracy(df, label_col="ring"):
    return df.agg(avg((col(label_col) == col("guess")).cast("int"))).first()[0]


def logistic_optimum(features, labels, penalty):
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(features.shape[1] + 1)
    ridge = np.diag([penalty * len(design)] * features.shape[1] + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge @ weights
        )
    return weights


def test_tree_aggregation_when_partitions_exceed_fan_in(points, frame, monkeypatch):
    monkeypatch.setattr(examples_module, "FAN_IN", 3)
    monkeypatch.setattr(examples_module, "partitions_for", lambda work, held: 11)
    with BlockDataset.pack(
        points, "id", [Matrix.of_columns(["id"]), Matrix.of_columns(["ring", "fold"])]
    ) as dataset:
        row_count, sums = dataset.total(
            lambda ids, values: (len(ids), values.sum(axis=0))
        )
    assert (row_count, list(sums)) == (
        len(frame),
        [frame["ring"].sum(), frame["fold"].sum()],
    )


def test_recomputed_blocks_preserve_rows_and_order(points):
    def checksum(ids):
        return [ids[:, 0].astype(np.float64) @ np.arange(len(ids))]

    with BlockDataset.pack(
        points.repartition(5), "id", [Matrix.of_columns(["id"])]
    ) as dataset:
        cached_checksum = dataset.total(checksum)
        dataset.blocks.unpersist(blocking=True)
        assert dataset.total(checksum) == cached_checksum


def test_trees_accept_matrix_features(points):
    squared_radius = RING_TASK.matrix().then(
        lambda block: np.square(block).sum(axis=1, keepdims=True), 1
    )
    stump = BoostedTrees(rounds=1, depth=1, rate=1.0).fit(
        points, replace(RING_TASK, features=squared_radius)
    )
    assert compute_accuracy(stump.predict(points, "guess")) > 0.97


def test_linear_models_converge_to_zero_gradient(points, frame):
    matrices = [
        RING_TASK.matrix(),
        Matrix.of_columns([2 * col("tilt") - 1]),
        Matrix.of_columns([lit(1), "fold"]),
    ]
    with BlockDataset.pack(points, "id", matrices) as dataset:
        weights = fit_linear_models(
            dataset, np.asarray, hinge_loss(), [0.01, 1], tolerance=1e-7
        )
        with pytest.raises(ArithmeticError, match="not converged"):
            fit_linear_models(dataset, np.asarray, hinge_loss(), [1], max_passes=1)
    design = frame[["x", "y"]].assign(one=1).to_numpy()
    signs = 2 * frame["tilt"].to_numpy() - 1
    for cost_idx, cost in enumerate([0.01, 1]):
        for subset_idx, sample_weights in enumerate([1, frame["fold"].to_numpy()]):
            coefs = weights[:, cost_idx, subset_idx, 0]
            neg_gradients = (
                sample_weights * signs * np.clip(1.5 - signs * (design @ coefs), 0, 1)
            )
            np.testing.assert_allclose(
                cost * design.T @ neg_gradients, [*coefs[:2], 0], atol=0.5 * cost
            )


def test_max_rows_limits_forest_size(points):
    ((trees,),) = (
        Forest(trees=2, depth=20, max_rows=40)
        .fit(points, replace(RING_TASK, label="tilt"))
        .forests
    )
    assert 2 < trees.n_nodes < 2 * 2 * 40


def test_kernel_regression_is_robust_to_outliers(points):
    model = KernelRegression(gamma=1, dim=128).fit(points, Task("id", ["x"], "wave"))
    assert (
        model.predict(points, "guess")
        .agg(avg(F.abs(col("guess") - sin(2 * col("x")))))
        .first()[0]
        < 0.05
    )


@pytest.mark.parametrize(
    "learner", [KernelClassifier(dim=32, classes=3), KernelRegression(dim=32)]
)
def test_kernel_model_round_trip_preserves_predictions(points, out, learner):
    task = replace(RING_TASK, label="fold")
    model = learner.fit(points, task, grid=[{"cost": 1}, {"cost": 2}, {"gamma": 2.0}])
    model.save(out)
    scored_df = KernelModelSet.load(out, task).predict_all(
        model.predict_all(points, "before"), "after"
    )
    assert (
        scored_df.where("before = after AND size(after) = 3").count() == points.count()
    )


def test_saved_trees_preserve_scores_and_report_feature_importance(points, out):
    task = replace(RING_TASK, features=["x", "y", "constant"])
    model = BoostedTrees(rounds=3, depth=3, rate=0.3).fit(points, task)
    model.save(out)
    scored_df = TreeModelSet.load(out, task).probability(
        model.probability(points, "before"), "after"
    )
    assert scored_df.where("before != after").count() == 0
    importance = feature_importance(out, task.features).collect()
    assert tuple(importance[0]) == ("constant", 0, 0.0, 1)
    assert (
        sum(row.n_splits for row in importance)
        == (model.models[0].totalNumNodes - 3) // 2
    )


def test_patience_counts_rounds_since_best_round():
    assert find_best_and_stop_rounds([0.5, 0.7, 0.7, 0.6, 0.9], patience=2) == (2, 4)
    assert find_best_and_stop_rounds([0.5, 0.7, 0.7, 0.6, 0.9], patience=3) == (5, 5)


def test_early_stopped_model_matches_refit_at_best_round(points):
    task = replace(RING_TASK, label="tilt")
    learner = BoostedTrees(rounds=12, depth=3, rate=1.0, row_share=0.5)
    result = fit_with_early_stopping(points, task, learner, patience=2)
    assert len(result.history) == min(12, result.best_round + 2)
    refit_model = replace(learner, rounds=result.best_round).fit(
        points.where("split = 'fit'"), task
    )
    validation_df = points.where("split = 'valid'")
    scored = refit_model.probability(
        result.model.probability(validation_df, "kept"), "refitted"
    ).toPandas()
    np.testing.assert_allclose(scored["kept"], scored["refitted"])
    assert result.valid_auc == pytest.approx(auc(scored["tilt"], scored["kept"]))


def test_logistic_fit_converges_to_optimum(points, frame):
    task = Task("id", ["x", "y", "constant"], "tilt")
    features = frame[["x", "y"]].to_numpy()
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    x_coef, y_coef, intercept = logistic_optimum(
        standardized, frame["tilt"].to_numpy(), 0.01
    )
    expected = {"x": x_coef, "y": y_coef, "constant": 0, "intercept": intercept}
    assert dict(fit_logistic(points, task, 0.01).collect()) == pytest.approx(
        expected, rel=1e-4
    )
    assert fit_logistic(points.where("tilt = 1"), task, 0.01).count() == 0


def test_online_logistic_approaches_optimum_with_unscaled_features(points, frame):
    chunked_df = points.withColumns(
        {"x": col("x") * 1e7, "chunk_no": (col("fold") + 1).cast("int")}
    )
    task = replace(RING_TASK, label="tilt")
    untrained = OnlineLogistic.blank(2)
    first, _, last = untrained.learn(chunked_df, task, range(1, 4))
    optimum = logistic_optimum(
        frame[["x", "y"]].to_numpy(), frame["tilt"].to_numpy(), 0
    )
    np.testing.assert_allclose(last.weights * [1e7, 1, 1], optimum, rtol=0.05)
    np.testing.assert_allclose(
        first.weights,
        untrained.learn(chunked_df, task, range(1, 2))[0].weights,
        rtol=1e-6,
    )
    with pytest.raises(ValueError, match="chunk 4 is missing"):
        last.learn(chunked_df, task, range(4, 5))


def test_online_logistic_adapts_to_concept_drift(points):
    chunked_df = points.selectExpr(
        "x", "y", "IF(id < 9, 1, 2) AS chunk_no", "int((x > 0) = (id < 9)) AS ring"
    )
    first, second = OnlineLogistic.blank(2).learn(chunked_df, RING_TASK, range(1, 3))
    assert first.weights[0] > 1 and second.weights[0] < -1
