"""Tests for metrics and early stopping against reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest

from modelyard.operators.histories import early_stop_points
from modelyard.operators.metrics import binary_report, multiclass_metrics, roc_auc


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, any_size):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 900)
    scores = np.round(rng.normal(labels, 2), 1)
    pairwise_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    df = spark.createDataFrame(pd.DataFrame({"label": labels, "score": scores}))
    assert roc_auc(df, "label", "score").first().auc == pytest.approx(
        (np.sign(pairwise_diffs).mean() + 1) / 2
    )


def test_binary_report_handles_single_class_and_extreme_probabilities(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (1, 0.5), (1, 1.0), (None, 0.9)], "y int, p double"
    )
    report = binary_report(df, "y", "p")
    assert tuple(report.first()) == (
        3,
        pytest.approx(1 / 3),
        pytest.approx(-math.log(0.5e-7) / 3),
        None,
    )


def test_multiclass_metrics(spark):
    df = spark.createDataFrame(
        [(0, [0.5, 0.5]), (1, [0.75, 0.25])], "y int, p array<double>"
    )
    assert tuple(multiclass_metrics(df, "y", "p").first()) == (
        2,
        1,
        0.5,
        pytest.approx(math.log(8) / 2),
    )
    assert tuple(multiclass_metrics(df.where("y > 1"), "y", "p").first()) == (
        0,
        0,
        None,
        None,
    )


def test_early_stopping_matches_sequential_reference(spark):
    rng = np.random.default_rng(0)
    runs = {
        run: [
            (step * 5000, float(rng.integers(0, 6) - step // 2))
            for step in range(1, end)
        ]
        for run, end in enumerate(rng.integers(2, 40, size=40))
    }

    def find_stop_point(history, patience):
        best, stale_steps = history[0], 0
        for step, loss in history[1:]:
            best, stale_steps = (
                ((step, loss), 0) if loss < best[1] else (best, stale_steps + 1)
            )
            if stale_steps == patience:
                return step, *best
        return None, *best

    rows = [(run, *entry) for run in runs for entry in runs[run]]
    history_df = spark.createDataFrame(rows, "run int, step int, loss double")
    stop_points_df = early_stop_points(history_df, "run", "step", "loss", [1, 3, 6])
    actual = {tuple(row[:2]): tuple(row[2:]) for row in stop_points_df.collect()}
    assert actual == {
        (run, patience): find_stop_point(runs[run], patience)
        for run in runs
        for patience in (1, 3, 6)
    }
