"""Gradient boosting with early stopping on validation AUC.

Spark ML can only stop at the first round that fails to reduce the loss, and can't resume training. However, with a
fixed seed and partitioning, a longer fit starts with the same trees as a shorter one. A short fit is therefore
evaluated round by round, and the full fit runs only if early stopping hasn't triggered by its end. On large tables
training can be resumed, so no round is trained twice and none is trained after early stopping triggers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from modelyard.models.learners import Task
from modelyard.models.trees import (
    BoostedTrees,
    TreeModelSet,
    truncate_boosted_model,
    read_nodes,
)
from modelyard.operators.matrices import Matrix
from modelyard.operators.metrics import roc_auc
from modelyard.operators.sampling import FIT, VALID
from modelyard.storage import Folder

HISTORY_SCHEMA = "round int, fit_auc double, valid_auc double"


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to its best round, and the per-round AUC history."""

    model: TreeModelSet
    best_round: int
    history: Sequence[dict]

    @property
    def valid_auc(self) -> float | None:
        return self.history[self.best_round - 1]["valid_auc"]


def fit_with_early_stopping(
    df: DataFrame, task: Task, learner: BoostedTrees, patience: int | None
) -> EarlyStoppingResult:
    """Train on the rows whose ``split`` is ``'fit'`` and keep the round with the best validation AUC.

    Without ``patience``, all rounds are trained and kept.
    """
    train_df, valid_df = (df.where(col("split") == split) for split in (FIT, VALID))
    initial_rounds = (
        learner.rounds if patience is None else min(learner.rounds, 2 * patience)
    )
    valid_aucs: list[float | None] = []
    best_round = 1
    with learner.growing(train_df, task, initial_rounds) as train_until:
        while len(valid_aucs) < learner.rounds:
            model_set = train_until(
                min(learner.rounds, best_round + patience)
                if patience
                else learner.rounds
            )
            leaf_margins = _get_leaf_margins(
                model_set, Folder.for_job(df.sparkSession, "boosted_trees")
            )
            valid_aucs += _auc_by_round(
                valid_df,
                model_set,
                leaf_margins,
                range(len(valid_aucs), len(leaf_margins)),
            )
            scores = [auc or 0.0 for auc in valid_aucs]
            best_round, stop_round = (
                find_best_and_stop_rounds(scores, patience)
                if patience
                else (len(leaf_margins), len(leaf_margins))
            )
            if stop_round - best_round == patience:
                break
    aucs = zip(
        _auc_by_round(train_df, model_set, leaf_margins, range(stop_round)), valid_aucs
    )
    history = [
        dict(zip(("round", "fit_auc", "valid_auc"), (round_num, *auc_pair)))
        for round_num, auc_pair in enumerate(aucs, 1)
    ]
    return EarlyStoppingResult(
        TreeModelSet(task, [truncate_boosted_model(model_set.models[0], best_round)]),
        best_round,
        history,
    )


def find_best_and_stop_rounds(
    scores: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best-scoring round before training stops and the round at which it stops, both 1-based."""
    best_round = 1
    for round_num, score in enumerate(scores, start=1):
        if score > scores[best_round - 1]:
            best_round = round_num
        if round_num - best_round >= patience:
            return best_round, round_num
    return best_round, len(scores)


def _get_leaf_margins(model_set: TreeModelSet, temp_folder: Folder) -> list[np.ndarray]:
    """Return each tree's per-leaf margin contributions, ordered by Spark's leaf index."""
    model_set.save(temp_folder)
    leaves = (
        read_nodes(temp_folder)
        .where("feature < 0")
        .select("tree", "node", "prediction")
        .toArrow()
        .to_pandas()
    )
    values_by_tree = (
        values.to_numpy()
        for _, values in leaves.sort_values("node").groupby("tree")["prediction"]
    )
    return [
        weight * values
        for values, weight in zip(
            values_by_tree, model_set.models[0].treeWeights, strict=True
        )
    ]


def _auc_by_round(
    df: DataFrame,
    model_set: TreeModelSet,
    leaf_margins: list[np.ndarray],
    rounds: range,
) -> list[float | None]:
    """Compute the exact AUC after each of the 0-based ``rounds``. Rows traverse the trees once, without a shuffle."""
    (model,), task = model_set.models, model_set.task
    leaf_offsets = np.cumsum([0, *map(len, leaf_margins[:-1])])
    flat_margins = np.concatenate(leaf_margins)

    def accumulate_margins(leaves: np.ndarray) -> np.ndarray:
        return flat_margins[leaf_offsets + leaves.astype(int)].cumsum(axis=1)[:, rounds]

    leaves_df = model.transform(
        df.select(task.label, task.vector().alias("_features")),
        {model.leafCol: "leaves"},
    )
    staged_margins = Matrix.of_array(
        vector_to_array(col("leaves")), len(leaf_margins)
    ).then(accumulate_margins, len(rounds))
    scores_df = leaves_df.select(
        task.label,
        posexplode_outer(staged_margins.to_column("double")).alias("place", "margin"),
    )
    aucs = dict(
        roc_auc(scores_df, task.label, "margin", ["place"])
        .select("place", "auc")
        .collect()
    )
    return [aucs.get(i) for i in range(len(rounds))]
