"""Logistic regression: to the optimum on a whole table, or chunk by chunk without going back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from modelyard.functions import quoted
from modelyard.models.learners import Task
from modelyard.operators.scaling import Scaler
from modelyard.storage import create_small_table

_MAX_PASSES = 200
# A chunk is learned once a further Newton step promises less than this much log likelihood. That is so little that
# its weights don't depend on which other chunks shared its passes.
_CONVERGENCE_TOLERANCE = 1e-14
_LOSS_ROUNDING_TOLERANCE = 1e-6


def fit_logistic(df: DataFrame, task: Task, penalty: float) -> DataFrame:
    """The ``weight`` of each ``term`` on the standardized scale; no rows unless both labels occur.

    The weights minimize the mean log loss plus ``penalty / 2`` times their squares. The intercept is free.
    """
    rows = []
    scaler = Scaler.fit(df, [*task.features, task.label])
    if scaler.factors[task.label]:
        scaled = df.withColumns({name: scaler.scaled(name) for name in task.features})
        learner = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-10, maxIter=500
        )
        model = learner.fit(
            scaled.select(
                task.vector().alias("features"), col(task.label).alias("label")
            )
        )
        weights = zip(
            [*task.features, "intercept"],
            [*model.coefficients.toArray(), model.intercept],
        )
        rows = [{"term": term, "weight": weight} for term, weight in weights]
    return create_small_table(df.sparkSession, rows, "term string, weight double")


@dataclass(frozen=True)
class OnlineLogistic:
    """Weights on the unscaled features (the intercept last), and how firmly earlier rows hold them there.

    ``precision`` is the summed curvature of the earlier chunks' losses. It stands in for those chunks, so the
    weights track the optimum over all rows without a learning rate, whatever the scales of the features.
    """

    weights: np.ndarray
    precision: np.ndarray
    rows_seen: int = 0

    @classmethod
    def blank(cls, features: int) -> OnlineLogistic:
        return cls(np.zeros(features + 1), np.zeros((features + 1, features + 1)))

    def learn(
        self, rows: DataFrame, task: Task, chunks: Sequence[int]
    ) -> list[OnlineLogistic]:
        """The model after each of some chunks, which ``rows`` tell apart by ``chunk_no``. Fails if one is missing.

        Each chunk moves the weights to the optimum of its own loss plus the pull of the chunks before it. One pass
        measures all chunks, each at its own trial weights, and a Newton step for each in turn gives the next trials.
        So the number of passes doesn't grow with the number of chunks, and no chunk is affected by a later one.
        """
        standing = measured = _compute_loss_stats(
            rows, task, chunks, [self.weights] * len(chunks)
        )
        start = (
            self
            if self.rows_seen
            else OnlineLogistic(self.weights, _weak_prior(measured[0]))
        )
        for _ in range(_MAX_PASSES):
            models = [start]
            trials = []
            accepted = []
            settled = True
            for old, new in zip(standing, measured):
                overshot = (
                    models[-1]._objective(new)
                    > models[-1]._objective(old) + _LOSS_ROUNDING_TOLERANCE
                )
                accepted.append(point := old if overshot else new)
                models.append(model := models[-1]._newton_step(point))
                step = model.weights - point.weights
                settled &= step @ model.precision @ step / 2 < _CONVERGENCE_TOLERANCE
                reach = (
                    _mahalanobis_norm(new.weights - old.weights, model.precision) / 2
                    if overshot
                    else np.inf
                )
                trials.append(
                    point.weights
                    + step
                    * min(
                        1.0, reach / (_mahalanobis_norm(step, model.precision) or 1.0)
                    )
                )
            if settled:
                return models[1:]
            standing = accepted
            measured = _compute_loss_stats(rows, task, chunks, trials)
        raise ArithmeticError(
            f"the logistic model had not converged after {_MAX_PASSES} passes"
        )

    def _objective(self, point: _LossStats) -> float:
        return (
            point.loss
            + _mahalanobis_norm(point.weights - self.weights, self.precision) ** 2 / 2
        )

    def _newton_step(self, point: _LossStats) -> OnlineLogistic:
        precision = self.precision + point.curvature
        slope = point.slope + self.precision @ (point.weights - self.weights)
        units = np.sqrt(np.diag(precision))
        step = (
            np.linalg.solve(precision / np.outer(units, units), slope / units) / units
        )
        return OnlineLogistic(
            point.weights - step, precision, self.rows_seen + point.rows
        )


class _LossStats(NamedTuple):
    """A chunk's summed log loss at some weights, with its first and second derivatives."""

    weights: np.ndarray
    rows: int
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def _compute_loss_stats(
    rows: DataFrame, task: Task, chunks: Sequence[int], weights: Sequence[np.ndarray]
) -> list[_LossStats]:
    """One aggregation in the JVM. Only a row of sums per chunk leaves a task."""
    inputs = [*(f"double({quoted(name)})" for name in task.features), "1D"]
    trials = [
        {"chunk_no": chunk, "_weights": trial} for chunk, trial in zip(chunks, weights)
    ]
    trials = create_small_table(
        rows.sparkSession, trials, "chunk_no long, _weights array<double>"
    )
    margin = " + ".join(
        f"{value} * _weights[{place}]" for place, value in enumerate(inputs)
    )
    scored = rows.join(broadcast(trials), "chunk_no").withColumn(
        "_margin", expr(margin)
    )
    scored = scored.withColumn("_chance", expr("1 / (1 + exp(-_margin))"))

    label = quoted(task.label)
    upper = np.triu_indices(len(inputs))
    terms = [
        "1D",
        f"greatest(_margin, 0) + log1p(exp(-abs(_margin))) - {label} * _margin",
        *(f"(_chance - {label}) * {value}" for value in inputs),
        *(
            f"_chance * (1 - _chance) * {inputs[row]} * {inputs[column]}"
            for row, column in zip(*upper)
        ),
    ]
    totals = expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    sums = dict(scored.groupBy("chunk_no").agg(totals).collect())
    measured = []
    for chunk, trial in zip(chunks, weights):
        if chunk not in sums:
            raise ValueError(f"chunk {chunk} is missing")
        (count, loss, *derivatives), curvature = sums[chunk], np.zeros(
            (len(inputs), len(inputs))
        )
        curvature[upper] = curvature.T[upper] = derivatives[len(inputs) :]
        measured.append(
            _LossStats(
                trial, int(count), loss, np.array(derivatives[: len(inputs)]), curvature
            )
        )
    return measured


def _mahalanobis_norm(step: np.ndarray, precision: np.ndarray) -> float:
    return float(np.sqrt(max(step @ precision @ step, 0.0)))


def _weak_prior(at_zero: _LossStats) -> np.ndarray:
    """A pull toward zero that is worth less than one row, so that even a chunk of one class has an optimum."""
    mean_squares = 4 * np.diag(at_zero.curvature) / at_zero.rows
    return 0.01 * np.diag(np.where(mean_squares > 0, mean_squares, 1))
