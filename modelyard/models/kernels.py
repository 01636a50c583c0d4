"""RBF kernel classification and regression, approximated with random Fourier features.

An exact kernel machine evaluates the kernel on all pairs of rows. Mapping each row to a vector whose dot products
approximate the kernel (Rahimi and Recht, 2007) reduces it to a linear model that scales linearly with the row count.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, concat, get, lit

from modelyard.models.examples import BlockDataset
from modelyard.models.learners import ParamGrid, Task
from modelyard.models.margins import Loss, absolute_loss, fit_linear_models, hinge_loss
from modelyard.models.tensors import TENSOR_SCHEMA, tensors_to_rows, rows_to_tensors
from modelyard.operators.matrices import Matrix, BlockTransform
from modelyard.storage import Folder, create_small_table


def sample_frequencies(width: int, gamma: float, dim: int, seed: int = 0) -> np.ndarray:
    """Sample frequencies that map ``width`` inputs to ``dim`` random Fourier features.

    Dot products of the features approximate ``exp(-gamma * distance^2)``. Frequencies are drawn in orthogonal blocks
    (Yu et al., 2016), and each yields a sine and a cosine. Both choices reduce the error for a given ``dim``.
    """
    if dim % 2:
        raise ValueError("the number of Fourier features must be even")
    rng = np.random.default_rng(seed)
    n_frequencies = dim // 2
    block_size = min(width, n_frequencies)
    blocks = np.linalg.qr(
        rng.standard_normal((math.ceil(n_frequencies / block_size), width, block_size))
    )[0]
    return np.hstack(blocks)[:, :n_frequencies] * np.sqrt(
        2 * gamma * rng.chisquare(width, n_frequencies)
    )


def fourier_map(frequencies: np.ndarray) -> BlockTransform:
    """Return a transform that maps a block of inputs to Fourier features."""

    def transform(block: np.ndarray) -> np.ndarray:
        # Trig functions are much faster in float32. Cast after the matrix product, because a float32 product
        # would vary with a row's position in the block.
        phases = (block @ frequencies).astype(np.float32)
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.float32(
            math.sqrt(phases.shape[1])
        )

    return transform


def rbf_features(inputs: Matrix, gamma: float, dim: int, seed: int = 0) -> Matrix:
    """Map inputs to random Fourier features, on which a linear model approximates an RBF kernel model."""
    return inputs.then(
        fourier_map(sample_frequencies(inputs.width, gamma, dim, seed)), dim
    )


@dataclass(frozen=True)
class KernelMachines:
    """Models that share Fourier features. ``weights`` has shape (features + 1, models, outputs), intercept last."""

    frequencies: np.ndarray
    weights: np.ndarray
    classifies: bool

    def predictions(self, inputs: Matrix) -> Column:
        """Return an array column with each model's predicted class or value."""
        coefficients = self.weights[:-1]
        intercepts = self.weights[-1]
        is_classifier = bool(self.classifies)

        def predict_block(features: np.ndarray) -> np.ndarray:
            outputs = np.tensordot(features, coefficients, axes=1) + intercepts
            if not is_classifier:
                return outputs[:, :, 0]
            return (
                outputs[:, :, 0] > 0
                if outputs.shape[2] == 1
                else outputs.argmax(axis=2)
            )

        predicted = inputs.then(fourier_map(self.frequencies), len(coefficients)).then(
            predict_block, len(intercepts)
        )
        return predicted.to_column("int" if is_classifier else "double")


@dataclass(frozen=True)
class KernelModelSet:
    """Fitted kernel machines, grouped into families that share a feature map."""

    task: Task
    families: Sequence[KernelMachines]

    def predict(
        self, df: DataFrame, output: str, model_index: Column | None = None
    ) -> DataFrame:
        return self.predict_all(df, output).withColumn(
            output, get(output, 0 if model_index is None else model_index)
        )

    def predict_all(self, df: DataFrame, output: str) -> DataFrame:
        inputs = self.task.matrix()
        return df.withColumn(
            output, concat(*(family.predictions(inputs) for family in self.families))
        )

    def only(self, model_index: int) -> KernelModelSet:
        models = [
            (family, offset)
            for family in self.families
            for offset in range(family.weights.shape[1])
        ]
        family, offset = models[model_index]
        return replace(
            self,
            families=[replace(family, weights=family.weights[:, offset : offset + 1])],
        )

    def save(self, folder: Folder) -> None:
        rows = [
            {"place": i, "tensors": tensors_to_rows(vars(family))}
            for i, family in enumerate(self.families)
        ]
        folder.write(
            "machines",
            create_small_table(
                folder.spark, rows, f"place int, tensors array<struct<{TENSOR_SCHEMA}>>"
            ),
        )

    @classmethod
    def load(cls, folder: Folder, task: Task) -> KernelModelSet:
        """Load saved models. Raises ``FileNotFoundError`` if the folder contains none."""
        if not folder.holds("machines"):
            raise FileNotFoundError(f"no saved model in {folder.root}")
        family_tensors = (
            folder.read("machines").toArrow().sort_by("place")["tensors"].to_pylist()
        )
        return cls(
            task,
            [KernelMachines(**rows_to_tensors(tensors)) for tensors in family_tensors],
        )


@dataclass(frozen=True)
class KernelLearner(ABC):
    """Base class for kernel learners.

    ``cost`` scales the summed loss relative to the L2 penalty. ``gamma`` defaults to 1 / number of input features.
    """

    cost: float = 1.0
    gamma: float | None = None
    dim: int = 512
    seed: int = 0

    def fit(
        self,
        df: DataFrame,
        task: Task,
        subsets: Sequence[Column] = (),
        grid: ParamGrid = (),
    ) -> KernelModelSet:
        """Fit the models, sharing data passes across subsets and adjacent grid entries that differ only in ``cost``."""
        learners = [replace(self, **params) for params in grid or [{}]]
        sample_weights = Matrix.of_columns(subsets or [lit(1)])
        families = [
            base_learner._fit_costs(
                df, task, sample_weights, [learner.cost for learner in group]
            )
            for base_learner, group in groupby(
                learners, key=lambda learner: replace(learner, cost=1.0)
            )
        ]
        return KernelModelSet(task, families)

    @abstractmethod
    def _fit_costs(
        self, df: DataFrame, task: Task, sample_weights: Matrix, costs: Sequence[float]
    ) -> KernelMachines:
        """Fit one model per cost and sample weight column, ordered by cost and then by column."""

    def _solve(
        self,
        df: DataFrame,
        task: Task,
        targets: Matrix,
        sample_weights: Matrix,
        costs: Sequence[float],
        loss: Loss,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit linear models on Fourier features and return ``(frequencies, weights)``."""
        inputs = task.matrix()
        frequencies = sample_frequencies(
            inputs.width, self.gamma or 1 / inputs.width, self.dim, self.seed
        )
        stored_inputs = inputs
        feature_map = fourier_map(frequencies)
        # Precompute features only for wide inputs. For narrow ones, recomputing them on every pass is cheaper
        # than storing and reading them.
        if 4 * inputs.width >= self.dim:
            stored_inputs = inputs.then(feature_map, self.dim)
            feature_map = np.asarray
        with BlockDataset.pack(
            df, task.key, [stored_inputs, targets, sample_weights], work=self.dim
        ) as dataset:
            weights = fit_linear_models(dataset, feature_map, loss, costs)
        return frequencies, weights.reshape(self.dim + 1, -1, targets.width)


@dataclass(frozen=True)
class KernelClassifier(KernelLearner):
    """Support vector classifier for zero-based class labels. Uses one-vs-rest for more than two classes."""

    classes: int = 2

    def _fit_costs(
        self, df: DataFrame, task: Task, sample_weights: Matrix, costs: Sequence[float]
    ) -> KernelMachines:
        pos_labels = np.arange(self.classes) if self.classes > 2 else np.array([1])
        targets = Matrix.of_columns([task.label]).then(
            lambda y: np.where(y == pos_labels, 1, -1), len(pos_labels)
        )
        return KernelMachines(
            *self._solve(df, task, targets, sample_weights, costs, hinge_loss()),
            classifies=True,
        )


@dataclass(frozen=True)
class KernelRegression(KernelLearner):
    """Support vector regression that minimizes absolute error for robustness to outliers."""

    def _fit_costs(
        self, df: DataFrame, task: Task, sample_weights: Matrix, costs: Sequence[float]
    ) -> KernelMachines:
        location, scale = _estimate_location_and_scale(df, task.label)
        targets = Matrix.of_columns([col(task.label) - location])
        frequencies, weights = self._solve(
            df, task, targets, sample_weights, costs, absolute_loss(scale / 20, scale)
        )
        weights[-1] += location
        return KernelMachines(frequencies, weights, classifies=False)


def _estimate_location_and_scale(df: DataFrame, label_col: str) -> tuple[float, float]:
    """Estimate the median and half the interquartile range, used as the optimizer's starting point and step scale.

    Both come from a log-scale histogram with at most a few thousand bins. Unlike a quantile sketch, the
    histogram is independent of row order.
    """
    bins_per_unit = 4
    histogram = (
        df.groupBy(F.round(bins_per_unit * asinh(col(label_col) * 1e6)))
        .count()
        .collect()
    )
    if not histogram:
        raise ValueError("there are no rows to learn from")
    bins, counts = np.array(sorted(map(tuple, histogram))).T
    quartile_indices = np.searchsorted(
        np.cumsum(counts), np.array([0.25, 0.5, 0.75]) * counts.sum()
    )
    q1, median, q3 = np.sinh(bins[quartile_indices] / bins_per_unit) / 1e6
    return (
        float(median),
        float(max((q3 - q1) / 2, abs(median) / (4 * bins_per_unit))) or 1.0,
    )
