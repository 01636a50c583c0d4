"""Common learner interfaces, so that cross-validation, tuning and bagging work with any learner."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from modelyard.operators.matrices import Matrix
from modelyard.storage import Folder

ParamGrid = Sequence[Mapping[str, Any]]


@dataclass(frozen=True)
class Task:
    """A supervised learning task, defined by a unique row key, non-null features and a label."""

    key: str
    features: Sequence[str] | Matrix
    label: str

    def matrix(self) -> Matrix:
        """Return the features as a ``Matrix`` for use with NumPy."""
        return (
            self.features
            if isinstance(self.features, Matrix)
            else Matrix.of_columns(self.features)
        )

    def vector(self) -> Column:
        """Return the features as a Spark ML vector column."""
        if isinstance(self.features, Matrix):
            return array_to_vector(self.features.to_column("double"))
        return array_to_vector(assemble_features(self.features))


def assemble_features(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return array(*(col(name).cast("double") for name in columns))


class ModelSet(Protocol):
    """Fitted models for one task, indexed from 0."""

    def predict(
        self, df: DataFrame, output: str, model_index: Column | None = None
    ) -> DataFrame:
        """Add each row's prediction from the model selected by ``model_index``, defaulting to the first model."""

    def predict_all(self, df: DataFrame, output: str) -> DataFrame:
        """Add an array column with every model's prediction."""

    def only(self, model_index: int) -> ModelSet:
        """Return a model set containing only the model at ``model_index``."""

    def save(self, folder: Folder) -> None:
        """Save the models to a new folder. Use the class's ``load`` method to restore them."""


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    def fit(
        self,
        df: DataFrame,
        task: Task,
        subsets: Sequence[Column] = (),
        grid: ParamGrid = (),
    ) -> ModelSet:
        """Fit one model per ``grid`` entry and subset, ordered by grid entry and then by subset.

        A subset is a sample weight column or a boolean condition; by default every row has weight 1.
        Each grid entry overrides some of the hyperparameters.
        """
