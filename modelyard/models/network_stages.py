"""Dense networks and convolution filters as ``pyspark.ml`` stages.

Checkpoints allow training to resume, but contain only the trainable layers. A pipeline of these stages also includes
preprocessing, so it can score raw rows anywhere, and its manifest links the filters to the layers that consume them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasProbabilityCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from modelyard.models.epochs import Schedule, train_network
from modelyard.models.networks import Network
from modelyard.models.stages import FittedStage, HasFeatures, Stage, as_settings
from modelyard.models.tensors import TENSOR_SCHEMA, tensors_to_rows, rows_to_tensors
from modelyard.operators.images import FilterBank, pixel_matrix
from modelyard.operators.matrices import Matrix
from modelyard.operators.sampling import FIT
from modelyard.storage import Folder, create_small_table

PIPELINE_DIR = "pipeline"
"""Directory where a job publishes its network pipeline, alongside the checkpoints."""


class ImageFilters(FittedStage, HasInputCol, HasOutputCol):
    """Applies the filter bank in ``state`` to pixels scaled to [-1, 1]. Invalid images produce NaN responses."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        responses = self.state.features(pixel_matrix(self.getInputCol(), signed=True))
        return dataset.withColumn(self.getOutputCol(), responses.to_column("double"))

    def save_state(self, folder: Folder) -> None:
        tensors = {}
        for i, (weights, bias) in enumerate(self.state.stages):
            tensors |= {f"weights{i}": weights, f"bias{i}": bias}
        _write_tensors(tensors, folder)

    def load_state(self, folder: Folder) -> FilterBank:
        tensors = _read_tensors(folder)
        return FilterBank(
            [
                (tensors[f"weights{i}"], tensors[f"bias{i}"])
                for i in range(len(tensors) // 2)
            ]
        )


class _NetworkParams(HasFeatures, HasProbabilityCol):
    def getMatrix(self) -> Matrix:
        features = self.getFeatures()
        return features if isinstance(features, Matrix) else Matrix.of_columns(features)


class NetworkEstimator(Stage, _NetworkParams, Estimator):
    """Trains a dense network for each label on rows where ``split`` is ``'fit'``, or all rows if the column is absent.

    Selects the epoch with the lowest loss on the ``'valid'`` rows, or the last epoch if there are no validation rows.
    """

    schedule = Param(
        Params._dummy(),
        "schedule",
        "the Schedule with the network's shape and epochs",
        as_settings,
    )
    labelCols = Param(
        Params._dummy(),
        "labelCols",
        "columns of classes, counted from 0",
        TypeConverters.toListString,
    )
    checkpointDir = Param(
        Params._dummy(),
        "checkpointDir",
        "where a stopped fit resumes from",
        TypeConverters.toString,
    )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        # Checkpoint every epoch, since any of them may turn out to be the best.
        schedule = Schedule(
            **self.getOrDefault(self.schedule)["settings"] | {"checkpoint_every": 1}
        )
        checkpoint_dir = (
            self.getOrDefault(self.checkpointDir)
            if self.isSet(self.checkpointDir)
            else None
        )
        folder = Folder.for_job(dataset.sparkSession, "network", checkpoint_dir)
        split_df = (
            dataset
            if "split" in dataset.columns
            else dataset.withColumn("split", lit(FIT))
        )
        key_col = self.getOrDefault(self.keyCol)
        label_cols = self.getOrDefault(self.labelCols)
        result = train_network(
            split_df, key_col, self.getMatrix(), label_cols, schedule, folder
        )
        has_validation = result.history[-1]["valid_loss"] is not None
        return self._copyValues(
            NetworkModel(
                result.best_network(folder) if has_validation else result.network
            )
        )


class NetworkModel(FittedStage, _NetworkParams):
    """Adds an array column with the class probabilities of all labels, concatenated in label order."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = self.state.class_probabilities(self.getMatrix())
        return dataset.withColumn(
            self.getProbabilityCol(), probabilities.to_column("double")
        )

    def save_state(self, folder: Folder) -> None:
        _write_tensors(vars(self.state), folder)

    def load_state(self, folder: Folder) -> Network:
        return Network.from_tensors(_read_tensors(folder))


def _write_tensors(tensors: Mapping[str, ArrayLike], folder: Folder) -> None:
    folder.write(
        "tensors",
        create_small_table(folder.spark, tensors_to_rows(tensors), TENSOR_SCHEMA),
    )


def _read_tensors(folder: Folder) -> dict[str, np.ndarray]:
    return rows_to_tensors(folder.read("tensors", TENSOR_SCHEMA).toArrow().to_pylist())
