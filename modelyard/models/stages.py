"""``pyspark.ml`` estimators and models that wrap the library's operators and learners.

They can be combined with built-in Spark stages in a ``Pipeline``, and are saved and loaded with it. Fitted state is
stored as tables alongside the stage metadata, so a dictionary or forest never has to fit in one process's memory.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasOutputCols,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelyard.models.forests import Forest, ForestModelSet
from modelyard.models.kernels import KernelClassifier, KernelModelSet, KernelRegression
from modelyard.models.learners import ModelSet, Learner, Task
from modelyard.models.persistence import write_metadata
from modelyard.models.trees import BoostedTrees, TreeModelSet
from modelyard.operators.embeddings import pool_texts
from modelyard.operators.encoding import Dictionary, FrequentCodes
from modelyard.operators.matrices import Matrix
from modelyard.operators.scaling import Scaler
from modelyard.operators.vocabulary import Texts, Vocabulary
from modelyard.storage import Folder

_LEARNER_REGISTRY = {
    "Forest": (Forest, ForestModelSet),
    "BoostedTrees": (BoostedTrees, TreeModelSet),
    "KernelClassifier": (KernelClassifier, KernelModelSet),
    "KernelRegression": (KernelRegression, KernelModelSet),
}


class Stage(Params, DefaultParamsReadable, MLWritable):
    """Base class for stages that take their parameters as keyword arguments and persist them."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def write(self) -> MLWriter:
        return _StageWriter(self)


class StatelessStage(Stage, Transformer):
    """A stage with no fitted state. Subclasses implement ``_transform``."""


class FittedStage(Stage, Model):
    """A stage with fitted ``state``, which is saved alongside its parameters."""

    def __init__(self, state: Any = None, **params: Any) -> None:
        super().__init__(**params)
        self.state = state

    @classmethod
    def read(cls) -> _FittedStageReader:
        return _FittedStageReader(cls)

    @abstractmethod
    def save_state(self, folder: Folder) -> None:
        """Write the state to the stage's folder."""

    @abstractmethod
    def load_state(self, folder: Folder) -> Any:
        """Read the state from the stage's folder. Called after the parameters have been restored."""


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        folder = Folder(self.sparkSession, path)
        explicit_params = {
            param.name: stage.getOrDefault(param)
            for param in stage.params
            if stage.isSet(param)
        }
        write_metadata(stage, explicit_params, folder)
        if isinstance(stage, FittedStage):
            stage.save_state(folder)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.state = stage.load_state(Folder(self.sparkSession, path))
        return stage


def fit_transform_stages(
    stages: Sequence[Estimator | Transformer], df: DataFrame, train_filter: Column
) -> tuple[list[Transformer], DataFrame]:
    """Fit stages on the rows matching ``train_filter`` and transform all rows, applying each stage only once."""
    fitted_stages = []
    for stage in stages:
        fitted_stages.append(
            stage.fit(df.filter(train_filter))
            if isinstance(stage, Estimator)
            else stage
        )
        df = fitted_stages[-1].transform(df)
    return fitted_stages, df


class _DictionaryParams(HasInputCols, HasOutputCols):
    nullIsValue = Param(
        Params._dummy(),
        "nullIsValue",
        "inputs whose null gets a code",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(nullIsValue=[])


class DictionaryEncoder(Stage, _DictionaryParams, Estimator):
    """Fits a dictionary encoding for columns of the same type, assigning consecutive codes in value order."""

    def _fit(self, dataset: DataFrame) -> DictionaryModel:
        dictionary = Dictionary.fit(
            dataset, self.getInputCols(), self.getOrDefault(self.nullIsValue)
        )
        return self._copyValues(DictionaryModel(dictionary))


class DictionaryModel(FittedStage, _DictionaryParams):
    """Adds an encoded column for each input. Values not seen during training are encoded as -1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for input_col, output_col in zip(
            self.getInputCols(), self.getOutputCols(), strict=True
        ):
            dataset = self.state.encode(dataset, input_col, output_col)
        return dataset

    def save_state(self, folder: Folder) -> None:
        folder.write("dictionaries", self.state.table)

    def load_state(self, folder: Folder) -> Dictionary:
        return Dictionary.from_table(folder.read("dictionaries"))


class _RareCodeParams(HasInputCols):
    minCount = Param(
        Params._dummy(),
        "minCount",
        "how often a code must occur to stay",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(minCount=2)


class RareCodeCollapser(Stage, _RareCodeParams, Estimator):
    """Finds the integer codes that occur at least ``minCount`` times."""

    def _fit(self, dataset: DataFrame) -> RareCodeModel:
        codes = FrequentCodes.fit(
            dataset, self.getInputCols(), self.getOrDefault(self.minCount)
        )
        return self._copyValues(RareCodeModel(codes))


class RareCodeModel(FittedStage, _RareCodeParams):
    """Replaces rare, unseen and missing codes with -1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.collapse_rare(dataset, self.getInputCols())

    def save_state(self, folder: Folder) -> None:
        folder.write("frequent_codes", self.state.table)

    def load_state(self, folder: Folder) -> FrequentCodes:
        return FrequentCodes.from_table(folder.read("frequent_codes"))


class Standardizer(Stage, HasInputCols, HasOutputCols, Estimator):
    """Computes the mean and population standard deviation of each input column."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return self._copyValues(
            StandardizerModel(Scaler.fit(dataset, self.getInputCols()))
        )


class StandardizerModel(FittedStage, HasInputCols, HasOutputCols):
    """Standardizes each input using the training statistics. Constant columns map to 0, and nulls are preserved."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_pairs = zip(self.getInputCols(), self.getOutputCols(), strict=True)
        return dataset.withColumns(
            {
                output_col: self.state.scaled(input_col)
                for input_col, output_col in col_pairs
            }
        )

    def save_state(self, folder: Folder) -> None:
        folder.write("scaler", self.state.to_table(folder.spark))

    def load_state(self, folder: Folder) -> Scaler:
        return Scaler.from_table(folder.read("scaler"))


def as_settings(value: Any) -> dict:
    """Convert a settings dataclass to a JSON-serializable dict."""
    return (
        {"kind": type(value).__name__, "settings": asdict(value)}
        if is_dataclass(value)
        else dict(value)
    )


class _HasTexts(Params):
    texts = Param(
        Params._dummy(),
        "texts",
        "the Texts that say which columns are read, and how",
        as_settings,
    )

    def getTexts(self) -> Texts:
        return Texts(**self.getOrDefault(self.texts)["settings"])


class WordIndexer(Stage, _HasTexts, Estimator):
    """Fits a vocabulary with token IDs ordered by word frequency."""

    def _fit(self, dataset: DataFrame) -> VocabularyModel:
        return self._copyValues(
            VocabularyModel(Vocabulary.fit(dataset, self.getTexts()))
        )


class VocabularyModel(FittedStage, _HasTexts):
    """Adds the token IDs for each text column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.encode(dataset)

    def save_state(self, folder: Folder) -> None:
        folder.write("vocabulary", self.state.table)

    def load_state(self, folder: Folder) -> Vocabulary:
        return Vocabulary.from_table(
            folder.read("vocabulary", "word string, token_id int"), self.getTexts()
        )


class VectorPooler(FittedStage, _HasTexts, HasOutputCol):
    """Adds max- and mean-pooled word embeddings for each text. ``state`` is a table of ``token_id`` and ``vector``."""

    dim = Param(
        Params._dummy(), "dim", "the length of a word's vector", TypeConverters.toInt
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pooled_df, pooled_features = pool_texts(
            dataset, self.getTexts(), self.state, self.getOrDefault(self.dim)
        )
        return pooled_df.select(
            *dataset.columns, pooled_features.to_column().alias(self.getOutputCol())
        )

    def save_state(self, folder: Folder) -> None:
        folder.write("vectors", self.state)

    def load_state(self, folder: Folder) -> DataFrame:
        return folder.read("vectors", "token_id int, vector array<float>")


class HasFeatures(HasInputCols):
    """Mixin for a learner's row key and features: either scalar columns or one array column of length ``width``."""

    keyCol = Param(
        Params._dummy(), "keyCol", "a column that is unique", TypeConverters.toString
    )
    width = Param(
        Params._dummy(),
        "width",
        "the length of the input, if that is one array",
        TypeConverters.toInt,
    )
    divisor = Param(
        Params._dummy(),
        "divisor",
        "by what that array's values are divided",
        TypeConverters.toFloat,
    )

    def getFeatures(self) -> Sequence[str] | Matrix:
        features = self.getInputCols()
        if self.isSet(self.width):
            features = Matrix.of_array(*features, self.getOrDefault(self.width))
            if self.isSet(self.divisor):
                divisor = self.getOrDefault(self.divisor)
                features = features.then(lambda block: block / divisor)
        return features


class _LearnerParams(HasFeatures, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    learner = Param(
        Params._dummy(),
        "learner",
        "a forest, boosted trees or a kernel machine",
        as_settings,
    )

    @staticmethod
    def describing(learner: Learner, task: Task) -> dict[str, Any]:
        """Build the stage parameters for a learner and a task whose features are column names."""
        return {
            "learner": learner,
            "keyCol": task.key,
            "inputCols": list(task.features),
            "labelCol": task.label,
        }

    def getTask(self) -> Task:
        return Task(
            self.getOrDefault(self.keyCol), self.getFeatures(), self.getLabelCol()
        )

    def _types(self) -> tuple[type, type]:
        return _LEARNER_REGISTRY[self.getOrDefault(self.learner)["kind"]]


class LearnerEstimator(Stage, _LearnerParams, Estimator):
    """Fits any of the library's learners on the rows with a non-null label."""

    def _fit(self, dataset: DataFrame) -> LearnerModel:
        learner = self._types()[0](**self.getOrDefault(self.learner)["settings"])
        labelled_df = dataset.filter(col(self.getLabelCol()).isNotNull())
        return self._copyValues(LearnerModel(learner.fit(labelled_df, self.getTask())))


class LearnerModel(FittedStage, _LearnerParams):
    """Adds the prediction as a double, matching Spark's built-in models.

    If ``probabilityCol`` is set (tree models only), adds the probability of class 1 instead.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isSet(self.probabilityCol):
            return self.state.probability(dataset, self.getProbabilityCol())
        output_col = self.getPredictionCol()
        return self.state.predict(dataset, output_col).withColumn(
            output_col, col(output_col).cast("double")
        )

    def save_state(self, folder: Folder) -> None:
        self.state.save(folder.child("fitted"))

    def load_state(self, folder: Folder) -> ModelSet:
        return self._types()[1].load(folder.child("fitted"), self.getTask())
