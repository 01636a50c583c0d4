"""Gradient-boosted trees and shared utilities for tree models trained on the full dataset.

Spark ML grows trees level by level and enforces a minimum size on child nodes rather than on the parent. A leaf
limit is therefore expressed as a maximum depth, and ``min_split`` rows per parent as half that number per child.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, when

from modelyard.functions.arrays import class_probability
from modelyard.models.binned import (
    Tree,
    to_matrix,
    compute_bin_edges,
    pad_bin_edges,
    compute_quantile_edges,
    bin_sample_fraction,
    prepare_tree_inputs,
)
from modelyard.models.binned_boosting import (
    boost,
    boost_by_round,
    is_long,
    save_as_spark_model,
)
from modelyard.models.learners import ParamGrid, Task
from modelyard.models.persistence import load_pipeline
from modelyard.operators.partitioning import deal, partitions_for
from modelyard.operators.reshaping import to_named_columns, union_rows
from modelyard.session import run_concurrently, spark_ml_tree_rows
from modelyard.storage import Folder, materialize, create_small_table

# Up to this row count, Spark ML is faster because each Python pass has a higher startup overhead.
_SPARK_ML_MAX_ROWS = 1_000_000
# Smaller datasets often have tied splits, and Spark ML's tie-breaking can't be reproduced outside it.
_SMALL_DATASET_ROWS = 50_000
_TEMP_COLUMNS = ("_prediction", "_probability", "_raw")
# The subset of Spark ML's persisted schema that describes an ensemble's nodes.
_SAVED_NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, rawCount: long,
    leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def with_lazy_tree_wrappers(estimator_type: type, model_type: type) -> type:
    """Return an estimator subclass whose models create their Python tree wrappers lazily.

    PySpark's parameter discovery evaluates the cached property ``trees``, which takes as long as fitting when there
    are hundreds of trees. A plain property is skipped.
    """

    class Model(model_type):
        trees = property(lambda self: super(Model, self).trees)

    class LeanEstimator(estimator_type):
        def _create_model(self, java_model: object) -> Model:
            return Model(java_model)

    return LeanEstimator


_BoostedClassifier = with_lazy_tree_wrappers(GBTClassifier, GBTClassificationModel)


@dataclass(frozen=True)
class TrainingRows:
    """A task's training data, partitioned and materialized once for reuse across Spark ML fits."""

    table: DataFrame

    @classmethod
    def lay_out(
        cls,
        df: DataFrame,
        n_rows: int,
        task: Task,
        subsets: Sequence[Column],
        classifies: bool,
        fits: int,
        trees: int,
    ) -> TrainingRows:
        """Partition ``n_rows`` rows for ``fits`` concurrent fits, each training up to ``trees`` trees at once."""
        if not n_rows:
            raise ValueError("there are no rows to learn from")
        # Declaring both classes saves Spark ML a scan and yields two probabilities even if one class is absent.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}} if classifies else {}
        train_df = df.select(
            task.key,
            task.vector().alias("_features"),
            col(task.label).cast("double").alias("_label", metadata=metadata),
            array(*(subset.cast("double") for subset in subsets or [lit(1)])).alias(
                "_counts"
            ),
        )
        # Each partition sends a histogram per node, so use fewer partitions when concurrent fits saturate the cores.
        n_cells = n_rows * (7 + task.matrix().width + trees)
        # Spark ML generates random numbers per partition, so reproducibility requires deterministic partitioning.
        return cls(
            materialize(
                deal(
                    train_df,
                    task.key,
                    partitions_for(4 * n_cells // fits, held=n_cells),
                )
            )
        )

    def fit(
        self, estimator: Estimator, subset: int, positive_weight: float = 1.0
    ) -> Transformer:
        estimator = (
            estimator.setFeaturesCol("_features")
            .setLabelCol("_label")
            .setWeightCol("_weight")
        )
        # Copying drops the training summary, which would serialize the session into every scoring task.
        return estimator.fit(self.weighted(subset, positive_weight)).copy()

    def weighted(self, subset: int, positive_weight: float) -> DataFrame:
        """Return a subset's rows with their sample weights in ``_weight``."""
        weight = col("_counts")[subset] * when(
            col("_label") == 1, positive_weight
        ).otherwise(1.0)
        return self.table.withColumn("_weight", weight).filter("_weight > 0")


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted binary classifier. Rounds and depth bound the model size, regardless of dataset size."""

    rounds: int
    depth: int
    rate: float
    min_split: int = 2
    row_share: float = 1.0
    feature_share: float = 1.0
    positive_weight: float = 1.0
    bins: int = 32
    seed: int = 0

    def fit(
        self,
        df: DataFrame,
        task: Task,
        subsets: Sequence[Column] = (),
        grid: ParamGrid = (),
    ) -> TreeModelSet:
        """Concurrently fit one model for each combination of grid parameters and subset."""
        learners = [replace(self, **params) for params in grid or [{}]]
        members = [
            (learner, subset)
            for learner in learners
            for subset in range(len(subsets) or 1)
        ]
        spark, n_rows = df.sparkSession, df.count()
        if n_rows * len(members) > spark_ml_tree_rows(spark, _SPARK_ML_MAX_ROWS):
            inputs = prepare_tree_inputs(df, task, subsets, self.seed)
            fits = []
            for binning, group in groupby(
                members, key=lambda member: (member[0].bins, member[0].positive_weight)
            ):
                edges, group = compute_bin_edges(inputs, n_rows, *binning), list(group)
                trained = zip(group, boost(inputs, edges, group))
                fits += [
                    partial(learner._as_spark_model, spark, trees, edges)
                    for (learner, _), trees in trained
                ]
        else:
            rows = TrainingRows.lay_out(
                df, n_rows, task, subsets, classifies=True, fits=len(members), trees=1
            )
            fits = [
                partial(learner._fit_subset, rows, subset)
                for learner, subset in members
            ]
        return TreeModelSet.of(task, run_concurrently(spark, fits))

    @contextmanager
    def growing(
        self, df: DataFrame, task: Task, initial_rounds: int
    ) -> Iterator[Callable[[int], TreeModelSet]]:
        """Yield a function that trains to at least a given number of rounds. Call it with increasing round counts.

        On large datasets, each call resumes from the previous one. Spark ML must retrain from scratch, so it fits
        either ``initial_rounds`` or all rounds.
        """
        spark, n_rows = df.sparkSession, df.count()
        if n_rows <= spark_ml_tree_rows(spark, _SPARK_ML_MAX_ROWS):
            yield lambda n: replace(
                self, rounds=initial_rounds if n <= initial_rounds else self.rounds
            ).fit(df, task)
            return
        inputs = prepare_tree_inputs(df, task, (), self.seed)
        trees = []
        edges = compute_bin_edges(inputs, n_rows, self.bins, self.positive_weight)

        def train_to_round(rounds: int) -> TreeModelSet:
            trees.extend(
                tree for (tree,) in islice(round_iterator, max(0, rounds - len(trees)))
            )
            return TreeModelSet.of(
                task,
                [replace(self, rounds=len(trees))._as_spark_model(spark, trees, edges)],
            )

        with closing(boost_by_round(inputs, edges, [(self, 0)])) as round_iterator:
            yield train_to_round

    def _fit_subset(self, rows: TrainingRows, subset: int) -> Transformer:
        """Fit a Spark ML model on one subset.

        Without subsampling, the bin edges determine the model, so it can be trained without a job per tree level.
        That path picks the first of two equivalent splits, whereas Spark ML's choice depends on rounding error.
        """
        if is_long(self) and self.row_share == self.feature_share == 1:
            df = rows.weighted(subset, self.positive_weight).withColumn(
                "inputs", vector_to_array("_features")
            )
            n_rows, weight_sum = df.agg(count("*"), F.sum("_weight")).first()
            if n_rows > _SMALL_DATASET_ROWS:
                edges = _find_spark_ml_splits(
                    df.select("inputs", "_weight"),
                    n_rows,
                    weight_sum,
                    self.bins,
                    self.seed,
                )
                inputs = df.selectExpr(
                    "inputs", "_label AS label", f"array(_counts[{subset}]) AS counts"
                )
                (trees,) = boost(
                    inputs, edges, [(replace(self, bins=edges.shape[1]), 0)]
                )
                return self._as_spark_model(df.sparkSession, trees, edges)
        return rows.fit(self.estimator(), subset, self.positive_weight)

    def _as_spark_model(
        self, spark: SparkSession, trees: Sequence[Tree], edges: np.ndarray
    ) -> Transformer:
        folder = Folder.for_job(spark, "boosted_trees")
        save_as_spark_model(trees, self, edges, folder)
        return GBTClassificationModel.load(folder.root).setFeaturesCol("_features")

    def estimator(self) -> Estimator:
        """Build a Spark ML estimator with these hyperparameters."""
        return _BoostedClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            minInstancesPerNode=math.ceil(self.min_split / 2),
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            maxBins=self.bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class TreeModelSet:
    """A collection of fitted gradient-boosted tree models."""

    task: Task
    models: Sequence[Transformer]

    @classmethod
    def of(cls, task: Task, models: Sequence[Transformer]) -> TreeModelSet:
        """Wrap newly fitted models, renaming their output columns to avoid collisions with input columns."""
        for model in models:
            model.setPredictionCol("_prediction").setProbabilityCol(
                "_probability"
            ).setRawPredictionCol("_raw")
        return cls(task, models)

    def predict(
        self, df: DataFrame, output: str, member: Column | None = None
    ) -> DataFrame:
        return self._by_member(df, output, col("_prediction").cast("int"), member)

    def probability(
        self, df: DataFrame, output: str, member: Column | None = None
    ) -> DataFrame:
        """Like :meth:`predict`, but output the probability of class 1."""
        return self._by_member(df, output, class_probability("_probability"), member)

    def predict_all(self, df: DataFrame, output: str) -> DataFrame:
        names = [f"_member{index}" for index in range(len(self.models))]
        for name, model in zip(names, self.models):
            df = self._apply(model, df, name, col("_prediction").cast("int"))
        return df.withColumn(output, array(*names)).drop(*names)

    def only(self, index: int) -> TreeModelSet:
        return replace(self, models=[self.models[index]])

    def save(self, folder: Folder) -> None:
        PipelineModel(list(self.models)).save(folder.root)

    @classmethod
    def load(cls, folder: Folder, task: Task) -> TreeModelSet:
        return cls(task, load_pipeline(folder).stages)

    def _apply(
        self, model: Transformer, df: DataFrame, output: str, result: Column
    ) -> DataFrame:
        scored = model.transform(df.withColumn("_features", self.task.vector()))
        return scored.withColumn(output, result).drop("_features", *_TEMP_COLUMNS)

    def _by_member(
        self, df: DataFrame, output: str, result: Column, member: Column | None
    ) -> DataFrame:
        if member is None:
            return self._apply(self.models[0], df, output, result)
        scorers = [
            partial(self._apply, model, output=output, result=result)
            for model in self.models
        ]
        return score_by_member(df, member, scorers)


def score_by_member(
    df: DataFrame, member: Column, scorers: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply scorer ``k`` to rows whose ``member`` is ``k``, in separate jobs so that no task loads every model."""

    def score(index: int) -> DataFrame:
        return materialize(scorers[index](df.filter(member == index)))

    return union_rows(
        run_concurrently(
            df.sparkSession, [partial(score, index) for index in range(len(scorers))]
        )
    )


def truncate_boosted_model(
    model: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """Return a model with only the first ``rounds`` trees. Only Spark's JVM API exposes this constructor."""
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees = java_model.trees()[:rounds]
    weights = java_model.treeWeights()[:rounds]
    truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java_model.uid(), trees, weights
    )
    return model._copyValues(type(model)(truncated))


def _find_spark_ml_splits(
    df: DataFrame, n_rows: int, weight_sum: float, bins: int, seed: int
) -> np.ndarray:
    """Reproduce Spark ML's bin edges for ``n_rows`` rows of ``inputs`` whose ``_weight`` sums to ``weight_sum``.

    Only the JVM API reproduces Spark ML's sample. Any shortfall from the expected sample weight goes to the value 0.
    """
    spark = df.sparkSession
    fraction = bin_sample_fraction(n_rows, bins)
    jrdd = df._jdf.rdd().sample(
        False,
        fraction,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt(),
    )
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(jrdd, df._jdf.schema()), spark
    ).toArrow()
    edges, expected_weight = [], fraction * weight_sum
    for column in to_matrix(sample["inputs"]).T:
        values = column[column != 0]
        weights = sample["_weight"].to_numpy()[column != 0]
        if (zero_weight := expected_weight - weights.sum()) > 1e-12 * expected_weight:
            values = np.append(values, 0)
            weights = np.append(weights, zero_weight)
        edges.append(compute_quantile_edges(values, weights, bins, expected_weight))
    return pad_bin_edges(edges, bins)


def read_nodes(folder: Folder, name: str = "stages/*/data") -> DataFrame:
    """Read the nodes of saved trees, numbered within each tree from the root down and left to right.

    Leaf nodes have ``feature`` -1. For classification trees, ``sums`` holds the weighted class counts.
    """
    columns = {
        "tree": "treeID",
        "node": "nodeData.id",
        "feature": "nodeData.split.featureIndex",
        "threshold": get("nodeData.split.leftCategoriesOrThreshold", 0),
        "left": "nodeData.leftChild",
        "right": "nodeData.rightChild",
        "prediction": "nodeData.prediction",
        "sums": "nodeData.impurityStats",
        "rows": "nodeData.rawCount",
    }
    return folder.read(name, _SAVED_NODE_SCHEMA).select(*to_named_columns(columns))


def feature_importance(folder: Folder, features: Sequence[str]) -> DataFrame:
    """Count the saved trees' splits per ``feature``: ``n_splits``, its ``share`` and its ascending rank ``place``."""
    split_counts = dict(read_nodes(folder).groupBy("feature").count().collect())
    ranking = sorted(
        (split_counts.get(index, 0), name) for index, name in enumerate(features)
    )
    total = sum(n_splits for n_splits, _ in ranking)
    rows = [
        {
            "feature": name,
            "n_splits": n_splits,
            "share": n_splits / total if total else None,
            "place": rank,
        }
        for rank, (n_splits, name) in enumerate(ranking, start=1)
    ]
    return create_small_table(
        folder.spark, rows, "feature string, n_splits long, share double, place int"
    )
