"""Tests for Spark ML pipeline stages and saved model manifests. All text data is synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from modelyard.models.kernels import KernelClassifier
from modelyard.models.learners import Task
from modelyard.models.persistence import (
    Fingerprint,
    ModelMismatchError,
    load_model,
    save_model,
)
from modelyard.models.stages import (
    DictionaryEncoder,
    LearnerEstimator,
    RareCodeCollapser,
    Standardizer,
    VectorPooler,
    WordIndexer,
)
from modelyard.operators.vocabulary import Texts
from modelyard.storage import Folder, materialize

NOTES = Texts(
    "id", {"note": "ids"}, filler="none", num_words=5, length=3, is_later=None
)


@pytest.fixture(scope="module")
def orders(spark):
    columns = [
        "id",
        "'town' || id % 3 AS town",
        "int(id % 7) AS code",
        "id % 50 AS price",
    ]
    df = spark.range(200).selectExpr(
        *columns, "int(price > 24) AS label", "IF(id % 2 = 0, 'zu ba', 'ba') AS note"
    )
    return materialize(df)


def small_stages():
    town_encoder = DictionaryEncoder(inputCols=["town"], outputCols=["place"])
    return [town_encoder, Standardizer(inputCols=["price"], outputCols=["z"])]


@pytest.fixture(scope="module")
def two_fits(spark, orders, tmp_path_factory):
    """Fit the same pipeline on all orders and on half of them, and return both saved model paths."""
    pipeline = Pipeline(stages=small_stages())
    root = tmp_path_factory.mktemp("fits")
    for name, train_df in {"all": orders, "half": orders.filter("price < 25")}.items():
        save_model(pipeline.fit(train_df), Folder(spark, str(root / name)), train_df)
    return root / "all", root / "half"


def test_pipeline_model_round_trips_all_stage_types(spark, orders, out):
    vectors = spark.createDataFrame(
        [(1, [0.1, 0.0]), (2, [0.0, 0.1])], "token_id int, vector array<float>"
    )
    stages = [
        *small_stages(),
        RareCodeCollapser(inputCols=["code"], minCount=29),
        WordIndexer(texts=NOTES),
        VectorPooler(vectors, texts=NOTES, dim=2, outputCol="pooled"),
        SQLTransformer(
            statement="SELECT *, pooled || array(float(z)) AS inputs FROM __THIS__"
        ),
        LearnerEstimator(
            learner=KernelClassifier(cost=4, dim=64),
            keyCol="id",
            inputCols=["inputs"],
            width=5,
        ),
    ]
    fitted = Pipeline(stages=stages).fit(orders)
    save_model(fitted, out, orders)
    rows = [(1, "town2", 3, 49, "Ba new zu"), (2, "city", 6, 0, None)]
    test_df = spark.createDataFrame(rows, orders.drop("label").columns)
    models = [fitted, load_model(out)]
    before, *after = (
        model.transform(test_df).orderBy("id").collect()
        for model in [*models, PipelineModel.load(out.root)]
    )
    assert after == [before] * 2
    assert [(row.place, row.code, row.ids, row.prediction) for row in before] == [
        (2, 3, [1, 2], 1),
        (-1, -1, [], 0),
    ]


def test_estimators_support_spark_ml_persistence_and_tuning(orders, out):
    estimator = LearnerEstimator(
        **LearnerEstimator.describing(KernelClassifier(), Task("id", ["z"], "label"))
    )
    Pipeline(stages=[small_stages()[1], estimator]).save(out.root)
    pipeline = Pipeline.load(out.root)
    candidates = [KernelClassifier(gamma=gamma, dim=32) for gamma in (1e-9, 1.0)]
    grid = (
        ParamGridBuilder().addGrid(pipeline.getStages()[1].learner, candidates).build()
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    tuner = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, seed=0
    )
    low_gamma_accuracy, high_gamma_accuracy = tuner.fit(orders).validationMetrics
    assert low_gamma_accuracy < 0.7 and high_gamma_accuracy > 0.9


def test_copied_model_loads_and_validates_training_data(
    spark, orders, two_fits, tmp_path
):
    copied_folder = Folder(
        spark, str(shutil.copytree(two_fits[0], tmp_path / "a deeper" / "copy"))
    )
    assert len(load_model(copied_folder, fitted_on=orders.repartition(3)).stages) == 2
    with pytest.raises(ModelMismatchError, match="was fitted on"):
        load_model(copied_folder, fitted_on=orders.replace("ba", "bo"))


@pytest.mark.parametrize("part", ["scaler", "dictionaries", "manifest.json"])
def test_load_model_rejects_missing_or_mismatched_artifact(two_fits, out, part):
    model_dir, other_dir = two_fits
    shutil.copytree(model_dir, out.root, ignore=shutil.ignore_patterns(f"*{part}*"))
    with pytest.raises(FileNotFoundError, match=part):
        load_model(out)
    (artifact,) = other_dir.rglob(part)
    (shutil.copytree if artifact.is_dir() else shutil.copy)(
        artifact, Path(out.root, artifact.relative_to(other_dir))
    )
    with pytest.raises(ModelMismatchError):
        load_model(out)


def test_fingerprint_is_sensitive_to_null_position_and_duplicate_rows(spark):
    datasets = [[(1, None)], [(None, 1)], [(1, None)] * 3, []]
    assert (
        len(
            {
                Fingerprint.of(spark.createDataFrame(rows, "a int, b int")).digest
                for rows in datasets
            }
        )
        == 4
    )
