"""Handwritten digit classifiers. Only complete images are used for training and prediction."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from modelyard.functions.arrays import MAX_PIXEL_VALUE, argmax, rank_classes
from modelyard.models.epochs import HISTORY_SCHEMA, Schedule, train_network
from modelyard.models.kernels import KernelClassifier
from modelyard.models.network_stages import PIPELINE_DIR, ImageFilters, NetworkModel
from modelyard.models.networks import Network, softmax
from modelyard.models.persistence import load_model, publish_model, save_model
from modelyard.models.selection import fit_folds, out_of_fold
from modelyard.models.stages import LearnerEstimator, LearnerModel, StatelessStage
from modelyard.operators.images import (
    NUM_PIXELS,
    FilterBank,
    is_complete_image,
    pixel_matrix,
)
from modelyard.operators.joins import update_columns_by_key
from modelyard.operators.metrics import accuracy, multiclass_metrics
from modelyard.operators.ordering import add_row_number
from modelyard.operators.reshaping import union_rows
from modelyard.operators.sampling import FIT, TEST, fold_expr, random_split_expr
from modelyard.plans.digits.features import (
    NUM_CLASSES,
    build_filter_bank,
    is_labelled,
    read_images,
    read_network,
)
from modelyard.plans.digits.ingest import ingest_digits
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.pixel_files import HEADER_MAPPING
from modelyard.sources.submissions import write_predictions
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder, materialize, create_small_table

KERNEL = KernelClassifier(cost=1, dim=1024, classes=NUM_CLASSES)
FILTERS = (20, 50)
TWO_EPOCH_SCHEDULE = Schedule(hidden=(), epochs=2, iterations=10, classes=NUM_CLASSES)

_SUBMISSION_COLUMNS = {"ImageId": "image_no", "Label": "predicted"}
_PIXEL_TASK_PARAMS = {
    "keyCol": "image_id",
    "inputCols": ["pixels"],
    "width": NUM_PIXELS,
    "divisor": MAX_PIXEL_VALUE,
    "labelCol": "digit",
}


class WholeImages(StatelessStage):
    """Pipeline stage that filters out incomplete images."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.filter(is_complete_image("pixels"))


def digit_kernel_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    kernel: KernelClassifier = KERNEL,
    folds: int = 2,
) -> DataFrame:
    """Cross-validate a ten-class kernel classifier on the pixels, and score the test images with a fit on all folds."""
    out = Folder.for_job(spark, "digit_kernel_classifier", out_dir)
    images = read_images(spark, data_dir)
    examples = images.filter(is_complete_image("pixels") & is_labelled())
    fold = fold_expr(examples, folds, "image_id", "digit")
    df = read_images(spark, data_dir, spread=True).filter(
        is_complete_image("pixels") & (col("is_test") | is_labelled())
    )
    df = df.withColumn("fold", when(~col("is_test"), fold))
    fold_models = fit_folds(
        df,
        LearnerEstimator(**_PIXEL_TASK_PARAMS).getTask(),
        kernel,
        folds,
        also_all=True,
    )
    df = fold_models.predict(df, "predicted", out_of_fold(folds))
    predictions = out.write(
        "predictions", df.select("image_id", "is_test", "fold", "predicted", "digit")
    )
    fold_accuracy = (
        train_rows(predictions)
        .groupBy("fold")
        .agg(accuracy("digit", "predicted").alias("accuracy"))
    )
    write_tasks = [
        lambda: _save_classifier(
            LearnerModel(fold_models.only(folds), learner=kernel, **_PIXEL_TASK_PARAMS),
            examples,
            out,
        ),
        lambda: out.write("broken_images", images.filter(~is_complete_image("pixels"))),
        lambda: out.write("fold_accuracy", fold_accuracy),
        lambda: _write_submission(images, predictions, out),
    ]
    run_concurrently(spark, write_tasks)
    return predictions.drop("digit")


def digit_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score complete test images with a kernel classifier's ``model`` folder, without reading training images."""
    images = unlabelled_rows(read_images(spark, data_dir, spread=True))
    scored_df = _predict_with_saved_model(images, Folder(spark, model_dir))
    out = Folder.for_job(spark, "digit_scoring", out_dir)
    predictions = out.write(
        "predictions", scored_df.select("image_id", "is_test", "predicted")
    )
    _write_submission(images, predictions, out)
    return predictions.drop("is_test")


def digit_files_to_submission(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
    kernel: KernelClassifier = KERNEL,
) -> DataFrame:
    """Load pixel CSV files, fit and save the kernel classifier, and score all images with the saved model.

    Returns one row per input line. Rows that are not ``accepted`` have a null ID, digit and prediction. Rejected
    test rows remain in the submission with an empty label.
    """
    out = Folder.for_job(spark, "digit_files_to_submission", out_dir)
    ingest_digits(spark, train_path, test_path, out_dir=out.root, headings=headings)
    images = out.read("digit_images.parquet")
    examples = images.filter(is_labelled())
    _save_classifier(
        LearnerEstimator(learner=kernel, **_PIXEL_TASK_PARAMS).fit(examples),
        examples,
        out,
    )
    combined_df = union_rows(
        [
            _predict_with_saved_model(images, out.child("model")),
            out.read("rejected_lines"),
        ]
    )
    is_accepted = col("reason").isNull().alias("accepted")
    predictions = out.write(
        "predictions",
        combined_df.select(
            "is_test", "row_no", is_accepted, "image_id", "digit", "predicted"
        ),
    )
    write_predictions(
        unlabelled_rows(predictions),
        out.path("submission"),
        _SUBMISSION_COLUMNS | {"ImageId": "row_no"},
    )
    return predictions


def _save_classifier(
    classifier: LearnerModel, examples: DataFrame, out: Folder
) -> None:
    train_df = examples.select("image_id", "digit", "pixels")
    save_model(PipelineModel([WholeImages(), classifier]), out.child("model"), train_df)


def _predict_with_saved_model(images: DataFrame, model_folder: Folder) -> DataFrame:
    return (
        load_model(model_folder)
        .transform(images)
        .withColumn("predicted", col("prediction").cast("int"))
    )


def digit_network_training(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    schedule: Schedule = TWO_EPOCH_SCHEDULE,
) -> DataFrame:
    """Train a ten-class head on two frozen convolution stages, and score the images with the best epoch's weights.

    Each epoch is validated on a random 10% holdout of the labelled images and checkpointed. The best checkpoint is
    published with the filters for use by ``digit_network_scoring``.
    To resume an interrupted run from its last checkpoint, pass its ``model`` folder as ``model_dir``.
    """
    out = Folder.for_job(spark, "digit_network_training", out_dir)
    images = read_images(spark, data_dir)
    model_folder = out.child("model", instead=model_dir)
    labelled_ids = materialize(
        images.filter(is_complete_image("pixels") & is_labelled()).select("image_id")
    )
    split = when(col("is_test"), TEST).otherwise(
        random_split_expr(labelled_ids, 0.9, "image_id", schedule.seed)
    )
    is_usable = is_complete_image("pixels") & (col("is_test") | is_labelled())

    filters = FilterBank.random(FILTERS, seed=schedule.seed)
    features = filters.features(pixel_matrix("pixels", signed=True))
    examples = images.filter(is_usable).withColumn("split", split)
    training = train_network(
        examples, "image_id", features, ["digit"], schedule, model_folder
    )
    best_network = training.best_network(model_folder)
    _publish_network(
        filters, best_network, examples.filter(col("split") == FIT), model_folder
    )

    probabilities = (
        best_network.class_probabilities(features)
        .to_column("double")
        .alias("probabilities")
    )
    usable_images = read_images(spark, data_dir, spread=True).filter(is_usable)
    scored_df = usable_images.select(
        "image_id", "is_test", split.alias("split"), probabilities
    )
    predictions = out.write(
        "predictions", scored_df.withColumn("predicted", argmax("probabilities"))
    )
    history = create_small_table(spark, training.history, HISTORY_SCHEMA)
    epoch_metrics = history.select(
        (col("epoch") - 1).alias("pass_no"), "valid_loss", "valid_accuracy"
    )
    run_concurrently(
        spark,
        [
            lambda: out.write("passes", epoch_metrics),
            lambda: _write_submission(images, predictions, out),
        ],
    )
    return predictions.withColumn("best_pass", lit(training.best_epoch - 1))


def digit_network_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score complete test images with a trained network's ``model`` folder, without reading training images."""
    images = unlabelled_rows(read_images(spark, data_dir, spread=True))
    scored_df = load_model(Folder(spark, model_dir).child(PIPELINE_DIR)).transform(
        images
    )
    classified_df = scored_df.select(
        "image_id",
        "is_test",
        "probabilities",
        argmax("probabilities").alias("predicted"),
    )
    out = Folder.for_job(spark, "digit_network_scoring", out_dir)
    predictions = out.write("predictions", classified_df)
    _write_submission(images, predictions, out)
    return predictions.drop("is_test")


def _publish_network(
    filters: FilterBank, head: Network, examples: DataFrame, model_folder: Folder
) -> None:
    stages = [
        WholeImages(),
        ImageFilters(filters, inputCol="pixels", outputCol="responses"),
        NetworkModel(
            head,
            inputCols=["responses"],
            width=filters.width,
            probabilityCol="probabilities",
        ),
    ]
    publish_model(
        PipelineModel(stages),
        model_folder.child(PIPELINE_DIR),
        examples.select("image_id", "digit", "pixels"),
    )


def digit_saved_network_scoring(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rank the ten digit classes for each test image with an externally trained network."""
    out = Folder.for_job(spark, "digit_saved_network_scoring", out_dir)
    images = unlabelled_rows(read_images(spark, data_dir, spread=True))
    # Score before assigning row numbers, so the sort moves ten probabilities per image instead of the pixels.
    scored_df = materialize(
        images.select("image_id", _saved_probabilities(spark, data_dir))
    )
    numbered_df = add_row_number(scored_df, "image_id", start=1, output="image_no")
    ranked_df = numbered_df.select(
        "image_id",
        "image_no",
        "probabilities",
        rank_classes("probabilities").alias("ranking"),
    )
    predictions = out.write(
        "predictions", ranked_df.withColumn("predicted", col("ranking")[0])
    )
    write_predictions(predictions, out.path("submission"), _SUBMISSION_COLUMNS)
    return predictions


def digit_saved_network_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved network's accuracy and cross-entropy on the labelled images."""
    images = read_images(spark, data_dir, spread=True).filter(
        is_complete_image("pixels") & is_labelled()
    )
    return multiclass_metrics(
        images.select("digit", _saved_probabilities(spark, data_dir)),
        "digit",
        "probabilities",
    )


def _saved_probabilities(spark: SparkSession, data_dir: str) -> Column:
    """Return a column of the saved network's ten class ``probabilities``, null for incomplete images."""
    tensors = read_network(spark, data_dir)
    weights = tensors["dense_w"].T
    bias = tensors["dense_b"]
    features = build_filter_bank(tensors).features(pixel_matrix("pixels", signed=True))
    probabilities = features.then(
        lambda block: softmax(block @ weights + bias), NUM_CLASSES
    ).to_column("double")
    return when(is_complete_image("pixels"), probabilities).alias("probabilities")


def _write_submission(images: DataFrame, predictions: DataFrame, out: Folder) -> None:
    """Write one row per test image, numbered in ``image_id`` order. Incomplete images get an empty label."""
    template = add_row_number(
        unlabelled_rows(images).select("image_id"),
        "image_id",
        start=1,
        output="image_no",
    )
    submission = update_columns_by_key(
        template,
        unlabelled_rows(predictions).select("image_id", "predicted"),
        ["image_id"],
    )
    write_predictions(submission, out.path("submission"), _SUBMISSION_COLUMNS)
