"""Trip duration regression: training, scoring and tuning jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from modelyard.models.kernels import KernelRegression
from modelyard.models.learners import Task
from modelyard.models.persistence import load_model, save_model
from modelyard.models.selection import (
    SQUARED_LOG_ERROR,
    add_fold_metric,
    fit_folds,
    grid_search,
)
from modelyard.models.stages import LearnerEstimator, StatelessStage
from modelyard.operators.metrics import squared_log_error
from modelyard.operators.profiles import describe
from modelyard.operators.sampling import assign_folds
from modelyard.plans.trips.features import (
    FEATURES,
    add_features,
    has_all_features,
    read_trips,
)
from modelyard.session import run_concurrently
from modelyard.sources.submissions import write_predictions
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder, materialize

TASK = Task("trip_id", FEATURES, "trip_duration")
REGRESSION = KernelRegression(cost=1, gamma=0.01, dim=1024)

_SUBMISSION_COLUMNS = {"id": "trip_id", "trip_duration": "predicted_duration"}


class TripFeatures(StatelessStage):
    """Computes features from raw trips and flags trips with no null features as ``usable``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_features(dataset).select(
            "trip_id", "is_test", "trip_duration", *FEATURES, has_all_features()
        )


class DurationPostprocessor(StatelessStage):
    """Adds an integer ``predicted_duration`` column, which is null for unusable trips."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "predicted_duration", when(col("usable"), col("prediction").try_cast("int"))
        )


def trip_duration_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    regression: KernelRegression = REGRESSION,
) -> DataFrame:
    """Predict each trip's duration in whole seconds with a kernel regression; null if a feature is missing."""
    out = Folder.for_job(spark, "trip_duration_prediction", out_dir)
    trips = _materialize_features(spark, data_dir)
    stages, _ = run_concurrently(
        spark,
        [
            lambda: _fit_stages(trips, regression),
            lambda: out.write(
                "feature_summaries", describe(trips, FEATURES, ["is_test"])
            ),
        ],
    )
    scored_df = PipelineModel(stages).transform(trips)
    predictions = out.write(
        "predictions",
        scored_df.select("trip_id", "is_test", "usable", "predicted_duration"),
    )
    write_actions = [
        lambda: _save_pipeline(stages, trips, out),
        lambda: write_predictions(
            unlabelled_rows(predictions), out.path("submission"), _SUBMISSION_COLUMNS
        ),
    ]
    run_concurrently(spark, write_actions)
    return predictions


def trip_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score the test trips with a saved model, without using training data. Fails if the model is missing."""
    model = load_model(Folder(spark, model_dir))
    out = Folder.for_job(spark, "trip_scoring", out_dir)
    scored_df = model.transform(unlabelled_rows(read_trips(spark, data_dir)))
    predictions = out.write(
        "predictions", scored_df.select("trip_id", "usable", "predicted_duration")
    )
    write_predictions(predictions, out.path("submission"), _SUBMISSION_COLUMNS)
    return predictions


def trip_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    regression: KernelRegression = REGRESSION,
) -> DataFrame:
    """Fit and save the duration model, run ``trip_scoring`` on it, and join the in-memory model's predictions."""
    trips = _materialize_features(spark, data_dir)
    out = Folder.for_job(spark, "trip_saved_model_scoring", out_dir)
    _save_pipeline(stages := _fit_stages(trips, regression), trips, out)
    scored_df = PipelineModel(stages).transform(unlabelled_rows(trips))
    before_save_df = scored_df.selectExpr(
        "trip_id", "usable", "predicted_duration AS before_save"
    )
    return before_save_df.join(
        trip_scoring(spark, data_dir, out.path("model"), out_dir=out.root).drop(
            "usable"
        ),
        "trip_id",
    )


def trip_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    regression: KernelRegression = REGRESSION,
    folds: int = 3,
) -> DataFrame:
    """Estimate the duration model's mean squared log error with k-fold cross-validation."""
    trips = _read_trips_with_folds(spark, data_dir, folds)
    out_of_fold_df = fit_folds(trips, TASK, regression, folds).predict(
        trips, "estimate", col("fold")
    )
    clipped_prediction = greatest("estimate", lit(0.0)).alias("predicted")
    scored_df = materialize(
        out_of_fold_df.select("trip_id", "fold", "trip_duration", clipped_prediction)
    )
    evaluated_df = add_fold_metric(
        scored_df, squared_log_error("trip_duration", "predicted"), "fold_msle"
    )
    return evaluated_df.select("trip_id", "fold", "predicted", "fold_msle")


def trip_grid_search(
    spark: SparkSession, data_dir: str, *, max_cost: int = 19, folds: int = 5
) -> DataFrame:
    """Grid search the integer penalty ``c`` from 1 to ``max_cost`` to minimize squared log error."""
    trips = _read_trips_with_folds(spark, data_dir, folds)
    param_grid = {"cost": range(1, max_cost + 1)}
    return grid_search(
        trips, TASK, REGRESSION, param_grid, folds, SQUARED_LOG_ERROR
    ).withColumnRenamed("cost", "c")


def _fit_stages(trips: DataFrame, regression: KernelRegression) -> list[Transformer]:
    """Fit the regression on usable training trips and return the model and postprocessing stages."""
    estimator = LearnerEstimator(**LearnerEstimator.describing(regression, TASK))
    return [estimator.fit(train_rows(trips).filter("usable")), DurationPostprocessor()]


def _save_pipeline(stages: list[Transformer], trips: DataFrame, out: Folder) -> None:
    save_model(
        PipelineModel([TripFeatures(), *stages]), out.child("model"), train_rows(trips)
    )


def _read_trips_with_folds(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    train_df = train_rows(_materialize_features(spark, data_dir)).filter(
        col("usable") & (col("trip_duration") >= 0)
    )
    return materialize(assign_folds(train_df, folds, "trip_id"))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize the features so that timestamps are parsed only once."""
    return materialize(TripFeatures().transform(read_trips(spark, data_dir)))
