"""Evaluate validation predictions across multiple models. Logged rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg

from modelyard.operators.metrics import binary_metrics, regression_errors, roc_auc
from modelyard.sources.tables import SCHEMAS, read_table
from modelyard.storage import Folder
from modelyard.streaming.auc import track_auc
from modelyard.streaming.batches import FILES_PER_BATCH, stream_files

EPOCH_KEYS = ("model_id", "epoch_no")
TARGET_KEYS = (*EPOCH_KEYS, "target_name")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_scores")


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model, epoch and binary target, and its mean across targets."""
    aucs = roc_auc(
        read_scores(spark, data_dir).filter("is_binary"), "truth", "score", TARGET_KEYS
    )
    return aucs.withColumn("mean_auc", avg("auc").over(Window.partitionBy(*EPOCH_KEYS)))


def score_accuracy_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss per model and epoch, pooled across all binary targets."""
    return binary_metrics(
        read_scores(spark, data_dir).filter("is_binary"), "truth", "score", EPOCH_KEYS
    )


def score_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error and mean squared log error per model, epoch and regression target."""
    return regression_errors(
        read_scores(spark, data_dir).filter("NOT is_binary"),
        "truth",
        "score",
        TARGET_KEYS,
    )


def stream_auc(
    spark: SparkSession,
    input_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each model's approximate AUC as files arrive, without retaining the raw predictions."""
    scores = stream_files(
        spark, input_dir, SCHEMAS["validation_scores"], files_per_batch
    ).filter("is_binary")
    return track_auc(
        scores,
        "truth",
        "score",
        TARGET_KEYS,
        Folder.for_job(spark, "stream_auc", out_dir),
    )
