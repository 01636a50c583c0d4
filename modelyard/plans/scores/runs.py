"""Select best and early-stopping epochs from training run logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from modelyard.operators.histories import best_step, early_stop_points
from modelyard.operators.reshaping import to_named_columns
from modelyard.sources.tables import read_table


def read_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log entries that have a validation loss, deduplicated by run and epoch.

    If an epoch was logged again after a restart, keep the latest entry. Break ties by lowest loss, then by
    lowest non-null error.
    """
    log = read_table(spark, data_dir, "training_log").filter(
        col("val_loss").isNotNull()
    )
    sort_key = struct(
        "logged_at",
        (-col("val_loss")).alias("loss"),
        (-col("val_error")).alias("error"),
    )
    latest_metrics = max_by(struct("val_loss", "val_error"), sort_key).alias("kept")
    return (
        log.groupBy("run_id", "epoch_no")
        .agg(latest_metrics)
        .select("run_id", "epoch_no", "kept.*")
    )


def run_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each run, with its accuracy as a percentage."""
    output_columns = {
        "n_epochs": "n_steps",
        "best_epoch": "epoch_no",
        "best_loss": "val_loss",
        "accuracy_percent": 100 - 100 * col("val_error"),
    }
    return best_step(
        read_epochs(spark, data_dir), "run_id", "epoch_no", "val_loss"
    ).select("run_id", *to_named_columns(output_columns))


def run_early_stop(
    spark: SparkSession, data_dir: str, *, patiences: Sequence[int] = (2, 5)
) -> DataFrame:
    """Simulate early stopping and return the stop epoch and best epoch for each run and patience."""
    stop_points = early_stop_points(
        read_epochs(spark, data_dir), "run_id", "epoch_no", "val_loss", patiences
    )
    return stop_points.withColumnsRenamed(
        {"stop_step": "stop_epoch", "best_step": "best_epoch"}
    )
