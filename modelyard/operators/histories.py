"""Analysis of training histories across runs. A history has one row per run and step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from modelyard.operators.ordering import id_order, running_min
from modelyard.storage import materialize


def best_step(
    history: DataFrame, run_col: str, step_col: str, loss_col: str
) -> DataFrame:
    """Return each run's lowest-loss row and its step count ``n_steps``. Ties go to the earliest step."""
    other_cols = [
        name for name in history.columns if name not in (run_col, step_col, loss_col)
    ]
    best_row = F.min(struct(loss_col, step_col, *other_cols)).alias("_best")
    return (
        history.groupBy(run_col)
        .agg(count("*").alias("n_steps"), best_row)
        .select(run_col, "n_steps", "_best.*")
    )


def early_stop_points(
    history: DataFrame,
    run_col: str,
    step_col: str,
    loss_col: str,
    patiences: Sequence[int],
) -> DataFrame:
    """Return the ``stop_step`` per run and ``patience``, with the ``best_step`` and ``best_loss`` up to that step.

    A run stops after ``patience`` consecutive steps without a new minimum loss. Steps are partitioned by the
    best step so far, and only the first few steps of each window partition are needed, so even a very long
    run is never loaded into a single task.
    """
    candidate = struct(
        col(loss_col).alias("best_loss"), col(step_col).alias("best_step")
    )
    best_df = running_min(
        materialize(history.select(run_col, step_col, loss_col)),
        candidate,
        id_order(step_col),
        [run_col],
        "_record",
    )
    plateaus_df = best_df.select(run_col, step_col, "_record.*")
    row_number = F.row_number().over(
        Window.partitionBy(run_col, "best_step").orderBy(step_col)
    )
    first_steps_df = plateaus_df.withColumn("_place", row_number).filter(
        col("_place") <= max(patiences) + 1
    )

    stop_step = when(col("_place") == col("patience") + 1, col(step_col))
    exploded_df = first_steps_df.withColumn("patience", explode(lit(list(patiences))))
    return exploded_df.groupBy(run_col, "patience").agg(
        F.min(stop_step).alias("stop_step"),
        coalesce(min_by("best_step", stop_step), F.max("best_step")).alias("best_step"),
        coalesce(min_by("best_loss", stop_step), F.min("best_loss")).alias("best_loss"),
    )
