"""Export logged predictions as submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

from modelyard.operators.joins import update_columns_by_key
from modelyard.operators.reshaping import to_named_columns
from modelyard.sources.submissions import read_predictions, write_predictions
from modelyard.storage import Folder

JOIN_KEYS = ("model_id", "example_id")


def export_submissions(
    template: DataFrame, scores: DataFrame, out_dir: str, single_file: bool = False
) -> DataFrame:
    """Populate a template with each model's latest predictions and write one CSV directory per model.

    The template has one row per ``model_id`` and ``example_id``, and one column per target. Each value is updated
    with its latest non-null score by epoch, or left unchanged if there is none. Returns the output as read back
    from ``submissions``, which each export fully overwrites.
    """
    targets = [name for name in template.columns if name not in JOIN_KEYS]
    valid_scores = scores.filter(
        col("target_name").isin(*targets) & col("score").isNotNull()
    )
    latest_scores = {
        name: max_by("score", when(col("target_name") == name, col("epoch_no")))
        for name in targets
    }
    submissions = update_columns_by_key(
        template,
        valid_scores.groupBy(*JOIN_KEYS).agg(*to_named_columns(latest_scores)),
        JOIN_KEYS,
    )
    # Rebalance so a model with few rows gets one file, while one with many rows is still split across tasks.
    rebalanced = (
        submissions if single_file else submissions.hint("rebalance", "model_id")
    )
    path = Folder(template.sparkSession, out_dir).path("submissions")
    write_predictions(
        rebalanced,
        path,
        ["example_id", *targets],
        per="model_id",
        single_file=single_file,
    )
    return read_predictions(template.sparkSession, path, submissions.schema).select(
        *JOIN_KEYS, *targets
    )
