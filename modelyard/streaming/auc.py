"""Streaming AUC from binned counts. State size doesn't grow with the number of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, inline, struct

from modelyard.functions.numbers import clip
from modelyard.operators.metrics import auc_from_counts, class_counts
from modelyard.storage import Folder, materialize
from modelyard.streaming.batches import BatchTable, KeyedTable, for_each_batch

_ESTIMATE_SCHEMA = """
    n_positive long, n_negative long, auc double, bins array<struct<score: long, positives: long, negatives: long>>"""


def track_auc(
    stream: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    folder: Folder,
    n_bins: int = 200,
) -> DataFrame:
    """Incrementally update and return a table of each group's ``n_positive``, ``n_negative`` and ``auc``.

    Scores are bucketed into ``n_bins`` equal-width bins over [0, 1] and count as tied within a bin. Each batch is
    merged into the counts as of the previous batch, so batch boundaries, ordering and replays don't affect the result.
    """
    schema = f"{stream.select(*by).schema.toDDL()}, {_ESTIMATE_SCHEMA}"
    estimates = KeyedTable(BatchTable(folder, "estimates", schema), by)

    def update_estimates(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(
            class_counts(
                batch_df, label, floor(clip(col(score) * n_bins, 0, n_bins - 1)), by
            )
        )
        previous_df = estimates.read(before=batch_id).join(
            new_counts.select(*by).distinct(), list(by), "left_semi"
        )
        merged_df = new_counts.unionByName(
            previous_df.select(*by, inline("bins"))
        ).repartition(*by)
        counts = merged_df.groupBy(*by, "score").agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives"))
        )
        negatives_below = F.sum("negatives").over(
            Window.partitionBy(*by).orderBy("score")
        ) - col("negatives")
        grouped = counts.withColumn("below", negatives_below).groupBy(*by)
        histogram = collect_list(struct("score", "positives", "negatives")).alias(
            "bins"
        )
        estimates.upsert(grouped.agg(*auc_from_counts("below"), histogram), batch_id)

    for_each_batch(stream, update_estimates, folder)
    return estimates.read().drop("bins")
