"""Evaluation metrics, computed over a whole table or per group to evaluate many models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    least,
    ln,
    log1p,
    try_divide,
    when,
)

from modelyard.functions import ColumnLike, as_column
from modelyard.functions.arrays import argmax
from modelyard.functions.numbers import clip
from modelyard.operators.ordering import running_sum, value_order
from modelyard.storage import materialize_with_metric

# Clip probabilities this far from 0 and 1 so that one confident misprediction cannot make the loss infinite.
PROBABILITY_EPSILON = 1e-7


def accuracy(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return avg((as_column(label) == as_column(prediction)).cast("int"))


def log_loss(true_class_probability: Column) -> Column:
    """Return an aggregate for the mean cross-entropy, given the predicted probability of each row's true class."""
    return avg(
        -ln(clip(true_class_probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))
    )


def squared_log_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate for the mean squared log error, excluding rows where either value is negative."""
    is_valid = (as_column(label) >= 0) & (as_column(prediction) >= 0)
    return avg(when(is_valid, F.pow(log1p(label) - log1p(prediction), 2)))


def is_binary_score(label: ColumnLike, score: ColumnLike) -> Column:
    """Return true for rows used by binary metrics: those with a non-null score and a label of 0 or 1."""
    return as_column(label).isin(0, 1) & as_column(score).isNotNull()


def binary_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``log_loss``. Scores strictly above 0.5 predict class 1."""
    is_positive = col(label) == 1
    probability = col(score).cast("double")
    grouped = df.filter(is_binary_score(label, score)).groupBy(*by)
    return grouped.agg(
        count("*").alias("n"),
        accuracy(is_positive, probability > 0.5).alias("accuracy"),
        log_loss(when(is_positive, probability).otherwise(1 - probability)).alias(
            "log_loss"
        ),
    )


def multiclass_metrics(
    df: DataFrame, label: str, probabilities: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_right``, ``accuracy`` and ``log_loss`` from per-class probabilities."""
    is_correct = argmax(probabilities) == col(label)
    return df.groupBy(*by).agg(
        count(is_correct).alias("n"),
        count_if(is_correct).alias("n_right"),
        avg(is_correct.cast("int")).alias("accuracy"),
        log_loss(get(probabilities, col(label))).alias("log_loss"),
    )


def regression_errors(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mae``, ``msle`` and ``n_negative``, the number of rows excluded from ``msle``."""
    grouped = df.filter(col(label).isNotNull() & col(prediction).isNotNull()).groupBy(
        *by
    )
    return grouped.agg(
        count("*").alias("n"),
        count_if(least(label, prediction) < 0).alias("n_negative"),
        avg(F.abs(col(label) - col(prediction))).alias("mae"),
        squared_log_error(label, prediction).alias("msle"),
    )


def class_counts(
    df: DataFrame, label: str, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    grouped = df.filter(is_binary_score(label, score)).groupBy(
        *by, as_column(score).alias("score")
    )
    is_positive = col(label) == 1
    return grouped.agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )


def auc_from_counts(negatives_below: ColumnLike) -> list[Column]:
    """Aggregate :func:`class_counts` into ``n_positive``, ``n_negative`` and ``auc`` (null if a class is missing)."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        col("positives") * (as_column(negatives_below) + col("negatives") / 2)
    )
    auc = try_divide(u_statistic, positives.cast("double") * negatives)
    return [
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        auc.alias("auc"),
    ]


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC without generating pairs or binning scores. Ties count as 0.5."""
    counts_df, n_rows = materialize_with_metric(class_counts(df, label, score, by))
    cumulative_df = running_sum(
        counts_df, "negatives", value_order(counts_df, ["score"], by, n_rows), by
    )
    return cumulative_df.groupBy(*by).agg(*auc_from_counts("sum_before"))


def binary_report(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Combine :func:`binary_metrics` with the ``auc`` from :func:`roc_auc`."""
    metrics_df = binary_metrics(df, label, score, by)
    auc_df = roc_auc(df, label, score, by).select(*by, "auc")
    return (
        metrics_df.join(auc_df, list(by), "left")
        if by
        else metrics_df.withColumn("auc", auc_df.scalar())
    )
