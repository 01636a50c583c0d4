"""Group means with 95% confidence intervals for trend charts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    floor,
    get,
    greatest,
    least,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from modelyard.functions.numbers import seeded_hash
from modelyard.functions.times import to_period
from modelyard.operators.frequencies import value_counts
from modelyard.operators.partitioning import partitions_for
from modelyard.operators.reshaping import (
    all_not_null,
    count_rows,
    weighted_stddev,
    unpivot_columns,
    weighted_mean,
    to_named_columns,
)
from modelyard.storage import materialize_with_metric

Z_SCORE_95 = 1.96
_VALUES_PER_BATCH = 128


def period_counts(
    df: DataFrame, columns: Sequence[str], units: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` per ``column_name``, ``unit`` (day, month or year) and ``period_label``.

    Rows are pre-aggregated by day, so only distinct dates need to be formatted as strings.
    """
    daily_counts = value_counts(df, {name: col(name).cast("date") for name in columns})
    labels = [to_period("value", unit).alias(unit) for unit in units]
    periods = daily_counts.unpivot(["column_name", "n"], labels, "unit", "period_label")
    return periods.groupBy("column_name", "unit", "period_label").agg(
        F.sum("n").alias("n")
    )


def mean_intervals(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``mean``, ``ci_low`` and ``ci_high`` per group and column, using the standard error."""
    mean = weighted_mean(df, "value")
    n = count_rows(df)
    margin = Z_SCORE_95 * weighted_stddev(df, "value") / sqrt(n)
    groups = unpivot_columns(df.where(all_not_null(by)), columns, by).groupBy(
        *by, "column_name"
    )
    return groups.agg(
        n.alias("n"),
        mean.alias("mean"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def bootstrap_intervals(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`mean_intervals`, but with percentile bootstrap intervals, which account for skewed distributions.

    A Poisson bootstrap gives each row a Poisson(1) weight per resample, so a value that occurs ``n`` times gets
    a Poisson(``n``) weight. Only distinct values are resampled, each with its own seed and independently of its
    partition. Tasks emit partial sums (total and size) per group and resample.
    """
    group_cols = [*by, "column_name"]
    numeric_cols = {name: col(name).cast("double") for name in columns}
    counts, row_count = materialize_with_metric(value_counts(df, numeric_cols, by))

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [
                (*key, *_resampled_sums(group, resamples))
                for key, group in batch.groupby(group_cols, sort=False)
            ]
            yield pd.DataFrame(
                sums, columns=[*group_cols, "minimum", "maximum", "totals", "sizes"]
            )

    # Range partitioning keeps small groups together, producing fewer partial sums, while still splitting large ones.
    partitioned = counts.repartitionByRange(
        partitions_for(4 * row_count * resamples), *group_cols, "value"
    )
    seeded = partitioned.withColumn(
        "seed", seeded_hash(struct(*group_cols, "value"), seed, "bootstrap")
    )
    stats_schema = (
        "minimum double, maximum double, totals array<double>, sizes array<double>"
    )
    partial_sums = seeded.sortWithinPartitions(*group_cols, "n", "value").mapInPandas(
        resample_partition,
        f"{counts.select(*group_cols).schema.toDDL()}, {stats_schema}",
    )
    sum_exprs = {
        name: vector_to_array(Summarizer.sum(array_to_vector(col(name))))
        for name in ("totals", "sizes")
    }
    sums = partial_sums.groupBy(*group_cols).agg(
        *to_named_columns(
            {"minimum": F.min("minimum"), "maximum": F.max("maximum"), **sum_exprs}
        )
    )
    resampled_means = F.slice(zip_with("totals", "sizes", try_divide), 2, resamples)
    with_means = sums.withColumn("means", sort_array(array_compact(resampled_means)))
    stats = {
        "n": col("sizes")[0].cast("long"),
        "mean": col("totals")[0] / col("sizes")[0],
    }
    for name, quantile in {"ci_low": 0.025, "ci_high": 0.975}.items():
        stats[name] = least(
            greatest(_percentile_of_sorted("means", quantile), "minimum"), "maximum"
        )
    return with_means.select(*group_cols, *to_named_columns(stats))


def _resampled_sums(
    group: pd.DataFrame, resamples: int
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Return a group's min, max, sums and counts. Each array covers the original data first, then each resample."""
    values, counts, seeds = (group[name].to_numpy() for name in ("value", "n", "seed"))
    sums = np.zeros((2, 1 + resamples))
    for start in range(0, len(group), _VALUES_PER_BATCH):
        batch = slice(start, start + _VALUES_PER_BATCH)
        weights = _poisson_quantiles(
            counts[batch], _hashed_uniforms(seeds[batch], resamples)
        )
        sums += np.stack([values[batch], np.ones(len(weights))]) @ np.column_stack(
            [counts[batch], weights]
        )
    return values.min(), values.max(), *sums


def _hashed_uniforms(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of ``count`` uniform values in [0, 1) for each seed, using SplitMix64."""
    state = seeds.astype(np.uint64)[:, None] + np.arange(
        count, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2**53


def _poisson_quantiles(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Convert uniform values to Poisson counts by inverse transform sampling, one row per mean.

    Rows with the same mean share a CDF table covering ten standard deviations on each side.
    """
    counts = np.empty_like(uniforms)
    for mean in np.unique(means):
        half_width = 10 + int(10 * mean**0.5)
        row_mask = means == mean
        support = np.arange(max(0, mean - half_width), mean + half_width)
        unnormalized_cdf = np.exp(
            np.append(0, np.log(mean / support[1:])).cumsum()
        ).cumsum()
        counts[row_mask] = support[0] + np.searchsorted(
            unnormalized_cdf / unnormalized_cdf[-1], uniforms[row_mask]
        )
    return counts


def _percentile_of_sorted(array_col: str, quantile: float) -> Column:
    position = (size(array_col) - 1) * quantile
    lower, upper = (
        get(array_col, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (position - floor(position))
