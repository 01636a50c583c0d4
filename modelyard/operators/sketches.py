"""Approximate statistics from fixed-size sketches, for data whose cardinality is too high for exact counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from modelyard.operators.distributions import QUARTILES
from modelyard.operators.frequencies import rank_groups
from modelyard.operators.profiles import aggregate_per_column
from modelyard.operators.reshaping import (
    all_not_null,
    unpivot_columns,
    to_named_columns,
)

_BATCHES_PER_UPDATE = 20


def approx_distinct_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    precision: int = 14,
) -> DataFrame:
    """Return each column's exact non-null count ``n_filled`` and approximate distinct count ``n_distinct``.

    The HyperLogLog sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """

    def build_aggregates(column: Column, _: DataType) -> dict[str, Column]:
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), precision)
        return {
            "n_filled": count(column),
            "n_distinct": least(hll_sketch_estimate(sketch), count(column)),
        }

    return aggregate_per_column(df, build_aggregates, columns, by)


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 5000
) -> DataFrame:
    """Return quartiles with a rank error of at most ``n / accuracy``, and the exact value count ``n``."""
    values = unpivot_columns(
        df.filter(all_not_null(by)),
        {name: col(name).cast("double") for name in columns},
        by,
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    aggregates = {
        "n": count("*"),
        **{name: quartiles[index] for index, name in enumerate(QUARTILES)},
    }
    return values.groupBy(*by, "column_name").agg(*to_named_columns(aggregates))


def approx_top_values(
    df: DataFrame, column: str, top_n: int, max_counters: int = 20_000
) -> DataFrame:
    """Estimate the most frequent values of an integer or time column, as ``column_name, value, n_estimate, place``.

    Each task keeps a Misra-Gries summary of at most ``max_counters`` values. The merged summaries undercount any
    value by at most ``row_count / max_counters``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = np.empty((3, 0), np.int64)
        value_type = None
        while arrays := [
            batch["value"] for batch in islice(batches, _BATCHES_PER_UPDATE)
        ]:
            summary = _update_summary(
                summary, pa.concat_arrays(arrays).cast(pa.int64()), max_counters
            )
            value_type = arrays[0].type
        if value_type:
            yield pa.record_batch(
                {"value": pa.array(summary[0]).cast(value_type), "n": summary[1]}
            )

    values = df.select(col(column).alias("value")).filter("value IS NOT NULL")
    summaries = values.mapInArrow(
        summarize_partition, f"{values.schema.toDDL()}, n long"
    )
    merged = summaries.groupBy(lit(column).alias("column_name"), "value").agg(
        F.sum("n").alias("n_estimate")
    )
    return rank_groups(merged, "n_estimate", top_n)


def _update_summary(
    summary: np.ndarray, new_values: pa.Array, max_counters: int
) -> np.ndarray:
    """Merge new values into a summary whose rows hold values, counts since insertion, and Misra-Gries counters.

    On overflow, evict the values with the smallest counters and subtract the largest evicted counter from the rest.
    """
    batch_values, batch_counts = np.unique(new_values, return_counts=True)
    entries = np.hstack([summary, [batch_values, batch_counts, batch_counts]])
    entries = entries[:, np.argsort(entries[0])]
    values, start_indices = np.unique(entries[0], return_index=True)
    counts, mg_counters = np.add.reduceat(entries[1:], start_indices, axis=1)
    if len(values) <= max_counters:
        return np.stack([values, counts, mg_counters])
    order = np.argpartition(-mg_counters, max_counters)
    return np.stack([values, counts, mg_counters - mg_counters[order[max_counters]]])[
        :, order[:max_counters]
    ]
