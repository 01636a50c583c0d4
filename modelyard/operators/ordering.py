"""Row numbers and running aggregates that scale to tables and groups of any size.

A window function sorts each group in a single task. This module uses a distributed prefix scan instead: rows are
range-bucketed, each bucket is aggregated, and the bucket totals are accumulated into offsets for a per-bucket
window. A row's bucket is derived from its own values, so results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from modelyard.functions import ColumnLike, as_column, quoted
from modelyard.functions.numbers import seeded_hash
from modelyard.operators.reshaping import all_not_null
from modelyard.session import shuffle_partitions, single_task_rows
from modelyard.storage import materialize_with_metric

# A bucket holds at most 2^14 distinct IDs. The remaining 50 bits are accumulated in two tiers of 25 bits.
_ID_BUCKET_BITS = 14
_ID_TIER_BITS = 25
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class BucketedOrder:
    """Ascending sort keys and coarse-to-fine tiers of bucket IDs that are non-decreasing in key order.

    The bucket IDs may reference temporary columns, which ``steps`` defines in sequence.
    """

    keys: Sequence[Column]
    tiers: Sequence[Column] = ()
    steps: Sequence[tuple[str, Column]] = ()

    def add_tiers(self, df: DataFrame, tier_cols: Sequence[str]) -> DataFrame:
        for name, column in self.steps:
            df = df.withColumn(name, column)
        return df.withColumns(dict(zip(tier_cols, self.tiers))).drop(*dict(self.steps))


def id_order(id_col: str) -> BucketedOrder:
    """Build an ordering on an integer column that is unique within each group, without scanning the data."""
    value = col(id_col).cast("long")
    return BucketedOrder(
        [value],
        [shiftright(value, _ID_BUCKET_BITS + bits) for bits in (_ID_TIER_BITS, 0)],
    )


def random_order(
    df: DataFrame, key: ColumnLike, seed: int, purpose: str = "shuffle"
) -> BucketedOrder:
    """Build a reproducible random ordering from a seeded hash of each row's unique key."""
    key_hash = seeded_hash(key, seed, purpose)
    return BucketedOrder(
        [key_hash, as_column(key)],
        [shiftright(key_hash, 64 - bucket_count(df).bit_length())],
    )


def value_order(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> BucketedOrder:
    """Build a nulls-first ordering on arbitrary keys, with sampled bucket boundaries if ``df`` is too large for one task.

    Boundaries cover both the group columns and the sort keys, so each group gets buckets in proportion to its size.
    Pass ``rows`` if the row count of ``df`` is already known.
    """
    rows = df.count() if rows is None else rows
    if rows <= single_task_rows(df.sparkSession):
        return BucketedOrder([as_column(key) for key in keys])
    return sampled_order(df, keys, by, rows)


def sampled_order(
    df: DataFrame, keys: Sequence[ColumnLike], by: Sequence[str], rows: int
) -> BucketedOrder:
    """Build an ordering with sampled bucket boundaries, even for small tables. ``rows`` is the approximate row count."""
    return order_from_boundaries(
        df.sample(min(1.0, bucket_count(df) / max(rows, 1)), seed=0), keys, by
    )


def order_from_boundaries(
    boundaries_df: DataFrame, keys: Sequence[ColumnLike], by: Sequence[str] = ()
) -> BucketedOrder:
    """Build an ordering that starts a new bucket at each row of ``boundaries_df``, which must be of bounded size."""
    keys = [as_column(key) for key in keys]
    sort_key = struct(
        *(column.alias(f"part{i}") for i, column in enumerate([*map(col, by), *keys]))
    )
    return BucketedOrder(
        keys,
        [col("_range")],
        [
            ("_point", sort_key),
            *_binary_search_steps(boundaries_df.select(sort_key.alias("_point"))),
        ],
    )


def bucket_count(df: DataFrame) -> int:
    """Return the number of range buckets needed to balance rows across shuffle partitions."""
    return _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def choose_order(
    df: DataFrame, order_by: str | BucketedOrder, by: Sequence[str] = ()
) -> BucketedOrder:
    """Choose the cheapest ordering strategy for a column that is unique within each group."""
    if isinstance(order_by, BucketedOrder):
        return order_by
    if isinstance(df.schema[order_by].dataType, IntegralType):
        return id_order(order_by)
    return value_order(df, [order_by], by)


def add_row_number(
    df: DataFrame,
    order_by: str | BucketedOrder,
    by: Sequence[str] = (),
    *,
    start: int = 0,
    output: str = "row_no",
    total: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group. ``total`` names an optional column for the group size.

    Rows with a null in any ``by`` column are dropped.
    """
    counted_df = running_sum(df, lit(1), choose_order(df, order_by, by), by)
    output_cols = {output: col("sum_before") + start} | (
        {total: col("sum_of_group")} if total else {}
    )
    return counted_df.withColumns(output_cols).drop("sum_before", "sum_of_group")


def add_rank(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    by: Sequence[str] = (),
    *,
    start: int = 0,
    output: str = "row_no",
) -> DataFrame:
    """Number the rows of an aggregated DataFrame by ``keys``, materializing it first to avoid recomputation."""
    materialized_df, n_rows = materialize_with_metric(df)
    return add_row_number(
        materialized_df,
        value_order(materialized_df, keys, by, n_rows),
        by,
        start=start,
        output=output,
    )


def running_sum(
    df: DataFrame,
    weight: ColumnLike,
    order: BucketedOrder,
    by: Sequence[str] = (),
    wanted: str | None = None,
) -> DataFrame:
    """Add ``sum_before``, the total weight of the group's preceding rows, and the group total ``sum_of_group``.

    ``wanted`` is a SQL predicate template over ``{low}``, ``{high}`` and ``{total}`` that selects the ranges of
    cumulative weight the caller needs. Other buckets may be pruned before the shuffle.
    """
    scanned_df = _prefix_scan(df, as_column(weight), order, by, _SUM, wanted)
    return scanned_df.withColumnsRenamed(
        {"_before": "sum_before", "_total": "sum_of_group"}
    )


def running_min(
    df: DataFrame,
    value: ColumnLike,
    order: BucketedOrder,
    by: Sequence[str],
    output: str,
) -> DataFrame:
    """Add the running minimum of ``value`` within each group, including the current row."""
    scanned_df = _prefix_scan(df, as_column(value), order, by, _MIN)
    return scanned_df.withColumn(output, least("_before", as_column(value))).drop(
        "_before", "_total"
    )


def head(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the ``n`` rows with the smallest values of a unique column.

    For integer IDs, a first pass over only the ID column finds an upper bound, which lets the full scan
    skip nearly all files.
    """
    if isinstance(df.schema[order_by].dataType, IntegralType):
        last_id = (
            col(order_by)
            .cast("long")
            .bitwiseOR((1 << _ID_BUCKET_BITS) - 1)
            .alias("last_id")
        )
        buckets = df.groupBy(last_id).count().orderBy("last_id").take(n)
        cumulative_count = 0
        for bucket in buckets:
            cumulative_count += bucket["count"]
            if cumulative_count >= n:
                df = df.filter(col(order_by) <= bucket.last_id)
                break
    return df.orderBy(order_by).limit(n)


class _ScanAggregate(NamedTuple):
    """SQL for aggregating ``_value`` and for merging two partial results, either of which may be null."""

    aggregate: str
    merge: str


_SUM = _ScanAggregate("sum(_value)", "coalesce({}, 0) + coalesce({}, 0)")
_MIN = _ScanAggregate("min(_value)", "least({}, {})")


def _prefix_scan(
    df: DataFrame,
    value: Column,
    order: BucketedOrder,
    by: Sequence[str],
    scan_agg: _ScanAggregate,
    wanted: str | None = None,
) -> DataFrame:
    """Add ``_before`` and ``_total``, the aggregates over a group's preceding rows and over the whole group."""
    tier_cols = [f"_tier{level}" for level in range(len(order.tiers))]
    keys = {f"_key{i}": key for i, key in enumerate(order.keys)}
    bucketed_df = order.add_tiers(df.filter(all_not_null(by)), tier_cols).withColumns(
        {**keys, "_value": value}
    )
    scanned_df = _prefix_scan_tiers(
        bucketed_df, by, tier_cols, list(keys), scan_agg, wanted
    )
    return scanned_df.selectExpr(*map(quoted, df.columns), "_before", "_total")


def _prefix_scan_tiers(
    rows: DataFrame,
    by: Sequence[str],
    tier_cols: list[str],
    keys: list[str],
    scan_agg: _ScanAggregate,
    wanted: str | None = None,
) -> DataFrame:
    bucket_cols = [*by, *tier_cols]
    partition_sql = (
        f"PARTITION BY {', '.join(map(quoted, bucket_cols))}" if bucket_cols else ""
    )
    window_sql = f"{scan_agg.aggregate} OVER ({partition_sql} ORDER BY {', '.join(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    preceding_sql = f"{window_sql} 1 PRECEDING)"
    total_sql = f"{window_sql} UNBOUNDED FOLLOWING)"
    if not tier_cols:
        return rows.selectExpr(
            "*",
            f"{scan_agg.merge.format('NULL', preceding_sql)} AS _before",
            f"{total_sql} AS _total",
        )

    totals_df, n_buckets = materialize_with_metric(
        rows.groupBy(*bucket_cols).agg(expr(f"{scan_agg.aggregate} AS _value"))
    )
    fits_one_task = n_buckets <= single_task_rows(rows.sparkSession)
    if fits_one_task:
        totals_df = _prefix_scan_tiers(
            totals_df.coalesce(1), by, [], tier_cols, scan_agg
        )
    else:
        totals_df = _prefix_scan_tiers(
            totals_df, by, tier_cols[:-1], tier_cols[-1:], scan_agg
        )
    if wanted:
        totals_df = totals_df.filter(
            wanted.format(low="_before", high="(_before + _value)", total="_total")
        )
    offsets_df = (
        totals_df.drop("_value")
        .withColumnRenamed("_before", "_carry")
        .hint("broadcast" if fits_one_task else "merge")
    )
    joined_df = rows.join(offsets_df, bucket_cols, "inner" if wanted else "left")
    return joined_df.selectExpr(
        "*", f"{scan_agg.merge.format('_carry', preceding_sql)} AS _before"
    ).drop("_carry")


def _binary_search_steps(boundaries_df: DataFrame) -> list[tuple[str, Column]]:
    """Build binary search steps that set ``_range`` to the number of boundaries at or below a row's ``_point``.

    Each step is a separate projection so that Spark can use codegen; a loop over an array would be interpreted.
    JSON encoding turns boundaries of any type into literals, which are stable across scans and retries.
    """
    boundaries = boundaries_df.selectExpr(
        "transform(sort_array(collect_list(_point)), cut -> to_json(cut))"
    ).first()[0]
    array_type = ArrayType(boundaries_df.schema["_point"].dataType)
    steps = [("_range", lit(0))]
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[2**power - 1 :: 2 ** (power + 1)])}]"),
            array_type,
        )
        next_bit = when(get(midpoints, col("_range")) <= col("_point"), 1).otherwise(0)
        steps.append(("_range", shiftleft("_range", 1).bitwiseOR(next_bit)))
    return steps
