"""Helpers for reshaping and casting operations that take more than one DataFrame call."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from modelyard.functions import ColumnLike, as_column, quoted

Columns = Sequence[str] | Mapping[str, ColumnLike]

# Frequency weight column of a pre-aggregated table: the number of source rows that each row represents.
REPEATS_COLUMN = "_repeats"


def to_named_columns(columns: Columns) -> list[Column]:
    """Convert column names, or a mapping of names to expressions, to arguments for ``select`` or ``agg``."""
    if isinstance(columns, Mapping):
        return [as_column(column).alias(name) for name, column in columns.items()]
    return [col(name) for name in columns]


def unpivot_columns(
    df: DataFrame, columns: Columns, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*id_cols, column_name, value)`` row per non-null value, so all columns share one shuffle."""
    id_cols = dict.fromkeys([*id_cols, *({REPEATS_COLUMN} & set(df.columns))])
    return df.unpivot(
        list(id_cols), to_named_columns(columns), "column_name", "value"
    ).filter("value IS NOT NULL")


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate counting all rows or those matching ``condition``, weighted by ``REPEATS_COLUMN`` if present."""
    if REPEATS_COLUMN not in df.columns:
        return count("*") if condition is None else count_if(condition)
    return coalesce(
        F.sum(
            REPEATS_COLUMN
            if condition is None
            else when(condition, col(REPEATS_COLUMN))
        ),
        lit(0),
    )


def weighted_mean(df: DataFrame, column: str) -> Column:
    """Return an aggregate for a column's mean, weighted by ``REPEATS_COLUMN`` if present."""
    if REPEATS_COLUMN not in df.columns:
        return avg(column)
    return try_divide(
        F.sum(col(column).cast("double") * col(REPEATS_COLUMN)),
        count_rows(df, isnotnull(column)),
    )


def weighted_stddev(df: DataFrame, column: str) -> Column:
    """Return an aggregate for a column's sample standard deviation, weighted by ``REPEATS_COLUMN`` if present."""
    if REPEATS_COLUMN not in df.columns:
        return stddev_samp(column)
    # Covariances are centered as they accumulate, so this is numerically stable when the mean far exceeds the spread.
    value = col(column).cast("double")
    weight = col(REPEATS_COLUMN)
    sum_of_squares = count(value) * (
        covar_pop(weight * value, value)
        - weighted_mean(df, column) * covar_pop(weight, value)
    )
    return sqrt(
        try_divide(
            greatest(sum_of_squares, lit(0)), count_rows(df, value.isNotNull()) - 1
        )
    )


def union_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``column`` is non-null and the rows where it is null."""
    return df.filter(col(column).isNotNull()), df.filter(col(column).isNull())


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by name. Integer casts truncate toward zero, and values that cannot be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )
