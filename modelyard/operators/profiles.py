"""Column profiling: type, non-null count, distinct count and summary statistics, with one row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from modelyard.functions import quoted
from modelyard.operators.distributions import STATISTICS, Distribution
from modelyard.operators.reshaping import (
    REPEATS_COLUMN,
    all_not_null,
    count_rows,
    to_named_columns,
)
from modelyard.storage import create_small_table

ColumnStatsFn = Callable[[Column, DataType], Mapping[str, Column]]


def aggregate_per_column(
    df: DataFrame,
    stats_fn: ColumnStatsFn,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``stats_fn(column, type)`` for all columns in one pass, returning one row per group and column.

    ``column_no`` is the column's 1-based position among the requested columns.
    """
    columns = _resolve_columns(df, columns, by)
    stats_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            *to_named_columns(stats_fn(col(quoted(name)), df.schema[name].dataType)),
        )
        for position, name in enumerate(columns, start=1)
    ]
    grouped = df.filter(all_not_null(by)).groupBy(*by)
    return grouped.agg(array(*stats_structs).alias("_facts")).select(
        *by, inline("_facts")
    )


def get_type_family(data_type: DataType) -> str:
    """Return a human-readable name for the data type's family."""
    families = {IntegralType: "integer", FractionalType: "float", StringType: "text"}
    return next(
        (name for family, name in families.items() if isinstance(data_type, family)),
        data_type.typeName(),
    )


def table_info(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's type family ``kind``, row count ``n_rows`` and non-null count ``n_filled``."""

    def build_stats(column: Column, data_type: DataType) -> dict[str, Column]:
        counts = {
            "n_rows": count_rows(df),
            "n_filled": count_rows(df, column.isNotNull()),
        }
        return {"kind": lit(get_type_family(data_type)), **counts}

    return aggregate_per_column(df, build_stats, columns, by)


def null_report(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Report whether each column contains nulls."""
    return aggregate_per_column(
        df, lambda column, _: {"has_null": count(column) < count("*")}, columns, by
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's exact count of distinct non-null values and whether it contains nulls."""
    columns = _resolve_columns(df, columns, by)
    stack_expr, value_cols = _stack_by_type(df, columns)
    distinct_df = (
        df.filter(all_not_null(by))
        .select(*by, stack_expr.alias("column_no", *value_cols))
        .distinct()
    )
    is_not_null = expr(
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    )
    column_name = element_at(lit(list(columns)), col("column_no")).alias("column_name")
    grouped = distinct_df.groupBy(*by, column_name, "column_no")
    return grouped.agg(
        count_if(is_not_null).alias("n_distinct"),
        bool_or(~is_not_null).alias("has_null"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute :func:`table_info` and :func:`distinct_counts` for all columns in a single scan."""
    stack_expr, value_cols = _stack_by_type(df, df.columns)
    is_not_null = expr(
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    )
    n_rows = col("count")
    aggs = {
        "n_rows": F.sum(n_rows),
        "n_filled": F.sum(when(is_not_null, n_rows)),
        "n_distinct": count_if(is_not_null),
    }
    counts_df = (
        df.select(stack_expr.alias("column_no", *value_cols))
        .groupBy("column_no", *value_cols)
        .count()
    )
    schema_rows = [
        {
            "column_name": field.name,
            "column_no": position,
            "kind": get_type_family(field.dataType),
        }
        for position, field in enumerate(df.schema, start=1)
    ]
    schema_df = create_small_table(
        df.sparkSession, schema_rows, "column_name string, column_no int, kind string"
    )
    joined_df = schema_df.join(
        counts_df.groupBy("column_no").agg(*to_named_columns(aggs)), "column_no", "left"
    ).fillna(0, list(aggs))
    return joined_df.select(
        *schema_df.columns, *aggs, (col("n_filled") < col("n_rows")).alias("has_null")
    )


def _stack_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[Column, list[str]]:
    """Return an expression that unpivots to a column number and one value column per type, plus the value column names.

    Using several ``count_distinct`` calls in one aggregation would instead shuffle one field per input column.
    """
    types = {
        name: "bigint" if dtype in ("tinyint", "smallint", "int") else dtype
        for name, dtype in df.dtypes
    }
    value_types = sorted({types[name] for name in columns})
    args = []
    for position, name in enumerate(columns, start=1):
        args += [
            str(position),
            *(
                f"CAST({quoted(name) if dtype == types[name] else 'NULL'} AS {dtype})"
                for dtype in value_types
            ),
        ]
    return expr(f"stack({len(columns)}, {', '.join(args)})"), [
        f"slot{position}" for position in range(len(value_types))
    ]


def profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`table_info` with exact summary statistics, which are null for columns without numeric values."""
    columns = _resolve_columns(df, columns, by)
    info_df = table_info(df, columns, by)
    numeric_cols = numeric_columns(df.select(*columns))
    if not numeric_cols:
        return info_df.withColumns(
            {name: lit(None).cast("double") for name in STATISTICS}
        )
    summary_df = (
        Distribution.of(df, numeric_cols, by)
        .summary()
        .select(*by, "column_name", *STATISTICS)
    )
    return info_df.join(summary_df, [*by, "column_name"], "left")


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of the numeric columns."""
    stats_df = profile(
        df, numeric_columns(df.drop(*by)) if columns is None else columns, by
    )
    return stats_df.select(*by, "column_name", col("n_filled").alias("n"), *STATISTICS)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != REPEATS_COLUMN
    ]


def _resolve_columns(
    df: DataFrame, columns: Sequence[str] | None, by: Sequence[str]
) -> Sequence[str]:
    return (
        [name for name in df.columns if name not in (*by, REPEATS_COLUMN)]
        if columns is None
        else columns
    )
