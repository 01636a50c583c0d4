"""Value counts, shares, rankings and crosstabs. Null grouping keys are excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    bround,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    nullif,
    row_number,
    sequence,
    try_divide,
)
from pyspark.sql.types import ArrayType

from modelyard.functions import ColumnLike, as_column, quoted
from modelyard.functions.numbers import floor_bin
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import add_rank
from modelyard.operators.reshaping import (
    Columns,
    all_not_null,
    count_rows,
    unpivot_columns,
    weighted_mean,
    to_named_columns,
)
from modelyard.storage import materialize

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def value_counts(
    df: DataFrame,
    columns: Columns,
    by: Sequence[str] = (),
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``value``. The columns must share a common type.

    Each ``name: condition`` entry in ``subsets`` adds a column that counts the rows matching the condition.
    """
    values = unpivot_columns(
        df.filter(all_not_null(by)), columns, df.columns if subsets else by
    )
    subset_counts = [
        count_rows(df, condition).alias(name)
        for name, condition in (subsets or {}).items()
    ]
    return values.groupBy(*by, "column_name", "value").agg(
        count_rows(df).alias("n"), *subset_counts
    )


def value_counts_by_subset(
    df: DataFrame, columns: Columns, subsets: Mapping[str, Column]
) -> DataFrame:
    """Return value counts with one column per subset, null where the subset doesn't contain the value.

    Equivalent to a full outer join of the per-subset frequency tables, computed in a single aggregation.
    """
    counts = value_counts(df, columns, subsets=subsets)
    return counts.withColumns({name: nullif(col(name), lit(0)) for name in subsets})


def add_shares(counts: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """For each ``share column: count column`` entry, add the count divided by its total within ``column_name``."""
    # Safe to broadcast: one row of totals per counted column, regardless of cardinality.
    totals = counts.groupBy("column_name").agg(
        *to_named_columns({share: F.sum(count) for share, count in shares.items()})
    )
    joined = counts.join(broadcast(totals), "column_name")
    return joined.withColumns(
        {share: try_divide(count, share) for share, count in shares.items()}
    )


def value_shares(df: DataFrame, columns: Columns) -> DataFrame:
    """Return value counts with each value's ``share`` of its column's non-null values."""
    return add_shares(value_counts(df, columns), {"share": "n"})


def dominant_values(
    df: DataFrame, columns: Columns, min_share: float = 0.05
) -> DataFrame:
    """Return the values whose share is strictly greater than ``min_share``."""
    return value_shares(df, columns).filter(col("share") > min_share)


def shares_by_outcome(
    df: DataFrame, columns: Columns, is_positive: Column
) -> DataFrame:
    """Return each value's count and share among all rows (``n``, ``share``) and among positive rows."""
    counts = materialize(value_counts(df, columns, subsets={"n_positive": is_positive}))
    return add_shares(counts, {"share": "n", "share_positive": "n_positive"})


def percent_of_rows(count: ColumnLike, df: DataFrame) -> Column:
    """Convert a count to an integer percentage of all rows in ``df``, including nulls, rounding half to even."""
    return bround(100 * as_column(count) / df.agg(count_rows(df)).scalar()).cast("int")


def group_mean(df: DataFrame, columns: Columns, measure: str) -> DataFrame:
    """Compute the non-null count ``n`` and ``mean`` of ``measure`` per ``column_name`` and ``value``."""
    groups = unpivot_columns(df, columns, [measure]).groupBy("column_name", "value")
    return groups.agg(
        count_rows(df, isnotnull(measure)).alias("n"),
        weighted_mean(df, measure).alias("mean"),
    )


def rank_groups(
    groups: DataFrame, metric: str, top_n: int | Mapping[str, int] | None = None
) -> DataFrame:
    """Add a 1-based rank ``place`` within ``column_name``, ordered by ``metric`` descending and then by ``value``.

    ``top_n`` limits the ranks kept, either for all columns or per column name. For small limits, each task shuffles
    only its local top rows. Spark applies that optimization only up to a threshold, above which the values are
    ranked in range partitions.
    """
    sort_keys = [-col(metric), col("value")]
    groups = groups.filter(col(metric).isNotNull())
    max_rank = max(top_n.values()) if isinstance(top_n, Mapping) else top_n
    if max_rank is None or max_rank > int(
        groups.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        ranked = add_rank(groups, sort_keys, ["column_name"], start=1, output="place")
    else:
        ranked = groups.withColumn(
            "place",
            row_number().over(Window.partitionBy("column_name").orderBy(*sort_keys)),
        )
    if isinstance(top_n, Mapping):
        limits = map_from_arrays(lit(list(top_n)), lit(list(top_n.values())))
        ranked = ranked.filter(col("place") <= limits[col("column_name")])
    return ranked if max_rank is None else ranked.filter(col("place") <= max_rank)


def top_values(
    df: DataFrame, columns: Columns, top_n: int | Mapping[str, int] | None
) -> DataFrame:
    """Return each column's most frequent values, with count ``n`` and rank ``place``."""
    return rank_groups(value_counts(df, columns), "n", top_n)


def top_groups_by_mean(
    df: DataFrame, columns: Columns, measure: str, top_n: int | Mapping[str, int] | None
) -> DataFrame:
    """Return each column's values with the highest mean of ``measure``."""
    return rank_groups(group_mean(df, columns, measure), "mean", top_n)


def pair_counts(
    df: DataFrame, first: str, second: str, levels: Sequence[Any] | None = None
) -> DataFrame:
    """Return the row count ``n`` per observed value pair, optionally filtering the second column to ``levels``."""
    filtered = df if levels is None else df.filter(col(second).isin(*levels))
    return (
        filtered.filter(all_not_null([first, second]))
        .groupBy(first, second)
        .agg(count_rows(df).alias("n"))
    )


def scatter_counts(df: DataFrame, x: str, y: str, y_width: float) -> DataFrame:
    """Aggregate any number of scatter plot points into counts per ``x`` and ``y`` bin (lower edge ``band_start``)."""
    return pair_counts(
        df.withColumn("band_start", floor_bin(y, y_width) * y_width), x, "band_start"
    )


def crosstab(
    counts: DataFrame,
    row_keys: Sequence[str],
    column: str,
    levels: Sequence[Any],
    other: str | None = None,
) -> DataFrame:
    """Pivot the counts ``n`` into one column per level, filling empty cells with 0.

    ``other`` names a column for all unlisted levels. Column names are case-insensitive, so levels that differ only
    in case get a numeric suffix. For levels derived from the data, see ``BandedCrosstab``.
    """
    names = dict(enumerate(column_names(levels, row_keys), start=1)) | (
        {0: other} if other else {}
    )
    pos = array_position(_typed_array_literal(counts, column, levels), col(column))
    wide = (
        counts.withColumn("_place", pos)
        .groupBy(*row_keys)
        .pivot("_place", list(range(len(levels) + 1)))
        .sum("n")
    )
    cell_exprs = [
        f"coalesce(`{index}`, 0) AS {quoted(name)}" for index, name in names.items()
    ]
    return wide.selectExpr(*map(quoted, row_keys), *cell_exprs)


def densify_counts(counts: DataFrame, row: str, column: str) -> DataFrame:
    """Return long-format counts ``n`` for every combination of observed row and column values, filling gaps with 0.

    Column values are indexed and each row is exploded over those indices, so both can have any cardinality.
    """
    levels = Lookup.of(
        add_rank(counts.select(column).distinct(), [column], output="_place")
    )
    indices = explode(sequence(lit(0), lit(levels.table.count() - 1))).alias("_place")
    grid = (
        counts.select(row)
        .distinct()
        .select(row, indices)
        .join(levels.hinted(), "_place")
    )
    return grid.join(counts, [row, column], "left").select(
        row, column, coalesce("n", lit(0)).alias("n")
    )


def histogram(
    df: DataFrame, columns: Columns, low: float, high: float, bins: int
) -> DataFrame:
    """Return the count ``n`` per ``column_name`` and ``bin_start``, including empty bins.

    Bins are left-closed, and the last also includes its right edge. Out-of-range values are excluded.
    """
    in_range = unpivot_columns(df, columns).filter(col("value").between(low, high))
    bin_no = least(
        floor((col("value").cast("double") - low) * bins / (high - low)), lit(bins - 1)
    )
    binned = in_range.select("column_name", bin_no.alias("bin_no"), lit(1).alias("n"))
    empty_bins = df.sparkSession.range(0, bins, 1, 1).select(
        explode(lit(list(columns))), "id", lit(0)
    )
    counts = (
        binned.union(empty_bins)
        .groupBy("column_name", "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    return counts.select(
        "column_name",
        (low + col("bin_no") * (high - low) / bins).alias("bin_start"),
        "n",
    )


def column_names(levels: Sequence[Any], reserved: Sequence[str]) -> list[str]:
    """Generate a unique column name per level. Empty names and case-insensitive collisions get a numeric suffix."""
    used_names = {name.lower() for name in reserved}
    names = []
    for level in levels:
        name, suffix = str(level), 1
        while not name or name.lower() in used_names:
            suffix += 1
            name = f"{level}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _typed_array_literal(df: DataFrame, column: str, values: Sequence[Any]) -> Column:
    return lit(list(values)).cast(ArrayType(df.schema[column].dataType))
