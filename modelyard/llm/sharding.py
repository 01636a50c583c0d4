"""Partition a table into size-balanced shards of similar rows, using a k-d tree over metadata columns.

At each level, every node is split along its widest dimension at the exact weighted median. The median is found with
bucketed running sums, so only the bucket that contains it is sorted. The tree is built on a narrow projection of the
table, and rows are assigned to shards by applying its splits, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from modelyard.functions import quoted
from modelyard.llm.corpus import flatten_struct, make_temp_column_names
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import (
    add_rank,
    add_row_number,
    random_order,
    running_sum,
    sampled_order,
)
from modelyard.session import run_concurrently
from modelyard.storage import Folder, materialize

# Capped because each level's splits (at most one per two shards) are broadcast.
MAX_SHARDS = 1 << 20

# Target weight of a node's lower child, proportional to its share of the node's shards.
_SPLIT_TARGET_SQL = "{total} / span * (span div 2)"
_POINT_SQL = "struct(place[axis] AS value, place, ticket)"


@dataclass(frozen=True)
class CoordinateSpace:
    """Maps rows to coordinates. Numeric values are used as is; other values are encoded by rank within their column."""

    dimensions: Sequence[str]
    keys: Sequence[str]
    ranks: Mapping[str, Lookup]

    @classmethod
    def fit(
        cls, df: DataFrame, dimensions: Sequence[str], keys: Sequence[str]
    ) -> CoordinateSpace:
        def build_rank_lookup(name: str) -> Lookup:
            values = df.select(col(quoted(name)).alias("value")).dropna().distinct()
            return Lookup.of(add_rank(values, ["value"], output="rank"))

        non_numeric_cols = [
            name
            for name in dimensions
            if not isinstance(df.schema[name].dataType, NumericType)
        ]
        lookups = run_concurrently(
            df.sparkSession,
            [partial(build_rank_lookup, name) for name in non_numeric_cols],
        )
        return cls(dimensions, keys, dict(zip(non_numeric_cols, lookups)))

    def locate(self, df: DataFrame, payload: Column) -> DataFrame:
        """Return each row's payload (``cargo``), tie-breaking key hash (``ticket``) and coordinates (``place``)."""
        axes = [f"axis{i}" for i in range(len(self.dimensions))]
        rows = df.select(
            payload, xxhash64(*map(quoted, self.keys)), *map(quoted, self.dimensions)
        )
        rows = rows.toDF("cargo", "ticket", *axes)
        for axis, name in zip(axes, self.dimensions):
            if name in self.ranks:
                ranked = self.ranks[name].attach(
                    rows.withColumnRenamed(axis, "value"), ["value"]
                )
                rows = ranked.drop("value").withColumnRenamed("rank", axis)
        return rows.select(
            "cargo",
            "ticket",
            array(*(col(axis).cast("double") for axis in axes)).alias("place"),
        )


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree stored as splits per level. A node is identified by its first ``shard`` and covers ``span`` shards."""

    space: CoordinateSpace
    shards: int
    levels: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        size_col: str,
        dimensions: Sequence[str],
        keys: Sequence[str] = ("doc_id",),
        *,
        target_bytes: int = 1 << 30,
        shards: int | None = None,
    ) -> ShardTree:
        """Build a tree whose leaves each total about ``target_bytes`` of ``size_col``, or with ``shards`` leaves if given.

        A dimension's width is its range in the node divided by its range in the table; the first of the widest
        dimensions is split. Nulls sort first and do not affect width. Null or negative sizes count as 0. Ties between
        rows are broken by the other dimensions and then by a hash of ``keys``, so a split is within half a row of its
        target, however many rows share a value. Only rows that tie on all of these cannot be separated. If there are
        fewer rows than shards, some shards are empty.
        """
        space = CoordinateSpace.fit(df, dimensions, keys)
        weight = greatest(col(quoted(size_col)).cast("long"), lit(0))
        points = materialize(
            space.locate(df, weight).withColumnRenamed("cargo", "weight")
        )
        n_rows, total_bytes, *global_widths = points.agg(
            count("*"), F.sum("weight"), *_axis_widths(len(dimensions))
        ).first()
        shards = (
            max(1, math.ceil((total_bytes or 0) / target_bytes))
            if shards is None
            else shards
        )
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
            )

        # Write axes and splits as tables. A checkpoint would inherit Spark's size estimate, whose digit count
        # multiplies at every level until query planning stalls.
        staging_dir = Folder.for_job(df.sparkSession, "shard_tree")
        nodes = _assign_to_root(points, shards)
        levels = []
        for level in range((shards - 1).bit_length()):
            nodes = nodes.filter("span > 1")
            axes = staging_dir.write(
                f"axes-{level}", _widest_axes(nodes, global_widths)
            )
            nodes = materialize(nodes.join(broadcast(axes), "shard"))
            levels.append(
                staging_dir.write(f"splits-{level}", _weighted_medians(nodes, n_rows))
            )
            nodes = _descend(nodes.drop("axis"), levels[-1])
        return cls(space, shards, levels)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``, a 0-based row number per shard in a pseudorandom order derived from the keys.

        Every row gets its own slot, including duplicates and rows with null keys. Empty input gives empty output.
        Existing ``shard`` and ``slot`` columns are overwritten.
        """
        [struct_col] = make_temp_column_names(df, "row")
        leaves = self._leaves(df)
        numbered = add_row_number(
            leaves, random_order(leaves, "ticket", 0), ["shard"], output="slot"
        )
        payload = (
            col("cargo").withField("shard", col("shard")).withField("slot", col("slot"))
        )
        return flatten_struct(numbered.select(payload.alias(struct_col)), struct_col)

    def write(self, df: DataFrame, path: str) -> None:
        """Write one Parquet file per shard to a new directory, partitioned as ``shard=N`` and in ``slot`` order."""
        [struct_col] = make_temp_column_names(df, "row")
        leaves = self._leaves(df)
        sorted_df = leaves.repartition(self.shards, "shard").sortWithinPartitions(
            "shard", *random_order(leaves, "ticket", 0).keys
        )
        output_df = sorted_df.select(
            col("cargo").dropFields("shard").alias(struct_col), "shard"
        )
        flatten_struct(output_df, struct_col).write.partitionBy("shard").parquet(path)

    def _leaves(self, df: DataFrame) -> DataFrame:
        nodes = _assign_to_root(self.space.locate(df, struct("*")), self.shards)
        for splits in self.levels:
            nodes = _descend(nodes, splits)
        return nodes.select("cargo", "ticket", "shard")


def _assign_to_root(points: DataFrame, shards: int) -> DataFrame:
    # With a literal 0 as the join key, Spark would plan a nested loop join instead of a hash join.
    return points.withColumns(
        {"shard": pmod("ticket", 1).cast("int"), "span": lit(shards)}
    )


def _axis_widths(n_dimensions: int) -> list[Column]:
    values = [col("place")[axis] for axis in range(n_dimensions)]
    finite_values = [when(F.abs(value) < math.inf, value) for value in values]
    return [coalesce(F.max(value) - F.min(value), lit(0.0)) for value in finite_values]


def _widest_axes(nodes: DataFrame, global_widths: Sequence[float]) -> DataFrame:
    ratios = array(
        *(
            width / (scale or 1.0)
            for width, scale in zip(_axis_widths(len(global_widths)), global_widths)
        )
    )
    return nodes.groupBy("shard").agg(
        (array_position(ratios, array_max(ratios)) - 1).cast("int").alias("axis")
    )


def _weighted_medians(nodes: DataFrame, n_rows: int) -> DataFrame:
    """Return each node's split ``axis``, weighted ``median`` point, and whether that point goes to the upper child."""
    points = nodes.selectExpr(
        "shard", "span", "axis", "weight", f"{_POINT_SQL} AS point"
    )
    node_keys = ["shard", "span"]
    contains_median = (
        f"{{low}} <= {_SPLIT_TARGET_SQL} AND {_SPLIT_TARGET_SQL} < {{high}}"
    )
    sums = running_sum(
        points,
        "weight",
        sampled_order(points, ["point"], node_keys, n_rows),
        node_keys,
        contains_median,
    )
    medians = sums.filter(
        contains_median.format(
            low="sum_before", high="sum_before + weight", total="sum_of_group"
        )
    )
    in_upper_child = (
        f"sum_before + weight / 2 > {_SPLIT_TARGET_SQL.format(total='sum_of_group')}"
    )
    return medians.selectExpr(
        "shard", "axis", "point AS median", f"{in_upper_child} AS median_goes_up"
    )


def _descend(nodes: DataFrame, splits: DataFrame) -> DataFrame:
    in_upper_child = expr(
        f"{_POINT_SQL} > median OR {_POINT_SQL} = median AND median_goes_up"
    )
    lower_span = shiftright("span", 1)
    child_cols = {
        "shard": col("shard") + when(in_upper_child, lower_span).otherwise(0),
        "span": when(in_upper_child, col("span") - lower_span).otherwise(
            greatest(lower_span, lit(1))
        ),
    }
    return (
        nodes.join(broadcast(splits), "shard", "left")
        .withColumns(child_cols)
        .select(*nodes.columns)
    )
